"""Tests that the caching encoder returns the same token IDs as the underlying tokenizer."""

import os

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmart.llm import tokens
from starmart.llm.tokens import Encoder, encoder_for, read_tokenizer_definition
from tests.llm.corpus import EDGE_CASE_TEXTS, plain_ids

ENCODER = encoder_for(read_tokenizer_definition())


def encode_to_lists(
    encoder: Encoder, texts: list[str], end_id: int | None = None
) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(["before", *texts], pa.string())[1:], end_id)
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:])[:-1]]


@given(st.lists(EDGE_CASE_TEXTS, max_size=5))
@settings(deadline=None, database=None, max_examples=400)
def test_splitting_on_spaces_preserves_token_ids(texts):
    assert encode_to_lists(ENCODER, texts, end_id=7) == [
        [*plain_ids(text), 7] for text in texts
    ]


def test_encoder_matches_tokenizer_on_realistic_texts(sample_texts):
    texts = list(sample_texts.values())
    assert encode_to_lists(ENCODER, texts) == list(map(plain_ids, texts))


def test_cache_collisions_and_overflow_preserve_token_ids(monkeypatch, sample_texts):
    monkeypatch.setattr(tokens._SegmentCache, "_SLOT_BITS", 6)
    monkeypatch.setattr(tokens._SegmentCache, "_MOST_IDS", 500)
    encoder = Encoder(read_tokenizer_definition())
    for text in [*sample_texts.values(), " a\x00", " a", " a\x00\x00"]:
        assert encode_to_lists(encoder, [text]) == [plain_ids(text)]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    definition = read_tokenizer_definition(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    texts = ["Two  Words, twice: two words", "", " x"]
    expected = Tokenizer.from_str(definition).encode_batch(
        texts, add_special_tokens=False
    )
    assert encode_to_lists(Encoder(definition), texts) == [
        encoding.ids for encoding in expected
    ]
