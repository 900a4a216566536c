"""Synthetic text data and helpers for the tests."""

import random
from functools import cache

from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from starmart.llm.tokens import read_tokenizer_definition

_SYLLABLES = "ba ke lo mi nu ra si to vé zü".split()
_EDGE_CASE_FRAGMENTS = [
    *"    \n\n\t\x1c\x85\xa0\u2003\u3000a'é😀€.<",
    "the",
    "12",
    "'s",
    "<|endoftext|>",
]

# Texts with pre-token boundaries that are easy to get wrong.
EDGE_CASE_TEXTS = st.lists(st.sampled_from(_EDGE_CASE_FRAGMENTS), max_size=40).map(
    "".join
)


def generate_text(n_words: int, seed: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def edge_case_documents() -> list[tuple]:
    """Return typical rows plus nulls, empty and very long texts, and duplicate IDs and rows."""
    return [
        *((doc_id, generate_text(10 + 17 * doc_id, doc_id)) for doc_id in range(20)),
        (20, None),
        (21, ""),
        (22, " \t\r\n\x0b\x0c "),
        (23, "One"),
        (
            24,
            "ÉCOLE École 😀 漢字 かな   x\x00y \x1c z\x85  <|endoftext|> it's\n\n end ",
        ),
        (25, generate_text(70_000, 25)),
        (26, "x" * 30_000),
        (27, "ha " * 3000),
        (28, generate_text(40, 3).upper()),
        (-(2**62), generate_text(30, 29)),
        (30, generate_text(50, 30)),
        (30, generate_text(50, 30)),
        (31, generate_text(50, 31)),
        (31, generate_text(60, 32)),
        (None, generate_text(50, 33)),
        (None, None),
    ]


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal or output columns."""
    return docs.withColumns(dict.fromkeys([*names, "odd.name"], lit("mine")))


@cache
def _tokenizer() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer_definition())


def plain_ids(text: str | None) -> list[int]:
    """Return reference token IDs by encoding the full text directly with the tokenizer."""
    return _tokenizer().encode(text or "", add_special_tokens=False).ids
