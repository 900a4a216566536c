"""Tests for tagger decoding, gradients and held-out accuracy, and for PII detection and masking.

All addresses and numbers here are synthetic.
"""

import random
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import pii, tagger
from starmart.llm.pii_examples import generate_labelled_examples
from starmart.llm.tagger import Span
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, create_df


def path_score(scores: np.ndarray, transitions: np.ndarray, tags) -> float:
    return (
        scores[tags, range(len(tags))].sum() + transitions[[0, *tags[:-1]], tags].sum()
    )


@pytest.mark.parametrize("lead", [0, 3, 8])
def test_viterbi_returns_highest_scoring_path(lead):
    rng = np.random.default_rng(lead)
    for _ in range(15):
        scores, transitions = rng.normal(scale=4, size=(3, 7)), rng.normal(size=(3, 3))
        scores[0] += lead
        paths = ([*tags, 0] for tags in product(range(3), repeat=6))
        best_path = max(paths, key=lambda tags: path_score(scores, transitions, tags))
        assert tagger.viterbi_decode(scores, transitions).tolist() == best_path


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: value + rng.normal(scale=0.1, size=value.shape)
        for name, value in tagger.init_weights(5, rng).items()
    }
    batch = rng.integers(12, size=(9, 4)), rng.integers(5, size=(9, 4))
    _, gradients = tagger.loss_and_gradients(weights, *batch)
    for name, value in weights.items():
        delta = rng.normal(scale=1e-6, size=value.shape)
        loss_plus, _ = tagger.loss_and_gradients(
            weights | {name: value + delta}, *batch
        )
        loss_minus, _ = tagger.loss_and_gradients(
            weights | {name: value - delta}, *batch
        )
        assert (gradients[name] * delta).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-4
        )


def test_exact_match_precision_and_recall_on_held_out_spans():
    texts, labels = zip(*generate_labelled_examples(2000, seed=1))
    predictions = pii.default_tagger().find(texts)
    true_positives = sum(
        len(set(spans) & set(true_spans))
        for spans, true_spans in zip(predictions, labels)
    )
    assert true_positives > 0.97 * sum(
        map(len, predictions)
    ) and true_positives > 0.97 * sum(map(len, labels))


def test_detects_spans_across_window_boundaries():
    address = "mara.voss@post3.example.org"
    filler = generate_text(200, 1)
    starts = range(tagger.CORE_CHARS - len(address) - 1, tagger.CORE_CHARS + 2)
    predictions = pii.default_tagger().find(
        [f"{filler[: start - 1]} {address} {filler}" for start in starts]
    )
    assert predictions == [
        [Span("email", start, start + len(address))] for start in starts
    ]


def test_splitting_long_text_into_sections_preserves_spans(monkeypatch):
    texts = [
        "",
        " ".join(text for text, _ in generate_labelled_examples(400, seed=2)),
        "at 10.0.0.1",
    ]
    expected = pii.default_tagger().find(texts)
    monkeypatch.setattr(tagger, "_SECTION_CHARS", 5 * tagger.CORE_CHARS)
    assert pii.default_tagger().find(texts) == expected and len(expected[1]) > 300


def reference_spans(text: str) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return list(map(int, re.findall("[0-9]", value)))

    def is_valid_card(value: str) -> bool:
        luhn_terms = (
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        return (
            13 <= len(extract_digits(value)) <= 19
            and sum(extract_digits(str(list(luhn_terms)))) % 10 == 0
        )

    detectors = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_valid_card),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in detectors
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


TEXT_FRAGMENTS = [
    *"..@+-_ (aé٣😀",
    "0",
    "1.2",
    "255",
    "256",
    "0000",
    "4242",
    "42424242",
    "a@b.c",
    "+1 5",
]


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
@settings(deadline=None, database=None, max_examples=500)
def test_base_spans_match_reference_regexes(text):
    assert pii.find_base_spans(text) == reference_spans(text)


MASKING_CASES = {
    "😀 write to ida@mail.example.com today": "😀 write to [EMAIL] today",
    "from 192.0.2.17 or 2001:0db8::8a2e:7334 now": "from [IP] or [IP] now",
    "paid with 4242 4242 4242 4242, thanks": "paid with [CARD], thanks",
    "call +1 (202) 555-0143 or (202) 555-0178 soon": "call [PHONE] or [PHONE] soon",
    "mail kim[at]example[dot]org or zoë@example.org": "mail [EMAIL] or [EMAIL]",
    "the number 000-12-3456 is filed": "the number [SSN] is filed",
    "version 2.0.1 of 2024-05-17 costs $12.50": "version 2.0.1 of 2024-05-17 costs $12.50",
}


def test_redact_masks_only_pii(spark, odd_rows):
    rows = [*odd_rows, *enumerate(MASKING_CASES)]
    docs = with_conflicting_columns(
        create_df(spark, "doc_id long, text string", rows), "personal_data"
    )
    expected = [
        (doc_id, MASKING_CASES.get(text, text), "mine", "mine") for doc_id, text in rows
    ]
    assert_same_rows(pii.redact(docs), expected)


def test_detect_pii_keeps_base_spans_and_adds_tagger_spans(spark):
    rows = [("😀 call (202) 555-0178 or 10.0.0.1 or a@b.c",), (None,)]
    docs = with_conflicting_columns(
        create_df(spark, "text string", rows), "personal_data"
    )
    assert [row.personal_data for row in pii.detect_pii(docs).collect()] == [
        [("email", 37, 42, True), ("ip", 25, 33, True), ("phone", 7, 21, False)],
        [],
    ]


def test_mask_merges_overlapping_spans():
    spans = [Span("ip", 4, 8), Span("phone", 2, 6), Span("card", 8, 9)]
    assert pii.mask("0123456789", spans) == "01[PHONE][CARD]9"


def test_no_false_positives_on_realistic_prose(sample_texts):
    clean_texts = [
        text
        for text in sample_texts.values()
        if not re.search(r"@|\d{3}|\d\.\d+\.\d", text)
    ]
    assert len(clean_texts) > 150 and not any(pii.default_tagger().find(clean_texts))


def test_fit_tagger_learns_new_entity_type(spark):
    rng, rows = random.Random(0), [(None, None)]
    for seed in range(300):
        prefix = generate_text(rng.randint(1, 8), seed)
        badge = f"ID-{rng.randrange(10**5):05}"
        span = "badge", len(prefix) + 1, len(prefix) + 9
        rows.append(
            (
                f"{prefix} {badge} {generate_text(9, seed)} {rng.randrange(10**5)}",
                [span],
            )
        )
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    model = pii.fit_tagger(create_df(spark, schema, rows), max_examples=200, steps=300)
    assert model.find(["lomi ID-40213 rasi 77120"]) == [[Span("badge", 5, 13)]]


def test_empty_input_returns_no_rows(no_docs):
    assert pii.detect_pii(no_docs).collect() == pii.redact(no_docs).collect() == []
