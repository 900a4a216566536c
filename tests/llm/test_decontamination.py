"""Tests comparing Wu-Manber search and the contamination report with brute-force search."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.decontamination import drop_contaminated, find_contamination
from starmart.llm.wu_manber import WuManber
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, create_df


def small_alphabet_bytes(min_size: int, max_size: int):
    return st.text("ab\x00", min_size=min_size, max_size=max_size).map(str.encode)


@given(
    st.lists(small_alphabet_bytes(1, 70), max_size=6),
    st.lists(small_alphabet_bytes(0, 300), max_size=6),
)
@settings(deadline=None, database=None)
def test_wu_manber_finds_all_occurrences(patterns, gaps):
    text = b"".join(gap + pattern for gap, pattern in zip(gaps, patterns))
    assert sorted(WuManber(patterns).find(text)) == [
        (start, pattern_index)
        for start in range(len(text))
        for pattern_index, pattern in enumerate(patterns)
        if text.startswith(pattern, start)
    ]


def split_words(text: str | None) -> tuple[str, ...]:
    lowered = (text or "").encode().lower().decode()
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def reference_hits(text: str | None, items: list[tuple]) -> tuple:
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        ngram_size = min(len(item_words), 10)
        ngrams = {
            item_words[i : i + ngram_size]
            for i in range(len(item_words) - ngram_size + 1)
        } - {()}
        for start in range(len(words)):
            if words[start : start + ngram_size] in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add("" if item_id is None else str(item_id))
    return len(words), sorted(hit_positions), sorted(matched_ids)


@pytest.fixture(scope="module")
def items() -> list[tuple]:
    def generate_passage(seed: int, start: int, end: int) -> list[str]:
        return generate_text(end, seed).split()[start:]

    return [
        (9, "Intro: " + ", ".join(generate_passage(5, 20, 40))),
        (10, "--".join(generate_passage(5, 30, 50)).replace("k", "K")),
        (10, " ".join(generate_passage(7, 0, 10))),
        (11, " ".join(generate_passage(8, 3, 12)) + " elsewhere"),
        (12, " ".join(generate_passage(25, 69_980, 70_000))),
        (13, "one"),
        (14, "ha ha ha"),
        (15, " ".join(generate_passage(0, 5, 10) + generate_passage(1, 0, 5))),
        (None, "École 😀"),
        (16, None),
        (17, "?!"),
    ]


@pytest.mark.parametrize("block_bytes", [10**6, 1000])
def test_hits_match_brute_force_search(spark, odd_docs, odd_rows, items, block_bytes):
    benchmark = create_df(spark, "item_id long, text string", items)
    docs = with_conflicting_columns(odd_docs, "n_words", "digest")
    hits_df = find_contamination(docs, benchmark, block_bytes=block_bytes)
    assert_same_rows(
        hits_df.select("doc_id", "digest", "n_words", "hit_words", "item_ids"),
        [(doc_id, "mine", *reference_hits(text, items)) for doc_id, text in odd_rows],
    )


def test_drops_only_contaminated_rows(spark, odd_docs, odd_rows, items):
    benchmark = create_df(spark, "item_id long, text string", items)
    clean_df = drop_contaminated(
        with_conflicting_columns(odd_docs, "hit_words"), benchmark
    )
    contaminated_ids = {5, 7, 23, 24, 25, 27}
    expected = [
        (*row, "mine", "mine") for row in odd_rows if row[0] not in contaminated_ids
    ]
    assert_same_rows(clean_df, expected)


def test_handles_empty_corpus_or_benchmark(spark, odd_docs, odd_rows, no_docs, items):
    schema = "item_id long, text string"
    assert find_contamination(no_docs, create_df(spark, schema, items)).collect() == []
    assert_same_rows(
        drop_contaminated(odd_docs, create_df(spark, schema, [])), odd_rows
    )
