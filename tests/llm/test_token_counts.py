"""Tests that incremental token counts match a full re-encoding of the edited text."""

import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from starmart.llm.token_counts import LEAF_CHARS, TokenTree, apply_edits, count_tokens
from tests.llm.corpus import plain_ids, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, create_df

EDITS_TYPE = "array<struct<start: int, end: int, text: string>>"
TEXT_FRAGMENTS = [
    *"     \n\n\xa0",
    "the",
    "é",
    "😀",
    "12",
    "'s",
    "<|endoftext|>",
    "<|end",
    "oftext|>",
]


def test_token_tree_locates_leaves_and_maintains_totals():
    tree = TokenTree.of([(5, 1), (3, 2), (4, 3)])
    assert [tree.leaf_at(offset) for offset in (-1, 5, 99)] == [
        (0, 0, 5),
        (1, 5, 8),
        (2, 8, 12),
    ]
    tree.replace(0, 1, [(6, 4)])
    assert (tree.n_chars, tree.n_tokens, tree.leaf_at(6)) == (10, 7, (2, 6, 10))
    tree.replace(0, 0, [(1, 1)] * 5)
    tree = TokenTree.from_bytes(tree.to_bytes())
    assert (tree.n_chars, tree.n_tokens, tree.leaf_at(6)) == (9, 8, (5, 5, 9))


def test_counts_tokens_in_edge_case_documents(odd_docs, odd_rows):
    counts_df = count_tokens(
        with_conflicting_columns(odd_docs, "n_tokens", "token_tree")
    )
    expected = [(doc_id, len(plain_ids(text))) for doc_id, text in odd_rows]
    assert_same_rows(counts_df.select("doc_id", "n_tokens"), expected)


def test_counts_stay_exact_through_successive_edits(spark):
    rng, rows = random.Random(1), []

    def sample_text(*sizes: int) -> str:
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.choice(sizes)))

    for _ in range(600):
        original = text = sample_text(0, 5, 100, 400)
        revisions = []
        for _ in range(3):
            starts = sorted(rng.choices(range(len(text) + 1), k=rng.randrange(9)))
            edits = [
                (
                    start,
                    min(start + rng.choice([0, 1, 2, 300]), max_end),
                    sample_text(0, 1, 1, 400),
                )
                for start, max_end in zip(starts, [*starts[1:], len(text)])
            ]
            for start, end, replacement in reversed(edits):
                text = text[:start] + replacement + text[end:]
            revisions.append(edits)
        rows.append((original, revisions, text))

    schema = f"text string, revisions array<{EDITS_TYPE}>, final string"
    docs = count_tokens(create_df(spark, schema, rows).coalesce(2))
    for revision_index in range(3):
        docs = apply_edits(docs.withColumn("edits", col("revisions")[revision_index]))
    expected = [(final_text, len(plain_ids(final_text))) for _, _, final_text in rows]
    assert_same_rows(docs.select("text", "n_tokens"), expected)


def test_counts_stay_exact_for_edits_near_leaf_boundary(spark):
    text = "information\n\n about " * 16
    changes = (0, "\n"), (1, "\n"), (1, "")
    edits = [
        (start, start + size, new_text)
        for start in range(110, 160)
        for size, new_text in changes
    ]
    docs = create_df(
        spark, f"text string, edits {EDITS_TYPE}", [(text, [edit]) for edit in edits]
    )
    for row in apply_edits(count_tokens(docs.coalesce(1))).collect():
        assert row.n_tokens == len(plain_ids(row.text))


def test_applies_edge_case_edits_with_bounded_reencoding(spark):
    long_text = generate_text(50_000, 1)
    cases = [
        (None, None, ""),
        (None, [(5, 9, "new")], "new"),
        ("abcdef", [None, (None, 3, "x")], "abcdef"),
        ("abcdef", [(4, 99, None), (-3, 1, "X")], "Xbcd"),
        ("abcdef", [(1, 4, "1"), (2, 5, "2"), (2, None, "3")], "a123f"),
        (
            long_text,
            [(90_000, 90_004, "x y")],
            f"{long_text[:90_000]}x y{long_text[90_004:]}",
        ),
    ]
    docs = create_df(
        spark, f"text string, edits {EDITS_TYPE}, expected string", cases
    ).coalesce(1)
    for row in apply_edits(count_tokens(docs)).collect():
        assert (row.text, row.n_tokens) == (row.expected, len(plain_ids(row.expected)))
        assert row.reencoded_chars < 3 * LEAF_CHARS


def test_rejects_stale_token_tree(spark):
    counts_df = count_tokens(
        create_df(spark, f"text string, edits {EDITS_TYPE}", [("old text", [])])
    )
    with pytest.raises(PythonException, match="does not belong"):
        apply_edits(counts_df.withColumn("text", lit("another text"))).collect()


def test_empty_input_returns_no_rows(no_docs):
    counts_df = count_tokens(no_docs).withColumn("edits", lit(None).cast(EDITS_TYPE))
    assert apply_edits(counts_df).collect() == []
