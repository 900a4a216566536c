"""Tests for SimHash fingerprints and connected components against an all-pairs reference."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from starmart.llm import hamming
from starmart.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, create_df


def to_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in shingle_starts]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return to_int64(
        sum(1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes))
    )


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return components


def close_pairs(values: list[int], max_distance: int) -> list[tuple[int, int]]:
    bits = np.array(values).view(np.uint64)
    pairs = np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= max_distance)
    return [(values[i], values[j]) for i, j in pairs if i < j]


def flip_bits(value: int, bits: list[int]) -> int:
    return to_int64(value ^ sum(1 << bit for bit in bits))


@pytest.mark.parametrize(
    "distance, n_segments, tile_rows",
    [(4, 3, 1000), (4, 2, 1000), (4, 3, 40), (7, 3, 1000)],
)
def test_spanning_edges_preserve_connected_components(
    spark, distance, n_segments, tile_rows
):
    rng, values = random.Random(1), {0, -1}
    for _ in range(150):
        value = to_int64(rng.getrandbits(64))
        for n_flips in (0, distance, distance + 1):
            values.add(value := flip_bits(value, rng.sample(range(64), n_flips)))
    values = sorted(
        values | {flip_bits(7, rng.sample(range(14), 4)) for _ in range(120)}
    )
    fingerprints_df = create_df(
        spark, "fingerprint long", [(value,) for value in values]
    )
    segments = hamming.split_into_segments(n_segments, distance)
    edges = hamming.find_spanning_edges(
        fingerprints_df, distance, segments, tile_rows
    ).collect()
    assert reference_components(values, edges) == reference_components(
        values, close_pairs(values, distance)
    )


def test_skewed_buckets_with_many_components_preserve_connectivity(spark):
    rng = np.random.default_rng(2)
    centres = np.repeat(rng.integers(2**42, size=6), 400)
    noise = (rng.random((len(centres), 42)) < 0.09) @ 2 ** np.arange(42)
    values = np.unique(centres ^ noise).tolist()
    expected = reference_components(values, close_pairs(values, 4))
    sizes = [len(component) for component in expected.values()]
    assert min(sizes) == 1 and max(sizes) > 200
    edges = hamming.find_spanning_edges(
        create_df(spark, "fingerprint long", zip(values)), 4
    ).collect()
    assert reference_components(values, edges) == expected


def test_dense_component_yields_sparse_edges(spark):
    values = list(range(2048))
    n_edges = hamming.find_spanning_edges(
        create_df(spark, "fingerprint long", zip(values)), 4
    ).count()
    assert n_edges < 3 * len(values) < len(close_pairs(values, 4)) / 50


def test_large_corpora_use_longer_segments():
    assert [segment.radius for segment in hamming.choose_segments(10**6, 4)] == [
        1,
        1,
        0,
    ]
    assert hamming.choose_segments(10**10, 4) == [(0, 32, 2), (32, 32, 1)]
    assert hamming.choose_segments(10, 0) == [(0, 64, 0)]


@pytest.fixture(scope="module")
def rows_with_copies(odd_rows) -> list[tuple]:
    base_text = generate_text(1500, 99)
    near_duplicates = [
        (100 + i, base_text + f" {generate_text(12 * i, 98)}") for i in range(12)
    ]
    return [
        *odd_rows,
        *near_duplicates,
        (200, generate_text(27, 1).title()),
        (None, base_text),
    ]


def reference_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = reference_components(fingerprints, close_pairs(fingerprints, 4))
    candidates = [
        (doc_id, fp)
        for (doc_id, _), fp in zip(rows, fingerprints)
        if doc_id is not None
    ]
    return [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in candidates
                    if other_fp in components[fp]
                ),
                default=None,
            ),
        )
        for (doc_id, _), fp in zip(rows, fingerprints)
    ]


def test_groups_match_all_pairs_reference(spark, rows_with_copies):
    docs = create_df(spark, "doc_id long, text string", rows_with_copies)
    expected = reference_groups(rows_with_copies)
    assert len({fp for _, fp, component in expected if component == 100}) > 2
    assert_same_rows(
        find_near_duplicate_groups(
            with_conflicting_columns(docs, "fingerprint", "member")
        ),
        expected,
    )


def test_deduplication_keeps_one_row_per_group(spark, rows_with_copies):
    docs = with_conflicting_columns(
        create_df(spark, "doc_id long, text string", rows_with_copies), "least"
    )
    rows_with_groups = zip(rows_with_copies, reference_groups(rows_with_copies))
    expected = {
        (*row, "mine", "mine")
        for row, (doc_id, _, min_id) in rows_with_groups
        if doc_id == min_id
    }
    assert_same_rows(drop_near_duplicates(docs), expected)


def test_empty_input_returns_no_groups(no_docs):
    assert find_near_duplicate_groups(no_docs).collect() == []
