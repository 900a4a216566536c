"""Link 64-bit fingerprints within a small Hamming distance using multi-index hashing.

The method is from Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index
Hashing" (2012). Fingerprints are split into segments such that the sum of (radius + 1) exceeds the
maximum distance, so any matching pair is within the radius in at least one segment. Each segment
has its own index. Each fingerprint probes the Hamming ball around its segment value and verifies
the full distance to every candidate.

An index is partitioned into cells by the segment's leading bits. Spark enumerates the part of a
ball that falls in other cells, and the task processing a cell enumerates the rest. Tasks return a
spanning forest of their matches, so a dense cluster never emits all its pairs.
"""

from collections.abc import Iterator
from itertools import combinations, pairwise
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zip_with,
)

from starmart.llm.workers import distribute_package
from starmart.storage import scratch

# Approximate upper bound on both the probe rows and the index rows matched in one tile.
TILE_ROWS = 100_000

_MIN_CELL_BITS = 5
_STEPS_BEFORE_GATHERING = 16

# Sentinel radius that marks an index row. Probe rows hold their remaining search radius instead.
_TABLE_ROW = -1


class Segment(NamedTuple):
    """A range of ``bits`` fingerprint bits starting at bit ``shift``, with its search radius."""

    shift: int
    bits: int
    radius: int


def split_into_segments(count: int, max_distance: int) -> list[Segment]:
    """Return up to ``count`` evenly sized segments, with the smallest radii that miss no pair."""
    count = min(count, max_distance + 1)
    boundaries = [-(-64 * index // count) for index in range(count + 1)]
    return [
        Segment(low, high - low, (max_distance - index) // count)
        for index, (low, high) in enumerate(pairwise(boundaries))
    ]


def choose_segments(n_fingerprints: int, max_distance: int) -> list[Segment]:
    """Choose three segments, or two if random collisions cost more than larger Hamming balls."""

    def estimate_cost(segments: list[Segment]) -> float:
        return sum(
            comb(bits, flips) * (1 + n_fingerprints / 2**bits)
            for _, bits, radius in segments
            for flips in range(radius + 1)
        )

    return min(
        (split_into_segments(count, max_distance) for count in (3, 2)),
        key=estimate_cost,
    )


def _iter_hamming_ball(bits: int, radius: int) -> Iterator[tuple[int, int]]:
    """Yield ``(mask, popcount)`` for each ``bits``-bit mask with at most ``radius`` bits set."""
    for flips in range(radius + 1):
        for positions in combinations(range(bits), flips):
            yield sum(1 << bit for bit in positions), flips


def _build_index_and_probe_rows(
    segment_id: int, segment: Segment, cell_bits: int
) -> Column:
    """Build a fingerprint's index and probe rows. Probes target only its own or a lower cell."""
    leading_bits = shiftrightunsigned(
        "fingerprint", segment.shift + segment.bits - cell_bits
    )
    source_cell = leading_bits.bitwiseAND(2**cell_bits - 1)
    probes = [
        (mask, segment.radius - flips)
        for mask, flips in _iter_hamming_ball(cell_bits, segment.radius)
    ]
    masks, radii = (lit(list(values)) for values in zip((0, _TABLE_ROW), *probes))

    def build_row(mask: Column, radius: Column) -> Column:
        cell = source_cell.bitwiseXOR(mask).alias("cell")
        return struct(lit(segment_id).alias("segment"), cell, radius.alias("radius"))

    return F.filter(
        zip_with(masks, radii, build_row), lambda target: target["cell"] <= source_cell
    )


def _salt_skewed_cells(cell_rows: DataFrame, tile_rows: int) -> DataFrame:
    """Salt both sides of skewed cells, replicating rows to cover every index/probe salt pair."""
    is_index_row = col("radius") == _TABLE_ROW
    skewed_cells = scratch.stage(
        cell_rows.groupBy("segment", "cell")
        .agg(
            ceil(count_if(is_index_row) / tile_rows).alias("table_salt"),
            ceil(count_if(~is_index_row) / tile_rows).alias("probe_salt"),
        )
        .filter("greatest(table_salt, probe_salt) > 1")
    )
    salted = cell_rows.join(skewed_cells, ["segment", "cell"], "left")
    for salt_col, is_salted_side in (
        ("table_salt", is_index_row),
        ("probe_salt", ~is_index_row),
    ):
        n_salts = greatest(salt_col, lit(1))
        hashed_salt = F.array(pmod(xxhash64("fingerprint"), n_salts))
        all_salts = sequence(lit(0), n_salts - 1)
        salted = salted.withColumn(
            salt_col, explode(when(is_salted_side, hashed_salt).otherwise(all_salts))
        )
    return salted


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the components of each node pair in place, with full path compression."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


class _TileIndex:
    """A tile's index rows bucketed by key, with a union-find forest of the matches so far.

    Rows of the same component are contiguous within a bucket, so a probe from that component skips
    them in one step. This avoids pairwise comparisons once a dense cluster is mostly connected.
    """

    def __init__(self, fingerprints: np.ndarray, keys: np.ndarray, rows: np.ndarray):
        self.roots = np.arange(len(fingerprints))
        self._fingerprints = fingerprints
        self._rows = rows
        self._keys = keys[rows]
        self._gather_trees()

    def _gather_trees(self) -> None:
        order = np.lexsort((self.roots[self._rows], self._keys))
        self._rows, self._keys = self._rows[order], self._keys[order]
        self._gathered_roots = self.roots[self._rows]
        run_ids = np.cumsum(np.diff(self._gathered_roots, prepend=-1) != 0)
        self._run_ends = run_ids.searchsorted(run_ids, "right")

    def link(
        self, probes: np.ndarray, probe_keys: np.ndarray, max_distance: int
    ) -> None:
        """Union each probe with all rows within ``max_distance`` in the bucket for its key."""
        start, end = self._keys.searchsorted(probe_keys), self._keys.searchsorted(
            probe_keys, "right"
        )
        cursor, steps, next_regroup_step = start, 0, _STEPS_BEFORE_GATHERING
        while (in_bucket := cursor < end).any():
            probes, start, cursor, end = (
                array[in_bucket] for array in (probes, start, cursor, end)
            )
            candidates = self._rows[cursor]
            distances = np.bitwise_count(
                self._fingerprints[probes] ^ self._fingerprints[candidates]
            )
            is_match = distances <= max_distance
            _union_components(self.roots, probes[is_match], candidates[is_match])
            cursor = np.where(
                self.roots[probes] == self.roots[candidates],
                self._run_ends[cursor],
                cursor + 1,
            )
            steps += 1
            if steps == next_regroup_step:
                next_regroup_step *= 2
                if not np.array_equal(self.roots[self._rows], self._gathered_roots):
                    # Regrouping reorders rows within their buckets, so restart unfinished probes.
                    self._gather_trees()
                    cursor = np.where(cursor < end, start, end)


def _find_tile_edges(
    tile: pa.Table, segment: Segment, cell_bits: int, max_distance: int
) -> pa.Table:
    signed_fingerprints, node_ids = np.unique(
        tile["fingerprint"].to_numpy(), return_inverse=True
    )
    fingerprints, radii = signed_fingerprints.view(np.uint64), tile["radius"].to_numpy()
    key_bits = segment.bits - cell_bits
    keys = fingerprints >> np.uint64(segment.shift) & np.uint64(2**key_bits - 1)
    key_order = np.argsort(keys[node_ids])
    node_ids, radii = node_ids[key_order], radii[key_order]
    index = _TileIndex(fingerprints, keys, node_ids[radii == _TABLE_ROW])
    probes_by_flips = [node_ids[radii >= flips] for flips in range(segment.radius + 1)]

    for mask, flips in _iter_hamming_ball(key_bits, segment.radius):
        probes = probes_by_flips[flips]
        index.link(probes, keys[probes] ^ np.uint64(mask), max_distance)
    has_parent = index.roots != np.arange(len(signed_fingerprints))
    return pa.table(
        {
            "one": signed_fingerprints[has_parent],
            "other": signed_fingerprints[index.roots[has_parent]],
        }
    )


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    segments: list[Segment] | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return edges (``one``, ``other``) spanning the graph of all pairs within ``max_distance``.

    ``fingerprints`` must be materialized, with distinct longs in its ``fingerprint`` column.
    ``segments`` and ``tile_rows`` partition the work and do not affect the connected components.
    """
    distribute_package(fingerprints.sparkSession)
    n_fingerprints = fingerprints.count()
    segments = segments or choose_segments(n_fingerprints, max_distance)
    target_bits = max((2 * n_fingerprints // tile_rows).bit_length(), _MIN_CELL_BITS)
    cell_bits = min(target_bits, *(segment.bits for segment in segments))
    row_arrays = (
        _build_index_and_probe_rows(i, segment, cell_bits)
        for i, segment in enumerate(segments)
    )

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(
            tile, segments[tile["segment"][0].as_py()], cell_bits, max_distance
        )

    return (
        _salt_skewed_cells(
            fingerprints.select("fingerprint", inline(concat(*row_arrays))), tile_rows
        )
        .groupBy("segment", "cell", "table_salt", "probe_salt")
        .applyInArrow(find_edges, "one long, other long")
    )
