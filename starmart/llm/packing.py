"""Pack documents into training sequences of several context sizes.

The method follows Yao et al., "Hierarchical Balance Packing" (2025). Short documents train in
short contexts, where attention is cheap, unless a longer window has spare capacity. Each step
gives all ranks the same number of tokens and nearly the same attention cost.
"""

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, batched, count, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, crc32, inline, substring
from pyspark.sql.pandas.types import from_arrow_schema

from starmart.llm.columns import sanitize_text
from starmart.llm.tokens import ID_TYPE, Encoder, encoder_for, read_tokenizer_definition
from starmart.llm.workers import chunk_slices, distribute_package

# Approximate number of tokens a task packs at a time, which bounds its memory usage.
POOL_TOKENS = 4_000_000

_IDS_PER_PARTITION = 2**33
_PIECE_FIELDS = "doc_id", "start", "length", "doc_tokens", "offset"
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "step_id": pa.int64(),
        "rank": pa.int32(),
        "context": pa.int32(),
        "pieces": pa.list_(pa.struct(dict.fromkeys(_PIECE_FIELDS, pa.int64()))),
        "ids": pa.binary(),
    }
)


@dataclass(frozen=True)
class PackingLayout:
    """The context sizes in ascending order, and the number of ranks per training step."""

    tiers: tuple[int, ...] = (256, 512, 1024)
    ranks: int = 8

    def __post_init__(self):
        if (
            list(self.tiers) != sorted(set(self.tiers))
            or min(self.ranks, *self.tiers) < 1
        ):
            raise ValueError("Tiers must ascend, and tiers and ranks must be positive")


class Piece(NamedTuple):
    """A slice of ``length`` tokens from ``start``. ``document`` is an index into the pool."""

    document: int
    start: int
    length: int


class Window(NamedTuple):
    """The context size and pieces of one training sequence."""

    context: int
    pieces: list[Piece]

    @property
    def attention_cost(self) -> int:
        """The number of attending token pairs, assuming no attention across pieces."""
        return sum(piece.length**2 for piece in self.pieces)


class _UnpackedPieces:
    """Pieces not yet assigned to a window, indexed by length."""

    def __init__(self):
        self.lengths: list[int] = []
        self._pieces: dict[int, list[Piece]] = defaultdict(list)

    def add(self, piece: Piece) -> None:
        if not self._pieces[piece.length]:
            insort(self.lengths, piece.length)
        self._pieces[piece.length].append(piece)

    def take(self, capacity: int) -> Piece:
        """Pop the longest piece that fits or, if none does, split a prefix off the longest."""
        index = bisect_right(self.lengths, capacity) - 1
        piece = self._pieces[self.lengths[index]].pop()
        if not self._pieces[piece.length]:
            del self.lengths[index]
        if piece.length <= capacity:
            return piece
        self.add(Piece(piece.document, piece.start + capacity, piece.length - capacity))
        return piece._replace(length=capacity)


def pack_windows(lengths: Iterable[int], tiers: Sequence[int]) -> list[Window]:
    """Pack documents of the given lengths into windows without dropping any tokens.

    A document first fills whole windows of the longest tier. Its remainder goes to the shortest
    tier that fits it. Tiers are packed longest first: a window takes the longest pieces of its own
    tier, then whole pieces of shorter tiers, and splits a piece only if none fits the space left.
    Only the last window can be partially filled, in which case it uses the longest context size.
    """
    max_context = tiers[-1]
    unpacked = _UnpackedPieces()
    windows = []
    for doc_index, length in enumerate(lengths):
        remainder = length % max_context
        starts = range(0, length - remainder, max_context)
        windows += (
            Window(max_context, [Piece(doc_index, start, max_context)])
            for start in starts
        )
        if remainder:
            unpacked.add(Piece(doc_index, length - remainder, remainder))
    while unpacked.lengths:
        context = capacity = tiers[bisect_left(tiers, unpacked.lengths[-1])]
        pieces = []
        while capacity and unpacked.lengths:
            pieces.append(unpacked.take(capacity))
            capacity -= pieces[-1].length
        windows.append(Window(max_context if capacity else context, pieces))
    return windows


def balance_steps(
    windows: Iterable[Window], layout: PackingLayout
) -> Iterator[list[tuple[int, Window]]]:
    """Group windows by tier and similar attention cost into steps of ``(rank, window)`` pairs.

    Each rank gets as many windows as fit the longest context, in snake order by descending cost.
    """
    sorted_windows = sorted(
        windows, key=lambda window: (-window.context, -window.attention_cost)
    )
    rank_order = [*range(layout.ranks), *reversed(range(layout.ranks))]
    for context, tier_windows in groupby(sorted_windows, lambda window: window.context):
        for step in batched(tier_windows, layout.ranks * (layout.tiers[-1] // context)):
            yield [
                (rank_order[i % len(rank_order)], window)
                for i, window in enumerate(step)
            ]


def _iter_token_pools(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int, pool_tokens: int
) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Yield the keys and token ids of consecutive documents, in pools of about ``pool_tokens``."""
    keys, documents, n_tokens = [], [], 0
    for batch in batches:
        for row_slice in chunk_slices(batch["text"]):
            ids, offsets = encoder.encode(batch["text"][row_slice], end_id)
            for key, document in zip(
                batch["key"][row_slice].to_pylist(), np.split(ids, offsets[1:-1])
            ):
                keys.append(key)
                documents.append(document)
                n_tokens += len(document)
                if n_tokens >= pool_tokens:
                    yield keys, documents
                    keys, documents, n_tokens = [], [], 0
    if keys:
        yield keys, documents


def _serialize_window(
    window: Window, keys: list[int], documents: list[np.ndarray]
) -> tuple[list, bytes]:
    offsets = accumulate((piece.length for piece in window.pieces), initial=0)
    piece_metadata = [
        (keys[doc_index], start, length, len(documents[doc_index]), offset)
        for (doc_index, start, length), offset in zip(window.pieces, offsets)
    ]
    ids = [
        documents[doc_index][start : start + length]
        for doc_index, start, length in window.pieces
    ]
    return piece_metadata, b"".join(ids)


def pack(
    docs: DataFrame,
    end_id: int,
    layout: PackingLayout = PackingLayout(),
    tokenizer_path: str | None = None,
    pool_tokens: int = POOL_TOKENS,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per sequence: id, ``step_id``, ``rank``, ``context``, ``pieces`` and ``ids``.

    ``ids`` holds little-endian 32-bit token ids without padding. Every row of ``docs`` becomes a
    document terminated by ``end_id``, including duplicates and rows with a null integer key or
    null text. Sequence and step ids are unique but not consecutive.

    No shuffle is needed: each task packs its own partition, one pool at a time. Rows are sorted
    within the partition first, so a retried task produces the same sequences.
    """
    distribute_package(docs.sparkSession)
    definition = read_tokenizer_definition(tokenizer_path)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() * _IDS_PER_PARTITION
        sequence_ids = count(first_id)
        step_ids = count(first_id)
        for keys, documents in _iter_token_pools(
            batches, encoder_for(definition), end_id, pool_tokens
        ):
            steps = balance_steps(
                pack_windows(map(len, documents), layout.tiers), layout
            )
            rows = [
                (
                    next(sequence_ids),
                    step_id,
                    rank,
                    window.context,
                    *_serialize_window(window, keys, documents),
                )
                for step, step_id in zip(steps, step_ids)
                for rank, window in step
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, pa.struct(_SEQUENCE_SCHEMA))
            )

    return (
        docs.select(
            col(key).cast("long").alias("key"), sanitize_text(text).alias("text")
        )
        .sortWithinPartitions("key", "text")
        .mapInArrow(pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA))
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its ``ids`` and their checksum."""
    bytes_per_id = ID_TYPE.itemsize
    ids = substring(
        "ids", col("offset") * bytes_per_id + 1, col("length") * bytes_per_id
    )
    return sequences.select("*", inline("pieces")).select(
        *("doc_id", "start", "length", crc32(ids).alias("ids_crc32"), "doc_tokens"),
        *("sequence_id", "offset", "context", "step_id", "rank", ids.alias("ids")),
    )
