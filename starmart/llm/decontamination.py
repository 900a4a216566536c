"""Detect benchmark contamination by matching word n-grams with a Wu-Manber search.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Documents and
benchmark items are normalized to space-delimited words, so byte matches align with word boundaries.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    collect_list,
    flatten,
    lit,
    nvl,
    sha2,
    sort_array,
    struct,
)

from starmart.llm.columns import temp_column_name, sanitize_text, with_struct_fields
from starmart.llm.workers import encode_utf8, make_text_udf
from starmart.llm.wu_manber import WuManber
from starmart.operators.joins import join_lookup
from starmart.session import force_skew_join_optimisation
from starmart.storage import scratch

WINDOW_WORDS = 10

# Maximum total size of the n-grams broadcast and searched for in one pass.
BLOCK_BYTES = 64 * 1024**2

_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
).lower()
_HITS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "hit_words": pa.list_(pa.int32()),
        "item_ids": pa.list_(pa.string()),
    }
)


def _split_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _join_words(words: list[bytes]) -> bytes:
    return b" %b " % b" ".join(words)


class _BenchmarkBlock:
    """A searchable block of benchmark n-grams and their source item ids."""

    def __init__(self, ngrams: list[bytes], item_ids: list[str]):
        self.search = WuManber(ngrams)
        self.item_ids = item_ids

    def hits(self, texts: pa.Array) -> pa.Array:
        """Search a batch in one pass. The double space between texts blocks cross-text matches."""
        normalized_texts, n_words = [], []
        for words in map(_split_words, encode_utf8(texts)):
            normalized_texts.append(_join_words(words))
            n_words.append(len(words))
        buffer = b"".join(normalized_texts)
        space_offsets = np.flatnonzero(np.frombuffer(buffer, np.uint8) == ord(" "))
        row_starts = space_offsets.searchsorted(
            np.cumsum([0, *map(len, normalized_texts)])
        )

        is_hit = np.zeros(len(space_offsets), bool)
        ids_by_row = defaultdict(set)
        for start, pattern_idx in self.search.find(buffer):
            word_idx = space_offsets.searchsorted(start)
            is_hit[
                word_idx : word_idx + self.search.patterns[pattern_idx].count(b" ") - 1
            ] = True
            ids_by_row[row_starts.searchsorted(word_idx, "right") - 1].add(
                self.item_ids[pattern_idx]
            )

        rows = [(count, [], []) for count in n_words]
        for row_idx, item_ids in ids_by_row.items():
            hit_words = np.flatnonzero(
                is_hit[row_starts[row_idx] : row_starts[row_idx + 1]]
            )
            rows[row_idx] = n_words[row_idx], hit_words.tolist(), sorted(item_ids)
        return pa.array(rows, _HITS_TYPE)


def _iter_benchmark_blocks(
    items: Iterable[tuple[str, str]], window_words: int, block_bytes: int
) -> Iterator[tuple[_BenchmarkBlock, bool]]:
    """Batch the items' n-grams into size-limited blocks, yielding ``(block, is_last)`` pairs."""
    ngrams, item_ids, size = [], [], 0
    for item_id, text in items:
        words = _split_words(text.encode())
        starts = range(max(len(words) - window_words + 1, 1) if words else 0)
        for ngram in {
            _join_words(words[start : start + window_words]) for start in starts
        }:
            if ngrams and size + len(ngram) > block_bytes:
                yield _BenchmarkBlock(ngrams, item_ids), False
                ngrams, item_ids, size = [], [], 0
            ngrams.append(ngram)
            item_ids.append(item_id)
            size += len(ngram)
    yield _BenchmarkBlock(ngrams, item_ids), True


def _search_block(docs: DataFrame, block: _BenchmarkBlock, text: str) -> Column:
    broadcast = docs.sparkSession.sparkContext.broadcast(block)
    search_udf = make_text_udf(
        docs.sparkSession, lambda texts: broadcast.value.hits(texts), _HITS_TYPE
    )
    # Mark the UDF nondeterministic so that filtering on its result does not evaluate it twice.
    return search_udf.asNondeterministic()(sanitize_text(text))


def _with_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    hits_col: str,
    window_words: int,
    block_bytes: int,
    text: str,
) -> DataFrame:
    """Add a struct column of hits. All but the last block's hits are staged by text digest."""
    items = benchmark.select(
        nvl(col("item_id").cast("string"), lit("")), sanitize_text("text")
    )
    digest = sha2(sanitize_text(text), 256)
    staged_hits = []
    for block, is_last in _iter_benchmark_blocks(
        items.toLocalIterator(), window_words, block_bytes
    ):
        annotated = docs.withColumn(hits_col, _search_block(docs, block, text))
        if not is_last:
            block_hits = annotated.select(digest.alias("digest"), f"{hits_col}.*")
            staged_hits.append(
                scratch.stage(block_hits.filter("size(hit_words) > 0").distinct())
            )
    if not staged_hits:
        return annotated

    join_key = temp_column_name()
    prior_col = temp_column_name()
    fields = ("hit_words", "item_ids")
    prior_hits = struct(
        *(flatten(collect_list(field)).alias(field) for field in fields)
    )
    by_digest = reduce(DataFrame.union, staged_hits).groupBy(
        col("digest").alias(join_key)
    )
    force_skew_join_optimisation(docs.sparkSession)
    keyed = annotated.withColumn(join_key, digest)
    hits = col(hits_col)
    joined = join_lookup(
        keyed, by_digest.agg(prior_hits.alias(prior_col)), join_key, "left"
    )
    for field in fields:
        merged = array_union(col(hits_col)[field], nvl(col(prior_col)[field], array()))
        hits = hits.withField(field, sort_array(merged))
    return joined.withColumn(hits_col, hits).drop(join_key, prior_col)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
    text: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` and ``item_ids`` to each document.

    ``benchmark`` has ``item_id`` and ``text`` columns. Items are split into n-grams of
    ``window_words`` words; a shorter item is a single n-gram, and an item without words has none.
    ``hit_words`` holds the zero-based positions of words covered by any matching n-gram.
    ``item_ids`` holds the matched ids as sorted distinct strings, with null as the empty string.

    The documents are not shuffled if the n-grams fit into ``block_bytes``. A larger benchmark
    takes one pass over the documents per block and gives the same result.
    """
    hits_col = temp_column_name()
    annotated = _with_hits(docs, benchmark, hits_col, window_words, block_bytes, text)
    return with_struct_fields(annotated, col(hits_col)).drop(hits_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
    text: str = "text",
) -> DataFrame:
    """Drop documents with any ``find_contamination`` hits, leaving other rows unchanged."""
    hits_col = temp_column_name()
    annotated = _with_hits(docs, benchmark, hits_col, window_words, block_bytes, text)
    return annotated.filter(F.size(col(hits_col)["hit_words"]) == 0).drop(hits_col)
