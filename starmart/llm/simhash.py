"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002)."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, struct, xxhash64
from xxhash import xxh64_intdigest

from starmart.llm.columns import temp_column_name, sanitize_text
from starmart.llm.hamming import find_spanning_edges
from starmart.llm.workers import encode_utf8, make_text_udf
from starmart.operators.components import connected_components
from starmart.operators.joins import join_lookup
from starmart.session import force_skew_join_optimisation
from starmart.storage import scratch

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# Bit votes are summed as uint16, so limit the shingles per batch to avoid overflow.
_MAX_VOTES_PER_BATCH = 2**16 - 1


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash: the strict bitwise majority of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, A-Z is lowercased, and repeated shingles count each time.
    A text with too few words forms a single shingle; a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(islice(words, i, None) for i in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _MAX_VOTES_PER_BATCH):
        bits = np.unpackbits(
            hashes[start : start + _MAX_VOTES_PER_BATCH].view(np.uint8)
        )
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * votes > len(hashes)).view("<i8")[0])


def _fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    return pa.array(
        [fingerprint(text, shingle_words) for text in encode_utf8(texts)], pa.int64()
    )


def _cluster_fingerprints(
    docs: DataFrame, member: Column, shingle_words: int, max_distance: int, text: str
) -> tuple[DataFrame, DataFrame]:
    """Map each ``member`` to its fingerprint, and each fingerprint to its component's min member.

    Texts are read once. Only distinct fingerprints are compared, so duplicates add no search cost.
    """
    spark = docs.sparkSession
    force_skew_join_optimisation(spark)
    simhash_udf = make_text_udf(
        spark, partial(_fingerprints, shingle_words), pa.int64()
    )
    members = scratch.stage(
        docs.select(
            member.alias("member"),
            simhash_udf(sanitize_text(text)).alias("fingerprint"),
        )
    )
    nodes = scratch.stage(
        members.groupBy("fingerprint").agg(F.min("member").alias("first"))
    )
    edges = find_spanning_edges(nodes.select("fingerprint"), max_distance)
    roots = connected_components(edges, "one", "other").withColumnRenamed(
        "node", "fingerprint"
    )
    labelled_nodes = nodes.join(roots, "fingerprint", "left")
    labelled_nodes = labelled_nodes.withColumn("root", coalesce("root", "fingerprint"))
    min_members = labelled_nodes.groupBy("root").agg(F.min("first").alias("least"))
    return members, join_lookup(labelled_nodes, min_members, "root").select(
        "fingerprint", "least"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` (as a long) and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and each component's id is
    its minimum key. Texts with no words are clustered like any others. Rows with duplicate or null
    keys are handled individually; a component's id is null only if all of its keys are null.
    """
    members, components = _cluster_fingerprints(
        docs, col(key), shingle_words, max_distance, text
    )
    return join_lookup(members, components, "fingerprint").select(
        col("member").alias(key), "fingerprint", col("least").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one unmodified row per component, choosing the smallest key (nulls last)."""
    digest = xxhash64(sanitize_text(text)).alias("digest")
    member = struct(isnull(key).alias("unkeyed"), col(key).alias("key"), digest)
    members, components = _cluster_fingerprints(
        docs, member, shingle_words, max_distance, text
    )
    member_col = temp_column_name()
    row_number_col = temp_column_name()
    duplicates = scratch.stage(
        join_lookup(members, components, "fingerprint")
        .groupBy(col("member").alias(member_col), expr("member = least AS is_kept"))
        .count()
        .filter("NOT is_kept OR count > 1")
    )
    deduped = docs.withColumn(member_col, member).join(
        duplicates.filter("NOT is_kept"), member_col, "left_anti"
    )
    if not duplicates.filter("is_kept").isEmpty():
        # Some retained rows share both key and text; deduplicating them requires a second shuffle.
        row_number = F.row_number().over(
            Window.partitionBy(member_col).orderBy(member_col)
        )
        deduped = deduped.withColumn(row_number_col, row_number).filter(
            col(row_number_col) == 1
        )
    return deduped.drop(member_col, row_number_col)
