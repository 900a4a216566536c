"""Named queries over a folder with ``documents``, ``benchmark``, ``pages`` and ``conversations``.

Each query applies an operator to a full table and reports the results as flat columns. Token ids
and spans are reported as checksums, so two runs can be compared without transferring the content.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from starmart.llm import (
    chat,
    decontamination,
    packing,
    pii,
    quality,
    records,
    secret_scan,
    simhash,
    urls,
)
from starmart.storage import scratch

PACKING_END_ID = 0
RECORD_END_ID = 2
URL_RULES = (
    ("com", "/", urls.ALLOW),
    ("example.com", "/en/", urls.BLOCK),
    ("www.example.com", "/en/", urls.ALLOW),
    ("net", "/es/", urls.BLOCK),
    ("net", "/fr/", urls.BLOCK),
)


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{location}/{name}.parquet")


def _count_spans(spans: Column, field: str, value: str) -> Column:
    return (
        size(F.filter(spans, lambda span: span[field] == value))
        .cast("long")
        .alias(f"n_{value}")
    )


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(formatted, ",")


def _span_summary_columns(
    spans: Column, base_spans: Column, kinds: Sequence[str]
) -> list[Column]:
    """Build columns for base span counts by kind, the base span checksum and the full span list."""
    return [
        *(_count_spans(base_spans, "kind", kind) for kind in kinds),
        sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(spans).alias("spans"),
    ]


def benchmark_contamination(spark: SparkSession, location: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    docs, items = (
        read_table(spark, location, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Report each document's basic measures, a short-or-repetitive flag and whether it is kept."""
    docs = read_table(spark, location, "documents")
    report_measures = (
        quality.n_words,
        quality.word_chars,
        quality.n_symbols,
        quality.n_dup_lines,
        quality.n_repeat_words,
    )
    is_short, is_repetitive = (
        rule.rejects(lambda measure: col(measure.__name__))
        for rule in (quality.TOO_SHORT, quality.REPEATED_PASSAGES)
    )
    return quality.apply_quality_rules(
        docs, quality.plan_cascade(docs), report_measures
    ).select(
        "doc_id",
        *(measure.__name__ for measure in report_measures),
        (is_short | is_repetitive).alias("base_failed"),
        "kept",
    )


def near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Report each document's SimHash and the first document in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, location, "documents")
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def packed_pieces(spark: SparkSession, location: str) -> DataFrame:
    """Report the position of each document piece in the packed training sequences."""
    sequences = packing.pack(read_table(spark, location, "documents"), PACKING_END_ID)
    return packing.explode_pieces(sequences).drop("ids")


def token_records(spark: SparkSession, location: str) -> DataFrame:
    """Write all documents as binary records of token ids, then read back and summarize them."""
    output_dir = scratch.create_scratch_folder(spark, "records").path
    records.write_records(
        read_table(spark, location, "documents"), output_dir, RECORD_END_ID
    )
    stored_records = records.read_records(spark, output_dir)
    return stored_records.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def personal_data(spark: SparkSession, location: str) -> DataFrame:
    """Report the PII that the regexes and the tagger detect in each document."""
    detections = pii.detect_pii(read_table(spark, location, "documents"))
    spans = col("personal_data")
    base_spans = F.filter(spans, lambda span: span["base"])
    return detections.select(
        "doc_id", *_span_summary_columns(spans, base_spans, pii.BASE_KINDS)
    )


def secret_findings(spark: SparkSession, location: str) -> DataFrame:
    """Report credentials per document, treating sources as owners and documents as repositories."""
    docs = read_table(spark, location, "documents")
    spans = col("secrets")
    base_spans = F.filter(
        spans, lambda span: span["kind"].isin(*secret_scan.BASE_KINDS)
    )
    return secret_scan.scan_secrets(docs, owner="source", repository="doc_id").select(
        "doc_id",
        *_span_summary_columns(spans, base_spans, secret_scan.BASE_KINDS),
        *(
            _count_spans(spans, "verdict", verdict)
            for verdict in ("live", "shared", "example", "placeholder")
        ),
    )


def url_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Report whether each page's URL is allowed or blocked, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    evaluated = urls.apply_url_rules(read_table(spark, location, "pages"), rules)
    return evaluated.select("page_id", "host", "path", "rule", "verdict")


def chat_perspectives(spark: SparkSession, location: str) -> DataFrame:
    """Render conversations as training text and loss masks from each participant's perspective."""
    return chat.render_perspectives(read_table(spark, location, "conversations"))
