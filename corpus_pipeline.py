"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. Its result is written to Parquet and read
back, so losing an executor recomputes at most some tasks of a single stage.

All stages accept text of any length, nulls in any column and empty input. All but the last pass
extra columns through unchanged, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from starmart.llm import decontamination, packing, pii, quality, simhash
from starmart.llm.queries import PACKING_END_ID, read_table
from starmart.storage import scratch


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass every quality rule. Null and empty texts are dropped as too short."""
    return quality.filter_by_quality(docs, quality.plan_cascade(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group.

    Identical rows are kept once, null ids sort last, and texts without words count as duplicates.
    """
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are always kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder labels in every document and recompute ``n_chars``.

    Null text stays null and has a null length. Duplicate rows are redacted identically.
    """
    return pii.redact(docs).withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a training sequence.

    All rows are packed, including duplicates. Null or empty text yields only the end-of-document id.
    """
    return packing.explode_pieces(packing.pack(docs, PACKING_END_ID))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, deleting each output once the next is written."""
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = scratch.create_scratch_folder(spark, name)
        with scratch.cleared_afterwards():
            result = stage(spark, docs, sf_dir)
            result.write.parquet((stage_dir / "rows").path)
        if previous_dir:
            previous_dir.remove()
        docs = spark.read.schema(result.schema).parquet((stage_dir / "rows").path)
        previous_dir = stage_dir
    return docs
