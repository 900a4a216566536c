"""Validate source file lines against the declared schemas and parse them into rows.

The files are comma-separated without quoting, and an empty field means null. Spark's CSV reader
is too permissive for them: it accepts ``+7`` or ``2024-1-5`` and silently drops blank lines. Here a
valid line needs a single regex match; only invalid lines are rechecked for a rejection reason.
"""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from starmart.operators.filters import filter_without_pushdown
from starmart.schemas import RAW_SCHEMAS, TEXT_WIDTH
from starmart.sources.spelling import TYPE_PATTERNS

ACCEPTED = "accepted"
SKIPPED = "skipped"

_LINE_CONTENT_SQL = "if(endswith(line_text, chr(13)), left(line_text, length(line_text) - 1), line_text)"
_LOADABLE_PATTERNS = TYPE_PATTERNS | {"string": f"[^,]{{1,{TEXT_WIDTH}}}"}


def _matches_schema_sql(schema: StructType, type_patterns: dict[str, str]) -> str:
    """Build SQL that checks a line has the schema's fields, each empty or matching its pattern."""
    patterns = (
        type_patterns.get(column.dataType.simpleString(), "[^,]+") for column in schema
    )
    # Atomic groups prevent backtracking, so an invalid line fails as fast as a valid one matches.
    line_pattern = ",".join(f"(?>(?:{pattern}|)(?![^,]))" for pattern in patterns)
    return rf"{_LINE_CONTENT_SQL} RLIKE r'\A{line_pattern}\z'"


def _verdict_sql(schema: StructType) -> str:
    return f"""CASE
        WHEN line_no = 1 OR line_text IN ('', chr(13)) THEN '{SKIPPED}'
        WHEN {_matches_schema_sql(schema, _LOADABLE_PATTERNS)} THEN '{ACCEPTED}'
        WHEN {_matches_schema_sql(schema, TYPE_PATTERNS)} THEN 'too_long'
        WHEN {_matches_schema_sql(schema, {})} THEN 'bad_value'
        ELSE 'field_count' END"""


def with_verdict(lines: DataFrame) -> DataFrame:
    """Add each line's validation result as ``verdict``, in one pass over all sources.

    The value is ``accepted``, ``skipped`` (a header, an empty line or an unknown source) or the
    first applicable rejection reason: ``field_count``, ``bad_value`` or ``too_long``.
    """
    cases = " ".join(
        f"WHEN '{name}' THEN {_verdict_sql(schema)}"
        for name, schema in RAW_SCHEMAS.items()
    )
    return lines.withColumn(
        "verdict", expr(f"CASE source_name {cases} ELSE '{SKIPPED}' END")
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that fail validation, unchanged, each with its rejection ``reason``."""
    rejected = filter_without_pushdown(
        with_verdict(lines), ~col("verdict").isin(ACCEPTED, SKIPPED)
    )
    return rejected.withColumnRenamed("verdict", "reason")


def parse_accepted_lines(lines: DataFrame, source: str) -> DataFrame:
    """Parse a source's accepted lines into typed rows without trimming, repair or deduplication."""
    schema = RAW_SCHEMAS[source]
    cast_exprs = (
        f"try_cast(nullif(get(fields, {index}), '') AS {column.dataType.simpleString()})"
        for index, column in enumerate(schema)
    )
    return (
        lines.filter(
            f"source_name = '{source}' AND line_no != 1 AND {_matches_schema_sql(schema, _LOADABLE_PATTERNS)}"
        )
        .selectExpr(f"explode(array(split({_LINE_CONTENT_SQL}, ','))) AS fields")
        .selectExpr(*cast_exprs)
        .toDF(*schema.names)
    )


class Delivery(Protocol):
    """Interface through which a load reads a batch of source files."""

    def accepted(self, source: str) -> DataFrame:
        """Return one source's accepted lines as typed rows."""

    def rejected(self) -> DataFrame:
        """Return the rejected lines, each with its file name, line number and reason."""

    def file_names(self) -> DataFrame:
        """Return one ``file_name`` row per file."""


@dataclass(frozen=True)
class DeliveredLines:
    """A delivery backed by a DataFrame of numbered lines."""

    lines: DataFrame

    def accepted(self, source: str) -> DataFrame:
        return parse_accepted_lines(self.lines, source)

    def rejected(self) -> DataFrame:
        return rejected_lines(self.lines)

    def file_names(self) -> DataFrame:
        return self.lines.select("file_name").distinct()
