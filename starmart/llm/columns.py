"""Column expressions shared across operators. All of them run inside the JVM."""

import uuid
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    get,
    length,
    lit,
    make_valid_utf8,
    nvl,
    regexp_extract_all,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
    zip_with,
)


def sanitize_text(column: str) -> Column:
    """Coerce a text column to valid UTF-8 and replace nulls with empty strings."""
    return coalesce(make_valid_utf8(column), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def temp_column_name() -> str:
    """Generate a unique temporary column name to avoid collisions with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Compute a struct once per row and add its fields, replacing columns of the same name."""
    temp_col = temp_column_name()
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, avoiding re-evaluation per array element."""
    return transform(array(value), lambda x: func(x))[0]


def cumulative_sums(numbers: Column) -> Column:
    """Compute the cumulative sums of an array with a prefix scan in O(log n) passes."""

    def add_shifted(sums: Column, power: Column) -> Column:
        step = call_function("shiftleft", lit(1), power)
        return transform(
            sums, lambda total, i: total + nvl(get(sums, i - step), lit(0))
        )

    def scan(values: Column) -> Column:
        powers = sequence(lit(0), length(F.bin(size(values))) - 1)
        return aggregate(powers, values, add_shifted)

    return bind(numbers, scan)


def find_regex_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as ``value``, ``start`` and exclusive ``end``.

    Offsets are in code points, derived from the cumulative lengths of matches and preceding gaps.
    """

    def build_span(value: Column, end: Column) -> Column:
        start = end - length(value)
        return F.struct(value.alias("value"), start.alias("start"), end.alias("end"))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, value: length(gap) + length(value)
        )
        spans = zip_with(matches, cumulative_sums(lengths), build_span)
        return when(size(matches) > 0, spans).otherwise(array())

    return bind(regexp_extract_all(text, lit(pattern), 0), locate_matches)
