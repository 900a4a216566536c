"""String expressions for normalizing keys, decoding codes and formatting names."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    contains,
    create_map,
    expr,
    greatest,
    lit,
    lower,
    rtrim,
    startswith,
    substr,
    trim,
    try_element_at,
    upper,
    when,
)

# Placeholder for missing or unrecognized source values. Unmatched lookups stay null instead.
UNKNOWN = "n/a"

# The UTF-8 lead byte of most accented Latin letters, when decoded with a DOS code page.
MOJIBAKE_MARKER = "├"


def normalize_key(column: str) -> Column:
    """Normalize a string key so that comparisons ignore case and trailing spaces."""
    return upper(rtrim(column))


def decode(
    column: str, labels: Mapping[str, str], otherwise: Column | None = None
) -> Column:
    """Map codes to labels, ignoring case and outer spaces. ``labels`` keys must be uppercase.

    Unmapped codes and nulls fall back to ``otherwise``, or to ``UNKNOWN`` if that is null too.
    """
    lookup = create_map(*(lit(text) for pair in labels.items() for text in pair))
    label = try_element_at(lookup, upper(trim(column)))
    fallbacks = [] if otherwise is None else [otherwise]
    return coalesce(label, *fallbacks, lit(UNKNOWN))


def strip_prefix(column: str, prefix: str) -> Column:
    """Remove one leading ``prefix``, ignoring case."""
    has_prefix = startswith(lower(column), lit(prefix.lower()))
    return coalesce(when(has_prefix, substr(column, lit(len(prefix) + 1))), column)


def full_name_sql(first: str = "first_name", last: str = "last_name") -> str:
    """Build SQL joining first and last name with a space, treating nulls as empty strings."""
    return f"concat(coalesce({first}, ''), ' ', coalesce({last}, ''))"


def full_name(first: str = "first_name", last: str = "last_name") -> Column:
    """Return ``full_name_sql`` as a Column."""
    return expr(full_name_sql(first, last))


def has_untrimmed_spaces(*columns: str) -> Column:
    """Check whether any column has leading or trailing spaces; never null."""
    return greatest(lit(False), *(col(column) != trim(column) for column in columns))


def has_mojibake(*columns: str) -> Column:
    """Check whether any column contains UTF-8 text decoded with the wrong code page; never null."""
    marker = lit(MOJIBAKE_MARKER)
    return greatest(lit(False), *(contains(column, marker) for column in columns))
