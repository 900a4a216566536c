"""Detect credentials and distinguish leaks from examples by how widely they occur.

A tutorial key appears under many owners, while a leaked key has a single owner, however often that
owner has copied it. Candidates are therefore hashed, and distinct repositories and owners are
counted per hash across the corpus. Only built-in expressions are used, and only hashes are stored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    collect_list,
    concat,
    count,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from starmart.llm.columns import bind, find_regex_matches, sanitize_text
from starmart.operators.joins import join_lookup
from starmart.session import force_skew_join_optimisation
from starmart.storage import scratch

EXAMPLE_OWNERS = 3
EXAMPLE_REPOSITORIES = 5

_ASSIGNMENT_PREFIX = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
)
_MIN_VALUE_LENGTH = 6
_VENDOR_PREFIXES = "gh[oprsu]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|AIza"
_KEY_LABEL = "(?:[A-Z]+ )?PRIVATE KEY(?: BLOCK)?-----"

# Maps each kind to its match pattern and a pattern for the non-credential text to strip from it.
# Base kinds are always reported; other kinds are reported only if they look like a leak.
_BASE_PATTERNS = {
    "assign": (rf"{_ASSIGNMENT_PREFIX}[A-Za-z0-9+/_.=-]+", f"^{_ASSIGNMENT_PREFIX}"),
    "access": (r"AKIA[A-Z0-9]{16,}", None),
    "hex": (r"[0-9a-f]{24,}", None),
}
_PATTERNS = _BASE_PATTERNS | {
    "vendor": (rf"(?<!\w)(?:{_VENDOR_PREFIXES})[\w-]{{20,}}", None),
    "bearer": (r"Bearer [\w.~+/-]{20,}=*", "^Bearer "),
    "login": (r"://[^\s:/@]+:[^\s/@]+(?=@)", "^://[^:]+:"),
    "jwt": (r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}", None),
    "private_key": (
        rf"-----BEGIN {_KEY_LABEL}(?:[^-]++|-(?!----))++-----END {_KEY_LABEL}",
        r"-----[A-Z ]+-----|\s|\\[nr]",
    ),
}
BASE_KINDS = tuple(_BASE_PATTERNS)

# Words and character sequences commonly used in placeholder credentials.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|change_?me|placeholder|your|passw|secret|123456|(.)\1{4}"
)
_MIN_DISTINCT_CHARS = 6

# Longer values, such as private keys, can match the placeholder pattern by chance or by format.
_MAX_PLACEHOLDER_LENGTH = 100


def _find_candidates_by_kind(text: Column, kind: str) -> Column:
    pattern, strip_pattern = _PATTERNS[kind]

    def extract_credential(match: Column) -> Column:
        return (
            regexp_replace(match["value"], strip_pattern, "")
            if strip_pattern
            else match["value"]
        )

    def build_candidate(match: Column) -> Column:
        value = extract_credential(match)
        has_enough_distinct_chars = (
            size(array_distinct(split(value, ""))) >= _MIN_DISTINCT_CHARS
        )
        is_placeholder = (length(value) <= _MAX_PLACEHOLDER_LENGTH) & value.rlike(
            _PLACEHOLDER_PATTERN
        )
        return struct(
            match["start"].alias("start"),
            lit(list(_PATTERNS).index(kind)).alias("kind_number"),
            lit(kind).alias("kind"),
            match["end"].alias("end"),
            sha2(value, 256).alias("digest"),
            (has_enough_distinct_chars & ~is_placeholder).alias("looks_live"),
        )

    def is_long_enough(match: Column) -> Column:
        return length(extract_credential(match)) >= _MIN_VALUE_LENGTH

    return transform(
        F.filter(find_regex_matches(text, pattern), is_long_enough), build_candidate
    )


def find_secret_candidates(text: Column) -> Column:
    """Return the candidate credentials in a text, each with its span, hash and ``looks_live``."""
    return bind(
        text,
        lambda col: concat(
            *(_find_candidates_by_kind(col, kind) for kind in _PATTERNS)
        ),
    )


def count_owners_and_repositories(candidates: DataFrame) -> DataFrame:
    """Count the distinct repositories and owners for each ``digest``.

    Each step pre-aggregates before the shuffle, so common keys and large owners do not cause skew.
    """
    return (
        candidates.select("digest", "owner", "repository")
        .distinct()
        .groupBy("digest", "owner")
        .count()
        .groupBy("digest")
        .agg(F.sum("count").alias("n_repositories"), count("*").alias("n_owners"))
    )


def scan_secrets(
    docs: DataFrame,
    owner: str,
    repository: str,
    example_owners: int = EXAMPLE_OWNERS,
    example_repositories: int = EXAMPLE_REPOSITORIES,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``key`` and its detected ``secrets``, ordered by start and then by kind.

    Each secret has a ``kind``, a ``start`` and an exclusive ``end`` in code points, a ``digest``,
    ``n_repositories``, ``n_owners`` and a ``verdict``, set by the first rule that matches:

    - ``example``: meets both the ``example_owners`` and ``example_repositories`` thresholds;
    - ``placeholder``: has few distinct characters, or is short and matches a placeholder pattern;
    - ``live``: has a single owner;
    - ``shared``: looks real but has multiple owners, and needs manual review.

    Null owners count as one owner, and an owner's null repositories as one repository. Duplicate
    rows each get a result but do not affect the counts. Null or empty text yields no secrets.
    """
    force_skew_join_optimisation(docs.sparkSession)
    scanned = scratch.stage(
        docs.select(
            monotonically_increasing_id().alias("row"),
            F.col(key).alias("key"),
            F.col(owner).alias("owner"),
            F.col(repository).alias("repository"),
            find_secret_candidates(sanitize_text(text)).alias("candidates"),
        )
    )
    candidates = scanned.select(
        "row", "key", "owner", "repository", inline("candidates")
    )
    n_owners = F.col("n_owners")
    n_repositories = F.col("n_repositories")
    verdict = (
        when(
            (n_owners >= example_owners) & (n_repositories >= example_repositories),
            "example",
        )
        .when(~F.col("looks_live"), "placeholder")
        .when(n_owners == 1, "live")
        .otherwise("shared")
    )
    fields = (
        "kind",
        "start",
        "end",
        "digest",
        n_repositories,
        n_owners,
        verdict.alias("verdict"),
    )
    sortable_secret = struct("start", "kind_number", struct(*fields).alias("secret"))
    is_reported = F.col("kind").isin(*BASE_KINDS) | verdict.isin("live", "shared")
    sorted_secrets = sort_array(collect_list(when(is_reported, sortable_secret)))
    classified = (
        join_lookup(candidates, count_owners_and_repositories(candidates), "digest")
        .groupBy("row", "key")
        .agg(sorted_secrets["secret"].alias("secrets"))
    )
    without_candidates = scanned.filter(size("candidates") == 0).select(
        "row", "key", array()
    )
    return classified.union(without_candidates).select(
        F.col("key").alias(key), "secrets"
    )
