"""Allow or block URLs using host and path rules stored in a sorted digest array.

The array has two kinds of entry: a host maps to the path lengths of its rules, and a host plus path
maps to a verdict. For each URL, the host and its parent domains are looked up first, followed by
only the path prefixes that a rule could match. Keys use ``?`` to separate host and path because it
cannot appear in a host.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    isnotnull,
    left,
    lit,
    regexp_extract,
    replace,
    right,
    size,
    split,
    struct,
    transform,
)

from starmart.llm.columns import (
    lower_ascii,
    temp_column_name,
    sanitize_text,
    with_struct_fields,
)
from starmart.llm.digest_array import DigestArray, compute_size_bytes
from starmart.llm.workers import make_text_udf
from starmart.operators.joins import join_lookup
from starmart.session import force_skew_join_optimisation
from starmart.storage import scratch

ALLOW, BLOCK = "allow", "block"

# Size limit for the array that each executor memory-maps; enough for about 50 million hosts.
MAX_ARRAY_BYTES = 4 * 1024**3

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_DECISION_TYPE = pa.struct({"rule": pa.string(), "verdict": pa.string()})


def _build_lookup_entries(rules: DataFrame) -> DataFrame:
    verdicts = (
        rules.filter(isnotnull("host") & col("verdict").isin(ALLOW, BLOCK))
        .groupBy(
            lower_ascii(sanitize_text("host")).alias("host"),
            sanitize_text("path").alias("path"),
        )
        .agg(F.max("verdict").alias("value"))
        .filter(~col("host").contains("?"))
    )
    path_lengths = array_join(collect_set(F.length("path").cast("string")), ",")
    path_entries = verdicts.select(concat_ws("?", "host", "path").alias("key"), "value")
    return path_entries.union(verdicts.groupBy("host").agg(path_lengths))


def _get_domain_suffixes(host: str, max_key_length: int) -> list[str]:
    """Return the host and its parent domains, excluding any longer than ``max_key_length``."""
    labels = f".{host}"[-max_key_length - 1 :].split(".")
    return [".".join(labels[start:]) for start in range(1, len(labels))]


def _match_rules_by_lookup(
    array: DigestArray, longest: int, paths: pa.Array, hosts: pa.Array
) -> pa.Array:
    domains = {
        host: _get_domain_suffixes(host, longest) for host in hosts.unique().to_pylist()
    }
    host_entries = array.get_all(list(set().union(*domains.values())))
    lengths = {
        domain: list(map(int, value.split(",")))
        for domain, value in host_entries.items()
    }
    candidates = [
        [
            f"{domain}?{path[:length]}"
            for domain in domains[host]
            for length in lengths.get(domain, ())
        ]
        for host, path in zip(hosts.to_pylist(), paths.to_pylist())
    ]
    verdicts = array.get_all(list(set().union(*candidates)))

    def select_best_match(keys: list[str]) -> tuple:
        matches = [(len(key), verdicts[key], key) for key in keys if key in verdicts]
        _, verdict, key = max(matches, default=(0, None, None))
        return key and key.replace("?", "", 1), verdict

    return pa.array(list(map(select_best_match, candidates)), _DECISION_TYPE)


def _match_rules_by_join(
    urls: DataFrame, entries: DataFrame, longest: int
) -> DataFrame:
    """Run both lookups as shuffle joins, for rule sets too large to copy to every executor."""
    labels = split(right(concat(lit("."), "host"), lit(longest + 1)), r"\.")
    domains = transform(
        F.slice(labels, 2, size(labels)),
        lambda _, i: array_join(F.slice(labels, i + 2, size(labels)), "."),
    )
    join_key = temp_column_name()
    prefix = left("path", col("length").cast("int"))
    best_match = F.max(struct(F.length("key"), "value", "key"))
    matches = (
        urls.select("host", "path")
        .distinct()
        .withColumn("key", explode(domains))
        .join(entries, "key")
        .select("host", "path", "key", explode(split("value", ",")).alias("length"))
        .withColumn("key", concat_ws("?", "key", prefix))
        .join(entries, "key")
        .groupBy(concat("host", "path").alias(join_key))
        .agg(
            replace(best_match["key"], lit("?")).alias("rule"),
            best_match["value"].alias("verdict"),
        )
    )
    keyed_urls = urls.drop(*_DECISION_TYPE.names).withColumn(
        join_key, concat("host", "path")
    )
    force_skew_join_optimisation(urls.sparkSession)
    return join_lookup(keyed_urls, matches, join_key, "left").drop(join_key)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_array_bytes: int = MAX_ARRAY_BYTES,
    url_column: str = "url",
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, the matching ``rule`` if any, and the ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A rule matches its
    host and all subdomains if its path is a prefix of the URL's path. The longest rule takes
    precedence, and ``block`` wins ties. A null rule path matches every path; rules without a host
    or a valid verdict are ignored. A URL that is null or has no ``://`` has an empty host and path.

    ``pages`` is not shuffled unless the rules exceed ``max_array_bytes``.
    """
    host, path = (
        regexp_extract(sanitize_text(url_column), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    urls = pages.withColumns({"host": lower_ascii(host), "path": path})
    entries = scratch.stage(_build_lookup_entries(rules))
    max_key_length = entries.agg(F.max(F.length("key"))).first()[0] or 0
    if compute_size_bytes(entries) <= max_array_bytes:
        match_rules = partial(
            _match_rules_by_lookup, DigestArray.build(entries), max_key_length
        )
        match_rules_udf = make_text_udf(pages.sparkSession, match_rules, _DECISION_TYPE)
        result = with_struct_fields(urls, match_rules_udf("path", "host"))
    else:
        result = _match_rules_by_join(urls, entries, max_key_length)
    return result.withColumn("verdict", coalesce("verdict", lit(default)))
