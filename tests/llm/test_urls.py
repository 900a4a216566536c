"""Tests for URL rules against a brute-force reference, and DigestArray under forced hash collisions."""

from itertools import product

import pytest

from starmart.llm import digest_array
from starmart.llm.digest_array import DigestArray
from starmart.llm.queries import URL_RULES
from starmart.llm.urls import MAX_ARRAY_BYTES, apply_url_rules
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, create_df

RULE_SCHEMA = "host string, path string, verdict string"
RULES = [
    *URL_RULES,
    ("Spam.Example.ORG", None, "block"),
    ("org", "/é", "allow"),
    ("org", "/é", "block"),
    ("a.net", "/e", "allow"),
    (None, "/", "block"),
    ("net", "/", None),
]
HOSTS = "com example.com WWW.Example.com x.www.example.com badexample.com example.com:80".split()
HOSTS += ["", ".net", "a.net", "net.", "spam.example.org", "É.org", "a." * 5000 + "net"]
URL_SUFFIXES = [
    "",
    "/",
    "/en",
    "/en/",
    "/EN/",
    "/es/1?x=/fr/",
    "?/es/",
    "#/",
    "/été",
    "/fr/" + "x" * 9000,
]
URLS = [f"https://{host}{suffix}" for host, suffix in product(HOSTS, URL_SUFFIXES)]
URLS += [None, None, "", "example.com/en/", "a://net/es/://com/", "://com/\nx"]


def reference_verdict(url: str | None) -> tuple:
    host_and_path = (url or "").partition("://")[2].split("?")[0].split("#")[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        (len(rule_host + (prefix or "")), verdict, rule_host.lower() + (prefix or ""))
        for rule_host, prefix, verdict in RULES
        if rule_host and verdict
        if f".{host}".endswith(f".{rule_host.lower()}")
        and path.startswith(prefix or "")
    ]
    _, verdict, rule = max(matching_rules, default=(0, "allow", None))
    return host, path, rule, verdict


@pytest.mark.parametrize("max_array_bytes", [MAX_ARRAY_BYTES, 0])
def test_longest_matching_rule_takes_precedence(spark, max_array_bytes):
    pages = with_conflicting_columns(
        create_df(spark, "url string", zip(URLS)), "host", "rule", "key"
    )
    result_df = apply_url_rules(
        pages, create_df(spark, RULE_SCHEMA, RULES), max_array_bytes=max_array_bytes
    )
    assert_same_rows(
        result_df.select("url", "key", "host", "path", "rule", "verdict"),
        [(url, "mine", *reference_verdict(url)) for url in URLS],
    )


@pytest.mark.parametrize(
    "digest_mask, mounted", [(-1, True), (0b1111, True), (-1, False)]
)
def test_lookups_are_exact_despite_hash_collisions(
    spark, monkeypatch, digest_mask, mounted
):
    monkeypatch.setattr(digest_array, "_is_mounted", lambda uri: mounted)
    entries = {f"clé{i}": str(i) for i in range(0, 600, 2)}
    entries_df = create_df(spark, "key string, value string", entries.items())
    array = DigestArray.build(entries_df, shard_bytes=3000, digest_mask=digest_mask)
    assert len(array.files) > 1
    assert array.get_all([f"clé{i}" for i in range(600)]) == entries


def test_handles_empty_rules_or_pages(spark):
    pages = create_df(spark, "url string", [("http://a/b",)])
    empty_rules = create_df(spark, RULE_SCHEMA, [])
    assert apply_url_rules(pages, empty_rules, default="block").first()[1:] == (
        "a",
        "/b",
        None,
        "block",
    )
    assert (
        apply_url_rules(pages.limit(0), create_df(spark, RULE_SCHEMA, RULES)).collect()
        == []
    )
