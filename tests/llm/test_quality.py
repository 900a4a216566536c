"""Tests for quality metrics against a Python reference, rule ordering and short-circuiting."""

import re
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    length,
    md5,
    raise_error,
    when,
)

from starmart.llm import quality, queries
from starmart.llm.quality import (
    RULES,
    Rule,
    Step,
    apply_quality_rules,
    filter_by_quality,
    order_rules,
    plan_cascade,
)
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, create_df

DEFAULT_ORDER_STEPS = [Step(rule, 0, 0) for rule in RULES]
METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_metrics(text: str) -> tuple:
    words = tuple(re.findall(quality.WORD_PATTERN, text))
    lines = [line for line in text.split("\n") if re.search(quality.WORD_PATTERN, line)]
    ngrams = [words[i : i + 8] for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference(spark, odd_rows):
    rows = odd_rows + [
        (40, "a b c d e f g h x a b c d e f g h"),
        (41, "a b c d e f g h x a B c d e f g h"),
        (42, "a " * 8),
        (43, "a " * 9),
        (44, "x\n \n \nx\nx\r\n\nx\n<b>#1</b> 5% & $"),
        (
            45,
            f"{generate_text(30, 1)} and {generate_text(12, 1)} or {generate_text(20, 2)} {generate_text(9, 1)}",
        ),
        (46, f"{generate_text(200_000, 3)} {generate_text(50_000, 3)}"),
    ]
    docs = with_conflicting_columns(
        create_df(spark, "doc_id long, text string", rows), "n_words", "kept"
    )
    result_df = apply_quality_rules(
        docs, DEFAULT_ORDER_STEPS, [getattr(quality, name) for name in METRIC_COLUMNS]
    )
    expected = [(doc_id, *reference_metrics(text or "")) for doc_id, text in rows]
    assert_same_rows(result_df.select("doc_id", *METRIC_COLUMNS), expected)


def test_low_quality_texts_are_rejected_by_expected_rule(spark):
    words = generate_text(60, 1).split()
    cases = [
        (generate_text(20, 1), None),
        (generate_text(19, 1), "too_short"),
        (None, "too_short"),
        (f"{generate_text(15, 1)} {generate_text(70, 2)} {generate_text(15, 1)}", None),
        (
            f"{generate_text(15, 1)} {generate_text(69, 2)} {generate_text(15, 1)}",
            "repeated_passages",
        ),
        ("\nHome\n".join(words), "repeated_lines"),
        (" ".join(f"{word} {word}" for word in words), "doubled_words"),
        (" | ".join(words), "symbols"),
        (generate_text(60, 1).upper(), "shouting"),
        (" ".join(word * 9 for word in words), "word_length"),
        # The insults are synthetic test data.
        (f"{generate_text(397, 1)} Stupid idiots!", "insults"),
        (f"{generate_text(398, 1)} Stupid idiots!", None),
        (f'{generate_text(30, 1)} (sCUM) "LOSERS",', "insults"),
        (f"Trash {generate_text(30, 1)} trash, more trash", None),
        (f"{generate_text(30, 1)} closer oxymoron stupidité idiotä", None),
    ]
    docs = create_df(spark, "text string, expected string", cases)
    assert_same_rows(
        apply_quality_rules(docs, DEFAULT_ORDER_STEPS).select("text", "rejected_by"),
        cases,
    )
    passing_rows = [(*case, "mine", "mine") for case in cases if case[1] is None]
    assert_same_rows(
        filter_by_quality(
            with_conflicting_columns(docs, "rejected_by"), DEFAULT_ORDER_STEPS[::-1]
        ),
        passing_rows,
    )


def test_orders_rules_by_marginal_rejections_per_cost():
    rules = [Rule(name, quality.n_words) for name in ("slow", "echo", "cheap", "rare")]
    costs = [100, 2, 1, 1]
    outcomes = [
        Row(
            rejects=rejects,
            texts=n_texts,
            nanoseconds=[n_texts * cost for cost in costs],
        )
        for rejects, n_texts in [
            ([False, True, True, False], 20),
            ([True, False, False, False], 40),
            ([False, False, False, True], 2),
            ([False, False, False, False], 38),
        ]
    ]
    cascade = order_rules(rules, outcomes)
    assert [step.rule.name for step in cascade] == ["cheap", "rare", "slow", "echo"]
    assert cascade[0][1:] == (0.2, 1) and cascade[2][1:] == (40 / 78, 100)


def test_plan_cascade_measures_rule_costs_on_sample(spark):
    def slow_word_count(text, words):
        digest = aggregate(array_repeat(text, 5000), text, lambda acc, _: md5(acc))
        return F.size(words) + length(digest) - 32

    rules = [
        Rule("slow", slow_word_count, least=20),
        Rule("fast", quality.n_words, least=20),
    ]
    docs = create_df(
        spark, "text string", [(generate_text(size, size),) for size in range(40)]
    )
    first, second = plan_cascade(docs, rules)
    assert (first.rule.name, first.rejected_share, second.rejected_share) == (
        "fast",
        0.5,
        0,
    )


def test_cascade_short_circuits_after_rejection(spark):
    def raise_on_short_text(text, words):
        return when(F.size(words) < 20, raise_error("evaluated")).otherwise(1)

    cascade = [
        Step(quality.TOO_SHORT, 0, 0),
        Step(Rule("trap", raise_on_short_text, least=0), 0, 0),
    ]
    docs = create_df(spark, "text string", [("short",), (generate_text(30, 1),)])
    assert [row.kept for row in apply_quality_rules(docs, cascade).collect()] == [
        False,
        True,
    ]


def test_empty_input_preserves_rule_order(no_docs):
    cascade = plan_cascade(no_docs)
    assert tuple(step.rule for step in cascade) == RULES
    assert apply_quality_rules(no_docs, cascade).collect() == []


def test_verdicts_agree_with_labels(spark, larger_sample):
    labels = pq.read_table(f"{larger_sample}/labels.parquet").to_pylist()
    verdicts = {
        row.doc_id: row
        for row in queries.quality_verdicts(spark, larger_sample).collect()
    }
    english_docs = pq.read_table(
        f"{larger_sample}/documents.parquet", filters=[("lang", "=", "en")]
    )
    toxic_ids = {label["doc_id"] for label in labels if label["toxic"]}
    english_toxic_ids = toxic_ids.intersection(english_docs["doc_id"].to_pylist())
    matches = [
        verdicts[label["doc_id"]].kept
        == (label["quality"] and label["doc_id"] not in english_toxic_ids)
        for label in labels
        if verdicts[label["doc_id"]].n_words >= 20
    ]
    assert sum(matches) >= 0.98 * len(matches)
    assert not any(row.kept and row.base_failed for row in verdicts.values())
