"""Heuristic quality rules, run as a short-circuit cascade of built-in expressions.

``plan_cascade`` times every rule on a sample and puts first those that reject most per unit of
time. The order decides only how soon a document is rejected, never whether it is.
"""

from collections.abc import Callable, Sequence
from fractions import Fraction
from functools import partial
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    greatest,
    isnull,
    length,
    lit,
    reflect,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from starmart.llm.columns import bind, lower_ascii, sanitize_text, with_struct_fields

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WINDOW_WORDS = 8
SAMPLE_DOCUMENTS = 2000

# English words that people hurl at each other.
INSULTS = (
    "asshole bastard bitch clown cretin dickhead disgusting dumbass fucker idiot imbecile jackass "
    "loser moron pathetic scum scumbag slut stupid trash wanker whore worthless"
).split()

# A count, taken from a text and the array of its words.
Measure = Callable[[Column, Column], Column]


def n_words(text: Column, words: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return size(words)


def word_chars(text: Column, words: Column) -> Column:
    """Code points in words."""
    return length(concat_ws("", words))


def n_symbols(text: Column, words: Column) -> Column:
    """Characters that are typical of markup and spam."""
    return regexp_count(text, lit("[#*$%&|<>]"))


def n_capitals(text: Column, words: Column) -> Column:
    """Upper-case letters of any script."""
    return regexp_count(text, lit(r"\p{Lu}"))


def n_doubled_words(text: Column, words: Column) -> Column:
    """Words that equal the word before them."""
    return size(F.filter(words, lambda word, at: word == get(words, at - 1)))


def n_insults(text: Column, words: Column) -> Column:
    """Words of ``INSULTS``, in any case, plural or in quotes, provided that two of them differ.

    A text that only repeats one of them is more likely about clowns or trash than abusive. A look
    at the second to fourth character spares most words the pattern.
    """

    def count(found: Column) -> Column:
        kinds = array_distinct(transform(found, lower_ascii))
        return when(size(kinds) > 1, size(found)).otherwise(0)

    parts = {insult[first : first + 3] for insult in INSULTS for first in (0, 1)}
    spellings = sorted(
        "".join(one) for part in parts for one in product(*zip(part, part.upper()))
    )
    suspects = F.filter(words, lambda word: substring(word, 2, 3).isin(spellings))
    pattern = rf"(?i)(?<!\S)\P{{L}}?({'|'.join(INSULTS)})s?(?!\p{{L}})"
    return bind(regexp_extract_all(concat_ws(" ", suspects), lit(pattern), 1), count)


def n_dup_lines(text: Column, words: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind(lines, lambda found: size(found) - size(array_distinct(found)))


def n_repeat_words(text: Column, words: Column) -> Column:
    """Words inside any window of ``WINDOW_WORDS`` words that the text has twice or more.

    Only windows that share a hash are spelled out and compared, and most texts have none.
    """

    def count(hashes: Column) -> Column:
        starts = _find_repeat_starts(words, _find_duplicate_hash_starts(hashes))
        all_differ = size(array_distinct(hashes)) == size(hashes)
        return when(all_differ, 0).otherwise(bind(starts, _words_covered))

    return bind(_hash_windows(words), count)


def _hash_windows(words: Column) -> Column:
    """Hash the words, and then ever longer runs of them from the hashes of two shorter runs."""

    def extend(step: int, runs: Column) -> Column:
        return transform(runs, lambda run, at: xxhash64(run, get(runs, at + step)))

    hashes = transform(words, lambda word: xxhash64(word))
    covered = 1
    while step := min(covered, WINDOW_WORDS - covered):
        hashes = bind(hashes, partial(extend, step))
        covered = covered + step
    return F.slice(hashes, 1, greatest(size(words) - WINDOW_WORDS + 1, lit(0)))


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items whose ``key`` another one has too. The items must sort by their key."""

    def with_equal_neighbour(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda one, at: key(one).isin(
                key(get(ordered, at - 1)), key(get(ordered, at + 1))
            ),
        )

    return bind(sort_array(items), with_equal_neighbour)


def _find_duplicate_hash_starts(hashes: Column) -> Column:
    """Half of each hash is packed into one long with its start, since longs sort fastest."""
    packed = transform(hashes, lambda value, start: shiftleft(value, 32) + start)
    shared = _filter_duplicates_by_key(packed, lambda one: shiftright(one, 32))
    return transform(shared, lambda one: one.bitwiseAND(2**32 - 1).cast("int"))


def _find_repeat_starts(words: Column, candidates: Column) -> Column:
    def window(start: Column) -> Column:
        # Inside a lambda, slice would copy all words of the text for every window.
        spelled = concat_ws(
            " ", *(get(words, start + at) for at in range(WINDOW_WORDS))
        )
        return struct(spelled.alias("words"), start.alias("start"))

    repeats = _filter_duplicates_by_key(
        transform(candidates, window), lambda one: one["words"]
    )
    return sort_array(repeats["start"])


def _words_covered(starts: Column) -> Column:
    newly_covered = transform(
        starts,
        lambda start, at: F.least(start - get(starts, at - 1), lit(WINDOW_WORDS)),
    )
    return aggregate(newly_covered, lit(0), lambda total, count: total + count)


class Rule(NamedTuple):
    """Rejects a text whose ``measure``, alone or ``per`` another one, is out of bounds."""

    name: str
    measure: Measure
    per: Measure | None = None
    least: float | None = None
    most: float | None = None

    def rejects(self, value_of: Callable[[Measure], Column]) -> Column:
        """The verdict, in whole numbers so that a value exactly on a bound passes."""
        unit = value_of(self.per).cast("long") if self.per else lit(1)

        def excess(value: Column, bound: float) -> Column:
            exact = Fraction(str(bound)).limit_denominator()
            return value * exact.denominator - unit * exact.numerator

        def out_of_bounds(value: Column) -> Column:
            low = lit(False) if self.least is None else excess(value, self.least) < 0
            return low if self.most is None else low | (excess(value, self.most) > 0)

        return bind(value_of(self.measure).cast("long"), out_of_bounds)


TOO_SHORT = Rule("too_short", n_words, least=20)
REPEATED_PASSAGES = Rule("repeated_passages", n_repeat_words, per=n_words, most=0.3)
RULES = (
    TOO_SHORT,
    REPEATED_PASSAGES,
    Rule("repeated_lines", n_dup_lines, per=n_words, most=0.1),
    Rule("doubled_words", n_doubled_words, per=n_words, most=0.3),
    Rule("symbols", n_symbols, per=n_words, most=0.1),
    Rule("shouting", n_capitals, per=word_chars, most=0.5),
    Rule("word_length", word_chars, per=n_words, least=2, most=15),
    Rule("insults", n_insults, per=n_words, most=0.005),
)


class Step(NamedTuple):
    """A rule's place in a cascade, with its figures on the sampled texts that reach it."""

    rule: Rule
    rejected_share: float
    nanoseconds: float


def _bind_words(text: str, body: Callable[[Column, Column], Column]) -> Column:
    """Split a text into words once, for all the measures that ``body`` takes."""

    def split(whole: Column) -> Column:
        return bind(
            regexp_extract_all(whole, lit(WORD_PATTERN), 0),
            lambda words: body(whole, words),
        )

    return bind(sanitize_text(text), split)


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    sample_documents: int = SAMPLE_DOCUMENTS,
    text: str = "text",
) -> list[Step]:
    """Order the rules by rejections per nanosecond on about ``sample_documents`` random texts.

    Each next rule is chosen on the texts that the earlier ones let through, so a rule that only
    repeats their verdicts sinks. Ties, and an empty table, keep the given order. A plan can be
    reused for any similar corpus.
    """

    def trial(rule: Rule, whole: Column, words: Column) -> Column:
        clock = reflect(lit("java.lang.System"), lit("nanoTime")).cast("long")
        verdict = rule.rejects(lambda measure: measure(whole, words))
        return struct(
            clock.alias("began"), verdict.alias("rejects"), clock.alias("ended")
        )

    trials = _bind_words(
        text, lambda *parsed: array(*(trial(rule, *parsed) for rule in rules))
    )
    times = (
        expr(f"sum(trials[{at}].ended - trials[{at}].began)")
        for at in range(len(rules))
    )
    outcomes = (
        docs.sample(min(sample_documents / max(docs.count(), 1), 1.0), seed=0)
        .select(trials.alias("trials"))
        .groupBy(col("trials.rejects").alias("rejects"))
        .agg(F.count("*").alias("texts"), array(*times).alias("nanoseconds"))
    )
    return order_rules(rules, outcomes.collect())


def order_rules(rules: Sequence[Rule], outcomes: Sequence[Row]) -> list[Step]:
    """The greedy order, from the ``texts`` and ``nanoseconds`` of each pattern of ``rejects``."""
    waiting, cascade = list(range(len(rules))), []
    while waiting:
        reached = max(sum(row.texts for row in outcomes), 1)
        rejected = {
            at: sum(row.texts for row in outcomes if row.rejects[at]) for at in waiting
        }
        cost = {
            at: max(sum(row.nanoseconds[at] for row in outcomes), 1) for at in waiting
        }
        best = max(waiting, key=lambda at: (rejected[at] / cost[at], -cost[at]))
        cascade.append(
            Step(rules[best], rejected[best] / reached, cost[best] / reached)
        )
        waiting.remove(best)
        outcomes = [row for row in outcomes if not row.rejects[best]]
    return cascade


def _evaluate_cascade(
    cascade: Sequence[Step], report: Sequence[Measure], text: str
) -> Column:
    def run(whole: Column, words: Column) -> Column:
        def first_rejection(known: Column) -> Column:
            def value_of(measure: Measure) -> Column:
                return (
                    known[measure.__name__]
                    if measure in report
                    else measure(whole, words)
                )

            # coalesce stops at its first value, so the later rules are not evaluated.
            names = (
                when(step.rule.rejects(value_of), step.rule.name) for step in cascade
            )
            return known.withField(
                "rejected_by", coalesce(*names, lit(None).cast("string"))
            )

        counts = (
            measure(whole, words).cast("long").alias(measure.__name__)
            for measure in report
        )
        return bind(struct(*counts), first_rejection)

    return _bind_words(text, run)


def apply_quality_rules(
    docs: DataFrame,
    cascade: Sequence[Step],
    report: Sequence[Measure] = (),
    text: str = "text",
) -> DataFrame:
    """Add ``rejected_by``, the first rule of the cascade that rejects the text, and ``kept``.

    The measures in ``report`` are taken from every text and become columns; all others only as
    far as the cascade gets. A null or empty text has no words, so it is too short.
    """
    judged = with_struct_fields(docs, _evaluate_cascade(cascade, report, text))
    return judged.withColumn("kept", isnull("rejected_by"))


def filter_by_quality(
    docs: DataFrame, cascade: Sequence[Step], text: str = "text"
) -> DataFrame:
    """The rows that no rule of the cascade rejects, unchanged."""
    return docs.filter(isnull(_evaluate_cascade(cascade, (), text)["rejected_by"]))
