"""Detect and redact PII using validated regex matches and a trained tagger.

The regexes produce the base spans. The tagger scans every character of every text and adds what
they miss, such as national phone numbers, IPv6 addresses and obfuscated email addresses.
"""

import re
from collections.abc import Iterable, Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, nvl, xxhash64

from starmart.llm.columns import sanitize_text
from starmart.llm.pii_examples import generate_labelled_examples
from starmart.llm.tagger import Span, Tagger, train
from starmart.llm.workers import make_text_udf

TRAINING_EXAMPLES = 20_000
MIN_SPAN_CHARS = 6

_WITHIN_WORD = re.compile("(?<=[A-Za-z0-9])[A-Za-z0-9]")
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "base": pa.bool_(),
        }
    )
)


def _extract_digits(match: re.Match) -> list[int]:
    return [int(character) for character in match[0] if character.isdigit()]


def _is_ip_address(match: re.Match) -> bool:
    octets = [octet.lstrip("0").zfill(3) for octet in match[0].split(".")]
    return len(octets) == 4 and all(
        len(octet) == 3 and octet <= "255" for octet in octets
    )


def _is_card_number(match: re.Match) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


# Regex and match validator for each PII kind. An optional suffix lets a failed candidate consume
# its run of characters, which keeps the search linear on very long words and numbers.
_PATTERNS = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
        lambda match: match[1],
    ),
    "ip": (re.compile(r"[0-9][0-9]*+(?:(?:\.[0-9]++){3})?"), _is_ip_address),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card_number),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
}
BASE_KINDS = tuple(_PATTERNS)


def find_base_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping regex matches that pass validation."""
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _PATTERNS.items()
        if kind != "email" or "@" in text
        for match in filter(is_valid, pattern.finditer(text))
    ]


@cache
def default_tagger() -> Tagger:
    """Return a tagger trained on synthetic examples, cached per process."""
    return train(generate_labelled_examples(TRAINING_EXAMPLES))


def fit_tagger(
    labelled_docs: DataFrame, max_examples: int = TRAINING_EXAMPLES, **options
) -> Tagger:
    """Train a tagger on a deterministic random sample of at most ``max_examples`` labelled rows.

    Each row has ``text`` and ``spans``, an array of (kind, start, end); null is treated as empty.
    ``options`` are passed to ``tagger.train``.
    """
    examples = labelled_docs.select(
        sanitize_text("text").alias("text"), nvl("spans", array()).alias("spans")
    )
    return train(
        examples.orderBy(xxhash64("text", "spans")).take(max_examples), **options
    )


def _span_sort_key(span: Span) -> tuple:
    return (
        BASE_KINDS.index(span.kind) if span.kind in BASE_KINDS else len(BASE_KINDS)
    ), *span


def _is_fragment(span: Span, text: str) -> bool:
    """Return whether a tagged span is too short to identify anyone, or starts or ends mid-word."""
    splits_word = any(
        _WITHIN_WORD.match(text, boundary) for boundary in (span.start, span.end)
    )
    return splits_word or span.end - span.start < MIN_SPAN_CHARS


def _detect_spans(tagger: Tagger, texts: list[str]) -> Iterator[dict[Span, bool]]:
    """Yield a dict per text that maps each span, in sorted order, to whether it is a base span."""
    for text, predicted_spans in zip(texts, tagger.find(texts)):
        spans, is_covered = dict.fromkeys(find_base_spans(text), True), np.zeros(
            len(text), bool
        )
        for span in spans:
            is_covered[span.start : span.end] = True
        for span in predicted_spans:
            if not (
                _is_fragment(span, text) or is_covered[span.start : span.end].all()
            ):
                spans[span] = False
        yield {span: spans[span] for span in sorted(spans, key=_span_sort_key)}


def _build_span_array(tagger: Tagger, texts: pa.Array) -> pa.Array:
    detections = _detect_spans(tagger, texts.to_pylist())
    return pa.array(
        [[(*span, is_base) for span, is_base in spans.items()] for spans in detections],
        _SPANS_TYPE,
    )


def mask(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with a label like ``[EMAIL]``, merging overlaps under the first label."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _mask_texts(tagger: Tagger, texts: pa.Array) -> pa.Array:
    """Return the masked texts, with null for unchanged ones to reduce serialization cost."""
    raw_texts = texts.to_pylist()
    pairs = zip(raw_texts, _detect_spans(tagger, raw_texts))
    return pa.array(
        [mask(text, spans) if spans else None for text, spans in pairs], pa.string()
    )


def detect_pii(
    docs: DataFrame, tagger: Tagger | None = None, text: str = "text"
) -> DataFrame:
    """Add ``personal_data``, an array of spans with ``kind``, ``start``, ``end`` and a ``base`` flag.

    Spans are ordered by kind (email, ip, card, phone, then tagger-only kinds) and start. A tagged
    span is added unless base spans already cover it. Null or empty text has no spans.
    """
    detect_udf = make_text_udf(
        docs.sparkSession,
        partial(_build_span_array, tagger or default_tagger()),
        _SPANS_TYPE,
    )
    # Mark the UDF nondeterministic so that a filter on the result does not run the tagger twice.
    return docs.withColumn(
        "personal_data", detect_udf.asNondeterministic()(sanitize_text(text))
    )


def redact(
    docs: DataFrame, tagger: Tagger | None = None, text: str = "text"
) -> DataFrame:
    """Mask all spans that ``detect_pii`` finds. Text without PII is left unchanged."""
    tagger = tagger or default_tagger()
    mask_udf = make_text_udf(
        docs.sparkSession, partial(_mask_texts, tagger), pa.string()
    )
    return docs.withColumn(text, coalesce(mask_udf(sanitize_text(text)), text))
