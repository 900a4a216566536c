"""Rendering each dialogue once per participant, with that participant as the assistant.

The text is ChatML. The other participants become named users, and the loss mask covers only what
the assistant says. Everything is built-in expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    expr,
    isnotnull,
    length,
    lit,
    replace,
    size,
    sort_array,
    struct,
    transform,
    url_encode,
    when,
    zip_with,
)

from starmart.llm.columns import (
    bind,
    cumulative_sums,
    sanitize_text,
    with_struct_fields,
)
from starmart.operators.numbering import with_group_index
from starmart.session import force_skew_join_optimisation
from starmart.storage import scratch

START, END = "<|im_start|>", "<|im_end|>"
SYSTEM, UNKNOWN_SPEAKER = "system", "unknown"
MESSAGES_PER_PART = 256


def _escape_turn_markers(text: Column) -> Column:
    """Break up turn markers, so that a message cannot end itself and speak as someone else."""
    return replace(text, lit("<|im_"), lit("<| im_"))


def _render_messages(messages: Column, perspective: Column) -> Column:
    """The ``text`` of ordered messages, and the ``mask`` spans of the perspective's own."""

    def turn(message: Column) -> Column:
        speaker = message["speaker"]
        role = (
            when(speaker == perspective, "assistant")
            .when(speaker == SYSTEM, SYSTEM)
            .otherwise(concat(lit("user name="), url_encode(speaker)))
        )
        body = concat(_escape_turn_markers(message["text"]), lit(END))
        return struct(
            concat(lit(START), role, lit("\n"), body, lit("\n")).alias("text"),
            when(speaker == perspective, length(body)).alias("trained"),
        )

    def span(trained: Column, end: Column) -> Column:
        own = struct((end - 1 - trained).alias("start"), (end - 1).alias("end"))
        return when(isnotnull(trained), own)

    def join(turns: Column) -> Column:
        ends = cumulative_sums(transform(turns["text"], lambda text: length(text)))
        spans = F.filter(
            zip_with(turns["trained"], ends, span), lambda one: isnotnull(one)
        )
        return struct(concat_ws("", turns["text"]).alias("text"), spans.alias("mask"))

    return bind(transform(messages, turn), join)


def _collect_messages(messages: DataFrame) -> DataFrame:
    ordered = sort_array(collect_list(struct("turn", "speaker", "text")))
    return messages.groupBy("conversation", "part").agg(ordered.alias("messages"))


def _build_single_part_views(messages: DataFrame) -> DataFrame:
    """A conversation of one part holds all its participants, so it is shuffled only once."""
    whole = _collect_messages(messages.withColumn("part", lit(0).cast("long")))
    return whole.withColumn("perspective", explode(array_distinct("messages.speaker")))


def _build_multi_part_views(messages: DataFrame, messages_per_part: int) -> DataFrame:
    """Number the messages with a range sort, which spreads even one huge conversation."""
    numbered = with_group_index(
        messages, "place", "conversation", ["turn", "speaker", "text"]
    )
    parts = _collect_messages(
        numbered.withColumn("part", expr(f"place DIV {messages_per_part}"))
    )
    speakers = messages.select(
        "conversation", col("speaker").alias("perspective")
    ).distinct()
    return parts.join(speakers, "conversation")


def render_perspectives(
    turns: DataFrame,
    messages_per_part: int = MESSAGES_PER_PART,
    conversation: str = "conv_id",
    turn: str = "turn",
    speaker: str = "role",
    text: str = "text",
) -> DataFrame:
    """One row per conversation, ``perspective`` and ``part``: ``n_messages``, ``text``, ``mask``.

    Every speaker but ``system`` is a perspective. ``mask`` lists the spans of ``text`` to train
    on, in code points: the perspective's messages with their end markers. A conversation of more
    than ``messages_per_part`` messages comes in consecutive parts, each from every perspective.

    Messages are ordered by turn, with null first, and then by speaker and text. Repeated rows are
    repeated messages. A null speaker is ``unknown``, a null text is empty, and rows without a
    conversation id form one conversation.
    """
    force_skew_join_optimisation(turns.sparkSession)
    messages = turns.select(
        struct(col(conversation).alias("id")).alias("conversation"),
        col(turn).alias("turn"),
        coalesce(col(speaker).cast("string"), lit(UNKNOWN_SPEAKER)).alias("speaker"),
        sanitize_text(text).alias("text"),
    )
    sizes = messages.groupBy("conversation").count()
    long = scratch.stage(
        sizes.filter(col("count") > messages_per_part).select("conversation")
    )
    views = _build_single_part_views(
        messages.join(long, "conversation", "left_anti")
    ).unionByName(
        _build_multi_part_views(
            messages.join(long, "conversation", "left_semi"), messages_per_part
        )
    )
    views = views.filter(col("perspective") != SYSTEM)
    return with_struct_fields(
        views, _render_messages(col("messages"), col("perspective"))
    ).select(
        col("conversation.id").alias(conversation),
        *("perspective", "part", size("messages").alias("n_messages"), "text", "mask"),
    )
