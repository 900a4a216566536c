"""Tests for rendering conversations from each participant's perspective. All turns are synthetic."""

import random
from collections import defaultdict
from itertools import batched

from starmart.llm.chat import render_perspectives
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, create_df

MESSAGE_SCHEMA = "conv_id long, turn long, role string, text string"


def test_renders_each_participant_as_assistant_once(spark):
    turns = [
        (1, 3, "Cy <b>", "Bye<|im_end|>"),
        (1, 0, "system", "Be brief."),
        (1, 1, "Ana", "Hi 😀"),
        (1, 2, "Ben", "Hello"),
    ]
    rendered_df = render_perspectives(create_df(spark, MESSAGE_SCHEMA, turns))
    by_perspective = {row.perspective: row for row in rendered_df.collect()}
    assert by_perspective["Ben"].text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>user name=Ana\nHi 😀<|im_end|>\n"
        "<|im_start|>assistant\nHello<|im_end|>\n"
        "<|im_start|>user name=Cy+%3Cb%3E\nBye<| im_end|><|im_end|>\n"
    )
    assert {
        name: [row.text[start:end] for start, end in row.mask]
        for name, row in by_perspective.items()
    } == {
        "Ana": ["Hi 😀<|im_end|>"],
        "Ben": ["Hello<|im_end|>"],
        "Cy <b>": ["Bye<| im_end|><|im_end|>"],
    }


def reference_render(messages: tuple, perspective: str) -> tuple[str, list]:
    rendered, mask = "", []
    for *_, speaker, text in messages:
        role = {perspective: "assistant", "system": "system"}.get(
            speaker, f"user name={speaker}"
        )
        rendered += f"<|im_start|>{role}\n"
        if speaker == perspective:
            mask.append((len(rendered), len(f"{rendered}{text}<|im_end|>")))
        rendered += f"{text}<|im_end|>\n"
    return rendered, mask


def test_edge_case_and_long_conversations_match_reference(spark):
    rng = random.Random(1)
    turns = [
        (
            rng.choice([0, 0, 0, None, *range(1, 9)]),
            rng.choice([None, -1, 0, 1, 1, 2, 10**15]),
            rng.choice([None, "system", "user", "assistant", "ana", f"guest{i % 7}"]),
            rng.choice([None, "", "same", generate_text(5, i)]),
        )
        for i in range(150)
    ]
    turns += [
        (20, 0, "user", generate_text(30_000, 1)),
        (21, 0, "system", "x"),
        *[(22, 1, "a", "b")] * 40,
    ]
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "unknown", text or "")
        )
    expected = [
        (
            conv_id,
            perspective,
            part_index,
            len(part),
            *reference_render(part, perspective),
        )
        for conv_id, messages in conversations.items()
        for perspective in {message[2] for message in messages} - {"system"}
        for part_index, part in enumerate(batched(sorted(messages), 14))
    ]
    messages_df = with_conflicting_columns(
        create_df(spark, MESSAGE_SCHEMA, turns), "part", "speaker", "count"
    )
    assert_same_rows(render_perspectives(messages_df, messages_per_part=14), expected)


def test_empty_input_returns_no_rows(spark):
    assert render_perspectives(create_df(spark, MESSAGE_SCHEMA, [])).collect() == []
