"""Formatting conversations and reading them back. All turns are made up for the tests."""

import random

from pyspark.sql.functions import col

from jobtide.llm import chat
from jobtide.llm.jobs import formatted_conversations
from tests.compare import rows
from tests.llm.made_up import table, with_clashing_columns
from tests.plans import get_physical_plan

PART_SCHEMA = ", ".join(f"{name}: {dtype}" for name, dtype in chat.PART_FIELDS.items())


def formatted(spark, turns, **options):
    df = table(spark, turns, "conv_id long, turn long, role string, text string")
    return chat.format_conversations(
        with_clashing_columns(chat.text_turns_to_parts(df)), **options
    )


def collect_parsed(result):
    text = col("text")
    parsed = chat.parse_turns(text), chat.extract_loss_text(text, col("loss_spans"))
    return result.orderBy(*chat.SEGMENT_KEY).select(*parsed).collect()


def test_chat_template_and_loss_mask(spark):
    result = formatted(
        spark, [(1, 1, "assistant", "1 < 2"), (1, 0, "user", "É?")]
    ).first()
    assert result.text == "<turn user>É?</turn>\n<turn assistant>1 &lt; 2</turn>\n"
    assert (result.n_turns, result.loss_spans, result.attachments) == (2, [(38, 8)], [])


def test_texts_with_template_markers_round_trip(spark):
    rng = random.Random(0)
    tokens = [
        *"<>&\\\né😀",
        "&lt;",
        "&amp;",
        chat.TURN_END,
        "<turn assistant>",
        "<image/>",
        "ok",
    ]
    messages = [
        (role, "".join(rng.choices(tokens, k=rng.randrange(6))))
        for role in rng.choices(["user", "assistant", "a>b"], k=300)
    ]
    messages.append(("assistant", "long " * 200_000))
    turns = [(1, i, *message) for i, message in enumerate(messages)]
    segments = collect_parsed(
        formatted(spark, rng.sample(turns, len(turns)), turns_per_segment=64)
    )
    assert len(segments) == 5
    assert [turn for parsed, _ in segments for turn in parsed] == messages
    assistant_text = "".join(text for role, text in messages if role == "assistant")
    assert "".join(loss_text for _, loss_text in segments) == assistant_text


def test_typed_parts_become_placeholders_in_order(spark):
    question = [
        {"type": "text", "text": "See <image/>"},
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
        None,
    ]
    answer = [
        {"type": "document", "uri": "c.pdf", "pages": 2},
        {"text": "Done"},
        {"type": "video"},
    ]
    schema = f"conv_id long, turn long, role string, parts array<struct<{PART_SCHEMA}>>"
    turns = [
        (1, 1, "assistant", answer),
        (1, 0, "user", question),
        (1, 2, "user", None),
    ]
    result = chat.format_conversations(table(spark, turns, schema))
    row = result.first()
    assert row.text == (
        "<turn user>See &lt;image/&gt;<image/><audio/></turn>\n"
        "<turn assistant><document/>Done<unknown/></turn>\n<turn user></turn>\n"
    )
    expected = [
        ("image", "a.png", 3),
        ("audio", "b.wav", 38),
        ("document", "c.pdf", 512),
    ]
    assert [item[1:] for item in row.attachments] == [*expected, ("unknown", None, 1)]
    assert all(
        row.text.startswith(f"<{item.kind}/>", item.start) for item in row.attachments
    )
    assert row.attachment_tokens == 554
    assert collect_parsed(result)[0][1] == "Done"


def test_edge_case_rows(spark):
    turns = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
        (None, 0, "assistant", "nameless"),
    ]
    assert collect_parsed(formatted(spark, turns)) == [
        ([("assistant", "nameless")], "nameless"),
        ([("user", "a"), ("user", "a"), ("user", "b"), ("", "")], ""),
        ([("user", "last")], ""),
    ]
    assert not rows(formatted(spark, []))


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark, tiny_dir):
    plan = get_physical_plan(formatted_conversations(spark, tiny_dir))
    assert plan.count("Exchange") == 1
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas", "RDD"))
