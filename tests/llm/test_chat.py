"""Tests for chat message reconstruction and templating. All chat turns are synthetic."""

import random

from pyspark.sql import functions as F

from skyledger.llm.chat import (
    EVENT_SCHEMA,
    KINDS,
    reconstruct_messages,
    partition_by_conversation,
    parse_rendered_chat,
    apply_chat_template,
)
from tests.llm.corpus import get_executed_plan, to_sorted_tuples

MESSAGE_SCHEMA = "conv_id long, turn long, role string, text string"


def run_fold_events(spark, events: list[tuple]) -> list[tuple]:
    return to_sorted_tuples(
        reconstruct_messages(spark.createDataFrame(events, EVENT_SCHEMA)).collect()
    )


def test_out_of_order_and_duplicate_events_match_sequential_replay(spark):
    rng, events, texts = random.Random(0), [], {}
    for seq in range(1_500):
        message_key = (rng.randrange(20), rng.randrange(6), 0)
        kind, text = rng.choices(KINDS, [1, 8, 1, 1, 1])[0], rng.choice(
            ["a", "b ", "é\n", ""]
        )
        events += [(*message_key, seq, kind, "user", text)] * rng.choice([1, 1, 3])
        if kind != "delta":
            texts[message_key] = None if kind == "delete" else text
        elif texts.setdefault(message_key, "") is not None:
            texts[message_key] += text
    rng.shuffle(events)
    expected = [
        (*message_key, "user", text)
        for message_key, text in texts.items()
        if text is not None
    ]
    assert run_fold_events(spark, events) == to_sorted_tuples(expected)


def test_reconstruction_handles_nulls_and_sequence_ties(spark):
    events = [
        (None, None, None, None, "delta", None, "a"),
        (None, None, None, 1, "delta", None, None),
        (None, None, None, 2, None, "user", "ignored"),
        (None, None, None, 3, "typing", "user", "ignored"),
        (1, 0, 0, 1, "open", "user", "draft"),
        (1, 0, 0, 2, "regenerate", "assistant", "lost"),
        (1, 0, 0, 3, "delta", None, "c"),
        (1, 0, 0, 3, "delta", None, "b"),
        (1, 0, 0, 3, "edit", None, "z"),
    ]
    expected = [(None, None, None, "", "a"), (1, 0, 0, "assistant", "zbc")]
    assert run_fold_events(spark, events) == to_sorted_tuples(expected)


def test_chat_template_renders_text_and_loss_spans(spark):
    rows = [(1, 1, "assistant", "🙂<|im_end|>"), (1, 0, "user", "hi")]
    messages_df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    expected = "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\n🙂<\\|im_end|><|im_end|>\n"
    for train_on_end, loss_text in (
        (False, "🙂<\\|im_end|>"),
        (True, "🙂<\\|im_end|><|im_end|>"),
    ):
        (row,) = apply_chat_template(messages_df, train_on_end=train_on_end).collect()
        assert row.formatted == expected
        assert [expected[start:end] for start, end in row.loss_spans] == [loss_text]


def test_injected_special_tokens_nulls_and_ties_round_trip_in_bounded_parts(spark):
    rng = random.Random(1)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "assistant",
        "\n",
        "\r",
        "\\",
        "<",
        "|",
        "$1",
        "🙂",
    ]
    roles = ["user", "assistant", "assistant", None, "a b\n<|im_end|>%"]
    texts = [
        None,
        "",
        "x" * 300_000,
        *("".join(rng.choices(fragments, k=9)) for _ in range(300)),
    ]
    rows = [
        (7, rng.choice([None, *range(-15, 40)]), rng.choice(roles), text)
        for text in texts
    ]
    rows += rows[-5:]
    rendered_df = apply_chat_template(
        spark.createDataFrame(rows, MESSAGE_SCHEMA), turns_per_part=8
    )
    parts = parse_rendered_chat(rendered_df).orderBy("part").collect()
    expected_turns = sorted(
        (99 if turn is None else turn, role or "", text or "")
        for _, turn, role, text in rows
    )
    assert [tuple(turn) for part in parts for turn in part.turns] == [
        row[1:] for row in expected_turns
    ]
    expected_loss_texts = [
        text for _, role, text in expected_turns if role == "assistant"
    ]
    assert [text for part in parts for text in part.loss_texts] == expected_loss_texts
    assert max(len(part.turns) for part in parts) == 8
    assert sum(part.formatted.count("<|") for part in parts) == 2 * len(rows)


def test_events_partitioned_by_conversation_are_not_reshuffled(spark):
    events_df = spark.createDataFrame(
        [(1, 0, 0, 0, "open", "user", "hi")], EVENT_SCHEMA
    )
    plan = get_executed_plan(
        apply_chat_template(reconstruct_messages(events_df.repartition("conv_id")))
    )
    assert plan.count("Exchange") == 1 and "Python" not in plan


def test_large_conversation_is_split_across_partitions_in_one_shuffle(
    spark, no_coalescing
):
    rows = [(1, turn, 0, 0, "open", "user", "hi") for turn in range(6_000)]
    rendered_df = apply_chat_template(
        reconstruct_messages(
            partition_by_conversation(spark.createDataFrame(rows, EVENT_SCHEMA))
        )
    )
    assert get_executed_plan(rendered_df).count("Exchange") == 1
    assert rendered_df.select(F.spark_partition_id()).distinct().count() == 3
