"""Reconstruct conversations from event logs and render them for training.

A chat service logs events rather than final messages: a message is opened, extended by streamed
deltas, and may be edited, regenerated or deleted. ``reconstruct_messages`` replays the log,
``apply_chat_template`` renders the template with its loss mask, and ``parse_rendered_chat``
parses that output. All three use only built-in functions, and any grouping stays within a block
of a conversation's turns. After ``partition_by_conversation`` they need no further shuffle, and
very long conversations are spread across many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EVENT_SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"
OPEN, DELTA, EDIT, REGENERATE, DELETE = KINDS = (
    "open",
    "delta",
    "edit",
    "regenerate",
    "delete",
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

TURNS_PER_BLOCK = 256

_MESSAGE_KEY = ["conv_id", "block", "turn", "message_id"]
_NULL_TURN_BLOCK = (1 << 63) - 1


def turn_block(turns_per_block: int = TURNS_PER_BLOCK) -> Column:
    """Return the block index for ``turn``. Null turns are assigned to the last block."""
    return F.coalesce(F.expr(f"turn div {turns_per_block:d}"), F.lit(_NULL_TURN_BLOCK))


def partition_by_conversation(df: DataFrame) -> DataFrame:
    """Repartition events or messages by conversation, splitting long ones by turn block."""
    return df.repartition("conv_id", turn_block())


def reconstruct_messages(events: DataFrame) -> DataFrame:
    """Return each message's final ``conv_id``, ``turn``, ``message_id``, ``role`` and ``text``.

    ``events`` must have the columns in ``EVENT_SCHEMA``; others are ignored. A message's events
    are applied in ``seq`` order. ``open``, ``edit`` and ``regenerate`` overwrite the text,
    ``delta`` appends to it, and ``delete`` removes the message unless it is later overwritten.
    The latest non-null role is used. Superseded drafts are filtered out before aggregation.

    Duplicate events are applied once, and events with a null or unknown kind are ignored. A null
    text or role is treated as empty, a null ``seq`` sorts first, and a null id is a valid key.
    Ties on ``seq`` are broken by placing deltas last, then by kind and text.
    """
    event = F.struct(
        "seq",
        (F.col("kind") == DELTA).alias("appends"),
        "kind",
        F.coalesce("text", F.lit("")).alias("text"),
    )
    event_log = events.filter(F.col("kind").isin(*KINDS)).withColumn(
        "block", turn_block()
    )
    event_log = event_log.select(*_MESSAGE_KEY, event.alias("step"), "role").distinct()
    window = Window.partitionBy(*_MESSAGE_KEY)
    event = F.col("step")
    last_reset = F.max(F.when(~event["appends"], event)).over(window)
    last_role = F.max(
        F.when(F.col("role").isNotNull(), F.struct("step.seq", "role"))
    ).over(window)
    is_current = (event >= F.col("restart")) & (F.col("restart.kind") != DELETE)
    return (
        event_log.withColumns(
            {"restart": last_reset, "role": F.coalesce(last_role["role"], F.lit(""))}
        )
        .filter(F.col("restart").isNull() | is_current)
        .groupBy(*_MESSAGE_KEY, "role")
        .agg(F.array_join(F.sort_array(F.collect_set(event))["text"], "").alias("text"))
        .drop("block")
    )


def escape(text: Column) -> Column:
    """Escape special tokens by inserting an extra backslash between ``<`` and ``|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Remove the backslashes added by ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def apply_chat_template(
    messages: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    train_on_end: bool = False,
    turns_per_part: int = TURNS_PER_BLOCK,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` with the chat template.

    Each turn consists of ``<|im_start|>``, the role, a newline, the escaped text, ``<|im_end|>``
    and a newline. Roles are percent-encoded. Returns ``conv_id``, ``part``, ``formatted`` and
    ``loss_spans``. Loss spans are half-open character ranges covering the text of
    ``trained_roles``, including the end marker if ``train_on_end`` is set.

    Each output row has at most ``turns_per_part`` turns. To reassemble a longer conversation,
    concatenate its rows in ``part`` order. Messages with the same turn are all kept, ordered by
    role and text, and null turns sort last. A null role or text is treated as empty.
    """
    role = F.coalesce("role", F.lit(""))
    text = F.coalesce("text", F.lit(""))
    block = turn_block(turns_per_part).alias("block")
    turns = messages.select(
        "conv_id", "turn", role.alias("role"), text.alias("text"), block
    )
    block_window = Window.partitionBy("conv_id", "block").orderBy(
        "turn", "role", "text"
    )
    part = F.struct(
        "block", F.expr(f"(number - 1) div {turns_per_part:d}").alias("piece")
    )
    suffix = f"{TURN_END}\n"
    rendered = F.concat(
        F.lit(TURN_START), F.url_encode("role"), F.lit("\n"), "body", F.lit(suffix)
    )
    turns = turns.withColumns(
        {"number": F.row_number().over(block_window), "body": escape(text)}
    )
    turns = turns.withColumns({"part": part, "written": rendered})

    part_window = Window.partitionBy("conv_id", "block", "part").orderBy("number")
    end = F.sum(F.length("written")).over(part_window) - len(suffix)
    span = F.struct(
        (end - F.length("body")).alias("start"),
        (end + len(TURN_END) * train_on_end).alias("end"),
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("number", "written")))[
        "written"
    ]
    return (
        turns.withColumn("span", F.when(F.col("role").isin(*trained_roles), span))
        .groupBy("conv_id", "block", "part")
        .agg(
            F.array_join(sorted_turns, "").alias("formatted"),
            F.sort_array(F.collect_list("span")).alias("loss_spans"),
        )
        .drop("block")
    )


def parse_rendered_chat(rendered_df: DataFrame) -> DataFrame:
    """Parse rendered rows, adding unescaped ``turns`` (role and text) and ``loss_texts``."""

    def parse_turn(turn: Column) -> Column:
        lines = F.split(F.substr(turn, F.lit(len(TURN_START) + 1)), "\n", 2)
        return F.struct(
            F.url_decode(lines[0]).alias("role"), unescape(lines[1]).alias("text")
        )

    def extract_span(span: Column) -> Column:
        start = span["start"].cast("int")
        end = span["end"].cast("int")
        return unescape(F.substr("formatted", start + 1, end - start))

    turns = F.array_remove(F.split("formatted", rf"\Q{TURN_END}\E\n"), "")
    return rendered_df.withColumns(
        {
            "turns": F.transform(turns, parse_turn),
            "loss_texts": F.transform("loss_spans", extract_span),
        }
    )
