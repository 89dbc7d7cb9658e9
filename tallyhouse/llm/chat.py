"""Chat transcripts for training, rebuilt from event logs with built-in functions only.

A log has the columns ``conv_id``, ``seq`` (the order of events), ``turn`` (the message that an event concerns, and its
place in the conversation), ``kind``, ``role`` and ``text``. The kinds are:

* ``message``, ``edit`` and ``regenerate``, which replace all that the message held before with their text;
* ``delta``, which appends its text, as a streamed answer does;
* ``delete``, which removes the message until it is replaced.

A turn is rendered as ``<turn>role<text>text</turn>`` and a line break. Where a role or a text contains one of these
marks, a backslash is put after its ``<``. Marks that already have backslashes there get one more, so the escape
can be undone, and no other text changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    count,
    expr,
    length,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

TURN_START = "<turn>"
TEXT_START = "<text>"
TURN_END = "</turn>\n"
EVENT_KINDS = ("message", "edit", "regenerate", "delta", "delete")

_MARKER_SUFFIX_PATTERN = r"(\\*+(?:turn|text|/turn)>)"
# A log is first compacted in stretches of so many sequence numbers, so a very long one is spread over tasks.
_CHUNK_SIZE = 4096


def format_chats(
    events: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 256,
) -> DataFrame:
    """Fold a log into final messages and render them: ``conv_id``, ``part``, ``n_turns``, ``text`` and ``loss_spans``.

    A part covers ``turns_per_part`` turn numbers, which keeps rows bounded. The parts of a conversation, in order,
    make its transcript. ``loss_spans`` holds the ``start`` and the exclusive ``end``, in code points of the part's
    text, of each message of a trained role.

    A null text or role is empty, and a message has the last role that its events name. A null kind is a ``message``,
    and other kinds are ignored. An event that is repeated exactly counts once. Events that tie in ``seq`` apply in
    the order of kind, role and text, with deltas last, and null sequence or turn numbers come first. Rows with a null
    ``conv_id`` form one conversation. Texts are never cut, an empty log gives no rows, and other columns are ignored.
    """
    messages = resolve_final_messages(events, turns_per_part)
    head = concat(lit(TURN_START), escape(col("role")), lit(TEXT_START))
    turns = messages.select(
        "conv_id",
        "part",
        "turn",
        "role",
        head.alias("head"),
        escape(col("text")).alias("body"),
    )
    so_far = (
        Window.partitionBy("conv_id", "part")
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end = F.sum(length("head") + length("body") + len(TURN_END)).over(so_far) - len(
        TURN_END
    )
    rendered = struct("turn", concat("head", "body", lit(TURN_END)).alias("text"))
    span = struct((col("end") - length("body")).alias("start"), "end")
    return (
        turns.withColumn("end", end)
        .groupBy("conv_id", "part")
        .agg(
            count("*").alias("n_turns"),
            array_join(sort_array(collect_list(rendered))["text"], "").alias("text"),
            sort_array(
                collect_list(when(col("role").isin(*trained_roles), span))
            ).alias("loss_spans"),
        )
    )


def resolve_final_messages(events: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """The ``conv_id``, ``part``, ``turn``, ``role`` and ``text`` of the messages that stand at the end of a log."""
    log = events.selectExpr(
        "conv_id",
        "turn",
        "seq",
        "coalesce(kind, 'message') AS kind",
        "CAST(role AS string)",
        "coalesce(text, '') AS text",
        f"seq DIV {_CHUNK_SIZE} AS stretch",
    ).filter(col("kind").isin(*EVENT_KINDS))
    compacted = _fold(log, "stretch").withColumn(
        "part", expr(f"turn DIV {turns_per_part}")
    )
    standing = _fold(compacted, "part").filter("kind <> 'delete'")
    return standing.selectExpr(
        "conv_id", "part", "turn", "coalesce(role, '') AS role", "text"
    )


def compute_transcript_digests(formatted: DataFrame) -> DataFrame:
    """Read the result of :func:`format_chats` back, to check it against its source: one row per conversation.

    ``turns_sha256`` covers each turn's role and text, with a line break after each, and ``loss_sha256`` the texts
    under the loss spans. A digest needs its whole conversation in one row, which formatting itself does not.
    """
    text = col("text")
    lines = transform(
        parse_turns(text),
        lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n")),
    )
    loss = array_join(extract_loss_texts(text, col("loss_spans")), "")
    parts = formatted.select(
        "conv_id",
        "part",
        lines.alias("lines"),
        loss.alias("loss"),
        length(text).alias("chars"),
    )
    whole = parts.groupBy("conv_id").agg(
        expr("sort_array(collect_list(struct(part, lines, loss))) AS parts"),
        expr("sum(size(lines)) AS n_turns"),
        expr("sum(length(loss)) AS loss_chars"),
        expr("sum(chars) AS formatted_chars"),
    )
    return whole.selectExpr(
        "conv_id",
        "n_turns",
        "sha2(array_join(flatten(parts.lines), ''), 256) AS turns_sha256",
        "loss_chars",
        "sha2(array_join(parts.loss, ''), 256) AS loss_sha256",
        "formatted_chars",
    )


def escape(text: Column) -> Column:
    return regexp_replace(text, f"<{_MARKER_SUFFIX_PATTERN}", r"<\\$1")


def unescape(text: Column) -> Column:
    return regexp_replace(text, rf"<\\{_MARKER_SUFFIX_PATTERN}", "<$1")


def parse_turns(text: Column) -> Column:
    """The ``role`` and ``text`` of each turn of a rendered text, as they were before rendering."""

    def parsed(turn: Column) -> Column:
        role = substr(substring_index(turn, TEXT_START, 1), lit(len(TURN_START) + 1))
        return struct(
            unescape(role).alias("role"),
            unescape(substring_index(turn, TEXT_START, -1)).alias("text"),
        )

    return transform(array_remove(split(text, TURN_END), ""), parsed)


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """The original texts under the loss spans of a rendered text."""
    return transform(
        loss_spans,
        lambda span: unescape(
            substr(text, span["start"] + 1, span["end"] - span["start"])
        ),
    )


def _fold(log: DataFrame, section: str) -> DataFrame:
    """Replace the events of each message in one section of a conversation by a single event of the same effect."""
    event = "struct(seq, kind = 'delta' AS appends, kind, role, text)"
    last_start = (
        "array_max(transform(events.appends, (appends, at) -> IF(appends, 1, at + 1)))"
    )
    return (
        log.repartition("conv_id", section)
        .groupBy("conv_id", section, "turn")
        .agg(expr(f"sort_array(collect_set({event})) AS events"))
        .withColumn("start", expr(last_start))
        .selectExpr(
            "conv_id",
            section,
            "turn",
            "element_at(events, -1).seq AS seq",
            "element_at(events, start).kind AS kind",
            "try_element_at(array_compact(events.role), -1) AS role",
            "array_join(slice(events.text, start, size(events)), '') AS text",
        )
    )
