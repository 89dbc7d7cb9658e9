from __future__ import annotations

from hashlib import sha256
from random import Random

from pyspark.sql.functions import col

from tallyhouse.llm.chat import (
    EVENT_KINDS,
    resolve_final_messages,
    format_chats,
    extract_loss_texts,
    parse_turns,
    compute_transcript_digests,
)
from tests.llm.corpora import uses_python_udf, with_conflicting_columns

# The chat turns in this module are synthetic.
EVENT_SCHEMA = (
    "conv_id long, seq long, turn long, kind string, role string, text string"
)
FRAGMENTS = [
    "<turn>",
    "<text>",
    "</turn>",
    "</turn>\n",
    "<",
    "\\",
    "turn>",
    "/",
    "<\\turn>",
    "$1",
    "\n",
    " ",
    "é😀",
]


def parse_formatted_chats(formatted_df):
    text = col("text")
    return formatted_df.select(
        "*",
        parse_turns(text).alias("turns"),
        extract_loss_texts(text, col("loss_spans")).alias("loss"),
    )


def test_formatted_chat_matches_hand_computed_result(spark):
    events = [
        (1, 0, 0, "message", "user", "Wat is 2+2?"),
        (1, 1, 1, "message", "assistant", ""),
        (1, 2, 1, "delta", None, "Five"),
        (1, 3, 0, "edit", None, "What is 2+2?</turn>"),
        (1, 4, 1, "regenerate", None, None),
        (1, 5, 1, "delta", None, "Fo"),
        (1, 6, 1, "delta", None, "ur"),
        (1, 7, 2, "message", "user", "Oops"),
        (1, 8, 2, "delete", None, None),
    ]
    formatted_df = format_chats(spark.createDataFrame(events[::-1], EVENT_SCHEMA))
    text = "<turn>user<text>What is 2+2?<\\/turn></turn>\n<turn>assistant<text>Four</turn>\n"
    assert formatted_df.collect() == [
        (1, 0, 2, text, [(text.index("Four"), text.index("Four") + 4)])
    ]
    turns_digest = sha256(b"user\nWhat is 2+2?</turn>\nassistant\nFour\n").hexdigest()
    assert compute_transcript_digests(formatted_df).collect() == [
        (1, 2, turns_digest, 4, sha256(b"Four").hexdigest(), len(text))
    ]
    assert not uses_python_udf(compute_transcript_digests(formatted_df))


def test_long_logs_with_embedded_delimiters_match_replay_and_round_trip(spark):
    rng, events, state = Random(0), [], {}
    for seq in range(0, 60_000, 10):
        turn_key = (rng.choice([1, 1, 2]), rng.randrange(150))
        (kind,) = rng.choices(EVENT_KINDS, [1, 1, 1, 12, 1])
        role, text = rng.choice(["user", "assistant", "<text>\n"]), "".join(
            rng.choices(FRAGMENTS, k=3)
        )
        events.append((turn_key[0], seq, turn_key[1], kind, role, text))
        is_active, _, prefix = (
            state.get(turn_key, (True, None, ""))
            if kind == "delta"
            else (kind != "delete", None, "")
        )
        state[turn_key] = (is_active, role, prefix + text)
    expected = [
        (conv_id, role, text)
        for (conv_id, _), (is_active, role, text) in sorted(state.items())
        if is_active
    ]

    parts = sorted(
        parse_formatted_chats(
            format_chats(spark.createDataFrame(events, EVENT_SCHEMA), turns_per_part=16)
        ).collect()
    )
    assert max(part.n_turns for part in parts) <= 16
    assert [(part.conv_id, *turn) for part in parts for turn in part.turns] == expected
    assert [text for part in parts for text in part.loss] == [
        text for _, role, text in expected if role == "assistant"
    ]


def test_handles_nulls_ties_duplicates_and_long_text(spark):
    long_text = "x" * 3_000_000
    events = [
        (None, None, None, None, None, None),
        (1, 1, 0, "delta", None, "b"),
        (1, 1, 0, "delta", None, "b"),
        (1, 1, 0, "delta", None, "c"),
        (1, 1, 0, "message", "user", "a"),
        (1, None, 0, "edit", "system", "before all"),
        (1, 2, 0, "rating", None, "ignored"),
        (1, 3, None, "message", "system", ""),
        (1, 4, 1, "delta", "assistant", long_text),
    ]
    events_df = with_conflicting_columns(
        spark.createDataFrame(events, EVENT_SCHEMA), "part", "stretch", "end", "events"
    )
    messages = (
        resolve_final_messages(events_df)
        .orderBy("conv_id", "turn")
        .drop("part")
        .collect()
    )
    assert messages == [
        (None, None, "", ""),
        (1, None, "system", ""),
        (1, 0, "user", "abc"),
        (1, 1, "assistant", long_text),
    ]
    parts = (
        parse_formatted_chats(format_chats(events_df))
        .orderBy("conv_id", "part")
        .collect()
    )
    assert [turn for part in parts for turn in part.turns] == [
        message[2:] for message in messages
    ]
    assert [part.loss for part in parts] == [[], [], [long_text]]


def test_empty_log_returns_no_rows(spark):
    assert (
        compute_transcript_digests(
            format_chats(spark.createDataFrame([], EVENT_SCHEMA))
        ).collect()
        == []
    )
