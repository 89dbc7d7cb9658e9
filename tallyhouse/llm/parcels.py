"""Batched message passing for shuffling billions of small integers in few Spark rows.

A message is a row that packs all items from one ``sender`` to one address into binary columns. Spark delivers
messages by grouping on the address, so items cost only their encoded bytes, with no per-item row overhead.
A receiver reads its messages in sender order. Replies therefore come back in request order and do not need
to repeat their keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import (
    to_byte_buffer,
    from_byte_buffer,
    lengths_to_offsets,
    run_offsets,
)

MESSAGE_SCHEMA = (
    "address long, topic string, sender long, body array<binary>, figures array<long>"
)


@dataclass(frozen=True)
class FixedWidthCodec:
    """Encodes a column of hashes using ``width`` bytes per value."""

    width: int

    def pack(self, values: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Encode the values between each pair of consecutive offsets as one binary blob."""
        return from_byte_buffer(
            _pack_fixed_width(values, self.width), offsets * self.width
        )

    def unpack(self, blobs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Decode any sequence of blobs into values and offsets."""
        data, offsets = to_byte_buffer(blobs)
        return _unpack_fixed_width(data.reshape(-1, self.width)), offsets // self.width


class VarintCodec:
    """Encodes a column of mostly small counts as varints, with seven data bits per byte."""

    def pack(self, values: np.ndarray, offsets: np.ndarray) -> pa.Array:
        lengths = np.ones(len(values), np.int8)
        continuation_rows = [np.flatnonzero(values >> 7)]
        while len(rows := continuation_rows[-1]):
            lengths[rows] += 1
            continuation_rows.append(
                rows[values[rows] >> 7 * (len(continuation_rows) + 1) > 0]
            )
        starts = lengths_to_offsets(lengths)
        data = np.empty(starts[-1], np.uint8)
        data[starts[:-1]] = values & 127
        for byte_index, rows in enumerate(continuation_rows, start=1):
            data[starts[rows] + byte_index - 1] |= 128
            data[starts[rows] + byte_index] = values[rows] >> 7 * byte_index & 127
        return from_byte_buffer(data, starts[offsets])

    def unpack(self, blobs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = to_byte_buffer(blobs)
        ends = np.flatnonzero(data < 128)
        values = data[ends].astype(np.int64)
        rows = np.flatnonzero(data[ends - 1] > 127)
        bytes_read = 1
        while len(rows):
            values[rows] = values[rows] << 7 | data[ends[rows] - bytes_read] & 127
            bytes_read += 1
            rows = rows[data[ends[rows] - bytes_read] > 127]
        return values, np.searchsorted(ends, offsets)


class DeltaCodec:
    """Encodes a column as varint deltas. Values must be non-decreasing within each message."""

    def pack(self, values: np.ndarray, offsets: np.ndarray) -> pa.Array:
        deltas = np.diff(values, prepend=0)
        deltas[offsets[:-1]] = values[offsets[:-1]]
        return VarintCodec().pack(deltas, offsets)

    def unpack(self, blobs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        deltas, offsets = VarintCodec().unpack(blobs)
        prefix_sums = lengths_to_offsets(deltas)
        return (
            prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
            offsets,
        )


@dataclass(frozen=True)
class Topic:
    """A message type for items routed to many addresses. Each item is an integer tuple encoded with ``formats``."""

    name: str
    formats: tuple[FixedWidthCodec | VarintCodec | DeltaCodec, ...]

    def post(
        self, sender: int, addresses: np.ndarray, *columns: np.ndarray
    ) -> pa.Table:
        """Build one message per address. The items must be sorted by address."""
        offsets = run_offsets(addresses)
        num_messages = len(offsets) - 1
        num_fields = len(self.formats)
        blobs = [
            codec.pack(column, offsets)
            for codec, column in zip(self.formats, columns, strict=True)
        ]
        by_message = pa.concat_arrays(blobs).take(
            np.arange(num_messages * num_fields)
            .reshape(num_fields, num_messages)
            .T.ravel()
        )
        bodies = pa.ListArray.from_arrays(
            np.arange(num_messages + 1) * num_fields, by_message.cast(pa.binary())
        )
        return _build_message_table(self.name, sender, addresses[offsets[:-1]], bodies)

    def read(self, inbox: pa.Table) -> list[np.ndarray]:
        """Decode this topic's messages into an array of per-item senders, followed by the item columns."""
        messages = select(inbox, self.name).sort_by("sender")
        bodies = messages["body"].combine_chunks()
        columns, offsets = zip(
            *(
                codec.unpack(pc.list_element(bodies, i))
                for i, codec in enumerate(self.formats)
            )
        )
        return [np.repeat(messages["sender"].to_numpy(), np.diff(offsets[0])), *columns]


def pack_state(topic: str, address: int, *arrays: np.ndarray) -> pa.Table:
    """Serialize whole integer arrays into one compressed message, for state that stays at one address."""
    body = []
    for values in arrays:
        width = max(
            1, (int(values.astype(np.uint64).max(initial=0)).bit_length() + 7) // 8
        )
        # Byte shuffle: bytes of equal significance are similar, so they compress best when stored together.
        body.append(
            bytes([width])
            + zstandard.compress(_pack_fixed_width(values, width).T.tobytes(), 1)
        )
    return _build_message_table(
        topic, address, np.array([address]), pa.array([body], pa.list_(pa.binary()))
    )


def unpack_state(inbox: pa.Table, topic: str) -> list[np.ndarray]:
    """Deserialize the arrays from a topic's single state message."""
    (body,) = select(inbox, topic)["body"].to_pylist()
    return [
        _unpack_fixed_width(
            np.frombuffer(zstandard.decompress(blob[1:]), np.uint8)
            .reshape(blob[0], -1)
            .T
        )
        for blob in body
    ]


def report(topic: str, sender: int, *metrics: int) -> pa.Table:
    """Build a metrics-only message. It is not meant for delivery; Spark can sum its ``figures`` column."""
    return _build_message_table(
        topic, sender, np.array([sender]), pa.nulls(1, pa.list_(pa.binary())), metrics
    )


def select(inbox: pa.Table, topic: str) -> pa.Table:
    return inbox.filter(pc.equal(inbox["topic"], topic))


def filter_by_topic(messages: DataFrame, *topics: str) -> DataFrame:
    return messages.filter(messages["topic"].isin(*topics))


def sum_reported_metrics(
    messages: DataFrame, topic: str, num_metrics: int
) -> tuple[int, ...]:
    """Sum each metric across all reports for a topic."""
    sum_exprs = (f"coalesce(sum(figures[{i}]), 0)" for i in range(num_metrics))
    return tuple(filter_by_topic(messages, topic).selectExpr(*sum_exprs).first())


def deliver(
    handler: Callable[[int, pa.Table], Iterable[pa.Table]],
    *messages: DataFrame,
    resident: DataFrame | None = None,
    schema: str = MESSAGE_SCHEMA,
) -> DataFrame:
    """Shuffle messages by address and return the combined output of ``handler(address, inbox)`` for each address.

    ``resident`` messages are also included in the inbox, and are not shuffled if they are bucketed by address.
    ``messages`` must not be selected from the same DataFrame as ``resident``, as the column references would be ambiguous.
    """

    def process_group(key: tuple[pa.Scalar, ...], inbox: pa.Table) -> pa.Table:
        return pa.concat_tables(handler(key[0].as_py(), inbox))

    def process_cogroup(
        key: tuple[pa.Scalar, ...], incoming: pa.Table, stored: pa.Table
    ) -> pa.Table:
        return process_group(
            key, pa.concat_tables([incoming, stored], promote_options="default")
        )

    grouped = reduce(DataFrame.unionByName, messages).groupBy("address")
    if resident is None:
        return grouped.applyInArrow(process_group, schema)
    return grouped.cogroup(resident.groupBy("address")).applyInArrow(
        process_cogroup, schema
    )


def map_messages(
    handler: Callable[[int, pa.Table], Iterable[pa.Table]], messages: DataFrame
) -> DataFrame:
    """Apply ``handler`` like :func:`deliver`, but without a shuffle. Each address must have a single message."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            for row, address in enumerate(batch["address"].to_pylist()):
                for outgoing in handler(address, pa.table(batch.slice(row, 1))):
                    yield from outgoing.to_batches()

    return messages.mapInArrow(process_partition, MESSAGE_SCHEMA)


def _build_message_table(
    topic: str,
    sender: int,
    addresses: np.ndarray,
    bodies: pa.Array,
    metrics: tuple = (),
) -> pa.Table:
    num_messages = len(addresses)
    return pa.table(
        {
            "address": addresses.astype(np.int64),
            "topic": pa.repeat(topic, num_messages),
            "sender": np.full(num_messages, sender, np.int64),
            "body": bodies,
            "figures": pa.array([metrics] * num_messages, pa.list_(pa.int64())),
        }
    )


def _pack_fixed_width(values: np.ndarray, width: int) -> np.ndarray:
    return np.ascontiguousarray(values, "<i8").view(np.uint8).reshape(-1, 8)[:, :width]


def _unpack_fixed_width(data: np.ndarray) -> np.ndarray:
    padded = np.zeros((len(data), 8), np.uint8)
    for byte_index in range(data.shape[1]):
        padded[:, byte_index] = data[:, byte_index]
    return padded.view("<i8").ravel()
