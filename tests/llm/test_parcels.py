from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.parcels import (
    FixedWidthCodec,
    DeltaCodec,
    VarintCodec,
    Topic,
    pack_state,
    unpack_state,
)

TOPIC = Topic("test", (DeltaCodec(), VarintCodec(), FixedWidthCodec(8)))
COUNTS = st.sampled_from(
    [0, 127, 128, 2**14 - 1, 2**14, 2**63 - 1]
) | st.integers(0, 2**63 - 1)
ITEMS = st.lists(
    st.tuples(st.integers(0, 2), COUNTS, COUNTS, st.integers(-(2**63), 2**63 - 1))
).map(sorted)


def items_to_columns(items: list[tuple]) -> np.ndarray:
    return np.array(items, np.int64).reshape(-1, 4).T


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(st.lists(ITEMS, min_size=1, max_size=3))
def test_each_destination_reads_its_items_in_sender_order(batches):
    messages = pa.concat_tables(
        [
            TOPIC.post(sender, *items_to_columns(items))
            for sender, items in enumerate(batches)
        ][::-1]
    )
    for address in range(3):
        expected = [
            (sender, *item[1:])
            for sender, items in enumerate(batches)
            for item in items
            if item[0] == address
        ]
        assert (
            list(
                zip(
                    *TOPIC.read(messages.filter(pc.equal(messages["address"], address)))
                )
            )
            == expected
        )


@settings(max_examples=50, deadline=None, database=None, derandomize=True)
@given(ITEMS)
def test_state_serialization_round_trips(items):
    arrays = items_to_columns(items)
    assert np.array_equal(unpack_state(pack_state("test", 0, *arrays), "test"), arrays)
