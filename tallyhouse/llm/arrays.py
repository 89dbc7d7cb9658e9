"""Ragged data as flat numpy arrays, for the work inside one task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """A random-looking permutation of unsigned 64-bit values: the finalizer of SplitMix64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive segments of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive segments, the number of its segment."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each start and length, joined end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sum_by_group(
    groups: np.ndarray, count: int, weights: np.ndarray | None = None
) -> np.ndarray:
    """The number of elements, or the sum of their whole-number weights, in each of ``count`` groups."""
    return np.bincount(groups, weights, minlength=count).astype(np.int64)


def run_offsets(keys: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal neighbours."""
    changes = np.ones(len(keys) + 1, bool)
    changes[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(changes)


def label_components(adjacent: np.ndarray) -> np.ndarray:
    """For each vertex of a symmetric adjacency matrix, the lowest vertex of its connected component."""
    roots = np.arange(len(adjacent))
    waiting = adjacent.sum(axis=1) > adjacent.diagonal()
    for root in np.flatnonzero(waiting):
        frontier = [root] if waiting[root] else []
        while len(frontier):
            roots[frontier], waiting[frontier] = root, False
            frontier = np.flatnonzero(adjacent[frontier].any(axis=0) & waiting)
    return roots


def to_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array without nulls, and the offsets of its values in them."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of :func:`bytes_of`, as a binary array."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Recut batches that are sorted by ``key`` so that no group is divided. Gives each with its groups' offsets."""
    held = None
    for batch in batches:
        held = batch if held is None else pa.concat_batches([held, batch])
        offsets = run_offsets(held[key].to_numpy())
        if len(offsets) > 2:
            yield held.slice(0, offsets[-2]), offsets[:-1]
            held = held.slice(offsets[-2])
    if held is not None and len(held):
        yield held, np.array([0, len(held)])
