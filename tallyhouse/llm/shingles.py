"""Compute word shingle sets for documents, along with their MinHash signatures and intersection sizes."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_offsets,
    mix64,
    sum_by_group,
)
from tallyhouse.llm.texts import TokenizedTexts, hash_strings, iter_batch_slices

# Batch size for hashing shingles, chosen so the working set fits in the CPU cache.
_CACHED_SHINGLES = 2**16
# Above this document frequency, a shingle is cheaper to count by matrix multiplication than pairwise.
_RARE_DOC_FREQUENCY = 8
_MATRIX_CELLS = 2**22


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes in one flat array, and the count per text.

    ASCII letters are lowercased. A text with fewer than ``width`` words yields one shingle, or none if it has no words.
    """
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    sizes = np.maximum(words.counts - width + 1, words.counts > 0)
    # Zero-pad each text so that a short text's only shingle does not extend into the next text.
    starts = lengths_to_offsets(words.counts + width)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], words.counts)] = hash_strings(words.vocabulary)[
        words.ids
    ]
    shingle_starts = concat_ranges(starts[:-1], sizes)
    shingles = np.zeros(len(shingle_starts), np.uint64)
    for offset in range(width):
        shingles = mix64(shingles + padded[offset:][shingle_starts])

    for start, end in pairwise(lengths_to_offsets(sizes).tolist()):
        shingles[start:end].sort()
    text_ids = lengths_to_segment_ids(sizes)
    is_distinct = np.ones(len(shingles), bool)
    is_distinct[1:] = (shingles[1:] != shingles[:-1]) | (text_ids[1:] != text_ids[:-1])
    return shingles[is_distinct], sum_by_group(text_ids[is_distinct], len(sizes))


def compute_minhash_signatures(
    shingles: np.ndarray, sizes: np.ndarray, num_hashes: int, seed: int
) -> np.ndarray:
    """Return a MinHash signature of ``num_hashes`` 16-bit values for each set. Empty sets get all zeros."""
    multipliers = np.random.default_rng(seed).integers(
        0, 2**32, num_hashes, dtype=np.uint32
    ) | np.uint32(1)
    signatures = np.zeros((len(sizes), num_hashes), np.uint16)
    non_empty_idx = np.flatnonzero(sizes)
    offsets = lengths_to_offsets(sizes[non_empty_idx])
    for batch in iter_batch_slices(sizes[non_empty_idx], _CACHED_SHINGLES):
        values = shingles[offsets[batch.start] : offsets[batch.stop]].astype(
            np.uint32
        ) | np.uint32(1)
        starts = offsets[batch] - offsets[batch.start]
        min_hashes = np.stack(
            [
                np.minimum.reduceat(values * multiplier, starts)
                for multiplier in multipliers
            ],
            axis=1,
        )
        signatures[non_empty_idx[batch]] = mix64(min_hashes.astype(np.uint64)).astype(
            np.uint16
        )
    return signatures


def pairwise_intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a dense matrix of exact pairwise intersection sizes. The number of sets must be bounded."""
    num_sets = len(sizes)
    order = np.argsort(shingles)
    doc_freqs = np.diff(run_offsets(shingles[order]))
    shingle_ids = lengths_to_segment_ids(doc_freqs)
    set_ids = lengths_to_segment_ids(sizes)[order]
    intersections = np.zeros((num_sets, num_sets), np.int64)

    is_rare = ((doc_freqs > 1) & (doc_freqs <= _RARE_DOC_FREQUENCY))[shingle_ids]
    rare_shingle_ids = shingle_ids[is_rare]
    rare_set_ids = set_ids[is_rare]
    for lag in range(1, min(num_sets, _RARE_DOC_FREQUENCY)):
        is_match = rare_shingle_ids[lag:] == rare_shingle_ids[:-lag]
        np.add.at(
            intersections.ravel(),
            rare_set_ids[lag:][is_match] * num_sets + rare_set_ids[:-lag][is_match],
            1,
        )
    intersections += intersections.T

    is_common = doc_freqs > _RARE_DOC_FREQUENCY
    col_idx = lengths_to_segment_ids(doc_freqs[is_common])
    row_idx = set_ids[is_common[shingle_ids]]
    block_width = max(1, _MATRIX_CELLS // num_sets)
    for start, end in pairwise(run_offsets(col_idx // block_width)):
        incidence = np.zeros((num_sets, col_idx[end - 1] % block_width + 1), np.float32)
        incidence[row_idx[start:end], col_idx[start:end] % block_width] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersections, sizes)
    return intersections
