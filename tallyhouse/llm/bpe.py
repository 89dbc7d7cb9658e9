"""Byte-pair encoding (BPE) and decoding of full texts, using batched merges in NumPy.

The symbols of all distinct words in a batch are stored in one flat array. Each pass merges the lowest-ranked
pair in every word and removes words with no remaining merges from the working set. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, size, stack

from tallyhouse.llm.arrays import (
    to_byte_buffer,
    from_byte_buffer,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_offsets,
    sum_by_group,
)
from tallyhouse.llm.texts import map_texts, iter_batch_slices
from tallyhouse.llm.vocabulary import CHUNK_END, NO_MERGE, MergeRules, Vocabulary

_MAX_IDS_PER_DECODE_BATCH = 2**20


def encode_documents(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize ``text`` and add ``token_ids`` and ``n_tokens`` columns, replacing them if they already exist.

    Null or empty text produces no tokens. Texts and words are never truncated, an added token's string maps to
    that token, and the leftmost of equal pairs merges first. All rows are preserved, including duplicates, and
    an empty input produces an empty result.
    """
    # The stack generator prevents Spark from re-encoding the text for each Python UDF that reads the ids.
    encoded = documents.withColumn(
        "token_ids", stack(lit(1), encode("text", vocabulary))
    )
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode text as an array of token ids. See :func:`encode_documents`."""
    return map_texts(partial(encode_texts, vocabulary), "array<int>", text)


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text, including added tokens.

    A null array decodes to an empty string, and null or unknown ids are skipped. Invalid UTF-8 becomes U+FFFD.
    """

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [decode_ids(vocabulary, batch) for batch in iter_id_batches(id_lists)]
        )

    return arrow_udf(decode_batch, "string")(token_ids)


def iter_id_batches(id_lists: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive batches of token id lists, each small enough to decode at once."""
    sizes = id_lists.value_lengths().fill_null(0).to_numpy()
    return (
        id_lists[rows] for rows in iter_batch_slices(sizes, _MAX_IDS_PER_DECODE_BATCH)
    )


def encode_texts(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    """Encode non-null texts, splitting each distinct chunk and merging each distinct word only once."""
    chunks, chunk_offsets = _split_at_spaces(texts)
    chunks = chunks.dictionary_encode()
    words, word_offsets, added_ids = _split_words(vocabulary, chunks.dictionary)

    words = words.dictionary_encode()
    data, offsets = to_byte_buffer(words.dictionary)
    symbols = vocabulary.byte_ids[0][data]
    symbols[offsets[1:] - 1] = vocabulary.byte_ids[1][data[offsets[1:] - 1]]
    ids, lengths = apply_merges(symbols, np.diff(offsets), vocabulary.merges)

    # Append each occurrence of an added token as a single-token word.
    word_ids = words.indices.to_numpy().copy()
    added_idx = np.flatnonzero(added_ids >= 0)
    word_ids[added_idx] = len(lengths) + np.arange(len(added_idx))
    ids = np.append(ids, added_ids[added_idx])
    offsets = lengths_to_offsets(np.append(lengths, np.ones_like(added_idx)))

    ids, offsets = _gather_and_concat(ids, offsets, word_ids, word_offsets)
    ids, offsets = _gather_and_concat(
        ids, offsets, chunks.indices.to_numpy(), chunk_offsets
    )
    return pa.ListArray.from_arrays(offsets, ids)


def apply_merges(
    symbols: np.ndarray, lengths: np.ndarray, merges: MergeRules
) -> tuple[np.ndarray, np.ndarray]:
    """Apply all BPE merges to concatenated words. Return the flattened tokens and the token count per word."""
    word_ids = lengths_to_segment_ids(lengths).astype(np.int32)
    ranks = np.empty(len(symbols), np.int32)
    changed = np.ones(len(symbols), bool)
    finished = [(word_ids[:0], symbols[:0])]
    while len(symbols):
        # ranks[i] is the merge rank of symbols i and i + 1. Only pairs containing a new symbol are looked up again.
        ranks[changed] = NO_MERGE
        stale_idx = np.flatnonzero(
            (changed[:-1] | changed[1:]) & (word_ids[:-1] == word_ids[1:])
        )
        ranks[stale_idx] = merges.rank_of(symbols[stale_idx], symbols[stale_idx + 1])

        offsets = run_offsets(word_ids)
        min_ranks = np.repeat(
            np.minimum.reduceat(ranks, offsets[:-1]), np.diff(offsets)
        )
        active = min_ranks != NO_MERGE
        finished.append((word_ids[~active], symbols[~active]))
        merge_idx = np.flatnonzero((ranks == min_ranks) & active)
        if merges.ordered:
            # Pairs overlap in a run of identical symbols, so merge only every second pair.
            run_start = np.maximum.accumulate(
                np.where(np.diff(merge_idx, prepend=-2) > 1, merge_idx, 0)
            )
            merge_idx = merge_idx[(merge_idx - run_start) % 2 == 0]
        else:
            merge_idx = merge_idx[run_offsets(word_ids[merge_idx])[:-1]]

        symbols, changed = symbols.copy(), np.zeros(len(symbols), bool)
        symbols[merge_idx], changed[merge_idx], active[merge_idx + 1] = (
            merges.results[ranks[merge_idx]],
            True,
            False,
        )
        active = np.flatnonzero(active)
        symbols = symbols[active]
        word_ids = word_ids[active]
        ranks = ranks[active]
        changed = changed[active]
    word_ids, tokens = map(np.concatenate, zip(*finished))
    return tokens[np.argsort(word_ids, kind="stable")], sum_by_group(
        word_ids, len(lengths)
    )


def decode_ids(vocabulary: Vocabulary, id_lists: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    tokens = vocabulary.spellings.take(
        pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary.spellings)))
    )
    is_known = tokens.is_valid().to_numpy(zero_copy_only=False)
    offsets = lengths_to_offsets(is_known)[
        lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    ]
    joined = pc.binary_join(
        pa.ListArray.from_arrays(offsets, tokens.drop_null()), vocabulary.joint
    )
    return pa.array(
        [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
    )


def _split_at_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into independently encodable chunks. Return the chunks and each text's chunk offsets.

    A chunk ends before a space adjacent to a visible ASCII character, since no word can span that boundary.
    """
    data, offsets = to_byte_buffer(texts)
    is_visible = (data > 32) & (data < 127)
    boundaries = np.zeros(len(data) + 1, bool)
    boundaries[offsets] = True
    next_is_visible = np.append(is_visible[1:], False) & ~boundaries[1:]
    boundaries[1:-1] |= (data[1:] == 32) & (is_visible[:-1] | next_is_visible[1:])
    boundaries = np.flatnonzero(boundaries)
    return from_byte_buffer(data, boundaries), np.searchsorted(boundaries, offsets)


def _split_words(
    vocabulary: Vocabulary, chunks: pa.Array
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Pre-tokenize chunks. Return the words, each chunk's word offsets and each word's added-token id (or -1)."""
    text = CHUNK_END.join(
        [
            *(
                chunk.decode("utf-8", "replace")
                for chunk in chunks.to_numpy(zero_copy_only=False)
            ),
            "",
        ]
    )
    pieces, added_by_position = [], {}
    for i, part in enumerate(vocabulary.added_pattern.split(text)):
        if i % 2:
            added_by_position[len(pieces)] = vocabulary.added_tokens[part]
        pieces += [part] if i % 2 else vocabulary.words(part)
    added_ids = np.full(len(pieces), -1, np.int32)
    added_ids[list(added_by_position)] = list(added_by_position.values())
    pieces = pa.array(pieces, pa.large_string())
    is_word = pc.binary_length(pieces).to_numpy() > 0
    return (
        pieces.filter(is_word),
        np.append(0, lengths_to_offsets(is_word)[1:][~is_word]),
        added_ids[is_word],
    )


def _gather_and_concat(
    values: np.ndarray,
    offsets: np.ndarray,
    indices: np.ndarray,
    index_offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the lists selected by each segment of ``indices``. Return the new values and offsets."""
    lengths = np.diff(offsets)[indices]
    return (
        values[concat_ranges(offsets[indices], lengths)],
        lengths_to_offsets(lengths)[index_offsets],
    )
