"""Word tokenization and size-bounded batching of texts. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col

from tallyhouse.llm.arrays import lengths_to_offsets, run_offsets, sum_by_group

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Intermediate arrays use tens of times more memory than the text batch itself.
BATCH_BYTES = 4 * 2**20


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, in order. ``ids`` index ``vocabulary``; ``owners`` holds each word's text index."""

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        token_lists = pc.ascii_split_whitespace(texts)
        is_non_empty = pc.greater(pc.binary_length(token_lists.flatten()), 0)
        words = token_lists.flatten().filter(is_non_empty).dictionary_encode()
        text_ids = pc.list_parent_indices(token_lists).filter(is_non_empty).to_numpy()
        return cls(
            words.dictionary,
            words.indices.to_numpy(),
            text_ids,
            sum_by_group(text_ids, len(texts)),
        )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.cast(pa.large_binary()).to_numpy(False)),
        np.uint64,
    )


def iter_batch_slices(
    sizes: np.ndarray, batch_size: int = BATCH_BYTES
) -> Iterator[slice]:
    """Yield slices of consecutive rows whose sizes sum to about ``batch_size``. Rows are never split."""
    return (
        slice(start, end)
        for start, end in pairwise(
            run_offsets(lengths_to_offsets(sizes)[:-1] // batch_size)
        )
    )


def iter_text_batches(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield the row slice and texts for each batch of about ``batch_bytes`` bytes. Nulls become empty strings."""
    texts = texts.fill_null("")
    return (
        (rows, texts[rows])
        for rows in iter_batch_slices(pc.binary_length(texts).to_numpy(), batch_bytes)
    )


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply ``func`` to a text column in batches using an Arrow UDF, producing one result per text."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(batch) for _, batch in iter_text_batches(texts)])

    return arrow_udf(apply_in_batches, return_type)(
        (col(text) if isinstance(text, str) else text).cast("string")
    )
