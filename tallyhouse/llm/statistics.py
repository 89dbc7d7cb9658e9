"""Per-text counts and the length-normalized features used by the quality models."""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import to_byte_buffer, run_offsets, sum_by_group
from tallyhouse.llm.texts import TokenizedTexts

# Byte values in each character class. Non-ASCII characters are counted by their UTF-8 leading byte.
CHARACTER_CLASSES = {
    "n_upper": string.ascii_uppercase.encode(),
    "n_lower": string.ascii_lowercase.encode(),
    "n_digits": string.digits.encode(),
    "n_symbols": b"#*$%&|<>",
    "n_stops": b".?",
    "n_commas": b",;:",
    "n_exclamations": b"!",
    "n_beyond_ascii": bytes(range(0xC0, 0x100)),
}
_NON_WORD_BYTES = string.whitespace.encode() + bytes(range(0x80, 0xC0))

COUNTS = (
    "n_words",
    "word_chars",
    "n_distinct_words",
    "n_top_word",
    "n_letterless_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *CHARACTER_CLASSES,
)

# Each feature is a (numerator, denominator) pair of counts. A denominator of None means the raw count.
FEATURES = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "top_word_share": ("n_top_word", "n_words"),
    "letterless_word_share": ("n_letterless_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "commas_per_word": ("n_commas", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "upper_share": ("n_upper", "word_chars"),
    "lower_share": ("n_lower", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "beyond_ascii_share": ("n_beyond_ascii", "word_chars"),
}


def compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``COUNTS`` for each text. The input must not contain nulls.

    ``word_chars`` is the number of code points in words, and ``n_top_word`` is the count of the most frequent word.
    ``n_repeat_words`` counts the words covered by repeated trigrams, including the first occurrence.
    Lines are split on line feeds and blank lines are ignored; ``n_dup_lines`` counts duplicates of an earlier line.
    """
    words = TokenizedTexts.of(texts)
    counts = _count_characters(texts) | _count_words(words) | _count_lines(texts)
    return {name: counts[name] for name in COUNTS}


def build_feature_matrix(
    counts: Mapping[str, np.ndarray], features: Sequence[str]
) -> np.ndarray:
    """Build a matrix with one row per text and one column per feature. Ratios with a zero denominator are 0."""
    ratios = (FEATURES[name] for name in features)
    return np.column_stack(
        [
            counts[numer] / (np.maximum(counts[denom], 1) if denom else 1)
            for numer, denom in ratios
        ]
    )


def _count_characters(texts: pa.Array) -> dict[str, np.ndarray]:
    other_class = len(CHARACTER_CLASSES)
    byte_to_class = np.full(256, other_class, np.uint8)
    for class_id, class_bytes in (
        *enumerate(CHARACTER_CLASSES.values()),
        (other_class + 1, _NON_WORD_BYTES),
    ):
        byte_to_class[list(class_bytes)] = class_id
    data, offsets = to_byte_buffer(texts)
    bin_ids = np.repeat(np.arange(len(texts)) * (other_class + 2), np.diff(offsets))
    bin_ids += byte_to_class[data]
    histogram = sum_by_group(bin_ids, len(texts) * (other_class + 2)).reshape(
        len(texts), other_class + 2
    )
    return dict(zip(CHARACTER_CLASSES, histogram.T)) | {
        "word_chars": histogram[:, : other_class + 1].sum(axis=1)
    }


def _count_words(words: TokenizedTexts) -> dict[str, np.ndarray]:
    num_texts = len(words.counts)
    vocab_size = max(1, len(words.vocabulary))
    text_word_keys = words.owners * vocab_size + words.ids
    sorted_keys = np.sort(text_word_keys)
    offsets = run_offsets(sorted_keys)
    run_text_ids = sorted_keys[offsets[:-1]] // vocab_size
    top_word_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(top_word_counts, run_text_ids, np.diff(offsets))
    has_letter = pc.match_substring_regex(words.vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )

    # Assign dense ids to bigrams before adding the third word, so trigram keys are collision-free and fit in 64 bits.
    starts = np.flatnonzero(words.owners[:-2] == words.owners[2:])
    _, bigram_ids = np.unique(
        text_word_keys[starts] * vocab_size + words.ids[starts + 1], return_inverse=True
    )
    _, trigram_ids, trigram_counts = np.unique(
        bigram_ids * vocab_size + words.ids[starts + 2],
        return_inverse=True,
        return_counts=True,
    )
    is_repeated = np.zeros(len(words.ids), bool)
    is_repeated[starts[trigram_counts[trigram_ids] > 1, None] + np.arange(3)] = True
    return {
        "n_words": words.counts,
        "n_distinct_words": sum_by_group(run_text_ids, num_texts),
        "n_top_word": top_word_counts,
        "n_letterless_words": sum_by_group(
            words.owners[~has_letter[words.ids]], num_texts
        ),
        "n_repeat_words": sum_by_group(words.owners[is_repeated], num_texts),
    }


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    is_non_blank = pc.greater(
        pc.binary_length(pc.ascii_ltrim_whitespace(line_lists.flatten())), 0
    )
    lines = line_lists.flatten().filter(is_non_blank).dictionary_encode()
    text_ids = pc.list_parent_indices(line_lists).filter(is_non_blank).to_numpy()
    dict_size = max(1, len(lines.dictionary))
    distinct_counts = sum_by_group(
        np.unique(text_ids * dict_size + lines.indices.to_numpy()) // dict_size,
        len(texts),
    )
    line_counts = sum_by_group(text_ids, len(texts))
    return {"n_lines": line_counts, "n_dup_lines": line_counts - distinct_counts}
