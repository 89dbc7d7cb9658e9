"""A byte-level BPE vocabulary and its pre-tokenization rules, loaded from a ``tokenizer.json`` file."""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex

# Split pattern of the ByteLevel pre-tokenizer, used when its built-in regex is enabled.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Split pattern for vocabularies that use an end-of-word suffix and drop whitespace.
WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Delimiter for pre-tokenizing many chunks in one pass. Safe because decoded text never contains a lone surrogate.
CHUNK_END = "\udcff"

NO_MERGE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class MergeRules:
    """BPE merge rules, stored as sorted symbol-pair keys and their ``ranks``. ``results`` is indexed by rank.

    ``ordered`` is true if no merge can produce a pair with a lower rank than its own.
    """

    keys: np.ndarray
    ranks: np.ndarray
    results: np.ndarray
    ordered: bool

    @classmethod
    def of(
        cls, left: np.ndarray, right: np.ndarray, merged_ids: np.ndarray
    ) -> MergeRules:
        ranks = np.arange(len(merged_ids), dtype=np.int32)
        # Deduplicate pairs, keeping the last rule. The sentinel key appended below keeps searches in bounds.
        keys, reversed_indices = np.unique(
            _pair_keys(left, right)[::-1], return_index=True
        )
        producer_rank = np.full(
            max(left.max(initial=0), right.max(initial=0), merged_ids.max(initial=0))
            + 1,
            -1,
        )
        np.maximum.at(producer_rank, merged_ids, ranks)
        ordered = bool(
            (np.maximum(producer_rank[left], producer_rank[right]) < ranks).all()
        )
        return cls(
            np.append(keys, np.iinfo(np.int64).max),
            np.append(ranks[::-1][reversed_indices], NO_MERGE),
            merged_ids,
            ordered,
        )

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's rank by binary search, returning ``NO_MERGE`` for pairs without a rule."""
        keys = _pair_keys(left, right)
        indices = np.searchsorted(self.keys, keys)
        return np.where(
            self.keys[indices] == keys, self.ranks[indices], NO_MERGE
        ).astype(np.int32)


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables and rules for encoding and decoding text.

    ``byte_ids`` holds each byte's token ID, both within a word and at the end of one. Decoding concatenates the
    tokens' byte strings from ``spellings``, using ``joint`` as the separator.
    """

    added_tokens: dict[str, int]
    added_pattern: regex.Pattern
    normalizers: tuple[Callable[[str], str], ...]
    word_pattern: regex.Pattern
    byte_ids: np.ndarray
    merges: MergeRules
    spellings: pa.Array
    joint: bytes

    @classmethod
    def from_file(cls, path: str | Path) -> Vocabulary:
        """Load a tokenizer, raising ``ValueError`` for unsupported options that would produce incorrect encodings.

        The file's truncation, padding and post-processing settings are ignored.
        """
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        _reject_unsupported("models other than BPE", model["type"] != "BPE")
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges"):
            _reject_unsupported(option, model.get(option))
        for token in config["added_tokens"]:
            is_plain = not (
                token["single_word"]
                or token["lstrip"]
                or token["rstrip"]
                or " " in token["content"]
            )
            _reject_unsupported(
                f"the added token {token['content']}",
                not is_plain or (token["normalized"] and config["normalizer"]),
            )

        token_ids = model["vocab"]
        alphabet = _byte_alphabet()
        suffixes = ("", model.get("end_of_word_suffix") or "")
        _reject_unsupported(
            "vocabularies without every byte",
            any(
                char + suffix not in token_ids
                for char in alphabet
                for suffix in suffixes
            ),
        )
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        rules = np.array(
            [
                (token_ids[left], token_ids[right], token_ids[left + right])
                for left, right in pairs
            ],
            np.int32,
        ).reshape(-1, 3)
        longest_first_pattern = "|".join(
            map(regex.escape, sorted(added_tokens, key=len, reverse=True))
        )
        return cls(
            added_tokens,
            regex.compile(f"({longest_first_pattern or '(?!)'})"),
            tuple(
                map(
                    _build_normalizer,
                    _flatten_steps(config["normalizer"], "normalizers"),
                )
            ),
            _compile_chunk_pattern(
                _word_pattern(
                    list(_flatten_steps(config["pre_tokenizer"], "pretokenizers"))
                )
            ),
            np.array(
                [
                    [token_ids[char + suffix] for char in alphabet]
                    for suffix in suffixes
                ],
                np.int32,
            ),
            MergeRules.of(*rules.T),
            *_build_decode_table(token_ids | added_tokens, config["decoder"]),
        )

    def words(self, text: str) -> list[str]:
        """Normalize and split text that contains no added tokens. Each ``CHUNK_END`` yields an empty string."""
        for normalize in self.normalizers:
            text = normalize(text)
        return self.word_pattern.findall(text)


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _byte_alphabet() -> list[str]:
    """Map each byte to its Latin-1 character if visible, otherwise to the next unused code point from U+0100."""
    fallback_chars = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 32 else next(fallback_chars)
        for byte in range(256)
    ]


def _flatten_steps(step: dict | None, children_key: str) -> Iterator[dict]:
    if step and step["type"] == "Sequence":
        for child in step[children_key]:
            yield from _flatten_steps(child, children_key)
    elif step:
        yield step


def _build_normalizer(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD"}:
            return partial(unicodedata.normalize, step["type"])
        case {"type": "Lowercase"}:
            # The tokenizer format lowercases each character independently, so bypass Python's final-sigma rule.
            return lambda text: text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            return partial(regex.compile(r"\s+").sub, " ")
    raise ValueError(f"not supported: the normalizer {step}")


def _word_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False} as step] if step.get(
            "use_regex", True
        ):
            return BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if (
            pattern == WORD_END_PATTERN
        ):
            return pattern
    raise ValueError(f"not supported: the pre-tokenizer {steps}")


def _compile_chunk_pattern(pattern: str) -> regex.Pattern:
    """Compile one of the two split patterns, modified to treat ``CHUNK_END`` as the end of a text."""
    bounded_pattern = pattern.replace(r"\S", r"[^\s]").replace("[^", f"[^{CHUNK_END}")
    return regex.compile(f"{CHUNK_END}|({bounded_pattern})")


def _build_decode_table(
    token_ids: dict[str, int], decoder: dict | None
) -> tuple[pa.Array, bytes]:
    """Return the ID-to-bytes table and the token separator.

    Without a decoder, tokens are kept verbatim and space-separated. A ByteLevel decoder restores the original bytes.
    """
    _reject_unsupported(
        f"the decoder {decoder}", decoder and decoder["type"] != "ByteLevel"
    )
    char_to_byte = {char: byte for byte, char in enumerate(_byte_alphabet())}
    token_bytes = [None] * (max(token_ids.values()) + 1)
    for token, token_id in token_ids.items():
        is_byte_encoded = decoder and all(char in char_to_byte for char in token)
        token_bytes[token_id] = (
            bytes(map(char_to_byte.get, token)) if is_byte_encoded else token.encode()
        )
    return pa.array(token_bytes, pa.binary()), b"" if decoder else b" "


def _reject_unsupported(feature: str, present: object) -> None:
    if present:
        raise ValueError(f"not supported: {feature}")
