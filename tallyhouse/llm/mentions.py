"""Detect and mask PII in text, and extract other identifier-like tokens as candidates."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import regex

# PII types that can be recognized by format. A match that fails after its first run of characters would also fail
# from every later position in that run, so (*SKIP) avoids retrying those positions.
PII_PATTERNS = {
    "email": regex.compile(
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"),
    "card": regex.compile(r"[0-9](?:[\x20-]?[0-9]++)++"),
    "phone": regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
# A long token of letters and digits that directly follows a credential keyword.
SECRET = "secret"
# Every mention contains at least one of these characters.
PREFILTER_PATTERN = "[0-9@]"

_TOKEN = regex.compile(
    r"(?<![\w@])(?=[A-Za-z._+/-]{0,64}+[0-9@])@?[A-Za-z0-9]++(?:[._@+/-]++[A-Za-z0-9]++)*+"
)
_CREDENTIAL_NAME = regex.compile(
    r"""(?i)(?:(?:token|secret|passw(?:or)?d|(?:api|access|secret|private)[ _-]?key)["']?\s*[:=]|bearer\s)\s*["']?\Z"""
)
_MIN_IDENTIFIER_LENGTH = 6
_MIN_SECRET_LENGTH = 16
_CONTEXT_CHARS = 64
_DIGITS_TO_ZERO = str.maketrans("123456789", "0" * 9)

# (kind, start, end), where end is exclusive.
Span = tuple[str, int, int]


class Mention(NamedTuple):
    """A span in code point offsets, with its ``value`` and context ``patterns``. ``kind`` is None for candidates."""

    kind: str | None
    start: int
    end: int
    value: str
    patterns: list[str]


def find_pattern_matches(text: str) -> Iterator[Span]:
    """Yield the leftmost matches of each PII pattern that pass validation. Invalid matches are not rescanned."""
    for kind, pattern in PII_PATTERNS.items():
        if kind != "email" or "@" in text:
            yield from (
                (kind, *match.span())
                for match in pattern.finditer(text)
                if _is_valid(kind, match[0])
            )


def find_mentions(text: str) -> Iterator[Mention]:
    """Yield valid PII matches, then secrets and candidates (tokens of six or more characters with a digit or @)."""
    matched_mask = bytearray(len(text))
    for kind, start, end in find_pattern_matches(text):
        matched_mask[start:end] = b"\1" * (end - start)
        yield Mention(
            kind,
            start,
            end,
            text[start:end],
            _extract_context_patterns(text, start, end),
        )
    for match in _TOKEN.finditer(text):
        if _is_secret(text, *match.span()):
            yield Mention(
                SECRET,
                *match.span(),
                match[0],
                _extract_context_patterns(text, *match.span()),
            )
        elif (
            len(match[0]) >= _MIN_IDENTIFIER_LENGTH
            and matched_mask.find(1, *match.span()) < 0
        ):
            yield Mention(
                None,
                *match.span(),
                match[0],
                _extract_context_patterns(text, *match.span()),
            )


def mask_spans(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with a ``[KIND]`` placeholder.

    Masking can expose a card number adjacent to a span, so the text is rescanned and masked until no matches remain.
    """
    while spans := sorted(spans, key=lambda span: (span[1], -span[2])):
        parts, cursor = [], 0
        for kind, start, end in spans:
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        text = "".join([*parts, text[cursor:]])
        spans = find_pattern_matches(text)
    return text


def _is_valid(kind: str, value: str) -> bool:
    if kind == "ip":
        return all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in value.split(".")
        )
    digits = [int(char) for char in value if char.isdigit()]
    if kind == "card":
        luhn_sum = sum(digits[-1::-2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]
        )
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def _is_secret(text: str, start: int, end: int) -> bool:
    value = text[start:end]
    if (
        len(value) < _MIN_SECRET_LENGTH
        or "@" in value
        or not any(map(str.isalpha, value))
    ):
        return False
    return bool(_CREDENTIAL_NAME.search(text[max(0, start - _CONTEXT_CHARS) : start]))


def _extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return context patterns with _ for the span: one word before, two before, one on each side and two after."""
    before = [
        "^",
        "^",
        *text[max(0, start - _CONTEXT_CHARS) : start]
        .lower()
        .translate(_DIGITS_TO_ZERO)
        .split(),
    ]
    after = [
        *text[end : end + _CONTEXT_CHARS].lower().translate(_DIGITS_TO_ZERO).split(),
        "$",
        "$",
    ]
    return [
        f"{before[-1]} _",
        f"{before[-2]} {before[-1]} _",
        f"{before[-1]} _ {after[0]}",
        f"_ {after[0]} {after[1]}",
    ]
