"""SQL expressions for splitting delimited lines and strictly parsing their fields.

Spark's casts are too lenient for ledger data: they trim whitespace, accept ``2018`` as a date and truncate
``1.5`` to an integer. Each field is therefore validated against its exact format before casting.
"""

from __future__ import annotations

from enum import Enum

from tallyhouse.schemas import Field

_YEAR = "(?!0000)[0-9]{4}"
_DAY_OR_MONTH = "[0-9]{1,2}"
_INTEGER = "[+-]?[0-9]++"
_MANTISSA = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)"
_ZERO = r"[+-]?(?:0++(?:\.0*+)?|\.0++)"
_DECIMAL = rf"{_MANTISSA}(?:[eE][+-]?0*[0-9]{{1,3}})?"
# Numbers that round to zero, but whose exponent is outside the range a cast can handle.
_UNDERFLOW_OR_ZERO = rf"(?:{_ZERO}[eE]{_INTEGER}|{_MANTISSA}[eE]-0*+[0-9]{{4,}})"


class DateStyle(Enum):
    """The date format used by a feed. Day and month may have one or two digits."""

    ISO = "year-month-day"
    DOTTED = "day.month.year"
    DASHED = "day-month-year"


def split_fields(line: str, separator: str) -> str:
    """Build SQL that splits a line on separators outside double quotes, preserving the quotes."""
    field_pattern = f'[{separator}]((?:[^"{separator}]++|"[^"]*+"?)*+)'
    return (
        f"""IF(contains({line}, '"'), regexp_extract_all('{separator}' || {line}, r'{field_pattern}'),"""
        f" split({line}, r'\\{separator}'))"
    )


def has_unclosed_quote(line: str) -> str:
    quote_count = f"""octet_length({line}) - octet_length(replace({line}, '"'))"""
    return f"""(contains({line}, '"') AND ({quote_count}) % 2 = 1)"""


def unquote(field: str) -> str:
    """Build SQL that strips enclosing quotes and unescapes doubled inner quotes. Empty fields become null."""
    return f"""CASE
        WHEN {field} IN ('', '""') THEN NULL
        WHEN startswith({field}, '"') AND endswith({field}, '"')
            THEN replace(substr({field}, 2, length({field}) - 2), '""', '"')
        ELSE {field} END"""


def parse_value(text: str, field: Field, date_style: DateStyle) -> str:
    """Build SQL that parses text as the field's type. Invalid values become null."""
    if field.type == "string":
        return text
    if field.type == "date":
        return _parse_date(text, date_style)
    cast = f"try_cast({text} AS {field.type})"
    if field.type.startswith("decimal"):
        return (
            f"coalesce(CASE WHEN {_matches(text, _DECIMAL)} THEN {cast} END,"
            f" CASE WHEN {_matches(text, _UNDERFLOW_OR_ZERO)} THEN CAST(0 AS {field.type}) END)"
        )
    return f"CASE WHEN {_matches(text, _INTEGER)} THEN {cast} END"


def _parse_date(text: str, date_style: DateStyle) -> str:
    if date_style is DateStyle.ISO:
        pattern = f"{_YEAR}-{_DAY_OR_MONTH}-{_DAY_OR_MONTH}"
        iso_date = text
    else:
        separator = "." if date_style is DateStyle.DOTTED else "-"
        pattern = f"{_DAY_OR_MONTH}[{separator}]{_DAY_OR_MONTH}[{separator}]{_YEAR}"
        day = f"substring_index({text}, '{separator}', 1)"
        month = f"substring_index(substring_index({text}, '{separator}', 2), '{separator}', -1)"
        iso_date = f"concat_ws('-', right({text}, 4), {month}, {day})"
    return f"CASE WHEN {_matches(text, pattern)} THEN try_cast({iso_date} AS date) END"


def _matches(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'^{pattern}\z'"
