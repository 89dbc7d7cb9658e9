"""Tests for splitting delimited lines and parsing fields. The malformed input is synthetic."""

from __future__ import annotations

import pytest

from tallyhouse.functions.delimited import (
    DateStyle,
    has_unclosed_quote,
    split_fields,
    parse_value,
    unquote,
)
from tallyhouse.schemas import AMOUNT, RATE, Field
from tests.comparing import assert_rows


def test_lines_split_on_delimiters_outside_quotes(frame):
    long_field = 'a;""' * 50_000
    expected = {
        "a;b;": (["a", "b", None], False),
        '; a ;""': ([None, " a ", None], False),
        '"a;b";"say ""yes""";""""': (["a;b", 'say "yes"', '"'], False),
        'a"b;c"d;e': (['a"b;c"d', "e"], False),
        'a;"b;c': (["a", '"b;c'], True),
        f'"{long_field}";z': ([long_field.replace('""', '"'), "z"], False),
    }
    fields_expr = f"transform({split_fields('line', ';')}, field -> {unquote('field')})"
    result = frame("line string", [(line,) for line in expected]).selectExpr(
        "line", fields_expr, has_unclosed_quote("line")
    )
    assert {line: tuple(rest) for line, *rest in result.collect()} == expected


@pytest.mark.parametrize(
    ("kind", "dates", "valid", "invalid"),
    [
        (
            "date",
            DateStyle.ISO,
            {"2018-1-5": "2018-01-05", "2020-02-29": "2020-02-29"},
            [
                "2018",
                "18-01-05",
                "2018-02-29",
                "0000-01-01",
                " 2018-01-05",
                "2018-01-05T00",
                "2018-01-05\n",
            ],
        ),
        (
            "date",
            DateStyle.DOTTED,
            {"5.1.2018": "2018-01-05"},
            ["05-01-2018", "31.04.2018", "1.13.2018", "001.1.2018"],
        ),
        (
            "date",
            DateStyle.DASHED,
            {"05-01-2018": "2018-01-05"},
            ["05.01.2018", "2018-01-05", "0-1-2018"],
        ),
        (
            "int",
            DateStyle.ISO,
            {"+007": 7, "-2147483648": -(2**31)},
            ["2147483648", "1.0", "1e3"],
        ),
        (
            "bigint",
            DateStyle.ISO,
            {str(2**63 - 1): 2**63 - 1},
            [str(2**63), "1L", " 1", "1 ", "１", "-"],
        ),
        (
            AMOUNT,
            DateStyle.ISO,
            {
                "0E-8": 0,
                "-0.000000005": "-0.00000001",
                "1.5e3": 1500,
                "0e99": 0,
                "7e-999999999": 0,
                "9" * 15: "9" * 15,
            },
            [
                "1e15",
                "999999999999999.999999995",
                "1e999999999",
                "1,5",
                "1 204",
                "NaN",
                "Infinity",
                "1e",
                "1.5d",
            ],
        ),
        (
            AMOUNT,
            DateStyle.ISO,
            {"5.": 5, ".5": "0.5", "-.5e1": -5, "+5.E1": 50, ".0e9999": 0},
            [".", "-.", ".e1"],
        ),
        (RATE, DateStyle.ISO, {"999999.99999999": "999999.99999999"}, ["1000000"]),
    ],
)
def test_fields_are_parsed_strictly(frame, kind, dates, valid, invalid):
    expected = valid | dict.fromkeys(invalid)
    raw_df = frame("text string", [(text,) for text in expected])
    value_expr = parse_value("text", Field("value", kind), dates)
    assert_rows(
        raw_df.selectExpr("text", f"{value_expr} AS value"), list(expected.items())
    )
