"""Exact decimal arithmetic on monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tallyhouse.schemas import AMOUNT, RATE, TOTAL


def to_roubles(amount: str, rate: str = "rate", result: str = AMOUNT) -> Column:
    """Multiply an amount by an exchange rate, rounding once (half away from zero) to eight decimal places.

    Spark reduces the scale of a product whose precision exceeds 38 digits. Casting the operands to their
    declared types keeps the product an exact ``decimal(38,16)``. Most rates are 1 and skip the multiplication.
    """
    product = f"CAST({amount} AS {AMOUNT}) * CAST({rate} AS {RATE})"
    return expr(
        f"IF({rate} = 1, CAST({amount} AS {result}), CAST({product} AS {result}))"
    )


def total(amount: str, result: str = TOTAL, where: str = "true") -> Column:
    """Return the exact sum of a SQL expression over rows matching ``where``, or 0 if there are no values."""
    return expr(f"CAST(coalesce(sum({amount}) FILTER (WHERE {where}), 0) AS {result})")


def apply_sign(amount: str, sign: str = "sign") -> Column:
    """Multiply an amount by a sign of +1, -1 or 0, preserving its data type. Nulls are treated as 0."""
    return expr(
        f"coalesce(CASE {sign} WHEN 1 THEN {amount} WHEN -1 THEN -({amount}) END, 0)"
    )
