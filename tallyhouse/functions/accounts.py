"""Column expressions for interpreting account types, account numbers and currency codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, rpad, when

# Account types. Both letters are Cyrillic; a Latin "A" is not a valid type.
ACTIVE = "А"
PASSIVE = "П"

# Legacy and current numeric currency codes for the rouble.
ROUBLE_CODES = ("810", "643")

# An account number begins with its ledger account, which begins with its first-order account.
ACCOUNT_NUMBER_DIGITS = 20
LEDGER_DIGITS = 5
FIRST_ORDER_DIGITS = 3


def balance_sign(char_type: str = "char_type") -> Column:
    """Return +1 if debits increase the balance, -1 if credits do, and 0 for an unknown account type."""
    return expr(
        f"CASE {char_type} WHEN '{ACTIVE}' THEN 1 WHEN '{PASSIVE}' THEN -1 ELSE 0 END"
    )


def is_rouble(currency_code: str = "currency_code") -> Column:
    return col(currency_code).isin(*ROUBLE_CODES)


def currency_class(currency_code: str = "currency_code") -> Column:
    """Return ``rub`` for rouble accounts and ``val`` otherwise."""
    return when(is_rouble(currency_code), "rub").otherwise("val")


def ledger_account(account_number: str = "account_number") -> Column:
    """Return the ledger prefix of an account number, right-padded with spaces if it is too short."""
    return rpad(account_number, LEDGER_DIGITS, " ")


def is_digits(text: Column, length: int) -> Column:
    return text.rlike(rf"^[0-9]{{{length}}}\z")


def chart_key(ledger: Column) -> Column:
    """Cast a ledger account to its numeric chart-of-accounts key, or null if it is malformed."""
    return when(is_digits(ledger, LEDGER_DIGITS), ledger.try_cast("bigint"))
