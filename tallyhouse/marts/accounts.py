"""Account dimension lookups and classification."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, greatest, least, lit

from tallyhouse.functions.accounts import ledger_account
from tallyhouse.operators.profile import FactProfile
from tallyhouse.operators.versions import (
    END_OF_TIME,
    build_effective_spans,
    join_point_in_time,
    assign_island_ids,
    versions_valid_during,
)
from tallyhouse.periods import Period
from tallyhouse.schemas import ACCOUNT_HISTORY, ACCOUNTS

SIDES = ("credit", "debet")
ATTRIBUTES = ("account_number", "char_type", "currency_rk", "currency_code")


def with_ledger_account(accounts: DataFrame) -> DataFrame:
    return accounts.withColumn("ledger_account", ledger_account())


def with_account_attributes(
    account_days: DataFrame,
    accounts: DataFrame,
    attributes: Sequence[str],
    within: Period | None = None,
) -> DataFrame:
    """Add point-in-time account attributes to rows that are unique by ``on_date`` and ``account_rk``.

    No skew handling is needed because each account has at most one row per day. Pass a period
    covering all input dates as ``within`` to avoid reading older history.
    """
    spans = build_effective_spans(accounts, ACCOUNT_HISTORY, attributes, within)
    return join_point_in_time(
        account_days, spans, "account_rk", "on_date", skewed=False
    )


def profile_postings(postings: DataFrame) -> FactProfile:
    return FactProfile.of(
        postings, "oper_date", [f"{side}_account_rk" for side in SIDES]
    )


def with_leg_accounts(
    postings: DataFrame,
    accounts: DataFrame,
    attributes: Sequence[str],
    sides: Sequence[str] = SIDES,
    profile: FactProfile | None = None,
    skewed: bool = True,
) -> DataFrame:
    """Add ``<side>_<attribute>`` columns from each side's account version effective on ``oper_date``.

    The join compares a posting with every span of its account, so the history is first pruned to the
    postings' date range. Pass a precomputed ``profile`` of the postings to save a scan.
    """
    profile = profile or profile_postings(postings)
    spans = build_effective_spans(accounts, ACCOUNT_HISTORY, attributes, profile.period)
    for side in sides:
        join_options = {
            "prefix": f"{side}_",
            "skewed": skewed,
            "keys_from": profile.sample,
        }
        postings = join_point_in_time(
            postings, spans, f"{side}_account_rk", "oper_date", **join_options
        )
    return postings


def build_version_coverage(accounts: DataFrame, account_keys: DataFrame) -> DataFrame:
    """Build a ``has_version`` history covering all dates for each ``account_rk`` in ``account_keys``.

    Adds an open-ended fallback version that starts before all others, so it applies whenever no real version
    is effective. A single lookup can then distinguish a listed account with no version from an unlisted account.
    """
    versions = accounts.selectExpr(
        "account_rk", "data_actual_date", "data_actual_end_date", "true AS has_version"
    )
    fallback_versions = (
        account_keys.select("account_rk")
        .distinct()
        .selectExpr("*", "DATE'0000-01-01'", END_OF_TIME, "false")
    )
    return versions.union(fallback_versions)


def versions_in_period(accounts: DataFrame, period: Period) -> DataFrame:
    """Return the account versions that overlap a period, with the number of overlapping days."""
    overlap_start = greatest("data_actual_date", lit(period.first))
    overlap_end = least("data_actual_end_date", lit(period.last))
    overlap_days = greatest(datediff(overlap_end, overlap_start) + 1, lit(0))
    return versions_valid_during(accounts, ACCOUNT_HISTORY, period).withColumn(
        "days_in_period", overlap_days
    )


def repair_account_history(accounts: DataFrame) -> DataFrame:
    """Resolve overlapping versions and merge contiguous versions with identical attributes."""
    spans = build_effective_spans(accounts, ACCOUNT_HISTORY, ATTRIBUTES)
    return (
        assign_island_ids(spans, "account_rk", ATTRIBUTES)
        .groupBy("account_rk", "stretch", *ATTRIBUTES)
        .agg(
            F.min("valid_from").alias("data_actual_date"),
            F.max("valid_to").alias("data_actual_end_date"),
        )
        .select(*ACCOUNTS.columns)
    )
