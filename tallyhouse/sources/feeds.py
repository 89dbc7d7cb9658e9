"""Feed definitions: the CSV dialect, target table and merge rules for each type of input file."""

from __future__ import annotations

from dataclasses import dataclass

from tallyhouse.functions.delimited import DateStyle
from tallyhouse.schemas import (
    ACCOUNTS,
    CHART,
    CURRENCIES,
    POSTINGS,
    RATES,
    REPORT_COPY,
    SNAPSHOTS,
    TableSpec,
)


class RejectedDelivery(ValueError):
    """Raised when a delivery cannot be loaded because of a validation error or an unreadable or missing file."""


class MissingFile(RejectedDelivery):
    """Raised when a delivery has no file for the feed."""


@dataclass(frozen=True)
class Feed:
    """A feed of delimited files whose headers map to table columns by name, ignoring case and order.

    ``must_name``: columns required in the header (default: all). Other columns are null when absent.
    ``only_known_names``: reject a header with an unknown or duplicate name instead of dropping that column.
    ``cut_to_width``: string columns that are truncated to their width instead of being rejected when too long.
    ``updatable``: columns updated when a row matches an existing key (default: all).
    """

    table: TableSpec
    separator: str = ";"
    encoding: str = "UTF-8"
    dates: DateStyle = DateStyle.ISO
    must_name: tuple[str, ...] | None = None
    only_known_names: bool = False
    cut_to_width: tuple[str, ...] = ()
    updatable: tuple[str, ...] | None = None

    @property
    def name(self) -> str:
        return self.table.name


BALANCE_FEED = Feed(SNAPSHOTS, dates=DateStyle.DOTTED)
POSTING_FEED = Feed(POSTINGS, dates=DateStyle.DASHED)
ACCOUNT_FEED = Feed(ACCOUNTS)
CURRENCY_FEED = Feed(
    CURRENCIES, encoding="ISO-8859-1", cut_to_width=("currency_code", "code_iso_char")
)
RATE_FEED = Feed(RATES)
CHART_FEED = Feed(
    CHART,
    must_name=("ledger_account", "start_date", "end_date"),
    updatable=("chapter", "ledger_account_name", "end_date"),
)

DICTIONARY_FEEDS = (CURRENCY_FEED, RATE_FEED, CHART_FEED)
# Listed in load order within a delivery.
FEEDS = (BALANCE_FEED, POSTING_FEED, ACCOUNT_FEED, *DICTIONARY_FEEDS)
FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}

# Manually edited trial balances submitted for re-import.
EDITED_REPORTS = Feed(REPORT_COPY, separator=",", must_name=(), only_known_names=True)
