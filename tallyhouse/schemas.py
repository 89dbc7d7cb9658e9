"""Warehouse table schemas: detail (``ds``), marts (``dm``), staging (``stg``) and the run log (``logs``)."""

from __future__ import annotations

from dataclasses import dataclass, replace

AMOUNT = "decimal(23,8)"
TOTAL = "decimal(38,8)"
RATE = "decimal(14,8)"


@dataclass(frozen=True)
class Field:
    """A column definition. Loads enforce ``required`` and, for strings, the maximum ``width`` in characters."""

    name: str
    type: str
    required: bool = False
    width: int | None = None


@dataclass(frozen=True)
class History:
    """The record key and validity interval columns of a versioned dimension.

    Both bounds are inclusive, and a null end date means the interval is open-ended.
    """

    record: str
    start: str = "data_actual_date"
    end: str = "data_actual_end_date"


@dataclass(frozen=True)
class TableSpec:
    """A table definition. Jobs overwrite the table in full or by its ``partition`` column.

    ``repeats_daily`` marks tables where most rows match the previous day's except for the date.
    """

    layer: str
    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    partition: str | None = None
    repeats_daily: bool = False

    @property
    def full_name(self) -> str:
        return f"{self.layer}.{self.name}"

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def casts(self) -> list[str]:
        """SQL expressions that select the table's columns by name and cast them to their declared types."""
        return [
            f"CAST({field.name} AS {field.type}) AS {field.name}"
            for field in self.fields
        ]

    def with_fields(self, *fields: Field) -> TableSpec:
        return replace(self, fields=self.fields + fields)


ACCOUNT_HISTORY = History("account_rk")
CURRENCY_HISTORY = History("currency_rk")
RATE_HISTORY = History("currency_rk")
CHART_HISTORY = History("ledger_account", "start_date", "end_date")

SNAPSHOTS = TableSpec(
    "ds",
    "ft_balance_f",
    (
        Field("on_date", "date", required=True),
        Field("account_rk", "bigint", required=True),
        Field("currency_rk", "bigint"),
        Field("balance_out", AMOUNT),
    ),
    key=("on_date", "account_rk"),
    partition="on_date",
)

POSTINGS = TableSpec(
    "ds",
    "ft_posting_f",
    (
        Field("oper_date", "date", required=True),
        Field("credit_account_rk", "bigint", required=True),
        Field("debet_account_rk", "bigint", required=True),
        Field("credit_amount", AMOUNT),
        Field("debet_amount", AMOUNT),
    ),
    partition="oper_date",
)

# Postings with their warehouse ingestion timestamp, which feed files do not include.
STAMPED_POSTINGS = POSTINGS.with_fields(
    Field("arrived_at", "timestamp_ntz", required=True)
)

ACCOUNTS = TableSpec(
    "ds",
    "md_account_d",
    (
        Field("data_actual_date", "date", required=True),
        Field("data_actual_end_date", "date", required=True),
        Field("account_rk", "bigint", required=True),
        Field("account_number", "string", required=True, width=20),
        Field("char_type", "string", required=True, width=1),
        Field("currency_rk", "bigint", required=True),
        Field("currency_code", "string", required=True, width=3),
    ),
    key=("data_actual_date", "account_rk"),
)

CURRENCIES = TableSpec(
    "ds",
    "md_currency_d",
    (
        Field("currency_rk", "bigint", required=True),
        Field("data_actual_date", "date", required=True),
        Field("data_actual_end_date", "date"),
        Field("currency_code", "string", width=3),
        Field("code_iso_char", "string", width=3),
    ),
    key=("currency_rk", "data_actual_date"),
)

RATES = TableSpec(
    "ds",
    "md_exchange_rate_d",
    (
        Field("data_actual_date", "date", required=True),
        Field("data_actual_end_date", "date"),
        Field("currency_rk", "bigint", required=True),
        Field("reduced_cource", RATE),
        Field("code_iso_num", "string", width=3),
    ),
    key=("data_actual_date", "currency_rk"),
)

CHART = TableSpec(
    "ds",
    "md_ledger_account_s",
    (
        Field("chapter", "string", width=1),
        Field("chapter_name", "string", width=16),
        Field("section_number", "int"),
        Field("section_name", "string", width=22),
        Field("subsection_name", "string", width=21),
        Field("ledger1_account", "int"),
        Field("ledger1_account_name", "string", width=47),
        Field("ledger_account", "bigint", required=True),
        Field("ledger_account_name", "string", width=153),
        Field("characteristic", "string", width=1),
        Field("start_date", "date", required=True),
        Field("end_date", "date"),
    ),
    key=("ledger_account", "start_date"),
)

TURNOVER = TableSpec(
    "dm",
    "dm_account_turnover_f",
    (
        Field("on_date", "date", required=True),
        Field("account_rk", "bigint", required=True),
        Field("credit_amount", AMOUNT),
        Field("credit_amount_rub", AMOUNT),
        Field("debet_amount", AMOUNT),
        Field("debet_amount_rub", AMOUNT),
    ),
    key=("on_date", "account_rk"),
    partition="on_date",
)

BALANCES = TableSpec(
    "dm",
    "dm_account_balance_f",
    (
        Field("on_date", "date", required=True),
        Field("account_rk", "bigint", required=True),
        Field("balance_out", AMOUNT),
        Field("balance_out_rub", AMOUNT),
    ),
    key=("on_date", "account_rk"),
    partition="on_date",
    repeats_daily=True,
)

# All trial balance amounts are in roubles. Each is reported for rouble accounts (rub),
# foreign-currency accounts (val) and both combined (total).
REPORT_FIGURES = ("balance_in", "turn_deb", "turn_cre", "balance_out")
REPORT_CLASSES = ("rub", "val", "total")
REPORT_AMOUNTS = tuple(
    f"{measure}_{suffix}" for measure in REPORT_FIGURES for suffix in REPORT_CLASSES
)
REPORT_PERIOD = ("from_date", "to_date")
REPORT_LINE = (*REPORT_PERIOD, "ledger_account", "characteristic")

REPORT = TableSpec(
    "dm",
    "dm_f101_round_f",
    (
        Field("from_date", "date"),
        Field("to_date", "date"),
        Field("chapter", "string", width=1),
        Field("ledger_account", "string", width=5),
        Field("characteristic", "string", width=1),
        *(Field(column, AMOUNT) for column in REPORT_AMOUNTS),
    ),
)
REPORT_COPY = replace(REPORT, name="dm_f101_round_f_v2")
REPORT_ARCHIVE = replace(REPORT, name="f101_archive")

RUN_LOG = TableSpec(
    "logs",
    "etl_log",
    (
        Field("log_id", "bigint", required=True),
        Field("start_time", "timestamp_ntz"),
        Field("end_time", "timestamp_ntz"),
        Field("table_name", "string", width=100),
        Field("status", "string", width=20),
        Field("rows_loaded", "bigint"),
        Field("error_message", "string"),
    ),
    key=("log_id",),
)

DETAIL_TABLES = (SNAPSHOTS, POSTINGS, ACCOUNTS, CURRENCIES, RATES, CHART)
MART_TABLES = (TURNOVER, BALANCES, REPORT, REPORT_COPY)
