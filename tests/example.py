"""A synthetic ledger for January 2018, small enough to verify by hand."""

from __future__ import annotations

from datetime import date
from pathlib import Path

from tallyhouse.functions.accounts import ACTIVE, PASSIVE
from tallyhouse.schemas import ACCOUNTS, CHART, CURRENCIES, POSTINGS, RATES, SNAPSHOTS
from tests.building import write_file, write_table

LATIN_A = "A"

TABLES = {
    ACCOUNTS: [
        ("2017-12-01", "2018-12-31", 1, "10101000000000000001", ACTIVE, 1, "643"),
        ("2017-12-01", "2018-12-31", 2, "10101000000000000002", ACTIVE, 2, "840"),
        # Not yet open on the snapshot date.
        ("2018-01-01", "2018-12-31", 3, "20202000000000000003", PASSIVE, 2, "840"),
        # Has no postings.
        ("2017-12-01", "2018-12-31", 4, "30303000000000000004", PASSIVE, 1, "810"),
        # Two versions with a gap between their validity periods.
        ("2017-12-01", "2018-01-10", 5, "40404000000000000005", ACTIVE, 1, "643"),
        ("2018-01-20", "2018-12-31", 5, "40404000000000000005", ACTIVE, 1, "643"),
        # Has an unknown account type and is missing from the chart of accounts.
        ("2017-12-01", "2018-12-31", 6, "50505000000000000006", LATIN_A, 1, "643"),
    ],
    SNAPSHOTS: [
        ("2017-12-31", account, 2 if account in (2, 3) else 1, balance)
        for account, balance in {
            1: 100,
            2: 10,
            3: 20,
            4: 40,
            5: 50,
            6: 60,
            99: 7,
        }.items()
    ],
    POSTINGS: [
        ("2018-01-09", 1, 2, 120, 2),
        ("2018-01-09", 3, 1, 1, 60),
        ("2018-01-10", 3, 2, 3, 3),
        ("2018-01-15", 6, 5, 8, 8),
        ("2018-01-25", 99, 5, 5, 5),
        ("2018-01-25", 99, 5, 5, 5),
    ],
    CURRENCIES: [
        (1, "2010-01-01", None, "643", "RUB"),
        (2, "2010-01-01", None, "840", "USD"),
    ],
    RATES: [
        ("2017-12-31", "2018-01-08", 2, 50, "840"),
        ("2018-01-09", "2018-01-31", 2, 60, "840"),
    ],
    CHART: [
        (
            "А",
            None,
            1,
            None,
            None,
            ledger // 100,
            None,
            ledger,
            None,
            None,
            "2010-01-01",
            None,
        )
        for ledger in (10101, 20202, 30303, 40404)
    ],
}

TURNOVER_ROWS = [
    ("2018-01-09", 1, 120, 120, 60, 60),
    ("2018-01-09", 2, 0, 0, 2, 120),
    ("2018-01-09", 3, 1, 60, 0, 0),
    ("2018-01-10", 2, 0, 0, 3, 3),
    ("2018-01-10", 3, 3, 3, 0, 0),
    ("2018-01-15", 5, 0, 0, 8, 8),
    ("2018-01-15", 6, 8, 8, 0, 0),
    ("2018-01-25", 5, 0, 0, 10, 10),
    ("2018-01-25", 99, 10, 10, 0, 0),
]

# Expected balances by date and account, as (account currency, roubles).
BALANCES_BY_DATE = {
    "2017-12-31": {
        1: (100, 100),
        2: (10, 500),
        3: (20, 20),
        4: (40, 40),
        5: (50, 50),
        6: (60, 60),
        99: (7, 7),
    },
    "2018-01-09": {
        1: (40, 40),
        2: (12, 620),
        3: (21, 80),
        4: (40, 40),
        5: (50, 50),
        6: (60, 60),
    },
    "2018-01-15": {1: (40, 40), 2: (15, 623), 3: (24, 83), 4: (40, 40), 6: (60, 60)},
    "2018-01-20": {
        1: (40, 40),
        2: (15, 623),
        3: (24, 83),
        4: (40, 40),
        5: (0, 0),
        6: (60, 60),
    },
    "2018-01-31": {
        1: (40, 40),
        2: (15, 623),
        3: (24, 83),
        4: (40, 40),
        5: (10, 10),
        6: (60, 60),
    },
}

REPORT_ROWS = [
    ("2018-01-01", "2018-01-31", *row)
    for row in [
        ("А", "10101", ACTIVE, 100, 500, 600, 60, 123, 183, 120, 0, 120, 40, 623, 663),
        ("А", "20202", PASSIVE, 0, 20, 20, 0, 0, 0, 0, 63, 63, 0, 83, 83),
        ("А", "30303", PASSIVE, 40, 0, 40, None, 0, 0, None, 0, 0, 40, 0, 40),
        ("А", "40404", ACTIVE, 100, 0, 100, 36, 0, 36, 0, 0, 0, 20, 0, 20),
        (None, "50505", LATIN_A, 60, 0, 60, 0, 0, 0, 8, 0, 8, 60, 0, 60),
    ]
]


def write_extract(output_dir: Path) -> None:
    for spec, rows in TABLES.items():
        write_table(output_dir, spec.name, spec, rows)


def write_feeds(output_dir: Path) -> Path:
    """Write the ledger as one delivery of six CSV files, each in its feed's dialect."""
    date_formats = {SNAPSHOTS: "%d.%m.%Y", POSTINGS: "%d-%m-%Y"}
    encodings = {CURRENCIES: "latin-1", CHART: "utf-8-sig"}
    for spec, rows in TABLES.items():
        if spec in date_formats:
            rows = [
                (date.fromisoformat(day).strftime(date_formats[spec]), *rest)
                for day, *rest in rows
            ]
        lines = [
            ";".join("" if value is None else str(value) for value in row)
            for row in rows
        ]
        header = ";".join(spec.columns).upper()
        write_file(
            output_dir / f"{spec.name}.csv",
            header,
            *lines,
            encoding=encodings.get(spec, "utf-8"),
        )
    return output_dir
