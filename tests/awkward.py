"""A small synthetic extract in which nearly every row is an edge case. The malformed lines are synthetic too.

Values are sampled from small pools so that overlaps, ties, duplicates and mirrored postings are common.
The data is skewed: one account is credited in a third of the postings.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date, datetime, time, timedelta
from itertools import count
from pathlib import Path
from random import Random

from tallyhouse import schemas
from tallyhouse.functions.delimited import DateStyle
from tallyhouse.schemas import TableSpec
from tallyhouse.sources import feeds
from tests.building import write_table

HOT_ACCOUNT = 7
KNOWN_ACCOUNTS = [*range(-2, 22), 2**40, 2**63 - 1]
IDLE_ACCOUNTS = [100, 101, 102]
ACCOUNTS = [*KNOWN_ACCOUNTS, 500, 501, -(2**63)]
AMOUNTS = [
    None,
    "0",
    "1",
    "1",
    "5",
    "-3.5",
    "0.00000001",
    "0.33333333",
    "250.55",
    "12345678901.23456789",
]
RATES = [None, "1", "0.5", "0.00000005", "57.60020001"]
ACCOUNT_NUMBERS = [
    "10101810000000000001",
    "10102840000000000002",
    "20202",
    "00101643000000000003",
    "T0101",
    "101",
    "1010１",
]
TEXTS = [None, "А", "П", "A", " ", ",", ";", '"']

# Invalid column values to inject, keyed by feed and delivery. Each dict produces one malformed line.
INJECTED_ERRORS = {
    ("ft_balance_f", 3): [
        {"on_date": "31.02.2018"},
        {"account_rk": ""},
        {"balance_out": "1,5", "currency_rk": "1.0"},
    ],
    ("ft_posting_f", 4): [
        {"oper_date": "2018-01-05"},
        {"credit_amount": "1e15"},
        {"debet_amount": '"5'},
    ],
    ("md_account_d", 2): [
        {"account_number": "1" * 21},
        {"account_rk": str(2**63)},
        {"char_type": "А;П"},
    ],
    ("md_currency_d", 2): [{"currency_rk": " 1"}, {"data_actual_date": "2018-1-1 "}],
    ("md_exchange_rate_d", 4): [
        {"reduced_cource": "1000000"},
        {"code_iso_num": "\udcff"},
    ],
    ("md_ledger_account_s", 3): [{"section_number": str(2**31)}, {"start_date": '""'}],
}


def write_extract(output_dir: Path, seed: int = 0) -> None:
    generator = _RandomDataGenerator(seed)
    row_counts = {
        schemas.STAMPED_POSTINGS: 1500,
        schemas.SNAPSHOTS: 90,
        schemas.ACCOUNTS: 90,
        schemas.CURRENCIES: 12,
        schemas.RATES: 150,
        schemas.CHART: 20,
        schemas.REPORT_ARCHIVE: 80,
        schemas.RUN_LOG: 200,
    }
    for spec, num_rows in row_counts.items():
        rows = [generator.row(spec) for _ in range(num_rows)]
        if spec.key:
            rows = list(
                {tuple(row[name] for name in spec.key): row for row in rows}.values()
            )
        else:
            rows += generator.choices(rows[:20], k=num_rows // 10)
        write_table(
            output_dir,
            spec.name,
            spec,
            [tuple(row[name] for name in spec.columns) for row in rows],
        )

    file_ids = count(1)
    metadata_ddl = "file_id bigint, line_no bigint, feed string, delivery int"
    text_rows, binary_rows = [], []
    for delivery in (1, 2, 3, 4):
        for feed in feeds.FEEDS:
            for errors in ([], INJECTED_ERRORS.get((feed.name, delivery), [])):
                file_id = next(file_ids)
                for line_no, line in enumerate(generator.file(feed, errors), start=1):
                    metadata = (file_id, line_no, feed.name, delivery)
                    if feed in feeds.DICTIONARY_FEEDS:
                        binary_rows.append(
                            (*metadata, line.encode(feed.encoding, "surrogateescape"))
                        )
                    else:
                        text_rows.append((*metadata, line))
    text_rows += [
        (900, 1, "ft_posting_f", 5, "oper_date;credit_account_rk"),
        (900, 2, "ft_posting_f", 5, "1-1-2018;4"),
        (901, 1, "ft_balance_f", 6, "on_date;account_rk;currency_rk;balance_out"),
        (902, 1, "ft_posting_f", 7, ""),
        (903, 1, "unheard_of", 8, "a;b"),
    ]
    write_table(
        output_dir,
        "feed_lines",
        f"{metadata_ddl}, line string",
        generator.sample(text_rows, len(text_rows)),
    )
    write_table(
        output_dir,
        "dict_feed_lines",
        f"{metadata_ddl}, line binary",
        generator.sample(binary_rows, len(binary_rows)),
    )

    report_errors = [[], [], [{"chapter": "АБ"}], [], [{"turn_deb_rub": "1,5"}]]
    reports = [
        list(generator.file(feeds.EDITED_REPORTS, errors)) for errors in report_errors
    ]
    reports += [
        ["from_date,FROM_DATE", "2017-01-01,2017-01-01"],
        ["chapter,checked_by", "А,"],
    ]
    reports += [["to_date", "2017-2-28"]]
    report_rows = [
        (file_id, *line)
        for file_id, lines in enumerate(reports)
        for line in enumerate(lines)
    ]
    write_table(
        output_dir,
        "f101_file_lines",
        "file_id bigint, line_no bigint, line string",
        report_rows,
    )


class _RandomDataGenerator(Random):
    def day(self) -> date:
        boundaries = [
            date(2017, 12, 31),
            date(2018, 1, 1),
            date(2018, 1, 31),
            date(2018, 2, 1),
            date(2018, 3, 31),
        ]
        return (
            self.choice(boundaries)
            if self.random() < 0.25
            else date(2017, 12, 20) + timedelta(self.randrange(110))
        )

    def row(self, spec: TableSpec) -> dict[str, object]:
        pick, day = self.choice, self.day()
        start = pick([day, day, date(2015, 6, 1)])
        end = pick(
            [
                day + timedelta(pick([-2, 0, 3, 10, 40])),
                self.day(),
                date(2099, 12, 31),
                date(9999, 12, 31),
            ]
        )
        nullable_end = end if spec is schemas.ACCOUNTS else pick([end, end, None])
        timestamp = datetime.combine(
            day, time(pick([0, 2, 23]), microsecond=pick([0, 1]))
        )
        period = pick(
            [
                ("2018-01-01", "2018-01-31"),
                ("2018-01-01", None),
                ("2017-01-01", "2017-01-31"),
                (None, None),
            ]
        )
        amount = pick(AMOUNTS)
        values = {
            "oper_date": day,
            "arrived_at": timestamp + timedelta(pick([0, 0, 0, 1, -1, 35])),
            "credit_account_rk": pick(
                [HOT_ACCOUNT, pick(ACCOUNTS), pick(ACCOUNTS[:5])]
            ),
            "debet_account_rk": pick([pick(ACCOUNTS), pick(ACCOUNTS[:5])]),
            "credit_amount": pick([amount, amount, pick(AMOUNTS)]),
            "debet_amount": amount,
            "on_date": pick(
                [
                    date(2017, 12, 31),
                    date(2017, 12, 31),
                    date(2018, 1, 1),
                    date(2018, 2, 28),
                ]
            ),
            "account_rk": pick(
                IDLE_ACCOUNTS
                + (KNOWN_ACCOUNTS if spec is schemas.ACCOUNTS else ACCOUNTS)
            ),
            "currency_rk": pick(
                [1, 2, 3, None]
                if spec is schemas.SNAPSHOTS
                else [1, 2, 3, 3 + len(spec.name)]
            ),
            "data_actual_date": start,
            "data_actual_end_date": nullable_end,
            "start_date": start,
            "end_date": nullable_end,
            "account_number": pick(ACCOUNT_NUMBERS),
            "char_type": pick("АААПППAп"),
            "currency_code": pick(
                ["810", "643", "840", "036", "81"]
                + [None] * (spec is schemas.CURRENCIES)
            ),
            "code_iso_char": pick(["USD", "£é", None]),
            "reduced_cource": pick(RATES),
            "ledger_account": pick(
                [10101, 10102, 101]
                if spec is schemas.CHART
                else ["10101", "101  ", None]
            ),
            "from_date": period[0],
            "to_date": period[1],
            "characteristic": pick([None, "А", "П", "A"]),
            "log_id": self.randrange(-5, 400),
            "start_time": pick([timestamp, timestamp, datetime(2018, 6, 1), None]),
            "end_time": pick(
                [
                    None,
                    *(timestamp + timedelta(minutes=minutes) for minutes in (-1, 5, 6)),
                ]
            ),
            "table_name": pick(
                [
                    None,
                    "DM.DM_F101_ROUND_F",
                    *(table.full_name for table in schemas.MART_TABLES),
                ]
            ),
            "status": pick([None, "started", "success", "success", "error"]),
        }
        pools = {
            "string": TEXTS,
            "int": [None, 0, 3],
            "bigint": [None, 0, 3],
            schemas.AMOUNT: AMOUNTS,
        }
        return {
            field.name: (
                values[field.name] if field.name in values else pick(pools[field.type])
            )
            for field in spec.fields
        }

    def file(self, feed: feeds.Feed, errors: Sequence[dict[str, str]]) -> Iterator[str]:
        """Yield a file's lines, with shuffled columns, blank lines, redundant quotes and one extra line per error."""
        required_columns = (
            feed.table.columns if feed.must_name is None else feed.must_name
        )
        columns = [
            name
            for name in feed.table.columns
            if name in required_columns or self.random() < 0.9
        ]
        self.shuffle(columns)
        extra_columns = (
            []
            if feed.only_known_names
            else self.choice([[], ["Note"], [columns[0], ""]])
        )
        bom = "\ufeff" if feed is feeds.CHART_FEED and self.random() < 0.7 else ""
        yield from [""] * self.randrange(2)
        yield bom + feed.separator.join(
            self.choice([name, name.upper(), f'"{name}"'])
            for name in columns + extra_columns
        )
        for overrides in [{}] * 25 + list(errors):
            cells = {
                name: self.cell(feed, name, value)
                for name, value in self.row(feed.table).items()
            } | overrides
            yield feed.separator.join(
                [cells[name] for name in columns] + ['"a;""b"""'] * len(extra_columns)
            )
            yield from [""] * (self.random() < 0.1)

    def cell(self, feed: feeds.Feed, column_name: str, value: object) -> str:
        text = "" if value is None else str(value)
        if isinstance(value, date):
            width = self.choice([1, 2])
            parts = [
                f"{value.day:0{width}}",
                f"{value.month:0{width}}",
                str(value.year),
            ]
            date_separator = "." if feed.dates is DateStyle.DOTTED else "-"
            text = date_separator.join(
                parts[::-1] if feed.dates is DateStyle.ISO else parts
            )
        elif text == "5" and "amount" in column_name:
            text = self.choice(["+5", "0.5E1", "4.999999995", "005.0"])
        elif text and column_name in feed.cut_to_width:
            text += self.choice(["", " ", "xyz"])
        must_quote = '"' in text or feed.separator in text
        return (
            '"' + text.replace('"', '""') + '"'
            if must_quote or self.random() < 0.1
            else text
        )
