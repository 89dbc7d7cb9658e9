"""Run the warehouse's jobs from the command line."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from enum import Enum
from pathlib import Path

from tallyhouse.controls.reports import all_differences
from tallyhouse.controls.runs import summarize_run_health
from tallyhouse.defaults import OPENING_DAY
from tallyhouse.marts.rates import RateMatch
from tallyhouse.marts.trial_balance import Versions
from tallyhouse.periods import Period
from tallyhouse.plans.daily_marts import DailyMarts, MartNotReady
from tallyhouse.plans.database import RemotePostings
from tallyhouse.plans.loads import (
    LoadStep,
    get_failed_steps,
    load_folder,
    load_named_feed,
)
from tallyhouse.plans.month_end import close_month
from tallyhouse.plans.reports import (
    ImportMode,
    export_report,
    hand_out_report,
    publish_reports,
    restate_reports,
    take_back_report,
)
from tallyhouse.schemas import (
    DETAIL_TABLES,
    MART_TABLES,
    REPORT,
    REPORT_COPY,
    REPORT_LINE,
)
from tallyhouse.scratch import materialize
from tallyhouse.session import build_session
from tallyhouse.sources.deliveries import Deliveries
from tallyhouse.sources.feeds import (
    FEEDS,
    FEEDS_BY_NAME,
    POSTING_FEED,
    Feed,
    RejectedDelivery,
)
from tallyhouse.sources.jdbc import Database, RefusedWrite
from tallyhouse.sources.lines import LINE_ORDER
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.marts import LedgerTurnoverStream, TurnoverStream
from tallyhouse.streaming.monitors import ArrivalStream, ExceptionStream, HungRunStream

# Exit statuses. Any other failure raises.
DONE, INPUT_REJECTED = 0, 1

_TABLES = {spec.name: spec for spec in (*DETAIL_TABLES, *MART_TABLES)}
_STREAMS = {
    job.name: job
    for job in (
        TurnoverStream,
        LedgerTurnoverStream,
        ExceptionStream,
        ArrivalStream,
        HungRunStream,
    )
}

Command = Callable[[Warehouse, Namespace], int | None]


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    try:
        return (
            options.command(Warehouse(build_session(), options.warehouse), options)
            or DONE
        )
    except (RejectedDelivery, RefusedWrite, MartNotReady) as refusal:
        print(refusal)
        return INPUT_REJECTED


def _validate(warehouse: Warehouse, options: Namespace) -> int:
    """List the faults in a folder of delivered files, without loading it."""
    faults = materialize(
        Deliveries.in_folder(
            warehouse.spark, options.folder, _select_feeds(options)
        ).violations()
    )
    count = faults.count()
    shown = faults.orderBy(*LINE_ORDER).take(options.rows)
    for fault in shown:
        print(
            f"{fault.file_id}:{fault.line_no}: {fault.rule} {fault.column_name} {fault.field_text or ''}".rstrip()
        )
    print(
        f"{count} fault(s)"
        + (
            f", {len(shown)} of them shown; --save writes them all"
            if count > len(shown)
            else ""
        )
    )
    if options.save:
        faults.orderBy(*LINE_ORDER).write.csv(options.save, header=True, escape='"')
    return INPUT_REJECTED if count else DONE


def _load(warehouse: Warehouse, options: Namespace) -> int:
    """Load a folder of delivered files into the detail tables."""
    steps = load_folder(
        warehouse.spark,
        options.folder,
        warehouse.location,
        _select_feeds(options),
        options.only_new,
    )
    return _report_steps(steps)


def _load_feed(warehouse: Warehouse, options: Namespace) -> int:
    """Load all files of one feed in a folder, wholly or not at all."""
    run = load_named_feed(
        warehouse.spark, options.feed, options.folder, warehouse.location
    )
    print(
        run.error_message
        or f"{run.rows_loaded} lines from {run.files} file(s), {run.table_rows} rows in the table"
    )
    return INPUT_REJECTED if run.reason else DONE


def _open(warehouse: Warehouse, options: Namespace) -> None:
    """Start the balance mart from the snapshot of a day."""
    DailyMarts(warehouse, options.rates).open_balances(options.day)


def _turnover(warehouse: Warehouse, options: Namespace) -> None:
    """Recompute the turnover of a day or a range of days."""
    DailyMarts(warehouse, options.rates).fill_turnover(_build_period(options).days())


def _balances(warehouse: Warehouse, options: Namespace) -> None:
    """Recompute the balances of a day or a range of days from the stored turnover."""
    DailyMarts(warehouse).fill_balances(_build_period(options))


def _backfill(warehouse: Warehouse, options: Namespace) -> None:
    """Recompute turnover and balances for a range of days."""
    marts = DailyMarts(warehouse, options.rates, opening_day=options.opening_day)
    (marts.resume if options.resume else marts.backfill)(_build_period(options))


def _restate(warehouse: Warehouse, options: Namespace) -> None:
    """After a reload of any feed, recompute only what changed in a range of days."""
    stale = DailyMarts(warehouse, options.rates).catch_up(_build_period(options))
    print(f"restated from {stale.first}" if stale else "nothing changed")


def _report(warehouse: Warehouse, options: Namespace) -> None:
    """Publish the trial balance of the month before each date."""
    publish_reports(
        warehouse, options.dates, options.versions, options.rates, options.as_stored
    )


def _reopen(warehouse: Warehouse, options: Namespace) -> None:
    """After corrections were loaded, restate the marts and the reports of some dates, and show the changed lines."""
    lines = restate_reports(warehouse, options.dates, options.versions, options.rates)
    lines.orderBy(*REPORT_LINE).show(options.rows, truncate=False)
    print(f"{lines.count()} line(s) restated")


def _export(warehouse: Warehouse, options: Namespace) -> None:
    """Export the report table as CSV."""
    print(export_report(warehouse, options.place, options.one_file))


def _hand_out(warehouse: Warehouse, options: Namespace) -> None:
    """Write the report table over one CSV file, for editing."""
    print(f"{hand_out_report(warehouse, options.file)} rows exported")


def _import(warehouse: Warehouse, options: Namespace) -> int:
    """Import report files, edited or not, into the copy table."""
    status = DONE
    for path in options.files:
        try:
            print(
                f"{path}: {take_back_report(warehouse, path, options.mode)} rows imported"
            )
        except RejectedDelivery as rejection:
            print(rejection)
            status = INPUT_REJECTED
    return status


def _diff(warehouse: Warehouse, options: Namespace) -> None:
    """Show how the copy table differs from the report table."""
    differences = all_differences(warehouse.read(REPORT_COPY), warehouse.read(REPORT))
    differences.orderBy(*REPORT_LINE, "measure").show(options.rows, truncate=False)


def _close(warehouse: Warehouse, options: Namespace) -> int:
    """Run the whole month-end close."""
    close = close_month(
        warehouse.spark,
        options.folder,
        warehouse.location,
        options.report_date,
        options.opening_day,
    )
    print(close.export_folder)
    return _report_steps(close.load_steps)


def _follow(warehouse: Warehouse, options: Namespace) -> None:
    """Run a stream job on the Parquet files that land in a folder."""
    _STREAMS[options.job](warehouse).start(
        options.landing, options.files_per_batch, options.every
    ).awaitTermination()


def _runs(warehouse: Warehouse, options: Namespace) -> None:
    """Sum up the run log per table."""
    summarize_run_health(warehouse.log.read()).orderBy("table_name").show(
        options.rows, truncate=False
    )


def _sql(warehouse: Warehouse, options: Namespace) -> None:
    """Show the result of a Spark SQL query on the warehouse's tables."""
    warehouse.register_views()
    warehouse.spark.sql(options.query).show(options.rows, truncate=False)


def _push(warehouse: Warehouse, options: Namespace) -> None:
    """Replace a table in a relational database with the warehouse's table."""
    spec = _TABLES[options.table]
    with warehouse.log.run(f"jdbc.{spec.name}") as run:
        rows = warehouse.read(spec)
        _build_database(options).write(rows, spec, options.remote_name)
        run.rows_loaded = rows.count()


def _push_postings(warehouse: Warehouse, options: Namespace) -> None:
    """Replace the postings in a relational database with the latest delivery in a folder."""
    deliveries = Deliveries.in_folder(warehouse.spark, options.folder, [POSTING_FEED])
    postings = RemotePostings(
        warehouse, _build_database(options), options.remote_name or RemotePostings.table
    )
    postings.refresh(deliveries, max(deliveries.numbers, default=1))
    for name, value in postings.control_totals().asDict().items():
        print(f"{name}: {value}")


def _pull(warehouse: Warehouse, options: Namespace) -> None:
    """Replace a table of the warehouse with the one in a relational database."""
    spec = _TABLES[options.table]
    split_by = next(
        (field.name for field in spec.fields if field.type == "bigint"), None
    )
    with warehouse.log.run(spec.full_name) as run:
        rows = _build_database(options).read(
            warehouse.spark, spec, options.remote_name, split_by
        )
        warehouse.table(spec).overwrite(rows)
        run.rows_loaded = warehouse.read(spec).count()


def _report_steps(steps: Sequence[LoadStep]) -> int:
    for step in steps:
        detail = step.error_message or f"{step.table_rows} rows in the table"
        print(f"delivery {step.delivery} {step.table_name}: {step.status}, {detail}")
    return INPUT_REJECTED if get_failed_steps(steps) else DONE


def _select_feeds(options: Namespace) -> list[Feed]:
    return [feed for feed in FEEDS if not options.feed or feed.name in options.feed]


def _build_database(options: Namespace) -> Database:
    login = {"user": options.user} if options.user else {}
    if options.password_file:
        login["password"] = options.password_file.read_text(encoding="utf-8").rstrip(
            "\r\n"
        )
    return Database(options.url, login, options.connections)


def _build_period(options: Namespace) -> Period:
    return Period(options.first, options.last or options.first)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument("warehouse", help="the warehouse's folder")
    parser.add_argument("--rows", type=int, default=50, help="the most rows to show")
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command, *positionals: str) -> ArgumentParser:
        word = command.__name__.lstrip("_").replace("_", "-")
        subparser = commands.add_parser(
            word, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in positionals:
            subparser.add_argument(name)
        return subparser

    validate, load, close = (
        add(command, "folder") for command in (_validate, _load, _close)
    )
    for reading in (validate, load):
        reading.add_argument(
            "--feed",
            action="append",
            choices=FEEDS_BY_NAME,
            help="only this feed; may be repeated",
        )
    add(_load_feed, "folder").add_argument("feed", choices=FEEDS_BY_NAME)
    validate.add_argument(
        "--save", metavar="FOLDER", help="write all faults to a new folder, as CSV"
    )
    load.add_argument(
        "--only-new",
        action="store_true",
        help="skip the deliveries that were loaded as they are",
    )
    close.add_argument("report_date", type=date.fromisoformat)
    opening, turnover, balances, backfill, restate = map(
        add, (_open, _turnover, _balances, _backfill, _restate)
    )
    opening.add_argument("day", type=date.fromisoformat)
    for ranged in (turnover, balances, backfill, restate):
        ranged.add_argument("first", type=date.fromisoformat)
        ranged.add_argument("last", type=date.fromisoformat, nargs="?")
    report, reopen = add(_report), add(_reopen)
    for converting in (opening, turnover, backfill, restate, report, reopen):
        _add_choice(converting, "--rates", RateMatch.START_DATE)
    backfill.add_argument(
        "--resume", action="store_true", help="skip the days that are complete"
    )
    for starting in (backfill, close):
        purpose = f"the snapshot that an empty balance mart starts from; default: {OPENING_DAY}"
        starting.add_argument(
            "--opening-day", type=date.fromisoformat, default=OPENING_DAY, help=purpose
        )
    for publishing in (report, reopen):
        publishing.add_argument("dates", type=date.fromisoformat, nargs="+")
        _add_choice(publishing, "--versions", Versions.ALL)
    report.add_argument(
        "--as-stored",
        action="store_true",
        help="report even if a load has overtaken the marts",
    )
    add(_export, "place").add_argument("--one-file", action="store_true")
    add(_hand_out, "file")
    importing = add(_import)
    importing.add_argument("files", nargs="+")
    _add_choice(importing, "--mode", ImportMode.APPEND)
    add(_diff)
    follow = add(_follow, "landing")
    follow.add_argument("job", choices=_STREAMS)
    follow.add_argument("--files-per-batch", type=int)
    follow.add_argument(
        "--every", help='keep watching at an interval such as "5 minutes"'
    )
    add(_runs)
    add(_sql, "query")
    push, pull = add(_push, "url"), add(_pull, "url")
    for copying in (push, pull):
        copying.add_argument("table", choices=_TABLES)
    for copying in (push, pull, add(_push_postings, "url", "folder")):
        copying.add_argument(
            "--remote-name", help="the table's name in the database, if it differs"
        )
        copying.add_argument("--user")
        copying.add_argument(
            "--password-file", type=Path, help="a file that holds the password"
        )
        copying.add_argument("--connections", type=int, default=Database.connections)
    return parser


def _add_choice(parser: ArgumentParser, flag: str, default: Enum) -> None:
    names = "|".join(choice.value for choice in type(default))
    parser.add_argument(
        flag,
        type=type(default),
        default=default,
        metavar=names,
        help=f"default: {default.value}",
    )
