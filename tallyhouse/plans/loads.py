"""Loading delivered files into the detail tables.

A delivery is validated whole before its table changes. A keyed table is then upserted, the last line
of a key winning; a table without a key is replaced. Loading the same files again changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass
from functools import partial
from hashlib import sha256
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.folders import FileInfo, Folder
from tallyhouse.operators.merge import upsert
from tallyhouse.parallel import run_with_ordered_commits, run_in_parallel
from tallyhouse.schemas import RUN_LOG, Field, TableSpec
from tallyhouse.scratch import workspace
from tallyhouse.sources.deliveries import Deliveries, DeliveryInspection
from tallyhouse.sources.feeds import (
    FEEDS,
    FEEDS_BY_NAME,
    Feed,
    MissingFile,
    RejectedDelivery,
)
from tallyhouse.sources.lines import LINE_ORDER, list_feed_files, read_listed_files
from tallyhouse.sources.run_log import ERROR, SUCCESS
from tallyhouse.sources.tables import Commit, CommitMetadata, Table
from tallyhouse.sources.warehouse import Warehouse

SKIPPED = "skipped"
# Name recorded in the run log when an entire folder is rejected.
INBOX = "inbox"
# Failure reasons for a single-feed load.
NO_FILE, FAULTY = "no_file", "faulty"

# Optional audit column on a target table, recording the last delivery that contained each row.
LAST_DELIVERY = Field("last_delivery", "int")


@dataclass(frozen=True)
class LoadStep:
    """The result of loading one feed in one delivery, including the table's row count after the load."""

    delivery: int
    step: int
    table_name: str
    status: str
    rows_loaded: int | None
    table_rows: int
    error_message: str | None = None


@dataclass(frozen=True)
class FeedRun:
    """The result of a single-feed load, including the number of ``files`` read and the table's final row count."""

    files: int
    status: str
    reason: str | None
    rows_loaded: int
    table_rows: int
    error_message: str | None


_STEP_SCHEMA = pa.schema(
    {
        "delivery": pa.int32(),
        "step": pa.int32(),
        "table_name": pa.string(),
        "status": pa.string(),
        "rows_loaded": pa.int64(),
        "table_rows": pa.int64(),
        "error_message": pa.string(),
    }
)


def get_failed_steps(steps: Sequence[LoadStep]) -> list[LoadStep]:
    return [step for step in steps if step.status == ERROR]


def steps_to_dataframe(spark: SparkSession, steps: Sequence[LoadStep]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist([asdict(step) for step in steps], _STEP_SCHEMA)
    )


def load_folder(
    spark: SparkSession,
    feed_folder: str,
    warehouse_location: str,
    feeds: Sequence[Feed] = FEEDS,
    only_new: bool = False,
) -> list[LoadStep]:
    """Load ``feeds`` (all six by default) from every delivery in a folder and return the result of each step.

    A rejected feed stops its delivery: earlier feeds stay loaded and later ones are skipped. The next
    delivery still runs. Any other error, such as a cluster failure, is logged and raised. This includes
    a folder with no feed files or with an unreadable one.

    With ``only_new``, a delivery is not reread if neither its files nor those of earlier deliveries have
    changed since it was loaded. Its previously recorded steps are returned instead.
    """
    warehouse = Warehouse(spark, warehouse_location)
    folder = Folder(spark, feed_folder)
    warehouse.create_tables()
    try:
        with workspace(spark):
            if steps := list(_load_deliveries(warehouse, folder, feeds, only_new)):
                return steps
        raise RejectedDelivery(
            f"{folder.location} has no file for {', '.join(feed.name for feed in feeds)}"
        )
    except (RejectedDelivery, FileNotFoundError):
        with warehouse.log.run(INBOX):
            raise


def load_named_feed(
    spark: SparkSession, feed_name: str, inbox: str, warehouse_location: str
) -> FeedRun:
    """Atomically load all of one feed's files from an inbox as a single logged run, ignoring other feeds.

    The run fails with reason ``no_file`` if the inbox is missing or has no files for the feed, and with ``faulty``
    if any of them is invalid, empty or unreadable. Any other error, such as a cluster failure, is raised.
    """
    feed = FEEDS_BY_NAME[feed_name]
    warehouse = Warehouse(spark, warehouse_location)
    folder = Folder(spark, inbox)
    table = warehouse.table(feed.table)
    file_count = 0
    reason = None
    try:
        with warehouse.log.run(feed.table.full_name) as run, workspace(spark):
            listing = list_feed_files(folder, [feed])
            deliveries = Deliveries(
                read_listed_files(spark, folder, [feed], listing), [feed]
            )
            file_count = deliveries.count_files()
            if file_count < sum(map(len, listing.values())):
                raise RejectedDelivery(
                    f"{folder.location} has a file of {feed.name} without a header"
                )
            if not file_count:
                raise MissingFile(f"{folder.location} has no file for {feed.name}")
            accepted = [
                deliveries.accept(feed, delivery) for delivery in deliveries.numbers
            ]
            table.publish(_prepare_commit(table, deliveries, feed, accepted))
            run.rows_loaded = sum(inspection.data_lines for inspection in accepted)
    except (MissingFile, FileNotFoundError):
        reason = NO_FILE
    except RejectedDelivery:
        reason = FAULTY
    return FeedRun(
        file_count,
        run.status,
        reason,
        run.rows_loaded,
        table.read().count(),
        run.error_message,
    )


def load_feed(warehouse: Warehouse, deliveries: Deliveries, feed: Feed) -> None:
    """Load a feed's deliveries in order. Rejected deliveries are logged and skipped."""
    for delivery in sorted(deliveries.inspections(feed)):
        with suppress(RejectedDelivery):
            load_delivery(warehouse, deliveries, feed, delivery)


def load_delivery(
    warehouse: Warehouse,
    deliveries: Deliveries,
    feed: Feed,
    delivery: int,
    *,
    target: TableSpec | None = None,
    notes: CommitMetadata | None = None,
    await_turn: Callable[[], object] | None = None,
) -> int:
    """Load one delivery of one feed into its table, or into ``target``, and return its number of data lines.

    An upsert into a partitioned table reads and rewrites only the partitions present in the delivery.
    ``await_turn`` is called after the rows are staged and before they are committed.
    """
    table = warehouse.table(target or feed.table)
    with warehouse.log.run(table.spec.full_name, delivery=delivery) as run:
        inspection = deliveries.accept(feed, delivery)
        pending_commit = _prepare_commit(table, deliveries, feed, [inspection])
        if await_turn:
            await_turn()
        table.publish(pending_commit, notes)
        run.rows_loaded = inspection.data_lines
    return inspection.data_lines


def preview_load(existing: DataFrame, deliveries: Deliveries, feed: Feed) -> DataFrame:
    """Return the table contents :func:`load_feed` would produce, using a single merge and without writing the table."""
    accepted = deliveries.accepted(feed)
    if not accepted:
        return existing
    if not feed.table.key:
        return deliveries.rows(feed, accepted[-1:]).select(*feed.table.columns)
    return _merge(existing, deliveries.rows(feed, accepted), feed)


def _load_deliveries(
    warehouse: Warehouse, folder: Folder, feeds: Sequence[Feed], only_new: bool
) -> Iterator[LoadStep]:
    listing, log_table = list_feed_files(folder, feeds), warehouse.table(RUN_LOG)
    fingerprints = dict(_delivery_fingerprints(listing, feeds))
    for delivery, fingerprint in fingerprints.items():
        load_state = log_table.notes.get(folder.path(str(delivery)), {})
        if not only_new or load_state.get("stamp") != fingerprint:
            break
        listing = {key: files for key, files in listing.items() if key[1] != delivery}
        yield from (LoadStep(**step) for step in load_state["steps"])

    deliveries = Deliveries(
        read_listed_files(warehouse.spark, folder, feeds, listing), feeds
    )
    for delivery in deliveries.numbers:
        steps = list(_run_load_steps(warehouse, deliveries, delivery))
        if delivery in fingerprints:
            load_state = {
                "stamp": fingerprints[delivery],
                "steps": list(map(asdict, steps)),
            }
            log_table.annotate({folder.path(str(delivery)): load_state})
        yield from steps


def _delivery_fingerprints(
    listing: dict[tuple[Feed, int], list[FileInfo]], feeds: Sequence[Feed]
) -> Iterator[tuple[int, str]]:
    """Yield each delivery with a hash of the file names, sizes and timestamps in it and all earlier deliveries."""
    digest = sha256()
    for delivery in sorted({delivery for _, delivery in listing}):
        digest.update(repr([listing.get((feed, delivery)) for feed in feeds]).encode())
        yield delivery, digest.hexdigest()


def _run_load_steps(
    warehouse: Warehouse, deliveries: Deliveries, delivery: int
) -> Iterator[LoadStep]:
    """Stage the feeds before the first rejected one concurrently, commit them in order and yield a step per feed."""
    spark, feeds = warehouse.spark, deliveries.feeds
    load = partial(load_delivery, warehouse, deliveries, delivery=delivery)
    valid_feeds = takewhile(lambda feed: delivery in deliveries.accepted(feed), feeds)
    outcomes = [
        (SUCCESS, rows_loaded, None)
        for rows_loaded in run_with_ordered_commits(
            spark, *(partial(load, feed) for feed in valid_feeds)
        )
    ]
    if len(outcomes) < len(feeds):
        try:
            load(feeds[len(outcomes)])
        except RejectedDelivery as exc:
            outcomes.append((ERROR, 0, str(exc)))
    outcomes += [(SKIPPED, None, None)] * (len(feeds) - len(outcomes))

    row_counts = run_in_parallel(
        spark, *(warehouse.read(feed.table).count for feed in feeds)
    )
    for step, (feed, (status, rows_loaded, message), row_count) in enumerate(
        zip(feeds, outcomes, row_counts), start=1
    ):
        yield LoadStep(
            delivery,
            step,
            feed.table.full_name,
            status,
            rows_loaded,
            row_count,
            message,
        )


def _prepare_commit(
    table: Table,
    deliveries: Deliveries,
    feed: Feed,
    accepted: Sequence[DeliveryInspection],
) -> Commit:
    """Stage the result of applying the accepted deliveries in order, without committing it to the table."""
    delivery_numbers = [inspection.delivery for inspection in accepted]
    incoming = deliveries.rows(
        feed, delivery_numbers if table.spec.key else delivery_numbers[-1:]
    )
    incoming = incoming.withColumn(LAST_DELIVERY.name, col("delivery"))
    if not table.spec.key:
        return table.draft(incoming)
    partitions = (
        {value for inspection in accepted for value in inspection.partitions}
        if table.spec.partition
        else None
    )
    return table.draft(_merge(table.read(partitions), incoming, feed), partitions)


def _merge(existing: DataFrame, incoming: DataFrame, feed: Feed) -> DataFrame:
    return upsert(existing, incoming, feed.table.key, LINE_ORDER, feed.updatable)
