"""Delivery staging and validation. A delivery is a batch of one feed's files, accepted or rejected as a unit."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr

from tallyhouse.parallel import run_in_parallel
from tallyhouse.scratch import materialize
from tallyhouse.sources.feeds import (
    EDITED_REPORTS,
    FEEDS,
    Feed,
    MissingFile,
    RejectedDelivery,
)
from tallyhouse.sources.lines import (
    LINE_ORDER,
    read_archived_reports,
    read_feed_folder,
    read_text_files,
)
from tallyhouse.sources.parsing import describe_files, parse_lines, read_headers
from tallyhouse.sources.tables import PartitionValue


@dataclass(frozen=True)
class DeliveryInspection:
    """Validation summary for one delivery of a feed. ``partitions`` lists the target partitions in its data."""

    delivery: int
    data_lines: int
    faults: int
    first_fault: Row | None
    partitions: list[PartitionValue]


class Deliveries:
    """The delivered files of some feeds, given as a frame of numbered lines."""

    def __init__(self, lines_df: DataFrame, feeds: Sequence[Feed]) -> None:
        self.feeds = feeds
        self._lines = lines_df.filter("line <> ''")
        self._headers = materialize(read_headers(self._lines, feeds))
        self._staged: dict[Feed, DataFrame] = {}
        self._inspections: dict[Feed, dict[int, DeliveryInspection]] = {}

    @classmethod
    def in_folder(
        cls, spark: SparkSession, location: str, feeds: Sequence[Feed] = FEEDS
    ) -> Deliveries:
        return cls(read_feed_folder(spark, location, feeds), feeds)

    @classmethod
    def of_report_files(cls, spark: SparkSession, paths: Sequence[str]) -> Deliveries:
        """Read each edited report file as a separate delivery, in the order given."""
        files = {
            (EDITED_REPORTS, number): [str(path)]
            for number, path in enumerate(paths, start=1)
        }
        return cls(read_text_files(spark, files), [EDITED_REPORTS])

    @classmethod
    def of_archived_reports(cls, spark: SparkSession, location: str) -> Deliveries:
        return cls(read_archived_reports(spark, location), [EDITED_REPORTS])

    @cached_property
    def numbers(self) -> list[int]:
        """Delivery numbers with a file for any feed, in arrival order. Triggers validation of all feeds."""
        jobs = (partial(self.inspections, feed) for feed in self.feeds)
        return sorted(
            {
                number
                for results in run_in_parallel(self._lines.sparkSession, *jobs)
                for number in results
            }
        )

    def count_files(self) -> int:
        """Return the number of files that have a header."""
        return self._headers.count()

    def staged(self, feed: Feed) -> DataFrame:
        """Return the :func:`parse_lines` output for a feed, materialized once in read order.

        Partitioning by delivery would make each task sort all of its parsed lines in memory. When a file's lines
        are contiguous, Parquet statistics still let readers skip the other deliveries.
        """
        if feed not in self._staged:
            self._staged[feed] = materialize(self._parsed(feed))
        return self._staged[feed]

    def inspections(self, feed: Feed) -> dict[int, DeliveryInspection]:
        """Validate all of a feed's deliveries in a single pass."""
        if feed not in self._inspections:
            by_delivery = self.staged(feed).groupBy("delivery")
            summary_df = by_delivery.agg(
                expr("count_if(NOT is_header)"),
                expr("coalesce(sum(array_size(faults)), 0)"),
                expr(
                    "min(IF(faults IS NULL, NULL, struct(file_id, line_no, faults[0] AS fault)))"
                ),
                expr(f"collect_set({feed.table.partition or 'CAST(NULL AS int)'})"),
            )
            self._inspections[feed] = {
                row.delivery: DeliveryInspection(*row) for row in summary_df.collect()
            }
        return self._inspections[feed]

    def accept(self, feed: Feed, delivery: int) -> DeliveryInspection:
        """Return a delivery's validation summary, or raise :class:`RejectedDelivery` if it is missing or invalid."""
        result = self.inspections(feed).get(delivery)
        if result is None:
            raise MissingFile(f"delivery {delivery} has no file for {feed.name}")
        if result.faults:
            file_id, line_no, (column, rule, _) = result.first_fault
            error = f"file {file_id}, line {line_no}: {rule} {column}".rstrip()
            raise RejectedDelivery(
                f"delivery {delivery} of {feed.name} has {result.faults} fault(s), first in {error}"
            )
        return result

    def rows(self, feed: Feed, deliveries: Sequence[int]) -> DataFrame:
        """Return the typed data rows of the given deliveries, including the ``LINE_ORDER`` columns."""
        data_df = (
            self.staged(feed)
            .filter(col("delivery").isin(list(deliveries)))
            .filter("NOT is_header")
        )
        return data_df.selectExpr(*LINE_ORDER, *feed.table.columns)

    def accepted(self, feed: Feed) -> list[int]:
        """Return the numbers of a feed's valid deliveries, in arrival order."""
        return sorted(
            number
            for number, result in self.inspections(feed).items()
            if not result.faults
        )

    def violations(self) -> DataFrame:
        """Return one row per validation error, with its location, the violated ``rule`` and the ``field_text``."""
        # Spark infers a filter from a plain inline(), and pushing it down would repeat the parse for each column.
        violation_dfs = (
            self._parsed(feed).selectExpr(
                f"'{feed.name}' AS feed", *LINE_ORDER, "inline_outer(faults)"
            )
            for feed in self.feeds
        )
        return reduce(DataFrame.union, violation_dfs).filter("rule IS NOT NULL")

    def files(self) -> DataFrame:
        """Return one row per file, with its header mapping and the number of lines with the wrong field count."""
        return describe_files(self._lines, self._headers, self.feeds)

    def _parsed(self, feed: Feed) -> DataFrame:
        return parse_lines(self._lines, self._headers, feed)
