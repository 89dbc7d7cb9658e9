"""Streaming monitors for posting exceptions, late arrivals and hung runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, datediff, expr, greatest, lit, window

from tallyhouse.controls.postings import flag_for_review
from tallyhouse.operators.merge import upsert
from tallyhouse.schemas import ACCOUNTS, STAMPED_POSTINGS, Field, TableSpec
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.runner import StreamJob

PASSED_POSTINGS = TableSpec("stg", "ft_posting_passed", STAMPED_POSTINGS.fields)
POSTING_EXCEPTIONS = TableSpec(
    "stg", "ft_posting_exception", (*STAMPED_POSTINGS.fields, Field("reason", "string"))
)

ARRIVAL_HOURS = TableSpec(
    "logs",
    "posting_arrivals",
    (
        Field("window_start", "timestamp_ntz"),
        Field("postings", "bigint"),
        Field("late_postings", "bigint"),
        Field("max_delay_days", "int"),
        Field("oldest_oper_date", "date"),
    ),
    key=("window_start",),
)

_RUN_FIELDS = (Field("log_id", "bigint"), Field("table_name", "string"))
_RUN_TIME_FIELDS = (
    *_RUN_FIELDS,
    Field("start_time", "timestamp_ntz"),
    Field("end_time", "timestamp_ntz"),
)

# An event's kind is "start" or "end".
RUN_EVENTS = TableSpec(
    "logs",
    "run_events",
    (*_RUN_FIELDS, Field("kind", "string"), Field("event_time", "timestamp_ntz")),
)
WATCHED_RUNS = TableSpec("stg", "watched_runs", _RUN_TIME_FIELDS, key=("log_id",))
RUN_ALERTS = TableSpec(
    "logs", "run_alerts", (*_RUN_TIME_FIELDS, Field("alert", "string")), key=("log_id",)
)


class ExceptionStream(StreamJob):
    """Routes flagged postings to the exceptions table, with a reason, and the rest to the passed postings table."""

    name = "posting_exceptions"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        checked_df = flag_for_review(batch, self.warehouse.read(ACCOUNTS)).persist()
        try:
            for spec, condition in (
                (POSTING_EXCEPTIONS, "reason IS NOT NULL"),
                (PASSED_POSTINGS, "reason IS NULL"),
            ):
                table = self.warehouse.table(spec)
                if self._lacks(table, batch_id):
                    table.append(checked_df.filter(condition), self._note(batch_id))
        finally:
            checked_df.unpersist()


class ArrivalStream(StreamJob):
    """Aggregates posting counts and delays by arrival hour. The streaming state is one row per hour."""

    name = "arrival_hours"
    # The state is tiny; the session's shuffle partition count would mean committing thousands of state stores per batch.
    settings = {"spark.sql.shuffle.partitions": "4"}

    def read(self, landing_dir: str, options: dict[str, int]) -> DataFrame:
        return (
            super()
            .read(landing_dir, options)
            .withColumn("delay", datediff("arrived_at", "oper_date"))
            .groupBy(window("arrived_at", "1 hour"))
            .agg(
                expr("count(*) AS postings"),
                expr("count_if(delay > 0) AS late_postings"),
                expr("max(delay) AS max_delay_days"),
                expr("min(oper_date) AS oldest_oper_date"),
            )
            .selectExpr("window.start AS window_start", "* EXCEPT (window)")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Batches contain full totals, so replays are idempotent. Never skip one: consuming it commits the state.
        hourly_table = self.warehouse.table(ARRIVAL_HOURS)
        updates = batch.withColumn("batch_id", lit(batch_id))
        hourly_table.overwrite(
            upsert(hourly_table.read(), updates, ARRIVAL_HOURS.key, ["batch_id"])
        )


class HungRunStream(StreamJob):
    """Maintains an alerts table for runs that finished late (``slow``) or are overdue and unfinished (``hung``).

    Events may arrive out of order, and the maximum event time seen serves as the current time. A run is evicted
    once both events have arrived and it finished on time, so only incomplete and slow runs remain in the state.
    """

    name = "hung_runs"
    source = RUN_EVENTS

    def __init__(self, warehouse: Warehouse, timeout_minutes: int = 5) -> None:
        super().__init__(warehouse)
        self._deadline = f"start_time + INTERVAL {timeout_minutes} MINUTES"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        state_table = self.warehouse.table(WATCHED_RUNS)
        if self._lacks(state_table, batch_id):
            max_event_time = greatest(
                F.max("event_time"),
                lit(state_table.notes.get("clock")).cast("timestamp_ntz"),
            )
            notes = {
                **self._note(batch_id),
                "clock": batch.agg(max_event_time.cast("string")).first()[0],
            }
            partial_runs = batch.selectExpr(
                "log_id",
                "table_name",
                "IF(kind = 'start', event_time, NULL)",
                "IF(kind = 'end', event_time, NULL)",
            )
            agg_exprs = (
                F.max(name).alias(name)
                for name in ("table_name", "start_time", "end_time")
            )
            runs = (
                state_table.read().union(partial_runs).groupBy("log_id").agg(*agg_exprs)
            )
            state_table.overwrite(
                runs.filter(f"(end_time <= {self._deadline}) IS NOT TRUE"), notes
            )

        max_event_time = lit(state_table.notes["clock"]).cast("timestamp_ntz")
        overdue_runs = state_table.read().filter(
            coalesce("end_time", max_event_time) > expr(self._deadline)
        )
        alerts = overdue_runs.selectExpr(
            "*", "IF(end_time IS NULL, 'hung', 'slow') AS alert"
        )
        self.warehouse.table(RUN_ALERTS).overwrite(alerts)
