"""Audit log for loads and mart runs.

Each run emits a start event and an end event. Events are written as small files without a Spark
job, so a failure can be recorded even when the cluster cannot run any tasks.
"""

from __future__ import annotations

import json
import threading
import time
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import UTC, date, datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from tallyhouse.folders import Folder
from tallyhouse.schemas import RUN_LOG, Field
from tallyhouse.sources.tables import Table

STARTED = "started"
SUCCESS = "success"
ERROR = "error"

_EVENTS = RUN_LOG.with_fields(Field("on_date", "date"), Field("delivery", "bigint"))


@dataclass
class RunLogEntry:
    """Log record for one run. The job sets ``rows_loaded``; ``on_date`` or ``delivery`` identifies its input."""

    log_id: int
    table_name: str
    start_time: datetime
    on_date: date | None = None
    delivery: int | None = None
    end_time: datetime | None = None
    status: str = STARTED
    rows_loaded: int | None = None
    error_message: str | None = None


class RunLog:
    """Run log that combines a historical log table with runs recorded as event files."""

    _id_lock = threading.Lock()
    _last_id = 0

    def __init__(self, history: Table) -> None:
        self._history = history
        self._events = Folder(history.spark, history.folder.path("events"))

    @contextmanager
    def run(
        self, table_name: str, on_date: date | None = None, delivery: int | None = None
    ) -> Iterator[RunLogEntry]:
        """Log the enclosed block as one run. Exceptions are logged and re-raised."""
        entry = RunLogEntry(self._next_id(), table_name, _now(), on_date, delivery)
        with self._recording([entry]):
            yield entry

    @contextmanager
    def daily_runs(
        self, table_name: str, days: Iterable[date]
    ) -> Iterator[list[RunLogEntry]]:
        """Log one run per day for a block that processes several days at once."""
        start_time = _now()
        entries = [
            RunLogEntry(self._next_id(), table_name, start_time, day) for day in days
        ]
        with self._recording(entries):
            yield entries

    def read(self) -> DataFrame:
        """Return the latest state of every run, from both the history table and the event files."""
        return self._history.read().unionByName(
            self.recorded(), allowMissingColumns=True
        )

    def recorded(self) -> DataFrame:
        """Return the latest state of each run in the event files. A killed run keeps the status ``started``."""
        paths = [self._events.location] if self._events.has("") else []
        events = self._history.spark.read.schema(_EVENTS.ddl).json(paths)
        latest_event = max_by(struct(*_EVENTS.columns), col("end_time").isNotNull())
        return events.groupBy("log_id").agg(latest_event.alias("run")).select("run.*")

    @contextmanager
    def _recording(self, entries: list[RunLogEntry]) -> Iterator[None]:
        self._store(entries)
        try:
            yield
        except BaseException as error:
            self._finish(entries, ERROR, f"{type(error).__name__}: {error}")
            raise
        self._finish(entries, SUCCESS, None)

    def _finish(
        self, entries: list[RunLogEntry], status: str, message: str | None
    ) -> None:
        end_time = _now()
        for entry in entries:
            entry.end_time, entry.status, entry.error_message = (
                end_time,
                status,
                message,
            )
            if status == ERROR:
                entry.rows_loaded = 0
        self._store(entries)

    def _store(self, entries: list[RunLogEntry]) -> None:
        if entries:
            lines = (
                json.dumps(asdict(entry), default=lambda value: value.isoformat())
                for entry in entries
            )
            self._events.publish_text(
                f"{entries[0].log_id}-{entries[0].status}.json", "\n".join(lines)
            )

    @cached_property
    def _highest_stored_id(self) -> int:
        history_df = self._history.read()
        return (
            (history_df.agg(F.max("log_id")).first()[0] or 0)
            if history_df.inputFiles()
            else 0
        )

    def _next_id(self) -> int:
        """Return a strictly increasing ID, based on the current time in microseconds and above all stored IDs."""
        with RunLog._id_lock:
            RunLog._last_id = max(
                RunLog._last_id + 1, self._highest_stored_id + 1, time.time_ns() // 1000
            )
            return RunLog._last_id


def _now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
