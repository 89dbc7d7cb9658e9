"""Run file-based streaming jobs with exactly-once writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.schemas import STAMPED_POSTINGS, TableSpec
from tallyhouse.settings import overridden
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse


class StreamJob(ABC):
    """Base class for jobs that load files from a landing directory into warehouse tables in micro-batches.

    Spark replays the last batch after a failure, so each table commits the batch ID atomically with the
    batch's rows, and the job skips tables that have already committed it. The stream's checkpoint is
    stored in the warehouse because batch IDs are only meaningful relative to that checkpoint.
    """

    name: str
    source: ClassVar[TableSpec] = STAMPED_POSTINGS
    # Spark config overrides for this stream only. The query copies the session config when it starts.
    settings: ClassVar[Mapping[str, str]] = {}

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse

    def start(
        self,
        landing_dir: str,
        files_per_batch: int | None = None,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Process the available files and stop, or keep running on a trigger ``interval`` such as ``"5 minutes"``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.read(
                str(landing_dir),
                {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {},
            )
            .writeStream.outputMode("update")
            .option(
                "checkpointLocation", f"{self.warehouse.location}/streams/{self.name}"
            )
            .trigger(**trigger)
            .foreachBatch(self.process)
        )
        with overridden(self.warehouse.spark, self.settings):
            return writer.start()

    def catch_up(self, landing_dir: str, files_per_batch: int | None = None) -> None:
        """Process the files that have arrived since the last run, blocking until the query finishes."""
        self.start(landing_dir, files_per_batch).awaitTermination()

    def read(self, landing_dir: str, options: dict[str, int]) -> DataFrame:
        """Return the input stream for :meth:`process`. Defaults to the Parquet files in ``landing_dir``."""
        return (
            self.warehouse.spark.readStream.schema(self.source.ddl)
            .options(**options)
            .parquet(landing_dir)
        )

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the target tables. Must be idempotent."""

    def _lacks(self, table: Table, batch_id: int) -> bool:
        return table.notes.get(self.name, -1) < batch_id

    def _note(self, batch_id: int) -> dict[str, int]:
        return {self.name: batch_id}
