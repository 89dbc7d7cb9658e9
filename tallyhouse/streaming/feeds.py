"""Streaming ingestion of feed deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.plans.loads import LAST_DELIVERY, load_delivery
from tallyhouse.schemas import TableSpec
from tallyhouse.scratch import workspace
from tallyhouse.sources.deliveries import Deliveries
from tallyhouse.sources.feeds import Feed, RejectedDelivery
from tallyhouse.sources.lines import read_feed_folder
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.runner import StreamJob

# The producer writes this file last, once <landing>/<delivery number>/ is complete. It must not be empty.
READY_MARKER = "READY"


def with_delivery_tracking(feed: Feed) -> TableSpec:
    """Return the feed's table spec with an extra column for the last delivery that included each row."""
    return feed.table.with_fields(LAST_DELIVERY)


class FeedStream(StreamJob):
    """Loads one feed's deliveries in ascending order as they arrive. Rejected deliveries are logged and skipped.

    A delivery must be validated as a whole, so the stream watches the ready markers rather than the data files.
    The table tracks its last delivery number instead of a batch ID, since a batch can contain several deliveries.
    """

    def __init__(self, warehouse: Warehouse, feed: Feed) -> None:
        super().__init__(warehouse)
        self.feed = feed
        self.name = f"feed_{feed.name}"

    def read(self, landing_dir: str, options: dict[str, int]) -> DataFrame:
        # Ignore maxFilesPerTrigger, since it could put a later delivery into an earlier batch.
        markers = self.warehouse.spark.readStream.text(
            f"{landing_dir}/[0-9]*/{READY_MARKER}", wholetext=True
        )
        return markers.select(
            col("_metadata.file_path").alias("marker"),
            lit(landing_dir).alias("landing"),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        table = self.warehouse.table(with_delivery_tracking(self.feed))
        landing_dirs = {
            row.marker.split("/")[-2]: row.landing for row in batch.collect()
        }
        for name in sorted(filter(str.isdecimal, landing_dirs), key=int):
            delivery = int(name)
            if self._lacks(table, delivery):
                try:
                    with workspace(self.warehouse.spark):
                        self._load(f"{landing_dirs[name]}/{name}", delivery, table.spec)
                except RejectedDelivery:
                    table.annotate(self._note(delivery))

    def _load(self, folder: str, delivery: int, target: TableSpec) -> None:
        try:
            lines = read_feed_folder(self.warehouse.spark, folder, [self.feed])
        except RejectedDelivery:
            with self.warehouse.log.run(target.full_name, delivery=delivery):
                raise
        deliveries = Deliveries(
            lines.withColumn("delivery", lit(delivery)), [self.feed]
        )
        load_delivery(
            self.warehouse,
            deliveries,
            self.feed,
            delivery,
            target=target,
            notes=self._note(delivery),
        )
