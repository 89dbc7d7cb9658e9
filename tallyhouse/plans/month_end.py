"""The month-end close, from delivered files to the exported and re-imported trial balance."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from tallyhouse.defaults import OPENING_DAY
from tallyhouse.periods import Period
from tallyhouse.plans.daily_marts import DailyMarts
from tallyhouse.plans.loads import LoadStep, load_folder
from tallyhouse.plans.reports import (
    ImportMode,
    export_report,
    import_export,
    publish_reports,
)
from tallyhouse.schemas import REPORT
from tallyhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Close:
    """Result of a month-end close: the outcome of each load step and the report's export folder."""

    load_steps: list[LoadStep]
    export_folder: str


def close_month(
    spark: SparkSession,
    feed_folder: str,
    warehouse_location: str,
    report_date: date,
    opening_day: date = OPENING_DAY,
) -> Close:
    """Load new deliveries, backfill the marts, then publish, export and re-import the report.

    Rejected deliveries are reported in the result and do not fail the close. Every step is idempotent,
    so an interrupted job can safely be rerun. Balances roll forward from the last computed day, or from
    the ``opening_day`` snapshot on the first close.
    """
    steps = load_folder(spark, feed_folder, warehouse_location, only_new=True)
    warehouse = Warehouse(spark, warehouse_location)
    DailyMarts(warehouse, opening_day=opening_day).backfill(
        Period.reported_on(report_date)
    )
    publish_reports(warehouse, [report_date])
    export_root = f"{warehouse.location}/exports/{REPORT.name}"
    export_folder = export_report(warehouse, export_root)
    import_export(warehouse, export_root, ImportMode.REPLACE_PERIODS)
    return Close(steps, export_folder)
