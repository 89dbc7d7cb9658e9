"""Queries over the run log."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc_nulls_last, expr, when

from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.sources.run_log import ERROR, STARTED, SUCCESS


@dataclass(frozen=True)
class RunListSpec:
    """Specification for a named list of the latest ``length`` runs across all of ``tables``."""

    name: str
    tables: Sequence[str]
    length: int


def get_latest_runs(run_log: DataFrame, *specs: RunListSpec) -> DataFrame:
    """Return the latest runs for each spec, ranked newest first. A table may belong to at most one spec."""
    list_name = coalesce(
        *(when(col("table_name").isin(*spec.tables), spec.name) for spec in specs)
    )
    row_limit = coalesce(
        *(when(col("list_name") == spec.name, spec.length) for spec in specs)
    )
    matching_runs = run_log.filter(
        col("table_name").isin([table for spec in specs for table in spec.tables])
    )
    newest_first = [desc_nulls_last("start_time"), "log_id"]
    max_length = max(spec.length for spec in specs)
    ranked = top_n_per_group(
        matching_runs.withColumn("list_name", list_name),
        ["list_name"],
        newest_first,
        max_length,
    )
    return ranked.filter(col("row_no") <= row_limit).select(
        "list_name", "row_no", *run_log.columns
    )


def summarize_run_health(run_log: DataFrame) -> DataFrame:
    """Summarize each table's run counts by outcome, ``reruns`` after unsuccessful runs and latest status.

    An unsuccessful run is followed by a rerun unless it is the latest run, so reruns can be counted
    without sorting a table's runs in a single task.
    """
    is_success = f"status <=> '{SUCCESS}'"
    last_status = "max_by(status, struct(start_time, log_id))"
    return run_log.groupBy("table_name").agg(
        expr("count(*) AS runs"),
        expr(f"count_if({is_success}) AS successes"),
        expr(f"count_if(status = '{ERROR}') AS errors"),
        expr(f"count_if(status = '{STARTED}' AND end_time IS NULL) AS hung"),
        expr(
            f"count_if(NOT {is_success}) - IF({last_status} <=> '{SUCCESS}', 0, 1) AS reruns"
        ),
        expr(f"{last_status} AS last_status"),
        expr(
            f"coalesce(sum(rows_loaded) FILTER (WHERE {is_success}), 0) AS rows_loaded"
        ),
        expr(f"max(end_time) FILTER (WHERE {is_success}) AS last_success_at"),
    )
