"""Permissive staging of postings: valid lines are staged and invalid lines are quarantined for correction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from tallyhouse.functions.money import total
from tallyhouse.schemas import POSTINGS, Field, TableSpec
from tallyhouse.sources.deliveries import Deliveries
from tallyhouse.sources.feeds import POSTING_FEED
from tallyhouse.sources.warehouse import Warehouse

_ORIGIN = (
    Field("delivery", "int"),
    Field("file_id", "string"),
    Field("line_no", "bigint"),
)

STAGED_POSTINGS = TableSpec(
    "stg", "ft_posting_f", _ORIGIN + POSTINGS.fields, partition="delivery"
)
QUARANTINED_POSTINGS = TableSpec(
    "stg",
    "ft_posting_quarantine",
    (*_ORIGIN, Field("line", "string"), Field("reasons", "array<string>")),
    partition="delivery",
)


def stage_postings(warehouse: Warehouse, deliveries: Deliveries) -> DataFrame:
    """Split posting deliveries into the staging and quarantine tables, and return their control totals.

    A line is quarantined if it or its file's header fails validation. Each delivery overwrites its own
    partition in both tables.
    """
    lines_df = deliveries.staged(POSTING_FEED).filter("NOT is_header")
    is_valid = "faults IS NULL AND size(header_faults) = 0"
    errors_sql = "header_faults || coalesce(faults, array())"
    reasons_sql = f"transform({errors_sql}, fault -> rtrim(fault.rule || ' ' || fault.column_name))"
    outputs = {
        STAGED_POSTINGS: lines_df.filter(is_valid),
        QUARANTINED_POSTINGS: lines_df.filter(f"NOT ({is_valid})").selectExpr(
            "*", f"{reasons_sql} AS reasons"
        ),
    }
    for spec, df in outputs.items():
        with warehouse.log.run(spec.full_name) as run:
            warehouse.table(spec).overwrite_partitions(df, deliveries.numbers)
            run.rows_loaded = warehouse.table(spec).read(deliveries.numbers).count()
    return control_totals(warehouse, deliveries.numbers)


def control_totals(warehouse: Warehouse, deliveries: list[int]) -> DataFrame:
    """Return line counts and accepted totals and date ranges per delivery, for reconciliation with the sender."""
    deliveries_df = warehouse.spark.range(1).select(
        explode(lit(deliveries).cast("array<int>")).alias("delivery")
    )
    staged_df = (
        warehouse.table(STAGED_POSTINGS)
        .read(deliveries)
        .selectExpr("*", "true AS accepted")
    )
    quarantined_df = (
        warehouse.table(QUARANTINED_POSTINGS)
        .read(deliveries)
        .selectExpr("delivery", "false AS accepted")
    )
    return (
        staged_df.unionByName(quarantined_df, allowMissingColumns=True)
        .unionByName(deliveries_df, allowMissingColumns=True)
        .groupBy("delivery")
        .agg(
            expr("count(accepted) AS data_lines"),
            expr("count_if(accepted) AS accepted_lines"),
            expr("count_if(NOT accepted) AS quarantined_lines"),
            total("credit_amount").alias("credit_total"),
            total("debet_amount").alias("debet_total"),
            expr("min(oper_date) AS first_date"),
            expr("max(oper_date) AS last_date"),
        )
    )
