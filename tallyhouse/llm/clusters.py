"""Shared near-duplicate helpers: exact deduplication, tiling of large clusters and component id assignment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, monotonically_increasing_id

from tallyhouse.operators.graph import component_labels
from tallyhouse.operators.lookup import lookup, materialize_if_large
from tallyhouse.scratch import materialize


def collapse_exact_duplicates(
    df: DataFrame, content_cols: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Materialize one row per distinct non-null ``fingerprint``, with an ``item`` id, ``copies`` and ``first_id``.

    ``content_cols`` must be functionally dependent on the fingerprint. Duplicates are combined before the shuffle.
    """
    items = (
        df.filter("fingerprint IS NOT NULL")
        .groupBy("fingerprint", *content_cols)
        .agg(count("*").alias("copies"), F.min("id").alias("first_id"), *agg_exprs)
    )
    return materialize(items.withColumn("item", monotonically_increasing_id()))


def assign_component_ids(items: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``item``, ``fingerprint``, ``copies`` and the component of each item with exact duplicates or edges.

    ``component`` is a representative item of the connected component, and ``component_id`` is its smallest id.
    """
    # Deduplicate the edges, since many tiles and trees emit the same one.
    labels = component_labels(edges.distinct()).withColumnRenamed("node", "item")
    members = materialize(
        lookup(
            items.select("item", "fingerprint", "copies", "first_id"),
            labels,
            ["item"],
            skewed=False,
        )
        .filter("component IS NOT NULL OR copies > 1")
        .withColumn("component", coalesce("component", "item"))
    )
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return materialize(
        lookup(members, materialize_if_large(component_ids), ["component"]).drop(
            "first_id"
        )
    )


def attach(members: DataFrame, items: DataFrame) -> DataFrame:
    """Join the large columns of ``items`` to ``members`` on ``item``. A small ``members`` avoids shuffling them."""
    return lookup(items, materialize(members), ["item"], how="inner", skewed=False)


def assign_slices(members: DataFrame, slice_weight: int) -> DataFrame:
    """Hash-partition each cluster (``crowd``) by ``item`` into ``slice``s of about ``slice_weight`` total ``weight``.

    Non-``core`` members occupy the first ``rim_slices`` slices, and ``slices`` is the cluster's total slice count.
    """
    non_core, core = (
        f"CAST(ceil(sum(IF({cond}, weight, 0)) / {slice_weight}) AS int)"
        for cond in ("NOT core", "core")
    )
    counts = members.groupBy("crowd").agg(
        expr(f"{non_core} AS rim_slices"), expr(f"{non_core} + {core} AS slices")
    )
    slice_expr = "IF(core, rim_slices + pmod(hash(item), slices - rim_slices), pmod(hash(item), rim_slices))"
    return lookup(members, materialize_if_large(counts), ["crowd"]).withColumn(
        "slice", expr(slice_expr)
    )


def assign_tiles(members: DataFrame, slice_weight: int) -> DataFrame:
    """Replicate each cluster's members into bounded ``tile``s so every pair shares a tile unless both are ``core``.

    A tile holds either two slices or a single slice to be compared with itself, which is flagged by ``own``.
    """
    partners_expr = (
        "IF(rim_slices = 0, array(), sequence(0, IF(core, rim_slices, slices) - 1))"
    )
    return (
        assign_slices(members, slice_weight)
        .selectExpr("*", f"explode({partners_expr}) AS partner")
        .selectExpr(
            "xxhash64(crowd, least(slice, partner), greatest(slice, partner)) AS tile",
            "slice = partner AS own",
            "slice",
            "item",
        )
    )


def repartition_and_sort(df: DataFrame, group_col: str, *sort_cols: str) -> DataFrame:
    """Repartition by ``group_col`` and sort within partitions, as required by ``arrays.rebatch_by_group``."""
    return df.repartition(group_col).sortWithinPartitions(group_col, *sort_cols)
