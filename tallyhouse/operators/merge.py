"""Operators for merging incoming rows into existing data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from tallyhouse.operators.lookup import lookup, materialize_if_large


def upsert(
    existing: DataFrame,
    incoming: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    updatable_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Upsert ``incoming`` into ``existing``, as if applying its rows one at a time in ``order_cols`` order.

    New keys are inserted in full. Matched keys take ``updatable_cols`` (all columns by default) from their
    latest row, including nulls; other columns keep their first value.
    Hot keys are pre-aggregated before the shuffle. If the incoming keys are small enough to broadcast,
    unmatched existing rows are not shuffled at all.
    """
    value_cols = [name for name in existing.columns if name not in key_cols]
    update_cols = [
        name for name in value_cols if updatable_cols is None or name in updatable_cols
    ]
    insert_only_cols = [name for name in value_cols if name not in update_cols]
    join_key = struct(*key_cols).alias("_key")
    incoming_keys = materialize_if_large(incoming.select(join_key).distinct())
    unmatched, matched = (
        lookup(
            existing.select("*", join_key),
            incoming_keys,
            ["_key"],
            how=how,
            skewed=False,
        ).drop("_key")
        for how in ("left_anti", "left_semi")
    )
    candidates = incoming.select(*existing.columns, *order_cols)
    if insert_only_cols:
        # Existing rows get nulls for the missing order columns, so they sort first.
        candidates = candidates.unionByName(matched, allowMissingColumns=True)
    sort_key = f"struct({', '.join(order_cols)})"
    cols_by_agg = {"max_by": update_cols, "min_by": insert_only_cols}
    cols_by_agg = {agg: cols for agg, cols in cols_by_agg.items() if cols}
    merged = candidates.groupBy(*key_cols).agg(
        *(
            expr(f"{agg}(struct({', '.join(cols)}), {sort_key}) AS {agg}")
            for agg, cols in cols_by_agg.items()
        )
    )
    return unmatched.unionByName(
        merged.select(*key_cols, *(f"{agg}.*" for agg in cols_by_agg))
    )


def replace_groups(
    existing: DataFrame, incoming: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Overwrite the groups present in ``incoming`` and keep all other existing rows. Matching is null-safe."""
    join_key = struct(*group_cols).alias("_group")
    retained = lookup(
        existing.select("*", join_key),
        incoming.select(join_key).distinct(),
        ["_group"],
        how="left_anti",
    )
    return retained.drop("_group").unionByName(incoming)
