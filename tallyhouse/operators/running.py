"""Running totals over groups too large for one task.

A plain window sorts a whole group in one task. Here rows are first range-partitioned into blocks at sampled
boundaries. Each block is summed independently and then offset by the totals of the preceding blocks.
Sampling only determines the boundaries; the result includes every row and is exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from tallyhouse.operators.lookup import lookup, materialize_if_large
from tallyhouse.scratch import materialize

# Cap the block count because every task gets a copy of the boundaries.
MAX_BLOCKS = 60_000


@dataclass(frozen=True)
class RunningTotal:
    """Defines column ``name`` as the cumulative sum of the SQL expression ``value`` within each ``group``."""

    name: str
    value: str
    group: Sequence[str]


def assign_range_blocks(
    df: DataFrame,
    order_cols: Sequence[str],
    block_rows: int = 20_000,
    split_copies: bool = True,
    row_count: int | None = None,
) -> DataFrame:
    """Add a ``block`` number that is non-decreasing in ``order_cols`` order (ascending, nulls first).

    The number depends only on the row's values, so it is stable across recomputation. Each block has
    about ``block_rows`` rows, or more if that would exceed ``MAX_BLOCKS`` blocks. Callers that aggregate
    duplicate rows before sorting can disable ``split_copies``. Pass ``row_count``, if known, to avoid
    a scan.
    """
    row_count = df.count() if row_count is None else row_count
    boundaries = _sample_block_boundaries(
        df, order_cols, 1 / max(block_rows, row_count / MAX_BLOCKS)
    )
    skew_check = "size(filter(cuts, (cut, at) -> cut = get(cuts, at + 2))) > 0"
    boundary_count, is_skewed = boundaries.selectExpr("size(cuts)", skew_check).first()
    if is_skewed and split_copies:
        # Repeated boundaries mean one sort key fills several blocks. Break ties with a row ID, which
        # must be materialized to stay stable across task retries.
        with_ids = materialize(df.withColumn("_serial", monotonically_increasing_id()))
        return assign_range_blocks(
            with_ids, [*order_cols, "_serial"], block_rows, row_count=row_count
        ).drop("_serial")

    # An unrolled binary search stays inside generated code and costs one comparison per bit.
    assigned = df.select(
        "*", struct(*order_cols).alias("_position"), lit(0).alias("block")
    )
    for bit in reversed(range(boundary_count.bit_length())):
        in_upper_half = get(boundaries.scalar(), expr(f"block | {2**bit - 1}")) <= col(
            "_position"
        )
        assigned = assigned.withColumn(
            "block", when(in_upper_half, 2**bit).otherwise(0).bitwiseOR(col("block"))
        )
    # The stack() generator is an optimizer barrier; without it the search steps would expand exponentially.
    return assigned.selectExpr(*df.columns, "stack(1, block) AS block")


def running_totals(
    blocks: DataFrame, order_cols: Sequence[str], *totals: RunningTotal
) -> DataFrame:
    """Add running totals to rows already range-partitioned into blocks by ``order_cols``. Nulls count as 0.

    Tied rows are accumulated one at a time, with the first total as the tiebreaker, so make it a count
    if there are several totals. List coarser groupings first so that all totals share one shuffle.
    """
    result = blocks
    for total in totals:
        tiebreaker = [] if total is totals[0] else [totals[0].name]
        result = result.selectExpr(
            "*",
            f"{sum_within_block(total, [*order_cols, *tiebreaker])} AS {total.name}",
        )
    for total, block_sums in zip(totals, block_totals(blocks, *totals)):
        # Only the few groups that span a block boundary need an offset.
        join_key = f"struct({', '.join(total.group)}, block) AS _place"
        dtype = result.schema[total.name].dataType.simpleString()
        offsets = block_sums.filter("before <> 0").selectExpr(
            join_key, f"CAST(before AS {dtype}) AS _before"
        )
        result = (
            lookup(
                result.selectExpr("*", join_key),
                materialize_if_large(offsets),
                ["_place"],
                skewed=False,
            )
            .withColumn(total.name, expr(f"{total.name} + coalesce(_before, 0)"))
            .drop("_place", "_before")
        )
    return result.drop("block")


def block_totals(blocks: DataFrame, *totals: RunningTotal) -> list[DataFrame]:
    """For each total, return the per-group sums of each ``block`` (``inside``) and all earlier blocks (``before``)."""
    group_cols = dict.fromkeys(name for total in totals for name in total.group)
    sum_exprs = (
        expr(f"sum(coalesce({total.value}, 0)) AS {total.name}") for total in totals
    )
    block_sums = materialize(blocks.groupBy(*group_cols, "block").agg(*sum_exprs))
    frame = "ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return [
        block_sums.groupBy(*total.group, "block")
        .agg(F.sum(total.name).alias("inside"))
        .selectExpr(
            "*",
            f"coalesce(sum(inside) OVER (PARTITION BY {', '.join(total.group)} {frame}), 0) AS before",
        )
        for total in totals
    ]


def sum_within_block(total: RunningTotal, order_cols: Sequence[str]) -> str:
    """Return the SQL window expression for a running total within a single block."""
    return (
        f"sum(coalesce({total.value}, 0)) OVER (PARTITION BY {', '.join(total.group)}, block"
        f" ORDER BY {', '.join(order_cols)} ROWS UNBOUNDED PRECEDING)"
    )


def _sample_block_boundaries(
    df: DataFrame, order_cols: Sequence[str], fraction: float
) -> DataFrame:
    """Sample block boundaries and materialize them as a single row holding a sorted array."""
    sample = df.select(struct(*order_cols).alias("cut")).sample(fraction, seed=0)
    return materialize(sample.agg(sort_array(collect_list("cut")).alias("cuts")))
