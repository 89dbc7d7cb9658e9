"""Shuffle a corpus uniformly at random into shards, in two passes using only built-in Spark functions.

The first pass uses a seeded hash to partition the records into buckets that fit in memory. The second applies a
Fisher-Yates shuffle to each bucket. Concatenating the buckets gives a uniformly random permutation of all records
(Rao 1961, Sandelius 1962), which is split into shards with equal row counts. Records cross the network only once.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    size,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.rows import pack_row
from tallyhouse.operators.running import RunningTotal, running_totals
from tallyhouse.scratch import materialize

# Bytes added to each record's text size to account for its id.
RECORD_OVERHEAD_BYTES = 8

_BUCKETS_PER_SUM = 2**16


@dataclass(frozen=True)
class ShuffleConfig:
    """Shuffle seed and limits on the expected size of a bucket (``bucket_bytes``, ``bucket_rows``) or task (``task_bytes``).

    Spark arrays are immutable, so each swap copies the bucket's index array. ``bucket_rows`` limits that cost.
    """

    seed: int = 0
    bucket_bytes: int = 16 * 2**20
    bucket_rows: int = 1024
    task_bytes: int = 32 * 2**20


def record_size() -> Column:
    """Return the record size in bytes: the UTF-8 length of its text (0 if null) plus the fixed overhead."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + RECORD_OVERHEAD_BYTES


def shuffle_into_shards(
    documents: DataFrame, num_shards: int, config: ShuffleConfig = ShuffleConfig()
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a consecutive ``slot`` within it, overwriting any such columns.

    Shard row counts differ by at most one. The order depends on the seed and the ids, not on the input partitioning,
    and duplicate texts are distributed like any others. All rows are preserved intact, including those with null,
    empty or very long texts and null or duplicate ids. If id skew would overflow a bucket, rows are bucketed by a
    surrogate id assigned in read order instead. Empty input returns an empty result.
    """
    if num_shards < 1:
        raise ValueError("there must be one shard at least")
    num_rows, total_bytes = documents.agg(
        count("*"), coalesce(F.sum(record_size()), lit(0))
    ).first()
    num_buckets = max(
        1, ceil(num_rows / config.bucket_rows), ceil(total_bytes / config.bucket_bytes)
    )
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(
        num_buckets, max(parallelism, ceil(total_bytes / config.task_bytes))
    )

    records, bucket_counts = _assign_buckets(
        documents, num_buckets, 2 * num_rows // num_buckets + 64, config.seed
    )
    running_count = RunningTotal("filled", "count", ["corpus"])
    bucket_counts = bucket_counts.selectExpr(
        "*", "0 AS corpus", f"bucket DIV {_BUCKETS_PER_SUM} AS block"
    )
    end_offsets = running_totals(bucket_counts, ["bucket"], running_count)
    # Union each bucket's global start offset with its records to avoid a join.
    start_offsets = end_offsets.selectExpr("bucket", "filled - count AS start")
    grouped_df = (
        records.unionByName(start_offsets, allowMissingColumns=True)
        .withColumn(
            "task", expr(f"CAST(bucket * {num_tasks} DIV {num_buckets} AS int)")
        )
        .repartitionById(num_tasks, col("task"))
        .groupBy("task", "bucket")
        .agg(F.max("start").alias("start"), collect_list("record").alias("records"))
    )
    # collect_list order is nondeterministic, so sort by hash before permuting.
    sorted_indices_sql = "sort_array(transform(records, (record, at) -> struct(record.draw, record.tie, at))).at"
    permutation = fisher_yates(
        expr(sorted_indices_sql), xxhash64(lit(config.seed), "bucket")
    )
    shuffled = transform(permutation, lambda i: col("records")[i]["row"])
    return (
        grouped_df.select("start", posexplode(shuffled).alias("place", "row"))
        .selectExpr(
            "row",
            "start + place AS place",
            f"(start + place) * {num_shards} DIV {max(num_rows, 1)} AS shard",
        )
        .selectExpr(
            "row.*",
            "CAST(shard AS int)",
            f"place - (shard * {num_rows} + {num_shards - 1}) DIV {num_shards} AS slot",
        )
    )


def write_shards(sharded_df: DataFrame, output_path: str) -> None:
    """Write the result of :func:`shuffle_into_shards` to a new directory as Parquet, partitioned by ``shard``.

    Each task holds consecutive buckets, so reading a shard's files by part number yields its rows in slot order.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.parquet(
        output_path, partitionBy="shard", compression="zstd"
    )


def fisher_yates(values: Column, seed: Column) -> Column:
    """Permute an array uniformly at random by swapping each index ``i`` in turn with a random index ``j <= i``."""

    def swap(array: Column, i: Column) -> Column:
        j = pmod(xxhash64(seed, i), i + 1).cast("int")
        swapped = concat(
            F.slice(array, 1, j),
            F.array(array[i]),
            F.slice(array, j + 2, i - j - 1),
            F.array(array[j]),
            F.slice(array, i + 2, size(array)),
        )
        return when(j == i, array).otherwise(swapped)

    return aggregate(transform(values, lambda _, i: i), values, swap)


def _assign_buckets(
    documents: DataFrame, num_buckets: int, max_bucket_rows: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: each ``record`` with its ``bucket``, and the row ``count`` per bucket."""

    def bucket_by_hash(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        hashed_df = df.withColumn("draw", xxhash64(lit(seed), "name"))
        records = hashed_df.selectExpr(
            f"pmod(draw, {num_buckets}) AS bucket", "struct(draw, tie, row) AS record"
        )
        return records, materialize(records.groupBy("bucket").count())

    row = pack_row(documents, {"shard", "slot"})
    keyed_rows = documents.select(
        col("doc_id").alias("name"), xxhash64("text").alias("tie"), row
    )
    records, bucket_counts = bucket_by_hash(keyed_rows)
    if bucket_counts.filter(col("count") > max_bucket_rows).isEmpty():
        return records, bucket_counts
    # Duplicate rows need a surrogate id, which must be materialized to stay stable across task retries.
    return bucket_by_hash(
        materialize(keyed_rows.withColumn("name", monotonically_increasing_id()))
    )
