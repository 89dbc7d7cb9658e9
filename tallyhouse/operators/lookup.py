"""Skew-aware joins between fact and dimension tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, ceil, col, expr, xxhash64

from tallyhouse.scratch import materialize
from tallyhouse.settings import BROADCAST_BYTES, HOT_KEY_ROWS

# Maximum number of hot keys to broadcast with their salt factors (12 bytes each). Larger sets use a shuffle join.
_MAX_BROADCAST_HOT_KEYS = 100_000
# Expected number of times a key with HOT_KEY_ROWS rows appears in the hot key detection sample.
_HOT_KEY_SAMPLE_HITS = 50


@dataclass(frozen=True)
class KeySample:
    """Fact rows sampled at :meth:`fraction`, used to detect hot keys without another scan."""

    rows: DataFrame

    @staticmethod
    def fraction(spark: SparkSession) -> float:
        return min(1.0, _HOT_KEY_SAMPLE_HITS / HOT_KEY_ROWS.value(spark))

    @classmethod
    def of(cls, facts: DataFrame | KeySample) -> KeySample:
        return (
            facts
            if isinstance(facts, cls)
            else cls(facts.sample(cls.fraction(facts.sparkSession), seed=0))
        )


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    condition: str = "true",
    *,
    how: str = "left",
    skewed: bool = True,
    keys_from: DataFrame | KeySample | None = None,
) -> DataFrame:
    """Join ``dimension`` to ``facts`` on the shared columns ``keys`` and an optional SQL ``condition``.

    A dimension within the broadcast threshold is broadcast to avoid shuffling the facts. Otherwise both
    sides are shuffled and hot keys are salted: their facts are split across tasks in proportion to their
    row count, and their dimension rows are replicated to each task. The result is the same either way.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. Pass ``skewed=False`` to skip hot key
    detection when no key can be hot. ``keys_from`` supplies an existing sample, or a cheaper DataFrame
    with the same keys to sample, such as the facts before an earlier join.
    """
    return prepare_lookup(
        facts, dimension, keys, condition, how=how, skewed=skewed, keys_from=keys_from
    )(dimension)


def prepare_lookup(
    facts: DataFrame,
    size_proxy: DataFrame | None,
    keys: Sequence[str],
    condition: str = "true",
    *,
    how: str = "left",
    skewed: bool = True,
    keys_from: DataFrame | KeySample | None = None,
) -> Callable[[DataFrame], DataFrame]:
    """Choose a join strategy once and return a :func:`lookup` for any dimension no larger than ``size_proxy``.

    If ``size_proxy`` is ``None``, the dimension may be any size and is never broadcast, even automatically.
    This suits iterative state, which would otherwise be collected and rebroadcast at every step.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    if size_proxy is not None and fits_broadcast(size_proxy):
        return lambda dimension: _join(
            facts, broadcast(dimension), keys, condition, how
        )
    dtypes = dict(facts.dtypes)
    key_hash = xxhash64(*(col(key).cast(dtypes[key]) for key in keys))
    salt_factors = (
        compute_salt_factors(
            KeySample.of(facts if keys_from is None else keys_from), key_hash
        )
        if skewed
        else None
    )

    def shuffle_join(
        df: DataFrame, dimension: DataFrame, on: Sequence[str]
    ) -> DataFrame:
        return _join(
            df,
            dimension.hint("shuffle_hash") if size_proxy is None else dimension,
            on,
            condition,
            how,
        )

    if salt_factors is None:
        return lambda dimension: shuffle_join(facts, dimension, keys)

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        with_factors = _join(
            df.withColumn("_key_hash", key_hash),
            salt_factors,
            ["_key_hash"],
            "true",
            "left",
        )
        return with_factors.select("*", expr(salt_expr).alias("_salt")).drop(
            "_key_hash", "_ways"
        )

    # The salt must be deterministic across task retries, so it cannot be random. Hash the row's ID and
    # date columns along with its partition ID, which also spreads duplicate rows.
    hash_cols = (
        f"`{name.replace('`', '``')}`"
        for name, dtype in dtypes.items()
        if dtype in ("bigint", "date")
    )
    salted = add_salt(
        facts,
        f"pmod(hash({', '.join(['spark_partition_id()', *hash_cols])}), coalesce(_ways, 1))",
    )
    all_salts = "explode(sequence(0, coalesce(_ways, 1) - 1))"
    return lambda dimension: shuffle_join(
        salted, add_salt(dimension, all_salts), [*keys, "_salt"]
    ).drop("_salt")


def compute_salt_factors(sample: KeySample, key_hash: Column) -> DataFrame | None:
    """Return each hot key's ``_key_hash`` and salt bucket count (``_ways``), or None if there are no hot keys."""
    spark = sample.rows.sparkSession
    threshold = HOT_KEY_ROWS.value(spark) * KeySample.fraction(spark)
    counts = sample.rows.groupBy(key_hash.alias("_key_hash")).count()
    num_buckets = ceil(2 * col("count") / threshold).cast("int").alias("_ways")
    salt_factors = counts.filter(col("count") >= threshold).select(
        "_key_hash", num_buckets
    )
    collected = salt_factors.limit(_MAX_BROADCAST_HOT_KEYS + 1).toArrow()
    if len(collected) > _MAX_BROADCAST_HOT_KEYS:
        return materialize(salt_factors)
    return broadcast(spark.createDataFrame(collected)) if len(collected) else None


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for a DataFrame, based on its source files. It is huge if they are unknown.

    The estimate assumes that filters and aggregations remove nothing and that joins multiply their input sizes.
    """
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame) -> bool:
    return estimated_bytes(df) <= BROADCAST_BYTES.value(df.sparkSession)


def materialize_if_large(agg_df: DataFrame) -> DataFrame:
    """Materialize an aggregate so lookups see its actual size, unless its input is small enough to broadcast."""
    return agg_df if fits_broadcast(agg_df) else materialize(agg_df)


def _join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    condition: str,
    how: str,
) -> DataFrame:
    aliases = {key: f"_dimension_{key}" for key in keys}
    join_condition = " AND ".join(
        [*(f"{key} = {alias}" for key, alias in aliases.items()), f"({condition})"]
    )
    return facts.join(
        dimension.withColumnsRenamed(aliases), expr(join_condition), how
    ).drop(*aliases.values())
