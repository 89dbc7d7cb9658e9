"""Reusable fact table statistics for query planning, collected in a single scan."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import rand, struct, when

from tallyhouse.operators.lookup import KeySample
from tallyhouse.periods import Period
from tallyhouse.scratch import materialize


@dataclass(frozen=True)
class FactProfile:
    """A fact table's exact row count (``rows``), date range (``period``, if any) and key ``sample``."""

    rows: int
    period: Period | None
    sample: KeySample

    @classmethod
    def of(cls, facts: DataFrame, date_col: str, keys: Sequence[str]) -> FactProfile:
        sampled_key = when(
            rand(0) < KeySample.fraction(facts.sparkSession), struct(*keys)
        ).alias("drawn")
        # Partial aggregation reduces unsampled rows to one per day before the shuffle.
        counts = materialize(
            facts.select(date_col, sampled_key).groupBy(date_col, "drawn").count()
        )
        row_count, min_date, max_date = counts.agg(
            F.sum("count"), F.min(date_col), F.max(date_col)
        ).first()
        sample = counts.filter("drawn IS NOT NULL").selectExpr(
            date_col, "inline(array_repeat(drawn, int(count)))"
        )
        return cls(
            row_count or 0,
            Period(min_date, max_date) if min_date else None,
            KeySample(sample),
        )
