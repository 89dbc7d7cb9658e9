"""Point-in-time access to versioned (SCD Type 2) dimensions.

Validity intervals from source feeds may overlap, leave gaps or end before they start.
The *effective* version on a date is the latest-starting version whose interval covers that date.
A record has at most one version per start date, so the number of dates bounds the size of its history.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, max_by, struct

from tallyhouse.operators.lookup import KeySample, lookup
from tallyhouse.periods import Period
from tallyhouse.schemas import History

# Sentinel end date for open-ended intervals, later than any date a feed can contain.
END_OF_TIME = "DATE'+10000-01-01'"

# Between its start and the next version's start, a version is effective until it expires. Any remaining
# days fall back to older versions that are still valid, newest first.
_SPANS_UNTIL_NEXT_START = """
    inline(aggregate(
        IF(ends >= until, array(), reverse(interrupted)),
        array(struct(starts AS valid_from, least(ends, until) AS valid_to, attributes)),
        (spans, older) -> IF(
            least(older.ends, until) > element_at(spans, -1).valid_to,
            array_append(spans, struct(
                element_at(spans, -1).valid_to + 1 AS valid_from,
                least(older.ends, until) AS valid_to,
                older.attributes AS attributes)),
            spans)))
"""


def versions_valid_during(
    versions: DataFrame, history: History, period: Period
) -> DataFrame:
    """Return the versions that start on or before the period's end and end on or after its start."""
    return versions.filter(
        f"{history.start} <= DATE'{period.last}'"
        f" AND ({history.end} IS NULL OR {history.end} >= DATE'{period.first}')"
    )


def versions_as_of(versions: DataFrame, history: History, day: date) -> DataFrame:
    """Return each record's effective version on ``day``, with the number of ``covering_versions``."""
    return (
        versions_valid_during(versions, history, Period.day(day))
        .groupBy(history.record)
        .agg(
            max_by(struct(*versions.columns), history.start).alias("version"),
            count("*").alias("covering_versions"),
        )
        .select("version.*", "covering_versions")
    )


def latest_versions(
    versions: DataFrame, history: History, attributes: Sequence[str]
) -> DataFrame:
    """Return the ``attributes`` of each record's latest-starting version, regardless of its end date."""
    return versions.groupBy(history.record).agg(
        *(max_by(name, history.start).alias(name) for name in attributes)
    )


def build_effective_spans(
    versions: DataFrame,
    history: History,
    attributes: Sequence[str],
    period: Period | None = None,
) -> DataFrame:
    """Resolve versions into non-overlapping spans: record key, ``valid_from``, ``valid_to`` and ``attributes``.

    A version interrupted by a shorter, later one becomes effective again afterwards, producing multiple spans.
    There are at most twice as many spans as versions. If ``period`` is given, spans are clipped to it.
    """
    if period:
        versions = versions_valid_during(versions, history, period)
    window_spec = f"PARTITION BY {history.record} ORDER BY starts"
    spans = (
        versions.selectExpr(
            history.record,
            f"{history.start} AS starts",
            f"coalesce({history.end}, {END_OF_TIME}) AS ends",
            f"struct({', '.join(attributes)}) AS attributes",
        )
        .filter("starts <= ends")
        .selectExpr(
            "*",
            f"lead(starts) OVER ({window_spec}) - 1 AS until",
            f"ends > lead(ends) OVER ({window_spec}) AS outlasts_next",
        )
        .selectExpr(
            "*",
            "collect_list(IF(outlasts_next, struct(ends, attributes), NULL))"
            f" OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS interrupted",
        )
        .selectExpr(history.record, _SPANS_UNTIL_NEXT_START)
    )
    if not period:
        return spans.selectExpr(
            history.record, "valid_from", "valid_to", "attributes.*"
        )
    return spans.selectExpr(
        history.record,
        f"greatest(valid_from, DATE'{period.first}') AS valid_from",
        f"least(valid_to, DATE'{period.last}') AS valid_to",
        "attributes.*",
    ).filter("valid_from <= valid_to")


def join_point_in_time(
    facts: DataFrame,
    spans: DataFrame,
    key: str,
    day: str,
    *,
    prefix: str = "",
    skewed: bool = True,
    keys_from: DataFrame | KeySample | None = None,
) -> DataFrame:
    """Left join each fact to the attributes in ``spans`` that are effective for its ``key`` on its ``day``.

    No fact is dropped or duplicated. ``prefix`` is prepended to the attribute names; ``skewed`` and
    ``keys_from`` are passed to :func:`lookup`.
    """
    attributes = [prefix + name for name in spans.columns[3:]]
    spans = spans.toDF(key, "_valid_from", "_valid_to", *attributes)
    condition = f"{day} BETWEEN _valid_from AND _valid_to"
    return lookup(
        facts, spans, [key], condition, skewed=skewed, keys_from=keys_from
    ).drop("_valid_from", "_valid_to")


def assign_island_ids(
    spans: DataFrame, key: str, tracked_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a gaps-and-islands ID, ``stretch``, shared by a record's contiguous spans with equal ``tracked_cols``."""
    window_spec = f"PARTITION BY {key} ORDER BY valid_from"
    same_island_conditions = [f"lag(valid_to) OVER ({window_spec}) + 1 = valid_from"]
    same_island_conditions += [
        f"lag({name}) OVER ({window_spec}) <=> {name}" for name in tracked_cols
    ]
    return (
        spans.selectExpr(
            "*", f"IF({' AND '.join(same_island_conditions)}, 0, 1) AS _breaks"
        )
        .selectExpr(
            "*",
            f"sum(_breaks) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS stretch",
        )
        .drop("_breaks")
    )
