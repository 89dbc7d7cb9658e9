"""Anomaly scores that rank postings for audit by how unusual they are for their accounts.

Each score component is a surprisal in nats, roughly the log of how much rarer the posting is
than a typical one, so the components are additive:

* ``amount_score``: how far a leg's amount deviates from its account's mean, on a log scale;
* ``counterparty_score``: how much rarer this payee is for the payer than its average payee;
* ``timing_score``: weekend activity or a night arrival that is rare for the payer, plus arrival lag;
* ``account_score``: a leg with no effective account version, or the same account on both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, expr

from tallyhouse.marts.accounts import (
    SIDES,
    build_version_coverage,
    profile_postings,
    with_leg_accounts,
)
from tallyhouse.marts.turnover import explode_legs
from tallyhouse.operators.lookup import lookup, materialize_if_large
from tallyhouse.scratch import materialize

# Smooth accounts with little history towards the prior, which is weighted as this many legs.
PRIOR_LEG_COUNT = 5
PRIOR_LOG_AMOUNT_VARIANCE = 2.0
PRIOR_OFF_HOURS_SHARES = {"weekend": 0.07, "night": 0.02}
# Fixed score for cases with no basis for comparison: a missing amount or account, or a self-transfer.
IRREGULARITY_PENALTY = 5.0

_ACCOUNT_PAIR_COLUMNS = ["debet_account_rk", "credit_account_rk"]
_OFF_HOURS_CONDITIONS = {
    "weekend": "weekday(oper_date) >= 5",
    "night": "hour(arrived_at) NOT BETWEEN 6 AND 21",
}
_SCORE_COMPONENTS = (
    "amount_score",
    "counterparty_score",
    "timing_score",
    "account_score",
)


def score_postings(stamped_postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add an anomaly ``score`` and its four components to each posting. Scores are never negative or null."""
    account_stats = materialize(
        explode_legs(stamped_postings, "arrived_at")
        .groupBy("account_rk")
        .agg(
            expr("count(*) AS legs"),
            expr("count(amount) AS sized"),
            expr(f"avg({_signed_log_sql('amount')}) AS mean"),
            expr(f"var_pop({_signed_log_sql('amount')}) AS variance"),
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in _OFF_HOURS_CONDITIONS.items()
            ),
        )
    )
    pair_counts = materialize(
        stamped_postings.groupBy(*_ACCOUNT_PAIR_COLUMNS).agg(
            count("*").alias("pair_postings")
        )
    )
    payer_stats = materialize_if_large(
        pair_counts.groupBy("debet_account_rk").agg(
            avg("pair_postings").alias("usual_pair_postings")
        )
    )
    counterparty_scores = lookup(
        pair_counts, payer_stats, ["debet_account_rk"]
    ).selectExpr(
        *_ACCOUNT_PAIR_COLUMNS,
        "greatest(ln(usual_pair_postings / pair_postings), 0) AS counterparty_score",
    )
    coverage_with_stats = build_version_coverage(accounts, account_stats).join(
        account_stats.selectExpr("account_rk", "struct(*) AS habit"), "account_rk"
    )

    profile = profile_postings(stamped_postings)
    with_pair_scores = lookup(
        stamped_postings,
        materialize(counterparty_scores),
        _ACCOUNT_PAIR_COLUMNS,
        keys_from=profile.sample,
    )
    enriched = with_leg_accounts(
        with_pair_scores,
        materialize(coverage_with_stats),
        ["has_version", "habit"],
        profile=profile,
    )
    is_irregular = "NOT (credit_has_version AND debet_has_version) OR credit_account_rk = debet_account_rk"
    return enriched.selectExpr(
        *stamped_postings.columns,
        f"greatest({', '.join(map(_amount_score_sql, SIDES))}) AS amount_score",
        "counterparty_score",
        f"{' + '.join(map(_timing_score_sql, _OFF_HOURS_CONDITIONS))} + log1p(abs(datediff(arrived_at, oper_date))) AS timing_score",
        f"IF({is_irregular}, {IRREGULARITY_PENALTY}D, 0) AS account_score",
    ).selectExpr("*", f"{' + '.join(_SCORE_COMPONENTS)} AS score")


def _signed_log_sql(amount_col: str) -> str:
    return f"signum({amount_col}) * log1p(abs({amount_col}))"


def _amount_score_sql(side: str) -> str:
    """Build the amount score SQL from leave-one-out account statistics, so an outlier cannot bias its own baseline."""
    stats_col = f"{side}_habit"
    log_amount = _signed_log_sql(f"{side}_amount")
    other_count = f"({stats_col}.sized - 1)"
    squared_deviation = f"pow({log_amount} - {stats_col}.mean, 2) * {stats_col}.sized / greatest({other_count}, 1)"
    other_sum_squares = (
        f"greatest({stats_col}.variance * {stats_col}.sized - {squared_deviation}, 0)"
    )
    variance = f"({other_sum_squares} + {PRIOR_LEG_COUNT * PRIOR_LOG_AMOUNT_VARIANCE}D) / ({other_count} + {PRIOR_LEG_COUNT})"
    # Use a heavy-tailed Student's t-distribution with five degrees of freedom.
    return f"coalesce(3 * log1p({squared_deviation} / ({variance}) / 5), {IRREGULARITY_PENALTY}D)"


def _timing_score_sql(name: str) -> str:
    smoothed_share = f"(debet_habit.{name} + {PRIOR_LEG_COUNT * PRIOR_OFF_HOURS_SHARES[name]}D) / (debet_habit.legs + {PRIOR_LEG_COUNT})"
    return f"IF({_OFF_HOURS_CONDITIONS[name]}, -ln({smoothed_share}), 0)"
