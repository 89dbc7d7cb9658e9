"""Check approximate queries against exact results and evaluate models on held-out data."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import desc, expr

from tallyhouse.analytics import queries
from tallyhouse.analytics.anomalies import score_postings
from tallyhouse.analytics.behaviour import (
    ACTIVITY_COLUMNS,
    predict_account_types,
    segment_accounts,
)
from tallyhouse.analytics.estimates import active_accounts, find_heavy_hitter_accounts
from tallyhouse.analytics.forecast import forecast_activity
from tallyhouse.defaults import FORECAST_TRAINING
from tallyhouse.marts.books import Ledger
from tallyhouse.schemas import ACCOUNTS, POSTINGS, STAMPED_POSTINGS
from tests.catalog import DEFINITIONS
from tests.comparing import (
    assert_matches_sql,
    assert_rows,
    connect_duckdb,
    collect_row_counts,
)

LEGS = f"({DEFINITIONS.sql('posting_legs')})"


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_reference_sql(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def test_approx_active_accounts_are_within_five_percent(spark, data_dir):
    period_start_exprs = {
        "day": "oper_date",
        "month": "date_trunc('month', oper_date)::DATE",
        "all": "min(oper_date)",
    }
    counts_sql = f"count(*) // 2, count(DISTINCT account_rk) FROM {LEGS} GROUP BY ALL"
    expected = {
        (grain, start): counts
        for grain, expression in period_start_exprs.items()
        for start, *counts in run_reference_sql(
            data_dir, f"SELECT {expression}, {counts_sql}"
        )
    }
    actual = queries.approx_active_accounts(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(expected)
    for row in actual:
        posting_count, account_count = expected[row[:2]]
        assert row.postings == posting_count
        assert row.active_accounts == pytest.approx(account_count, rel=0.05, abs=2)


def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark):
    postings = spark.range(300_000).selectExpr(
        "DATE'2018-01-01' AS oper_date",
        "IF(id % 3 = 0, -1, IF(id % 200 = 1, -2, id)) AS credit_account_rk",
        "IF(id < 700, -3, id) AS debet_account_rk",
        "1 AS credit_amount",
        "1 AS debet_amount",
    )
    assert active_accounts(postings).first().active_accounts == pytest.approx(
        300_000, rel=0.05
    )
    assert_rows(
        find_heavy_hitter_accounts(postings),
        [(-1, 100_000, 600_000), (-2, 1000, 600_000), (-3, 700, 600_000)],
    )


def test_heavy_hitters_match_accounts_above_frequency_threshold(spark, data_dir):
    sql = f"""SELECT account_rk, count(*) AS estimated_legs, (sum(count(*)) OVER ())::BIGINT AS total_legs
              FROM {LEGS} GROUP BY account_rk QUALIFY estimated_legs * 1000 > total_legs"""
    assert_matches_sql(queries.approx_heavy_accounts(spark, data_dir), data_dir, sql)


def test_approx_quantiles_are_group_values_within_rank_tolerance(spark, data_dir):
    sql = f"""SELECT (from_date, debet_currency_rk), list(debet_amount ORDER BY debet_amount)
              FROM ({DEFINITIONS.sql("valued_postings")}) WHERE debet_amount IS NOT NULL GROUP BY ALL"""
    amounts_by_group = dict(run_reference_sql(data_dir, sql))
    actual = queries.approx_amount_quantiles(spark, data_dir).collect()
    assert len(actual) == len(amounts_by_group)
    for row in actual:
        amounts = amounts_by_group[row.from_date, row.currency_rk]
        assert row.postings == len(amounts)
        assert row.p50 <= row.p90 <= row.p99
        for quantile, estimate in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            assert estimate in amounts
            assert bisect_left(amounts, estimate) <= (quantile + 0.002) * len(amounts)
            assert bisect_right(amounts, estimate) >= (quantile - 0.002) * len(amounts)


def test_forecast_actuals_and_baseline_match_reference_sql(spark, data_dir):
    sql = f"""
        WITH placed AS (
            SELECT rpad(number[:5], 5, ' ') AS ledger_account, list(oper_date) AS days,
                   count(*) FILTER (oper_date BETWEEN '2018-01-01' AND '2018-03-17') / 76 AS baseline_legs
            FROM {LEGS}
            JOIN (SELECT account_rk, arg_max(account_number, data_actual_date) AS number FROM md_account_d GROUP BY ALL)
                USING (account_rk)
            GROUP BY ALL
        )
        SELECT ledger_account, on_date, len([day FOR day IN days IF day = on_date]) AS actual_legs, baseline_legs
        FROM (SELECT *, DATE '2018-03-18' + unnest(range(14))::INT AS on_date FROM placed WHERE baseline_legs > 0)"""
    forecast = queries.ledger_activity_forecast(spark, data_dir)
    assert_matches_sql(forecast.drop("forecast_legs"), data_dir, sql)
    assert all(0 <= row.forecast_legs < np.inf for row in forecast.collect())


def test_forecast_beats_flat_baseline_without_data_leakage(spark, sample_dir):
    ledger = Ledger.of_extract(spark, sample_dir)
    forecast = forecast_activity(ledger.postings, ledger.accounts, FORECAST_TRAINING)
    error_exprs = (
        f"sum(abs({column} - actual_legs))"
        for column in ("forecast_legs", "baseline_legs")
    )
    forecast_error, baseline_error = forecast.selectExpr(*error_exprs).first()
    assert forecast_error <= 0.85 * baseline_error

    train_df = ledger.postings.where(FORECAST_TRAINING.contains("oper_date"))
    predictions = {
        row[:2]: row.forecast_legs
        for row in forecast_activity(
            train_df, ledger.accounts, FORECAST_TRAINING
        ).collect()
    }
    assert predictions == pytest.approx(
        {row[:2]: row.forecast_legs for row in forecast.collect()}
    )


def test_segments_are_compact_and_non_empty(spark, sample_dir):
    segments = queries.account_segments(spark, sample_dir)
    count_exprs = [
        f"count(*) FILTER (side = '{side}') AS {side}_legs"
        for side in ("debet", "credit")
    ]
    volume_exprs = [
        f"ifnull(sum(abs(amount)) FILTER (side = '{side}'), 0) AS {side}_volume"
        for side in ("debet", "credit")
    ]
    activity_sql = f"SELECT account_rk, {', '.join(count_exprs + volume_exprs)} FROM {LEGS} GROUP BY ALL"
    assert_matches_sql(segments.drop("segment"), sample_dir, activity_sql)

    segments_pdf = segments.toPandas()
    points = np.log1p(segments_pdf[list(ACTIVITY_COLUMNS)].to_numpy(float))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = segments_pdf.segment.to_numpy()
    assert set(labels) == set(range(5))
    distances = np.stack(
        [
            ((points - points[labels == label].mean(axis=0)) ** 2).sum(axis=1)
            for label in range(5)
        ],
        axis=1,
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert distances[np.arange(len(labels)), labels].sum() <= (points**2).sum() / 2


@pytest.mark.parametrize(
    ("pairs", "groups"), [([], 0), ([(1, 2), (2, 1)], 1), ([(1, 2), (3, 4)], 2)]
)
def test_accounts_with_identical_features_share_a_segment_on_small_inputs(
    frame, pairs, groups
):
    segments = segment_accounts(
        frame(POSTINGS, [("2018-01-01", *pair, 5, 5) for pair in pairs])
    )
    assert segments.select("segment").distinct().count() == groups


def test_classifier_predicts_held_out_account_types_without_label_leakage(
    spark, sample_dir
):
    ledger = Ledger.of_extract(spark, sample_dir)
    result = queries.account_type_classifier(spark, sample_dir)
    test_df = result.where("split = 'test'")
    test_count, accuracy = test_df.selectExpr(
        "count(*)", "avg(int(predicted_type = known_type))"
    ).first()
    assert test_count >= 100 and accuracy >= 0.8
    assert result.where("(known_type IS NULL) <> (split = 'unlabelled')").isEmpty()
    assert result.where("(p_active BETWEEN 0 AND 1) IS NOT TRUE").isEmpty()

    flipped_type = expr(
        "IF(account_rk % 5 = 0, translate(char_type, 'АП', 'ПА'), char_type)"
    )
    flipped_result = predict_account_types(
        ledger.postings, ledger.accounts.withColumn("char_type", flipped_type)
    )
    probs, flipped_probs = (
        dict(df.select("account_rk", "p_active").collect())
        for df in (result, flipped_result)
    )
    assert flipped_probs == pytest.approx(probs, abs=1e-6)


@pytest.mark.parametrize(("types", "chance"), [("", 0.5), ("П", 0.0), ("АА", 1.0)])
def test_classifier_falls_back_to_class_prior_with_fewer_than_two_classes(
    frame, types, chance
):
    accounts = [
        ("2018-01-01", "2018-01-01", key, "1", char_type, 1, "643")
        for key, char_type in enumerate(types, 1)
    ]
    predictions = predict_account_types(
        frame(POSTINGS, [("2018-01-01", 1, 2, None, None)]), frame(ACCOUNTS, accounts)
    )
    assert_rows(predictions.select("p_active"), [(chance,)] * 2)


def test_every_posting_gets_a_finite_score(spark, data_dir, shuffled):
    scores = queries.posting_anomaly_scores(spark, data_dir)
    postings = Ledger.of_extract(spark, data_dir).stamped_postings
    assert collect_row_counts(scores.select(postings.columns)) == collect_row_counts(
        postings
    )
    score_values = scores.drop(*STAMPED_POSTINGS.columns).toPandas().to_numpy()
    assert np.isfinite(score_values).all() and (score_values >= 0).all()


def test_injected_anomalies_rank_highest_with_expected_dominant_component(
    ledger, frame
):
    mondays = [date(2018, 1, 1) + timedelta(weeks=week) for week in range(40)]
    normal_rows = [
        (day, 2, 1, 100 + day.day, 100 + day.day, f"{day} 12:00:00") for day in mondays
    ] * 3
    anomalies = {
        "amount_score": ("2018-02-06", 2, 1, 900_000, 900_000, "2018-02-06 12:00:00"),
        "counterparty_score": ("2018-02-07", 3, 1, 110, 110, "2018-02-07 12:00:00"),
        "timing_score": ("2018-02-11", 2, 1, 110, 110, "2018-03-01 03:00:00"),
        "account_score": ("2019-02-08", 2, 1, 110, 110, "2019-02-08 12:00:00"),
    }
    scores = score_postings(
        frame(STAMPED_POSTINGS, normal_rows + list(anomalies.values())),
        ledger.read(ACCOUNTS),
    )
    top_rows = scores.orderBy(desc("score")).take(len(anomalies))
    assert {
        max(anomalies, key=row.__getitem__): str(row.oper_date) for row in top_rows
    } == {component: posting[0] for component, posting in anomalies.items()}
