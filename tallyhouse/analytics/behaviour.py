"""Spark ML models of account behaviour, trained on one feature row per account."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, lit

from tallyhouse.functions.accounts import ACTIVE, PASSIVE, balance_sign
from tallyhouse.functions.money import total
from tallyhouse.marts.turnover import explode_legs
from tallyhouse.operators.versions import latest_versions
from tallyhouse.schemas import ACCOUNT_HISTORY
from tallyhouse.scratch import materialize

ACTIVITY_COLUMNS = ("debet_legs", "credit_legs", "debet_volume", "credit_volume")

# Accounts whose key is a multiple of this are held out as the test set for measuring accuracy.
HOLDOUT_MODULUS = 5

# Ratios and log differences put large and small accounts on the same scale.
_TYPE_FEATURES = (
    "(debet_legs + 1) / (debet_legs + credit_legs + 2)",
    "log1p(debet_legs) - log1p(credit_legs)",
    "log1p(debet_legs + credit_legs)",
    "(double(debet_volume) + 1) / (double(debet_volume) + double(credit_volume) + 2)",
)


def compute_account_activity(postings: DataFrame) -> DataFrame:
    """Compute debit and credit leg counts and volumes per account. Volumes are absolute, in account currency."""
    sides = ("debet", "credit")
    return (
        explode_legs(postings)
        .groupBy("account_rk")
        .agg(
            *(F.expr(f"count_if(side = '{side}') AS {side}_legs") for side in sides),
            *(
                total("abs(amount)", where=f"side = '{side}'").alias(f"{side}_volume")
                for side in sides
            ),
        )
    )


def segment_accounts(
    postings: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each account's activity and ``segment``, assigned by k-means on standardised log activity."""
    activity = materialize(compute_account_activity(postings))
    log_features = [f"log1p({name})" for name in ACTIVITY_COLUMNS]
    feature_stats = activity.selectExpr(
        *(f"struct(avg({expr}), stddev_pop({expr}))" for expr in log_features)
    ).first()
    scaled_features = [
        f"({expr} - {mean}D) / {stddev}D"
        for expr, (mean, stddev) in zip(log_features, feature_stats)
        if stddev
    ]
    if not scaled_features:
        return activity.withColumn("segment", lit(0))
    features_df = activity.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(scaled_features)})"))
    )
    model = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=0.005, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def predict_account_types(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Predict the probability that each posted account's type is active, by logistic regression on posting features.

    ``split`` is ``train``, ``test`` (held out) or ``unlabelled``. Unlabelled accounts are missing from
    ``accounts`` or have no valid type, and are the ones that need a prediction.
    """
    known_types = latest_versions(accounts, ACCOUNT_HISTORY, ["char_type"]).filter(
        balance_sign() != 0
    )
    split_sql = f"IF(char_type IS NULL, 'unlabelled', IF(account_rk % {HOLDOUT_MODULUS} = 0, 'test', 'train'))"
    features_df = materialize(
        compute_account_activity(postings)
        .join(known_types, "account_rk", "left")
        .withColumn("features", array(*map(F.expr, _TYPE_FEATURES)))
        .selectExpr(
            "account_rk", "char_type AS known_type", f"{split_sql} AS split", "features"
        )
    ).withColumn("features", array_to_vector("features"))

    train_df = features_df.filter("split = 'train'").withColumn(
        "label", F.expr(f"double(known_type = '{ACTIVE}')")
    )
    prior = train_df.agg(avg("label")).first()[0]
    if prior in (None, 0, 1):
        scored = features_df.withColumn(
            "p_active", lit(0.5 if prior is None else prior)
        )
    else:
        model = LogisticRegression(regParam=0.001, tol=1e-4).fit(train_df)
        scored = model.transform(features_df).withColumn(
            "p_active", vector_to_array("probability")[1]
        )
    prediction_sql = f"IF(p_active >= 0.5, '{ACTIVE}', '{PASSIVE}') AS predicted_type"
    return scored.selectExpr(
        "account_rk", "known_type", "split", "p_active", prediction_sql
    )
