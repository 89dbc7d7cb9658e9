"""Quality filtering based on text statistics, using an unconstrained classifier or rules with monotone constraints.

Both models are boosted trees. They are trained on a bounded sample of labelled documents, with statistics computed
in Spark, and then score the corpus in a single pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, lit, pmod, xxhash64

from tallyhouse.llm.boosting import BoostingConfig, Forest, fit_forest
from tallyhouse.llm.statistics import (
    COUNTS,
    FEATURES,
    compute_text_counts,
    build_feature_matrix,
)
from tallyhouse.llm.texts import map_texts
from tallyhouse.scratch import materialize, workspace

# Default limit on labelled documents used for training. Each takes about 150 bytes in memory.
MAX_TRAINING_ROWS = 50_000

# Rule model features. The score is non-decreasing in features marked 1 and non-increasing in those marked -1.
MONOTONE_CONSTRAINTS = {
    "words": 1,
    "distinct_word_share": 1,
    "lower_share": 1,
    "top_word_share": -1,
    "letterless_word_share": -1,
    "repeated_word_share": -1,
    "repeated_line_share": -1,
    "symbols_per_word": -1,
    "exclamations_per_word": -1,
    "upper_share": -1,
    "digit_share": -1,
    "word_length": 0,
    "stops_per_word": 0,
}

_COUNT_FIELDS = ", ".join(f"{name} long" for name in COUNTS)


@dataclass(frozen=True)
class QualityModel:
    """A tree ensemble over the named features from ``statistics.FEATURES``. Its only input is the document text."""

    features: tuple[str, ...]
    forest: Forest

    def assess(self, text: Column | str) -> Column:
        """Return a struct of the text's ``COUNTS`` and ``score``, the probability that it is high quality."""
        return map_texts(
            partial(_score_texts, self), f"{_COUNT_FIELDS}, score double", text
        )


def fit_classifier(
    documents: DataFrame,
    labels: DataFrame,
    config: BoostingConfig = BoostingConfig(),
    training_rows: int = MAX_TRAINING_ROWS,
) -> QualityModel:
    """Train an unconstrained classifier on all features to predict ``labels.quality`` (1 for good, 0 for bad).

    At most ``training_rows`` labelled documents are used, sampled by a hash of their id. Null labels, null ids and
    labels with no matching document are ignored, and multiple labels for one document are averaged. With no labels,
    the model scores every document 0.5.
    """
    return fit_rules(
        documents, labels, dict.fromkeys(FEATURES, 0), config, training_rows
    )


def fit_rules(
    documents: DataFrame,
    labels: DataFrame,
    constraints: Mapping[str, int] = MONOTONE_CONSTRAINTS,
    config: BoostingConfig = BoostingConfig(depth=3),
    training_rows: int = MAX_TRAINING_ROWS,
) -> QualityModel:
    """Train like :func:`fit_classifier` on the features in ``constraints``, enforcing monotonicity where nonzero."""
    sample = _sample_training_data(documents, labels, training_rows, config.seed)
    features = build_feature_matrix(
        {name: sample[name].to_numpy() for name in COUNTS}, list(constraints)
    )
    forest = fit_forest(
        features, sample["label"].to_numpy(), config, list(constraints.values())
    )
    return QualityModel(tuple(constraints), forest)


def classify(
    documents: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``, otherwise 0) columns.

    Null texts are scored as empty strings, and long texts are not truncated. Identical texts get identical scores.
    All rows are preserved, existing columns with those two names are overwritten, and empty input returns an
    empty result.
    """
    score = model.assess("text")["score"]
    return documents.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )


def drop_rejected(
    documents: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Filter to the documents that :func:`classify` predicts to be high quality, leaving their columns unchanged."""
    return documents.filter(model.assess("text")["score"] >= threshold)


def apply_rules(
    documents: DataFrame,
    model: QualityModel,
    min_words: int = 50,
    max_repeated_percent: int = 50,
    threshold: float = 0.5,
) -> DataFrame:
    """Apply the quality rules, adding the ``COUNTS``, ``base_failed``, ``rule_score`` and ``kept`` columns.

    A text fails the base rules if it has fewer than ``min_words`` words or more than ``max_repeated_percent`` of its
    words are in repeated trigrams; values exactly at a limit pass. ``kept`` is true if the text passes and scores at
    least ``threshold``. Null or empty texts have counts of 0 and fail. Long texts are not truncated. All rows are
    preserved, existing columns with the same names are overwritten, and empty input returns an empty result.
    """
    metrics = model.assess("text")
    is_repetitive = (
        100 * metrics["n_repeat_words"] > max_repeated_percent * metrics["n_words"]
    )
    base_failed = (metrics["n_words"] < min_words) | is_repetitive
    rule_columns = {
        "base_failed": base_failed,
        "rule_score": metrics["score"],
        "kept": ~base_failed & (metrics["score"] >= threshold),
    }
    return documents.withColumns(
        {name: metrics[name] for name in COUNTS} | rule_columns
    )


def _sample_training_data(
    documents: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> pa.Table:
    """Collect the ``COUNTS`` and ``label`` for a sample of at most ``max_rows`` labelled documents."""
    sample_hash = xxhash64(lit(seed), "doc_id")
    with workspace(documents.sparkSession):
        mean_labels = (
            labels.filter("quality IS NOT NULL")
            .groupBy("doc_id")
            .agg(avg("quality").alias("label"))
        )
        matched_labels = materialize(
            mean_labels.join(
                documents.select("doc_id").distinct(), "doc_id", "left_semi"
            )
        )
        # Downsample first to keep the final sort small regardless of the number of upstream tasks.
        downsampled = matched_labels.filter(
            pmod(sample_hash, lit(max(1, matched_labels.count()))) < 2 * max_rows
        )
        sampled_labels = broadcast(downsampled.orderBy(sample_hash).limit(max_rows))
        counts = map_texts(
            lambda texts: _as_struct(compute_text_counts(texts)), _COUNT_FIELDS, "text"
        )
        texts = documents.select("doc_id", "text").join(sampled_labels, "doc_id")
        training_df = texts.select("doc_id", "label", counts.alias("counts"))
        # Duplicate ids can fan out in the join, so apply the limit again.
        return (
            training_df.distinct()
            .orderBy(sample_hash, "counts")
            .limit(max_rows)
            .select("counts.*", "label")
            .toArrow()
        )


def _score_texts(model: QualityModel, texts: pa.Array) -> pa.Array:
    counts = compute_text_counts(texts)
    return _as_struct(
        counts
        | {
            "score": model.forest.probabilities(
                build_feature_matrix(counts, model.features)
            )
        }
    )


def _as_struct(columns: dict[str, np.ndarray]) -> pa.Array:
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
