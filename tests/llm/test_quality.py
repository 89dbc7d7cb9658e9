from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.boosting import BoostingConfig, fit_forest
from tallyhouse.llm.quality import (
    apply_rules,
    classify,
    drop_rejected,
    fit_classifier,
    fit_rules,
)
from tallyhouse.llm.queries import quality_rule_verdicts, quality_scores, read_table
from tallyhouse.llm.statistics import compute_text_counts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    junk,
    get_executed_plan,
    prose,
    with_conflicting_columns,
    split_words,
)

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FRAGMENTS = [*"aA#|é😀\xa0\x1c \n\r\x0b", "a b ", "\nb\n"]
LABELS = "doc_id long, quality int"


def base_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def labelled(spark, corpus):
    rng = Random(0)
    texts = [
        (prose if doc_id % 3 else junk)(rng, rng.randint(50, 200))
        for doc_id in range(90)
    ]
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(90)]
    return corpus(texts), spark.createDataFrame(
        [*labels, *labels[:5], (1, None), (None, 0), (500, 0)], LABELS
    )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1)
)
def test_text_counts_match_reference(texts):
    counts = compute_text_counts(pa.array(["skipped", *texts])[1:])
    assert list(zip(*(counts[name].tolist() for name in BASE_COUNTS))) == list(
        map(base_counts, texts)
    )


def test_forest_learns_interaction_and_vectorized_prediction_matches_tree_traversal():
    features = np.random.default_rng(0).random((3000, 3))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)).astype(float)
    forest = fit_forest(features[:2000], labels[:2000])
    assert (
        (forest.probabilities(features[2000:]) > 0.5) == labels[2000:]
    ).mean() > 0.98

    margin = forest.bias
    for node in forest.roots:
        while forest.left[node] != node:
            node = (
                forest.left
                if features[0, forest.feature[node]] <= forest.threshold[node]
                else forest.right
            )[node]
        margin += forest.value[node]
    assert np.isclose(forest.probabilities(features[:1])[0], 1 / (1 + np.exp(-margin)))


def test_monotonic_constraints_hold_for_non_monotonic_labels():
    rng = np.random.default_rng(1)
    features = rng.random((3000, 3))
    signal = (
        features[:, 0]
        + 0.3 * np.sin(20 * features[:, 0])
        - features[:, 1]
        + 0.3 * np.sin(15 * features[:, 1])
    )
    labels = (signal + np.abs(features[:, 2] - 0.5) > 0.25).astype(float)

    def min_signed_delta(constraints, feature_index: int, sign: int) -> float:
        forest = fit_forest(features, labels, BoostingConfig(trees=30), constraints)
        grid = np.repeat(features[:40], 200, axis=0)
        grid[:, feature_index] = np.tile(np.linspace(0, 1, 200), 40)
        return (sign * np.diff(forest.probabilities(grid).reshape(40, 200))).min()

    assert min_signed_delta(None, 0, 1) < -0.01
    assert min_signed_delta([1, -1, 0], 0, 1) >= -1e-12
    assert min_signed_delta([1, -1, 0], 1, -1) >= -1e-12


def test_classifier_scores_edge_case_rows_using_only_their_full_text(spark, corpus):
    model = fit_classifier(*labelled(spark, corpus))
    rng = Random(1)
    clean = prose(rng, 100_000)
    noisy = f"{prose(rng, 3000)} {junk(rng, 100_000)}"
    documents = with_conflicting_columns(
        corpus([(None, clean), (7, clean), (7, noisy), *EDGE_CASE_TEXTS]), "score"
    )
    actual = classify(documents, model).collect()
    assert [row.predicted for row in actual[:3]] == [1, 1, 0]
    assert actual[0].score == actual[1].score and actual[3].score == actual[4].score
    assert all(
        0 <= row.score <= 1
        and row.predicted == (row.score >= 0.3)
        and row.key == "mine"
        for row in actual
    )
    accepted = drop_rejected(documents, model).collect()
    assert [(row.text, row.score) for row in accepted] == [
        (row.text, "mine") for row in actual if row.predicted
    ]


def test_base_rules_at_threshold_boundaries(spark, corpus):
    model = fit_rules(*labelled(spark, corpus))
    words = list(dict.fromkeys(prose(Random(2), 300).split()))
    texts = [words[:49], words[:50], words[:75] + words[:25], words[:74] + words[:26]]
    texts = [
        *map(" ".join, texts),
        junk(Random(3), 80),
        prose(Random(4), 20_000),
        *EDGE_CASE_TEXTS,
    ]
    actual = apply_rules(
        with_conflicting_columns(
            corpus([(None, text) for text in texts]), "kept", "n_words"
        ),
        model,
    ).collect()
    assert [tuple(row[name] for name in BASE_COUNTS) for row in actual] == list(
        map(base_counts, texts)
    )
    assert [row.base_failed for row in actual] == [
        True,
        False,
        False,
        True,
        False,
        False,
        *[True] * len(EDGE_CASE_TEXTS),
    ]
    assert [i for i, row in enumerate(actual) if row.kept] == [1, 2, 5]


def test_handles_empty_training_set_empty_input_and_training_row_limit(spark, corpus):
    documents, labels = labelled(spark, corpus)
    untrained_model = fit_classifier(corpus([]), labels)
    assert {row.score for row in classify(documents, untrained_model).collect()} == {
        0.5
    }
    assert (
        classify(corpus([]), untrained_model).collect()
        == apply_rules(corpus([]), untrained_model).collect()
        == []
    )
    single_row_forest = fit_classifier(documents, labels, training_rows=1).forest
    assert len(single_row_forest.value) == len(single_row_forest.roots)


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    scores = quality_scores(spark, sample_dir)
    assert (
        "Exchange" not in get_executed_plan(scores)
        and get_executed_plan(scores).count("by_portion(") == 1
    )
    tables = (read_table(spark, sample_dir, name) for name in ("labels", "documents"))
    rows = scores.join(quality_rule_verdicts(spark, sample_dir), "doc_id").join(
        next(tables), "doc_id", "left"
    )
    rows = rows.join(next(tables), "doc_id").collect()
    assert all(
        tuple(row[name] for name in BASE_COUNTS) == base_counts(row.text)
        for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.quality is not None]
    assert np.mean([row.predicted == row.quality for row in held_out_rows]) >= 0.97
    assert (
        np.mean(
            [row.kept == row.quality for row in held_out_rows if not row.base_failed]
        )
        >= 0.97
    )
