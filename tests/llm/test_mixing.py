from __future__ import annotations

from collections import Counter
from math import log

import pytest

from tallyhouse.llm.mixing import (
    ADDED_COLUMNS,
    MixtureConfig,
    mix_sources,
    resample_documents,
    compute_source_weights,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    uses_python_udf,
    with_conflicting_columns,
    split_words,
)

COLUMNS = "doc_id long, text string, source string"
SOURCE_SIZES = (90_000, 9_000, 1_000)


def entropy(weights) -> float:
    return -sum(weight * log(weight) for weight in weights)


def collect_source_weights(spark, config: MixtureConfig) -> list:
    sources = spark.createDataFrame([(size,) for size in SOURCE_SIZES], "supply long")
    return compute_source_weights(sources, config).collect()


def test_exponent_achieves_target_entropy(spark):
    actual = collect_source_weights(
        spark, MixtureConfig(target_entropy=0.9, most_epochs=100)
    )
    assert entropy(row.weight for row in actual) == pytest.approx(0.9, abs=1e-5)
    powers = [size ** actual[0].exponent for size in SOURCE_SIZES]
    assert [row.weight for row in actual] == pytest.approx(
        [power / sum(powers) for power in powers]
    )


def test_epoch_limit_constrains_exponent(spark):
    smallest = collect_source_weights(
        spark, MixtureConfig(flattening=1, most_epochs=3)
    )[-1]
    assert 2.999 < smallest.budget / smallest.supply <= 3
    with pytest.raises(ValueError, match="epochs"):
        collect_source_weights(spark, MixtureConfig(budget=10**6))


def test_target_below_natural_entropy_keeps_original_proportions(spark):
    assert [
        row.weight
        for row in collect_source_weights(spark, MixtureConfig(target_entropy=0.1))
    ] == [0.9, 0.09, 0.01]


def test_sampling_by_epoch_meets_token_budgets_regardless_of_partitioning(
    spark, shuffled
):
    sources = ["hot"] * 1600 + ["warm"] * 300 + [None] * 100
    rows = [
        (doc_id, "word " * (doc_id % 19), source)
        for doc_id, source in enumerate(sources)
    ]
    documents = spark.createDataFrame(rows, COLUMNS)
    config = MixtureConfig(most_epochs=3.5, block_tokens=200)
    mixed = mix_sources(documents, config)
    assert not uses_python_udf(mixed)
    actual = mixed.collect()
    total_tokens = sum(doc_id % 19 + 1 for doc_id, *_ in rows)

    for source in set(sources):
        sampled = [row for row in actual if row.source == source]
        assert sum(row.n_tokens for row in sampled) == pytest.approx(
            sampled[0].weight * total_tokens, abs=19 / 2
        )
        first_quarter_tokens = sum(
            row.n_tokens for row in sampled if row.position < 0.25
        )
        assert first_quarter_tokens == pytest.approx(
            sampled[0].weight * total_tokens / 4, abs=19 / 2
        )
        doc_counts = Counter(row.doc_id for row in sampled)
        repeat_counts = {
            doc_counts[doc_id] for doc_id, _, name in rows if name == source
        }
        assert repeat_counts == {"hot": {0, 1}, "warm": {1, 2}, None: {3, 4}}[source]
    rerun = mix_sources(documents.repartition(5), config).collect()
    assert sorted((row.doc_id, row.epoch) for row in rerun) == sorted(
        {(row.doc_id, row.epoch) for row in actual}
    )
    assert Counter(
        map(tuple, resample_documents(documents, config).collect())
    ) == Counter(row[:3] for row in actual)


def test_single_source_edge_case_rows_are_each_sampled_once(spark):
    rows = (
        [(None, text, None) for text in EDGE_CASE_TEXTS]
        + [(1, "twice", None)] * 2
        + [(1, "long " * 500_000, None)]
    )
    documents = with_conflicting_columns(
        spark.createDataFrame(rows, COLUMNS), "origin", "epoch"
    )
    mixed = mix_sources(documents)
    assert mixed.columns == [*documents.columns[:-1], *ADDED_COLUMNS]
    actual = Counter(
        (*row[:3], row.n_tokens, row.epoch, row.origin) for row in mixed.collect()
    )
    assert actual == Counter(
        (*row, len(split_words(row[1])) + 1, 0, "mine") for row in rows
    )


def test_equal_size_sources_are_unchanged_and_empty_input_returns_no_rows(spark):
    documents = with_conflicting_columns(
        spark.createDataFrame([(i, "a b", f"s{i % 3}") for i in range(9)], COLUMNS),
        "epoch",
    )
    assert sorted(resample_documents(documents).collect()) == documents.collect()
    assert mix_sources(documents.limit(0)).collect() == []
