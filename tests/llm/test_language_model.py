from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from math import log10
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.llm import language_model, parcels
from tallyhouse.llm.language_model import LanguageModelConfig, score_texts
from tallyhouse.llm.queries import language_model_scores, read_table
from tallyhouse.llm.seating import PitmanYorPrior, log_stirling, sample_table_counts
from tallyhouse.settings import overridden
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    split_lowercase_words,
    prose,
    with_conflicting_columns,
)

FAST_MODEL = LanguageModelConfig(burn_in=0, samples=1, shard_tokens=50_000)
END_TOKEN = ""


class ChineseRestaurantFranchise:
    """Reference Gibbs sampler that tracks every table explicitly and resamples one customer at a time."""

    def __init__(self, prior: PitmanYorPrior, vocab_size: int) -> None:
        self.prior = prior
        self.vocabulary = vocab_size
        self.random = Random(0)
        self.tables = defaultdict(list)
        self.customers = Counter()
        self.taken = Counter()

    def opening(self, context: tuple, word: str) -> float:
        parent_prob = (
            self.probability(context[1:], word)
            if context
            else 1 / (self.vocabulary + 1)
        )
        return (
            self.prior.concentration + self.prior.discount * self.taken[context]
        ) * parent_prob

    def probability(self, context: tuple, word: str) -> float:
        discounted_count = sum(
            size - self.prior.discount for size in self.tables[context, word]
        )
        return (discounted_count + self.opening(context, word)) / (
            self.prior.concentration + self.customers[context]
        )

    def seat(self, context: tuple, word: str, delta: int) -> None:
        sizes = self.tables[context, word]
        weights = (
            [
                *(size - self.prior.discount for size in sizes),
                self.opening(context, word),
            ]
            if delta > 0
            else sizes
        )
        (table_index,) = self.random.choices(range(len(weights)), weights)
        prev_table_count = len(sizes)
        sizes[:] = filter(
            None,
            (size + delta * (i == table_index) for i, size in enumerate([*sizes, 0])),
        )
        self.customers[context] += delta
        self.taken[context] += len(sizes) - prev_table_count
        if context and len(sizes) != prev_table_count:
            self.seat(context[1:], word, delta)


def tokenize(text: str | None) -> list[str]:
    return [*split_lowercase_words(text), END_TOKEN]


def trigrams(text: str) -> list[tuple[tuple, str]]:
    tokens = [END_TOKEN, END_TOKEN, *tokenize(text)]
    return [
        ((first, second), word)
        for first, second, word in zip(tokens, tokens[1:], tokens[2:])
    ]


def expected_base_columns(rows: list[tuple]) -> list[tuple]:
    counts = Counter(
        token
        for _, text, is_training in rows
        if is_training
        for token in tokenize(text)
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    return [
        (
            len(tokens),
            sum(counts[token] > 0 for token in tokens),
            counts.total(),
            pytest.approx(
                sum(log10((counts[token] + 0.5) / smoothed_total) for token in tokens),
                rel=1e-10,
            ),
        )
        for tokens in (tokenize(text) for _, text, _ in rows)
    ]


def make_markov_texts(num_texts: int) -> list[str]:
    """Generate texts from a second-order Markov chain in which the previous two words usually determine the next."""
    rng, texts = Random(1), []
    for _ in range(num_texts):
        words = [0, 0]
        while len(words) < 14:
            words.append(
                (words[-1] + 2 * words[-2] + 1) % 6
                if rng.random() < 0.7
                else rng.randrange(6)
            )
        texts.append(" ".join("abcdef"[word] for word in words[2:]))
    return texts


@pytest.mark.parametrize(
    "customers, rate",
    [(2, 0.3), (40, 5.0), (300, 0.01), (300, 4.0), (900, 80.0), (900, 5000.0)],
)
def test_sampled_table_counts_match_exact_moments(customers, rate):
    counts = np.arange(customers + 1)
    log_weights = log_stirling(customers, 0.75)[customers] + counts * np.log(rate)
    probabilities = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = probabilities @ counts
    std = np.sqrt(probabilities @ (counts - mean) ** 2)
    samples = sample_table_counts(
        np.full(40_000, customers),
        np.full(40_000, rate),
        0.75,
        np.random.default_rng(0),
    )
    assert 1 <= samples.min() and samples.max() <= customers
    assert samples.mean() == pytest.approx(mean, abs=0.25 * std)
    assert samples.std() == pytest.approx(std, rel=0.1)


def test_sharded_trigram_model_matches_reference_sampler_and_sums_to_one(corpus):
    train_texts = make_markov_texts(40)
    eval_texts = [f"b c {word}" for word in [*"abcdef", "unknown", END_TOKEN]]
    config = LanguageModelConfig(
        (PitmanYorPrior(),) * 3, burn_in=8, samples=40, shard_tokens=200
    )
    scores_df = score_texts(
        corpus(train_texts + eval_texts),
        col("doc_id") < len(train_texts),
        config,
        per_token=True,
    )
    actual = sorted(scores_df.collect())
    assert sum(
        10 ** row.token_scores[2] for row in actual[len(train_texts) :]
    ) == pytest.approx(1, rel=1e-5)

    reference = ChineseRestaurantFranchise(PitmanYorPrior(), 7)
    expected = Counter()
    customers = [trigram for text in train_texts for trigram in trigrams(text)]
    all_trigrams = [
        trigram for text in train_texts + eval_texts for trigram in trigrams(text)
    ]
    for customer in customers:
        reference.seat(*customer, 1)
    for sweep in range(420):
        for customer in customers:
            reference.seat(*customer, -1)
            reference.seat(*customer, 1)
        expected.update(
            {
                trigram: (sweep >= 20) * reference.probability(*trigram) / 400
                for trigram in all_trigrams
            }
        )
    errors = np.concatenate([row.token_scores for row in actual]) - np.log10(
        [expected[trigram] for trigram in all_trigrams]
    )
    assert np.abs(errors).mean() < 0.015


def test_edge_case_rows_have_exact_counts_and_partition_independent_scores(corpus):
    texts = [*EDGE_CASE_TEXTS, "One ONE one", prose(Random(0), 80_000), "hot " * 50_000]
    rows = [(doc_id, text, doc_id != 3) for doc_id, text in enumerate(texts)] + [
        (6, "One ONE one", True)
    ]
    rows = [(None, "one new", None), *sorted(rows, key=lambda row: row[0])]

    def collect_scores(num_partitions: int) -> list:
        documents_df = with_conflicting_columns(
            corpus([row[:2] for row in rows], num_partitions),
            "score",
            "training",
            "address",
        )
        return (
            score_texts(documents_df, col("doc_id") != 3, FAST_MODEL)
            .orderBy("doc_id")
            .collect()
        )

    actual = collect_scores(1)
    assert [(row.doc_id, row.training) for row in actual] == [
        (doc_id, bool(is_training)) for doc_id, _, is_training in rows
    ]
    assert [
        (row.n_tokens, row.n_known, row.train_tokens, row.base_score) for row in actual
    ] == expected_base_columns(rows)
    assert all(-np.inf < row.score < 0 for row in actual)
    assert collect_scores(4) == actual


def test_gibbs_sweep_shuffles_counts_but_not_static_data(corpus, monkeypatch):
    shuffle_bytes = Counter()

    def spy_deliver(receive, *message_dfs, **kwargs):
        for df in message_dfs:
            for row in df.filter("body IS NOT NULL").collect():
                shuffle_bytes[row.topic] += sum(map(len, row.body))
        result_df = parcels.deliver(receive, *message_dfs, **kwargs)
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        assert "resident" not in kwargs or plan.count("Exchange") == plan.count(
            "Bucketed: true"
        )
        return result_df

    monkeypatch.setattr(language_model, "deliver", spy_deliver)
    num_words = 1000
    score_texts(
        corpus([" ".join(f"w{i}" for i in range(num_words))]), lit(True), FAST_MODEL
    )
    assert not shuffle_bytes.keys() & {"dishes", "keys", "requests"}
    # Two sweeps, each shuffling three one-byte counts for every word and for the end token.
    assert shuffle_bytes["tallies 0"] + shuffle_bytes["tallies 1"] == 2 * 3 * (
        num_words + 1
    )


def test_disabling_bucketing_preserves_scores_with_more_shards_than_keys(spark, corpus):
    rows = [
        (None, "a b a", None),
        (1, None, True),
        (2, "", True),
        (3, "a a a b a a", True),
        (3, "a a a b a a", True),
    ]
    config = LanguageModelConfig(burn_in=0, samples=1, shard_tokens=2)
    tables_before = spark.catalog.listTables()

    def collect_scores() -> list:
        return (
            score_texts(corpus([row[:2] for row in rows]), col("doc_id") > 0, config)
            .orderBy("doc_id")
            .collect()
        )

    actual = collect_scores()
    assert [
        (row.n_tokens, row.n_known, row.train_tokens, row.base_score) for row in actual
    ] == expected_base_columns(rows)
    with overridden(spark, {"spark.sql.sources.bucketing.enabled": "false"}):
        assert collect_scores() == actual
    assert spark.catalog.listTables() == tables_before


def test_handles_empty_training_set_and_empty_corpus(corpus):
    untrained = score_texts(corpus(["a b"]), lit(False), FAST_MODEL).first()
    assert (
        untrained.n_known,
        untrained.train_tokens,
        untrained.base_score,
        untrained.score,
    ) == (0, 0, 0, 0)
    assert score_texts(corpus([]), lit(True), FAST_MODEL).collect() == []


def test_model_outperforms_unigram_baseline_on_held_out_sample(spark, sample_dir):
    documents = sorted(read_table(spark, sample_dir, "documents").collect())
    rows = [
        (row.doc_id, row.text, zlib.crc32(str(row.doc_id).encode()) % 5 != 1)
        for row in documents
    ]
    actual = sorted(language_model_scores(spark, sample_dir).collect())
    assert [
        (row.n_tokens, row.n_known, row.train_tokens, row.base_score) for row in actual
    ] == expected_base_columns(rows)
    assert [row.held_out for row in actual] == [
        not is_training for *_, is_training in rows
    ]
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0
