from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.chosen_path import (
    ChosenPathConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tallyhouse.llm.queries import near_duplicate_documents, read_table
from tallyhouse.llm.shingles import (
    compute_minhash_signatures,
    pairwise_intersection_sizes,
    compute_shingle_sets,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    split_lowercase_words,
    prose,
    reference_components,
    with_conflicting_columns,
)


def build_shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = split_lowercase_words(text)
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force_deduplicate(
    texts: dict[int, str | None], shingle_size: int
) -> list[tuple]:
    shingle_sets = {
        doc_id: build_shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    edges = (
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(
            sorted(shingle_sets.items(), key=lambda item: len(item[1])), 2
        )
        if left
        and 5 * len(left) >= 4 * len(right)
        and 9 * len(left & right) >= 4 * (len(left) + len(right))
    )
    components = reference_components(shingle_sets, edges)
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id in sorted(shingle_sets)
    ]


def make_near_duplicate_texts(
    rng: Random, cluster_sizes: list[int], max_edit_rate: float
) -> list[str]:
    base_texts = [prose(rng, rng.randint(40, 200)) for _ in cluster_sizes]
    copies = (
        base_text
        for base_text, size in zip(base_texts, cluster_sizes)
        for _ in range(size)
    )
    texts = [
        replace_random_words(rng, copy, rng.uniform(0, max_edit_rate))
        for copy in copies
    ]
    return rng.sample(texts, len(texts))


def test_intersection_sizes_are_exact_and_minhash_estimates_jaccard():
    texts = make_near_duplicate_texts(Random(0), [25, 5, 2, 1], 0.3)
    shingle_sets = [build_shingles(text, 2) for text in texts]
    shingles, sizes = compute_shingle_sets(pa.array(texts), 2)
    intersections = pairwise_intersection_sizes(shingles, sizes)
    assert intersections.tolist() == [
        [len(left & right) for right in shingle_sets] for left in shingle_sets
    ]
    signatures = compute_minhash_signatures(shingles, sizes, 2048, 0)
    estimated_jaccard = (signatures[:, None] == signatures).mean(axis=2)
    assert (
        np.abs(
            estimated_jaccard - intersections / (sizes[:, None] + sizes - intersections)
        ).max()
        < 0.05
    )


def test_higher_recall_requires_more_trees():
    assert (
        ChosenPathConfig(recall=0.9).trees
        < ChosenPathConfig().trees
        < ChosenPathConfig(recall=0.999999).trees
    )
    assert ChosenPathConfig(similarity=1).trees == 1
    with pytest.raises(ValueError):
        ChosenPathConfig(recall=1)


def test_sample_components_match_brute_force(spark, sample_dir):
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    assert sorted(
        map(tuple, near_duplicate_documents(spark, sample_dir).collect())
    ) == brute_force_deduplicate(texts, 2)


def test_handles_loose_clusters_chains_and_shared_passages_exceeding_node_limit(
    corpus, shuffled
):
    rng = Random(1)
    chain, passage = [prose(rng, 150)], prose(rng, 60)
    while len(chain) < 25:
        chain.append(replace_random_words(rng, chain[-1], 0.04))
    shared_prefix_texts = [
        f"{passage} {prose(rng, rng.randint(3, 40))}" for _ in range(60)
    ]
    texts = [
        *make_near_duplicate_texts(rng, [150, 30, 4, 2, 1], 0.15),
        *make_near_duplicate_texts(rng, [60], 0.01),
        *chain,
        *shared_prefix_texts,
    ]
    result_df = find_near_duplicates(
        corpus(texts), ChosenPathConfig(shingle_words=2, node_limit=8)
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_deduplicate(
        dict(enumerate(texts)), 2
    )


def test_handles_edge_cases_threshold_boundary_and_long_texts(corpus):
    long_text = prose(Random(2), 60_000)
    boundary_texts = [
        "a b c d e f g h",
        "A b c d e f g h i",
        "p q r s t u v",
        "p q r s t u v w",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "",
        " ONE\n",
        *boundary_texts,
        long_text,
        replace_random_words(Random(3), long_text, 0.01),
        long_text[: len(long_text) // 2],
    ]
    actual = sorted(
        map(
            tuple,
            find_near_duplicates(
                with_conflicting_columns(corpus(texts), "item", "component_id")
            ).collect(),
        )
    )
    assert actual == brute_force_deduplicate(dict(enumerate(texts)), 5)
    assert [doc_id for doc_id, *_, is_canonical in actual if not is_canonical] == [
        8,
        10,
        14,
    ]


def test_keeps_one_row_per_cluster_with_duplicate_and_null_ids(corpus):
    first, second, third, fourth = (prose(Random(seed), 80) for seed in range(4))
    expected_rows = [
        (1, first),
        (1, second),
        (None, third),
        (7, fourth),
        (8, None),
        (8, None),
        (9, ""),
    ]
    duplicate_rows = [
        (1, first),
        (2, first + " more"),
        (None, first),
        (None, third),
        (3, second),
    ]
    documents_df = with_conflicting_columns(
        corpus(duplicate_rows + expected_rows), "component", "stays_once"
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert sorted(map(repr, (row[:2] for row in deduplicated_df.collect()))) == sorted(
        map(repr, expected_rows)
    )


def test_empty_corpus_returns_no_rows(corpus):
    assert drop_near_duplicates(corpus([])).collect() == []
