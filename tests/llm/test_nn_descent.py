from __future__ import annotations

from math import inf, nan

import numpy as np
import pytest

from tallyhouse.llm.nn_descent import NNDescentConfig, find_near_duplicate_vectors
from tests.llm.corpora import reference_components, with_conflicting_columns

COLUMNS = "vec_id long, embedding array<double>"


def make_clustered_vectors(
    clusters: list[tuple[int, float]], num_outliers: int
) -> np.ndarray:
    """Generate clusters of the given (size, spread), shuffled together with unrelated random vectors."""
    rng = np.random.default_rng(0)
    groups = [
        rng.normal(size=32) + spread * rng.normal(size=(size, 32))
        for size, spread in clusters
    ]
    return rng.permutation(
        np.concatenate([*groups, rng.normal(size=(num_outliers, 32))])
    )


def make_chained_clusters(sizes: list[int]) -> np.ndarray:
    """Generate near-duplicate clusters along an arc, with adjacent clusters linked only by their first vectors."""
    rng = np.random.default_rng(0)
    spread, groups = 0.15, []
    angle_step = np.arccos(0.9502 * (1 + spread**2) - spread**2)
    for i, size in enumerate(sizes):
        noise = np.concatenate([np.ones((1, 62)), rng.normal(size=(size - 1, 62))])
        centre = np.tile([np.cos(i * angle_step), np.sin(i * angle_step)], (size, 1))
        groups.append(
            np.hstack(
                [centre, spread * noise / np.linalg.norm(noise, axis=1, keepdims=True)]
            )
        )
    return np.concatenate(groups)


def brute_force_deduplicate(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    components = reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, adjacency[vec_id].sum() - 1, root, root == vec_id)
        for vec_id, root in components.items()
    ]


def run_deduplication(
    spark, vectors: np.ndarray, config: NNDescentConfig, **options
) -> list:
    embeddings = spark.createDataFrame(list(enumerate(vectors.tolist())), COLUMNS)
    return sorted(find_near_duplicate_vectors(embeddings, config, **options).collect())


def test_matches_brute_force_on_pairs_duplicates_and_clusters_above_neighbour_limit(
    spark,
):
    vectors = make_clustered_vectors(
        [(300, 0.13), (60, 0.02), (25, 0.2), (12, 0.1), *[(2, 0.2)] * 40], 400
    )
    vectors = np.concatenate([vectors, vectors[:150], 3 * vectors[:20]])
    actual = run_deduplication(
        spark,
        vectors,
        NNDescentConfig(most_neighbours=32, meeting_size=400, recall=0.999),
    )
    assert [row[:4] for row in actual] == brute_force_deduplicate(vectors)
    assert actual[0].audited_recall >= 0.999


def test_single_edges_connect_clusters_above_local_join_size_to_large_and_small_clusters(
    spark,
):
    vectors = make_chained_clusters([10, 600, 600, 600, 1])
    vectors = np.concatenate([vectors, vectors[[0, 10, 10]]])
    expected = brute_force_deduplicate(vectors)
    assert {row[2] for row in expected} == {0}
    actual = run_deduplication(
        spark, vectors, NNDescentConfig(most_neighbours=16, meeting_size=48)
    )
    assert [row[:4] for row in actual] == expected
    assert actual[0].audited_recall == 1


def test_descent_and_recall_audit_recover_from_poor_initialization(spark, shuffled):
    vectors = make_clustered_vectors([(20, 0.15)] * 20, 100)
    actual = run_deduplication(
        spark,
        vectors,
        NNDescentConfig(most_neighbours=24, meeting_size=32, recall=0.95),
        trees=1,
    )
    expected = brute_force_deduplicate(vectors)
    assert all(
        row.n_links <= expected_row[1] for row, expected_row in zip(actual, expected)
    )
    recall = sum(row.n_links for row in actual) / sum(
        expected_row[1] for expected_row in expected
    )
    assert recall >= 0.95
    assert actual[0].audited_recall == pytest.approx(recall, abs=0.02)


def test_warns_when_target_recall_is_not_reached(spark):
    with pytest.warns(RuntimeWarning, match="recall"):
        actual = run_deduplication(
            spark,
            make_clustered_vectors([(40, 0.1)], 0),
            NNDescentConfig(most_iterations=0),
        )
    assert actual[0].audited_recall == pytest.approx(8 / 39)


def test_handles_edge_case_rows_and_similarity_equal_to_threshold(spark):
    isolated = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [nan, 1.0],
        [nan, 1.0],
        [inf, 1.0],
        [3.0, 4.0, 0.0],
    ]
    linked = [
        (20, [3.0, 4.0]),
        (20, [3.0, 4.0]),
        (None, [3e300, 4e300]),
        (21, [-1e-300, 0.0]),
        (22, [-3.0, -4.0]),
    ]
    embeddings = with_conflicting_columns(
        spark.createDataFrame([*enumerate(isolated), *linked], COLUMNS),
        "vector",
        "n_links",
    )
    actual = (
        find_near_duplicate_vectors(embeddings, NNDescentConfig(similarity=0.6))
        .orderBy("vec_id")
        .collect()
    )
    assert [row[:4] for row in actual] == [
        (None, 2, 20, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(len(isolated))),
        (20, 2, 20, True),
        (20, 2, 20, True),
        (21, 1, 21, True),
        (22, 1, 21, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(spark.createDataFrame([], COLUMNS)).collect() == []
    )
