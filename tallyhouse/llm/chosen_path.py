"""Near-duplicate detection using a Chosen Path similarity join (Christiani, Pagh and Sivertsen, ICDE 2018).

Documents with identical shingle sets are collapsed first. The distinct sets are then recursively partitioned by
independent random trees: each node samples MinHash signature positions and routes sets with the same values at
those positions to the same child. Small nodes are compared all-pairs, and large nodes are split again.

Splitting cannot separate a dense cluster of near-duplicates. Sets that are close to a large node's pivot are
therefore removed from the tree and compared once, in tiles, with all their potential matches. Signatures are only
used to generate candidates. Each edge is verified on the full shingle sets, and only enough edges to connect each
component are emitted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce
from itertools import pairwise
from math import ceil, log, sqrt

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    min_by,
    sort_array,
    to_json,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    to_byte_buffer,
    from_byte_buffer,
    label_components,
    lengths_to_offsets,
    rebatch_by_group,
)
from tallyhouse.llm.clusters import (
    attach,
    assign_slices,
    repartition_and_sort,
    collapse_exact_duplicates,
    assign_component_ids,
    assign_tiles,
)
from tallyhouse.llm.rows import document_key, pack_row
from tallyhouse.llm.shingles import (
    compute_minhash_signatures,
    pairwise_intersection_sizes,
    compute_shingle_sets,
)
from tallyhouse.llm.texts import map_texts
from tallyhouse.operators.graph import component_labels
from tallyhouse.operators.lookup import lookup, materialize_if_large
from tallyhouse.scratch import materialize, release, replace_materialized, workspace

SIGNATURE_LENGTH = 128

# A set gains one unit of weight per this many shingles, so weight limits also bound memory usage.
_SHINGLES_PER_WEIGHT = 4096


@dataclass(frozen=True)
class ChosenPathConfig:
    """Configuration for the Chosen Path similarity join.

    Two documents match if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``similarity``.
    ``recall`` is the probability of finding a pair at exactly that threshold, regardless of tree depth. Each split
    uses ``stride`` MinHash values, and a leaf holds up to ``node_limit`` documents of typical length.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    recall: float = 0.999
    stride: int = 5
    node_limit: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.similarity <= 1 and 0 < self.recall < 1):
            raise ValueError("similarity and recall must lie between 0 and 1")
        if min(self.shingle_words, self.stride) < 1 or self.node_limit < 2:
            raise ValueError(
                "shingles and strides need one word or token at least, and nodes two documents"
            )

    @property
    def fan_out(self) -> int:
        """Number of splits per node, chosen so that a similar pair is expected to share more than one child."""
        return ceil(1.25 / self.similarity**self.stride)

    @property
    def trees(self) -> int:
        """Number of trees for the target recall, given the extinction probability of a pair's branching process."""
        collision_prob = self.similarity**self.stride
        extinction_prob = 0.0
        for _ in range(200):
            extinction_prob = (
                1 - collision_prob + collision_prob * extinction_prob
            ) ** self.fan_out
        return (
            ceil(log(1 - self.recall) / log(extinction_prob)) if extinction_prob else 1
        )

    @property
    def suspect_distance(self) -> int:
        """Maximum signature Hamming distance for a candidate pair. Only a few true matches per million exceed it."""
        stddev = sqrt(SIGNATURE_LENGTH * self.similarity * (1 - self.similarity))
        return ceil(SIGNATURE_LENGTH * (1 - self.similarity) + 4.5 * stddev)


def find_near_duplicates(
    documents: DataFrame, config: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if it equals the row's
    own id. Null texts and texts without words have no shingles and no matches. Texts are never truncated, and the
    similarity threshold is inclusive. Duplicate rows each produce an output row. ``component_id`` is null only if
    every id in the component is null. Empty input returns an empty result, and other columns are ignored.
    """
    return _label_documents(documents, config).selectExpr(
        "key.doc_id",
        "n_shingles",
        "component_id",
        "key.doc_id <=> component_id AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, config: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Keep exactly one row per component found by :func:`find_near_duplicates`, preserving all columns.

    This also holds for duplicate and null ids. Documents without words belong to no component and are all retained.
    """
    clustered = _label_documents(documents, config).filter("component IS NOT NULL")
    representatives = (
        clustered.groupBy("component", "key")
        .count()
        .groupBy("component")
        .agg(expr("min(struct(key.doc_id IS NULL AS unnamed, key, count)) AS choice"))
    )
    duplicate_keys = materialize(
        lookup(clustered, materialize_if_large(representatives), ["component"])
        .filter("key <> choice.key OR choice.count > 1")
        .selectExpr("key", "key = choice.key AS stays_once")
        .distinct()
    )
    rows = documents.select(document_key(), pack_row(documents))
    retained = lookup(rows, duplicate_keys, ["key"], how="left_anti")
    if not (ties := duplicate_keys.filter("stays_once")).isEmpty():
        deduped = (
            lookup(rows, ties, ["key"], how="left_semi")
            .groupBy("key")
            .agg(min_by("row", to_json("row")))
        )
        retained = retained.union(deduped)
    return retained.select("row.*")


def _label_documents(documents: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Return each row's ``key``, ``n_shingles``, ``component_id`` and ``component`` (null if it has no duplicates)."""
    sketch = map_texts(
        partial(_sketch_texts, config),
        "n_shingles long, fingerprint binary, signature binary",
        "text",
    )
    with workspace(documents.sparkSession) as keep:
        rows = materialize(
            documents.select(document_key(), sketch.alias("sketch")).select(
                "key", "sketch.*"
            )
        )
        # Represent exact duplicates by the text with the smallest id, or the smallest hash if all ids are null.
        text_hash = expr(
            "coalesce(min_by(key.text_hash, id), min(key.text_hash)) AS text_hash"
        )
        items = collapse_exact_duplicates(
            rows.withColumn("id", col("key.doc_id")),
            ["n_shingles", "signature"],
            text_hash,
        )
        weight_expr = f"least(1 + n_shingles DIV {_SHINGLES_PER_WEIGHT}, {config.node_limit // 2}) AS weight"
        signatures = items.selectExpr("item", weight_expr, "signature")

        leaves, pivot_neighbors = _build_trees(signatures, config)
        candidates = materialize(_find_candidates(leaves, signatures, config))
        shingle_sets = _build_shingle_sets(
            documents,
            items,
            candidates.select("item").union(pivot_neighbors.select("item")),
            config,
        )
        edges = _verify_links(candidates, shingle_sets, config)
        if not pivot_neighbors.isEmpty():
            edges = edges.union(
                _verify_cluster_links(pivot_neighbors, shingle_sets, config)
            )

        components = assign_component_ids(items, edges).select(
            "fingerprint", "component", "component_id"
        )
        labelled = lookup(rows.drop("signature"), components, ["fingerprint"])
        return keep(
            labelled.selectExpr(
                "key",
                "n_shingles",
                "component",
                "coalesce(component_id, key.doc_id) AS component_id",
            )
        )


def _build_trees(
    signatures: DataFrame, config: ChosenPathConfig
) -> tuple[DataFrame, DataFrame]:
    """Split nodes until none is oversized. Return the ``item``s in each leaf ``node`` and those near each ``pivot``.

    Hamming distance obeys the triangle inequality, so any match of an item within ``prune_radius`` of the pivot lies
    within ``prune_radius + suspect_distance`` of the pivot. Pruning that item from the tree therefore loses no edges.
    """
    prune_radius = ceil(SIGNATURE_LENGTH * (1 - config.similarity))
    distance = arrow_udf(_signature_distances, "long")(
        "signature", "pivot_signature"
    ).alias("distance")
    frontier = _split_nodes(
        signatures.withColumn("node", lit(config.seed)),
        config.trees * config.fan_out,
        config.stride,
    )
    leaves, pivot_neighbors = [], []
    while True:
        members = materialize(frontier)
        nodes = materialize(
            members.groupBy("node")
            .agg(
                count("*").alias("size"),
                F.sum("weight").alias("load"),
                min_by("item", "draw").alias("pivot"),
            )
            .filter("size > 1")
            .selectExpr("node", "pivot", f"load <= {config.node_limit} AS small")
        )
        colliding = materialize(
            lookup(members.select("node", "item"), nodes, ["node"], how="inner")
        )
        leaves.append(colliding.filter("small"))

        pivots = attach(
            nodes.filter("NOT small").selectExpr("node", "pivot AS item"), signatures
        )
        pivots = materialize(pivots.selectExpr("node", "signature AS pivot_signature"))
        oversized = colliding.filter("NOT small")
        with_pivots = lookup(
            attach(oversized, signatures), pivots, ["node"], keys_from=oversized
        )
        pivot_distances = materialize(
            with_pivots.select("node", "pivot", "item", "weight", distance)
        )
        release(members, nodes, pivots)
        pivot_neighbors.append(
            pivot_distances.filter(
                col("distance") <= prune_radius + config.suspect_distance
            )
        )
        remaining = pivot_distances.filter(col("distance") > prune_radius).select(
            "node", "item"
        )
        if remaining.isEmpty():
            return reduce(DataFrame.union, leaves), reduce(
                DataFrame.union, pivot_neighbors
            )
        frontier = _split_nodes(
            attach(remaining, signatures), config.fan_out, config.stride
        )


def _split_nodes(members: DataFrame, fan_out: int, stride: int) -> DataFrame:
    """Assign each member to ``fan_out`` child nodes, each keyed on ``stride`` sampled signature positions."""
    position_exprs = (
        f"CAST(pmod(xxhash64(node, way, {i}), {SIGNATURE_LENGTH}) AS int)"
        for i in range(stride)
    )
    minhash_exprs = ", ".join(
        f"substring(signature, 1 + 2 * {position}, 2)" for position in position_exprs
    )
    return members.select(
        "*", explode(lit(list(range(fan_out)))).alias("way")
    ).selectExpr(
        f"xxhash64(node, way, {minhash_exprs}) AS node",
        "item",
        "weight",
        "hash(signature) AS draw",
    )


def _find_candidates(
    leaves: DataFrame, signatures: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Return the candidate ``item``s to verify on their full shingle sets, grouped by ``tile``.

    The trees produce the same candidates many times. To avoid redundant comparisons, identical leaves are
    deduplicated, and candidate groups with the same anchor item are packed into one tile, up to its capacity.
    """
    leaf_items = (
        leaves.groupBy("node")
        .agg(sort_array(collect_list("item")).alias("members"))
        .drop("node")
    )
    members = leaf_items.distinct().selectExpr(
        "xxhash64(members) AS leaf", "explode(members) AS item"
    )
    groups = repartition_and_sort(
        attach(members, signatures), "leaf", "item"
    ).mapInArrow(
        partial(_compare_signatures, config.suspect_distance),
        "members array<long>, load long",
    )
    cumulative_load = (
        "sum(load) OVER (PARTITION BY anchor ORDER BY members ROWS UNBOUNDED PRECEDING)"
    )
    return (
        groups.selectExpr("members[0] AS anchor", "*")
        .repartition("anchor")
        .distinct()
        .selectExpr(
            "anchor",
            f"{cumulative_load} DIV {4 * config.node_limit} AS part",
            "members",
        )
        .selectExpr("anchor", "part", "explode(members) AS item")
        .distinct()
        .selectExpr("xxhash64(anchor, part) AS tile", "item")
    )


def _build_shingle_sets(
    documents: DataFrame,
    items: DataFrame,
    candidates: DataFrame,
    config: ChosenPathConfig,
) -> DataFrame:
    """Recompute ``shingles`` for each candidate item from one of its documents. Most documents are not candidates."""
    source_keys = lookup(items, candidates, ["item"], how="left_semi", skewed=False)
    source_keys = materialize(
        source_keys.selectExpr("struct(first_id AS doc_id, text_hash) AS key", "item")
    )
    source_docs = lookup(
        documents.select(document_key(), "text"), source_keys, ["key"], how="inner"
    )
    shingles = map_texts(
        partial(_pack_shingles, config.shingle_words), "binary", "text"
    )
    shingle_sets = materialize(source_docs.select("item", shingles.alias("shingles")))
    has_duplicate_rows = shingle_sets.count() > source_keys.count()
    return (
        replace_materialized(shingle_sets, shingle_sets.distinct())
        if has_duplicate_rows
        else shingle_sets
    )


def _verify_cluster_links(
    pivot_neighbors: DataFrame, shingle_sets: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Verify the edges in each cluster, defined as the union of overlapping pivot neighborhoods across all trees.

    Each slice of a cluster is first compared with the cluster's center, the item in the most neighborhoods. Items
    connected to the center form the core and need not be compared with each other, so a cluster of true
    near-duplicates takes linear work.
    """
    clusters = component_labels(
        pivot_neighbors.selectExpr("pivot AS src", "item AS dst").distinct()
    )
    item_counts = pivot_neighbors.groupBy("item", "weight").count()
    members = materialize(
        lookup(item_counts, clusters.toDF("item", "crowd"), ["item"], skewed=False)
    )
    sliced = materialize(
        assign_slices(members.withColumn("core", lit(False)), 4 * config.node_limit)
    )
    centers = materialize(
        sliced.groupBy("crowd", "slices").agg(
            expr("max(struct(count, item)).item AS item")
        )
    )
    center_rows = centers.selectExpr(
        "crowd", "explode(sequence(0, slices - 1)) AS slice", "item", "false AS follows"
    )
    with_center = center_rows.union(sliced.selectExpr("crowd", "slice", "item", "true"))
    with_center = with_center.withColumn("tile", xxhash64("crowd", "slice"))
    initial_edges = materialize(
        _verify_links(with_center, shingle_sets, config, "follows")
    )

    center_edges = lookup(
        initial_edges, centers.selectExpr("item AS src"), ["src"], how="left_semi"
    )
    core = center_edges.selectExpr("dst AS item", "true AS core").union(
        centers.selectExpr("item", "true")
    )
    flagged = materialize(
        lookup(members, core, ["item"], skewed=False).fillna({"core": False})
    )
    return initial_edges.union(
        _verify_links(
            assign_tiles(flagged, 2 * config.node_limit).select("tile", "item"),
            shingle_sets,
            config,
        )
    )


def _verify_links(
    members: DataFrame,
    shingle_sets: DataFrame,
    config: ChosenPathConfig,
    *sort_cols: str,
) -> DataFrame:
    """Compare shingle sets within each ``tile`` and return edges from each component's first item to the rest."""
    threshold = Fraction(config.similarity).limit_denominator(10**6)
    sorted_df = repartition_and_sort(
        attach(members, shingle_sets), "tile", *sort_cols, "item"
    )
    return sorted_df.mapInArrow(partial(_compare_sets, threshold), "src long, dst long")


def _sketch_texts(config: ChosenPathConfig, texts: pa.Array) -> pa.Array:
    shingles, sizes = compute_shingle_sets(texts, config.shingle_words)
    bounds = pairwise(lengths_to_offsets(sizes).tolist())
    fingerprints = [
        xxhash.xxh3_128_digest(shingles[start:end]) if end > start else None
        for start, end in bounds
    ]
    signatures = compute_minhash_signatures(
        shingles, sizes, SIGNATURE_LENGTH, config.seed
    )
    columns = [
        sizes,
        pa.array(fingerprints, pa.binary()),
        pa.array(map(bytes, signatures), pa.binary()),
    ]
    return pa.StructArray.from_arrays(
        columns, ["n_shingles", "fingerprint", "signature"]
    )


def _pack_shingles(width: int, texts: pa.Array) -> pa.Array:
    shingles, sizes = compute_shingle_sets(texts, width)
    return from_byte_buffer(
        shingles.view(np.uint8), 8 * lengths_to_offsets(sizes)
    ).cast(pa.binary())


def _signature_matrix(signatures: pa.Array) -> np.ndarray:
    return to_byte_buffer(signatures)[0].view(np.uint16).reshape(-1, SIGNATURE_LENGTH)


def _signature_distances(left: pa.Array, right: pa.Array) -> pa.Array:
    return pa.array((_signature_matrix(left) != _signature_matrix(right)).sum(axis=1))


def _compare_signatures(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare all signature pairs in each leaf and yield the connected components of the candidate pairs."""
    for batch, offsets in rebatch_by_group(batches, "leaf"):
        items = batch["item"].to_numpy()
        weights = batch["weight"].to_numpy()
        signatures = _signature_matrix(batch["signature"])
        groups, loads = [], []
        for start, end in pairwise(offsets):
            leaf = signatures[start:end]
            roots = label_components(
                (leaf[:, None] != leaf).sum(axis=2, dtype=np.uint8) <= max_distance
            )
            for root in np.flatnonzero(np.bincount(roots) > 1):
                groups.append(items[start:end][roots == root])
                loads.append(weights[start:end][roots == root].sum())
        yield pa.record_batch(
            {
                "members": pa.array(groups, pa.list_(pa.int64())),
                "load": pa.array(loads, pa.int64()),
            }
        )


def _compare_sets(
    threshold: Fraction, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, offsets in rebatch_by_group(batches, "tile"):
        data, set_offsets = to_byte_buffer(batch["shingles"])
        shingles = data.view(np.uint64)
        set_offsets = set_offsets // 8
        roots = np.empty(len(batch), np.int64)
        for start, end in pairwise(offsets):
            sizes = np.diff(set_offsets[start : end + 1])
            overlap = pairwise_intersection_sizes(
                shingles[set_offsets[start] : set_offsets[end]], sizes
            )
            is_match = threshold.denominator * overlap >= threshold.numerator * (
                sizes[:, None] + sizes - overlap
            )
            roots[start:end] = start + label_components(is_match)
        items = batch["item"].to_numpy()
        is_non_root = items[roots] != items
        yield pa.record_batch(
            {"src": items[roots][is_non_root], "dst": items[is_non_root]}
        )
