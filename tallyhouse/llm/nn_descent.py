"""Near-duplicate embedding detection with NN-descent (Dong, Charikar and Li, WWW 2011).

Exact duplicates are collapsed first. Each distinct vector keeps a list of the nearest neighbours found so far. The
lists are initialized from the leaves of random-hyperplane trees and refined by local joins, which compare each
vector's neighbours and reverse neighbours with one another. A link is a pair that meets the similarity threshold. A
list filled entirely with links is saturated, and its capacity is increased. A recall audit against brute-force search
determines whether the graph is accurate enough.

List capacity is capped, because a dense cluster of near-duplicates would otherwise store all of its pairs. A vector
that is still saturated at the cap does not rely on its list: all of its links, inside and outside its cluster, are
found by exact tiled comparison, then counted and used to merge components without materializing the pairs.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from math import acos, ceil, cos, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    expr,
    lit,
    pmod,
    posexplode,
    size,
    xxhash64,
)

from tallyhouse.llm.arrays import label_components, rebatch_by_group
from tallyhouse.llm.clusters import (
    attach,
    assign_slices,
    repartition_and_sort,
    collapse_exact_duplicates,
    assign_component_ids,
    assign_tiles,
)
from tallyhouse.operators.lookup import lookup, materialize_if_large
from tallyhouse.scratch import materialize, release, replace_materialized, workspace

# Capacity multiplier for a saturated neighbour list.
_LIST_GROWTH_FACTOR = 4
# Hyperplane tree depth. Leaves are runs of consecutive rows sorted by path, so they adapt to dense regions.
_TREE_DEPTH = 48
_AUDIT_BLOCK_SIZE = 2048
# Sentinel lower than any cosine similarity.
_NO_MIN_COSINE = -2.0
# Angular tolerance for rounding error in cosines near 1, so that no bound prunes a true link.
_TOLERANCE = 1e-5
_CANDIDATE_SCHEMA = "item long, other long, cosine double, places long"


@dataclass(frozen=True)
class NNDescentConfig:
    """NN-descent settings. Two vectors are linked if their cosine similarity is at least ``similarity``.

    Neighbour list capacity starts at ``neighbours`` and grows up to ``most_neighbours``. A comparison group holds at
    most about ``meeting_size`` vectors. The search stops when an iteration finds no new links and the recall on
    ``audit_probes`` sampled vectors reaches ``recall``, or otherwise with a warning after ``most_iterations``.
    """

    similarity: float = 0.95
    recall: float = 0.99
    neighbours: int = 8
    most_neighbours: int = 128
    meeting_size: int = 256
    audit_probes: int = 1024
    most_iterations: int = 20
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.similarity < 1 and 0 < self.recall < 1):
            raise ValueError("similarity and recall must lie between 0 and 1")
        if not 1 <= self.neighbours <= self.most_neighbours < self.meeting_size:
            raise ValueError(
                "a list needs one place at least, and the longest list must fit in a meeting"
            )

    def trees(self, num_vectors: int) -> int:
        """Return the number of trees needed for a pair at the threshold to share a leaf with probability ``recall``."""
        depth = max(1.0, log2(max(1, 2 * num_vectors / self.meeting_size)))
        return ceil(
            log(1 - self.recall) / log(1 - (1 - acos(self.similarity) / pi) ** depth)
        )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    config: NNDescentConfig = NNDescentConfig(),
    trees: int | None = None,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id``, ``kept`` and ``audited_recall`` for each input row.

    ``n_links`` counts the other rows found with a double-precision cosine similarity at or above the threshold.
    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if that is the row's
    own id. ``trees`` overrides the number of trees used to initialize the neighbour lists. ``audited_recall`` is the
    lower of two recall estimates on the sampled vectors: one for their neighbour lists, allowing for the capacity
    limit, and one for their final link counts.

    An ``embedding`` that is null, empty or zero, or contains a null or non-finite element, has no links.
    Vectors of different dimensions are never linked. Duplicate rows each get a result and are linked to each other.
    A null id is used as the component id only if the component has no other id. Empty input returns an empty result,
    and extra columns are ignored.
    """
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    is_valid = f"{is_finite} AND exists(embedding, x -> x <> 0)"
    rows = embeddings.selectExpr(
        "vec_id AS id",
        "embedding AS vector",
        f"IF({is_valid}, struct(xxhash64(embedding) AS high, xxhash64(1, embedding) AS low), NULL) AS fingerprint",
    )
    with workspace(embeddings.sparkSession) as persist_result:
        items = collapse_exact_duplicates(rows, ["vector"])
        num_items = items.count()
        ground_truth = _compute_ground_truth(items, num_items, config)
        vectors = items.select("item", "vector")
        neighbours, edges, recall = _run_nn_descent(
            vectors, ground_truth, config, trees or config.trees(num_items)
        )
        members = assign_component_ids(items, edges)
        partial_counts = _count_links(neighbours, items, members, config)
        members = _merge_cluster_components(partial_counts, items, members)
        link_counts = materialize(
            partial_counts.groupBy("item").agg(F.sum("links").alias("links"))
        )
        recall = min(
            recall, _mean_probe_share(link_counts, ground_truth, "links / true_rows")
        )
        if recall < config.recall:
            warnings.warn(
                f"the neighbour graph reached a recall of {recall:.3f} only",
                RuntimeWarning,
                stacklevel=2,
            )
        members_with_counts = materialize(
            lookup(members, link_counts, ["item"], skewed=False)
        )
        labelled = lookup(
            rows.drop("vector"), members_with_counts, ["fingerprint"]
        ).selectExpr(
            "id AS vec_id",
            "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
            "coalesce(component_id, id) AS component_id",
        )
        return persist_result(
            labelled.selectExpr(
                "*", "vec_id <=> component_id AS kept", f"{recall}D AS audited_recall"
            )
        )


def _run_nn_descent(
    vectors: DataFrame, ground_truth: DataFrame, config: NNDescentConfig, trees: int
) -> tuple[DataFrame, DataFrame, float]:
    """Return the final neighbour lists, edges spanning the components found in any iteration, and the audited recall."""
    neighbours = vectors.sparkSession.createDataFrame([], _CANDIDATE_SCHEMA).limit(0)
    nodes = vectors.withColumns(
        {"places": lit(config.neighbours).cast("long"), "floor": lit(_NO_MIN_COSINE)}
    )
    groups = _build_leaf_groups(nodes, range(trees), config)
    edge_dfs, num_links, recall = [], -1, 0.0
    for iteration in range(1, config.most_iterations + 2):
        new_candidates = materialize(
            groups.mapInArrow(
                partial(_generate_candidates, config.similarity), _CANDIDATE_SCHEMA
            )
        )
        edge_dfs.append(
            materialize(
                new_candidates.filter("places = 0").selectExpr(
                    "item AS src", "other AS dst"
                )
            )
        )
        candidates = neighbours.select(*new_candidates.columns).union(
            new_candidates.filter("places > 0")
        )
        neighbours = replace_materialized(
            neighbours, _select_top_neighbours(candidates, iteration, config)
        )
        release(new_candidates, nodes)

        links = neighbours.filter(col("cosine") >= config.similarity)
        prev_num_links = num_links
        num_links = links.count()
        nodes = _add_neighbour_bounds(vectors, neighbours, config)
        if num_links > prev_num_links and iteration <= config.most_iterations:
            groups = _build_local_join_groups(neighbours, nodes, iteration, config)
        elif (recall := _estimate_recall(links, ground_truth, config)) >= config.recall:
            break
        else:
            # The search is stuck in a local optimum and needs new trees to escape it.
            groups = _build_leaf_groups(
                nodes, range(iteration * trees, (iteration + 1) * trees), config
            )
    return neighbours, reduce(DataFrame.union, edge_dfs), recall


def _add_neighbour_bounds(
    vectors: DataFrame, neighbours: DataFrame, config: NNDescentConfig
) -> DataFrame:
    """Add each vector's neighbour list capacity (``places``) and the cosine a new candidate must exceed (``floor``)."""
    bounds = materialize_if_large(
        neighbours.filter("rank = 1").select("item", "places", "floor")
    )
    nodes = lookup(vectors, bounds, ["item"], skewed=False)
    return materialize(
        nodes.fillna({"places": config.neighbours, "floor": _NO_MIN_COSINE})
    )


def _build_leaf_groups(
    nodes: DataFrame, trees: range, config: NNDescentConfig
) -> DataFrame:
    """Build comparison groups (``meeting``) from vectors that are adjacent in the given hyperplane trees."""

    def compute_tree_paths(vectors: pa.Array) -> pa.Array:
        codes = np.zeros((len(vectors), len(trees)), np.int64)
        for rows, matrix in _group_by_dimension(vectors):
            for column, tree in enumerate(trees):
                planes = np.random.default_rng([config.seed, tree]).standard_normal(
                    (matrix.shape[1], _TREE_DEPTH)
                )
                codes[rows, column] = (matrix @ planes > 0) @ (
                    1 << np.arange(_TREE_DEPTH)
                )
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * len(trees), codes.ravel()
        )

    with_paths = nodes.select(
        "*",
        posexplode(arrow_udf(compute_tree_paths, "array<long>")("vector")).alias(
            "tree", "path"
        ),
    )
    sort_keys = (size("vector"), col("tree"), col("path"), xxhash64("tree", "item"))
    leaf_id = f"xxhash64(size(vector), tree, monotonically_increasing_id() DIV {config.meeting_size}) AS meeting"
    return (
        with_paths.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .selectExpr(leaf_id, *nodes.columns)
    )


def _build_local_join_groups(
    neighbours: DataFrame, nodes: DataFrame, iteration: int, config: NNDescentConfig
) -> DataFrame:
    """Group each vector with its sampled neighbours and reverse neighbours (the vectors that sampled it).

    Oversized groups are split by salting the group key.
    """
    sampled = neighbours.filter(col("turn") <= config.neighbours)
    membership_expr = "stack(3, item, item, item, other, other, item) AS (host, item)"
    memberships = materialize(sampled.selectExpr(membership_expr).distinct())
    salt_counts = memberships.groupBy("host").agg(
        F.ceil(count("*") / config.meeting_size).alias("sittings")
    )
    salted = lookup(
        memberships, materialize_if_large(salt_counts.filter("sittings > 1")), ["host"]
    ).selectExpr(
        f"xxhash64(host, pmod(xxhash64({iteration}, host, item), coalesce(sittings, 1))) AS meeting",
        "item",
    )
    return repartition_and_sort(
        lookup(salted, nodes, ["item"], how="inner", keys_from=memberships),
        "meeting",
        "item",
    )


def _generate_candidates(
    similarity: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the candidates that qualify for each vector's neighbour list, plus component edges marked by ``places = 0``."""
    for batch, offsets in rebatch_by_group(batches, "meeting"):
        items, capacities, min_cosines = (
            batch[name].to_numpy() for name in ("item", "places", "floor")
        )
        candidates = []
        for start, end, matrix in _iter_group_matrices(batch["vector"], offsets):
            cosines = _pairwise_cosines(matrix, matrix)
            np.fill_diagonal(cosines, _NO_MIN_COSINE)
            group_items = items[start:end]
            group_capacities = capacities[start:end]
            top_indices = np.argsort(-cosines, axis=1)[:, : group_capacities.max()]
            top_cosines = np.take_along_axis(cosines, top_indices, axis=1)
            rows, ranks = np.nonzero(
                (top_cosines > min_cosines[start:end, None])
                & (np.arange(top_indices.shape[1]) < group_capacities[:, None])
            )
            candidates.append(
                (
                    group_items[rows],
                    group_items[top_indices[rows, ranks]],
                    top_cosines[rows, ranks],
                    group_capacities[rows],
                )
            )
            if top_cosines.max() >= similarity:
                item_order = np.argsort(group_items)
                adjacency = (cosines >= similarity)[np.ix_(item_order, item_order)]
                members = group_items[item_order]
                roots = members[label_components(adjacency | adjacency.T)]
                roots, members = roots[roots != members], members[roots != members]
                candidates.append(
                    (roots, members, np.zeros(len(members)), np.zeros_like(members))
                )
        yield pa.record_batch(
            list(map(np.concatenate, zip(*candidates))),
            ["item", "other", "cosine", "places"],
        )


def _select_top_neighbours(
    candidates: DataFrame, iteration: int, config: NNDescentConfig
) -> DataFrame:
    """Keep each item's top candidates by ``rank``, and increase the capacity of saturated lists.

    ``turn`` is the sampling order for the next local joins. Links come first, in an order shared by all lists,
    so that the members of a cluster are grouped around the same vector.
    """
    partition_by = "PARTITION BY item"
    is_link = f"cosine >= {config.similarity}D"
    next_capacity = f"least({_LIST_GROWTH_FACTOR} * places, {config.most_neighbours})"
    shared_order = f"xxhash64({config.seed}, {iteration}, other)"
    return (
        # A constant rank limit lets Spark prune a hub's candidates before the shuffle. Duplicates share a rank.
        candidates.selectExpr(
            "*",
            f"dense_rank() OVER ({partition_by} ORDER BY float(cosine) DESC, other) AS rank",
        )
        .filter(col("rank") <= 2 * config.most_neighbours)
        .groupBy("item", "other", "places")
        .agg(F.max("cosine").alias("cosine"))
        .selectExpr(
            "*",
            f"row_number() OVER ({partition_by} ORDER BY cosine DESC, other) AS rank",
        )
        .filter("rank <= places")
        .withColumn(
            "places",
            expr(
                f"IF(count_if({is_link}) OVER ({partition_by}) < places, places, {next_capacity})"
            ),
        )
        .selectExpr(
            "*",
            f"IF(count(*) OVER ({partition_by}) < places, {_NO_MIN_COSINE}D, min(cosine) OVER ({partition_by})) AS floor",
            f"row_number() OVER ({partition_by} ORDER BY NOT {is_link}, {shared_order}) AS turn",
        )
    )


def _compute_ground_truth(
    items: DataFrame, num_items: int, config: NNDescentConfig
) -> DataFrame:
    """Count ``true_links`` for up to ``audit_probes`` sampled items by blockwise brute-force comparison.

    ``true_rows`` also includes the exact duplicates of each linked item.
    """
    sample_key = pmod(xxhash64(lit(config.seed), "vector"), lit(max(1, num_items)))
    sampled = items.select("item", "copies", "vector").filter(
        sample_key < 2 * config.audit_probes
    )
    probes = sampled.orderBy(sample_key, "item").limit(config.audit_probes).toArrow()
    probe_items = probes["item"].to_numpy()
    probe_copies = probes["copies"].to_numpy()
    probes_by_dim = {
        matrix.shape[1]: (rows, matrix)
        for rows, matrix in _group_by_dimension(probes["vector"].combine_chunks())
    }

    def count_matches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matches, weights = np.zeros((2, len(probe_items)), np.int64)
        for batch in batches:
            copies = batch["copies"].to_numpy()
            for start in range(0, len(batch), _AUDIT_BLOCK_SIZE):
                for block_rows, block in _group_by_dimension(
                    batch["vector"].slice(start, _AUDIT_BLOCK_SIZE)
                ):
                    if block.shape[1] in probes_by_dim:
                        rows, matrix = probes_by_dim[block.shape[1]]
                        is_link = _pairwise_cosines(matrix, block) >= config.similarity
                        matches[rows] += is_link.sum(axis=1)
                        weights[rows] += is_link @ copies[start + block_rows]
        yield pa.record_batch(
            {
                "item": probe_items,
                "copies": probe_copies,
                "matches": matches,
                "weight": weights,
            }
        )

    return materialize(
        items.select("copies", "vector")
        .mapInArrow(count_matches, "item long, copies long, matches long, weight long")
        .groupBy("item", "copies")
        .agg(
            expr("sum(matches) - 1 AS true_links"),
            expr("sum(weight) - copies AS true_rows"),
        )
        .filter("true_links > 0")
    )


def _estimate_recall(
    links: DataFrame, ground_truth: DataFrame, config: NNDescentConfig
) -> float:
    """Return the mean recall of the probes' neighbour lists, capping true link counts at the maximum list capacity."""
    return _mean_probe_share(
        links, ground_truth, f"1 / least(true_links, {config.most_neighbours})"
    )


def _mean_probe_share(
    results: DataFrame, ground_truth: DataFrame, share_expr: str
) -> float:
    """Sum the SQL expression ``share_expr`` over each probe's result rows and return the mean across all probes."""
    total_share = results.join(broadcast(ground_truth), "item").selectExpr(
        f"sum({share_expr})"
    )
    num_probes = ground_truth.count()
    return round((total_share.first()[0] or 0) / num_probes, 9) if num_probes else 1.0


def _count_links(
    neighbours: DataFrame, items: DataFrame, members: DataFrame, config: NNDescentConfig
) -> DataFrame:
    """Return partial counts (``links``) of the rows linked to each ``item``, excluding its own exact duplicates.

    A dense cluster consists of the saturated items in one component. Counts that come from comparing against such
    a cluster carry its component in ``crowd``.
    """
    links = neighbours.filter(col("cosine") >= config.similarity)
    saturated = materialize_if_large(
        links.filter(f"rank = 1 AND floor >= {config.similarity}D").selectExpr(
            "item", "true AS full"
        )
    )
    endpoints = lookup(members, saturated, ["item"], skewed=False)
    endpoints = materialize(
        endpoints.selectExpr("item", "copies", "IF(full, component, NULL) AS crowd")
    )
    cluster_members = endpoints.filter("crowd IS NOT NULL").drop("copies")
    # A link between unsaturated endpoints appears in both lists, unless only one endpoint has found it.
    links = links.filter(col("floor") < config.similarity)
    pairs = links.selectExpr(
        "stack(2, item, other, other, item) AS (item, other)"
    ).distinct()
    other_endpoints = endpoints.selectExpr(
        "item AS other", "copies AS links", "crowd AS other_crowd"
    )
    counts = lookup(
        lookup(pairs, endpoints, ["item"]), other_endpoints, ["other"], keys_from=pairs
    )
    counts = counts.filter("crowd IS NULL AND other_crowd IS NULL").select(
        "item", "crowd", "links"
    )
    if not cluster_members.isEmpty():
        counts = counts.union(
            _count_cluster_links(
                cluster_members, items.select("item", "copies", "vector"), config
            )
        )
    return materialize(
        counts.filter("links > 0")
        .groupBy("item", "crowd")
        .agg(F.sum("links").alias("links"))
    )


def _merge_cluster_components(
    partial_counts: DataFrame, items: DataFrame, members: DataFrame
) -> DataFrame:
    """Merge each dense cluster's component with those of all items linked to it, and return the updated members."""
    components = members.select("item", "component")
    cross_links = lookup(
        partial_counts.filter("crowd IS NOT NULL"), components, ["item"]
    ).filter("NOT component <=> crowd")
    merge_edges = materialize(
        cross_links.selectExpr("coalesce(component, item) AS src", "crowd AS dst")
    )
    return (
        members
        if merge_edges.isEmpty()
        else assign_component_ids(items, merge_edges.union(components))
    )


def _count_cluster_links(
    cluster_members: DataFrame, items: DataFrame, config: NNDescentConfig
) -> DataFrame:
    """Return partial ``links`` counts for both endpoints of every link with an endpoint in a dense cluster (``crowd``).

    By the triangle inequality, any two vectors within half the threshold angle of the cluster centroid are linked.
    These vectors form the core, whose pairs are counted without being compared. By the same inequality, no vector can
    link to the cluster from outside its search radius (``reach``): the largest member angle plus the threshold angle.
    """
    normalize_udf = arrow_udf(_normalize_vectors, "array<double>")
    unit_vectors = materialize(
        attach(cluster_members, items).select(
            "crowd", "item", "copies", normalize_udf("vector").alias("unit")
        )
    )
    centroids = materialize(
        unit_vectors.select("crowd", posexplode("unit"))
        .groupBy("crowd", "pos")
        .agg(F.sum("col").alias("total"))
        .groupBy("crowd")
        .agg(expr("sort_array(collect_list(struct(pos, total))).total AS centre"))
    )
    dot_centroid = (
        "aggregate(zip_with({}, centre, (a, b) -> a * b), 0D, (a, b) -> a + b)".format
    )
    # If the unit vectors sum to zero, the centroid has no direction and the maximum angle is used.
    angle = f"acos(least(1D, greatest(-1D, try_divide({dot_centroid('unit')}, sqrt({dot_centroid('centre')})))))"
    threshold_angle = acos(config.similarity)
    slice_size = 4 * config.meeting_size
    member_angles = materialize(
        lookup(unit_vectors, centroids, ["crowd"]).selectExpr(
            "crowd", "item", "copies", "1 AS weight", f"{angle} AS angle"
        )
    ).withColumn("core", col("angle") < threshold_angle / 2 - _TOLERANCE)
    core = member_angles.filter("core")
    core_sizes = materialize_if_large(
        core.groupBy("crowd").agg(F.sum("copies").alias("size"))
    )
    core_counts = lookup(core, core_sizes, ["crowd"]).selectExpr(
        "item", "crowd", "size - copies AS links"
    )

    radii = materialize_if_large(
        member_angles.groupBy("crowd").agg(
            (F.max("angle") + threshold_angle + _TOLERANCE).alias("reach")
        )
    )
    external_items = _find_cluster_neighbours(
        lookup(centroids, radii, ["crowd"], skewed=False),
        cluster_members,
        items,
        slice_size,
    )
    internal_tiles = lookup(
        assign_tiles(member_angles, slice_size), cluster_members, ["item"], skewed=False
    )
    all_tiles = internal_tiles.unionByName(
        _build_cross_join_tiles(cluster_members, external_items, slice_size).withColumn(
            "own", lit(False)
        )
    )
    tiled = repartition_and_sort(attach(all_tiles, items), "tile", "slice", "item")
    tile_counts = tiled.mapInArrow(
        partial(_count_tile_links, config.similarity),
        "item long, crowd long, links long",
    )
    return core_counts.union(tile_counts)


def _find_cluster_neighbours(
    bounds: DataFrame, cluster_members: DataFrame, items: DataFrame, slice_size: int
) -> DataFrame:
    """Pair each cluster with every external ``item`` within its radius. Two clusters are paired in one direction only."""
    # Vectors of the same dimension are tiled together.
    centroids = materialize(
        bounds.selectExpr(
            "size(centre) AS crowd", "crowd AS item", "centre AS vector", "reach"
        )
    )
    all_vectors = items.selectExpr(
        "size(vector) AS crowd", "item", "CAST(vector AS array<double>)", "0D AS reach"
    )
    tiled = repartition_and_sort(
        _build_cross_join_tiles(centroids, all_vectors, slice_size), "tile", "slice"
    )
    within_radius = materialize(
        tiled.mapInArrow(_filter_within_radius, "visited long, item long")
    )
    external_items = lookup(within_radius, cluster_members, ["item"]).filter(
        "crowd IS NULL OR crowd > visited"
    )
    return materialize(external_items.selectExpr("visited AS crowd", "item"))


def _build_cross_join_tiles(
    left: DataFrame, right: DataFrame, slice_size: int
) -> DataFrame:
    """Replicate items into bounded-size tiles so that each left-right pair with the same ``crowd`` key occurs once.

    Each ``tile`` holds one ``slice`` from each side, and the left slice has the lower number.
    """
    combined = left.withColumn("core", lit(False)).unionByName(
        right.withColumn("core", lit(True))
    )
    opposite_slices = (
        "IF(core, sequence(0, rim_slices - 1), sequence(rim_slices, slices - 1))"
    )
    return (
        assign_slices(combined.withColumn("weight", lit(1)), slice_size)
        .filter("0 < rim_slices AND rim_slices < slices")
        .selectExpr("*", f"explode({opposite_slices}) AS partner")
        .selectExpr(
            "xxhash64(crowd, 'facing', least(slice, partner), greatest(slice, partner)) AS tile",
            "*",
        )
        .select("tile", "slice", *left.columns)
    )


def _filter_within_radius(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch, offsets in rebatch_by_group(batches, "tile"):
        items, slices, radii = (
            batch[name].to_numpy() for name in ("item", "slice", "reach")
        )
        for start, end, matrix in _iter_group_matrices(batch["vector"], offsets):
            split = np.count_nonzero(slices[start:end] == slices[start])
            tile_radii = radii[start : start + split]
            norms = np.linalg.norm(matrix, axis=1)
            thresholds = (
                np.where(tile_radii < pi, np.cos(tile_radii), _NO_MIN_COSINE)
                * norms[:split]
            )
            centroid_rows, item_rows = np.nonzero(
                matrix[:split] @ matrix[split:].T >= np.outer(thresholds, norms[split:])
            )
            yield pa.record_batch(
                {
                    "visited": items[start + centroid_rows],
                    "item": items[start + split + item_rows],
                }
            )


def _count_tile_links(
    similarity: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, offsets in rebatch_by_group(batches, "tile"):
        copies = batch["copies"].to_numpy()
        slices = batch["slice"].to_numpy()
        link_counts = np.zeros(len(batch), np.int64)
        for start, end, matrix in _iter_group_matrices(batch["vector"], offsets):
            if batch["own"][start].as_py():
                is_link = np.triu(_pairwise_cosines(matrix, matrix) >= similarity, 1)
                left = right = slice(start, end)
            else:
                split = np.count_nonzero(slices[start:end] == slices[start])
                is_link = (
                    _pairwise_cosines(matrix[:split], matrix[split:]) >= similarity
                )
                left = slice(start, start + split)
                right = slice(start + split, end)
            link_counts[left] += is_link @ copies[right]
            link_counts[right] += copies[left] @ is_link
        yield pa.record_batch(
            {"item": batch["item"], "crowd": batch["crowd"], "links": link_counts}
        )


def _pairwise_cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row by a power of two to avoid overflow or underflow when squaring."""
    matrix = matrix.astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _iter_group_matrices(
    vectors: pa.Array, offsets: np.ndarray
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield ``(start, end, matrix)`` for each group. Vectors within a group must have the same dimension."""
    values = vectors.values.to_numpy()
    starts = vectors.offsets.to_numpy()
    for start, end in pairwise(offsets):
        yield start, end, _rescale_rows(
            values[starts[start] : starts[end]].reshape(end - start, -1)
        )


def _group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and the matrix of vectors for each distinct dimension."""
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        yield rows, _rescale_rows(
            vectors.take(rows).flatten().to_numpy().reshape(-1, dim)
        )


def _normalize_vectors(vectors: pa.Array) -> pa.Array:
    unit_vectors = np.empty(len(vectors), object)
    for rows, matrix in _group_by_dimension(vectors):
        for row, unit_vector in zip(
            rows, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        ):
            unit_vectors[row] = unit_vector
    return pa.array(unit_vectors, pa.list_(pa.float64()))
