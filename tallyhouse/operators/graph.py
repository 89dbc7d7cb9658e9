"""Graph algorithms on an edge DataFrame with 64-bit node ID columns ``src`` and ``dst``.

Each iteration is a lookup join and an aggregation, so high-degree nodes are salted and pre-aggregated like any hot key.
State is materialized between iterations to truncate the lineage and survive executor loss.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import count
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from tallyhouse.operators.lookup import (
    KeySample,
    fits_broadcast,
    lookup,
    materialize_if_large,
    prepare_lookup,
)
from tallyhouse.scratch import materialize, replace_materialized, workspace

_RANK_ITERATIONS_PER_PLAN = 5
_MAX_STEPS_PER_PLAN = 16


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (the smallest connected node ID) and the component's ``size``."""
    labels = component_labels(
        edges.selectExpr(
            "least(src, dst) AS src", "greatest(src, dst) AS dst"
        ).distinct()
    )
    sizes = labels.groupBy("component").agg(F.count("*").alias("size"))
    return lookup(labels, materialize_if_large(sizes), ["component"])


def component_labels(edges: DataFrame) -> DataFrame:
    """Return a materialized mapping from each ``node`` to its ``component``, the smallest connected node ID.

    Every node points to its smallest neighbour, pointer jumping flattens these trees, and each tree is contracted
    to its root. An unmerged node has a smaller neighbour afterwards, so every two iterations at least halve the
    node count. Even a long chain converges in a logarithmic number of steps.
    """
    with workspace(edges.sparkSession) as keep:
        active_edges, labels = materialize(edges.select("src", "dst")), None
        while True:
            endpoints = active_edges.selectExpr(
                "stack(2, src, dst) AS node", "least(src, dst) AS component"
            )
            roots = materialize(
                endpoints.groupBy("node").agg(F.min("component").alias("component"))
            )
            roots = replace_materialized(roots, _jump_pointers(roots, roots))
            while not roots.filter("moved").isEmpty():
                roots = replace_materialized(roots, _jump_pointers(roots, roots))
            labels = (
                roots
                if labels is None
                else replace_materialized(labels, _jump_pointers(labels, roots))
            )
            contracted = _lookup_endpoints(active_edges, roots.drop("moved")).select(
                "src_component", "dst_component"
            )
            active_edges = replace_materialized(
                active_edges, contracted.toDF("src", "dst").filter("src <> dst")
            )
            if active_edges.isEmpty():
                return keep(labels.drop("moved"))


def earliest_arrivals(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Find the nodes reachable from ``sources`` along time-respecting paths, where ``day`` never decreases.

    Returns each reachable non-source ``node`` with its ``first_day`` and ``min_steps``, which may come from
    different paths. Only nodes whose arrival day improved are expanded, until convergence.

    Successive query plans run more steps, up to a limit. Each materializes only the arrivals it improved and
    then prunes the edges they made redundant, so a long tail of steps processes few edges.
    """
    with workspace(edges.sparkSession) as keep:
        active_edges = materialize(
            _with_self_loops(edges.filter("src <> dst AND day IS NOT NULL"))
        )
        first_day = active_edges.agg(F.min("day")).scalar().alias("first_day")
        initial_arrivals = sources.select("node", first_day).selectExpr(
            "*", "0 AS min_steps", "true AS improved"
        )
        arrivals = [materialize(initial_arrivals)]
        steps_done = 0
        while not (frontier := arrivals[-1].filter("improved")).isEmpty():
            # Prune edges whose destination is already reached on or before the edge's day.
            visited = arrivals[-1].selectExpr("node AS dst", "first_day")
            pruned = lookup(
                active_edges.filter("day IS NOT NULL"),
                visited,
                ["dst"],
                "first_day <= day",
                how="left_anti",
            )
            active_edges = replace_materialized(active_edges, _with_self_loops(pruned))
            join_edges, num_steps = _prepare_edge_join(active_edges), min(
                3 * steps_done + 2, _MAX_STEPS_PER_PLAN
            )
            for step in range(steps_done + 1, steps_done + num_steps + 1):
                frontier = join_edges(
                    frontier.withColumnRenamed("node", "src")
                ).groupBy(F.col("dst").alias("node"))
                frontier = frontier.agg(
                    expr("min(coalesce(day, first_day)) AS first_day"),
                    expr(f"min(IF(day IS NULL, min_steps, {step})) AS min_steps"),
                    expr(
                        "NOT min(coalesce(day, first_day)) <=> min(IF(day IS NULL, first_day, NULL)) AS improved"
                    ),
                )
            arrivals.append(materialize(frontier))
            steps_done += num_steps
        by_node = reduce(DataFrame.union, arrivals).groupBy("node")
        return keep(
            by_node.agg(
                *(F.min(col).alias(col) for col in ("first_day", "min_steps"))
            ).filter("min_steps > 0")
        )


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Return each ``node``'s PageRank ``score`` after a fixed number of iterations.

    Duplicate edges add weight and self-loops are ignored. A dangling node (one without outgoing edges)
    distributes its score across all nodes. Instead of summing those scores between iterations, a virtual
    sink node tracks their total by receiving a copy of every contribution to a dangling node. Nothing has
    to be collected to the driver between iterations, so several run in one query plan.
    """
    weighted_edges = materialize(
        edges.groupBy("src", "dst").agg(expr("count_if(src <> dst) AS weight"))
    )
    endpoints = weighted_edges.selectExpr(
        "stack(2, src, weight, dst, 0L) AS (node, weight)"
    )
    nodes = materialize(
        endpoints.groupBy("node").agg(F.sum("weight").alias("outgoing"))
    )
    node_count, dangling_count = nodes.selectExpr(
        "greatest(count(*), 1)", "count_if(outgoing = 0)"
    ).first()
    sink_id = _find_unused_node_id(nodes)
    uniform_share = f"IF(node = {sink_id}, {dangling_count}, 1) / {node_count}"

    edge_transitions = _lookup_endpoints(
        weighted_edges.filter("weight > 0"), nodes
    ).selectExpr(
        "src",
        f"explode(IF(dst_outgoing = 0, array(dst, {sink_id}), array(dst))) AS node",
        "weight / src_outgoing AS share",
    )
    all_nodes = nodes.select("node").union(
        edges.sparkSession.range(sink_id, sink_id + 1, numPartitions=1)
    )
    transitions = edge_transitions.union(
        all_nodes.selectExpr(str(sink_id), "node", uniform_share)
    )
    # Keep the scores on the executors. All iterations in a plan reuse one exchange of the transitions.
    join_transitions = prepare_lookup(
        materialize(transitions), None, ["src"], how="inner"
    )

    scores = all_nodes.selectExpr("node", f"{uniform_share} AS score")
    for iteration in range(iterations):
        if iteration and iteration % _RANK_ITERATIONS_PER_PLAN == 0:
            scores = materialize(scores)
        scores = (
            join_transitions(scores.toDF("src", "score"))
            .groupBy("node")
            .agg(
                expr(
                    f"(1 - {damping}D) * {uniform_share} + {damping}D * sum(score * share) AS score"
                )
            )
        )
    return scores.filter(F.col("node") != sink_id)


def find_directed_triangles(edges: DataFrame, scope: str) -> DataFrame:
    """Find directed 3-cycles (``first``, ``second``, ``third``) within each ``scope``, smallest node ID first.

    The ``edges`` column counts the edges across the cycle's three hops. Each cycle is found once, by
    pivoting on its lowest-degree node. This avoids pairing up all neighbours of a hub and bounds the
    work at O(m^1.5) for m edges.
    """
    edge_counts = materialize(
        edges.filter("src <> dst")
        .groupBy(scope, "src", "dst")
        .agg(F.count("*").alias("edges"))
    )
    degrees = (
        edge_counts.selectExpr(
            scope, "stack(2, src, true, dst, false) AS (node, leaves)"
        )
        .groupBy(scope, "node")
        .agg(
            F.count("*").alias("degree"),
            expr("any(leaves) AND any(NOT leaves) AS passable"),
        )
        .filter("passable")
        .select(scope, "node", "degree")
    )
    ranked = materialize(
        _lookup_endpoints(edge_counts, materialize_if_large(degrees), scope).selectExpr(
            scope,
            "src",
            "dst",
            "edges",
            "(src_degree, src) < (dst_degree, dst) AS rises",
        )
    )
    out_edges = ranked.filter("rises").selectExpr(
        scope, "src AS pivot", "dst AS src", "edges AS edges_out"
    )
    in_edges = ranked.filter("NOT rises").selectExpr(
        scope, "dst AS pivot", "src AS dst", "edges AS edges_in"
    )
    wedges, wedge_sample = (
        df.join(in_edges, [scope, "pivot"])
        for df in (out_edges, KeySample.of(out_edges).rows)
    )
    cycles = lookup(
        wedges,
        ranked,
        [scope, "src", "dst"],
        how="inner",
        keys_from=KeySample(wedge_sample),
    )
    rotations = (
        ("pivot", "src", "dst"),
        ("src", "dst", "pivot"),
        ("dst", "pivot", "src"),
    )
    rotations_sql = ", ".join(
        "struct({} AS first, {} AS second, {} AS third)".format(*cols)
        for cols in rotations
    )
    canonical = cycles.selectExpr(
        scope,
        f"least({rotations_sql}) AS cycle",
        "edges_out + edges + edges_in AS edges",
    )
    return canonical.select(scope, "cycle.*", "edges")


def _with_self_loops(edges: DataFrame) -> DataFrame:
    """Deduplicate edges and add a null-day self-loop at each destination to carry its arrival to the next step."""
    return edges.selectExpr(
        "stack(2, src, dst, day, dst, dst, NULL) AS (src, dst, day)"
    ).distinct()


def _prepare_edge_join(edges: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function joining arrivals to traversable edges on ``src``. A plan's steps reuse one edge exchange."""
    is_traversable = "day IS NULL OR improved AND day >= first_day"
    if fits_broadcast(edges):
        return lambda frontier: frontier.join(broadcast(edges), "src").filter(
            is_traversable
        )
    return prepare_lookup(edges, edges, ["src"], is_traversable, how="inner")


def _find_unused_node_id(nodes: DataFrame) -> int:
    candidates = (Random(attempt).getrandbits(62) for attempt in count())
    return next(
        candidate
        for candidate in candidates
        if nodes.filter(F.col("node") == candidate).isEmpty()
    )


def _jump_pointers(labels: DataFrame, parents: DataFrame) -> DataFrame:
    """Replace each node's ``component`` with that component's parent, flagging changes in ``moved``."""
    joined = lookup(
        labels,
        parents.selectExpr("node AS component", "component AS parent"),
        ["component"],
    )
    return joined.selectExpr(
        "node",
        "coalesce(parent, component) AS component",
        "parent < component AS moved",
    )


def _lookup_endpoints(edges: DataFrame, nodes: DataFrame, *scope: str) -> DataFrame:
    """Inner join ``nodes`` on both endpoints, adding its last column as ``src_<name>`` and ``dst_<name>``."""
    joined = edges
    for endpoint in ("src", "dst"):
        node_values = nodes.toDF(*scope, endpoint, f"{endpoint}_{nodes.columns[-1]}")
        joined = lookup(
            joined, node_values, [*scope, endpoint], how="inner", keys_from=edges
        )
    return joined
