"""Traversal of parent-child hierarchies of any depth, which may contain cycles.

Both operators take ``edges`` with one row per ``node``, whose ``parent`` is null or another row's
node. They use pointer jumping, so a depth of d takes about log2(d) iterations, each over at most
one row per node. The transitive closure is never built. Every iteration is materialized to shared
storage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorloom.operators.rows import union_all
from sensorloom.workspace import materialize


def find_roots(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``root`` and ``depth``, both null if it leads to a cycle."""
    state = materialize(
        edges.selectExpr(
            "node",
            "coalesce(parent, node) AS target",
            "bigint(parent IS NOT NULL) AS distance",
            "parent IS NULL AS rooted",
        ),
        "roots",
    )
    resolved_dfs = []
    num_unresolved = state.filter("NOT rooted").count()
    prev_num_unresolved = None
    # Each iteration resolves at least one node, until no unresolved node can reach a root.
    while num_unresolved and num_unresolved != prev_num_unresolved:
        next_hops = union_all([*resolved_dfs, state]).toDF(
            "target", "next", "further", "arrives"
        )
        resolved_dfs.append(state.filter("rooted"))
        advanced = (
            state.filter("NOT rooted")
            .join(next_hops, "target")
            .selectExpr(
                "node",
                "next AS target",
                "distance + further AS distance",
                "arrives AS rooted",
            )
        )
        state = materialize(advanced, "roots")
        num_unresolved, prev_num_unresolved = (
            state.filter("NOT rooted").count(),
            num_unresolved,
        )
    return union_all([*resolved_dfs, state]).selectExpr(
        "node",
        "if(rooted, target, NULL) AS root",
        "if(rooted, int(distance), NULL) AS depth",
    )


def roll_up(
    edges: DataFrame, sum_cols: Sequence[str], max_cols: Sequence[str]
) -> DataFrame:
    """Aggregate columns of ``edges`` over each node and its descendants, counting each once.

    After k iterations a node holds the aggregates of the nodes fewer than 2**k edges below it, and
    points to the ancestor 2**k edges up. Propagating its aggregates to that target doubles the
    depth covered. Once the set of targets stops shrinking, the remaining targets lie on cycles.
    A node on a cycle is reachable from all nodes that lead into that cycle, so it gets their
    aggregates instead.
    """
    measures = [*sum_cols, *max_cols]

    def build_aggs() -> list[Column]:
        return [
            *(F.try_sum(name).alias(name) for name in sum_cols),
            *(F.max(name).alias(name) for name in max_cols),
        ]

    # 'least' is the minimum node on the path to the target. On a cycle it becomes the cycle's ID.
    initial_state = materialize(
        edges.selectExpr("node", "parent AS target", "node AS least", *measures),
        "subtrees",
    )
    state, prev_num_targets = initial_state, None
    while True:
        next_hops = state.selectExpr(
            "node AS target", "target AS next", "least AS least_ahead"
        )
        advanced = state.join(next_hops, "target", "left").selectExpr(
            "node",
            "next AS target",
            "least(least, least_ahead) AS least",
            "least_ahead < least AS renamed",
            *measures,
        )
        propagated = state.filter("target IS NOT NULL").selectExpr(
            "target AS node", "true AS targeted", *measures
        )
        pointers = [
            F.max(name).alias(name)
            for name in ("target", "least", "renamed", "targeted")
        ]
        merged = (
            union_all([advanced, propagated])
            .groupBy("node")
            .agg(*pointers, *build_aggs())
        )
        state = materialize(merged, "subtrees")
        num_active, num_targets, num_relabelled = state.agg(
            F.count("target"), F.count_if("targeted"), F.count_if("renamed")
        ).first()
        if not num_active:
            return state.select("node", *measures)
        if num_targets == prev_num_targets and not num_relabelled:
            break
        prev_num_targets = num_targets

    on_cycle = state.filter("targeted").selectExpr("node", "least AS cycle")
    cycle_totals = materialize(
        initial_state.select("node", *measures)
        .join(state.select("node", "target"), "node")
        .groupBy("target")
        .agg(*build_aggs())
        .join(on_cycle.withColumnRenamed("node", "target"), "target")
        .groupBy("cycle")
        .agg(*build_aggs()),
        "cycles",
    )
    off_cycle = state.filter("targeted IS NULL")
    return union_all([off_cycle, on_cycle.join(cycle_totals, "cycle")]).select(
        "node", *measures
    )
