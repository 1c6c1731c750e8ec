"""Graph algorithms implemented as iterative joins, for hierarchies and chains of any length.

An edge has a ``source`` and a ``target``. Every iteration is written to shared scratch space, so
lineage stays short and a lost executor costs at most that iteration. No algorithm has a depth
limit. Traversals use pointer jumping to skip targets with a single outgoing edge, so the number
of iterations for a chain is logarithmic in its length.
"""

from collections.abc import Callable
from itertools import count
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from shelflog.functions.records import is_distinct_from
from shelflog.model import union_all
from shelflog.operators.joins import lookup_join
from shelflog.runtime import (
    IterationScratch,
    materialize,
    materialize_with_count,
    materialize_if_expensive,
)


def iterate_until_converged(
    df: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Repeat ``step`` until it marks no row as ``changed``. ``df`` should be materialized."""
    scratch = IterationScratch(df.sparkSession)
    while True:
        with scratch.next():
            df, n_changed = materialize_with_count(step(df), col("changed"))
        if not n_changed:
            return df.drop("changed")


def with_next_hop(edges: DataFrame, *fields: Column | str) -> DataFrame:
    """Look up the next hop from each edge's target. The ``edge`` column identifies each edge.

    Adds ``ways``, the target's out-degree, and ``onward``, the minimum struct of ``fields``
    among its outgoing edges. Both are null if the target has no outgoing edges.
    """
    outgoing = edges.groupBy(col("source").alias("node")).agg(
        F.count("*").alias("ways"), F.min(struct(*fields)).alias("onward")
    )
    by_target = outgoing.withColumnRenamed("node", "target")
    return lookup_join(edges, by_target, ["target"], "edge", "left")


def min_reachable_labels(edges: DataFrame) -> DataFrame:
    """Return each ``edge`` and the minimum ``label`` on it or any edge reachable from it."""

    def step(df: DataFrame) -> DataFrame:
        label = least("label", "onward.label")
        changed = is_distinct_from(label, "label").alias("changed")
        next_hops = with_next_hop(df, isnull("label"), "label", "target")
        return next_hops.select(
            "edge", "source", _pointer_jump_target(), label.alias("label"), changed
        )

    return iterate_until_converged(edges, step).select("edge", "label")


def shortest_distances(edges: DataFrame) -> DataFrame:
    """Return the shortest ``distance`` from each ``source`` to every other reachable ``target``.

    Each iteration extends only the longest known paths, by any known path, which doubles the
    maximum distance covered.
    """

    def extend_paths(paths: DataFrame, max_hops: int) -> DataFrame:
        prefixes = paths.where(col("distance") == max_hops).selectExpr(
            "source", "target AS via"
        )
        suffixes = paths.selectExpr(
            "source AS via", "target", f"distance + {max_hops} AS distance"
        )
        extended = lookup_join(prefixes, suffixes, ["via"], "source").drop("via")
        return (
            union_all(paths, extended.where("source <> target"))
            .groupBy("source", "target")
            .agg(F.min("distance").alias("distance"))
        )

    direct_edges = edges.select("source", "target").where("source <> target").distinct()
    paths, n_longest = materialize_with_count(
        direct_edges.withColumn("distance", lit(1))
    )
    scratch, max_hops = IterationScratch(edges.sparkSession), 1
    while n_longest:
        with scratch.next():
            is_longest = col("distance") == 2 * max_hops
            paths, n_longest = materialize_with_count(
                extend_paths(paths, max_hops), is_longest
            )
        max_hops *= 2
    return paths


class Forest(NamedTuple):
    """The forest of edges whose source has out-degree one, excluding chains that never end.

    ``jumps[n]`` maps each ``node`` to the ancestor exactly ``2 ** n`` hops ``above`` it.
    ``roots`` maps each node to its ``root``, where the path ends or branches. Roots themselves
    have no row.
    """

    jumps: list[DataFrame]
    roots: DataFrame

    @classmethod
    def of(cls, edges: DataFrame) -> Self:
        """Build the forest from ``edges``, which must be distinct."""
        outgoing = edges.groupBy(col("source").alias("node")).agg(
            F.min("target").alias("above"), (F.count("*") == 1).alias("is_exact")
        )
        pointers, n_active = materialize_with_count(outgoing.where("is_exact"))
        jumps, prev_n_active = [], None
        # If no path terminates in an iteration, all remaining paths lead into cycles.
        while n_active and n_active != prev_n_active:
            jumps.append(pointers.where("is_exact").drop("is_exact"))
            next_hops = pointers.selectExpr(
                "node AS above", "struct(above, is_exact) AS onward"
            )
            doubled = lookup_join(
                pointers, next_hops, ["above"], "node", "left"
            ).selectExpr(
                "node", "coalesce(onward.above, above) AS above", "onward.is_exact"
            )
            prev_n_active, (pointers, n_active) = n_active, materialize_with_count(
                doubled, col("is_exact")
            )
        roots = pointers.where("is_exact IS NULL").selectExpr("node", "above AS root")
        return cls(
            [j.join(roots, "node", "left_semi") for j in jumps] if n_active else jumps,
            roots,
        )

    def summed_up(self, values: DataFrame, keys: list[str]) -> DataFrame:
        """Sum all non-key columns over each node's subtree, grouped by ``node`` and ``keys``."""
        keys = ["node", *keys]
        sums = [F.sum(name).alias(name) for name in values.columns if name not in keys]
        values = materialize(values.groupBy(keys).agg(*sums))
        for jump in self.jumps:
            propagated = lookup_join(values, jump, ["node"], keys[1]).withColumn(
                "node", col("above")
            )
            values = materialize(
                union_all(values, propagated.drop("above")).groupBy(keys).agg(*sums)
            )
        return values

    def with_root(self, df: DataFrame, node_col: str, spread_by: str) -> DataFrame:
        """Add the ``root`` of the node in ``node_col``."""
        roots = self.roots.withColumnRenamed("node", node_col)
        joined = lookup_join(df, roots, [node_col], spread_by, "left")
        return joined.withColumn("root", coalesce("root", node_col))


def edges_on_cycles(edges: DataFrame) -> DataFrame:
    """Find the ``edge`` ids on a directed cycle, without computing the transitive closure.

    Nodes get a random rank, and each edge is labelled with the minimum rank reachable forwards
    and backwards. If the two match, the edge is on a cycle. If not, any cycle through it consists
    of edges with the same two ranks, so the rest are grouped by rank pair for the next iteration.
    """
    unresolved = edges.select("edge", "source", "target", lit(0).alias("group"))
    cycle_edges = [edges.select("edge").limit(0)]
    for salt in count():
        pruned, n_remaining = _prune_dead_ends(unresolved)
        if not n_remaining:
            break
        labels = min_reachable_labels(
            _union_with_reversed(pruned).withColumn("label", _rank("target.node", salt))
        )
        ranks = labels.groupBy("edge.edge").agg(
            F.max(when(col("edge.forward"), col("label"))).alias("ahead"),
            F.max(when(~col("edge.forward"), col("label"))).alias("behind"),
        )
        grouped = pruned.join(ranks, "edge").withColumn(
            "group", xxhash64("ahead", "behind")
        )
        ranked, n_remaining = materialize_with_count(
            grouped, is_distinct_from("ahead", "behind")
        )
        cycle_edges.append(ranked.where("ahead = behind").select("edge"))
        if not n_remaining:
            break
        unresolved = ranked.where("ahead <> behind").drop("ahead", "behind")
    return union_all(*cycle_edges)


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node``, ``component`` (its minimum node) and ``size`` for non-isolated nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration merges every
    node into the lowest-ranked node in its neighbourhood, shrinking the graph by a constant
    factor. The first iteration ranks nodes by their natural order, which immediately resolves
    star graphs centred on their minimum node.
    """
    directions = "struct(source, target), struct(target AS source, source AS target)"
    undirected = links.where("source <> target").selectExpr(
        f"inline(array({directions}))"
    )
    edges, n_remaining = materialize_with_count(undirected)
    mappings = []
    while n_remaining or not mappings:
        ranks = [
            _rank(end, len(mappings)) if mappings else col(end)
            for end in ("source", "target")
        ]
        min_rank = F.min(least(*ranks))
        leader = (min_rank["node"] if mappings else min_rank).alias("leader")
        mappings.append(
            materialize(edges.groupBy(col("source").alias("node")).agg(leader))
        )
        source_relabelled = materialize_if_expensive(
            _relabel_nodes(edges, "source", mappings[-1], spread_by="target")
        )
        contracted = _relabel_nodes(
            source_relabelled, "target", mappings[-1], spread_by="source"
        )
        edges, n_remaining = materialize_with_count(
            contracted.where("source <> target").distinct()
        )

    members = mappings.pop()
    for mapping in reversed(mappings):
        members = _relabel_nodes(mapping, "leader", members, spread_by="node")
    members = materialize(members)
    components = members.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(members, components, ["leader"], "node").drop("leader")


def _relabel_nodes(
    df: DataFrame, column: str, leaders: DataFrame, spread_by: str
) -> DataFrame:
    """Replace the nodes in ``column`` by their leaders, where they have one."""
    lookup = leaders.selectExpr(f"node AS {column}", "leader AS _leader")
    joined = lookup_join(df, lookup, [column], spread_by, "left")
    return joined.withColumn(column, coalesce("_leader", column)).drop("_leader")


def _prune_dead_ends(edges: DataFrame) -> tuple[DataFrame, int]:
    """Return the edges that reach a cycle both forwards and backwards, and their count."""

    def step(df: DataFrame) -> DataFrame:
        next_hops = with_next_hop(df.where("NOT changed"), "target")
        return next_hops.select(
            "edge", "source", _pointer_jump_target(), isnull("ways").alias("changed")
        )

    reaching_cycle = iterate_until_converged(
        _union_with_reversed(edges).withColumn("changed", lit(False)), step
    )
    retained_ids = reaching_cycle.groupBy("edge.edge").count().where("count = 2")
    return materialize_with_count(edges.join(retained_ids, "edge", "left_semi"))


def _union_with_reversed(edges: DataFrame) -> DataFrame:
    """Return the disjoint union of each group's graph and its reverse."""

    def orient_edges(forward: str, source: str, target: str) -> DataFrame:
        return edges.selectExpr(
            f"struct({forward} AS forward, edge) AS edge",
            f"struct({forward} AS forward, group, {source} AS node) AS source",
            f"struct({forward} AS forward, group, {target} AS node) AS target",
        )

    return orient_edges("true", "source", "target").union(
        orient_edges("false", "target", "source")
    )


def _pointer_jump_target() -> Column:
    return expr("if(ways = 1, onward.target, target) AS target")


def _rank(node_col: str, salt: int) -> Column:
    return expr(f"struct(xxhash64({node_col}, {salt}) AS rank, {node_col} AS node)")
