"""Traverse and validate the category hierarchy, which the service stores but never checks.

A category references its parent by name, and every category with that name is a parent of it.
A direct self-join would fan out on common names, pairing every child with every such parent.
The graph therefore uses names as nodes, and each category is an edge from its name to its parent's.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from shelflog.functions.keys import null_to_empty, reference_keys
from shelflog.functions.records import is_distinct_from
from shelflog.model import BRAND, CATEGORY, PRODUCT, Entity, Logs, stack, union_all
from shelflog.operators import graph
from shelflog.operators.changelog import live_keys, live_values
from shelflog.operators.joins import lookup_join
from shelflog.runtime import materialize, run_concurrently

PATH_SEPARATOR = " > "


def category_edges(changelog: DataFrame) -> DataFrame:
    """Return live categories as edges: the key is ``edge``, and a root's ``target`` is null."""
    live = live_values(
        changelog, source=col("payload.name"), target=expr("nullif(payload.parent, '')")
    )
    return materialize(live.selectExpr("record_key AS edge", "source", "target"))


def paths(edges: DataFrame) -> DataFrame:
    """Find each category's shortest path to a root: depth, parent, root, breadcrumb, or nulls."""
    # ``trail`` lists the names from just below the current target down to the category.
    trail = array(null_to_empty("source"))
    is_root = isnull("target")
    initial = edges.withColumns(
        {
            "trail": trail,
            "parent_key": lit(None).cast("string"),
            "route": when(
                is_root, struct(col("edge").alias("root"), trail.alias("names"))
            ),
        }
    )

    def step(df: DataFrame) -> DataFrame:
        shallowest_first = isnull("route"), array_size("route.names"), "edge"
        next_hops = graph.with_next_hop(
            df, *shallowest_first, "route", "target", "trail"
        )
        extended = col("onward.route").withField(
            "names", concat("onward.route.names", "trail")
        )
        route = coalesce(extended, "route")
        # Pointer jumping stops at a root, and on a cycle, where the trail would grow forever.
        can_jump = "ways = 1 AND onward.target IS NOT NULL AND NOT array_contains(trail, target)"
        return next_hops.select(
            "edge",
            "source",
            expr(f"if({can_jump}, onward.target, target) AS target"),
            expr(f"if({can_jump}, concat(onward.trail, trail), trail) AS trail"),
            expr("if(size(trail) = 1, onward.edge, parent_key) AS parent_key"),
            route.alias("route"),
            is_distinct_from(route, "route").alias("changed"),
        )

    return graph.iterate_until_converged(initial, step).selectExpr(
        "edge AS category_key",
        "array_size(route.names) - 1 AS depth",
        "if(route IS NULL, NULL, parent_key) AS parent_key",
        "route.root AS root_key",
        f"array_join(route.names, '{PATH_SEPARATOR}') AS path",
    )


def find_ancestors(edges: DataFrame) -> DataFrame:
    """Pair every category with itself and each of its ancestors, with the shortest distance."""
    children = edges.selectExpr("edge AS category_key", "target AS parent")
    names = lookup_join(
        children, _ancestor_names(edges), ["parent"], "category_key"
    ).drop("parent")
    keys_by_name = edges.selectExpr("source AS name", "edge AS ancestor_key")
    pairs = lookup_join(names, keys_by_name, ["name"], "category_key")
    return union_all(
        edges.selectExpr(
            "edge AS category_key", "edge AS ancestor_key", "0 AS distance"
        ),
        pairs.where("category_key <> ancestor_key").drop("name"),
    )


def find_hierarchy_errors(edges: DataFrame) -> DataFrame:
    """Return one row per category and error: missing or ambiguous parent, cycle, or unrooted."""
    children = edges.where(isnotnull("target"))
    cyclic, rooted = run_concurrently(
        edges.sparkSession,
        lambda: graph.edges_on_cycles(children),
        lambda: _marked_subtree_edges(edges.withColumn("marked", isnull("target"))),
    )
    parent_counts = edges.groupBy(col("source").alias("target")).agg(
        count("*").alias("parents")
    )
    rows = lookup_join(children, parent_counts, ["target"], "edge", "left").fillna(
        {"parents": 0}
    )
    for flag, flagged_edges in (("cyclic", cyclic), ("rooted", rooted)):
        rows = rows.join(flagged_edges.withColumn(flag, lit(True)), "edge", "left")
    rules = {
        "missing_parent": "parents = 0",
        "ambiguous_parent": "parents > 1",
        "on_cycle": "cyclic",
        "unrooted": "rooted IS NULL",
    }
    violations = array(
        *[when(expr(condition), fault) for fault, condition in rules.items()]
    )
    errors = rows.withColumn("fault", explode(violations)).where(isnotnull("fault"))
    return errors.selectExpr(
        "edge AS category_key", "fault", "target AS parent_name", "parents"
    )


def subtree_counts(edges: DataFrame, product_changelog: DataFrame) -> DataFrame:
    """Count each category's own live products, and its subtree's categories, products and brands.

    Categories that share a name share their descendants, and those that share a parent name
    share their ancestors. Counts are therefore aggregated per parent name, then rolled up by
    pointer jumping through the trees of names that have one parent name. Only the root of such a
    tree, if it has several parent names, is joined to all its ancestor names, and adds its total
    to each once. Each category adds itself last, unless a cycle has already counted it.
    """
    categories = edges.selectExpr(
        "edge AS category_key", "source AS name", "target AS parent"
    )

    def count_by_brand() -> DataFrame:
        products = live_values(product_changelog, **reference_keys())
        counts = products.groupBy("category_key", "brand_key").agg(
            count("*").alias("products")
        )
        return lookup_join(counts, categories, ["category_key"], "brand_key")

    links = materialize(_parent_name_links(edges))
    forest, product_counts = run_concurrently(
        edges.sparkSession,
        lambda: graph.Forest.of(links),
        lambda: materialize(count_by_brand()),
    )
    # Rows without a brand count categories; rows with an ``origin`` only track its ancestors.
    count_cols = "brand_key", "products", "categories"
    base_counts = union_all(product_counts, categories.withColumn("categories", lit(1)))
    base_counts = base_counts.where(isnotnull("parent")).selectExpr(
        "parent AS node", *count_cols
    )
    rolled_up = forest.summed_up(
        union_all(base_counts, _reachable_entry_nodes(links, forest)),
        ["brand_key", "origin"],
    )
    tree_counts = rolled_up.where(isnull("origin")).selectExpr(
        "node AS name", *count_cols
    )
    root_ancestors = rolled_up.where(isnotnull("origin")).selectExpr(
        "origin AS root", "node AS name"
    )

    # Avoid double counting: a name reachable from its own root gets the tree total from that root.
    deduplicated = forest.with_root(tree_counts, "name", "brand_key")
    deduplicated = lookup_join(
        deduplicated, root_ancestors, ["root", "name"], "brand_key", "left_anti"
    )
    root_counts = tree_counts.withColumnRenamed("name", "root")
    propagated = lookup_join(root_counts, root_ancestors, ["root"], "brand_key")
    sums = [F.sum(column).alias(column) for column in ("products", "categories")]
    descendant_counts = materialize(
        union_all(deduplicated, propagated).groupBy("name", "brand_key").agg(*sums)
    )

    descendant_totals = descendant_counts.groupBy("name").agg(
        *sums, count("brand_key").alias("brands")
    )
    descendant_brands = descendant_counts.selectExpr(
        "name", "brand_key", "true AS is_below"
    )
    direct_counts = (
        lookup_join(
            product_counts,
            descendant_brands,
            ["name", "brand_key"],
            "category_key",
            "left",
        )
        .groupBy("category_key")
        .agg(
            F.sum("products").alias("direct_products"),
            count_if(isnull("is_below")).alias("further_brands"),
        )
    )
    rooted = forest.with_root(categories, "parent", "category_key")
    joined = (
        lookup_join(rooted, descendant_totals, ["name"], "category_key", "left")
        .join(
            root_ancestors.withColumn("leads_back", lit(True)), ["root", "name"], "left"
        )
        .withColumn("cyclic", expr("int(leads_back OR name = parent)"))
        .join(direct_counts, "category_key", "left")
    )
    return joined.fillna(0).selectExpr(
        "category_key",
        "direct_products",
        "categories + 1 - cyclic AS subtree_categories",
        "products + direct_products * (1 - cyclic) AS subtree_products",
        "brands + further_brands AS subtree_brands",
    )


def cascading_deletes(retired: DataFrame, changelogs: Logs) -> DataFrame:
    """Return the live ``retired`` keys and their dependents to delete, each with its ``cause``."""

    def mark_retired(entity: Entity, df: DataFrame, key: str) -> DataFrame:
        retired_keys = retired.where(col("entity") == entity.name)
        retired_keys = retired_keys.selectExpr(
            f"record_key AS {key}", "true AS marked"
        ).distinct()
        return df.join(retired_keys, key, "left")

    brands = mark_retired(BRAND, live_keys(changelogs[BRAND]), "record_key").where(
        "marked"
    )
    edges = materialize(
        mark_retired(CATEGORY, category_edges(changelogs[CATEGORY]), "edge")
    )
    categories = edges.join(_marked_subtree_edges(edges), "edge", "left_semi")
    deletes = {
        BRAND: brands.selectExpr("record_key", "'listed' AS cause"),
        CATEGORY: categories.selectExpr(
            "edge AS record_key", "if(marked, 'listed', 'ancestor') AS cause"
        ),
    }

    products = live_values(changelogs[PRODUCT], **reference_keys())
    products = mark_retired(PRODUCT, products, "record_key")
    for entity, deleted in deletes.items():
        key = f"{entity.name}_key"
        causes = deleted.selectExpr(
            f"record_key AS {key}", f"'{entity.name}' AS by_{entity.name}"
        )
        products = lookup_join(products, causes, [key], "record_key", "left")
    products = products.selectExpr(
        "record_key", "if(marked, 'listed', coalesce(by_brand, by_category)) AS cause"
    )
    return stack({**deletes, PRODUCT: products.where(isnotnull("cause"))})


def _marked_subtree_edges(edges: DataFrame) -> DataFrame:
    """Return the ``edge`` of each category that is ``marked`` or has a marked ancestor."""
    labelled = edges.withColumn("label", when(col("marked"), True))
    return graph.min_reachable_labels(labelled).where("label").select("edge")


def _parent_names(edges: DataFrame) -> DataFrame:
    return edges.where(isnotnull("target")).selectExpr("target AS source").distinct()


def _parent_name_links(edges: DataFrame) -> DataFrame:
    """Return the distinct edges between parent names, excluding self-loops."""
    children = edges.where("source <> target")
    non_leaf_edges = lookup_join(
        children, _parent_names(edges), ["source"], "edge", "left_semi"
    )
    return non_leaf_edges.select("source", "target").distinct()


def _ancestor_names(edges: DataFrame) -> DataFrame:
    """Return each ``parent``, every ``name`` at or above it, and its ``distance`` from a child."""
    return union_all(
        graph.shortest_distances(_parent_name_links(edges)),
        _parent_names(edges).selectExpr("source", "source AS target", "0 AS distance"),
    ).selectExpr("source AS parent", "target AS name", "distance + 1 AS distance")


def _reachable_entry_nodes(links: DataFrame, forest: graph.Forest) -> DataFrame:
    """Pair each root (``origin``) with every ``node`` at which a path from it enters a tree."""
    branch_edges = links.join(
        forest.roots.selectExpr("node AS source"), "source", "left_anti"
    )
    branch_edges = materialize(forest.with_root(branch_edges, "target", "source"))
    root_distances = graph.shortest_distances(
        branch_edges.selectExpr("source", "root AS target")
    )
    reachable = root_distances.selectExpr("source AS origin", "target AS source")
    indirect = lookup_join(reachable, branch_edges, ["source"], "origin").select(
        "origin", "target"
    )
    return branch_edges.selectExpr("source AS origin", "target AS node").union(indirect)
