"""Category hierarchy jobs: paths, ancestors, validation, roll-ups and cascading deletes.

A category references its parent by name only, so every live category with that name is a parent.
A category with no parent name is a root. Traversal has no depth limit and handles cycles.
"""

from pyspark.sql import DataFrame, SparkSession

from shelflog.model import BRAND, CATEGORY, PRODUCT
from shelflog.operators import hierarchy
from shelflog.operators.commands import as_command_logs, entity_rank
from shelflog.operators.ordered import number_rows
from shelflog.sources.output import OutputFolder
from shelflog.sources.tables import read_changelogs, read_table


def category_paths(spark: SparkSession, source: str) -> DataFrame:
    """Compute the depth, root and breadcrumb path of every live category.

    If a category has multiple parents, the one closest to a root is used, with ties broken by
    the smallest key. Categories with no path to a root get nulls.
    """
    return hierarchy.paths(_read_category_edges(spark, source))


def category_ancestors(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the category closure table, so that any subtree can be queried directly.

    Writes and returns ``category_ancestors``: one row per category and ancestor with the shortest
    distance between them. Each category is also paired with itself at distance 0.
    """
    ancestors = hierarchy.find_ancestors(_read_category_edges(spark, source))
    return OutputFolder(spark, output).publish("category_ancestors", ancestors)


def category_faults(spark: SparkSession, source: str) -> DataFrame:
    """Find missing parents, ambiguous parents, cycles and categories with no path to a root.

    The service does not validate parent names. Returns one row per category and ``fault``:
    ``missing_parent``, ``ambiguous_parent``, ``on_cycle`` or ``unrooted``.
    """
    return hierarchy.find_hierarchy_errors(_read_category_edges(spark, source))


def category_subtree_counts(spark: SparkSession, source: str) -> DataFrame:
    """Roll up counts of live products and their brands through the category hierarchy.

    Each category, product or brand is counted once per subtree, even if multiple paths reach it.
    """
    products = read_table(spark, source, "product_changelog")
    return hierarchy.subtree_counts(_read_category_edges(spark, source), products)


def cascade_retirement(
    spark: SparkSession, source: str, output: str | None = None, first_seq: int = 1
) -> DataFrame:
    """Generate deletes for retired keys, cascading to subcategories and dependent products.

    The service does not cascade deletes. Writes tombstones to ``<entity>_commands``, numbered
    from ``first_seq``, and returns each with its ``cause``: ``listed`` if retired directly, or
    ``ancestor``, ``brand`` or ``category`` if the delete cascaded from one of those.
    """
    retired_keys = read_table(spark, source, "retired_keys")
    deletes = hierarchy.cascading_deletes(retired_keys, read_changelogs(spark, source))
    # Delete products first so that none is orphaned while the deletes are being applied.
    sort_keys = [entity_rank([PRODUCT, CATEGORY, BRAND]), "record_key"]
    deletes = number_rows(deletes, "seq", sort_keys, first_seq)
    OutputFolder(spark, output).publish_per_entity("commands", as_command_logs(deletes))
    return deletes.drop("seq")


def _read_category_edges(spark: SparkSession, source: str) -> DataFrame:
    return hierarchy.category_edges(read_table(spark, source, "category_changelog"))
