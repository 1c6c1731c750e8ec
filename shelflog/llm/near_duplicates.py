"""Near-duplicate document clustering using MinHash LSH banding and odd sketch filtering.

1. Documents with identical shingle sets are collapsed to one representative, the minimum id.
2. Representatives that share a band join a candidate group (the ``circle`` column), keyed by the
   minimum id in that band's bucket.
3. Each group is split into tiles of bounded size. Odd sketches filter out documents with no
   similar candidate in their tile. Texts are fetched only for the rest, to verify matches.
4. A multi-tile group may still have nodes outside its largest component. Those with too many
   private shingles cannot match anything and are pruned. The others are compared with the rest
   of the group in a second round of tiles, so that no match is missed.

A tile emits fewer edges than it has rows, so the cost is linear for a large group of duplicates,
and for many different texts that share one passage. Only the nodes left in step 4 cost more.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    zeroifnull,
)

from shelflog.llm.columns import PassthroughColumns, document_key, join_decisions
from shelflog.llm.minhash import SIGNATURE_SCHEMA, MinHashSimilarity
from shelflog.llm.private_shingles import count_private_shingles
from shelflog.operators.graph import connected_components
from shelflog.operators.joins import lookup_join, salted_join
from shelflog.runtime import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    materialize_if_expensive,
)

BLOCK_ROWS = 512

_TILE_KEY = ["circle", "block", "other_block"]
# When sizing blocks, a document counts as one row per this many shingles, and at least one row.
_SHINGLES_PER_ROW = 512


def find_near_duplicates(
    docs: DataFrame,
    similarity: MinHashSimilarity = MinHashSimilarity(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the cluster's minimum ``doc_id``) and ``kept``.

    Ids must be integers. Texts are tokenized on ASCII whitespace, with A to Z lowercased. Clusters
    are the connected components of the matches, each verified on the full sets of shingle hashes.
    ``block_rows`` limits the tile size, not the result.

    Null, empty and blank texts never match. Neither does a row with a null id, which is kept with
    a null component. Duplicate rows are all returned with identical results. An id that is the
    minimum for several different texts merges their clusters. Empty input gives an empty result.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    clusters = _cluster_documents(passthrough.rows, similarity, block_rows)
    return passthrough.restore(
        join_decisions(passthrough.rows, document_key("text"), clusters, "inner"),
        n_shingles=col("n_shingles"),
        component_id=col("component"),
        kept=col("doc_id").eqNullSafe(col("component")),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: MinHashSimilarity = MinHashSimilarity()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, deduplicated and with the input schema."""
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    clusters = _cluster_documents(passthrough.rows, similarity)
    is_kept = col("document.doc_id").eqNullSafe(col("component")).alias("kept")
    duplicates = clusters.select("document", "rows", is_kept).where(
        "NOT kept OR rows > 1"
    )
    duplicates, kept_duplicate_count = materialize_with_count(duplicates, col("kept"))
    to_drop = duplicates.where("NOT kept")
    retained = join_decisions(
        passthrough.rows, document_key("text"), to_drop, "left_anti"
    )
    return passthrough.restore(
        retained.dropDuplicates(["document"]) if kept_duplicate_count else retained
    )


def _cluster_documents(
    docs: DataFrame, similarity: MinHashSimilarity, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return ``n_shingles``, ``component`` and the row count (``rows``) per distinct ``document``."""

    def compute_signatures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return similarity.signatures(batches)

    node = col("doc_id").cast("long").alias("node")
    signature = arrow_udf(compute_signatures, SIGNATURE_SCHEMA)("text").alias(
        "signature"
    )
    signatures = docs.select(document_key("text").alias("document"), node, signature)
    initial_components = _init_components(
        materialize(signatures.select("document", "node", "signature.*"))
    )
    representatives = initial_components.where("node = component AND n_shingles > 0")
    sketches = representatives.select("node", "sketch")

    is_split = col("blocks") > 1
    members, split_metrics = materialize_with_metrics(
        _build_candidate_groups(representatives, block_rows),
        shingles=F.sum(when(is_split, col("n_shingles"))),
    )
    tiles = _filter_by_sketch(_single_block_tiles(members), sketches, similarity)
    split_rows = members.where(is_split)
    candidate_nodes = tiles.select("node").union(split_rows.select("node"))
    texts = materialize(
        docs.select(node, "text").join(
            candidate_nodes.hint("merge"), "node", "left_semi"
        )
    )

    block_merges = materialize(_confirmed_merges(tiles, texts, similarity))
    clustered = _apply_merges(
        initial_components.select("document", "node", "n_shingles", "component"),
        block_merges,
    )
    if total_shingles := split_metrics["shingles"]:
        eligible = _apply_merges(
            _filter_by_shingle_overlap(split_rows, texts, similarity, total_shingles),
            block_merges,
        )
        tiles = _filter_by_sketch(
            _block_pair_tiles(materialize(eligible)), sketches, similarity
        )
        clustered = _apply_merges(
            clustered, _confirmed_merges(tiles, texts, similarity)
        )
    return clustered.groupBy("document", "n_shingles", "component").agg(
        count("*").alias("rows")
    )


def _init_components(signatures: DataFrame) -> DataFrame:
    """Initialize each row's ``component`` to the minimum node with the same shingle set."""
    shingle_set_key = ["set_sum", "set_check"]
    duplicate_sets = (
        signatures.where("n_shingles > 0")
        .groupBy(shingle_set_key)
        .agg(F.min("node").alias("least"), F.max("node").alias("greatest"))
        .where("least < greatest")
    )
    joined = lookup_join(
        signatures, duplicate_sets.drop("greatest"), shingle_set_key, "node", "left"
    )
    component = when(col("node").isNotNull(), coalesce("least", "node"))
    return materialize_if_expensive(
        joined.withColumn("component", component).drop("least", *shingle_set_key)
    )


def _build_candidate_groups(representatives: DataFrame, block_rows: int) -> DataFrame:
    """Return each group's nodes, with their ``share`` of a block and the group's block count."""
    block_share = greatest(col("n_shingles") / _SHINGLES_PER_ROW, lit(1.0)) / block_rows
    bands = representatives.select("node", "n_shingles", explode("bands").alias("band"))
    buckets = (
        bands.groupBy("band")
        .agg(F.min("node").alias("circle"), F.max("node").alias("greatest"))
        .where("circle < greatest")
    )
    bucketed = salted_join(
        bands, materialize(buckets.drop("greatest")), ["band"], "node"
    )
    members = materialize(bucketed.select("circle", "node", "n_shingles").distinct())
    members = members.withColumn("share", least(block_share, lit(0.5)))
    group_sizes = members.groupBy("circle").agg(
        _block_count(F.sum("share")).alias("blocks"),
        F.min("n_shingles").alias("least_shingles"),
    )
    with_sizes = lookup_join(
        members,
        materialize(group_sizes.where("blocks > 1")),
        ["circle"],
        "node",
        "left",
    )
    return with_sizes.withColumns(
        {"blocks": coalesce("blocks", lit(1)), "component": col("node")}
    )


def _single_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, replicating each group's minimum node to connect its blocks."""
    all_blocks = sequence(lit(0), col("blocks") - 1)
    assigned_block = array(_assign_block(col("blocks")))
    blocks = when(col("node") == col("circle"), all_blocks).otherwise(assigned_block)
    return members.withColumn("block", explode(blocks)).withColumn(
        "other_block", col("block")
    )


def _filter_by_shingle_overlap(
    members: DataFrame,
    texts: DataFrame,
    similarity: MinHashSimilarity,
    total_shingles: int,
) -> DataFrame:
    """Keep the members whose upper bound on Jaccard similarity reaches the threshold."""
    nodes = members.select("node").distinct()
    member_texts = lookup_join(texts, nodes, ["node"], "node", "left_semi")
    with_counts = members.join(
        count_private_shingles(member_texts, similarity, total_shingles), "node", "left"
    )
    max_intersection = col("n_shingles") - zeroifnull("private")
    min_union = col("n_shingles") + greatest(
        col("least_shingles") - max_intersection, lit(0)
    )
    threshold = similarity.exact_threshold
    return with_counts.where(
        max_intersection * threshold.denominator >= min_union * threshold.numerator
    )


def _block_pair_tiles(members: DataFrame) -> DataFrame:
    """Build cross-block tiles for the nodes outside each group's largest component.

    Their blocks are numbered first, and each is paired with every other block in the group.
    """
    components = members.groupBy("circle", "component").agg(
        F.sum("share").alias("share")
    )
    groups = components.groupBy("circle").agg(
        F.max(struct("share", "component"))["component"].alias("largest"),
        _block_count(F.max("share")).alias("largest_blocks"),
        _block_count(F.sum("share") - F.max("share")).alias("stray_blocks"),
    )
    unresolved_groups = materialize(groups.where("stray_blocks > 0"))
    is_unmerged = col("component") != col("largest")
    n_blocks = col("stray_blocks")
    block_id = when(is_unmerged, _assign_block(n_blocks)).otherwise(
        n_blocks + _assign_block(col("largest_blocks"))
    )
    n_partners = when(is_unmerged, n_blocks + col("largest_blocks")).otherwise(n_blocks)
    return (
        lookup_join(members, unresolved_groups, ["circle"], "node")
        .withColumn("own", block_id)
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .where("own <> partner")
        .withColumn("block", least("own", "partner"))
        .withColumn("other_block", greatest("own", "partner"))
    )


def _filter_by_sketch(
    tiles: DataFrame, sketches: DataFrame, similarity: MinHashSimilarity
) -> DataFrame:
    """Keep the nodes in each tile whose odd sketch is close to one from another component."""

    def filter_tile(tile: pa.Table) -> pa.Table:
        return similarity.screen(tile)

    with_sketches = tiles.select(*_TILE_KEY, "node", "component").join(
        sketches.hint("merge"), "node"
    )
    return materialize(
        _group_by_tile(with_sketches).applyInArrow(filter_tile, with_sketches.schema)
    )


def _confirmed_merges(
    tiles: DataFrame, texts: DataFrame, similarity: MinHashSimilarity
) -> DataFrame:
    """Verify matches per tile and map each old component (``node``) to its merged ``component``."""

    def verify_matches(tile: pa.Table) -> pa.Table:
        return similarity.confirm(tile)

    with_texts = tiles.join(texts.hint("merge"), "node")
    edges = _group_by_tile(with_texts).applyInArrow(
        verify_matches, "source long, target long"
    )
    return connected_components(edges).drop("size")


def _group_by_tile(df: DataFrame) -> GroupedData:
    # Deduplicate so repeated input rows do not inflate a tile. This reuses the tile key shuffle.
    return df.repartition(*_TILE_KEY).distinct().groupBy(_TILE_KEY)


def _apply_merges(df: DataFrame, merges: DataFrame) -> DataFrame:
    """Replace each row's ``component`` with the one it was merged into, if any."""
    component_mapping = merges.selectExpr("node AS component", "component AS merged")
    joined = lookup_join(df, component_mapping, ["component"], "node", "left")
    return joined.withColumn("component", coalesce("merged", "component")).drop(
        "merged"
    )


def _block_count(total_share: Column) -> Column:
    return ceil(total_share).cast("int")


def _assign_block(n_blocks: Column) -> Column:
    return pmod(F.hash("circle", "node"), n_blocks)
