"""Allocate each source's blocks to shards using a tree of multivariate hypergeometric samples.

A node holds a range of shards and a block count per source. It is split in two by sampling,
without replacement, exactly enough blocks to fill its left half. The leaves have the same
distribution as a global shuffle of all blocks cut into equal shards, but only counts are
processed, and the nodes at each level are independent rows.

Because a node stores one count per source, the number of sources per tree is capped and additional
sources go into separate trees. A tree's capacity in each shard is found by numbering all blocks
consecutively across trees and assigning them round-robin, so shards stay balanced for any number
of trees.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    ceil,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from shelflog.llm.columns import let, integer_divide, seeded_uniform

SOURCES_PER_TREE = 16_384

# Outcomes more than this many standard deviations from the mean have negligible probability.
_MAX_STDDEVS = 10
_LEVELS_PER_SHUFFLE = 6
_SOURCES_PER_RUN = 256
_NODE_FIELDS = ("shard", "shards", "quotas", "firsts")


def allocate_quotas(
    sources: DataFrame,
    num_shards: int,
    seed: int,
    sources_per_tree: int = SOURCES_PER_TREE,
) -> DataFrame:
    """Distribute each source's ``quota`` of blocks across shards.

    ``source_no`` must be contiguous from 0. Returns ``source_no``, ``quota``, ``shard`` and the
    range of the source's draws assigned to that shard, as offset ``first`` and length ``blocks``.
    The ranges are disjoint and sum to the quota, and shard totals differ by at most one block.
    """
    parallelism = sources.sparkSession.sparkContext.defaultParallelism
    nodes = _build_trees(sources, sources_per_tree).select(
        "tree",
        lit(0).cast("long").alias("shard"),
        lit(num_shards).cast("long").alias("shards"),
        "tree.quotas",
        transform("tree.quotas", lambda quota: quota * 0).alias("firsts"),
    )
    for level in range(1, (num_shards - 1).bit_length() + 1):
        unsplit = array(struct(*_NODE_FIELDS))
        children = when(col("shards") > 1, _split_node(num_shards, seed)).otherwise(
            unsplit
        )
        nodes = nodes.select("tree", inline(children))
        if level % _LEVELS_PER_SHUFFLE == 0:
            nodes = nodes.repartition(parallelism, "tree.first_source", "shard")
    leaves = nodes.select(
        "tree", "shard", "firsts", posexplode("quotas").alias("at", "blocks")
    )
    return leaves.where("blocks > 0").selectExpr(
        "tree.first_source + at AS source_no",
        "tree.quotas[at] AS quota",
        "shard",
        "firsts[at] AS first",
        "blocks",
    )


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of a ``population``'s ``successes`` appear in ``draws`` without replacement.

    Iterates over the possible outcomes using the ratio of consecutive probabilities, and selects
    one with the Gumbel-max trick.
    """
    success_rate = successes / greatest(population, lit(1))
    margin = _MAX_STDDEVS * (sqrt(draws * success_rate * (1 - success_rate)) + 1)
    lower = greatest(
        lit(0), draws + successes - population, floor(draws * success_rate - margin)
    )
    upper = least(successes, draws, ceil(draws * success_rate + margin))

    def gumbel_noise(outcome: Column) -> Column:
        return -log(-log(seeded_uniform(0, seed, outcome)))

    def make_state(log_prob: Column, best: Column) -> Column:
        return struct(log_prob.alias("log_chance"), best.alias("best"))

    def score_outcome(log_prob: Column, outcome: Column) -> Column:
        return struct(
            (log_prob + gumbel_noise(outcome)).alias("score"), outcome.alias("outcome")
        )

    def step(acc: Column, outcome: Column) -> Column:
        log_numerator = log(successes - outcome + 1) + log(draws - outcome + 1)
        log_denominator = log(outcome) + log(population - successes - draws + outcome)
        log_prob = acc["log_chance"] + log_numerator - log_denominator
        return make_state(
            log_prob, greatest(acc["best"], score_outcome(log_prob, outcome))
        )

    initial_state = make_state(lit(0.0), score_outcome(lit(0.0), lower))
    sample = aggregate(sequence(lower + 1, upper), initial_state, step)["best"][
        "outcome"
    ]
    return when(lower < upper, sample).otherwise(lower)


def _build_trees(sources: DataFrame, sources_per_tree: int) -> DataFrame:
    """Return one ``tree`` struct per tree, with ``first_source``, ``quotas`` and its block range."""
    first_source = col("source_no") - col("source_no") % sources_per_tree
    grouped = sources.groupBy(first_source.alias("first_source"))
    sorted_sources = sort_array(collect_list(struct("source_no", "quota")))
    # This unpartitioned window only processes one total per tree.
    end = F.sum("total").over(Window.orderBy("first_source"))
    ranges = grouped.agg(F.sum("quota").alias("total")).select(
        "first_source", (end - col("total")).alias("start"), end.alias("end")
    )
    trees = grouped.agg(sorted_sources["quota"].alias("quotas")).join(
        ranges.hint("merge"), "first_source"
    )
    return trees.select(struct(*trees.columns).alias("tree"))


def _split_node(total_shards: int, seed: int) -> Column:
    """Split a node into an array of its two children."""
    shard, num_shards, quotas, offsets = map(col, _NODE_FIELDS)
    half = integer_divide(num_shards, 2)

    def make_node(*fields: Column) -> Column:
        return struct(*map(Column.alias, fields, _NODE_FIELDS))

    def count_left_blocks(num_blocks: Column) -> Column:
        """Count the blocks the left half receives in a round-robin assignment over all shards."""
        remainder = least(greatest(num_blocks % total_shards - shard, lit(0)), half)
        return integer_divide(num_blocks, total_shards) * half + remainder

    def make_children(left: Column) -> Column:
        right = zip_with(quotas, left, lambda quota, left_quota: quota - left_quota)
        right_offsets = zip_with(
            offsets, left, lambda offset, left_quota: offset + left_quota
        )
        return array(
            make_node(shard, half, left, offsets),
            make_node(shard + half, num_shards - half, right, right_offsets),
        )

    node_seed = xxhash64(lit(seed), "tree.first_source", shard, num_shards)
    left_capacity = count_left_blocks(col("tree.end")) - count_left_blocks(
        col("tree.start")
    )
    return let(
        _sample_multivariate_chunked(quotas, left_capacity, node_seed), make_children
    )


def _sample_multivariate_chunked(counts: Column, draws: Column, seed: Column) -> Column:
    """Draw a multivariate hypergeometric sample across chunks of counts, then within each chunk.

    Sequential sampling copies its result at every step, so it is only cheap for short arrays.
    Deep in the tree, most chunks receive no draws and are skipped.
    """

    def get_chunk(start: Column) -> Column:
        return F.slice(counts, start + 1, _SOURCES_PER_RUN)

    def sample_chunks(chunks: Column) -> Column:
        def sample_within(chunk_draws: Column, index: Column) -> Column:
            zeros = array_repeat(chunk_draws, size(chunks[index]))
            sample = _sample_multivariate_sequential(
                chunks[index], chunk_draws, xxhash64(seed, lit("run"), index)
            )
            return when(chunk_draws == 0, zeros).otherwise(sample)

        return flatten(
            transform(
                _sample_multivariate_sequential(
                    transform(chunks, _array_sum), draws, seed
                ),
                sample_within,
            )
        )

    starts = sequence(lit(0), size(counts), lit(_SOURCES_PER_RUN))
    return let(transform(starts, get_chunk), sample_chunks)


def _sample_multivariate_sequential(
    counts: Column, draws: Column, seed: Column
) -> Column:
    """Draw a multivariate hypergeometric sample as one conditional univariate sample per count."""

    def make_state(population: Column, draws: Column, samples: Column) -> Column:
        return struct(
            population.alias("population"), draws.alias("draws"), samples.alias("taken")
        )

    def step(acc: Column, count: Column) -> Column:
        population = acc["population"]
        draws = acc["draws"]
        samples = acc["taken"]
        return let(
            sample_hypergeometric(
                population, count, draws, xxhash64(seed, size(samples))
            ),
            lambda drawn: make_state(
                population - count, draws - drawn, concat(samples, array(drawn))
            ),
        )

    initial_state = make_state(_array_sum(counts), draws, array().cast("array<long>"))
    return aggregate(counts, initial_state, step)["taken"]


def _array_sum(counts: Column) -> Column:
    return aggregate(counts, lit(0).cast("long"), lambda total, count: total + count)
