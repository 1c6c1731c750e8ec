"""Mix sources according to target weights, measured in words.

Each source's documents are concatenated in a seeded random order and repeated until its target is
reached. That stream is split into fixed-size blocks, which gives the source an exact block quota.
A splitting tree allocates the quotas across the output shards. Each shard takes a disjoint range
from a permutation of every source's blocks, then shuffles its documents locally.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from shelflog.llm.columns import (
    PassthroughColumns,
    nested_literal,
    document_key,
    join_decisions,
    integer_divide,
    seeded_uniform,
    text_or_empty,
    word_count,
)
from shelflog.llm.ranking import with_exclusive_prefix_sum
from shelflog.llm.splitting_tree import allocate_quotas
from shelflog.operators.joins import lookup_join
from shelflog.operators.ordered import number_rows
from shelflog.runtime import materialize, materialize_with_metrics
from shelflog.settings import shuffle_partitions

Weights = Mapping[str | None, float] | Sequence[float]

_MIN_SHARDS = 8
_SHARD_WORDS = 4_000_000
# A prime larger than any quota, so this stride visits each block of a source exactly once.
_STRIDE = 2_654_435_761


@dataclass(frozen=True)
class MixturePlan:
    """A sampling plan: the documents in a mixture, their repetitions and their shard assignments.

    ``documents`` has the columns ``document`` (a key whose first field is ``doc_id``), ``source``,
    ``size`` and ``rows`` (the number of identical rows), plus the source's ``source_size`` and
    ``target``. ``draws`` has ``document``, ``size``, ``epoch`` and ``shard``, with one row for each
    time a document is sampled.
    """

    documents: DataFrame
    draws: DataFrame
    shards: int
    _input: PassthroughColumns
    _seed: int

    def rows(self) -> DataFrame:
        """Return the mixture with ``epoch`` and ``shard``, each shard contiguous and shuffled."""
        join_key = document_key("source", "text")
        sampled = join_decisions(
            self._input.rows, join_key, self.draws.drop("size"), "inner"
        )
        n_partitions = min(self.shards, shuffle_partitions(sampled.sparkSession))
        sort_key = seeded_uniform(self._seed, "epoch", "document")
        shuffled = sampled.repartitionById(n_partitions, "shard").sortWithinPartitions(
            "shard", sort_key
        )
        return self._input.restore(shuffled, epoch=col("epoch"), shard=col("shard"))


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_epochs: float = 2.0,
    shards: int | None = None,
    block_words: int = 16_384,
    seed: int = 0,
) -> MixturePlan:
    """Plan a mixture of ``volume`` times the corpus word count, allocated to sources by weight.

    ``weights`` is either a mapping from source to weight (0 if omitted) or a sequence that is
    cycled over the sources in code point order, nulls last. Each target is capped at ``max_epochs``
    times the source size, and the excess is redistributed to the other sources by weight. Each
    source's sampled size is within half a document of its target. The default number of ``shards``
    scales with the output size. The result depends on the data and ``seed``, not on partitioning.
    The number of sources is unlimited.

    A null source is treated as a separate source, and a null ``doc_id`` as a regular ID. Null,
    empty and blank texts have size 0 and are never sampled. Texts are never split. Rows with the
    same ID, source and text are all counted and sampled together. Empty input gives an empty
    mixture.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, volume, max_epochs) < 0:
        raise ValueError(
            "a mixture needs weights, and neither they nor its limits may be negative"
        )
    if block_words < 1 or (shards is not None and shards < 1):
        raise ValueError("block_words and shards must be at least 1")
    passthrough = PassthroughColumns(docs, "doc_id", "source", "text")
    sizes = materialize(_document_sizes(passthrough.rows))
    sources, totals = materialize_with_metrics(
        _compute_source_targets(sizes, weights, volume, max_epochs),
        words=coalesce(F.sum(ceil("target")), lit(0)),
    )
    if totals["words"] >= block_words * (_STRIDE - 1):
        raise ValueError("too many blocks; raise block_words")
    shards = shards or max(_MIN_SHARDS, math.ceil(totals["words"] / _SHARD_WORDS))

    sources = sources.withColumn("quota", ceil(col("target") / block_words))
    documents = lookup_join(sizes, sources, ["stratum"], "document")
    doc_epochs = _expand_epochs(documents, block_words, seed)
    draws = lookup_join(
        doc_epochs,
        _assign_blocks_to_shards(sources, shards, seed),
        ["source_no", "block"],
        "document",
    )
    return MixturePlan(
        documents.select(
            "document", "stratum.source", "size", "rows", "source_size", "target"
        ),
        draws.select("document", "size", "epoch", "shard"),
        shards,
        passthrough,
        seed,
    )


def _document_sizes(docs: DataFrame) -> DataFrame:
    sizes = docs.select(
        document_key("source", "text").alias("document"),
        struct(col("source").alias("source")).alias("stratum"),
        word_count(text_or_empty()).alias("size"),
    )
    row_counts = sizes.groupBy(sizes.columns).agg(count("*").alias("rows"))
    return row_counts.withColumn("words", col("size") * col("rows"))


def _compute_source_targets(
    sizes: DataFrame, weights: Weights, volume: float, max_epochs: float
) -> DataFrame:
    """Compute each source's index, size and target word count.

    Iteratively raise the rate (words per unit of weight) until no more sources reach their cap.
    """
    totals = sizes.groupBy("stratum").agg(F.sum("words").alias("source_size"))
    numbered = number_rows(
        totals, "source_no", [asc_nulls_last("stratum.source")], start=0
    )
    sources = numbered.withColumn("weight", _source_weight(weights))
    max_words = col("source_size") * float(max_epochs)
    rate, n_capped = 0.0, -1
    while True:
        is_capped = col("weight") * rate > max_words
        # Cast to decimal so the sum does not depend on aggregation order.
        uncapped_weight = when(~is_capped, col("weight").cast("decimal(38, 18)"))
        stats = sources.agg(
            count_if(is_capped).alias("limited"),
            F.sum("source_size").alias("words"),
            F.sum(when(is_capped, col("source_size")).otherwise(0)).alias(
                "limited_words"
            ),
            F.sum(uncapped_weight).alias("open_weight"),
        ).first()
        if stats.limited <= n_capped or not stats.open_weight:
            return sources.withColumn("target", least(col("weight") * rate, max_words))
        n_capped = stats.limited
        rate = (volume * stats.words - max_epochs * stats.limited_words) / float(
            stats.open_weight
        )


def _source_weight(weights: Weights) -> Column:
    if not isinstance(weights, Mapping):
        weight_idx = (col("source_no") % len(weights)).cast("int")
        return nested_literal(list(weights), "array<double>")[weight_idx]
    source = col("stratum.source")
    weight_map = nested_literal(
        {k: v for k, v in weights.items() if k is not None}, "map<string, double>"
    )
    null_source_weight = when(source.isNull(), float(weights.get(None, 0)))
    return coalesce(try_element_at(weight_map, source), null_source_weight, lit(0.0))


def _expand_epochs(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Explode documents into one row per ``epoch`` and assign each row a ``block``.

    A document is included in an epoch if its midpoint falls within the source's target.
    """
    shuffled = documents.where("size > 0").withColumn(
        "draw", seeded_uniform(seed, "document")
    )
    order_by = ["draw", "document"]
    with_offsets = with_exclusive_prefix_sum(
        shuffled, "offset", col("words"), ["source_no"], order_by
    )
    n_epochs = expr("int(ceil((target - offset - words / 2) / source_size))")
    doc_epochs = with_offsets.where(n_epochs > 0).withColumn(
        "epoch", explode(sequence(lit(0), n_epochs - 1))
    )
    return doc_epochs.withColumn(
        "block", integer_divide(expr("epoch * source_size + offset"), block_words)
    )


def _assign_blocks_to_shards(sources: DataFrame, shards: int, seed: int) -> DataFrame:
    """Assign each ``block`` of each source to a ``shard``."""
    shard_slots = allocate_quotas(sources, shards, seed).withColumn(
        "turn", explode(sequence("first", col("first") + col("blocks") - 1))
    )
    shift = pmod(xxhash64(lit(seed), "source_no"), "quota")
    block = (col("turn") * _STRIDE + shift) % col("quota")
    return shard_slots.select(
        "source_no", block.alias("block"), col("shard").cast("int")
    )
