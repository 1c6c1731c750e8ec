"""Exact similarity joins on names, using equi-joins on signatures to avoid comparing all pairs."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    array_remove,
    array_union,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    expr,
    isnotnull,
    length,
    lower,
    sort_array,
    struct,
    try_divide,
    when,
)

from shelflog.functions.keys import brand_key
from shelflog.functions.text import fingerprint, normal_form, word_set
from shelflog.model import union_all
from shelflog.operators.changelog import live_keys, live_values
from shelflog.operators.joins import lookup_join
from shelflog.runtime import (
    repartition_for_parallelism,
    materialize,
    materialize_if_expensive,
)

# Single-edit signature types. A substitution is encoded as its 1-based position.
_SAME, _KEY_LONGER, _NAME_LONGER = 0, -1, -2
_SIGNATURE = ("kind", "digest")


def find_spelling_variants(
    brand_changelog: DataFrame, product_changelog: DataFrame
) -> DataFrame:
    """Find live brands that share a `normal_form`, preferring the one with the most live products."""
    live_products = live_values(product_changelog, brand_key=brand_key("payload.brand"))
    product_counts = live_products.groupBy("brand_key").agg(
        count("*").alias("products")
    )
    brands = live_keys(brand_changelog, "brand_key")
    brands = brands.withColumn("normal_form", normal_form("brand_key"))
    brands = materialize(
        brands.join(product_counts, "brand_key", "left").fillna({"products": 0})
    )
    groups = brands.groupBy("normal_form").agg(
        count("*").alias("spellings"),
        F.min(struct(-col("products"), "brand_key"))["brand_key"].alias(
            "preferred_key"
        ),
    )
    variants = lookup_join(
        brands, groups.where("spellings > 1"), ["normal_form"], "brand_key"
    )
    return variants.select("brand_key", "normal_form", "products", "preferred_key")


def suggest_typo_corrections(
    commands: DataFrame, brand_changelog: DataFrame
) -> DataFrame:
    """Match each unknown brand name to live brands within edit distance 1, ignoring case.

    Two strings are one edit apart if they match after deleting a character from one, or the
    character at the same position from both. The remaining text and the edit type form a
    signature. Such a pair shares exactly one signature, so brands can be counted per signature
    before the join, without generating name-candidate pairs.
    """
    brand_keys = materialize(live_keys(brand_changelog, "text"))
    name_counts = (
        commands.groupBy(col("payload.brand.name").alias("text"))
        .count()
        .where("text <> ''")
    )
    unknown_names = name_counts.join(brand_keys, "text", "left_anti")
    name_signatures = materialize(
        _with_edit_signatures(unknown_names, shortened=_NAME_LONGER, whole=_KEY_LONGER)
    )
    brand_signatures = _with_edit_signatures(
        brand_keys, shortened=_KEY_LONGER, whole=_NAME_LONGER
    )
    brands_per_signature = (
        lookup_join(
            brand_signatures,
            name_signatures.select(*_SIGNATURE),
            _SIGNATURE,
            "text",
            "left_semi",
        )
        .groupBy(*_SIGNATURE)
        .agg(count("*").alias("keys"), F.min("text").alias("first_key"))
    )
    is_exact_match = col("kind") == _SAME
    # An exact match also matches as a substitution at every position, so offset the overcount.
    weight = when(is_exact_match, 1 - length(lower("text"))).otherwise(1)
    match = struct((~is_exact_match).cast("int").alias("distance"), "first_key")
    return (
        lookup_join(name_signatures, brands_per_signature, _SIGNATURE, "text", "left")
        .groupBy("text", "count")
        .agg(
            F.sum(col("keys") * weight).alias("candidates"),
            F.min(when(isnotnull("keys"), match)).alias("best"),
        )
        .selectExpr(
            "text AS sent_name",
            "count AS commands",
            "coalesce(candidates, 0) AS candidates",
            "best.first_key AS suggested_key",
            "best.distance",
        )
    )


def find_similar_names(changelog: DataFrame, threshold: Fraction) -> DataFrame:
    """Find all pairs of live products with the same brand and similar names.

    Names are similar if the Jaccard similarity of their word sets is at least ``threshold``.
    """
    names = live_values(
        changelog, block=brand_key("payload.brand"), name=col("payload.name")
    )
    tokenized = names.select("record_key", "block", word_set("name").alias("words"))
    product_sets = materialize(tokenized.withColumn("set_id", set_id())).where(
        F.size("words") > 0
    )
    word_sets = materialize_if_expensive(
        product_sets.groupBy("set_id", "block", "words").count()
    )
    exact_matches = word_sets.where("count > 1").selectExpr(
        "set_id AS left_id", "set_id AS right_id", "1D AS similarity"
    )
    set_pairs = union_all(
        exact_matches, find_similar_sets(word_sets.drop("count"), threshold)
    )

    left = product_sets.selectExpr(
        "set_id AS left_id", "record_key AS one", "block AS brand_key"
    )
    right = product_sets.selectExpr("set_id AS right_id", "record_key AS other")
    left_matches = lookup_join(left, set_pairs, ["left_id"], "one")
    return (
        lookup_join(left_matches, right, ["right_id"], "one")
        .where("left_id <> right_id OR one < other")
        .selectExpr(
            "least(one, other) AS left_key",
            "greatest(one, other) AS right_key",
            "brand_key",
            "similarity",
        )
    )


def set_id() -> Column:
    """Return the `fingerprint` of a row's ``block`` and sorted ``words``."""
    return fingerprint(col("block"), col("words"))


def jaccard(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity of two word sets, or null if both are empty."""
    return try_divide(
        F.size(array_intersect(left, right)), F.size(array_union(left, right))
    )


def find_similar_sets(word_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``left_id``, ``right_id`` and ``similarity`` for distinct similar sets in each block.

    ``word_sets`` has ``set_id``, ``block`` and ``words``. Small sets are similar only if one is
    the other plus one word, so they are looked up directly, with no false positives. Large sets
    use prefix filtering (Chaudhuri, Ganti and Kaushik, 2006; Xiao et al., 2008).
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1")
    size = F.size("words")
    min_size_for_deletion = math.ceil(1 / (1 - threshold))
    min_size_for_substitution = math.ceil((1 + threshold) / (1 - threshold))

    deletion_variants = (
        word_sets.where(
            size.between(min_size_for_deletion, min_size_for_substitution - 1)
        )
        .withColumns({"left_id": col("set_id"), "similarity": (size - 1) / size})
        .withColumn("word", explode("words"))
        .withColumn("words", array_remove("words", col("word")))
        .select("left_id", set_id().alias("right_id"), "similarity")
    )
    existing_ids = word_sets.selectExpr("set_id AS right_id")
    small_set_pairs = lookup_join(
        deletion_variants, existing_ids, ["right_id"], "left_id", "left_semi"
    )

    large_sets = word_sets.where(
        size >= math.ceil(threshold * min_size_for_substitution)
    )
    candidates = generate_candidate_set_pairs(
        large_sets, threshold, min_size_for_substitution
    ).distinct()
    for side, other_side in (("left", "right"), ("right", "left")):
        words = large_sets.selectExpr(f"set_id AS {side}_id", f"words AS {side}_words")
        candidates = lookup_join(candidates, words, [f"{side}_id"], f"{other_side}_id")
    similarity = jaccard("left_words", "right_words").alias("similarity")
    large_set_pairs = candidates.select("left_id", "right_id", similarity)
    return union_all(
        small_set_pairs, large_set_pairs.where(col("similarity") >= float(threshold))
    )


def generate_candidate_set_pairs(
    word_sets: DataFrame, threshold: Fraction, min_larger_size: int
) -> DataFrame:
    """Generate candidate set pairs, with one row per word pair shared by their prefixes.

    ``left_id`` is the larger set and ``right_id`` the smaller. With words sorted rarest first,
    extending the standard prefix by one word guarantees that similar sets share two prefix words
    (Wang, Li and Feng, 2012). Two words rarely co-occur by chance, which limits false positives.
    """
    sorted_sets = materialize_if_expensive(_sort_words_by_frequency(word_sets))
    size = F.size("words")

    def explode_prefix_pairs(
        df: DataFrame, prefix_fraction: Fraction, side: str
    ) -> DataFrame:
        # Append an empty string as every set's most frequent word, so any overlap yields a pair.
        prefix = F.slice(
            array_append("words", ""), 1, _word_count_fraction(prefix_fraction) + 2
        )
        keys = "block", struct(size.alias("size"), "set_id").alias(side)
        return (
            df.select(*keys, prefix.alias("rare"))
            .selectExpr("*", "posexplode(rare) AS (rarity, word)")
            .selectExpr(
                "block", side, "word", "explode(slice(rare, 1, rarity)) AS rarer_word"
            )
        )

    larger = explode_prefix_pairs(
        sorted_sets.where(size >= min_larger_size), 1 - threshold, "larger"
    )
    # The smaller set of a pair shares a higher fraction of its words, so a shorter prefix suffices.
    smaller = explode_prefix_pairs(
        sorted_sets, (1 - threshold) / (1 + threshold), "smaller"
    )
    return (
        lookup_join(larger, smaller, ["block", "word", "rarer_word"], "larger")
        .where(col("smaller") < col("larger"))
        .where(col("smaller.size") / col("larger.size") >= float(threshold))
        .selectExpr("larger.set_id AS left_id", "smaller.set_id AS right_id")
    )


def _sort_words_by_frequency(word_sets: DataFrame) -> DataFrame:
    """Sort each set's ``words`` by ascending document frequency within its block."""
    words = word_sets.select("set_id", "block", explode("words").alias("word"))
    frequencies = words.groupBy("block", "word").count()
    words_with_frequency = lookup_join(words, frequencies, ["block", "word"], "set_id")
    return words_with_frequency.groupBy("set_id", "block").agg(
        sort_array(collect_list(struct("count", "word")))["word"].alias("words")
    )


def _word_count_fraction(fraction: Fraction) -> Column:
    """Return ``floor(size(words) * fraction)`` using exact integer arithmetic."""
    return expr(f"int(size(words) * {fraction.numerator}L div {fraction.denominator})")


def _with_edit_signatures(df: DataFrame, shortened: int, whole: int) -> DataFrame:
    """Add ``kind`` and ``digest`` for the lowercased ``text`` and each single-character deletion.

    Deleting any character in a run of repeats gives the same string, so only the first counts as
    a deletion.
    """
    lowercased = repartition_for_parallelism(df, "text").withColumn(
        "lower", lower("text")
    )
    positions = lowercased.selectExpr(
        "*", "explode_outer(sequence(0, length(lower))) AS at"
    )
    is_run_start = "at = 1 OR substr(lower, at, 1) <> substr(lower, at - 1, 1)"
    edit_types = expr(
        f"CASE WHEN at = 0 THEN array({_SAME}, {whole})"
        f" WHEN {is_run_start} THEN array(at, {shortened}) ELSE array(at) END"
    )
    remaining_text = expr("if(at = 0, lower, overlay(lower, '', at, 1))")
    hashed = positions.withColumn("digest", fingerprint(remaining_text))
    return hashed.select(*df.columns, explode_outer(edit_types).alias("kind"), "digest")
