"""Entity resolution: identify live products that represent the same real-world article.

Products with the same name tokens and the same normalized brand form a listing. Two listings
are a candidate pair if their names are similar, or if a product in one previously had the name
and brand of the other. A logistic regression scores the candidates. It needs no manual labels:
renames in the changelog provide positive examples, and clearly different neighbouring listings
of the same brand provide negative ones. Editors' reviews, if given, add further labels.
"""

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    count,
    exp,
    expr,
    isnotnull,
    least,
    lit,
    max_by,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shelflog.functions.keys import brand_key, category_key, null_to_empty
from shelflog.functions.text import fingerprint, normal_form, word_set
from shelflog.model import union_all
from shelflog.operators.changelog import RECORD_KEY, live_values, select_payload_fields
from shelflog.operators.graph import connected_components
from shelflog.operators.joins import lookup_join
from shelflog.operators.ordered import adjacent_row, greatest, look_ahead, look_back
from shelflog.operators.similarity import jaccard, find_similar_sets
from shelflog.runtime import materialize

# Brand is excluded to avoid label leakage: every negative example is within a single brand.
FEATURES = ("word_overlap", "name_contained", "category", "price", "description")

_NAME_SIMILARITY_THRESHOLD = Fraction(7, 10)
# Neighbours this similar may be true matches, so they are not used as negative examples.
_LIKELY_DUPLICATE = (
    "name_contained = 1 OR word_overlap > 0.5 OR price + description = 2"
)
_HOLDOUT_FRACTION = 0.2


class Profiles(NamedTuple):
    """Inputs to matching. A ``profile`` describes one version of a product and its listing.

    ``products`` has each live product's ``record_key``, ``seq`` and ``profile``. ``listings`` has
    the ``profile`` of each listing's latest product. ``renames`` pairs a product's ``former``
    profile with its current ``profile``.
    """

    products: DataFrame
    listings: DataFrame
    renames: DataFrame


@dataclass(frozen=True)
class MatchModel:
    """A logistic model of whether two listings match, with a weight for each of `FEATURES`."""

    intercept: float
    weights: tuple[float, ...]

    def probability(self) -> Column:
        logit = sum(
            (col(f) * w for f, w in zip(FEATURES, self.weights)), lit(self.intercept)
        )
        return 1 / (1 + exp(-logit))


def build_profiles(
    product_changelog: DataFrame, brand_changelog: DataFrame
) -> Profiles:
    """Build current and pre-rename profiles for the live products that have a name."""
    rows = _live_and_former_versions(product_changelog)
    blocks = _assign_brand_blocks(product_changelog, brand_changelog)
    for profile_col in ("profile", "former"):
        rows = rows.withColumn("brand_key", null_to_empty(f"{profile_col}.brand_key"))
        rows = lookup_join(rows, blocks, ["brand_key"], "seq", "left")
        profile = (
            col(profile_col)
            .withField("block", col("block"))
            .withField("words", col("words"))
            .withField("listing", fingerprint(col("block"), col("words")))
        )
        rows = rows.withColumn("words", word_set(f"{profile_col}.name"))
        rows = rows.withColumn(profile_col, when(size("words") > 0, profile))
        rows = rows.drop("brand_key", "block", "words")

    rows = materialize(rows).where(isnotnull("profile"))
    products = rows.where("is_live").select("record_key", "seq", "profile")
    listings = products.groupBy("profile.listing").agg(
        max_by("profile", "seq").alias("profile")
    )
    renames = rows.where("former.listing <> profile.listing").select(
        "former", "profile"
    )
    return Profiles(products, materialize(listings), renames)


def get_review_labels(reviews: DataFrame, profiles: Profiles) -> DataFrame:
    """Return the latest review of each pair of live products as ``label``, with both profiles.

    A pair is ``held_out`` if any of its reviews is.
    """
    sorted_keys = least("left_key", "right_key"), F.greatest("left_key", "right_key")
    pairs = (
        reviews.where("left_key <> right_key AND same_article IS NOT NULL")
        .groupBy(sorted_keys[0].alias("one_key"), sorted_keys[1].alias("other_key"))
        .agg(
            max_by("same_article", "review_id").cast("double").alias("label"),
            expr("bool_or(held_out IS NOT FALSE) AS held_out"),
        )
    )
    for side, other_side in (("one", "other"), ("other", "one")):
        side_profiles = profiles.products.selectExpr(
            f"record_key AS {side}_key", f"profile AS {side}"
        )
        pairs = lookup_join(pairs, side_profiles, [f"{side}_key"], f"{other_side}_key")
    return materialize(pairs)


def build_training_pairs(
    profiles: Profiles, review_labels: DataFrame | None = None
) -> DataFrame:
    """Build labelled pairs and return their ``count`` by `FEATURES`, ``label`` and ``held_out``.

    The holdout is split by brand, so that no product appears in both sets. Held-out pairs in
    ``review_labels`` are excluded entirely.
    """
    positives = profiles.renames.selectExpr(
        "former AS one", "profile AS other", "1D AS label"
    )
    listings = profiles.listings.select("profile.block", "profile.name", "profile")
    negatives = (
        look_back(listings, ["block"], ["name"], before=adjacent_row("profile"))
        .where(isnotnull("before"))
        .selectExpr("before.profile AS one", "profile AS other", "0D AS label")
        .select("*", *_features())
        .where(f"NOT ({_LIKELY_DUPLICATE})")
        .drop(*FEATURES)
    )
    is_holdout_brand = pmod(xxhash64("other.block"), lit(100)) < 100 * _HOLDOUT_FRACTION
    pairs = union_all(positives, negatives)
    if review_labels is not None:
        training_reviews = review_labels.where(~col("held_out") & ~is_holdout_brand)
        pairs = union_all(pairs, training_reviews.select(pairs.columns))
    example = struct("label", is_holdout_brand.alias("held_out"), *_features()).alias(
        "example"
    )
    pair_id = fingerprint(sort_array(array("one.listing", "other.listing")))
    featurized = pairs.select(pair_id.alias("pair"), example)
    # Deduplicate by listing pair, preferring the positive label if labels conflict.
    examples = featurized.groupBy("pair").agg(F.max("example").alias("example"))
    return materialize(examples.groupBy("example").count().select("example.*", "count"))


def train(examples: DataFrame) -> MatchModel:
    """Fit a model on the training split. If either class is missing, it predicts no matches."""
    training_rows = examples.where("NOT held_out")
    if training_rows.select("label").distinct().count() < 2:
        return MatchModel(float("-inf"), (0.0,) * len(FEATURES))
    vectors = training_rows.withColumn("features", array_to_vector(array(*FEATURES)))
    model = LogisticRegression(regParam=0.01, tol=1e-4, weightCol="count").fit(vectors)
    return MatchModel(model.intercept, tuple(model.coefficients.tolist()))


def evaluate_on_holdout(
    model: MatchModel, examples: DataFrame, threshold: float
) -> DataFrame:
    """Return one row with the pair count, precision and recall for renames in held-out brands.

    Precision is only measured against clearly different neighbours; see `evaluate_against_reviews`.
    """
    is_match = (model.probability() >= threshold).cast("int")
    return (
        examples.where("held_out")
        .withColumn("matched", is_match * col("count"))
        .selectExpr(
            "coalesce(sum(count), 0) AS pairs",
            "try_divide(sum(matched * label), sum(matched)) AS precision",
            "try_divide(sum(matched * label), sum(count * label)) AS recall",
        )
    )


def evaluate_against_reviews(groups: DataFrame, review_labels: DataFrame) -> DataFrame:
    """Return one row scoring the final groups against held-out pairs from `get_review_labels`."""
    pairs = review_labels.where("held_out").select("one_key", "other_key", "label")
    for side, other_side in (("one", "other"), ("other", "one")):
        members = groups.selectExpr(
            f"record_key AS {side}_key", f"group_id AS {side}_group"
        )
        pairs = lookup_join(
            pairs, members, [f"{side}_key"], f"{other_side}_key", "left"
        )
    true_positives = "count_if(one_group = other_group AND label = 1)"
    return pairs.selectExpr(
        "count(*) AS pairs",
        f"try_divide({true_positives}, count_if(one_group = other_group)) AS precision",
        f"try_divide({true_positives}, sum(label)) AS recall",
    )


def generate_candidate_pairs(profiles: Profiles) -> DataFrame:
    """Return candidate pairs of ``source`` and ``target`` listings with their `FEATURES`."""
    token_sets = profiles.listings.selectExpr(
        "listing AS set_id", "profile.block", "profile.words"
    )
    similar = find_similar_sets(token_sets, _NAME_SIMILARITY_THRESHOLD).select(
        "left_id", "right_id"
    )
    renamed = profiles.renames.selectExpr(
        "former.listing AS source", "profile.listing AS target"
    )
    pairs = materialize(renamed.union(similar).distinct())
    for join_key, salt_by, side in (
        ("source", "target", "one"),
        ("target", "source", "other"),
    ):
        side_profiles = profiles.listings.selectExpr(
            f"listing AS {join_key}", f"profile AS {side}"
        )
        pairs = lookup_join(pairs, side_profiles, [join_key], salt_by)
    return materialize(pairs.select("source", "target", *_features()))


def cluster_matched_products(profiles: Profiles, matches: DataFrame) -> DataFrame:
    """Cluster duplicate live products and pick the latest in each group as its survivor."""
    components = connected_components(matches).selectExpr(
        "node AS listing", "component"
    )
    products = profiles.products.select(
        "record_key", "seq", "profile.name", "profile.brand_key", "profile.listing"
    )
    products = lookup_join(products, components, ["listing"], "record_key", "left")
    products = products.withColumn("article", coalesce("component", "listing"))
    products = materialize(products.drop("component", "listing"))
    groups = products.groupBy("article").agg(
        F.min("record_key").alias("group_id"),
        count("*").alias("group_size"),
        max_by("record_key", "seq").alias("survivor_key"),
    )
    return lookup_join(
        products, groups.where("group_size > 1"), ["article"], "record_key"
    ).select(
        "record_key", "name", "brand_key", "group_id", "group_size", "survivor_key"
    )


def _live_and_former_versions(changelog: DataFrame) -> DataFrame:
    """Return an ``is_live`` row per live product, plus a row for each ``former`` name or brand."""
    description = col("payload.description")
    versions = select_payload_fields(
        changelog.select("seq", "record_key", "payload"),
        name=col("payload.name"),
        brand_key=brand_key("payload.brand"),
        category=xxhash64(category_key("payload.category")),
        price=col("payload.price_cents"),
        description=when(description != "", xxhash64(description)),
    )
    latest = greatest(struct("seq", "payload"))
    scanned = look_ahead(
        versions, RECORD_KEY, ["seq"], next=adjacent_row("payload"), last=latest
    )
    is_renamed = "payload.name <> next.payload.name OR payload.brand_key <> next.payload.brand_key"
    selected_versions = scanned.where(f"next IS NULL OR {is_renamed}").selectExpr(
        "record_key",
        "seq",
        "next IS NULL AS is_live",
        "if(next IS NULL, payload, last.payload) AS profile",
        "if(next IS NULL, NULL, payload) AS former",
    )
    return selected_versions.where(isnotnull("profile"))


def _assign_brand_blocks(
    product_changelog: DataFrame, brand_changelog: DataFrame
) -> DataFrame:
    """Map each ``brand_key`` in use to its blocking key ``block``, the normalized brand name."""
    brand_names = live_values(
        brand_changelog, stored_name=null_to_empty("payload.name")
    )
    return materialize(
        product_changelog.select(brand_key("payload.brand").alias("brand_key"))
        .distinct()
        .join(
            brand_names.withColumnRenamed("record_key", "brand_key"),
            "brand_key",
            "left",
        )
        .select(
            "brand_key",
            normal_form(coalesce("stored_name", "brand_key")).alias("block"),
        )
    )


def _features() -> list[Column]:
    """Build the similarity features, each from 0 to 1, for the profiles ``one`` and ``other``."""
    shared_word_count = size(array_intersect("one.words", "other.words"))
    values = [
        jaccard("one.words", "other.words"),
        shared_word_count == least(size("one.words"), size("other.words")),
        *[expr(f"one.{f} = other.{f}") for f in ("category", "price", "description")],
    ]
    return [
        coalesce(v.cast("double"), lit(0.0)).alias(n) for n, v in zip(FEATURES, values)
    ]
