"""Predict a product's category from its name and brand.

There are too many categories for a dense multi-class model, and their number grows with the
catalog. Instead, the model is a table with one rule per feature (a word in the name, or the
brand), holding the feature's most frequent category and a reliability weight. Training is a
grouped count. Prediction joins features to rules and sums the evidence per category.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    expm1,
    isnotnull,
    lit,
    log1p,
    min_by,
    posexplode_outer,
    struct,
    when,
)

from shelflog.functions.keys import category_key, composite_key, null_to_empty
from shelflog.functions.text import word_set
from shelflog.operators.changelog import live_values
from shelflog.operators.joins import lookup_join
from shelflog.runtime import materialize_if_expensive

# Evidence is stored as a fixed-point integer so that sums do not depend on the order of addition.
_EVIDENCE_SCALE = 1_000_000


def labelled_products(changelog: DataFrame) -> DataFrame:
    """Return ``product_name``, ``brand_name`` and ``label`` (category key) per live product."""
    return live_values(
        changelog,
        product_name=col("payload.name"),
        brand_name=col("payload.brand.name"),
        label=category_key("payload.category"),
    ).drop("record_key", "seq")


def train(examples: DataFrame) -> DataFrame:
    """Train the model, returning a table of ``feature``, ``label`` and ``evidence``."""
    counts = _with_features(examples, "label").groupBy("feature", "label").count()
    rules = counts.groupBy("feature").agg(
        F.min(struct(-col("count"), "label"))["label"].alias("label"),
        F.max("count").alias("hits"),
        F.sum("count").alias("uses"),
    )
    # The most frequent label of a rare feature is often noise, so apply absolute discounting.
    reliability = (col("hits") - 0.75) / (col("uses") + 0.25)
    evidence = ceil(-log1p(-reliability * reliability) * _EVIDENCE_SCALE)
    return rules.select("feature", "label", evidence.alias("evidence"))


def predict(model: DataFrame, feed: DataFrame) -> DataFrame:
    """Predict a ``suggested_key`` with a ``confidence`` for each distinct feed row.

    ``stated_key`` is the category given in the feed. ``baseline_key`` is the most frequent category
    for the brand, falling back to the most frequent overall. Neither affects the prediction.
    """
    stated_key = when(
        isnotnull("category_name"), composite_key("category_name", "category_parent")
    )
    feed_rows = materialize_if_expensive(
        feed.select(
            "row_id", "product_name", "brand_name", stated_key.alias("stated_key")
        ).distinct()
    )
    matched_rules = lookup_join(
        _with_features(feed_rows, "row_id"), model, ["feature"], "row_id"
    )
    label_scores = (
        matched_rules.repartition("row_id")
        .groupBy("row_id", "label")
        .agg(
            F.sum("evidence").alias("evidence"),
            F.min("baseline_rank").alias("baseline_rank"),
        )
    )
    predictions = label_scores.groupBy("row_id").agg(
        F.min(struct(-col("evidence"), "label"))["label"].alias("suggested_key"),
        (-expm1(-F.max("evidence") / _EVIDENCE_SCALE)).alias("confidence"),
        min_by("label", "baseline_rank").alias("baseline_key"),
    )
    return feed_rows.join(predictions, "row_id", "left")


def evaluate_accuracy(predictions: DataFrame, examples: DataFrame) -> DataFrame:
    """Return one row of model and baseline accuracy on unseen names with a known stated category."""
    training_labels = examples.selectExpr("label AS stated_key").distinct()
    training_names = examples.select("product_name").distinct()
    with_known_label = lookup_join(
        predictions, training_labels, ["stated_key"], "row_id", "left_semi"
    )
    return lookup_join(
        with_known_label, training_names, ["product_name"], "row_id", "left_anti"
    ).selectExpr(
        "count(*) AS rows",
        "avg(int(suggested_key = stated_key)) AS accuracy",
        "avg(int(baseline_key = stated_key)) AS baseline_accuracy",
    )


def _with_features(products: DataFrame, passthrough_col: str) -> DataFrame:
    """Explode each product into one row per hashed ``feature``, keeping ``passthrough_col``.

    The first two features are the brand and a bias feature shared by all products. Only these
    have a ``baseline_rank``.
    """
    baseline_features = array(null_to_empty("brand_name"), lit(""))
    features = posexplode_outer(
        concat(baseline_features, word_set("product_name"))
    ).alias("place", "text")
    return products.select(passthrough_col, features).selectExpr(
        passthrough_col,
        "xxhash64(least(place, 2), text) AS feature",
        "if(place < 2, place, NULL) AS baseline_rank",
    )
