"""Machine learning jobs trained on catalog data. Each also writes evaluation metrics."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelflog.model import BRAND, PRODUCT
from shelflog.operators import classifier, forecast, matching
from shelflog.runtime import materialize, run_concurrently
from shelflog.sources.output import OutputFolder, Table
from shelflog.sources.tables import read_changelogs, read_table


def suggest_categories(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Predict each feed row's category with a model trained on stored product names and brands.

    The service drops products without a known category. Writes ``category_suggestions``,
    ``category_model`` and ``category_accuracy``, which compares the model with a baseline of each
    brand's most frequent category. Pass a saved model as ``model_path`` to skip training and
    write only the suggestions, which requires no stored products.
    """
    folder = OutputFolder(spark, output)
    if model_path:
        model = Table(spark, model_path).read()
    else:
        changelog = read_table(spark, source, "product_changelog")
        examples = materialize(classifier.labelled_products(changelog))
        model = folder.publish("category_model", classifier.train(examples))
    predictions = classifier.predict(model, read_table(spark, source, "product_feed"))
    published = folder.publish("category_suggestions", predictions)
    if not model_path:
        folder.publish(
            "category_accuracy", classifier.evaluate_accuracy(published, examples)
        )
    return published.select("row_id", "stated_key", "suggested_key", "confidence")


def forecast_command_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Forecast the last week of hourly product command load from the preceding weeks.

    Returns actual and forecast counts for each holdout hour, for capacity planning. Writes them
    to ``load_forecast``, and the model and flat baseline errors to ``load_forecast_error``.
    """
    folder = OutputFolder(spark, output)
    predictions = forecast.forecast_holdout(
        read_table(spark, source, "product_commands")
    )
    published = folder.publish_all(
        {
            "load_forecast": predictions,
            "load_forecast_error": forecast.forecast_errors(predictions),
        }
    )
    return published["load_forecast"].drop("baseline")


def match_same_products(
    spark: SparkSession, source: str, output: str | None = None, threshold: float = 0.5
) -> DataFrame:
    """Cluster duplicate live products across spellings, renames and brand variants.

    Two products are linked if their predicted match probability is at least ``threshold``. Writes
    and returns ``product_groups``, including each group's merge target. Writes the weights and
    metrics on held-out brands to ``match_model``. If the source has ``pair_reviews``, they are
    also used for training, and ``match_quality`` evaluates the groups against held-out reviews.
    """
    changelogs = read_changelogs(spark, source, (BRAND, PRODUCT))
    profiles = matching.build_profiles(changelogs[PRODUCT], changelogs[BRAND])
    review_labels = None
    with suppress(FileNotFoundError):
        review_labels = matching.get_review_labels(
            read_table(spark, source, "pair_reviews"), profiles
        )

    def train_model() -> tuple[DataFrame, matching.MatchModel]:
        examples = matching.build_training_pairs(profiles, review_labels)
        return examples, matching.train(examples)

    (examples, model), candidates = run_concurrently(
        spark, train_model, lambda: matching.generate_candidate_pairs(profiles)
    )
    matches = candidates.withColumn("probability", model.probability())
    matches = matches.where(col("probability") >= threshold)
    weights = dict(
        zip(("intercept", *matching.FEATURES), (model.intercept, *model.weights))
    )
    report = matching.evaluate_on_holdout(model, examples, threshold).withColumns(
        {f"{name}_weight": lit(weight) for name, weight in weights.items()}
    )
    tables = {
        "product_groups": matching.cluster_matched_products(profiles, matches),
        "match_model": report,
    }
    folder = OutputFolder(spark, output)
    groups = folder.publish_all(tables)["product_groups"]
    if review_labels is not None:
        folder.publish(
            "match_quality", matching.evaluate_against_reviews(groups, review_labels)
        )
    return groups
