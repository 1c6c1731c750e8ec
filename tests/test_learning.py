"""Trained models outperform their baselines on held-out data."""

import random
from statistics import mean

import pytest

from shelflog import BRAND, PRODUCT
from shelflog.plans import learning
from shelflog.plans.common_sql import LIVE_PRODUCTS
from shelflog.sources.output import OutputFolder
from tests.builders import brand, product, row, build_changelog, write_tables
from tests.support import assert_same_rows, collect_rows, run_sql, collect_tuples

# Feed rows with an unseen name and a known category. The baseline prediction is the brand's
# most frequent category.
UNSEEN_FEED_ROWS_SQL = f"""
WITH counts AS (SELECT brand_key, category_key, count(*) AS n FROM {LIVE_PRODUCTS} GROUP BY ALL)
SELECT DISTINCT row_id, coalesce(
    (SELECT first(category_key ORDER BY n DESC, category_key) FROM counts
     WHERE brand_key = coalesce(brand_name, '')),
    (SELECT category_key FROM counts GROUP BY ALL ORDER BY sum(n) DESC, category_key LIMIT 1)
) AS baseline
FROM product_feed
WHERE category_name || ':' || coalesce(category_parent, '') IN (SELECT category_key FROM counts)
  AND NOT EXISTS (FROM {LIVE_PRODUCTS} WHERE payload.name = product_name)"""


def read_report(spark, output: str, name: str) -> dict:
    (report,) = collect_rows(OutputFolder(spark, output).table(name).read())
    return report


def test_category_suggestions_beat_most_frequent_category_baseline(
    spark, sample_source, output
):
    suggestions = collect_rows(
        learning.suggest_categories(spark, sample_source, output)
    )
    by_id = {suggestion["row_id"]: suggestion for suggestion in suggestions}
    unseen = [
        r | by_id[r["row_id"]]
        for r in collect_rows(run_sql(UNSEEN_FEED_ROWS_SQL, sample_source))
    ]
    accuracy = mean(r["suggested_key"] == r["stated_key"] for r in unseen)
    baseline = mean(r["baseline"] == r["stated_key"] for r in unseen)
    assert accuracy > baseline + 0.1
    assert read_report(spark, output, "category_accuracy") == pytest.approx(
        {"rows": len(unseen), "accuracy": accuracy, "baseline_accuracy": baseline}
    )


def test_saved_model_predicts_from_name_and_brand_only(
    spark, messy_source, messy_tables, tmp_path, output
):
    trained_df = learning.suggest_categories(spark, messy_source, output)
    assert trained_df.count() == len(
        {feed_row["row_id"] for feed_row in messy_tables["product_feed"]}
    )
    assert trained_df.where(
        "suggested_key IS NULL OR confidence NOT BETWEEN 0 AND 1"
    ).isEmpty()

    unlabeled = [
        feed_row | {"category_name": None} for feed_row in messy_tables["product_feed"]
    ]
    source = write_tables(tmp_path / "blind", product_feed=unlabeled)
    scored_df = learning.suggest_categories(
        spark, source, model_path=f"{output}/category_model"
    )
    assert_same_rows(scored_df.drop("stated_key"), trained_df.drop("stated_key"))
    untrained_df = learning.suggest_categories(spark, source)
    assert set(collect_tuples(untrained_df, "suggested_key", "confidence")) == {
        (None, None)
    }


def test_forecast_beats_mean_baseline_on_held_out_week(spark, sample_source, output):
    hours = collect_rows(learning.forecast_command_load(spark, sample_source, output))
    metrics = read_report(spark, output, "load_forecast_error")
    assert len(hours) == metrics["hours"] == 168
    mse = mean((hour["forecast"] - hour["actual"]) ** 2 for hour in hours)
    assert mse == pytest.approx(metrics["squared_error"])
    assert mse < metrics["baseline_squared_error"]


def test_forecast_reproduces_seasonality_without_holdout_leakage(spark, tmp_path):
    counts = [3 * (hour % 24 == 0) for hour in range(2 * 168)] + [0] * 167 + [50]
    minutes = [60 * hour + n for hour, count in enumerate(counts) for n in range(count)]
    commands = [row(seq, minute=minute) for seq, minute in enumerate(minutes)]
    source = write_tables(tmp_path, product_commands=commands)
    _, actual, forecast = zip(
        *collect_tuples(learning.forecast_command_load(spark, source))
    )
    assert list(actual) == counts[-168:]
    assert forecast == pytest.approx(counts[:168])


def test_forecast_is_empty_for_log_shorter_than_one_week(spark, tmp_path):
    source = write_tables(tmp_path, product_commands=[row(1), row(2, minute=167 * 60)])
    assert learning.forecast_command_load(spark, source).isEmpty()


def test_matching_finds_exactly_the_injected_duplicates(spark, tmp_path, output):
    rng = random.Random(8)
    versions, expected = [], []
    for n in range(120):
        name = " ".join(f"w{rng.randrange(500)}" for _ in range(5))
        brand_name = f"Brand {n % 30}"
        attributes = {"price_cents": 100 + n, "description": f"Text {n}"}
        original = product(name, brand_name, f"Kind {n % 7}", id=f"{n}a", **attributes)
        name_variant = {"name": f"{name} new"}
        brand_variant = {"brand": brand(brand_name.upper() + " ")}
        duplicates = [
            [original | name_variant, original | name_variant | {"id": f"{n}b"}],
            [original | name_variant | {"id": f"{n}b"}],
            [original | brand_variant | {"id": f"{n}b", "name": name.upper()}],
            [],
        ][n % 4]
        versions += [original, *duplicates]
        expected += [(f"{n}a", f"{n}a"), (f"{n}b", f"{n}a")] if duplicates else []
    versions += [product(None, id="nameless"), product("", id="blank")]
    brands = build_changelog(BRAND, [brand(f"Brand {n}") for n in range(30)])
    changelog = build_changelog(PRODUCT, versions)
    source = write_tables(tmp_path, brand_changelog=brands, product_changelog=changelog)

    groups_df = learning.match_same_products(spark, source, output)
    assert collect_tuples(groups_df, "record_key", "group_id") == sorted(expected)
    metrics = read_report(spark, output, "match_model")
    assert metrics["recall"] == metrics["precision"] == 1


def test_match_groups_agree_with_held_out_reviews(spark, sample_source, output):
    learning.match_same_products(spark, sample_source, output)
    metrics = read_report(spark, output, "match_quality")
    assert (
        metrics["pairs"] > 100
        and metrics["precision"] > 0.95
        and metrics["recall"] > 0.85
    )


@pytest.mark.parametrize(
    "job",
    [
        learning.suggest_categories,
        learning.forecast_command_load,
        learning.match_same_products,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_source, job):
    assert job(spark, empty_source).isEmpty()
