"""Aggregations and comparisons over commands, their outcomes and the live catalog."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    isnotnull,
    isnull,
    lit,
    max_by,
    row_number,
    struct,
    to_date,
    when,
)

from shelflog.functions.keys import null_to_empty, reference_keys
from shelflog.functions.records import content, is_distinct_from
from shelflog.functions.time import HOUR_US, MINUTE_US, to_micros
from shelflog.model import ENTITIES, PRODUCT, UPDATED, Logs, stack
from shelflog.operators import audit, graph, products
from shelflog.operators.changelog import live_values
from shelflog.operators.ordered import Timeline, greatest, look_back, nearest
from shelflog.runtime import materialize, materialize_if_expensive

ALL_KEYS = "*"

_ACCEPTED = ("created", "updated", "updated_and_created")
_FAILURES = ("duplicate", "not_pending", "unknown_brand", "unknown_category")


def count_daily_outcomes(audited: DataFrame) -> DataFrame:
    """Count commands and changes by date, entity and outcome, with each outcome's daily share."""
    counts = audited.groupBy(
        to_date("ts").alias("command_date"), "entity", "outcome"
    ).agg(count("*").alias("commands"), F.sum("changes").alias("changes"))
    daily_total = F.sum("commands").over(Window.partitionBy("command_date", "entity"))
    return counts.withColumn("share", col("commands") / daily_total)


def build_brand_scorecard(evaluated: Timeline) -> DataFrame:
    """Count command outcomes and live products per brand, from `audit.evaluate_all_commands`."""
    attempts = evaluated.look_ahead(
        changed_later=nearest(when(products.is_change(), True))
    ).rows()
    live_count = count_if(products.is_change() & isnull("changed_later")).alias(
        "left_live"
    )
    outcome = col("outcome")
    accepted_count = count_if(outcome.isin(*_ACCEPTED))
    return (
        audit.product_outcomes(
            attempts.where(~products.is_delete()), "brand_key", live_count
        )
        .groupBy("brand_key")
        .agg(
            count("*").alias("commands"),
            accepted_count.alias("accepted"),
            *[count_if(outcome == failure).alias(failure) for failure in _FAILURES],
            (accepted_count / count("*")).alias("accepted_share"),
            F.sum("left_live").alias("live_products"),
        )
    )


def group_product_lineage(evaluated: Timeline) -> DataFrame:
    """Group product ids into families using connected components.

    Two ids share an edge if a single command updated one and created the other.
    """
    changes = materialize(
        evaluated.rows()
        .where(products.is_change())
        .select("seq", "record_key", "attempt", "existed")
    )

    def select_endpoints(attempt_type: int, alias: str) -> DataFrame:
        return changes.where(col("attempt") == attempt_type).selectExpr(
            "seq", f"record_key AS {alias}"
        )

    edges = select_endpoints(products.UPDATE, "source").join(
        select_endpoints(products.CREATE, "target"), "seq"
    )
    families = graph.connected_components(edges).selectExpr(
        "node AS product_id", "component AS family_id", "size AS family_size"
    )
    product_summary = changes.groupBy(col("record_key").alias("product_id")).agg(
        F.min(when(products.is_creation(), col("seq"))).alias("first_created_seq"),
        max_by(~products.is_delete(), "seq").alias("is_live"),
    )
    return families.join(product_summary, "product_id")


def facet_counts(changelog: DataFrame) -> DataFrame:
    """Count live products by brand and category, with subtotals for each and a grand total."""
    live_products = live_values(
        changelog,
        name=null_to_empty("payload.name"),
        updated=col("payload.status") == UPDATED,
        **reference_keys(),
    )
    facets = lit(["brand_category", "brand", "category", "total"])
    cube = live_products.cube("brand_key", "category_key").agg(
        facets[grouping_id().cast("int")].alias("facet"),
        count("*").alias("products"),
        count_if("updated").alias("updated"),
        count_distinct("name").alias("distinct_names"),
    )
    return cube.fillna(ALL_KEYS, ["brand_key", "category_key"]).select(
        "facet", "brand_key", "category_key", "products", "updated", "distinct_names"
    )


def top_brands(changelog: DataFrame, top_n: int) -> DataFrame:
    """Return each category's ``top_n`` brands by live product count, with their category share."""
    live_products = live_values(changelog, **reference_keys())
    counts = materialize_if_expensive(
        live_products.groupBy("category_key", "brand_key").agg(
            count("*").alias("products")
        )
    )
    # Spark also applies the rank limit before the shuffle, so skewed categories stay cheap.
    rank_window = Window.partitionBy("category_key").orderBy(
        desc("products"), "brand_key"
    )
    ranked = counts.withColumn("brand_rank", row_number().over(rank_window))
    totals = counts.groupBy("category_key").agg(F.sum("products").alias("total"))
    top_ranked = ranked.where(col("brand_rank") <= top_n).join(totals, "category_key")
    return top_ranked.selectExpr(
        "category_key",
        "brand_rank",
        "brand_key",
        "products",
        "products / total AS share",
    )


def daily_lateness(commands: Logs) -> DataFrame:
    """Summarize late-arriving commands by entity and date.

    Lateness is how far a command's event time lags the maximum seen earlier in the same log.
    """
    event_times = stack(
        {entity: log.select("seq", "ts") for entity, log in commands.items()}
    )
    scanned = look_back(
        event_times, ["entity"], ["seq"], seen=greatest(to_micros("ts"))
    )
    lateness = F.greatest(col("seen") - to_micros("ts"), lit(0))
    return scanned.groupBy("entity", to_date("ts").alias("command_date")).agg(
        count("*").alias("commands"),
        count_if(lateness > 0).alias("late"),
        count_if(lateness > MINUTE_US).alias("late_over_minute"),
        count_if(lateness > HOUR_US).alias("late_over_hour"),
        F.max(lateness).alias("max_lateness_us"),
    )


def with_event_time_order(commands: Logs) -> Logs:
    """Replace ``seq`` with a struct that sorts by ``ts``, keeping the original as ``seq.arrival``."""

    def build_sort_key(rank: int) -> Column:
        fields = {"sent": to_micros("ts"), "rank": lit(rank), "arrival": col("seq")}
        return struct(*[column.alias(name) for name, column in fields.items()])

    return {
        e: commands[e].withColumn("seq", build_sort_key(rank))
        for rank, e in enumerate(ENTITIES)
    }


def compare_catalogs(
    catalogs: dict[str, DataFrame], field_groups: dict[str, list[str] | None]
) -> DataFrame:
    """Return the product ids whose rows differ between two product tables.

    Each side's row is a struct column named after its key in ``catalogs``. ``difference`` is
    ``only_<side>``, or the name of the first entry in ``field_groups`` whose flattened fields
    differ. A group of ``None`` compares all fields.
    """
    left, right = catalogs
    left_df, right_df = (
        df.selectExpr("record_key AS product_id", f"struct(*) AS {side}")
        for side, df in catalogs.items()
    )
    difference = when(isnull(right), f"only_{left}").when(isnull(left), f"only_{right}")
    for group_name, fields in field_groups.items():
        values = [content(PRODUCT, f"{side}.payload", fields) for side in catalogs]
        difference = difference.when(is_distinct_from(*values), group_name)
    compared = left_df.join(right_df, "product_id", "full").withColumn(
        "difference", difference
    )
    return compared.where(isnotnull("difference"))
