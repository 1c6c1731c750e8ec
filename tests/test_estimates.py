"""Test that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from shelflog import BRAND, CATEGORY, ENTITIES
from shelflog.plans import reports
from tests.builders import product_id, get_record_key
from tests.support import collect_tuples


@pytest.fixture(params=["sample_source", "messy_source", "empty_source"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def table(source: str, name: str) -> list[dict]:
    return pq.read_table(f"{source}/{name}.parquet").sort_by("seq").to_pylist()


def get_product_command_keys(source: str) -> list[dict]:
    """Return the day, brand, category and product keys of each product command with a payload."""
    keys = []
    for command in table(source, "product_commands"):
        if payload := command["payload"]:
            brand = get_record_key(BRAND, payload["brand"])
            keys.append(
                {
                    "all": "",
                    "day": str(command["ts"].date()),
                    "brand": brand,
                    "category": get_record_key(CATEGORY, payload["category"]),
                    "product": product_id(payload["name"], brand),
                }
            )
    return keys


def test_approx_distinct_products_is_within_tolerance(spark, source):
    groups = defaultdict(list)
    for keys in get_product_command_keys(source):
        for scope in ("brand", "day", "all"):
            groups[scope, keys[scope]].append(keys["product"])
    actual = collect_tuples(reports.approx_distinct_products(spark, source))
    assert [(scope, key) for scope, key, _, _ in actual] == sorted(groups)
    for scope, key, command_count, estimate in actual:
        assert command_count == len(groups[scope, key])
        assert estimate == pytest.approx(len(set(groups[scope, key])), rel=0.03)


def test_all_hot_keys_are_detected_with_counts_within_tolerance(spark, source):
    command_keys = get_product_command_keys(source)
    counts = Counter(
        (entity.name, keys[entity.name]) for keys in command_keys for entity in ENTITIES
    )
    actual = collect_tuples(reports.approx_hot_keys(spark, source))
    hot_keys = {
        key for key, count in counts.items() if count >= 0.005 * len(command_keys)
    }
    assert hot_keys <= {(entity, key) for entity, key, _, _ in actual}
    for entity, key, estimate, total in actual:
        assert total == len(command_keys)
        assert counts[entity, key] >= 0.004 * total
        assert abs(estimate - counts[entity, key]) <= 0.001 * total


def test_gap_percentiles_are_observed_values_within_rank_tolerance(spark, source):
    gaps = defaultdict(list)
    for entity in ENTITIES:
        last_ts_by_key = {}
        for change in table(source, f"{entity}_changelog"):
            if previous_ts := last_ts_by_key.get(change["record_key"]):
                gap = (change["ts"] - previous_ts) // timedelta(microseconds=1)
                gaps[entity.name].append(max(gap, 0))
            last_ts_by_key[change["record_key"]] = change["ts"]
    actual = collect_tuples(reports.approx_change_gaps(spark, source))
    assert len(actual) == len(gaps) * len(reports.GAP_PERCENTILES)
    for entity, percentile, count, gap in actual:
        sorted_gaps = sorted(gaps[entity])
        target_rank = count * percentile / 100
        tolerance = 1 + count / 1000
        assert count == len(sorted_gaps) and gap in sorted_gaps
        assert (
            bisect_left(sorted_gaps, gap) + 1 - tolerance
            <= target_rank
            <= bisect_right(sorted_gaps, gap) + tolerance
        )
