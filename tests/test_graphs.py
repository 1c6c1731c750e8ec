"""Stress-test graph operations on hierarchies far deeper and more complex than real data."""

import random
from functools import cache
from pathlib import Path

import pytest
from pyarrow.dataset import dataset

from shelflog import CATEGORY, PRODUCT
from shelflog.operators.graph import connected_components
from shelflog.plans import hierarchy, hierarchy_sql
from shelflog.runtime import materialize, scratch_folder, scratch_scope
from tests.builders import (
    category,
    product,
    build_changelog,
    get_record_key,
    write_tables,
)
from tests.support import (
    PLAN_CONFIGS,
    assert_same_rows,
    run_sql,
    create_session,
    collect_tuples,
)


def build_graph_edges() -> list[tuple]:
    """Build a deep chain, a long cycle, two cycles joined by a path, and a random subgraph."""
    rng = random.Random(4)
    edges = [("chain 0", ""), *[(f"chain {n + 1}", f"chain {n}") for n in range(130)]]
    edges += [(f"ring {n}", f"ring {(n + 1) % 37}") for n in range(37)]
    edges += [
        ("loop", "loop"),
        ("loop", "bridge"),
        ("bridge", "ring 5"),
        ("leaf", "loop"),
    ]
    edges += [
        (f"knot {rng.randrange(25)}", f"knot {rng.randrange(28)}") for _ in range(40)
    ]
    edges += [
        ("knot 0", "chain 2"),
        ("knot 1", None),
        (None, "knot 3"),
        ("chain 90", "chain 70"),
    ]
    return edges


CATEGORIES = {
    get_record_key(CATEGORY, category(*edge)): edge for edge in build_graph_edges()
}
PARENTS = {
    key: [
        parent_key
        for parent_key, (name, _) in CATEGORIES.items()
        if parent and name == parent
    ]
    for key, (_, parent) in CATEGORIES.items()
}
# The brand and category of each product.
BRAND_CATEGORY_PAIRS = list(
    zip("ABC" * 27, random.Random(4).choices(list(CATEGORIES), k=80))
)
DELETED_CATEGORY_KEYS = ("chain 10:chain 9", "ring 3:ring 4")


@cache
def steps_up(key: str) -> dict[str, int]:
    """Return the breadth-first search distance to each ancestor, including the category itself."""
    distances, queue = {key: 0}, [key]
    for child in queue:
        for parent in PARENTS[child]:
            if parent not in distances:
                distances[parent] = distances[child] + 1
                queue.append(parent)
    return distances


def depth(key: str) -> int | None:
    return min(
        (n for ancestor, n in steps_up(key).items() if not CATEGORIES[ancestor][1]),
        default=None,
    )


def walked_paths():
    for key in CATEGORIES:
        path = [key]
        while depth(path[-1]):
            path.append(
                min((depth(p), p) for p in PARENTS[path[-1]] if depth(p) is not None)[1]
            )
        breadcrumb = " > ".join(CATEGORIES[node][0] or "" for node in reversed(path))
        path_fields = depth(key), [*path, None][1], path[-1], breadcrumb
        yield key, *([None] * 4 if depth(key) is None else path_fields)


def walked_ancestors():
    return [(key, *pair) for key in CATEGORIES for pair in steps_up(key).items()]


def walked_faults():
    for key, parents in PARENTS.items():
        faults = {
            "missing_parent": not parents,
            "ambiguous_parent": len(parents) > 1,
            "on_cycle": any(key in steps_up(parent) for parent in parents),
            "unrooted": depth(key) is None,
        }
        parent_name = CATEGORIES[key][1]
        yield from [
            (key, fault, parent_name, len(parents))
            for fault in faults
            if parent_name and faults[fault]
        ]


def walked_subtrees():
    for key in CATEGORIES:
        brands = [
            brand
            for brand, category_key in BRAND_CATEGORY_PAIRS
            if key in steps_up(category_key)
        ]
        subtree_size = sum(key in steps_up(other) for other in CATEGORIES)
        yield key, sum(
            category_key == key for _, category_key in BRAND_CATEGORY_PAIRS
        ), subtree_size, len(brands), len(set(brands))


def walked_retirement():
    retired_keys = [
        key for key in CATEGORIES if steps_up(key).keys() & DELETED_CATEGORY_KEYS
    ]
    yield from [
        ("category", key, "listed" if key in DELETED_CATEGORY_KEYS else "ancestor")
        for key in retired_keys
    ]
    yield from [
        ("product", str(n), "category")
        for n, (_, category_key) in enumerate(BRAND_CATEGORY_PAIRS)
        if category_key in retired_keys
    ]


@pytest.fixture(scope="module")
def tangled_source(tmp_path_factory) -> str:
    products = [
        product("", brand, *CATEGORIES[category_key], id=str(n))
        for n, (brand, category_key) in enumerate(BRAND_CATEGORY_PAIRS)
    ]
    return write_tables(
        tmp_path_factory.mktemp("tangled"),
        category_changelog=build_changelog(
            CATEGORY, [category(*edge) for edge in CATEGORIES.values()]
        ),
        product_changelog=build_changelog(PRODUCT, products),
        retired_keys=[
            {"entity": "category", "record_key": key} for key in DELETED_CATEGORY_KEYS
        ],
    )


@pytest.mark.parametrize(
    "job, walk",
    [
        (hierarchy.category_paths, walked_paths),
        (hierarchy.category_ancestors, walked_ancestors),
        (hierarchy.category_faults, walked_faults),
        (hierarchy.category_subtree_counts, walked_subtrees),
        (hierarchy.cascade_retirement, walked_retirement),
    ],
)
def test_hierarchy_jobs_traverse_paths_of_any_length(spark, tangled_source, job, walk):
    actual = job(spark, tangled_source).toArrow()
    assert_same_rows(
        actual, [dict(zip(actual.column_names, values)) for values in walk()]
    )
    assert_same_rows(
        actual, run_sql(getattr(hierarchy_sql, job.__name__.upper()), tangled_source)
    )


def test_deep_chain_rollup_does_not_materialize_transitive_closure(spark, tmp_path):
    chain = [category(str(n), str(n - 1) if n else "") for n in range(1000)]
    source = write_tables(
        tmp_path,
        category_changelog=build_changelog(CATEGORY, chain),
        product_changelog=build_changelog(
            PRODUCT, [product("", brand, "999", "998") for brand in "ABC"]
        ),
    )
    with scratch_scope(spark):
        counts_df = hierarchy.category_subtree_counts(spark, source)
        assert collect_tuples(counts_df, *counts_df.columns[2:]) == [
            (n, 3, 3) for n in range(1, 1001)
        ]
        tables = Path(scratch_folder(spark)).parent.glob("*/rows")
        assert max(dataset(table).count_rows() for table in tables) <= 4000


@pytest.mark.parametrize("plan, chain", [("plain", 300), ("shuffled", 6)])
def test_connected_components_match_disjoint_set_reference(spark, plan, chain):
    rng = random.Random(5)
    edges = [(n, n + 1) for n in range(chain)] + [(1000, 1000 + n) for n in range(200)]
    edges += [(rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(60)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    expected = [
        {"node": node, "component": min(component), "size": len(component)}
        for node, component in components.items()
        if len(component) > 1
    ]
    degenerate_edges = [(7, None), (None, None), (9000, 9000), *edges[:5]]
    session = create_session(spark, PLAN_CONFIGS[plan])
    edges_df = materialize(
        session.createDataFrame(edges + degenerate_edges, "source long, target long")
    )
    assert_same_rows(connected_components(edges_df), expected)
