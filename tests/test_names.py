"""Similarity joins return the same pairs as a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from shelflog import BRAND, CATEGORY, PRODUCT
from shelflog.operators.similarity import generate_candidate_set_pairs
from shelflog.plans import names, names_sql
from shelflog.sources.output import OutputFolder
from shelflog.sources.tables import read_changelogs, read_commands
from tests.builders import (
    brand,
    category,
    product,
    product_id,
    row,
    build_changelog,
    write_tables,
)
from tests.model import CatalogModel
from tests.support import assert_same_rows, collect_rows, run_sql, collect_tuples


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)])
def test_finds_all_similar_names_regardless_of_length(spark, tmp_path, threshold):
    rng = random.Random(6)
    word_sets = []
    for size in [*range(1, 16), 40, 200]:
        vocabulary = [
            f"w{n}" for n in rng.sample(range(max(20, 2 * size)), size + 2 + size // 8)
        ]
        word_sets += [
            set(rng.sample(vocabulary, size + rng.randrange(2))) for _ in range(10)
        ]
    products = [
        product(" ".join(words), id=f"{n:03}") for n, words in enumerate(word_sets)
    ]
    products += [
        product(name, id=f"blank {n}") for n, name in enumerate([None, "", " \t"])
    ]
    products.append(product(products[0]["name"], "Birch"))
    expected = [
        (f"{left_id:03}", f"{right_id:03}", len(left & right) / len(left | right))
        for (left_id, left), (right_id, right) in combinations(enumerate(word_sets), 2)
        if Fraction(len(left & right), len(left | right)) >= threshold
    ]
    source = write_tables(
        tmp_path, product_changelog=build_changelog(PRODUCT, products)
    )
    actual = names.similar_products(spark, source, threshold)
    assert collect_tuples(actual, "left_key", "right_key", "similarity") == expected


def test_typos_reachable_by_multiple_edits_are_counted_once(spark, tmp_path):
    rng = random.Random(7)

    def generate_names(count: int) -> list[str]:
        return [
            "".join(rng.choices("aaAbé 🍵", k=rng.randrange(6))) for _ in range(count)
        ]

    long_name = "ab" * 400
    known_names = [*generate_names(150), long_name]
    input_names = [*generate_names(300), long_name[:-1] + "x", "x" + long_name]
    source = write_tables(
        tmp_path,
        brand_changelog=build_changelog(BRAND, [brand(name) for name in known_names]),
        product_commands=[
            row(seq, product("Sencha", name)) for seq, name in enumerate(input_names)
        ],
    )
    expected = run_sql(names_sql.BRAND_TYPO_SUGGESTIONS, source)
    assert_same_rows(names.brand_typo_suggestions(spark, source), expected)


def test_normalization_ignores_case_whitespace_and_unicode_form_but_not_accents(
    spark, tmp_path
):
    spellings = ["Café Elm", "café\t ELM ", "Cafe Elm", "Café Elm"]
    source = write_tables(
        tmp_path,
        brand_changelog=build_changelog(BRAND, [brand(name) for name in spellings]),
        product_changelog=build_changelog(PRODUCT, [product("Sencha", spellings[1])]),
    )
    assert collect_tuples(names.brand_spelling_variants(spark, source)) == [
        (spellings[0], "café elm", 0, spellings[1]),
        (spellings[1], "café elm", 1, spellings[1]),
    ]


def test_hot_brand_with_long_names_generates_few_candidate_pairs(spark):
    rng = random.Random(9)
    words = [sorted(f"w{n}" for n in rng.sample(range(500), 10)) for _ in range(10_000)]
    table = pa.table(
        {"set_id": range(10_000), "block": ["Alder"] * 10_000, "words": words}
    )
    assert (
        generate_candidate_set_pairs(
            spark.createDataFrame(table), Fraction(4, 5), 9
        ).count()
        < 100_000
    )


def test_merge_commands_create_exactly_the_moved_products(spark, tmp_path, output):
    names_by_brand = {
        "Alder": ["Sencha", "Assam", "Bancha", "Oolong"],
        "ALDER": ["Sencha", "Mate"],
    }
    products = [
        product(name, key)
        for key, product_names in names_by_brand.items()
        for name in product_names
    ]
    products += [
        product("Mate", "alder", price_cents=5),
        product("Fig", "alder", "Gone"),
    ]
    source = write_tables(
        tmp_path / "source",
        brand_changelog=build_changelog(
            BRAND, [brand(name) for name in ("Alder", "ALDER", "alder")]
        ),
        category_changelog=build_changelog(CATEGORY, [category("Tea")]),
        product_changelog=build_changelog(PRODUCT, products),
    )
    moves_df = names.merge_brand_variants(spark, source, output)
    assert collect_tuples(moves_df, "brand_key", "action", "new_id") == sorted(
        [
            ("ALDER", "merged", product_id("Sencha", "Alder")),
            ("ALDER", "merged", product_id("Mate", "Alder")),
            ("alder", "moved", product_id("Mate", "Alder")),
            ("alder", "blocked", product_id("Fig", "Alder")),
        ]
    )
    assert OutputFolder(spark, output).table("product_redirects").read().count() == 3

    model = CatalogModel(
        {e: collect_rows(df) for e, df in read_changelogs(spark, source).items()}
    )
    changes = model.apply(
        {e: collect_rows(df) for e, df in read_commands(spark, output).items()}
    )
    created = [change["payload"] for change in changes[PRODUCT] if change["payload"]]
    assert [(p["id"], p["price_cents"]) for p in created] == [
        (product_id("Mate", "Alder"), 5)
    ]
    assert (
        set(model.live[BRAND]) == {"Alder", "alder"} and len(model.live[PRODUCT]) == 6
    )
