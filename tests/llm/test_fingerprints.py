"""Tests for sketch subtraction and peeling decoding, checked against exact set differences."""

import random

import pyarrow as pa
from pyspark.sql.functions import col, concat_ws, explode, lit, split

from shelflog.llm.fingerprints import (
    compare_fingerprints,
    compare_versions,
    add_fingerprints,
    paragraph_digest,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    assert_native_plan,
    documents,
    with_extra_columns,
)
from tests.support import collect_rows


def distinct_paragraphs(text: str | None) -> set[str]:
    return {line.strip(" \t\x0b\x0c\r") for line in (text or "").split("\n")} - {""}


def numbered_paragraphs(numbers) -> str:
    return "\n".join(f"Paragraph {number}." for number in numbers)


def test_sketch_decoding_recovers_exact_paragraph_diff(spark):
    rng = random.Random(0)
    texts = [
        numbered_paragraphs(rng.choices(range(60), k=rng.randrange(40)))
        for _ in range(300)
    ]
    pairs = [
        (numbered_paragraphs(range(20_000)), numbered_paragraphs(range(2, 20_001)))
    ]
    pairs += [
        (numbered_paragraphs(range(2000)), numbered_paragraphs(range(1500, 4000)))
    ]
    pairs += [
        *zip(texts, texts[1:]),
        *[(old, new) for old in EDGE_CASE_TEXTS for new in EDGE_CASE_TEXTS],
    ]
    versions_df = spark.createDataFrame(pa.table(list(zip(*pairs)), ["old", "new"]))
    diff_df = compare_versions(with_extra_columns(versions_df, "added"), "old", "new")

    lines_df = versions_df.select(
        explode(split(concat_ws("\n", "old", "new"), "\n")).alias("line")
    )
    digest_rows = lines_df.select("line", paragraph_digest(col("line"))).collect()
    digests = {line.strip(" \t\x0b\x0c\r"): digest for line, digest in digest_rows}
    result = collect_rows(diff_df)
    for row in result:
        old, new = distinct_paragraphs(row["old"]), distinct_paragraphs(row["new"])
        assert row["removed"] == sorted(digests[paragraph] for paragraph in old - new)
        assert row["added"] == sorted(digests[paragraph] for paragraph in new - old)
        assert row["likeness"] == (len(old & new) / len(old | new) if old | new else 1)
    assert [row["cells"] for row in result[:2]] == [24, 6144]
    assert_extra_columns_preserved(result)
    assert_native_plan(diff_df)


def test_fingerprints_are_fixed_size_and_distinguish_paragraph_sets(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        numbered_paragraphs(range(5)),
        numbered_paragraphs(range(6)),
        numbered_paragraphs(range(5000)),
    ]
    rows = [
        *enumerate(texts),
        *enumerate(texts),
        (None, numbered_paragraphs([4, 3, 2, 1, 0, 0])),
    ]
    result = collect_rows(
        add_fingerprints(
            with_extra_columns(documents(spark, rows), "fingerprint", "digests")
        )
    )
    assert len(result) == len(rows) and {
        row["fingerprint"].count(",") for row in result
    } == {23}
    for left in result:
        for right in result:
            same_paragraphs = distinct_paragraphs(left["text"]) == distinct_paragraphs(
                right["text"]
            )
            assert (left["fingerprint"] == right["fingerprint"]) == same_paragraphs
    assert_extra_columns_preserved(result, "digests")


def test_recovers_small_diffs_from_stored_fingerprints_alone(spark):
    texts = [
        numbered_paragraphs(range(3000)),
        numbered_paragraphs(range(2, 3001)),
        numbered_paragraphs(range(2000)),
        None,
        "new",
    ]
    docs_df = documents(spark, enumerate(texts))
    base, edited, truncated, empty, short = (
        row["fingerprint"] for row in collect_rows(add_fingerprints(docs_df))
    )
    wider = add_fingerprints(docs_df, width=9).first()["fingerprint"]
    pairs = [
        (base, edited),
        (base, base),
        (empty, short),
        (base, truncated),
        (base, wider),
        (None, base),
    ]
    fingerprints_df = spark.createDataFrame(pa.table(list(zip(*pairs)), ["old", "new"]))
    diff_df = compare_fingerprints(
        with_extra_columns(fingerprints_df, "solved"), "old", "new"
    )

    def compute_digests(*lines: str) -> list[int]:
        return sorted(
            spark.range(1).select(*map(paragraph_digest, map(lit, lines))).first()
        )

    result = collect_rows(diff_df)
    assert [(row["solved"], row["removed"], row["added"]) for row in result] == [
        (
            True,
            compute_digests("Paragraph 0.", "Paragraph 1."),
            compute_digests("Paragraph 3000."),
        ),
        (True, [], []),
        (True, [], compute_digests("new")),
        *[(False, None, None)] * 3,
    ]
    assert_extra_columns_preserved(result)
    assert_native_plan(diff_df)


def test_empty_input(spark):
    assert add_fingerprints(documents(spark)).collect() == []
