"""Tests for license scanning against a brute-force search and on reworded notices."""

import random
import re

from shelflog.llm.jobs import license_scan
from shelflog.llm.license_notices import NOTICES, Notice
from shelflog.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_extra_columns_preserved,
    assert_native_plan,
    documents,
    prose,
    with_extra_columns,
)
from tests.support import assert_same_rows, collect_rows, collect_tuples

BASE_LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def brute_force_license_matches(doc_id: int, text: str | None) -> dict:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = [
        (start, label)
        for phrase, label in BASE_LICENSE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "n_base": len(matches),
        "first_word": min(matches, default=[None])[0],
        "last_word": max(matches, default=[None])[0],
        "base_labels": ",".join(sorted({label for _, label in matches})),
    }


def test_finds_every_base_phrase_occurrence(spark, tmp_path):
    fragments = [
        "Under the",
        "MIT",
        "license",
        "MIT-License",
        "Apache_License,",
        "Version 2.0",
        "20",
    ]
    fragments += ["CC", "BY", "nc", "cc by", "ncé", "MİT", "\n"]
    random_texts = [
        " ".join(random.Random(seed).choices(fragments, k=150)) for seed in range(60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *BASE_LICENSE_PHRASES,
        "mit license",
        "by nc",
        "under the mit",
        *random_texts,
    ]
    texts.append("cc by nc " * 20_000)
    rows = [*enumerate(texts), (7, texts[7]), (None, "cc-by-nc")]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    report_df = license_scan(spark, str(tmp_path))
    assert_same_rows(
        report_df.drop("labels", "score"),
        [brute_force_license_matches(*row) for row in rows],
    )
    for row in collect_rows(report_df.where("n_base > 0")):
        assert row["score"] == 1
        assert set(row["base_labels"].split(",")) <= {*row["labels"].split(",")}
    assert_native_plan(report_df)


def test_each_notice_matches_once_at_correct_offset(spark):
    rows = [
        (n, f"{prose(n, 30)}. {notice.wording}. {prose(n)}")
        for n, notice in enumerate(NOTICES)
    ]
    for notice_id, matches in collect_tuples(
        scan_licenses(documents(spark, rows)), "doc_id", "licenses"
    ):
        assert [(m.start, m.score) for m in matches if m.notice == notice_id] == [
            (30, 1.0)
        ]


def test_reworded_notice_matches_only_with_key_phrases(spark):
    mit_text = next(
        notice.wording
        for notice in NOTICES
        if notice.wording.startswith("Permission is")
    )
    reworded = mit_text.replace("any person", "any natural or legal entity").replace(
        "files", ""
    )
    texts = [
        reworded,
        mit_text.replace("free of charge", "at a charge"),
        "granted, free of charge",
    ]
    result = collect_tuples(
        scan_licenses(documents(spark, enumerate(texts))), "doc_id", "licenses"
    )
    (match,), *other_matches = [matches for _, matches in result]
    assert match.label == "mit" and 0.7 < match.score < 1 and other_matches == [[], []]


def test_finds_overlapping_matches_of_custom_notice(spark):
    docs_df = with_extra_columns(
        documents(spark, [(1, "la la la la")]), "words", "licenses"
    )
    result = collect_rows(scan_licenses(docs_df, [Notice("tune", "La, la, la")]))
    assert [match["start"] for match in result[0]["licenses"]] == [0, 1]
    assert_extra_columns_preserved(result, "words")


def test_empty_input(spark):
    assert scan_licenses(documents(spark)).isEmpty()
