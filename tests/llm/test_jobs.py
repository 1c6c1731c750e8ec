"""End-to-end tests for the corpus jobs and pipeline."""

import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shelflog.llm import jobs, jobs_sql
from shelflog.llm.pieces import load_lattice
from shelflog.runtime import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    document_table,
    documents,
    prose,
    with_extra_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_rows, run_sql


@pytest.fixture(scope="module")
def sample_texts(sample_source) -> dict[int, str]:
    rows = pq.read_table(f"{sample_source}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


@pytest.fixture
def unlabelled(tmp_path) -> str:
    labels = pa.schema({"doc_id": "int64", "quality": "int32"}).empty_table()
    pq.write_table(labels, tmp_path / "labels.parquet")
    pq.write_table(document_table([]), tmp_path / "documents.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("job", [jobs.line_dedup, jobs.near_duplicate_groups])
def test_job_matches_reference_sql(spark, sample_source, job):
    expected = run_sql(getattr(jobs_sql, job.__name__.upper()), sample_source)
    assert_same_rows(job(spark, sample_source), expected)


def test_source_mix_totals_match_targets(spark, sample_source, sample_texts):
    report = collect_rows(jobs.source_mix(spark, sample_source))
    sampled_words = Counter()
    word_counts = {
        doc_id: len(split_words(text)) for doc_id, text in sample_texts.items()
    }
    assert sorted((row["doc_id"], row["size"]) for row in report) == sorted(
        word_counts.items()
    )
    for row in report:
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        sampled_words[row["source"]] += row["taken"]
    targets = {row["source"]: row["target"] for row in report}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(word_counts.values()))
    for source, target in targets.items():
        max_doc_size = max(row["size"] for row in report if row["source"] == source)
        assert abs(sampled_words[source] - target) <= max_doc_size / 2


def test_shard_manifest_covers_every_document(spark, sample_source, sample_texts):
    manifest = collect_rows(jobs.stratified_shards(spark, sample_source))
    assert len({(row["shard"], row["slot"]) for row in manifest}) == len(sample_texts)
    for row in manifest:
        content = sample_texts[row["doc_id"]].encode()
        assert (row["size"], row["text_crc32"]) == (
            len(content) + 1,
            zlib.crc32(content),
        )


def test_each_stage_consumes_previous_stage_output(spark, unlabelled):
    bodies = [*map(prose, range(12)), prose(12, 100_000)]
    rows = [
        (n, f"{body}\nA footer", None if n % 2 else "web")
        for n, body in enumerate(bodies)
    ]
    rows += [
        rows[1],
        (20, f"{bodies[0]} more", "web"),
        *enumerate(EDGE_CASE_TEXTS, start=30),
    ]
    conflicting_columns = (
        "kept",
        "n_words",
        "n_lines",
        "component_id",
        "shard",
        "epoch",
    )
    docs_df = with_extra_columns(documents(spark, rows), *conflicting_columns)
    outputs = {}
    input_columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = materialize(stage(spark, docs_df, unlabelled))
        outputs[name] = collect_rows(docs_df)
        assert_extra_columns_preserved(outputs[name], *conflicting_columns)

    def get_ids(stage_name: str) -> list[int]:
        return sorted(row["doc_id"] for row in outputs[stage_name])

    assert (
        get_ids("quality_rules") == get_ids("line_dedup") == [0, 1, *range(1, 13), 20]
    )
    assert get_ids("near_dedup") == list(range(13))
    assert (
        get_ids("mix_sources") == get_ids("encode")
        and max(Counter(get_ids("encode")).values()) == 2
    )
    decoded = load_lattice().decode(
        pa.array([row["piece_ids"] for row in outputs["encode"]])
    )
    for row, text in zip(outputs["encode"], decoded.cast("string").to_pylist()):
        assert text == bodies[row["doc_id"]] and row["n_chars"] == len(text)


def test_pipeline_handles_empty_input(spark, unlabelled):
    assert corpus_pipeline.run(spark, unlabelled).isEmpty()
