"""Tests for line deduplication against a pure-Python reference implementation."""

from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelflog.llm.line_dedup import LineCountRuns, drop_common_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_extra_columns_preserved,
    assert_native_plan,
    documents,
    with_extra_columns,
)
from tests.support import (
    PLAN_CONFIGS,
    assert_same_rows,
    collect_rows,
    create_session,
    collect_tuples,
)


def brute_force_line_dedup(rows: list[tuple], min_documents: int) -> list[dict]:
    def normalize(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line, result = defaultdict(set), []
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if not normalize(line)
            or len(doc_ids_by_line[normalize(line)]) < min_documents
        ]
        counts = {"n_lines": len(lines), "n_dropped": len(lines) - len(retained_lines)}
        result.append({"doc_id": doc_id, "text": "\n".join(retained_lines)} | counts)
    return result


@pytest.mark.parametrize("plan, batches", [("plain", 5), ("shuffled", 1)])
def test_drops_lines_at_or_above_threshold_regardless_of_batch_count(
    spark, plan, batches
):
    def make_text(n: int) -> str:
        lines = [f"own {n}", "", " Footer\r" if n % 2 else "\x0bfOOTER", "  "]
        lines += ["in ten"] * (n < 10) + ["in nine"] * 3 * (n < 9)
        lines += ["É" if n % 2 else "é"] * (n < 18)
        return "\n".join(lines)

    long_text = "\n".join(f"line {n}\nfooter" for n in range(20_000))
    rows = list(
        enumerate([*map(make_text, range(40)), *EDGE_CASE_TEXTS, "footer", long_text])
    )
    rows += [rows[0], (1, "in nine\nfooter"), (None, "footer\nx"), (None, "y\nfooter")]
    session = create_session(spark, PLAN_CONFIGS[plan])
    docs_df = with_extra_columns(
        documents(session, rows), "document", "lines", "dropped", "n_lines"
    )
    cleaned_df = drop_common_lines(docs_df, LineCountRuns(session, fanout=2), batches)
    result = collect_rows(cleaned_df)
    columns = ["doc_id", "text", "n_lines", "n_dropped"]
    assert_same_rows(
        [{c: row[c] for c in columns} for row in result],
        brute_force_line_dedup(rows, 10),
    )
    assert_extra_columns_preserved(result, "document", "lines", "dropped")
    assert_native_plan(cleaned_df)


def test_incremental_jobs_reuse_sorted_and_compacted_runs(spark, output):
    texts = ["a\nb\n" + "\n".join("fghijklm"), "A\nc", "a\nc\nd"]
    cleaned_rows = []
    for day in (0, 1, 1, 2):
        runs = LineCountRuns(spark, min_documents=2, fanout=2, path=output)
        docs_df = documents(spark, [(day, texts[day])])
        cleaned_rows += collect_tuples(
            drop_common_lines(docs_df, runs, batches=1, name=f"day {day}"), "text"
        )
    assert cleaned_rows == [(texts[0],), ("c",), ("c",), ("d",)]

    def read_hashes_per_file(run: str) -> list[list[bytes]]:
        files = Path(output, "runs", run).glob("*.parquet")
        return [pq.read_table(file)["line_hash"].to_pylist() for file in files]

    latest_run, compacted_run = (read_hashes_per_file(run) for (run,) in runs.levels)
    assert sum(map(len, latest_run)) == 2 and sum(map(len, compacted_run)) == 11
    assert all(hashes == sorted(hashes) for hashes in compacted_run)


def test_empty_input(spark):
    assert drop_common_lines(documents(spark), batches=2).isEmpty()
