"""Tests that saved models score documents consistently across the training crawl and later ones."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelflog.llm import jobs, model_store
from shelflog.sources.output import Table
from tests.llm.corpus import EDGE_CASE_TEXTS, document_table, prose
from tests.support import collect_rows

# Synthetic texts: deliberately corrupted samples first, then clean samples and edge cases.
TEXTS = [
    *[prose(n).replace(" ", "#$ ") for n in range(20)],
    *map(prose, range(20)),
    *EDGE_CASE_TEXTS,
]


@pytest.mark.parametrize(
    "job, score",
    [
        (jobs.quality_verdicts, "quality_score"),
        (jobs.pseudo_likelihoods, "pseudo_log_likelihood"),
    ],
)
def test_saved_model_scores_later_crawl_without_retraining_or_labels(
    spark, tmp_path, job, score
):
    rows = list(enumerate(TEXTS))
    model_path = str(tmp_path / "model")
    for crawl, crawl_rows in {"first": rows, "later": rows[::3]}.items():
        (tmp_path / crawl).mkdir()
        pq.write_table(
            document_table(crawl_rows), tmp_path / crawl / "documents.parquet"
        )
    labels = pa.table({"doc_id": range(40), "quality": [0] * 20 + [1] * 20})
    pq.write_table(labels, tmp_path / "first" / "labels.parquet")

    def score_crawl(crawl: str) -> dict[int, float]:
        report_df = job(spark, str(tmp_path / crawl), model_path)
        return {row["doc_id"]: row[score] for row in collect_rows(report_df)}

    first_scores = score_crawl("first")
    later_scores = score_crawl("later")
    assert later_scores == pytest.approx(
        {doc_id: first_scores[doc_id] for doc_id, _ in rows[::3]}, rel=1e-5
    )
    assert later_scores[0] != later_scores[21]


def test_rejects_incomplete_and_incompatible_models(spark, output):
    with pytest.raises(ZeroDivisionError), Table(spark, output).attempt(
        kind="language"
    ) as attempt_dir:
        spark.range(1).write.parquet(f"{attempt_dir}/word_counts")
        raise ZeroDivisionError
    assert not model_store.has_model(spark, output)
    with pytest.raises(FileNotFoundError):
        model_store.load_language_model(spark, output)

    Table(spark, output).write_note(0, kind="quality", features=["n_words/n_texts"])
    for load_model in (model_store.load_language_model, model_store.load_quality_model):
        with pytest.raises(ValueError, match="this version"):
            load_model(spark, output)
