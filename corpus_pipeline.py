"""From raw documents to a deduplicated, mixed and tokenized training corpus.

Each stage takes a SparkSession, the previous stage's output and the source directory.
Every stage except the last preserves the input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shelflog import build_session
from shelflog.llm.columns import PassthroughColumns
from shelflog.llm.jobs import read_documents, read_labels, build_training_mix
from shelflog.llm.line_dedup import drop_common_lines
from shelflog.llm.near_duplicates import drop_near_duplicates
from shelflog.llm.pieces import encode_pieces, load_lattice
from shelflog.llm.quality import fit_quality_model, score_quality
from shelflog.runtime import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the base rules or quality model, including null or empty text.

    The model is trained on the source's ``labels`` table. Duplicate rows and nulls in other
    columns are not filtered out.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    model = fit_quality_model(passthrough.rows, read_labels(spark, sf_dir))
    return passthrough.restore(score_quality(passthrough.rows, model).where("kept"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents and recompute ``n_chars``.

    No rows are dropped. Text that is null or has all its lines removed becomes an empty string.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    return passthrough.restore(
        drop_common_lines(passthrough.rows), n_chars=length("text").cast("long")
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents by 80% five-word shingle similarity and keep the lowest id per cluster.

    Duplicate rows are reduced to one. Rows with no words or no id are not clustered and are kept.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents into shuffled shards, with one row per occurrence in the training mix.

    A null source is treated as a separate source. Documents with no words are never sampled.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "source", "text")
    return passthrough.restore(build_training_mix(passthrough.rows).rows())


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add sampled ``piece_ids`` and ``n_pieces`` to every row. Null or empty text has no tokens."""
    return encode_pieces(docs, load_lattice())


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the source's ``documents`` table. Empty input produces an empty corpus.

    Each stage's output is materialized as Parquet in shared scratch storage for the next stage.
    """
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded corpus")
    arguments = parser.parse_args()
    run(build_session(), arguments.source).write.parquet(arguments.output)
