"""Jobs that apply an operator to a full table in a source directory and return flat per-row results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    explode,
    length,
    lit,
    octet_length,
    sequence,
    sha2,
    size,
    sort_array,
)

from shelflog.llm import model_store
from shelflog.llm.columns import text_or_empty
from shelflog.llm.extraction import extract_text
from shelflog.llm.fingerprints import add_fingerprints
from shelflog.llm.language_model import score_documents, train_language_model
from shelflog.llm.license_notices import BASE_NOTICES
from shelflog.llm.licenses import scan_licenses
from shelflog.llm.line_dedup import drop_common_lines
from shelflog.llm.minhash import MinHashSimilarity
from shelflog.llm.mixing import MixturePlan, mix_sources
from shelflog.llm.near_duplicates import find_near_duplicates
from shelflog.llm.pieces import decode_pieces, encode_pieces, load_lattice
from shelflog.llm.quality import fit_quality_model, score_quality
from shelflog.llm.sharding import assign_shards
from shelflog.runtime import repartition_for_parallelism


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    return spark.read.parquet(f"{source}/documents.parquet")


def read_repartitioned_documents(spark: SparkSession, source: str) -> DataFrame:
    """Read and repartition documents so expensive work uses all cores, even for one small file."""
    return repartition_for_parallelism(read_documents(spark, source), "doc_id")


def read_labels(spark: SparkSession, source: str) -> DataFrame:
    return spark.read.parquet(f"{source}/labels.parquet")


def build_training_mix(docs: DataFrame) -> MixturePlan:
    """Plan a mix of 1.5x the corpus size, cycling source weights 3, 1, 2, capped at two epochs."""
    return mix_sources(docs, weights=(3, 1, 2), volume=1.5, max_epochs=2)


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each web page, excluding its site's template."""
    extracted = extract_text(
        repartition_for_parallelism(
            spark.read.parquet(f"{source}/pages.parquet"), "page_id"
        )
    )
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def line_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Drop lines found in ten or more documents; report line counts and the cleaned text's digest."""
    cleaned = drop_common_lines(read_documents(spark, source))
    digest = sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def license_scan(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's licenses and the match positions of the three base notices."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    all_matches = col("licenses")
    base_matches = F.filter(
        all_matches, lambda match: match["notice"] < len(BASE_NOTICES)
    )
    return scan_licenses(read_repartitioned_documents(spark, source)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(all_matches).alias("labels"),
        coalesce(array_max(all_matches["score"]), lit(0.0)).alias("score"),
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Report how many words `build_training_mix` samples per document, with its source's target."""
    mix = build_training_mix(read_documents(spark, source))
    sample_totals = mix.draws.groupBy("document").agg(
        F.sum("size").alias("taken"), sort_array(collect_list("shard")).alias("shards")
    )
    row_number = explode(sequence(lit(1), "rows"))
    return (
        mix.documents.join(sample_totals, "document", "left")
        .withColumn("row", row_number)
        .select(
            "document.doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "source",
            concat_ws(",", "shards").alias("shards"),
        )
    )


def sampled_pieces(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """Sample a subword segmentation of each document and check that it decodes losslessly."""
    lattice = load_lattice(model)
    encoded = encode_pieces(read_repartitioned_documents(spark, source), lattice)
    lossless = col("decoded").eqNullSafe(col("text")).alias("lossless")
    decoded = decode_pieces(encoded, lattice, "decoded")
    return decoded.select("doc_id", "n_pieces", "piece_ids", lossless)


def quality_verdicts(
    spark: SparkSession, source: str, model_path: str | None = None
) -> DataFrame:
    """Report each document's statistics and whether it passes the quality rules and tree model.

    If ``model_path`` is set, the first run saves the trained model there. Later runs load it and
    do not need labels.
    """
    docs = read_documents(spark, source).select("doc_id", "text")
    if model_path and model_store.has_model(spark, model_path):
        model = model_store.load_quality_model(spark, model_path)
    else:
        model = fit_quality_model(docs, read_labels(spark, source))
        if model_path:
            model_store.save_quality_model(spark, model, model_path)
    return score_quality(docs, model).drop("text")


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group near-duplicates, linking documents with three-word shingle Jaccard similarity >= 0.85."""
    similarity = MinHashSimilarity(shingle_words=3, threshold=0.85)
    grouped = find_near_duplicates(read_documents(spark, source), similarity)
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def pseudo_likelihoods(
    spark: SparkSession, source: str, model_path: str | None = None
) -> DataFrame:
    """Score each document's pseudo-likelihood with a language model trained on the whole corpus.

    If ``model_path`` is set, the first run saves the model there and later runs skip training.
    """
    docs = read_repartitioned_documents(spark, source).select("doc_id", "text")
    if model_path and model_store.has_model(spark, model_path):
        model = model_store.load_language_model(spark, model_path)
    else:
        model = train_language_model(docs)
        if model_path:
            model_store.save_language_model(spark, model, model_path)
    return score_documents(docs, model).drop("text")


def document_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Compute a fingerprint of each document for comparison with later versions."""
    return add_fingerprints(read_documents(spark, source)).select(
        "doc_id", "fingerprint"
    )


def stratified_shards(spark: SparkSession, source: str, shards: int = 8) -> DataFrame:
    """Assign each document a shard and slot, balancing row counts and stratifying by source."""
    text_bytes = text_or_empty().cast("binary")
    manifest = read_documents(spark, source).select(
        "doc_id",
        "source",
        (octet_length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(manifest, shards, key=["doc_id"]).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )
