"""Fuzzy matching jobs for near-duplicate names that the service's exact matching misses."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from shelflog.model import BRAND, PRODUCT
from shelflog.operators import brand_merges, similarity
from shelflog.operators.commands import as_command_logs
from shelflog.operators.ordered import number_rows
from shelflog.runtime import materialize
from shelflog.sources.output import OutputFolder
from shelflog.sources.tables import read_changelogs, read_table


def brand_spelling_variants(spark: SparkSession, source: str) -> DataFrame:
    """Group live brands that differ only in case, whitespace or Unicode normalization form.

    The service compares names exactly, so each spelling is a separate brand. Returns one row per
    spelling; ``preferred_key`` is the spelling used by the most live products.
    """
    changelogs = read_changelogs(spark, source, (BRAND, PRODUCT))
    return similarity.find_spelling_variants(changelogs[BRAND], changelogs[PRODUCT])


def merge_brand_variants(
    spark: SparkSession, source: str, output: str | None = None, first_seq: int = 1
) -> DataFrame:
    """Write the commands that merge each brand's spelling variants into the preferred spelling.

    Returns each live product of a variant with its ``action``: ``blocked`` (left unchanged) if its
    category no longer exists, ``merged`` if another product has or is assigned its new id, and
    ``moved`` otherwise. Writes ``<entity>_commands``, numbered from ``first_seq`` and including
    deletes for the emptied brands, and ``product_redirects``, mapping deleted ids to new ids.
    """
    changelogs = read_changelogs(spark, source)
    variants = brand_merges.find_brand_variants(changelogs)
    moves = materialize(brand_merges.plan_product_moves(variants, changelogs))
    commands = brand_merges.build_merge_commands(variants, moves, changelogs[PRODUCT])
    command_logs = as_command_logs(
        number_rows(commands, "seq", ["step", "subject"], first_seq)
    )
    redirects = moves.where("action <> 'blocked'").selectExpr(
        "record_key AS old_id", "new_id"
    )
    tables = {f"{entity}_commands": log for entity, log in command_logs.items()}
    OutputFolder(spark, output).publish_all(tables | {"product_redirects": redirects})
    return moves.drop("seq")


def brand_typo_suggestions(spark: SparkSession, source: str) -> DataFrame:
    """Suggest a stored brand as the likely correction for each unknown brand name.

    Candidates are live brands within a case-insensitive Levenshtein distance of 1. Returns one
    row per unknown name, with the candidate count and the closest match.
    """
    commands = read_table(spark, source, "product_commands")
    return similarity.suggest_typo_corrections(
        commands, read_table(spark, source, "brand_changelog")
    )


def similar_products(
    spark: SparkSession, source: str, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Find live products of the same brand with near-duplicate names.

    The exact duplicate check misses these. Returns every pair whose word sets have a Jaccard
    similarity of at least ``threshold``, ignoring case, word order and repeated words.
    """
    return similarity.find_similar_names(
        read_table(spark, source, "product_changelog"), threshold
    )
