"""Remove lines shared by many documents, using LSM-style sorted runs of line hashes.

A run is a Parquet table of line hashes and their document counts, bucketed and sorted by hash.
Each new batch is filtered against the runs with sort-merge anti joins to exclude lines already
known to be common, then written as a level 0 run. A full level is compacted into a single run on
the next level. All runs use the same bucketing, so the joins shuffle only the new batch.
"""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    md5,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    transform,
    unhex,
    xxhash64,
    zeroifnull,
)

from shelflog.llm.columns import (
    PassthroughColumns,
    ascii_lower,
    document_key,
    join_decisions,
    strip_whitespace,
    text_or_empty,
)
from shelflog.operators.joins import lookup_join
from shelflog.runtime import FAST_PARQUET_OPTIONS, materialize, scratch_folder
from shelflog.settings import shuffle_partitions
from shelflog.sources.output import Table


class LineCountRuns:
    """Incrementally counts the number of documents that contain each line.

    Lines are normalized by trimming whitespace and lowercasing ASCII letters, then compared by
    128-bit hash. A document must not be added in more than one batch.

    A level is compacted once it has ``fanout`` runs. Runs are stored in shared scratch space, or
    under ``path`` for reuse by later jobs. A batch is committed only when the manifest of
    ``levels`` is saved, so a failure leaves the previous state intact. Runs replaced by compaction
    are not deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        min_documents: int = 10,
        fanout: int = 3,
        path: str | None = None,
    ):
        if min_documents < 1 or fanout < 2:
            raise ValueError("min_documents must be at least 1, and fanout at least 2")
        self._spark = spark
        self._fanout = fanout
        self._path = path or scratch_folder(spark)
        self._is_common = col("documents") >= min_documents
        self._manifests = Table(spark, f"{self._path}/manifests")
        manifests = list(self._manifests.notes().values())
        self._batches = [manifest["name"] for manifest in manifests]
        self._layout = {
            "min_documents": min_documents,
            "buckets": shuffle_partitions(spark),
        }
        self.levels: list[list[str]] = []
        if manifests:
            self._layout = manifests[-1]["layout"]
            self.levels = manifests[-1]["levels"]
            if self._layout["min_documents"] != min_documents:
                raise ValueError(
                    f"the runs in {path} were counted with another min_documents"
                )

    def add(self, lines: DataFrame, name: str) -> None:
        """Ingest a batch of `hash_lines` output, skipping it if ``name`` is already committed."""
        if name in self._batches:
            return
        counts = (
            lines.select("document.doc_id", "line_hash")
            .distinct()
            .groupBy("line_hash")
            .agg(count("*").alias("documents"))
        )
        for run in map(self._read_run, chain(*self.levels)):
            counts = counts.join(
                run.where(self._is_common).hint("merge"), "line_hash", "left_anti"
            )

        levels = []
        pending_runs = [self._write_run(counts)]
        for runs in [*self.levels, []]:
            runs, pending_runs = runs + pending_runs, []
            if len(runs) >= self._fanout:
                runs, pending_runs = [], [
                    self._write_run(_merge_runs(map(self._read_run, runs)))
                ]
            levels.append(runs)
        levels = levels if levels[-1] else levels[:-1]
        manifest = {"name": name, "layout": self._layout, "levels": levels}
        self._manifests.write_note(len(self._batches), **manifest)
        self.levels, self._batches = levels, [*self._batches, name]

    def common(self) -> DataFrame:
        """Return the ``line_hash`` of each line seen in at least ``min_documents`` documents."""
        if not self.levels:
            return self._spark.range(0).select(lit(b"").alias("line_hash"))
        counts = _merge_runs(map(self._read_run, chain(*self.levels)))
        return counts.where(self._is_common).select("line_hash")

    def _write_run(self, counts: DataFrame) -> str:
        run_id = uuid.uuid4().hex
        n_buckets = self._layout["buckets"]
        writer = counts.repartition(n_buckets, "line_hash").write.format("parquet")
        writer = writer.bucketBy(n_buckets, "line_hash").sortBy("line_hash")
        with _temporary_table_name(self._spark) as name:
            writer.saveAsTable(
                name, path=f"{self._path}/runs/{run_id}", **FAST_PARQUET_OPTIONS
            )
        return run_id

    def _read_run(self, run_id: str) -> DataFrame:
        location = f"{self._path}/runs/{run_id}".replace("\\", "\\\\").replace(
            "'", "\\'"
        )
        with _temporary_table_name(self._spark) as name:
            self._spark.sql(
                f"CREATE TABLE {name} (line_hash binary, documents long) USING parquet"
                " CLUSTERED BY (line_hash) SORTED BY (line_hash)"
                f" INTO {self._layout['buckets']} BUCKETS LOCATION '{location}'"
            )
            return self._spark.table(name)


def hash_lines(docs: DataFrame) -> DataFrame:
    """Return ``document``, ``line_no`` and ``line_hash`` for each non-blank line."""
    lines = docs.select(
        document_key("text").alias("document"),
        posexplode(_lines()).alias("line_no", "line"),
    )
    trimmed = strip_whitespace(col("line"))
    line_hash = unhex(md5(ascii_lower(trimmed)))
    return lines.where(trimmed != "").select(
        "document", "line_no", line_hash.alias("line_hash")
    )


def drop_common_lines(
    docs: DataFrame,
    runs: LineCountRuns | None = None,
    batches: int = 4,
    name: str | None = None,
) -> DataFrame:
    """Remove common lines from ``text``, and add ``n_lines`` and ``n_dropped``.

    Documents are added to ``runs`` in the given number of ``batches``, which does not affect the
    result. Reuse ``runs`` to clean later documents against the cumulative counts. Pass a ``name``,
    such as the crawl date, to avoid double counting when a call is repeated. By default, a line is
    common if it appears in at least ten documents.

    Text is split on line feeds, and blank lines are always kept. Null or empty text counts as one
    empty line and is returned as an empty string, as is text whose lines are all removed. Rows with
    the same ``doc_id`` (including null) count as one document, but all are returned. Text length
    is unlimited. Empty input returns an empty result.
    """
    if batches < 1:
        raise ValueError("batches must be at least 1")
    runs = runs or LineCountRuns(docs.sparkSession)
    name = name or uuid.uuid4().hex
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    lines = _stage_line_batches(hash_lines(passthrough.rows), batches)
    for batch in range(batches):
        runs.add(lines.where(col("batch") == batch), f"{name}/{batch}")

    dropped = (
        lookup_join(
            lines, materialize(runs.common()), ["line_hash"], "document", "left_semi"
        )
        .groupBy("document")
        .agg(collect_set("line_no").alias("dropped"))
    )
    joined = join_decisions(
        passthrough.rows, document_key("text"), dropped, "left"
    ).withColumns(
        {"lines": _lines(), "dropped": coalesce("dropped", array().cast("array<int>"))}
    )
    keep_indices = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    return passthrough.restore(
        joined,
        text=array_join(
            transform(keep_indices, lambda line_no: col("lines")[line_no]), "\n"
        ),
        n_lines=size("lines").cast("long"),
        n_dropped=size("dropped").cast("long"),
    )


def _lines() -> Column:
    return split(text_or_empty(), "\n")


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Bucketing requires a catalog table. Its data files and DataFrame remain usable after the drop.
    """
    name = f"line_run_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _merge_runs(runs: Iterable[DataFrame]) -> DataFrame:
    """Sum the document counts across runs using sort-merge joins.

    Aggregating their union would give incorrect results in Spark 4.1, which can treat a union of
    bucketed tables as hash-partitioned while still reading each table's buckets separately.
    """

    def merge(counts: DataFrame, run: DataFrame) -> DataFrame:
        other = run.withColumnRenamed("documents", "more").hint("merge")
        total = zeroifnull("documents") + zeroifnull("more")
        return counts.join(other, "line_hash", "full").select(
            "line_hash", total.alias("documents")
        )

    return reduce(merge, runs)


def _stage_line_batches(lines: DataFrame, batches: int) -> DataFrame:
    """Stage lines as Parquet partitioned by document ``batch``, so texts are hashed only once."""
    spark = lines.sparkSession
    path = f"{scratch_folder(spark)}/lines"
    batched = lines.withColumn("batch", pmod(xxhash64("document.doc_id"), lit(batches)))
    batched.write.options(**FAST_PARQUET_OPTIONS).partitionBy("batch").parquet(path)
    return spark.read.schema(batched.schema).parquet(path)
