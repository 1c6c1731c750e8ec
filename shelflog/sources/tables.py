"""The input tables and their declared schemas.

A table ``name`` in a source directory resolves to the first of these that exists: Parquet at
``name.parquet``, JSON Lines at ``name.jsonl``, or an upstream job's output table at ``name``.
"""

from collections.abc import Iterable, Iterator
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from shelflog.model import ENTITIES, Entity, Logs, struct_of
from shelflog.runtime import map_concurrently
from shelflog.settings import MAX_BATCH_BYTES
from shelflog.sources import filesystem
from shelflog.sources.filesystem import FileVersion
from shelflog.sources.json_lines import parse_json_lines, read_json_lines
from shelflog.sources.output import Table

WIRE_RECORDS = struct_of(
    log_offset=LongType(),
    topic=StringType(),
    partition_no=LongType(),
    ts=TimestampNTZType(),
    key_bytes=BinaryType(),
    value_bytes=BinaryType(),
)

SCHEMAS = {
    **{f"{entity.name}_commands": entity.log_schema for entity in ENTITIES},
    **{f"{entity.name}_changelog": entity.log_schema for entity in ENTITIES},
    "wire_records": WIRE_RECORDS,
    "outside_records": WIRE_RECORDS,
    "catalog_lines": struct_of(line_no=LongType(), line_text=StringType()),
    "product_feed": struct_of(
        row_id=LongType(),
        product_name=StringType(),
        brand_name=StringType(),
        category_name=StringType(),
        category_parent=StringType(),
        price_cents=LongType(),
    ),
    "retired_keys": struct_of(entity=StringType(), record_key=StringType()),
    "pair_reviews": struct_of(
        review_id=LongType(),
        left_key=StringType(),
        right_key=StringType(),
        same_article=BooleanType(),
        held_out=BooleanType(),
    ),
    "part": struct_of(
        p_partkey=LongType(),
        p_name=StringType(),
        p_brand=StringType(),
        p_type=StringType(),
    ),
}


class SchemaMismatch(ValueError):
    """Raised when a declared field is missing from a table or has a different type."""


class InputTable:
    """A source table validated against its declared schema. Extra fields are allowed."""

    def __init__(self, spark: SparkSession, source: str, name: str):
        self._spark = spark
        self._name = name
        stem = f"{source}/{name}"
        extensions = (
            e for e in (".parquet", ".jsonl", "") if filesystem.exists(spark, stem + e)
        )
        if (extension := next(extensions, None)) is None:
            raise FileNotFoundError(
                f"{source} has no {name}.parquet, {name}.jsonl or {name}"
            )
        self._path = stem + extension
        # A glob pattern lets the streaming source read a single file as well as a directory.
        self._pattern = f"{source}/{{{name}}}{extension}"
        self.is_json = extension == ".jsonl"
        self.is_output = not extension

    @cached_property
    def schema(self) -> StructType:
        return self.read().schema

    def read(self) -> DataFrame:
        expected_schema = SCHEMAS[self._name]
        if self.is_json:
            df = read_json_lines(self._spark, self._path, expected_schema)
        elif self.is_output:
            df = Table(self._spark, self._path).read()
        else:
            df = self._spark.read.parquet(self._path)
        if mismatches := list(_find_schema_mismatches(expected_schema, df.schema)):
            raise SchemaMismatch(f"table {self._path}: {'; '.join(mismatches)}")
        return df

    def next_batch(self) -> int | None:
        """Return the next batch ID of an upstream job's output, or ``None`` for other tables."""
        if not self.is_output:
            return None
        return max(Table(self._spark, self._path).batches(), default=-1) + 1

    def files(self, before: int | None = None) -> list[FileVersion]:
        """List the current data files, limiting upstream output to batches prior to ``before``."""
        paths = (
            Table(self._spark, self._path).paths(0, before)
            if self.is_output
            else [self._path]
        )
        return [
            file
            for path in paths
            for file in filesystem.list_data_files(self._spark, path)
        ]

    def read_files(self, files: list[FileVersion]) -> DataFrame:
        """Read a subset of the table's `files`."""
        paths = [file.path for file in files]
        reader = self._spark.read.schema(self.schema)
        if not paths:
            return reader.parquet().limit(0)
        if self.is_json:
            return parse_json_lines(self._spark.read.text(paths), self.schema)
        if any(file.is_in_partition for file in files):
            reader = reader.option("basePath", self._path)
        return reader.parquet(*paths)

    def stream(self) -> DataFrame:
        """Read the table as a stream. File order is not guaranteed."""
        if self.is_output:
            raise ValueError(
                f"the files of {self._path} include superseded ones; replay it"
            )
        max_bytes = MAX_BATCH_BYTES.of(self._spark)
        # By default, Spark ignores files more than a week older than the newest file.
        reader = self._spark.readStream.options(
            maxBytesPerTrigger=max_bytes, maxFileAge="36500d"
        )
        if self.is_json:
            return parse_json_lines(reader.text(self._pattern), self.schema)
        return reader.schema(self.schema).parquet(self._pattern)


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return InputTable(spark, source, name).read()


def command_tables(spark: SparkSession, source: str) -> dict[Entity, InputTable]:
    return {
        entity: InputTable(spark, source, f"{entity.name}_commands")
        for entity in ENTITIES
    }


def read_commands(
    spark: SparkSession, source: str, entities: Iterable[Entity] = ENTITIES
) -> Logs:
    return map_concurrently(
        spark, lambda e: read_table(spark, source, f"{e.name}_commands"), entities
    )


def read_changelogs(
    spark: SparkSession, source: str, entities: Iterable[Entity] = ENTITIES
) -> Logs:
    return map_concurrently(
        spark, lambda e: read_table(spark, source, f"{e.name}_changelog"), entities
    )


def read_wire_records(
    spark: SparkSession, source: str, name: str = "wire_records"
) -> DataFrame:
    """Read wire records with only their declared columns, so that duplicates compare equal."""
    return read_table(spark, source, name).select(*WIRE_RECORDS.names)


def _find_schema_mismatches(
    expected: StructType, actual: StructType, prefix: str = ""
) -> Iterator[str]:
    for field in expected:
        path = prefix + field.name
        expected_type = field.dataType
        if field.name not in actual.names:
            yield f"{path} is missing"
            continue
        actual_type = actual[field.name].dataType
        if isinstance(expected_type, StructType) and isinstance(
            actual_type, StructType
        ):
            yield from _find_schema_mismatches(expected_type, actual_type, f"{path}.")
        elif actual_type != expected_type:
            yield f"{path} is {actual_type.simpleString()}, not {expected_type.simpleString()}"
