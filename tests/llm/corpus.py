"""Helpers for building small test corpora. All words and text are synthetic."""

import random
import re
from collections.abc import Iterable
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import get_physical_plan

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
WORDS = [
    "".join(parts)
    for parts in product("bdklmnrstw", "aeiouéß", "dlnrst", ["", "a", "en"])
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "É é\x00 茶🍵 x y\x1f\x85 ▁z",
    "a\r\n\r\nb\n",
]


def prose(seed: int, words: int = 60) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def document_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table of documents from ``(doc_id, text[, source])`` tuples."""
    records = [
        {"doc_id": doc_id, "text": text, "source": source[0] if source else "web"}
        | {"n_chars": None if text is None else len(text)}
        for doc_id, text, *source in rows
    ]
    return pa.Table.from_pylist(records, DOCUMENT_SCHEMA)


def documents(spark: SparkSession, rows: Iterable[tuple] = ()) -> DataFrame:
    return spark.createDataFrame(document_table(rows))


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the given columns plus some with edge-case names, each set to its own name."""
    return df.select(
        "*", *[lit(name).alias(name) for name in extra_column_values(*names)]
    )


def extra_column_values(*names: str) -> dict[str, str]:
    return {
        name: name for name in (*names, "_carried_0", "_slice", "_result", "a.b `c`")
    }


def assert_extra_columns_preserved(rows: list[dict], *names: str) -> None:
    assert rows and all(
        extra_column_values(*names).items() <= row.items() for row in rows
    )


def assert_native_plan(df: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", get_physical_plan(df)
    )
