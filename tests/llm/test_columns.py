"""Tests for passing a caller's columns through an operator."""

import pytest
from pyspark.sql.functions import lit

from shelflog.llm.columns import PassthroughColumns
from tests.support import collect_rows


@pytest.mark.parametrize("name", ["score", "Score", "SCORE"])
def test_result_replaces_existing_column_case_insensitively(spark, name):
    passthrough = PassthroughColumns(
        spark.sql("SELECT 'a' AS text, 1 AS Score, 2 AS other"), "text"
    )
    restored_df = passthrough.restore(passthrough.rows, **{name: lit(9)})
    assert restored_df.columns == ["text", name, "other"]
    assert collect_rows(restored_df) == [{"text": "a", name: 9, "other": 2}]
