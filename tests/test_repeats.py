"""Tests for splitting off possible duplicates so that the remaining rows avoid a shuffle."""

import pytest

from shelflog.operators.joins import split_possible_duplicates
from shelflog.runtime import materialize
from shelflog.settings import MAX_BROADCAST_BYTES
from tests.support import assert_same_rows, create_session, get_shuffle_schemas


@pytest.mark.parametrize("limit, most_shuffled", [(1_000_000, 30), (-1, 300)])
def test_splits_possible_duplicates_from_unique_rows(spark, limit, most_shuffled):
    session = create_session(spark, {MAX_BROADCAST_BYTES: limit})
    df = materialize(
        session.range(1000).union(session.range(5)).selectExpr("nullif(id, 0) id")
    )
    unique_df, candidates_df = split_possible_duplicates(df, session.range(995, 2000))
    assert_same_rows(unique_df.union(candidates_df), df)
    assert unique_df.where("id IS NULL OR id NOT BETWEEN 5 AND 994").isEmpty()
    assert candidates_df.count() <= most_shuffled
    assert not get_shuffle_schemas(unique_df)
