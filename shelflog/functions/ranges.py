"""Assign values to range buckets defined by sorted boundaries."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, from_json, get, lit, when


def array_literal(values: Iterable[float], element_type: str) -> Column:
    """Build an array expression that is constant-folded to one literal, regardless of length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def bucket_index(value: Column, boundaries: Sequence[int]) -> Column:
    """Count the sorted boundaries that are less than ``value``, using binary search."""
    boundary_array = array_literal(boundaries, "bigint")

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(boundary_array, index + step - 1) < value, index + step
        ).otherwise(index)

    steps = [1 << bit for bit in reversed(range(len(boundaries).bit_length()))]
    return aggregate(array_literal(steps, "int"), lit(0), advance)
