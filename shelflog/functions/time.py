"""Arithmetic on ``timestamp_ntz`` columns that does not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, pmod

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_micros(ts_col: str) -> Column:
    """Convert a timestamp column to microseconds since the Unix epoch."""
    return expr(f"({ts_col} - {_EPOCH}) div INTERVAL '0.000001' SECOND")


def from_micros(micros: Column) -> Column:
    return expr(_EPOCH) + expr("INTERVAL '0.000001' SECOND") * micros


def time_bucket(ts_col: str, duration_us: int) -> Column:
    """Return the start of the tumbling window containing the timestamp, in epoch microseconds."""
    micros = to_micros(ts_col)
    return micros - pmod(micros, lit(duration_us))
