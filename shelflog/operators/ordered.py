"""Running aggregates and row numbers that never put a hot key, or a whole table, in one task.

Most catalog rules depend on a key's preceding rows. A plain window handles keys without skew.
A hot key is range-partitioned into slices by its sort order, and the window runs on each slice
independently. Each slice is also aggregated, and every row then merges its window result with
the partial aggregates of the preceding slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import accumulate
from operator import or_
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    first,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from shelflog.operators.skew import SLICE, Slices, find_slices
from shelflog.runtime import check_size, materialize, materialize_if_expensive
from shelflog.sizes import has_fixed_width

_CARRIED = "_carried"
_KEY_CHECK = "_key_check"
# monotonically_increasing_id stores the partition ID above this many low bits.
_ROW_BITS = 33


@dataclass(frozen=True)
class ScanAggregate:
    """A running aggregate over a key's preceding or following rows. Null values are ignored.

    ``merge`` combines the partial results for nearer and farther rows. Without an ``aggregate``,
    the nearest value is used. ``columns`` is set if the value is just a struct of those columns.
    """

    value: Column
    merge: Callable[[Column, Column], Column] = coalesce
    aggregate: Callable[[Column], Column] | None = None
    columns: Sequence[str] = ()

    def gather(self, values: Column) -> Column:
        """Return the window function that aggregates ``values``."""
        return (
            self.aggregate(values) if self.aggregate else last(values, ignorenulls=True)
        )

    def before_row(self, window: WindowSpec) -> Column:
        """Aggregate the rows that precede the current row in ``window``."""
        if not self.columns:
            return self.gather(self.value).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )
        # Build the struct last to avoid shuffling a second copy of the columns.
        lagged = [lag(column).over(window).alias(column) for column in self.columns]
        return when(row_number().over(window) > 1, struct(*lagged))


def adjacent_row(*columns: str) -> ScanAggregate:
    """Take a struct of ``columns`` from the adjacent row (lag or lead), even if they are null."""
    return ScanAggregate(struct(*columns), columns=columns)


def nearest(value: Column) -> ScanAggregate:
    """Take the nearest non-null value."""
    return ScanAggregate(value)


def total(value: Column) -> ScanAggregate:
    """Sum an integer column, or count the rows where a condition is true."""
    return ScanAggregate(
        value.cast("long"), lambda near, far: coalesce(near + far, near, far), F.sum
    )


def greatest(value: Column) -> ScanAggregate:
    return ScanAggregate(value, F.greatest, F.max)


def least(value: Column) -> ScanAggregate:
    return ScanAggregate(value, F.least, F.min)


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by key and ordered, for chaining window scans that share one shuffle.

    Keys must not be null. Null order values sort first; see `find_slices` for the supported
    order column types.
    """

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]
    _slices: Slices | None

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Self:
        """Create a timeline, detecting hot keys in ``rows``."""
        rows = materialize_if_expensive(rows)
        return cls.cut(rows, keys, order, find_slices(rows, keys, _pack_columns(order)))

    @classmethod
    def cut(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        slices: Slices | None,
    ) -> Self:
        """Create a timeline from precomputed hot key slices, split on a prefix of ``order``.

        With ``slices``, each scan makes an extra pass over the hot keys' rows.
        """
        return cls(slices.assign(rows) if slices else rows, keys, order, slices)

    def look_back(self, **aggs: ScanAggregate) -> Self:
        """Add a column per aggregate over the key's preceding rows; null if there are none."""
        return replace(self, _rows=self._scan(aggs, ahead=False))

    def look_ahead(self, **aggs: ScanAggregate) -> Self:
        """Add a column per aggregate over the key's following rows; null if there are none."""
        return replace(self, _rows=self._scan(aggs, ahead=True))

    def share_among_ties(self, column: str, *match_cols: str) -> Self:
        """Fill in ``column`` from a row with the same key, order and ``match_cols`` values."""
        tie_window = Window.partitionBy(*self._parts(), *self._order, *match_cols)
        fill_value = first(column, ignorenulls=True).over(tie_window)
        rows = self._rows.repartition(*self._parts())
        return replace(self, _rows=rows.withColumn(column, fill_value))

    def split_by(self, *keys: str) -> Self:
        """Add ``keys`` to the window partitioning, which needs no extra shuffle."""
        return replace(self, _keys=[*self._keys, *keys])

    def where(self, condition: Column) -> Self:
        return replace(self, _rows=self._rows.where(condition))

    def with_columns(self, **columns: Column) -> Self:
        """Add or replace columns other than the key and order columns."""
        return replace(self, _rows=self._rows.withColumns(columns))

    def rows(self) -> DataFrame:
        return self._rows.drop(SLICE) if self._slices else self._rows

    def _parts(self) -> list[str]:
        return [*self._keys, SLICE] if self._slices else list(self._keys)

    def _scan(self, aggs: dict[str, ScanAggregate], ahead: bool) -> DataFrame:
        direction = desc if ahead else asc
        partition_cols = self._parts()
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(direction, self._order)
        )
        scanned = self._rows.withColumns(
            {n: agg.before_row(window) for n, agg in aggs.items()}
        )
        if not self._slices:
            return scanned

        # At most one row per slice, so about `MAX_SLICES` rows regardless of input size.
        prefix_aggs = self._carried(aggs, ahead)
        if has_fixed_width(prefix_aggs.schema[_CARRIED].dataType):
            # Each slice belongs to one key hash, so a second hash can replace the keys in the join.
            partition_cols = [SLICE, _KEY_CHECK]
            key_check = {_KEY_CHECK: xxhash64(lit(1), *self._keys)}
            prefix_aggs = broadcast(
                prefix_aggs.withColumns(key_check).drop(*self._keys)
            )
            joined = scanned.withColumns(key_check).join(
                prefix_aggs, partition_cols, "left"
            )
        else:
            prefix_aggs, fits_broadcast, _ = check_size(prefix_aggs)
            prefix_aggs = prefix_aggs.hint("broadcast" if fits_broadcast else "merge")
            joined = scanned.join(prefix_aggs, partition_cols, "left")
        merged = {
            n: agg.merge(col(n), col(f"{_CARRIED}.{n}")) for n, agg in aggs.items()
        }
        return joined.withColumns(merged).select(scanned.columns)

    def _carried(self, aggs: dict[str, ScanAggregate], ahead: bool) -> DataFrame:
        """For each slice of a hot key, aggregate all slices that precede it in scan order."""
        slices = self._slices
        step, end_slice, nearest_by = (
            (-1, slices.first, min_by) if ahead else (1, slices.last, max_by)
        )

        def aggregate_slice(agg: ScanAggregate) -> Column:
            if agg.aggregate:
                return agg.aggregate(agg.value)
            sort_key = when(agg.value.isNotNull(), _pack_columns(self._order))
            # A row with a null sort key sorts first, so use it only if no other row has a value.
            return coalesce(nearest_by(agg.value, sort_key), any_value(agg.value, True))

        has_value = reduce(or_, [agg.value.isNotNull() for agg in aggs.values()])
        partial_aggs = (
            self._rows.where(slices.is_hot & has_value)
            .groupBy(*self._keys, SLICE)
            .agg(*[aggregate_slice(agg).alias(name) for name, agg in aggs.items()])
        )
        window = Window.partitionBy(*self._keys).orderBy(col(SLICE) * step)
        running_aggs = [
            agg.gather(col(n)).over(window).alias(n) for n, agg in aggs.items()
        ]
        # Slices without values have no partial aggregate, so fill up to the next slice with one.
        last_target_slice = coalesce(lead(SLICE).over(window), end_slice)
        target_slice = explode(sequence(col(SLICE) + step, "_reach"))
        return (
            partial_aggs.withColumns(
                {_CARRIED: struct(*running_aggs), "_reach": last_target_slice}
            )
            .where(col(SLICE) != col("_reach"))
            .select(*self._keys, target_slice.alias(SLICE), _CARRIED)
        )


def look_back(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggs: ScanAggregate
) -> DataFrame:
    """Apply a single `Timeline.look_back` to ``rows``."""
    return Timeline.of(rows, keys, order).look_back(**aggs).rows()


def look_ahead(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggs: ScanAggregate
) -> DataFrame:
    """Apply a single `Timeline.look_ahead` to ``rows``."""
    return Timeline.of(rows, keys, order).look_ahead(**aggs).rows()


def number_rows(
    rows: DataFrame, output_col: str, order: Sequence[Column | str] = (), start: int = 1
) -> DataFrame:
    """Materialize ``rows`` and number them consecutively, in a total ``order`` if one is given.

    Each partition numbers its own rows; only the partition sizes are collected to the driver.
    """
    if order:
        rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    with_ids = materialize(rows.withColumn(output_col, monotonically_increasing_id()))
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    sizes = dict(with_ids.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=start
    )
    partition_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    return with_ids.withColumn(
        output_col, partition_offset + col(output_col).bitwiseAND((1 << _ROW_BITS) - 1)
    )


def _pack_columns(columns: Sequence[str]) -> Column:
    """Pack multiple columns into a struct, leaving a single column unwrapped.

    A plain numeric column allows hash aggregation, whereas a struct forces sort aggregation.
    """
    return col(columns[0]) if len(columns) == 1 else struct(*columns)
