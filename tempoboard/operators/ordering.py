"""Skew-tolerant top-N selection, ranking and running aggregates.

``Window.partitionBy(group)`` processes each group in a single task. That does not scale for
skewed keys such as the eight leaderboards or a very popular map. ``OrderedGroups`` detects
oversized groups by sampling and range-partitions them into slices on the sort key. Window
functions then run per slice, and the results are combined with partial aggregates of the other
slices. Results are exact regardless of the slice boundaries, the rows are shuffled once, and
groups of normal size use a plain window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tempoboard.operators.skew import (
    in_bounded_tasks,
    get_min_partitions,
    get_slice_size,
)
from tempoboard.rules import TOP_N
from tempoboard.storage.scratch import materialize

SortOrder = Sequence[Column | str]

_SAMPLES_PER_SLICE = 16
_EVERYTHING = "_everything"
_IS_CUT = "_is_cut"
_SLICE = "_slice"
_SALT = "_salt"


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, n: int = TOP_N
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``position``.

    Spark applies the per-group limit before the shuffle, so large groups do not cause skew.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).where(F.col("position") <= n)


def top_n_overall(df: DataFrame, order_by: SortOrder, n: int = TOP_N) -> DataFrame:
    """Return the first ``n`` rows overall in ascending order, with a 1-based ``position``."""
    return with_position(df.orderBy(*order_by).limit(n), order_by)


def with_position(
    small_df: DataFrame, order_by: SortOrder, descending: bool = False
) -> DataFrame:
    """Add a 1-based ``position``. The input must have a small, fixed upper bound on its size."""
    keyed_row = F.struct(_sort_key(order_by), F.struct("*").alias("row"))
    sorted_rows = F.sort_array(F.collect_list(keyed_row), asc=not descending)["row"]
    exploded = small_df.agg(sorted_rows.alias("rows")).select(F.posexplode("rows"))
    return exploded.select("col.*", (F.col("pos") + 1).alias("position"))


def _sort_key(order_by: SortOrder) -> Column:
    sort_cols = [F.col(col) if isinstance(col, str) else col for col in order_by]
    return F.struct(*[col.alias(f"part{i}") for i, col in enumerate(sort_cols)])


def with_binary_search(
    df: DataFrame,
    output_col: str,
    sorted_array_col: str,
    value: Column,
    max_length: int,
) -> DataFrame:
    """Add the number of elements in a sorted array that are <= ``value``, using binary search."""
    df = df.withColumn(output_col, F.lit(0))
    index = F.col(output_col)
    for bit in reversed(range(max_length.bit_length())):
        next_index = index + (1 << bit)
        should_advance = F.get(sorted_array_col, next_index - 1) <= value
        df = df.withColumn(
            output_col, F.when(should_advance, next_index).otherwise(index)
        )
    # The generator acts as an optimization barrier. Without it, a filter or join on the result
    # would make Catalyst inline the steps into each other, tripling the expression size per step.
    return df.withColumn(output_col, F.explode(F.array(index)))


class _WindowSpecs(NamedTuple):
    """Window specs that share one partitioning and sort order."""

    whole: WindowSpec
    order: SortOrder

    def ordered(self, backwards: bool = False) -> WindowSpec:
        return self.whole.orderBy(*map(F.desc if backwards else F.asc, self.order))

    def passed(self, backwards: bool = False) -> WindowSpec:
        return self.ordered(backwards).rowsBetween(Window.unboundedPreceding, -1)


class SlicedWindowFunction(NamedTuple):
    """A window function decomposed so that it can be evaluated per slice.

    Attributes:
        within: Computes the local result over the rows of one slice.
        summary: Computes a slice's partial aggregate, given the sort key.
        across: Computes a slice's carry-over value from the partial aggregates of the other slices.
        combine: Merges ``within`` and ``across`` into the final result; ``across`` may be null.
    """

    within: Callable[[_WindowSpecs], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, _WindowSpecs], Column]
    combine: Callable[[Column, Column], Column]


def _null_safe_add(one: Column, other: Column) -> Column:
    return F.zeroifnull(one) + F.zeroifnull(other)


def _build_window_aggregate(
    agg_fn: Callable, value: Column, frame_fn: Callable, combine_fn: Callable
) -> SlicedWindowFunction:
    def apply_window(col: Column, windows: _WindowSpecs) -> Column:
        return agg_fn(col).over(frame_fn(windows))

    return SlicedWindowFunction(
        lambda windows: apply_window(value, windows),
        lambda _: agg_fn(value),
        apply_window,
        combine_fn,
    )


def rank(descending: bool = False) -> SlicedWindowFunction:
    """Compute the SQL ``rank``: 1 plus the number of rows that sort strictly before this row."""
    preceding_count = _build_window_aggregate(
        F.sum, F.lit(1), lambda windows: windows.passed(descending), _null_safe_add
    )
    return preceding_count._replace(
        within=lambda windows: F.rank().over(windows.ordered(descending)).cast("long")
    )


def group_sum(value: Column) -> SlicedWindowFunction:
    """Sum ``value`` over the whole group."""
    return _build_window_aggregate(
        F.sum,
        value,
        lambda windows: windows.whole,
        lambda slice_sum, total: F.nvl(total, slice_sum),
    )


def group_size() -> SlicedWindowFunction:
    """Count the rows in the group."""
    return group_sum(F.lit(1))


def sum_preceding(value: Column) -> SlicedWindowFunction:
    """Sum ``value`` over the preceding rows; 0 if there are none."""
    return _build_window_aggregate(F.sum, value, _WindowSpecs.passed, _null_safe_add)


def max_preceding(value: Column) -> SlicedWindowFunction:
    """Compute the maximum of ``value`` over the preceding rows."""
    return _build_window_aggregate(F.max, value, _WindowSpecs.passed, F.greatest)


def max_following(value: Column) -> SlicedWindowFunction:
    """Compute the maximum of ``value`` over the following rows."""
    return _build_window_aggregate(
        F.max, value, lambda windows: windows.passed(backwards=True), F.greatest
    )


def _adjacent_row(
    offset_fn: Callable, boundary_fn: Callable, columns: Sequence[str]
) -> SlicedWindowFunction:
    def apply_window(col: Column, windows: _WindowSpecs) -> Column:
        return offset_fn(col).over(windows.ordered())

    row = F.struct(*columns)
    return SlicedWindowFunction(
        lambda windows: apply_window(row, windows),
        lambda key: boundary_fn(row, key),
        apply_window,
        F.coalesce,
    )


def previous_row(*columns: str) -> SlicedWindowFunction:
    """Return the given columns of the previous row as a struct; null for the first row."""
    return _adjacent_row(F.lag, F.max_by, columns)


def next_row(*columns: str) -> SlicedWindowFunction:
    """Return the given columns of the next row as a struct; null for the last row."""
    return _adjacent_row(F.lead, F.min_by, columns)


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows in ascending order, for evaluating window functions on skewed data::

        by_time = OrderedGroups.of(plays, ["beatmap_md5"], ["time", "id"])
        by_time.running(to_beat=max_preceding(F.col("pp"))).rows

    Rows that tie on the sort key may or may not be in each other's window frame. This does not
    affect ``rank`` or group totals.
    """

    _rows: DataFrame
    _by: list[str]
    _order: SortOrder
    _row_count: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        group_cols: Sequence[str],
        order_by: SortOrder,
        from_files: bool = False,
    ) -> "OrderedGroups":
        """Count the rows and split oversized groups into slices.

        This scans the input several times, so it is materialized first unless ``from_files``
        indicates that it is read directly from files.
        """
        if not group_cols:
            df = df.withColumn(_EVERYTHING, F.lit(0))
            group_cols = [_EVERYTHING]
            from_files = False
        df = df if from_files else materialize(df)
        row_count = df.count()
        groups = cls(df, list(group_cols), order_by, row_count)
        slice_size = get_slice_size(df.sparkSession, row_count)
        return groups._cut(slice_size) if row_count > slice_size else groups

    @property
    def rows(self) -> DataFrame:
        """The rows with the window columns added so far, without internal helper columns."""
        return self._rows.drop(_EVERYTHING, _IS_CUT, _SLICE, _SALT)

    def running(self, **window_fns: SlicedWindowFunction) -> "OrderedGroups":
        """Add one column per window function, named after its keyword."""
        df, partition_cols = self._rows, self._by
        carry_cols = {name: F.lit(None) for name in window_fns}
        if self._has_cuts:
            df = df.join(
                F.broadcast(self._carry(window_fns)), [*self._by, _SLICE], "left"
            )
            partition_cols = [*self._by, _SLICE, _SALT]
            carry_cols = {name: F.col("_carry")[name] for name in window_fns}
        if get_min_partitions(df.sparkSession, self._row_count) > 1:
            df = in_bounded_tasks(df, partition_cols, self._row_count)
        windows = _WindowSpecs(Window.partitionBy(partition_cols), self._order)
        result_cols = [
            fn.combine(fn.within(windows), carry_cols[name]).alias(name)
            for name, fn in window_fns.items()
        ]
        return replace(self, _rows=df.select(*self._rows.columns, *result_cols))

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter the rows. Subsequent window functions apply only to the remaining rows."""
        filtered = self._rows.where(condition)
        return replace(
            self, _rows=materialize(filtered) if self._has_cuts else filtered
        )

    @property
    def _has_cuts(self) -> bool:
        return _SLICE in self._rows.columns

    def _cut(self, slice_size: int) -> "OrderedGroups":
        df = self._rows
        sort_key = _sort_key(self._order)
        stride = min(_SAMPLES_PER_SLICE, slice_size)
        boundary_keys = F.filter(
            F.sort_array(F.collect_list(sort_key)),
            lambda _, index: (index + 1) % stride == 0,
        )
        boundaries = (
            df.sample(stride / slice_size, seed=0)
            .groupBy(self._by)
            .agg(boundary_keys.alias("_cuts"))
            .where(F.size("_cuts") > 0)
        )
        # Sampling is nondeterministic, so collect the boundaries to keep them stable across scans.
        collected_boundaries = boundaries.toArrow()
        if not collected_boundaries.num_rows:
            return self
        broadcast_boundaries = F.broadcast(
            df.sparkSession.createDataFrame(collected_boundaries, boundaries.schema)
        )
        with_boundaries = df.join(broadcast_boundaries, self._by, "left")
        bucketed = with_binary_search(
            with_boundaries,
            _SLICE,
            "_cuts",
            sort_key,
            max(map(len, collected_boundaries["_cuts"])),
        )
        # Rows whose sort key equals a boundary get their own slice and are salted, so that even
        # a hot key shared by most rows is spread across tasks.
        is_on_boundary = F.get("_cuts", F.col(_SLICE) - 1).eqNullSafe(sort_key)
        sliced = bucketed.select(
            *df.columns,
            F.col("_cuts").isNotNull().alias(_IS_CUT),
            (F.col(_SLICE) * 2 - is_on_boundary.cast("int")).alias(_SLICE),
            F.when(is_on_boundary, F.xxhash64(*df.columns)).alias(_SALT),
        )
        return replace(self, _rows=sliced)

    def _carry(self, window_fns: dict[str, SlicedWindowFunction]) -> DataFrame:
        """Compute each slice's carry-over values from the partial aggregates of its split group."""
        sort_key = _sort_key(self._order)
        partial_aggs = (
            self._rows.where(_IS_CUT)
            .groupBy(*self._by, _SLICE)
            .agg(*[fn.summary(sort_key).alias(name) for name, fn in window_fns.items()])
        )
        slice_windows = _WindowSpecs(Window.partitionBy(self._by), [_SLICE])
        carry_cols = [
            fn.across(F.col(name), slice_windows).alias(name)
            for name, fn in window_fns.items()
        ]
        return partial_aggs.select(
            *self._by, _SLICE, F.struct(*carry_cols).alias("_carry")
        )


def with_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    descending: bool = False,
) -> DataFrame:
    """Add each row's 1-based ``rank`` within its group."""
    return (
        OrderedGroups.of(df, group_cols, order_by).running(rank=rank(descending)).rows
    )


def with_cumulative_counts(
    histogram: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add the cumulative and total counts that ``percentile`` requires.

    The histogram must have one row per group and value, with its count in ``n``.
    """
    groups = OrderedGroups.of(histogram, group_cols, [value_col])
    return groups.running(
        below=sum_preceding(F.col("n")), population=group_sum(F.col("n"))
    ).rows


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate to the smallest value with at least ``percent`` of its group at or below it.

    Spark's built-in exact percentile would collect all of a group's distinct values in one task.
    """
    reaches_percentile = (F.col("below") + F.col("n")) * 100 >= F.col(
        "population"
    ) * percent
    return F.min(F.when(reaches_percentile, F.col(value_col)))
