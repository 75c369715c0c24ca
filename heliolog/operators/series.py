"""Scalable window computations over ordered series.

A window partitioned by site puts a site's entire history into one task. `with_running_columns`
instead splits each series into time slices and processes them in parallel. State from earlier
slices is propagated through a summary table with one row per slice, so the results are identical
to those of a single window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from math import ceil

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from heliolog.functions.times import HOUR_S, floor_to, to_wall_seconds
from heliolog.operators.keyed import last_per_key, union_all
from heliolog.session import SHUFFLE_PARTITIONS
from heliolog.workspace import materialize

SLICE = "_slice"
MAX_SLICE_ROWS = 500_000
ROWS_PER_TASK = 200_000

_MIN_SLICE_ID = -(2**63)


@dataclass(frozen=True)
class Series:
    """Specifies how rows are grouped, ordered and sliced into series.

    Rows with equal `keys`, which must not be null, form one series. `order` starts with a timestamp
    or integer column, and ties are only allowed among rows whose order does not matter.
    `slice_width` is in seconds or in units of that integer column, or None for slices of similar
    row count. It controls how much data one task sorts and never affects results.

    `drop_repeats` deduplicates rows and also receives any additional grouping keys. Duplicates fall
    in the same slice, so this needs no extra shuffle. Use it with `fitted_to`, so that duplicates
    are removed before slicing if they would make a slice too large.

    `row_count` is the approximate number of rows. It determines the partition count and never
    affects results. If it is unset, the rows are counted before slicing. If they are expensive to
    compute, take the count from their source with `sized_for` or `fitted_to`.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    slice_width: int | None = HOUR_S
    drop_repeats: Callable[..., DataFrame] = lambda rows, *keys: rows
    row_count: int | None = field(default=None, compare=False)

    def sized_for(self, *tables: DataFrame) -> "Series":
        """Return a copy with `row_count` set to the total number of rows in `tables`."""
        return replace(
            self, row_count=union_all(table.select() for table in tables).count()
        )

    def fitted_to(self, *tables: DataFrame) -> "Series":
        """Return a copy sized for `tables`, sliced by row count if any slice would be too large.

        Such skew only arises from a stuck clock or a burst of rows. The check reads only the key
        and time columns, whereas slicing by row count costs an extra shuffle. Pass every table
        whose rows will be sliced.
        """
        union_df = union_all(tables)
        slice_sizes_df = union_df.groupBy(
            *self.keys, self.slice_of(self.position(union_df))
        ).count()
        total_rows, max_rows = slice_sizes_df.agg(
            F.zeroifnull(F.sum("count")), F.zeroifnull(F.max("count"))
        ).first()
        width = self.slice_width if max_rows <= MAX_SLICE_ROWS else None
        return replace(self, slice_width=width, row_count=total_rows)

    def position(self, df: DataFrame) -> Column:
        """Return the first order column as a long, converting timestamps to seconds."""
        name = self.order[0]
        data_type = df.schema[name].dataType
        if isinstance(data_type, TimestampNTZType):
            return to_wall_seconds(F.col(name))
        if isinstance(data_type, TimestampType):
            return F.unix_seconds(name)
        return F.col(name).cast("long")

    def slice_of(self, position: Column) -> Column:
        """Return the start of the slice that contains `position`."""
        return F.coalesce(floor_to(position, self.slice_width), F.lit(_MIN_SLICE_ID))

    def in_slices(self, df: DataFrame) -> DataFrame:
        """Add the slice column to `df` and co-locate each slice's rows in one partition."""
        if SLICE in df.columns:
            return df
        if self.row_count is None:
            return self.sized_for(df).in_slices(df)
        partition_args = self._tasks(df)
        if self.slice_width is None:
            ranged_df = self.drop_repeats(df)
            ranged_df = ranged_df.repartitionByRange(
                *partition_args, *self.keys, *self.order, F.hash(*df.columns)
            )
            # Range bounds are nondeterministic, so materialize to keep the slice IDs stable.
            sliced_df = materialize(
                ranged_df.withColumn(SLICE, F.spark_partition_id()), "slices"
            )
            return sliced_df.repartition(*partition_args, SLICE, *self.keys)
        sliced_df = df.withColumn(SLICE, self.slice_of(self.position(df)))
        return self.drop_repeats(
            sliced_df.repartition(*partition_args, SLICE, *self.keys), SLICE
        )

    def within_slice(self, backward: bool = False) -> WindowSpec:
        """Return an ordered window over the rows of one slice."""
        return _build_ordered_window([SLICE, *self.keys], self.order, backward)

    def across_slices(self, backward: bool = False) -> WindowSpec:
        """Return an ordered window over the slices of one series."""
        return _build_ordered_window(self.keys, [SLICE], backward)

    def _tasks(self, df: DataFrame) -> list[int]:
        """Return the shuffle partition count in a list, or `[]` if Spark's default is enough.

        Spark sizes partitions by compressed bytes, which greatly underestimates the memory needed
        to sort sample data.
        """
        spark = df.sparkSession
        required_partitions = ceil(self.row_count / ROWS_PER_TASK)
        default_partitions = min(
            int(spark.conf.get(SHUFFLE_PARTITIONS)),
            spark.sparkContext.defaultParallelism,
        )
        return [required_partitions] if required_partitions > default_partitions else []


def drop_copies(rows: DataFrame, *_: str) -> DataFrame:
    """Drop exact duplicates. Use as `drop_repeats` for recordings, whose duplicates are exact."""
    return rows.distinct()


@dataclass(frozen=True)
class Running:
    """A cumulative computation over a series.

    `state` is the state of a single row. `accumulate` takes the states of consecutive row segments
    and returns the cumulative state at each one. `merge` combines the states of two adjacent
    segments, either of which may be null. `finish` converts a state to the output value.
    """

    state: Column
    accumulate: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]
    finish: Callable[[Column], Column] = lambda state: state
    skips_own_row: bool = False
    backward: bool = False

    def before_row(self) -> "Running":
        """Return a copy that excludes the current row, giving null on a series' first row."""
        return replace(self, skips_own_row=True)

    def from_the_end(self) -> "Running":
        """Return a copy that accumulates in reverse order, from the last row to the first."""
        return replace(self, backward=True)


def with_running_columns(
    df: DataFrame, series: Series, **columns: Running
) -> DataFrame:
    """Add running values to `df` as new columns, computing and shuffling its rows only once."""
    partial_df = _accumulate_within_slices(df, series, columns)
    shifted_df = partial_df.withColumns(
        {
            name: F.lag(name).over(series.within_slice(running.backward))
            for name, running in columns.items()
            if running.skips_own_row
        }
    )

    def build_prefix_state(name: str, running: Running) -> Column:
        window = series.across_slices(running.backward)
        slice_state = F.col(f"_first.{name}" if running.backward else f"_last.{name}")
        return (
            F.lag(running.accumulate(slice_state, window))
            .over(window)
            .alias(f"_carried_{name}")
        )

    prefix_states_df = _get_slice_boundary_rows(partial_df, series).select(
        SLICE,
        *series.keys,
        *(build_prefix_state(name, running) for name, running in columns.items()),
    )
    return shifted_df.join(prefix_states_df, [SLICE, *series.keys]).select(
        *df.columns,
        *(
            running.finish(running.merge(F.col(f"_carried_{name}"), F.col(name))).alias(
                name
            )
            for name, running in columns.items()
        ),
    )


def get_final_running_values(
    df: DataFrame, series: Series, name: str, running: Running
) -> DataFrame:
    """Return the last row of each series, with the final value of `running` in column `name`."""
    partial_df = _accumulate_within_slices(df, series, {name: running})
    cumulative_value = running.finish(
        running.accumulate(F.col(name), series.across_slices())
    )
    slice_ends_df = (
        _get_slice_boundary_rows(partial_df, series)
        .select("_last.*")
        .withColumn(name, cumulative_value)
    )
    return last_per_key(slice_ends_df, series.keys, [SLICE]).drop(SLICE)


def _accumulate_within_slices(
    df: DataFrame, series: Series, columns: dict[str, Running]
) -> DataFrame:
    return series.in_slices(df).withColumns(
        {
            name: running.accumulate(
                running.state, series.within_slice(running.backward)
            )
            for name, running in columns.items()
        }
    )


def _get_slice_boundary_rows(partial_df: DataFrame, series: Series) -> DataFrame:
    # Selecting whole rows keeps this branch's shuffle identical to the main one, so Spark reuses it.
    row = F.struct("*")
    sort_key = F.struct(*series.order)
    return partial_df.groupBy(SLICE, *series.keys).agg(
        F.min_by(row, sort_key).alias("_first"), F.max_by(row, sort_key).alias("_last")
    )


def lag_value(value: Column) -> Running:
    """Return `value` from the previous row."""
    return Running(
        F.struct(value.alias("value")),
        accumulate=lambda state, _: state,
        merge=_coalesce_latest,
        finish=lambda state: state["value"],
    ).before_row()


def lead_value(value: Column) -> Running:
    """Return `value` from the next row."""
    return lag_value(value).from_the_end()


def forward_fill(value: Column) -> Running:
    """Return the latest non-null `value` up to and including the current row."""
    return Running(value, _last_non_null, _coalesce_latest)


def running_min(value: Column) -> Running:
    """Return the cumulative minimum of `value`."""
    return Running(
        value,
        lambda state, window: F.min(state).over(cumulative_window(window)),
        F.least,
    )


def running_max(value: Column) -> Running:
    """Return the cumulative maximum of `value`."""
    return Running(
        value,
        lambda state, window: F.max(state).over(cumulative_window(window)),
        F.greatest,
    )


def running_count() -> Running:
    """Return the 1-based row number within the series."""
    return Running(
        F.lit(1),
        lambda state, window: F.sum(state).over(cumulative_window(window)),
        _null_safe_add,
    )


def running_sum_with_reset(value: Column, reset_marker: Column) -> Running:
    """Return a cumulative integer sum that resets at each row where `reset_marker` is not null.

    The result is a struct of `mark`, the latest reset marker, and `total`, the sum from that row
    onward. Null values count as 0.
    """
    state = _build_sum_state(reset_marker, F.coalesce(value.cast("long"), F.lit(0)))
    return Running(state, _accumulate_sum_states, _merge_sum_states)


def last_n_values(value: Column, count: int) -> Running:
    """Return an array of `value` from the last `count` rows, starting with the current row."""

    def concat_and_truncate(*states: Column) -> Column:
        return F.slice(
            F.concat(*(F.coalesce(state, F.array()) for state in states)), 1, count
        )

    def accumulate(state: Column, window: WindowSpec) -> Column:
        return concat_and_truncate(
            state, *(F.lag(state, offset).over(window) for offset in range(1, count))
        )

    return Running(
        F.array(value),
        accumulate,
        lambda earlier, later: concat_and_truncate(later, earlier),
    )


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Restrict an ordered window to the rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _build_ordered_window(
    partition_cols: Sequence[str], order_cols: Sequence[str], backward: bool
) -> WindowSpec:
    direction = F.desc if backward else F.asc
    return Window.partitionBy(*partition_cols).orderBy(*map(direction, order_cols))


def _last_non_null(value: Column, window: WindowSpec) -> Column:
    return F.last(value, ignorenulls=True).over(cumulative_window(window))


def _coalesce_latest(earlier: Column, later: Column) -> Column:
    return F.coalesce(later, earlier)


def _null_safe_add(earlier: Column, later: Column) -> Column:
    return F.coalesce(earlier + later, earlier, later)


def _build_sum_state(reset_marker: Column, total: Column) -> Column:
    return F.struct(reset_marker.alias("mark"), total.alias("total"))


def _accumulate_sum_states(tally: Column, window: WindowSpec) -> Column:
    reset_marker = tally["mark"]
    amount = tally["total"]
    cumulative_sum = F.sum(amount).over(cumulative_window(window))
    sum_before_reset = _last_non_null(
        F.when(reset_marker.isNotNull(), cumulative_sum - amount), window
    )
    return _build_sum_state(
        _last_non_null(reset_marker, window),
        cumulative_sum - F.coalesce(sum_before_reset, F.lit(0)),
    )


def _merge_sum_states(earlier: Column, later: Column) -> Column:
    reset_marker = later["mark"]
    total = later["total"]
    return _build_sum_state(
        F.coalesce(reset_marker, earlier["mark"]),
        F.when(
            reset_marker.isNull(), _null_safe_add(earlier["total"], total)
        ).otherwise(total),
    )
