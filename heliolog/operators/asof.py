"""As-of joins and sliding-window sums that avoid range joins and single-task series."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from heliolog.functions.times import seconds_between, wall_seconds_between
from heliolog.operators.keyed import join_lookup, last_per_key, union_all
from heliolog.operators.series import SLICE, Series, forward_fill, with_running_columns
from heliolog.workspace import materialize


@dataclass(frozen=True)
class AsOfLookup:
    """The right side of an as-of join.

    Matches more than `tolerance_s` seconds away are discarded. `ties` lists the tie-breaker
    columns for rows that share a key and time.
    """

    rows: DataFrame
    tolerance_s: int | None = None
    ties: tuple[str, ...] = ()


@dataclass(frozen=True)
class SlidingSum:
    """The sum of `value` from `before_s` seconds before a row to `after_s` seconds after it."""

    value: Column
    before_s: int = 0
    after_s: int = 0


def as_of_join(
    left: DataFrame, series: Series, *, forward: bool = False, **lookups: AsOfLookup
) -> DataFrame:
    """Join each row to the last lookup row at or before it, or the first at or after if `forward`.

    `series` defines the join keys and the time column, which all inputs share. Each lookup adds a
    struct column holding the matched row, or null if there is no match. All inputs are unioned and
    shuffled once, regardless of the number of lookups. The same sort also breaks ties, so if a
    timestamp can have unbounded duplicates, `series` should be `fitted_to` the rows.
    """
    time_col = series.order[0]
    left_side = -1 if forward else len(lookups)
    tie_breakers = (
        f"_offer_{name}.{tie}"
        for name, lookup in lookups.items()
        for tie in lookup.ties
    )
    interleaved = replace(series, order=(time_col, "_side", *tie_breakers))
    left_rows = left.withColumn("_side", F.lit(left_side))
    lookup_rows = {
        name: _pack_lookup_rows(name, side, lookups[name], series)
        for side, name in enumerate(lookups)
    }
    fills = {
        name: replace(forward_fill(F.col(f"_offer_{name}")), backward=forward)
        for name in lookups
    }

    if None in (
        series.slice_width,
        *(lookup.tolerance_s for lookup in lookups.values()),
    ):
        matched = with_running_columns(
            union_all([left_rows, *lookup_rows.values()]), interleaved, **fills
        )
    else:
        # Replicate lookup rows into every slice within tolerance, so no state crosses slice boundaries.
        parts = [_replicate_into_slices(left_rows, series, 0, 0)]
        for name, lookup in lookups.items():
            padding_s = (lookup.tolerance_s, 0) if forward else (0, lookup.tolerance_s)
            parts.append(_replicate_into_slices(lookup_rows[name], series, *padding_s))
        window = interleaved.within_slice(backward=forward)
        matched = union_all(parts).withColumns(
            {name: fill.accumulate(fill.state, window) for name, fill in fills.items()}
        )

    is_instant = isinstance(left.schema[time_col].dataType, TimestampType)
    time_diff = seconds_between if is_instant else wall_seconds_between
    match_columns = []
    for name, lookup in lookups.items():
        match = F.col(name)
        if lookup.tolerance_s is not None:
            match = F.when(
                F.abs(time_diff(match[time_col], F.col(time_col)))
                <= lookup.tolerance_s,
                match,
            )
        match_columns.append(match.alias(name))
    return matched.filter(F.col("_side") == left_side).select(
        *left.columns, *match_columns
    )


def sparse_as_of_join(
    left: DataFrame, series: Series, **lookups: AsOfLookup
) -> DataFrame:
    """Run a backward `as_of_join` optimized for sparse events and dense lookups.

    In a slice with no events, only the last lookup row can match. The other rows are dropped by
    map-side aggregation, so most of the lookup is never shuffled.
    """
    time_col = series.order[0]

    def slice_key(df: DataFrame) -> Column:
        slice_start = series.slice_of(series.position(df))
        return F.struct(*series.keys, slice_start.alias(SLICE)).alias("_key")

    events = materialize(left, "events")
    event_slices = events.select(
        slice_key(events), F.lit(True).alias("_eventful")
    ).distinct()
    event_slices = materialize(event_slices, "eventful-slices")

    def prune_lookup(lookup: AsOfLookup) -> AsOfLookup:
        flagged = join_lookup(
            lookup.rows.select("*", slice_key(lookup.rows)), event_slices, "_key"
        )
        flagged = flagged.withColumn(
            "_moment", F.when(F.col("_eventful"), F.col(time_col))
        )
        candidates = last_per_key(
            flagged, ["_key", "_moment"], [time_col, *lookup.ties]
        )
        return AsOfLookup(candidates.select(*lookup.rows.columns), lookup.tolerance_s)

    return as_of_join(
        events,
        series,
        **{name: prune_lookup(lookup) for name, lookup in lookups.items()},
    )


def with_sliding_sums(df: DataFrame, series: Series, **sums: SlidingSum) -> DataFrame:
    """Add sums over a time window around each row, with inclusive bounds.

    Spark recomputes a sliding window frame for every row. Subtracting two cumulative sums gives
    the same result at a constant cost per row.
    """
    window = Window.partitionBy(SLICE, *series.keys).orderBy("_position")

    def cumulative_sum(value: Column, offset_s: int) -> Column:
        frame = window.rangeBetween(Window.unboundedPreceding, offset_s)
        return F.zeroifnull(F.sum(value).over(frame))

    earlier_s = max(spec.after_s for spec in sums.values())
    later_s = max(spec.before_s for spec in sums.values())
    return (
        _replicate_into_slices(df, series, earlier_s, later_s)
        .withColumn("_position", series.position(df))
        .withColumns(
            {
                name: cumulative_sum(spec.value, spec.after_s)
                - cumulative_sum(spec.value, -spec.before_s - 1)
                for name, spec in sums.items()
            }
        )
        .filter(F.col(SLICE) == series.slice_of(F.col("_position")))
        .drop(SLICE, "_position")
    )


def _pack_lookup_rows(
    name: str, side: int, lookup: AsOfLookup, series: Series
) -> DataFrame:
    """Return the lookup's keys and time, with all non-key columns packed into a struct."""
    join_columns = [*series.keys, series.order[0]]
    df = lookup.rows
    packed = F.struct(*(column for column in df.columns if column not in series.keys))
    return df.select(
        *join_columns, F.lit(side).alias("_side"), packed.alias(f"_offer_{name}")
    )


def _replicate_into_slices(
    df: DataFrame, series: Series, earlier_s: int, later_s: int
) -> DataFrame:
    """Copy each row into every slice from `earlier_s` seconds before it to `later_s` after it."""
    position = series.position(df)
    if not earlier_s and not later_s:
        return df.withColumn(SLICE, series.slice_of(position))
    first_slice = series.slice_of(position - earlier_s)
    last_slice = series.slice_of(position + later_s)
    return df.withColumn(
        SLICE, F.explode(F.sequence(first_slice, last_slice, F.lit(series.slice_width)))
    )
