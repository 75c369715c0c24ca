"""Find runs of consecutive rows (gaps and islands), such as engine running periods or dish slews.

Runs are first detected within each slice of a series. Only partial runs at a slice boundary can
continue into another slice, so at most two rows per slice are shuffled to the task that merges
them for the whole series.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliolog.operators.series import SLICE, Series, cumulative_window


@dataclass(frozen=True)
class Measure:
    """A run-level metric: a per-row `value` and the aggregate that combines partial results."""

    value: Column
    combine: Callable[[Column], Column]


def total(name: str) -> Measure:
    """Return a measure that sums the named column."""
    return Measure(F.col(name), F.sum)


def max_measure(value: Column) -> Measure:
    """Return a measure that takes the maximum of `value`."""
    return Measure(value, F.max)


def count_changes(value: Callable[[Column], Column]) -> Measure:
    """Return a measure that counts how often `value` changes between consecutive rows of a run."""

    def combine(partial_count: Column) -> Column:
        has_changed = value(F.col("before")) != value(F.col("first"))
        return F.sum(partial_count) + F.count_if(F.col("_goes_on") & has_changed)

    return Measure(F.lit(0), combine)


def find_runs(
    df: DataFrame,
    series: Series,
    continues: Callable[[Column, Column], Column],
    belongs: Callable[[Column], Column] = lambda row: F.lit(True),
    **measures: Measure,
) -> DataFrame:
    """Return one row per maximal run of consecutive rows.

    Every row in a run satisfies `belongs`, and every adjacent pair satisfies `continues`. Both
    predicates receive rows as structs. The series must be ordered by a single time column.

    The output has the series keys, the run's `length`, its `measures`, its `first` and `last` row,
    and the rows immediately `before` and `after` it in the series, which may be null.
    """
    measures = {"length": Measure(F.lit(1), F.sum), **measures}
    row = F.struct(*(name for name in df.columns if name not in series.keys))
    null_row = F.when(F.lit(False), row)
    rows_df = series.in_slices(df).select(
        SLICE,
        *series.keys,
        row.alias("first"),
        row.alias("last"),
        null_row.alias("before"),
        null_row.alias("after"),
        *(measure.value.alias(name) for name, measure in measures.items()),
    )

    before, first = F.col("before"), F.col("first")
    extends_run = belongs(before) & belongs(first) & continues(before, first)
    at_boundary = F.isnull("before") | F.isnull("after")
    partial_runs_df = _merge_adjacent_runs(
        rows_df, series, extends_run, belongs(first) | at_boundary, measures
    )
    regrouped_df = partial_runs_df.withColumn(SLICE, F.when(~at_boundary, F.col(SLICE)))
    return _merge_adjacent_runs(
        regrouped_df, series, extends_run, belongs(first), measures
    ).drop(SLICE)


def _merge_adjacent_runs(
    partial_runs_df: DataFrame,
    series: Series,
    extends_run: Column,
    keep_condition: Column,
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Within each slice, merge a partial run into the previous one where `extends_run` is true."""
    group_cols = [SLICE, *series.keys]
    (time_col,) = series.order
    window = Window.partitionBy(*group_cols).orderBy("_start")
    with_neighbors_df = partial_runs_df.withColumn(
        "_start", F.col("first")[time_col]
    ).withColumns(
        {
            "before": F.coalesce("before", F.lag("last").over(window)),
            "after": F.coalesce("after", F.lead("first").over(window)),
        }
    )
    return (
        with_neighbors_df.withColumn("_goes_on", F.coalesce(extends_run, F.lit(False)))
        .withColumn(
            "_run", F.count_if(~F.col("_goes_on")).over(cumulative_window(window))
        )
        .filter(keep_condition)
        .groupBy(*group_cols, "_run")
        .agg(
            *(F.min_by(name, "_start").alias(name) for name in ("first", "before")),
            *(F.max_by(name, "_start").alias(name) for name in ("last", "after")),
            *(
                measure.combine(F.col(name)).alias(name)
                for name, measure in measures.items()
            ),
        )
        .drop("_run")
    )
