"""Helpers for reading the stored tables as time series with one sample per site and wall time."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliolog.functions.times import DAY_S, to_wall_seconds
from heliolog.operators.asof import AsOfLookup
from heliolog.operators.keyed import first_per_key, join_lookup, last_per_key
from heliolog.operators.series import Series
from heliolog.schemas import KEY
from heliolog.workspace import materialize

# Wall times are whole seconds, so a one-day slice of a series never exceeds 86,400 samples.
BY_SITE = Series(("site_id",), ("wall_time",), DAY_S)

# Sampling intervals of the fixed-rate instruments.
IRRADIANCE_STEP_S = 120
WEATHER_STEP_S = 300

_MAX_ROW_ID = 2**63 - 1
_SITE_BITS, _SECOND_BITS = 23, 39


def first_samples(stored: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate on site, wall time and any extra `keys`, keeping the first row inserted."""
    return first_per_key(stored, [*KEY, *keys], [_insertion_order()])


def build_deduplicated_series(stored: DataFrame) -> Series:
    """Return a BY_SITE series for `stored` that also applies `first_samples` in its shuffle."""
    return replace(BY_SITE, drop_repeats=first_samples).fitted_to(stored)


def build_first_sample_lookup(
    stored: DataFrame, value_cols: Sequence[str], tolerance_s: int
) -> AsOfLookup:
    """Build an as-of lookup of `value_cols` that breaks ties in favour of the first row inserted.

    This matches `first_samples`, but deduplicates within the join's own shuffle.
    """
    precedence = F.bitwise_not(_insertion_order()).alias("precedence")
    return AsOfLookup(
        stored.select(*KEY, *value_cols, precedence), tolerance_s, ties=("precedence",)
    )


def get_first_non_null_values(stored: DataFrame, value_col: str) -> DataFrame:
    """Return the first non-null `value_col` inserted for each site and wall time."""
    return first_samples(stored.filter(F.isnotnull(value_col))).select(*KEY, value_col)


def first_inserted(value: Column, skip_nulls: bool) -> Column:
    """Return an aggregate that picks the first `value` inserted, optionally skipping nulls."""
    is_eligible = value.isNotNull() if skip_nulls else F.lit(True)
    return F.min_by(value, F.when(is_eligible, _insertion_order()))


def with_row_ids(stored: DataFrame) -> DataFrame:
    """Assign a deterministic `row_id` to rows appended by loads, above the ids of other rows.

    Loads never append a duplicate site and time, so the id is bit-packed from the two and increases
    with time within a site. It is unique as long as site ids differ in their low 23 bits.
    """
    site_part = F.shiftleft(F.pmod("site_id", 1 << _SITE_BITS), _SECOND_BITS)
    time_part = to_wall_seconds(F.col("wall_time")) + (1 << _SECOND_BITS - 1)
    return stored.withColumn(
        "row_id", F.coalesce("row_id", site_part + time_part + (1 << 62))
    )


def get_latest_samples(stored: DataFrame, *value_cols: str) -> DataFrame:
    """Return `value_cols` from each site's latest row, using the last row inserted on ties."""
    tiebreakers = ["row_id"] if "row_id" in stored.columns else []
    order_by = ["wall_time", _insertion_order()] if tiebreakers else ["wall_time"]
    return last_per_key(
        stored.select(*KEY, *tiebreakers, *value_cols), ["site_id"], order_by
    ).drop(*tiebreakers)


def deduplicate_with_stats(stored: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Deduplicate like `first_samples`, adding duplicate statistics for each key.

    `dropped` counts the duplicates removed, and `conflicting` is true if any of them differed from
    the retained row in `value_cols`.
    """
    conflict_checks = [
        (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)
        for name in value_cols
    ]
    return stored.groupBy(*KEY).agg(
        *(
            F.min_by(name, _insertion_order()).alias(name)
            for name in (*value_cols, "row_id")
        ),
        (F.count("*") - 1).alias("dropped"),
        F.greatest(*conflict_checks, F.lit(False)).alias("conflicting"),
    )


def filter_completed_days(stored: DataFrame) -> DataFrame:
    """Keep the rows dated before their site's latest date, which may still be incomplete."""
    date = F.col("wall_time").cast("date")
    latest_dates_df = materialize(
        stored.groupBy("site_id").agg(F.max(date).alias("latest")), "latest-dates"
    )
    return (
        join_lookup(stored, latest_dates_df, "site_id")
        .filter(date < F.col("latest"))
        .drop("latest")
    )


def _insertion_order() -> Column:
    """Return the insertion-order sort key. Rows appended by loads have no id and sort last."""
    return F.coalesce("row_id", F.lit(_MAX_ROW_ID))
