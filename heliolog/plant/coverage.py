"""Completeness and freshness metrics for the stored feeds, passed as a name-to-DataFrame map."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliolog.functions.times import (
    MINUTE_S,
    floor_to,
    wall_date,
    to_wall_seconds,
    wall_seconds_between,
)
from heliolog.operators.keyed import union_all
from heliolog.operators.series import lag_value, with_running_columns
from heliolog.plant.samples import BY_SITE
from heliolog.schemas import KEY

# A theta sketch with 2**14 entries is exact up to that cardinality, and within about 1% above it.
SKETCH_BITS = 14


def compute_date_spans(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return the date range per site and feed, and its lag in days behind the freshest feed."""
    spans_df = (
        _union_feed_keys(feeds)
        .groupBy("site_id", "feed", wall_date())
        .count()
        .groupBy("site_id", "feed")
        .agg(
            F.min("wall_date").alias("first_date"),
            F.max("wall_date").alias("last_date"),
            F.count("*").alias("n_dates"),
            F.sum("count").alias("n_rows"),
        )
    )
    latest_site_date = F.max("last_date").over(Window.partitionBy("site_id"))
    return spans_df.withColumn("days_behind", F.datediff(latest_site_date, "last_date"))


def find_sampling_gaps(
    feeds: Mapping[str, DataFrame], intervals_s: Mapping[str, int]
) -> DataFrame:
    """Find gaps between consecutive samples that exceed 1.5 times the feed's sampling interval."""
    interval = F.coalesce(
        *(F.when(F.col("feed") == name, intervals_s[name]) for name in feeds)
    )
    gap = wall_seconds_between(F.col("last_seen"), F.col("wall_time"))
    series = replace(BY_SITE, keys=("site_id", "feed")).sized_for(*feeds.values())
    return (
        with_running_columns(
            _union_feed_keys(feeds).distinct(),
            series,
            last_seen=lag_value(F.col("wall_time")),
        )
        .filter(gap > 1.5 * interval)
        .select(
            "site_id",
            "feed",
            "last_seen",
            F.col("wall_time").alias("next_seen"),
            gap.alias("gap_s"),
            (F.floor(gap / interval + 0.5) - 1).alias("missing_samples"),
        )
    )


def compute_monthly_coverage(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and approximate distinct sites and site-minutes per feed and month."""
    month = F.trunc(wall_date(), "month").alias("month_start")
    site_minute = F.xxhash64(
        "site_id", floor_to(to_wall_seconds(F.col("wall_time")), MINUTE_S)
    )
    return (
        _union_feed_keys(feeds)
        .groupBy("feed", month)
        .agg(
            F.count("*").alias("n_rows"),
            _approx_count_distinct(F.col("site_id")).alias("n_sites"),
            _approx_count_distinct(site_minute).alias("site_minutes"),
        )
    )


def _approx_count_distinct(value: Column) -> Column:
    return F.theta_sketch_estimate(F.theta_sketch_agg(value, SKETCH_BITS))


def _union_feed_keys(feeds: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        df.select(*KEY, F.lit(name).alias("feed")) for name, df in feeds.items()
    )
