"""Summaries and exports of weather station data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliolog.functions.angles import wrap
from heliolog.functions.times import (
    HOUR_S,
    seconds_to_interval,
    to_instant,
    utc_date,
    wall_date,
)
from heliolog.sources.sites import with_site_columns

SECTOR_DEGREES = 45

# An export covers from this UTC hour on the day before its date to the same hour on the day after.
EXPORT_BOUNDARY_HOUR = 4


def summarize_days(weather_df: DataFrame) -> DataFrame:
    """Summarize temperature, peak gust, rainfall, lightning and prevailing wind per site and day.

    Wind sectors are numbered clockwise from sector 0, which is centred on north.
    """
    temperature = F.col("outdoor_temperature")
    gust = F.col("wind_gust")
    sector = F.floor(
        wrap(F.col("wind_direction") + SECTOR_DEGREES / 2) / SECTOR_DEGREES
    )
    non_calm_sector = F.when(F.col("wind_speed") > 0, sector.cast("int"))
    gust_sort_key = F.when(gust.isNotNull(), F.struct(-gust, "wall_time"))
    return weather_df.groupBy("site_id", wall_date()).agg(
        F.count("*").alias("samples"),
        F.min(temperature).alias("min_temperature"),
        F.max(temperature).alias("max_temperature"),
        F.avg(temperature).alias("mean_temperature"),
        F.max(gust).alias("max_gust"),
        F.min_by("wall_time", gust_sort_key).alias("gust_time"),
        F.max("daily_rainfall").alias("rainfall"),
        F.sum("lightning_total_in_5_minutes").alias("strikes"),
        F.mode(non_calm_sector, deterministic=True).alias("prevailing_sector"),
    )


def assign_export_windows(weather_df: DataFrame, sites_df: DataFrame) -> DataFrame:
    """Explode each row into its two export windows, adding `run_date` and its instant as `ts`.

    Sites without a time zone are excluded.
    """
    with_zone_df = with_site_columns(weather_df, sites_df, "time_zone").filter(
        F.isnotnull("time_zone")
    )
    timestamped_df = with_zone_df.withColumn(
        "ts", to_instant(F.col("wall_time"), F.col("time_zone"))
    )
    first_run_date = utc_date(
        F.col("ts") - seconds_to_interval(EXPORT_BOUNDARY_HOUR * HOUR_S)
    )
    run_dates = F.explode(F.array(first_run_date, F.date_add(first_run_date, 1)))
    return timestamped_df.drop("time_zone").withColumn("run_date", run_dates)


def describe_export_windows(export_df: DataFrame) -> DataFrame:
    """Return the row count and the first and last timestamps per site and export."""
    return export_df.groupBy("site_id", "run_date").agg(
        F.count("*").alias("n_rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
