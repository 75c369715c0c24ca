"""Dashboard views that combine the feeds of a site."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliolog.functions.times import HOUR_S, floor_wall_time
from heliolog.operators.asof import AsOfLookup, as_of_join
from heliolog.operators.keyed import merge_on_keys
from heliolog.plant.samples import (
    BY_SITE,
    IRRADIANCE_STEP_S,
    WEATHER_STEP_S,
    build_first_sample_lookup,
    first_samples,
    get_latest_samples,
)
from heliolog.schemas import KEY

MAX_POSITION_AGE_S = 60

_POSITION_COLUMNS = ("current_elevation_angle", "current_azimuth_angle")
_STATUS_COLUMNS = {
    "meter": ("power_produced",),
    "engine": ("power_w", "active_error_code"),
    "weather": ("outdoor_temperature", "wind_gust"),
    "irradiance": ("irradiance",),
    "dish": _POSITION_COLUMNS,
}


def build_status_board(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per site with the time and status columns of each feed's latest row."""
    latest_dfs = [
        get_latest_samples(feeds[name], *value_cols).withColumnRenamed(
            "wall_time", f"{name}_time"
        )
        for name, value_cols in _STATUS_COLUMNS.items()
    ]
    return merge_on_keys(latest_dfs, ["site_id"])


def align_to_engine(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Enrich each engine sample with irradiance, weather and dish position via an as-of join."""
    weather_df = feeds["weather"].select(*KEY, "outdoor_temperature", "wind_speed")
    return as_of_join(
        feeds["engine"].select(*KEY, "power_w"),
        BY_SITE.fitted_to(feeds["irradiance"], feeds["dish"]),
        sunlight=build_first_sample_lookup(
            feeds["irradiance"], ["irradiance"], IRRADIANCE_STEP_S
        ),
        weather=AsOfLookup(weather_df, WEATHER_STEP_S),
        dish=build_first_sample_lookup(
            feeds["dish"], _POSITION_COLUMNS, MAX_POSITION_AGE_S
        ),
    ).select(
        *KEY,
        "power_w",
        F.col("sunlight.wall_time").alias("irradiance_time"),
        "sunlight.irradiance",
        F.col("weather.wall_time").alias("weather_time"),
        "weather.outdoor_temperature",
        "weather.wind_speed",
        F.col("dish.wall_time").alias("dish_time"),
        *(f"dish.{name}" for name in _POSITION_COLUMNS),
    )


def build_hourly_summary(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per site and hour with each feed's row count and main metrics."""
    hour = floor_wall_time(F.col("wall_time"), HOUR_S).alias("hour_start")

    def aggregate_hourly(name: str, df: DataFrame, *aggregates: Column) -> DataFrame:
        return df.groupBy("site_id", hour).agg(
            F.count("*").alias(f"{name}_rows"), *aggregates
        )

    hourly_dfs = [
        aggregate_hourly(
            "engine",
            feeds["engine"],
            F.avg("power_w").alias("mean_power_w"),
            F.max("head_control_temperature_c").alias("max_head_temperature_c"),
        ),
        aggregate_hourly(
            "irradiance",
            first_samples(feeds["irradiance"]),
            F.avg("irradiance").alias("mean_irradiance"),
        ),
        aggregate_hourly(
            "weather",
            feeds["weather"],
            F.avg("outdoor_temperature").alias("mean_outdoor_temperature"),
            F.max("wind_gust").alias("max_wind_gust"),
        ),
        aggregate_hourly("dish", first_samples(feeds["dish"])),
    ]
    keys = ["site_id", "hour_start"]
    summary_df = merge_on_keys(hourly_dfs, keys)
    count_cols = [name for name in summary_df.columns if name.endswith("_rows")]
    return summary_df.select(
        *keys, *count_cols, *summary_df.drop(*keys, *count_cols).columns
    ).fillna(0, count_cols)
