"""Jobs that analyse dish pointing and sun position."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliolog.functions.times import utc_date
from heliolog.plant.samples import with_row_ids
from heliolog.schemas import DISH, IRRADIANCE, SITES, TRACKER_COMMANDS, WEATHER
from heliolog.tracker import pointing, sun
from heliolog.tracker.thinning import thin_positions
from heliolog.warehouse import Warehouse


def pointing_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each dish sample's pointing error and the drive direction needed to correct it."""
    return pointing.compute_errors_and_directions(
        with_row_ids(Warehouse(spark, data_dir).read(DISH))
    )


def slew_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods when an axis was off target, with overshoots and motor timeouts."""
    return pointing.find_off_target_episodes(Warehouse(spark, data_dir).read(DISH))


def daily_tracking_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tracking accuracy per dish and day."""
    return pointing.compute_daily_accuracy(Warehouse(spark, data_dir).read(DISH))


def pointing_by_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sample counts and tracking accuracy per dish and wind gust band."""
    warehouse = Warehouse(spark, data_dir)
    return pointing.compute_accuracy_per_gust_band(
        warehouse.read(DISH), warehouse.read(WEATHER)
    )


def approx_pointing_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical and tail quantiles of each dish's pointing error over its full history."""
    return pointing.estimate_error_quantiles(Warehouse(spark, data_dir).read(DISH))


def thin_dish_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the dish history for charts, keeping only samples with significant movement."""
    return thin_positions(Warehouse(spark, data_dir).read(DISH))


def sun_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sun's elevation and azimuth for every irradiance reading."""
    warehouse = Warehouse(spark, data_dir)
    positions_df = sun.join_sun_positions(
        with_row_ids(warehouse.read(IRRADIANCE)), warehouse.read(SITES)
    )
    return positions_df.drop("wall_time", "irradiance")


def target_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each site's sun target and command for every minute of the days it was active."""
    warehouse = Warehouse(spark, data_dir)
    dates_df = warehouse.read(TRACKER_COMMANDS).select(
        "site_id", utc_date(F.col("ts")).alias("utc_date")
    )
    schedule_df = sun.generate_minute_targets(
        dates_df.distinct(), warehouse.read(SITES)
    )
    return Warehouse.new(spark).create("target_schedule", schedule_df)


def target_sun_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare host-sent targets with the true sun position to detect bad clocks or coordinates."""
    warehouse = Warehouse(spark, data_dir)
    return sun.compute_target_errors(
        warehouse.read(TRACKER_COMMANDS), warehouse.read(SITES)
    )
