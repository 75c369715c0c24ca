"""Jobs that summarise the fleet's stored feeds."""

from pyspark.sql import DataFrame, SparkSession

from heliolog.plant import coverage, engine, overview, weather
from heliolog.plant.reports import DASHBOARD, FEEDS
from heliolog.plant.samples import IRRADIANCE_STEP_S, WEATHER_STEP_S
from heliolog.schemas import ENGINE, WEATHER
from heliolog.sinks.reports import read_report
from heliolog.warehouse import Warehouse
from heliolog.workspace import get_stable_scratch_path


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a status board that joins each site's latest row from every stored feed."""
    return overview.build_status_board(_read_feeds(spark, data_dir, *FEEDS))


def feed_date_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first and last date of each site's feeds and their lag behind the freshest."""
    return coverage.compute_date_spans(_read_feeds(spark, data_dir, *FEEDS))


def approx_fleet_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of sites and site-minutes that each feed covers per month."""
    return coverage.compute_monthly_coverage(_read_feeds(spark, data_dir, *FEEDS))


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the regularly sampled feeds so that missing exports can be backfilled."""
    intervals_s = {"irradiance": IRRADIANCE_STEP_S, "weather": WEATHER_STEP_S}
    return coverage.find_sampling_gaps(
        _read_feeds(spark, data_dir, *intervals_s), intervals_s
    )


def align_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every engine sample with the irradiance, weather and dish position as of its time."""
    feeds = _read_feeds(spark, data_dir, "engine", "irradiance", "weather", "dish")
    return Warehouse.new(spark).create("aligned_feeds", overview.align_to_engine(feeds))


def hourly_site_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an hourly rollup per site of the engine, irradiance, weather and dish feeds."""
    feeds = _read_feeds(spark, data_dir, "engine", "irradiance", "weather", "dish")
    return Warehouse.new(spark).create(
        "site_hours", overview.build_hourly_summary(feeds)
    )


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the hourly and daily dashboard extracts and return the daily metrics."""
    root = output_dir or get_stable_scratch_path(spark, "dashboard", data_dir)
    DASHBOARD.refresh(Warehouse(spark, data_dir), root)
    return read_report(spark, root, "site_days").drop(
        *(f"{feed}_last_time" for feed in FEEDS)
    )


def daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each site's daily temperature range, wind, rain and lightning."""
    return weather.summarize_days(Warehouse(spark, data_dir).read(WEATHER))


def engine_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find engine runs with their duration, energy, mean power and end reason."""
    return engine.find_running_periods(Warehouse(spark, data_dir).read(ENGINE))


def engine_fault_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find engine fault episodes with the power lost, the reset required and the restart time."""
    return engine.find_fault_episodes(Warehouse(spark, data_dir).read(ENGINE))


def _read_feeds(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    warehouse = Warehouse(spark, data_dir)
    return {name: warehouse.read(FEEDS[name]) for name in names}
