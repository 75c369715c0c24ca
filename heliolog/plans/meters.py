"""Jobs that process production meter readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliolog.functions.times import to_wall_time
from heliolog.plant import meter
from heliolog.schemas import ENGINE, IRRADIANCE, METER, METER_RESPONSES, SITES
from heliolog.sources.meter_replies import parse_all_readings
from heliolog.sources.sites import with_site_columns
from heliolog.warehouse import Warehouse


def read_meter_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each saved response into one typed reading per meter, with timestamp and local time."""
    data = Warehouse(spark, data_dir)
    readings = parse_all_readings(data.read(METER_RESPONSES)).distinct()
    wall_time = to_wall_time(F.col("read_at"), F.col("time_zone")).alias("wall_time")
    readings_with_tz = with_site_columns(readings, data.read(SITES), "time_zone")
    return readings_with_tz.select(*readings.columns, wall_time)


def delta_vs_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delta between each polled reading and its site's latest stored reading."""
    data = Warehouse(spark, data_dir)
    return meter.compute_changes_since_stored(
        data.read(METER_RESPONSES), data.read(METER)
    )


def counter_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deltas between consecutive meter readings over the full history."""
    return meter.compute_stored_changes(Warehouse(spark, data_dir).read(METER))


def reading_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's latest reading and its age as of the end of each hour with a poll."""
    responses = Warehouse(spark, data_dir).read(METER_RESPONSES)
    return meter.get_readings_as_of(meter.build_hourly_requests(responses), responses)


def daily_energy_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's daily metered energy relative to its insolation."""
    data = Warehouse(spark, data_dir)
    return meter.compute_energy_yield(data.read(METER), data.read(IRRADIANCE))


def reconcile_engine_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the engine's energy counter with the meter over the same interval of each day."""
    data = Warehouse(spark, data_dir)
    return meter.reconcile_with_engine(data.read(METER), data.read(ENGINE))
