"""Production meter analyses. Readings are cumulative watt-hours and can reset to near zero."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliolog.functions.times import (
    DAY_S,
    HOUR_S,
    floor_to,
    seconds_between,
    wall_date,
    wall_seconds_between,
)
from heliolog.operators.asof import AsOfLookup, as_of_join
from heliolog.operators.keyed import first_per_key, join_lookup
from heliolog.operators.series import Series, lag_value, with_running_columns
from heliolog.plant.samples import (
    BY_SITE,
    IRRADIANCE_STEP_S,
    build_deduplicated_series,
    get_first_non_null_values,
    get_latest_samples,
)
from heliolog.schemas import KEY
from heliolog.sources.meter_replies import parse_all_readings, parse_first_readings
from heliolog.workspace import materialize

MAX_ENGINE_AGE_S = 60

_SITE_DAY_KEY = ["site_id", "wall_date"]


def meter_readings(meter_df: DataFrame) -> DataFrame:
    """Return the first non-null `power_produced` inserted for each site and wall time."""
    return get_first_non_null_values(meter_df, "power_produced")


def compute_stored_changes(meter_df: DataFrame) -> DataFrame:
    """Deduplicate the stored readings and apply `with_counter_changes` in a single shuffle."""
    readings_df = meter_df.select("row_id", *KEY, "power_produced").dropna(
        subset="power_produced"
    )
    return with_counter_changes(readings_df, build_deduplicated_series(meter_df)).drop(
        "row_id"
    )


def with_counter_changes(readings_df: DataFrame, series: Series = BY_SITE) -> DataFrame:
    """Add `change_wh` and `elapsed_s` since the site's previous reading. Keeps negative changes."""
    lagged_df = with_running_columns(
        readings_df, series, before=lag_value(F.struct("wall_time", "power_produced"))
    )
    return lagged_df.select(
        *readings_df.columns,
        F.try_subtract("power_produced", "before.power_produced").alias("change_wh"),
        wall_seconds_between(F.col("before.wall_time"), F.col("wall_time")).alias(
            "elapsed_s"
        ),
    )


def compute_changes_since_stored(
    responses_df: DataFrame, meter_df: DataFrame
) -> DataFrame:
    """Compare each response's first reading with the latest stored row for its site."""
    polled_df = parse_first_readings(responses_df).filter(F.isnotnull("reading"))
    polled_df = polled_df.select("response_id", "site_id", "reading").distinct()
    latest_df = materialize(
        get_latest_samples(meter_df, "power_produced"), "latest-readings"
    )
    return join_lookup(polled_df, latest_df, "site_id").select(
        *polled_df.columns,
        F.col("wall_time").alias("stored_time"),
        F.col("power_produced").alias("stored_reading"),
        F.try_subtract("reading", "power_produced").alias("change_wh"),
    )


def build_hourly_requests(responses_df: DataFrame) -> DataFrame:
    """Return one row per site and polled UTC hour, with the end of the hour as `requested_at`."""
    end_of_hour = F.timestamp_seconds(floor_to(F.unix_seconds("ts"), HOUR_S) + HOUR_S)
    return responses_df.select("site_id", end_of_hour.alias("requested_at")).distinct()


def get_readings_as_of(requests_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Return the latest reading and its age for each of a site's meters, as of each request.

    There is no age limit, so a retired meter keeps its final reading.
    """
    meter_key = ("site_id", "meter_no")
    polled_df = parse_all_readings(responses_df).withColumnRenamed("read_at", "ts")
    readings_df = materialize(
        first_per_key(polled_df, [*meter_key, "ts"], ["response_id"]), "readings"
    )
    meters_df = materialize(readings_df.select(*meter_key).distinct(), "meters")
    meter_requests_df = join_lookup(requests_df, meters_df, "site_id", "inner")
    return as_of_join(
        meter_requests_df.withColumnRenamed("requested_at", "ts"),
        Series(meter_key, ("ts",), DAY_S),
        last=AsOfLookup(readings_df.drop("response_id")),
    ).select(
        *meter_key,
        F.col("ts").alias("requested_at"),
        "last.reading",
        F.col("last.ts").alias("read_at"),
        seconds_between(F.col("last.ts"), F.col("ts")).cast("long").alias("age_s"),
    )


def compute_energy_yield(meter_df: DataFrame, irradiance_df: DataFrame) -> DataFrame:
    """Compute metered energy, insolation and their ratio per site and day.

    A counter decrease is treated as a reset: it adds no energy and is counted in `counter_drops`.
    """
    change = F.col("change_wh")
    energy_df = (
        with_change_within_day(meter_readings(meter_df))
        .groupBy(*_SITE_DAY_KEY)
        .agg(
            F.try_sum(F.greatest(change, F.lit(0))).alias("energy_wh"),
            F.count_if(change < 0).alias("counter_drops"),
        )
    )
    insolation = (
        F.sum(F.greatest("irradiance", F.lit(0.0))) * IRRADIANCE_STEP_S / HOUR_S
    )
    insolation_df = (
        get_first_non_null_values(irradiance_df, "irradiance")
        .groupBy("site_id", wall_date())
        .agg(insolation.alias("insolation_wh_m2"))
    )
    joined_df = energy_df.join(insolation_df, _SITE_DAY_KEY, "full")
    return joined_df.withColumn(
        "yield_m2", F.try_divide("energy_wh", "insolation_wh_m2")
    )


def reconcile_with_engine(meter_df: DataFrame, engine_df: DataFrame) -> DataFrame:
    """Compare metered and engine-reported energy over the same time range, per site and day."""
    engine_lookup = AsOfLookup(
        engine_df.select(*KEY, "energy_generated_kwh"), MAX_ENGINE_AGE_S
    )
    joined_df = as_of_join(meter_readings(meter_df), BY_SITE, engine=engine_lookup)

    def net_change(name: str) -> Column:
        return F.try_subtract(F.max_by(name, "wall_time"), F.min_by(name, "wall_time"))

    meter_wh = net_change("power_produced")
    engine_wh = net_change("engine.energy_generated_kwh") * 1000
    return (
        with_change_within_day(joined_df.filter(F.isnotnull("engine")))
        .groupBy(*_SITE_DAY_KEY)
        .agg(
            F.min("wall_time").alias("from_time"),
            F.max("wall_time").alias("to_time"),
            meter_wh.alias("meter_wh"),
            engine_wh.alias("engine_wh"),
            F.try_divide(meter_wh, engine_wh).alias("ratio"),
            (F.count_if(F.col("change_wh") < 0) > 0).alias("counter_dropped"),
        )
        .filter(F.col("from_time") < F.col("to_time"))
    )


def with_change_within_day(readings_df: DataFrame) -> DataFrame:
    """Add `wall_date`, and `change_wh` since the site's previous non-null reading on that date."""
    day_window = Window.partitionBy(*_SITE_DAY_KEY).orderBy("wall_time")
    previous_reading = F.last("power_produced", True).over(
        day_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    dated_df = readings_df.select("*", wall_date())
    return dated_df.withColumn(
        "change_wh", F.try_subtract("power_produced", previous_reading)
    )
