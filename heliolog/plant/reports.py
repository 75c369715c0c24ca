"""Plant reports, each built with a single scan of its source tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliolog import schemas
from heliolog.functions.times import HOUR_S, floor_wall_time
from heliolog.operators.keyed import merge_on_keys
from heliolog.plant.meter import with_change_within_day
from heliolog.plant.samples import IRRADIANCE_STEP_S, first_inserted
from heliolog.schemas import KEY, LOAD_NO
from heliolog.sinks.reports import DatePartitionedReport, Publish
from heliolog.tracker.device import DEADBAND
from heliolog.tracker.pointing import max_abs_error

FEEDS = {
    "engine": schemas.ENGINE,
    "weather": schemas.WEATHER,
    "irradiance": schemas.IRRADIANCE,
    "dish": schemas.DISH,
    "meter": schemas.METER,
}
LOGGERS = {f"logger_{n}": table for n, table in schemas.THERMOCOUPLES.items()}

_SITE_HOUR_KEY = ["site_id", "hour_start"]


def site_hours(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute metrics per site and hour that can be rolled up to any longer period.

    Each feed also gets `<feed>_samples`, `<feed>_appended` (samples that loads appended) and
    `<feed>_last_time`.
    """
    change = F.when(F.isnotnull("power_produced"), F.zeroifnull("change_wh"))
    error = F.col("error")
    clamped_irradiance = F.when(
        F.isnotnull("irradiance"), F.greatest("irradiance", F.lit(0.0))
    )
    readings_df = _deduplicate_samples(
        tables["meter"], "power_produced", F.col("power_produced")
    )
    hourly_dfs = [
        _aggregate_hourly(
            "engine",
            tables["engine"],
            mean_power_w=F.avg("power_w"),
            peak_power_w=F.max("power_w"),
            max_head_temperature_c=F.max("head_control_temperature_c"),
            running_samples=F.count_if(F.col("engine_running") == 1),
            fault_samples=F.count_if(F.col("active_error_code") != 0),
        ),
        _aggregate_hourly(
            "weather",
            tables["weather"],
            min_temperature=F.min("outdoor_temperature"),
            max_temperature=F.max("outdoor_temperature"),
            max_gust=F.max("wind_gust"),
            rainfall=F.max("daily_rainfall"),
        ),
        _aggregate_hourly(
            "irradiance",
            _deduplicate_samples(tables["irradiance"], "sunlight", clamped_irradiance),
            insolation_wh_m2=F.sum("sunlight") * IRRADIANCE_STEP_S / HOUR_S,
        ),
        _aggregate_hourly(
            "dish",
            _deduplicate_samples(
                tables["dish"], "error", max_abs_error(), skip_nulls=False
            ),
            judged_samples=F.count(error),
            on_target_samples=F.count_if(error <= DEADBAND),
        ),
        _aggregate_hourly(
            "meter",
            with_change_within_day(readings_df),
            energy_wh=F.try_sum(F.when(change < 0, 0).otherwise(change)),
            counter_drops=F.sum((change < 0).cast("int")),
        ),
        *(
            _aggregate_hourly(
                name,
                tables[name],
                **{f"{name}_max_c": F.max(_max_channel_temperature(spec))},
            )
            for name, spec in LOGGERS.items()
            if name in tables
        ),
    ]
    return merge_on_keys(hourly_dfs, _SITE_HOUR_KEY).withColumn(
        "wall_date", F.col("hour_start").cast("date")
    )


def site_days(hours: DataFrame, **extra_aggregates: Column) -> DataFrame:
    """Roll up hourly metrics into daily production, engine availability, weather and tracking."""
    energy = F.try_sum("energy_wh")
    insolation = F.sum("insolation_wh_m2")

    def mean_per_engine_sample(amount: Column | str) -> Column:
        return F.try_divide(F.sum(amount), F.sum("engine_samples"))

    aggregates = {
        "energy_wh": energy,
        "counter_drops": F.sum("counter_drops"),
        "insolation_wh_m2": insolation,
        "yield_m2": F.try_divide(energy, insolation),
        "mean_power_w": mean_per_engine_sample(
            F.col("mean_power_w") * F.col("engine_samples")
        ),
        "peak_power_w": F.max("peak_power_w"),
        "running_share": mean_per_engine_sample("running_samples"),
        "fault_share": mean_per_engine_sample("fault_samples"),
        "min_temperature": F.min("min_temperature"),
        **{name: F.max(name) for name in ("max_temperature", "max_gust", "rainfall")},
        "on_target_share": F.try_divide(
            F.sum("on_target_samples"), F.sum("judged_samples")
        ),
    }
    return hours.groupBy("site_id", "wall_date").agg(
        *_alias_columns(aggregates | extra_aggregates)
    )


def compute_site_freshness(daily_df: DataFrame) -> DataFrame:
    """Return each site's latest sample time per feed, from the dashboard's `site_days` table."""
    return daily_df.groupBy("site_id").agg(*_alias_columns(_last_time_aggregates()))


def _build_dashboard(tables: Mapping[str, DataFrame], publish: Publish) -> None:
    publish(
        "site_days",
        site_days(publish("site_hours", site_hours(tables)), **_last_time_aggregates()),
    )


def _build_daily_report(tables: Mapping[str, DataFrame], publish: Publish) -> None:
    daily_df = site_days(
        site_hours(tables),
        appended=F.sum(sum(F.zeroifnull(f"{name}_appended") for name in tables)),
        max_thermocouple_c=F.max(F.greatest(*(f"{name}_max_c" for name in LOGGERS))),
    )
    report_df = daily_df.selectExpr(
        "site_id",
        "wall_date",
        "appended",
        "energy_wh",
        "insolation_wh_m2",
        "on_target_share",
        "peak_power_w AS max_power_w",
        "max_gust",
        "max_thermocouple_c",
    )
    publish("site_days", report_df)


def _deduplicate_samples(
    df: DataFrame, name: str, value: Column, skip_nulls: bool = True
) -> DataFrame:
    """Keep the first `value` inserted for each site and wall time, along with its load number.

    Loads never append a duplicate key, so a key's load number is that of its only row, or null.
    """
    first_value = first_inserted(value, skip_nulls).alias(name)
    return df.groupBy(*KEY).agg(first_value, F.max(LOAD_NO).alias(LOAD_NO))


def _aggregate_hourly(
    feed: str, samples_df: DataFrame, **aggregates: Column
) -> DataFrame:
    hour = floor_wall_time(F.col("wall_time"), HOUR_S).alias("hour_start")
    common_aggregates = {
        f"{feed}_samples": F.count("*"),
        f"{feed}_appended": F.count(LOAD_NO),
        f"{feed}_last_time": F.max("wall_time"),
    }
    return samples_df.groupBy("site_id", hour).agg(
        *_alias_columns(common_aggregates | aggregates)
    )


def _max_channel_temperature(logger: schemas.TableSpec) -> Column:
    return F.greatest(*logger.measurements.names)


def _last_time_aggregates() -> dict[str, Column]:
    return {f"{feed}_last_time": F.max(f"{feed}_last_time") for feed in FEEDS}


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


DASHBOARD = DatePartitionedReport(FEEDS, _build_dashboard)
DAILY_REPORT = DatePartitionedReport(FEEDS | LOGGERS, _build_daily_report)
