"""Calibrate the weather station's light sensor against the site's irradiance logger.

Each sensor has its own gain and is sometimes shaded, so both fits are robust to outliers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliolog.models.huber import fit_huber_regression
from heliolog.operators.keyed import join_lookup
from heliolog.plant.samples import get_first_non_null_values
from heliolog.schemas import KEY
from heliolog.workspace import materialize

MIN_IRRADIANCE = 50
MIN_DISTINCT_LEVELS = 10
HUBER_THRESHOLD = 20.0

# Readings at this minute of the hour are held out to evaluate the fit.
HELD_OUT_MINUTE = 30


def calibrate_sensors(weather: DataFrame, stored_irradiance: DataFrame) -> DataFrame:
    """Fit `light_intensity` = `gain` * irradiance + `bias` per site with enough daylight pairs."""
    daylight = _join_light_and_irradiance(weather, stored_irradiance).filter(
        F.col("measured") >= MIN_IRRADIANCE
    )
    points = daylight.selectExpr("site_id", "measured AS x", "light_intensity AS y")
    fits = fit_huber_regression(
        materialize(points, "pairs"), "site_id", HUBER_THRESHOLD, MIN_DISTINCT_LEVELS
    )
    return fits.withColumnRenamed("points", "pairs")


def estimate_irradiance(weather: DataFrame, stored_irradiance: DataFrame) -> DataFrame:
    """Return an irradiance `estimate` for each light reading, with the `measured` value if any.

    A site's scale is the median ratio of irradiance to light intensity in daylight, and its offset
    is their median difference in the dark. Sites without such pairs fall back to the fleet medians.
    """
    light = F.col("light_intensity")
    measured = F.col("measured")
    held_out = measured.isNotNull() & (F.minute("wall_time") == HELD_OUT_MINUTE)
    readings = materialize(
        _join_light_and_irradiance(weather, stored_irradiance).withColumn(
            "held_out", held_out
        ),
        "light-readings",
    )
    ratio = F.when((measured >= MIN_IRRADIANCE) & (light > 0), measured / light)
    site_medians = materialize(
        readings.filter(measured.isNotNull() & ~F.col("held_out"))
        .groupBy("site_id")
        .agg(
            _binned_median(ratio).alias("scale"),
            _binned_median(F.when(light == 0, measured)).alias("offset"),
        ),
        "light-scales",
    )
    fleet_medians = site_medians.agg(
        F.coalesce(F.median("scale"), F.lit(1.0)).alias("scale"),
        F.coalesce(F.median("offset"), F.lit(0.0)).alias("offset"),
    ).first()
    estimate = (F.col("scale") * light + F.col("offset")).alias("estimate")
    with_calibration = join_lookup(readings, site_medians, "site_id").fillna(
        fleet_medians.asDict()
    )
    return with_calibration.select(*KEY, "measured", "held_out", estimate)


def _join_light_and_irradiance(
    weather: DataFrame, stored_irradiance: DataFrame
) -> DataFrame:
    light = weather.select(*KEY, "light_intensity").filter(
        F.isnotnull("light_intensity")
    )
    irradiance = get_first_non_null_values(stored_irradiance, "irradiance")
    return light.join(irradiance, list(KEY), "left").withColumnRenamed(
        "irradiance", "measured"
    )


def _binned_median(value: Column) -> Column:
    """Compute the median after rounding values of any magnitude to four significant digits.

    Spark keeps a count per distinct value, so rounding bounds the aggregation state regardless of
    the row count.
    """
    bin_width = F.pow(10, F.floor(F.log10(F.abs(value))) - 3)
    return F.median(
        F.coalesce(F.rint(F.try_divide(value, bin_width)) * bin_width, value)
    )
