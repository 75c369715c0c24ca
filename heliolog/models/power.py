"""Predict a healthy engine's power output from irradiance and ambient temperature.

Power is zero below an irradiance threshold, saturates towards full sun, and decreases as ambient
temperature rises. The model is piecewise linear in irradiance, with slopes that are linear in
temperature, so least squares can fit it in a single pass over the data.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliolog.operators.asof import AsOfLookup, as_of_join
from heliolog.operators.series import running_count, with_running_columns
from heliolog.plant.samples import BY_SITE, IRRADIANCE_STEP_S, get_first_non_null_values
from heliolog.schemas import KEY
from heliolog.workspace import materialize

# Breakpoints of the piecewise-linear curve, in W/m^2.
KNOTS = (0, 100, 150, 200, 250, 400, 600, 800)
RIDGE_PENALTY = 1e-3

# The most recent fraction of each site's examples is held out to evaluate the fit.
HELD_OUT_FRACTION = 0.25


def predict_expected_power(
    engine: DataFrame, stored_irradiance: DataFrame
) -> DataFrame:
    """Predict `expected_power_w` for each fault-free sample with a recent irradiance reading."""
    examples = materialize(_build_examples(engine, stored_irradiance), "power-examples")
    examples = examples.withColumn("features", _build_feature_vector())
    if examples.isEmpty():
        predictions = examples.withColumn("expected_power_w", F.lit(0.0))
    else:
        regression = LinearRegression(
            labelCol="power_w",
            predictionCol="expected_power_w",
            solver="normal",
            regParam=RIDGE_PENALTY,
        )
        predictions = regression.fit(examples.filter(~F.col("held_out"))).transform(
            examples
        )
    return predictions.select(
        *KEY, "irradiance", "power_w", "held_out", "expected_power_w"
    )


def _build_examples(engine: DataFrame, stored_irradiance: DataFrame) -> DataFrame:
    fault_free = engine.filter(F.col("active_error_code") == 0)
    fault_free = fault_free.select(*KEY, "power_w", "ambient_temperature_c")
    irradiance_lookup = AsOfLookup(
        get_first_non_null_values(stored_irradiance, "irradiance"), IRRADIANCE_STEP_S
    )
    with_irradiance = (
        as_of_join(fault_free, BY_SITE, sunlight=irradiance_lookup)
        .select(*fault_free.columns, "sunlight.irradiance")
        .filter(F.isnotnull("irradiance"))
    )
    series = BY_SITE.sized_for(engine)
    numbered = with_running_columns(
        with_irradiance,
        series,
        from_start=running_count(),
        from_end=running_count().from_the_end(),
    )
    site_row_count = F.col("from_start") + F.col("from_end") - 1
    held_out = F.col("from_end") <= site_row_count * HELD_OUT_FRACTION
    return numbered.select(*with_irradiance.columns, held_out.alias("held_out"))


def _build_feature_vector() -> Column:
    hinge_terms = [F.greatest(F.col("irradiance") - knot, F.lit(0.0)) for knot in KNOTS]
    interaction_terms = [
        hinge * F.col("ambient_temperature_c") for hinge in hinge_terms
    ]
    return array_to_vector(F.array(*hinge_terms, *interaction_terms))
