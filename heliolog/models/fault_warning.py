"""Early warning of engine faults using logistic regression.

Faults are preceded by falling coolant flow, or by vibration or head temperature rising without a
rise in power. The features are therefore these measurements and their deviations from their
rolling means. Sites are split into two folds, and each fold is scored by a model trained on the
other, so every risk score is an out-of-fold prediction for an engine not seen in training.
"""

from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliolog.operators.asof import SlidingSum, with_sliding_sums
from heliolog.operators.keyed import join_lookup
from heliolog.operators.series import Series, running_count, with_running_columns
from heliolog.plant.engine import is_running_without_fault
from heliolog.plant.samples import BY_SITE
from heliolog.schemas import KEY
from heliolog.session import run_concurrently
from heliolog.workspace import materialize

MEASUREMENTS = (
    "coolant_flow_rate_l_min",
    "x_axis_vibration_magnitude_g",
    "y_axis_vibration_magnitude_g",
    "z_axis_vibration_magnitude_g",
    "head_control_temperature_c",
    "coolant_outlet_temperature_c",
    "ambient_temperature_c",
    "power_w",
)
WARNING_HORIZON_S = 600
HISTORY_WINDOW_S = 1_800
N_FOLDS = 2
RIDGE_PENALTY = 3e-3
DEFAULT_RISK = 0.5

_FEATURE_COLUMNS = (*MEASUREMENTS, *(f"{name}_drift" for name in MEASUREMENTS))
_SITES_PER_SLICE = 100_000


def predict_fault_risk(engine: DataFrame) -> DataFrame:
    """Return each fault-free running sample with its `fold`, `fault_ahead` label and `risk`."""
    examples = materialize(
        join_lookup(_build_examples(engine), _assign_folds(engine), "site_id"),
        "examples",
    )
    fold_labels = examples.select("fold", "fault_ahead").distinct().collect()

    def fit_out_of_fold(fold: int) -> Column:
        if len({row.fault_ahead for row in fold_labels if row.fold != fold}) < 2:
            return F.lit(DEFAULT_RISK)
        return _fit_risk_model(examples.filter(F.col("fold") != fold))

    fold_risks = run_concurrently(
        engine.sparkSession,
        *(partial(fit_out_of_fold, fold) for fold in range(N_FOLDS)),
    )
    risk = F.get(F.array(*fold_risks), "fold").alias("risk")
    return examples.select(*KEY, "fold", "fault_ahead", risk)


def _build_examples(engine: DataFrame) -> DataFrame:
    def trailing_sum(value: Column) -> SlidingSum:
        return SlidingSum(
            F.when(is_running_without_fault(), value), before_s=HISTORY_WINDOW_S
        )

    def compute_drift(name: str) -> Column:
        # Round off floating-point error in the sums, which the fit would amplify in a constant feature.
        deviation = F.col(name) - F.col(f"{name}_sum") / F.col("count")
        return (F.rint(deviation * 1e4) / 1e4).alias(f"{name}_drift")

    with_sums = with_sliding_sums(
        engine.select(*KEY, "engine_running", "active_error_code", *MEASUREMENTS),
        BY_SITE,
        faults=SlidingSum(
            (F.col("active_error_code") != 0).cast("int"), after_s=WARNING_HORIZON_S
        ),
        count=trailing_sum(F.lit(1)),
        **{f"{name}_sum": trailing_sum(F.col(name)) for name in MEASUREMENTS},
    )
    label = (F.col("faults") > 0).alias("fault_ahead")
    features = *MEASUREMENTS, *map(compute_drift, MEASUREMENTS)
    return with_sums.filter(is_running_without_fault()).select(*KEY, label, *features)


def _assign_folds(engine: DataFrame) -> DataFrame:
    """Assign sites to folds round-robin, ordered by site ID."""
    sites = engine.filter(is_running_without_fault()).select("site_id").distinct()
    numbered = with_running_columns(
        sites, Series((), ("site_id",), _SITES_PER_SLICE), n=running_count()
    )
    fold = ((F.col("n") - 1) % N_FOLDS).cast("int").alias("fold")
    return materialize(numbered.select("site_id", fold), "folds")


def _fit_risk_model(training: DataFrame) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression."""
    model = LogisticRegression(regParam=RIDGE_PENALTY, tol=1e-4).fit(
        training.select(
            array_to_vector(F.array(*_FEATURE_COLUMNS)).alias("features"),
            F.col("fault_ahead").cast("double").alias("label"),
        )
    )
    weights = zip(_FEATURE_COLUMNS, model.coefficients.toArray().tolist(), strict=True)
    logit = sum(
        (F.col(name) * weight for name, weight in weights), F.lit(model.intercept)
    )
    return 1 / (1 + F.exp(-logit))
