"""Simple linear regression with Huber loss, fitted for many groups at once.

No group is collected into a single task. Each iteration is one aggregation that scores a few trial
fits per group. The sums for the best trial give the next trials: a Newton step, which is exact once
the outliers are known, and a reweighted least-squares (IRLS) step, which never increases the loss.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliolog.operators.keyed import first_per_key, join_lookup, union_all
from heliolog.workspace import materialize

# A fit converges when its last or next expected improvement is within this fraction of the loss.
TOLERANCE = 1e-7

# Step size multipliers to try for each update method.
_TRIAL_STEP_SIZES = {"reweighted": (1, 3, 12), "newton": (1, 0.25)}


def fit_huber_regression(
    points: DataFrame, key: str, threshold: float, min_distinct_x: int = 2
) -> DataFrame:
    """Regress `y` on `x` per `key`, returning the `gain` and `bias` that minimize the total `loss`.

    The loss of a residual is quadratic up to `threshold` and linear beyond. Groups with fewer than
    `min_distinct_x` distinct values of `x` are dropped. `points` is scanned once per iteration, so
    it should be materialized.
    """
    least_squares_sql = (
        "array(struct(regr_slope(y, x) AS gain, regr_intercept(y, x) AS bias))"
    )
    unconverged = materialize(
        points.groupBy(key)
        .agg(
            F.expr(least_squares_sql).alias("trials"),
            F.count_distinct("x").alias("levels"),
        )
        .filter(F.col("levels") >= min_distinct_x)
        .select(key, "trials", F.lit(float("inf")).alias("last_loss")),
        "least-squares",
    )
    converged_fits = []
    while not converged_fits or not unconverged.isEmpty():
        scored = _score_trials(
            join_lookup(points, unconverged, key, "inner"), key, threshold
        )
        best_trials = first_per_key(scored, [key], ["loss", "gain", "bias"])
        fits = materialize(_with_next_trials(best_trials), "huber-pass")
        converged_fits.append(
            fits.filter("converged").select(key, "points", "gain", "bias", "loss")
        )
        unconverged = fits.filter("NOT converged").selectExpr(
            key, "trials", "loss AS last_loss"
        )
    return union_all(converged_fits)


def _score_trials(points: DataFrame, key: str, threshold: float) -> DataFrame:
    """Compute each trial's loss, negative gradient, and curvature for each update method."""
    weights = {"reweighted": "weight", "newton": "floor(weight)"}
    return (
        points.selectExpr(key, "last_loss", "x", "y", "inline(array_distinct(trials))")
        .withColumn("residual", F.expr("y - (gain * x + bias)"))
        .withColumn(
            "weight", threshold / F.greatest(F.abs("residual"), F.lit(threshold))
        )
        .withColumn("clipped", F.expr("weight * residual"))
        .groupBy(key, "last_loss", "gain", "bias")
        .agg(
            F.expr("count(*) AS points"),
            F.expr("sum(clipped * (residual - clipped / 2)) AS loss"),
            F.expr("sum(clipped) AS pull"),
            F.expr("sum(clipped * x) AS pull_x"),
            *(
                F.expr(
                    f"struct(sum({w}) n, sum({w} * x) x, sum({w} * x * x) xx) AS {method}"
                )
                for method, w in weights.items()
            ),
        )
    )


def _with_next_trials(best_trials: DataFrame) -> DataFrame:
    """Add the next iteration's `trials` and a `converged` flag to each group's best fit."""

    def build_step_sql(method: str) -> str:
        determinant = f"{method}.n * {method}.xx - {method}.x * {method}.x"
        return (
            f"struct(try_divide({method}.n * pull_x - {method}.x * pull, {determinant}) AS gain, "
            f"try_divide({method}.xx * pull - {method}.x * pull_x, {determinant}) AS bias)"
        )

    trials_sql = ", ".join(
        f"struct(gain + {step_size} * {method}.gain AS gain, bias + {step_size} * {method}.bias AS bias)"
        for method, step_sizes in _TRIAL_STEP_SIZES.items()
        for step_size in step_sizes
    )
    expected_improvement = (
        "zeroifnull(reweighted.gain * pull_x + reweighted.bias * pull)"
    )
    return best_trials.withColumns(
        {method: F.expr(build_step_sql(method)) for method in _TRIAL_STEP_SIZES}
    ).selectExpr(
        "*",
        f"filter(array({trials_sql}), trial -> trial.gain IS NOT NULL) AS trials",
        f"least(last_loss - loss, {expected_improvement}) <= {TOLERANCE} * (loss + 1) AS converged",
    )
