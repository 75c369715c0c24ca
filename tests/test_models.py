"""Test the fitted models against NumPy reference fits and on holdout data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from heliolog.models import regimes as regime_model
from heliolog.models.fault_warning import predict_fault_risk
from heliolog.models.huber import fit_huber_regression
from heliolog.models.light_sensor import estimate_irradiance
from heliolog.models.power import predict_expected_power
from heliolog.models.regimes import FEATURES, assign_regimes
from heliolog.plans import models
from heliolog.plans.shared_sql import IRRADIANCE_READINGS
from heliolog.schemas import ENGINE, IRRADIANCE, KEY, WEATHER
from tests.compare import assert_same_rows, collect_rows
from tests.datasets import parametrize_job

IRRADIANCE_READINGS_SQL = f"""
SELECT site_id, wall_time, irradiance AS measured,
    irradiance IS NOT NULL AND minute(wall_time) = 30 AS held_out, light_intensity
FROM stored_weather LEFT JOIN {IRRADIANCE_READINGS} USING (site_id, wall_time)
WHERE light_intensity IS NOT NULL
"""
POWER_EXAMPLES_SQL = f"""
SELECT e.site_id, e.wall_time, irradiance, power_w,
    row_number() OVER (PARTITION BY e.site_id ORDER BY e.wall_time DESC)
        <= count(*) OVER (PARTITION BY e.site_id) // 4 AS held_out
FROM stored_engine e ASOF JOIN {IRRADIANCE_READINGS} i
    ON i.site_id = e.site_id AND e.wall_time >= i.wall_time
WHERE active_error_code = 0 AND date_diff('second', i.wall_time, e.wall_time) <= 120
"""
FAULT_EXAMPLES_SQL = """
SELECT site_id, wall_time, (dense_rank() OVER (ORDER BY site_id) - 1) % 2 AS fold,
    EXISTS (
        FROM stored_engine later WHERE later.site_id = e.site_id AND later.active_error_code <> 0
            AND later.wall_time BETWEEN e.wall_time AND e.wall_time + INTERVAL 600 SECOND
    ) AS fault_ahead
FROM stored_engine e WHERE engine_running = 1 AND active_error_code = 0
"""


def huber_loss(x, y, gain, bias):
    abs_residuals = np.abs(y - gain * x - bias)
    return np.where(
        abs_residuals <= 20, abs_residuals**2 / 2, 20 * (abs_residuals - 10)
    ).sum()


def min_huber_loss(x, y):
    coefficients = np.polyfit(x, y, 1)
    for _ in range(1_500):
        weights = 20 / np.maximum(np.abs(y - np.polyval(coefficients, x)), 20)
        coefficients = np.polyfit(x, y, 1, w=np.sqrt(weights))
    return huber_loss(x, y, *coefficients)


def squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def min_clustering_cost(points):
    rng, costs = np.random.default_rng(0), []
    for _ in range(20):
        centroids = rng.choice(points, 4, replace=False)
        for _ in range(25):
            labels = squared_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [points[labels == k].mean(axis=0) for k in np.unique(labels)]
            )
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


def assert_examples(dataset, job, expected_sql, prediction_col):
    result = dataset.result(job)
    columns = result.drop_columns(prediction_col).column_names
    assert_same_rows(
        collect_rows(result, *columns),
        collect_rows(dataset.sql(expected_sql), *columns),
    )
    assert np.isfinite(result[prediction_col].to_numpy()).all()


@parametrize_job(models.robust_sensor_calibration)
def test_calibration_minimizes_huber_loss(dataset, job):
    readings_by_site = (
        dataset.frame(IRRADIANCE_READINGS_SQL)
        .query("measured >= 50")
        .groupby("site_id")
    )
    sites = {
        site_id: group
        for site_id, group in readings_by_site
        if group.measured.nunique() >= 10
    }
    fits = collect_rows(dataset.result(job))
    assert sites and sorted(fit[0] for fit in fits) == sorted(sites)
    for site_id, count, gain, bias, loss in fits:
        x, y = sites[site_id][["measured", "light_intensity"]].to_numpy().T
        assert count == len(x)
        assert loss == pytest.approx(huber_loss(x, y, gain, bias))
        assert loss <= 1.0001 * min_huber_loss(x, y)


def test_huber_regression_fits_clean_bimodal_and_heavy_tailed_data(spark):
    rng = np.random.default_rng(1)
    x = np.linspace(50, 1_000, 40)
    groups = {
        "clean": 0.8 * x + 3,
        "split": np.where(np.arange(40) % 2, x, 0.3 * x),
        "wild": x + 500 * rng.standard_cauchy(40),
    }
    points = pd.concat(
        pd.DataFrame({"kind": kind, "x": x, "y": y}) for kind, y in groups.items()
    )
    fits = fit_huber_regression(spark.createDataFrame(points), "kind", 20.0).collect()
    assert len(fits) == len(groups)
    for fit in fits:
        assert fit.loss <= 1.0001 * min_huber_loss(x, groups[fit.kind]) + 1e-6


@parametrize_job(models.engine_regimes)
def test_regime_clustering_is_converged_and_near_optimal(dataset, job):
    engine = dataset.frame("SELECT * FROM stored_engine")
    rows = engine.merge(dataset.result(job).to_pandas(), validate="1:1")
    features = rows[list(FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(rows.regime).mean()
    distances = squared_distances(scaled.to_numpy(), centroids.to_numpy())

    assert len(rows) == len(engine) == dataset.result(job).num_rows
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids.power_w.is_monotonic_increasing
    )
    np.testing.assert_allclose(
        rows.distance**2, distances[rows.index, rows.regime], atol=1e-9
    )
    assert (distances.argmin(axis=1) == rows.regime).mean() >= 0.99
    assert (rows.distance**2).sum() <= 1.2 * min_clustering_cost(scaled.to_numpy())


@pytest.mark.parametrize(
    ("powers", "regimes"),
    [
        ([5.0] * 3, [0] * 3),
        ([9.0, 1.0, 1.0], [1, 0, 0]),
        ([0.0] * 50 + [0.001, 0.002, 1e6], [0] * 50 + [1, 2, 3]),
    ],
)
def test_low_cardinality_input_gets_one_regime_per_distinct_sample(
    spark, powers, regimes
):
    rows = [(1, n, power, 0.1, 0.1, 0.1) for n, power in enumerate(powers)]
    engine_df = spark.createDataFrame(rows, ["site_id", "wall_time", *FEATURES])
    assert_same_rows(
        assign_regimes(engine_df), ((1, n, r, 0.0) for n, r in enumerate(regimes))
    )


@parametrize_job(models.engine_power_model)
def test_power_examples_hold_out_latest_quarter_of_rows_per_site(dataset, job):
    assert_examples(dataset, job, POWER_EXAMPLES_SQL, "expected_power_w")


@parametrize_job(models.engine_power_model)
def test_expected_power_beats_mean_baseline_on_holdout(recorded, job):
    rows = recorded.result(job).to_pandas()
    holdout = rows[rows.held_out]
    train_mean = rows.power_w[~rows.held_out].mean()
    error = np.linalg.norm(holdout.power_w - holdout.expected_power_w)
    assert error <= 0.25 * np.linalg.norm(holdout.power_w - train_mean)


@parametrize_job(models.engine_fault_warning)
def test_fault_examples_are_labelled_and_assigned_to_folds(dataset, job):
    assert_examples(dataset, job, FAULT_EXAMPLES_SQL, "risk")


@parametrize_job(models.engine_fault_warning)
def test_fault_risk_meets_auc_threshold_on_unseen_engines(recorded, job):
    rows = recorded.result(job).to_pandas()
    n_positives = rows.fault_ahead.sum()
    concordant_pairs = (
        rows.risk.rank()[rows.fault_ahead].sum() - n_positives * (n_positives + 1) / 2
    )
    assert rows.risk.between(0, 1).all()
    assert concordant_pairs / (n_positives * (len(rows) - n_positives)) >= 0.75


@parametrize_job(models.fill_irradiance_gaps)
def test_every_light_reading_gets_an_estimate(dataset, job):
    assert_examples(dataset, job, IRRADIANCE_READINGS_SQL, "estimate")


@parametrize_job(models.fill_irradiance_gaps)
def test_estimates_beat_raw_sensor_on_holdout(recorded, job):
    rows = (
        recorded.result(job)
        .to_pandas()
        .merge(recorded.frame(IRRADIANCE_READINGS_SQL))
        .query("held_out")
    )
    baseline_mae = (rows.light_intensity - rows.measured).abs().mean()
    assert (rows.estimate - rows.measured).abs().mean() <= 0.9 * baseline_mae


def corrupt_holdout_rows(spark, dataset, job, spec, column):
    """Return the table with `column` corrupted in every row of the job's holdout set."""
    holdout_flags_df = spark.createDataFrame(
        collect_rows(dataset.result(job), *KEY, "held_out"),
        "site_id long, wall_time timestamp_ntz, held_out boolean",
    )
    corrupted = F.when(F.col("held_out"), F.col(column) * 3 + 60).otherwise(
        F.col(column)
    )
    df = dataset.tables.read(spec)
    return (
        df.join(holdout_flags_df, list(KEY), "left")
        .withColumn(column, corrupted)
        .drop("held_out")
    )


@parametrize_job(models.engine_power_model)
def test_holdout_power_does_not_leak_into_predictions(spark, recorded, job):
    engine_df = corrupt_holdout_rows(spark, recorded, job, ENGINE, "power_w")
    result = predict_expected_power(
        engine_df, recorded.tables.read(IRRADIANCE)
    ).toArrow()
    baseline = recorded.result(job)
    columns = (*KEY, "expected_power_w")
    assert max(collect_rows(result, "power_w")) > max(collect_rows(baseline, "power_w"))
    assert_same_rows(
        collect_rows(result, *columns), collect_rows(baseline, *columns), tolerance=1e-6
    )


@parametrize_job(models.fill_irradiance_gaps)
def test_holdout_irradiance_does_not_leak_into_estimates(spark, recorded, job):
    irradiance_df = corrupt_holdout_rows(spark, recorded, job, IRRADIANCE, "irradiance")
    result = estimate_irradiance(recorded.tables.read(WEATHER), irradiance_df).toArrow()
    baseline = recorded.result(job)
    columns = (*KEY, "estimate")
    assert set(collect_rows(result, "measured")) != set(
        collect_rows(baseline, "measured")
    )
    assert_same_rows(collect_rows(result, *columns), collect_rows(baseline, *columns))


def test_fold_without_training_data_defaults_to_half_risk(rough):
    single_site_df = rough.tables.read(ENGINE).where("site_id = 1")
    assert set(collect_rows(predict_fault_risk(single_site_df), "fold", "risk")) == {
        (0, 0.5)
    }


def test_fault_risk_ignores_future_samples_of_same_engine(recorded):
    engine_df = recorded.tables.read(ENGINE)
    before = predict_fault_risk(engine_df).toPandas()
    site_rows = before[before.site_id == before.site_id.mode()[0]].sort_values(
        "wall_time"
    )
    site_id = site_rows.site_id.iloc[0]
    cutoff = site_rows.wall_time.iloc[len(site_rows) // 2]
    is_future = F.expr(f"site_id = {site_id} AND wall_time > TIMESTAMP_NTZ '{cutoff}'")
    perturbed = F.when(is_future, 999.0).otherwise(F.col("coolant_flow_rate_l_min"))
    after = predict_fault_risk(
        engine_df.withColumn("coolant_flow_rate_l_min", perturbed)
    ).toPandas()
    joined = site_rows.merge(after, on=list(KEY))
    risk_changed = (joined.risk_x - joined.risk_y).abs() > 1e-6
    assert risk_changed.any() and joined.wall_time[risk_changed].min() > cutoff


def test_low_gain_sensor_is_fitted_accurately(spark):
    gain = "CASE id % 3 WHEN 0 THEN 0.04 ELSE 0.9 END"
    df = spark.range(360).selectExpr(
        "id AS row_id",
        "id % 3 AS site_id",
        "TIMESTAMP_NTZ '2024-06-03' + make_interval(0, 0, 0, 0, 0, id DIV 3) AS wall_time",
        "100D + id AS irradiance",
        f"(100D + id) * {gain} AS light_intensity",
    )
    holdout = estimate_irradiance(df, df).where("held_out").toPandas()
    assert set(holdout.site_id) == {0, 1, 2}
    np.testing.assert_allclose(holdout.estimate, holdout.measured, rtol=1e-3)


def test_grid_stays_bounded_and_regimes_deterministic_with_outlier(spark, monkeypatch):
    cluster_means = 10 * (np.arange(5_000) % 3)[:, None]
    points = pd.DataFrame(
        np.random.default_rng(0).normal(cluster_means, 1, (5_000, 4)), columns=FEATURES
    )
    points.iloc[0] = 1e9
    engine_df = spark.createDataFrame(points.assign(site_id=1, wall_time=points.index))
    cell_counts = []
    original_weighted_cells = regime_model._weighted_cells

    def spy_weighted_cells(*args):
        cells_df = original_weighted_cells(*args)
        cell_counts.append(cells_df.count())
        return cells_df

    monkeypatch.setattr(regime_model, "_weighted_cells", spy_weighted_cells)
    first, second = (
        dict(collect_rows(assign_regimes(df), "wall_time", "regime"))
        for df in (engine_df, engine_df.repartition(3))
    )
    assert (
        max(cell_counts) < 1_000
        and set(first.values()) == {0, 1, 2, 3}
        and first == second
    )
