"""Cluster engine samples into operating regimes using k-means on standardized measurements.

Most k-means iterations run on samples aggregated into grid cells, whose number does not grow with
the history. Only the last few refinement steps scan every sample.
"""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliolog.schemas import KEY
from heliolog.session import run_concurrently
from heliolog.workspace import materialize

# Regimes are numbered in ascending order of the first feature.
FEATURES = (
    "power_w",
    "head_control_temperature_c",
    "coolant_flow_rate_l_min",
    "z_axis_vibration_magnitude_g",
)
N_REGIMES = 4

SEEDS = range(6)
CELL_WIDTH = 0.25
LINEAR_GRID_LIMIT = 4
EDGE_SAMPLE_SIZE = 256
CELLS_PER_TASK = 200_000
MAX_REASSIGNED_FRACTION = 0.005

Centroids = Sequence[Sequence[float]]


def assign_regimes(engine: DataFrame, n_regimes: int = N_REGIMES) -> DataFrame:
    """Return each sample's `regime`, numbered by ascending power, and `distance` to its centroid."""
    samples = _standardise_features(engine)
    centroids = _initialize_centroids(samples, n_regimes)
    while True:
        means, reassigned_fraction = _lloyd_step(samples, centroids)
        if reassigned_fraction <= MAX_REASSIGNED_FRACTION:
            break
        centroids = list(means.values())

    sorted_clusters = sorted(means, key=lambda cluster: list(means[cluster]))
    regime = F.lit(None).cast("int")
    distance = F.lit(None).cast("double")
    for regime_id, cluster in enumerate(sorted_clusters):
        is_member = F.col("cluster") == cluster
        regime = F.when(is_member, regime_id).otherwise(regime)
        distance = F.when(
            is_member, F.sqrt(_squared_distance(means[cluster]))
        ).otherwise(distance)
    clustered = samples.withColumn("cluster", _nearest_centroid(centroids))
    return clustered.select(*KEY, regime.alias("regime"), distance.alias("distance"))


def _standardise_features(engine: DataFrame) -> DataFrame:
    """Convert the features to z-scores over the whole table. Constant features become 0."""
    moments = engine.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in FEATURES)
    ).first()
    scaled = [
        ((F.col(name) - mean) / stddev if stddev else F.lit(0.0)).alias(name)
        for name, (mean, stddev) in zip(FEATURES, moments, strict=True)
    ]
    return engine.select(
        *KEY, *scaled, *(F.col(name).alias(f"raw_{name}") for name in FEATURES)
    )


def _initialize_centroids(samples: DataFrame, n_regimes: int) -> Centroids:
    """Return the centroids of the lowest-cost of several k-means fits to the weighted grid cells."""
    cells = _weighted_cells(samples, _grid_cell_columns(samples, n_regimes))
    n_cells = cells.count()
    if n_cells <= n_regimes:
        return [cell["mean"] for cell in cells.collect()]

    # Deterministic partitioning and ordering make the seeded fits independent of the storage layout.
    n_partitions = math.ceil(n_cells / CELLS_PER_TASK)
    partitioned = cells.repartition(n_partitions, "cell").sortWithinPartitions("cell")
    points = partitioned.select(
        array_to_vector("mean").alias("features"), "weight"
    ).persist()
    try:
        estimators = [
            KMeans(k=n_regimes, seed=seed, initSteps=4, weightCol="weight")
            for seed in SEEDS
        ]
        models = run_concurrently(
            samples.sparkSession,
            *(partial(kmeans.fit, points) for kmeans in estimators),
        )
    finally:
        points.unpersist()
    return min(models, key=lambda model: model.summary.trainingCost).clusterCenters()


def _grid_cell_columns(samples: DataFrame, n_regimes: int) -> list[Column]:
    """Build the columns that identify a grid cell: a bin index and threshold flags per feature.

    Bins widen beyond LINEAR_GRID_LIMIT standard deviations, which bounds their number. An extreme
    outlier can compress all other samples into one bin; the thresholds, placed at quantiles of the
    distinct values, still separate them.
    """
    # Sample by the hash of the raw value, which is unaffected by rounding errors in the scaling.
    values = (F.expr(f"struct(raw_{name} AS raw, {name} AS z)") for name in FEATURES)
    value_hash = F.xxhash64("value.raw")
    sampled_rows = (
        samples.select(F.posexplode(F.array(*values)).alias("feature", "value"))
        .groupBy("feature", F.pmod(value_hash, EDGE_SAMPLE_SIZE))
        .agg(
            F.array(
                F.min_by("value.z", value_hash), F.max_by("value.z", value_hash)
            ).alias("zs")
        )
        .collect()
    )
    cell_columns = []
    for index, name in enumerate(FEATURES):
        z_scores = sorted(
            {z for row in sampled_rows if row.feature == index for z in row.zs}
        ) or [0.0]
        edges = (z_scores[len(z_scores) * n // n_regimes] for n in range(1, n_regimes))
        cell_columns.append(
            F.floor(
                F.asinh(F.col(name) / LINEAR_GRID_LIMIT)
                * LINEAR_GRID_LIMIT
                / CELL_WIDTH
            )
        )
        cell_columns.extend((F.col(name) >= edge).cast("long") for edge in edges)
    return cell_columns


def _weighted_cells(samples: DataFrame, cell: Sequence[str | Column]) -> DataFrame:
    cells = samples.groupBy(F.array(*cell).alias("cell")).agg(
        F.array(*map(F.avg, FEATURES)).alias("mean"), F.count("*").alias("weight")
    )
    return materialize(cells, "regime-cells")


def _lloyd_step(
    samples: DataFrame, centroids: Centroids
) -> tuple[dict[int, np.ndarray], float]:
    """Return the updated cluster means and the fraction of samples that they would reassign."""
    clustered = samples.withColumn("cluster", _nearest_centroid(centroids))
    means = dict(
        clustered.groupBy("cluster").agg(F.array(*map(F.avg, FEATURES))).collect()
    )
    new_cluster = F.get(F.lit(list(means)), _nearest_centroid(list(means.values())))
    reassigned_fraction = clustered.agg(
        F.avg((new_cluster != F.col("cluster")).cast("int"))
    ).first()[0]
    return means, reassigned_fraction or 0.0


def _squared_distance(centre: Sequence[float]) -> Column:
    offsets = (
        f"({name} - ({float(coord)!r}D))"
        for name, coord in zip(FEATURES, centre, strict=True)
    )
    return F.expr(" + ".join(f"{offset} * {offset}" for offset in offsets))


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return the index of the centroid nearest to each sample."""
    distances = F.array(*map(_squared_distance, centroids)).cast("array<double>")
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
