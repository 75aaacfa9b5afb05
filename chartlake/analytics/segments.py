"""Segment patients by their conditions, using k-means on L2-normalized code vectors.

Random initialization performs poorly on vectors this sparse, and MLlib's k-means does not accept
custom initial centroids. This implementation initializes from the most common codes, which also
makes it deterministic. Each iteration scans the materialized vectors once; only the centroids
(one value per segment and code) are collected to the driver.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, arrow_udf, avg, col, desc, explode, sqrt

from chartlake.analytics.features import build_code_features
from chartlake.workspace import materialize


def segment_patients(
    conditions: DataFrame, num_segments: int = 8, tolerance: float = 1e-3
) -> DataFrame:
    """Return the ``code_count`` and assigned ``segment`` of each patient with a code.

    Iteration stops once the mean squared distance to the centroids improves by at most
    ``tolerance``. That distance is at most 1 and never increases, so no iteration limit is needed.
    """
    vectors, num_codes = build_code_features(conditions)
    vectors = materialize(vectors)
    centroids = _initialize_centroids(vectors, num_codes, num_segments)
    objective = 0.0
    improvement = np.inf
    while improvement > tolerance:
        centroids, new_objective = _update_centroids(vectors, centroids)
        objective, improvement = new_objective, new_objective - objective
    return vectors.select(
        "patient_id", "code_count", _nearest_centroid(centroids).alias("segment")
    )


def _l2_weight() -> Column:
    return 1 / sqrt(array_size("slots"))


def _initialize_centroids(
    vectors: DataFrame, num_codes: int, num_segments: int
) -> np.ndarray:
    """Seed a centroid along each top feature by total weight, plus a catch-all at the origin."""
    top_features = (
        vectors.select(explode("slots").alias("slot"), _l2_weight().alias("weight"))
        .groupBy("slot")
        .agg(F.sum("weight").alias("total"), avg("weight").alias("mean"))
        .orderBy(desc("total"), "slot")
        .take(num_segments - 1)
    )
    centroids = np.zeros((num_codes, num_segments))
    for segment, feature in enumerate(top_features):
        centroids[feature.slot, segment] = feature.mean
    return centroids


def _update_centroids(
    vectors: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the new cluster means and their mean squared norm, weighted by cluster size."""
    weight = col("weight")
    sums = (
        vectors.select(
            _nearest_centroid(centroids).alias("segment"),
            _l2_weight().alias("weight"),
            "slots",
        )
        .withColumn("slot", explode("slots"))
        .groupBy("slot", "segment")
        .agg(F.sum(weight).alias("total"), F.sum(weight * weight).alias("share"))
        .toArrow()
    )
    feature_idx, segment_idx, weight_sums, squared_sums = (
        column.to_numpy() for column in sums.columns
    )
    # Vectors have unit norm, so summing a cluster's squared weights gives its patient count.
    cluster_sizes = np.bincount(segment_idx, squared_sums, minlength=centroids.shape[1])
    means = np.zeros_like(centroids)
    means[feature_idx, segment_idx] = weight_sums / cluster_sizes[segment_idx]
    return means, float(
        (means**2).sum(axis=0) @ cluster_sizes / max(cluster_sizes.sum(), 1)
    )


def _nearest_centroid(centroids: np.ndarray) -> Column:
    half_squared_norms = (centroids**2).sum(axis=0) / 2

    @arrow_udf("int")
    def assign_segments(indices: pa.Array) -> pa.Array:
        lengths = indices.value_lengths().to_numpy()
        sums = np.add.reduceat(
            centroids[indices.flatten().to_numpy()], np.cumsum(lengths) - lengths
        )
        scores = sums / np.sqrt(lengths)[:, None] - half_squared_norms
        return pa.array(scores.argmax(axis=1), pa.int32())

    return assign_segments("slots")
