"""Cluster neighbourhoods by the shape of their income distribution."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ginigrid.definitions import N_BINS
from ginigrid.functions.binned import cumulative_counts
from ginigrid.workspace import collect_bounded, materialize

log = logging.getLogger(__name__)

_AXES = range(N_BINS - 1)
_MAX_ITERATIONS = 60


def cluster_income_distributions(
    tracts: DataFrame, types: int = 5, seed: int = 0
) -> DataFrame:
    """Assign a k-means ``cluster_id`` to each tract-year with complete counts.

    Clusters are numbered from lowest to highest income. A tract's profile is its vector of
    cumulative household shares, so adjacent bins are treated as similar. ``distance`` is the
    squared distance from the profile to the exact centroid of its cluster.
    """
    if types < 2:
        raise ValueError(f"types must be at least 2, not {types}")
    shares_sql = ", ".join(f"running[{axis}] / n_households" for axis in _AXES)
    profiles_df = materialize(
        tracts.filter("n_households > 0")
        .withColumn("running", cumulative_counts("counts"))
        .selectExpr("year", "geoid", f"array({shares_sql}) AS profile")
    ).withColumn("features", array_to_vector("profile"))
    # Spark's k-means fails if k exceeds the number of distinct points. The approximate count only
    # determines whether there are few enough points to need an exact count.
    if profiles_df.agg(F.approx_count_distinct("profile")).first()[0] <= 2 * types:
        types = min(types, profiles_df.select("profile").distinct().count())
    if types < 2:
        return profiles_df.selectExpr(
            "year", "geoid", "1 AS cluster_id", "0D AS distance"
        )

    model = KMeans(k=types, seed=seed, maxIter=_MAX_ITERATIONS, tol=2e-3).fit(
        profiles_df
    )
    if model.summary.numIter >= _MAX_ITERATIONS:
        log.warning(
            "k-means stopped at %d iterations and may not have settled", _MAX_ITERATIONS
        )
    predictions_df = model.transform(profiles_df)
    means_sql = ", ".join(f"avg(profile[{axis}])" for axis in _AXES)
    centroids = collect_bounded(
        predictions_df.groupBy("prediction").agg(
            F.expr(f"array({means_sql}) AS centre")
        ),
        "clusters",
        types,
    )
    centroids.sort(key=lambda cluster: sum(cluster.centre), reverse=True)

    cluster_id = F.array_position(
        F.lit([c.prediction for c in centroids]), F.col("prediction")
    )
    distance_sql = " + ".join(
        f"pow(profile[{axis}] - centre[{axis}], 2)" for axis in _AXES
    )
    return (
        predictions_df.withColumn("cluster_id", cluster_id.cast("int"))
        .withColumn(
            "centre",
            F.element_at(F.lit([c.centre for c in centroids]), F.col("cluster_id")),
        )
        .selectExpr("year", "geoid", "cluster_id", f"{distance_sql} AS distance")
    )
