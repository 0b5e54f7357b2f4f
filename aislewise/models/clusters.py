"""Cluster companies by rating, review volume and price level with k-means."""

from functools import partial
from typing import NamedTuple

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    ln,
    log1p,
    stddev_pop,
    when,
)

from aislewise.models.convergence import ConvergenceError
from aislewise.session import run_concurrently
from aislewise.sources.scratch import Scratch

_FEATURES = ("rating", "log_reviews", "log_price")


class Clustering(NamedTuple):
    """Cluster assignments per company, cluster sizes and centroids, and feature scaling stats."""

    members: DataFrame
    centres: DataFrame
    scaling: DataFrame


def cluster_companies(
    performance: DataFrame,
    num_clusters: int = 4,
    num_runs: int = 4,
    max_iter: int = 500,
) -> Clustering:
    """Cluster the rows of `company_performance` that have a rating, a price and a review count.

    All features are standardised. K-means finds only a local optimum, so the best of `num_runs`
    fits is kept. Raises `ConvergenceError` if that fit reaches `max_iter` iterations.
    """
    scratch = Scratch(performance.sparkSession)
    rating, reviews, price = map(col, ("avg_rating", "total_reviews", "avg_price"))
    valid_companies = performance.filter(
        rating.isNotNull() & (reviews >= 0) & (price > 0)
    )
    feature_cols = dict(zip(_FEATURES, (rating, log1p(reviews), ln(price))))
    companies = scratch.stage(valid_companies.withColumns(feature_cols))

    scaling_stats = scratch.stage(_compute_scaling_stats(companies))
    scaled_cols = {row.axis: _standardise(*row) for row in scaling_stats.collect()}
    features_df = companies.withColumns(scaled_cols).withColumn(
        "features", array_to_vector(array(*_FEATURES))
    )
    if scaled_cols:
        model = _fit_best_kmeans(features_df, num_clusters, num_runs, max_iter)
        if model.summary.numIter >= max_iter:
            raise ConvergenceError("k-means", max_iter)
        assignments = model.transform(features_df)
    else:
        assignments = features_df.withColumn("cluster_id", lit(0))

    centroids = assignments.groupBy("cluster_id").agg(
        count("*").alias("companies"),
        *(avg(feature).alias(feature) for feature in _FEATURES)
    )
    return Clustering(
        assignments.select("company_name", rating, reviews, price, "cluster_id"),
        centroids,
        scaling_stats,
    )


def _compute_scaling_stats(companies: DataFrame) -> DataFrame:
    stddev = when(F.min("value") < F.max("value"), stddev_pop("value")).otherwise(0.0)
    return (
        companies.unpivot([], list(_FEATURES), "axis", "value")
        .groupBy("axis")
        .agg(avg("value").alias("mean"), stddev.alias("deviation"))
    )


def _standardise(feature: str, mean: float, stddev: float) -> Column:
    return (col(feature) - mean) / stddev if stddev else lit(0.0)


def _fit_best_kmeans(
    features_df: DataFrame, num_clusters: int, num_runs: int, max_iter: int
) -> KMeansModel:
    """Return the model with the most non-empty clusters, breaking ties by lowest training cost."""
    # One initialisation step per cluster yields enough centroids even for very uneven spacing.
    k_means = partial(
        KMeans,
        k=num_clusters,
        initSteps=num_clusters,
        tol=0.01,
        predictionCol="cluster_id",
    )
    fit_tasks = (
        partial(k_means(seed=seed, maxIter=max_iter).fit, features_df)
        for seed in range(num_runs)
    )
    return min(
        run_concurrently(features_df.sparkSession, *fit_tasks),
        key=lambda model: (
            model.summary.clusterSizes.count(0),
            model.summary.trainingCost,
        ),
    )
