"""Fit models on the catalog and publish them with the artifacts for evaluation and reuse."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from aislewise.analytics.companies import company_performance
from aislewise.models.clusters import cluster_companies
from aislewise.models.holdout import with_holdout
from aislewise.models.predictors import Model, Predictor
from aislewise.session import run_concurrently
from aislewise.sources.store import Version, open_latest_version, publish_tables

log = logging.getLogger(__name__)


def train_predictor(predictor: Predictor, df: DataFrame, location: str) -> Version:
    """Publish a trained `model`, its `predictions` for all rows and an `evaluation` vs. a baseline.

    If there are no labelled rows, no model is trained and all predictions are null.
    """
    spark = df.sparkSession
    draft = open_latest_version(spark, location).blank_draft()
    examples, training_count = with_holdout(df.withColumn("label", predictor.label()))
    if not training_count:
        log.warning("no product has a known %s to learn from", predictor.name)
        draft.replace("predictions", examples.withColumn("predicted", col("label")))
        return draft.publish()

    training = examples.filter(col("label").isNotNull() & ~col("held_out"))
    model = predictor.fit(training, training_count)
    run_concurrently(
        spark,
        lambda: model.save(draft.attach("model")),
        lambda: draft.replace("predictions", predictor.predict(model, examples)),
    )
    draft.replace("evaluation", _evaluate(predictor, draft.read("predictions")))
    return draft.publish()


def apply_predictor(predictor: Predictor, df: DataFrame, location: str) -> DataFrame:
    """Add `predicted` to a new batch, using the latest model published at `location`."""
    [path] = open_latest_version(df.sparkSession, location).paths("model")
    return predictor.predict(Model.load(df.sparkSession, path), df)


def publish_clusters(companies: DataFrame, facts: DataFrame, location: str) -> Version:
    """Cluster the companies and publish the `members`, `centres` and `scaling` tables."""
    clustering = cluster_companies(company_performance(companies, facts))
    return publish_tables(companies.sparkSession, location, **clustering._asdict())


def _evaluate(predictor: Predictor, predictions: DataFrame) -> DataFrame:
    training = predictions.filter(col("label").isNotNull() & ~col("held_out"))
    held_out = predictions.filter("held_out")
    return held_out.withColumn(
        "baseline", predictor.baseline(training).scalar()
    ).select(
        lit(predictor.measure).alias("measure"),
        count("*").alias("held_out_rows"),
        predictor.score(col("predicted")).alias("model"),
        predictor.score(col("baseline")).alias("baseline"),
    )
