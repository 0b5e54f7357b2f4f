"""Test trained models against single-machine reference fits and holdout products."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from aislewise.analytics.companies import company_performance
from aislewise.models.clusters import cluster_companies
from aislewise.models.holdout import with_holdout
from aislewise.models.predictors import (
    NUM_WORD_FEATURES,
    CategoryPredictor,
    PricePredictor,
    RatingPredictor,
)
from aislewise.plans.fit import apply_predictor, train_predictor
from aislewise.sources.readers import read_table, create_small_df
from tests.support.tables import category

PERFORMANCE_SCHEMA = (
    "company_name string, avg_rating double, total_reviews bigint, avg_price double"
)


def huber_loss(residuals):
    abs_error = np.abs(residuals)
    return np.where(abs_error <= 0.5, abs_error**2 / 2, 0.5 * (abs_error - 0.25)).mean()


def min_huber_loss(x, y):
    weights = np.ones_like(x)
    for _ in range(500):
        residuals = y - np.polyval(np.polyfit(x, y, 1, w=np.sqrt(weights)), x)
        weights = 0.5 / np.maximum(np.abs(residuals), 0.5)
    return huber_loss(residuals)


def split(predictions_df, label_col):
    """Validate the holdout split and return the training and holdout rows."""
    pdf = predictions_df.toArrow().to_pandas()
    labelled_pdf = pdf[pdf[label_col].notna()]
    assert pdf.held_out.sum() == labelled_pdf.held_out.sum()
    assert 0.15 <= labelled_pdf.held_out.mean() <= 0.25
    return labelled_pdf[~labelled_pdf.held_out], labelled_pdf[labelled_pdf.held_out]


@pytest.mark.parametrize("hot_id", ["a", "b", "c", "d"])
def test_holdout_groups_by_id_and_preserves_split_ratio_under_skew(spark, hot_id):
    product_id = when(col("id") < 1_000, hot_id).otherwise(
        (col("id") % 900).cast("string")
    )
    df = spark.range(3_000).select(
        product_id.alias("product_id"), col("id").alias("label")
    )
    split_df, training_count = with_holdout(df)
    assert split_df.select("product_id", "held_out").distinct().count() == 901
    assert (
        split_df.where("not held_out").count()
        == training_count
        == pytest.approx(2_400, abs=5)
    )


def test_saved_model_scores_new_batches_case_insensitively(spark, location):
    titles = {"Kitchen": "Größe M kettle", "Garden": "Long rake"}
    rows = [
        (f"P{n}{name}", title, name)
        for n in range(20)
        for name, title in titles.items()
    ]
    examples_df = create_small_df(
        spark, rows, "product_id string, name string, category_name string"
    )
    published = train_predictor(CategoryPredictor(), examples_df, location)
    [evaluation] = published.read("evaluation").collect()
    assert (evaluation.held_out_rows, evaluation.model) == (8, 1.0)
    assert evaluation.baseline <= 0.5

    new_batch_df = create_small_df(spark, [("GRÖSSE",), ("new RaKe",)], "name string")
    predictions = apply_predictor(CategoryPredictor(), new_batch_df, location).collect()
    assert dict(predictions) == {"GRÖSSE": "Kitchen", "new RaKe": "Garden"}


def test_holdout_labels_do_not_leak_into_training(spark, sample_dir, location):
    products_df = read_table(spark, sample_dir, "products")
    original_df = train_predictor(PricePredictor(), products_df, location).read(
        "predictions"
    )
    price = when(col("held_out"), lit(77)).otherwise(col("price"))
    altered_df = original_df.withColumn("price", price).select(products_df.columns)
    retrained_df = train_predictor(PricePredictor(), altered_df, location).read(
        "predictions"
    )
    before, after = (
        dict(df.select("id", "predicted").collect())
        for df in (original_df, retrained_df)
    )
    assert after == pytest.approx(before)


def test_distinguishes_titles_by_digits_with_fixed_feature_count(spark, tmp_path):
    titles = {"Old": "PS4", "New": "PS5", "Screens": "4K"}
    for copies in (3, 3_000):
        rows = [
            (f"P{n}", title, name)
            for n in range(copies)
            for name, title in titles.items()
        ]
        examples_df = create_small_df(
            spark, rows, "product_id string, name string, label string"
        )
        model = CategoryPredictor().fit(examples_df, len(rows))
        assert model.pipeline.stages[0].getNumFeatures() == NUM_WORD_FEATURES
        assert (
            CategoryPredictor()
            .predict(model, examples_df)
            .where("predicted <> label")
            .isEmpty()
        )


def test_extreme_prices_are_neither_merged_nor_capped(spark):
    rows = [("Yacht", 1, None, 3e6, 5.0), ("Dinghy", 1, None, 3_200.0, 2.0)] * 100
    schema = "name string, category_id long, company_id long, price double, avg_rating double"
    examples_df = create_small_df(spark, rows, schema)
    for predictor in (PricePredictor(), RatingPredictor()):
        labelled_df = examples_df.withColumn("label", predictor.label())
        for row in predictor.predict(
            predictor.fit(labelled_df, len(rows)), labelled_df
        ).collect():
            assert row.predicted == pytest.approx(row.label, rel=0.15)


def assign_clusters(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)


def compute_centroids_and_cost(points, assignments):
    centroids = pd.DataFrame(points).groupby(assignments).mean()
    return (
        centroids.to_numpy(),
        ((points - centroids.loc[assignments].to_numpy()) ** 2).sum(),
    )


def lloyd_cost(points, seed):
    centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
    for _ in range(100):
        centroids, cost = compute_centroids_and_cost(
            points, assign_clusters(points, centroids)
        )
    return cost


@pytest.mark.parametrize("different", [0, 1, 3, 4])
def test_up_to_k_distinct_points_get_separate_clusters(spark, different):
    prices = [1.0, 1.000001, 1.001, 1e7][:different]
    rows = [
        (f"Maker {n}", 4.1, 10, price)
        for n, price in enumerate(prices + prices[:1] * 200)
    ]
    clustering = cluster_companies(create_small_df(spark, rows, PERFORMANCE_SCHEMA))
    assert (
        clustering.members.select("avg_price", "cluster_id").distinct().count()
        == different
    )
    assert clustering.centres.count() == different
