"""Predictors that impute missing catalog values: category, price and rating.

The feature layout is the same at any data size. Title words are hashed into `NUM_WORD_FEATURES`
features, and every category and price bucket has its own feature. Company cardinality grows with
the catalog, so company effects are stored in a table and joined. Unseen words, companies and
categories need no special handling.
"""

from abc import ABC, abstractmethod
from typing import NamedTuple, Self

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, HashingTF, IndexToString, StringIndexer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    exp,
    flatten,
    greatest,
    least,
    lit,
    ln,
    log2,
    mode,
    pmod,
    regexp_extract_all,
    sequence,
    sqrt,
    transform,
    upper,
    when,
)

from aislewise import rules
from aislewise.analytics.current import with_newest_snapshot
from aislewise.models.convergence import ConvergenceError
from aislewise.operators.names import with_category
from aislewise.operators.quantiles import MEDIAN, price_quantiles
from aislewise.sources.catalog import TableReader
from aislewise.sources.files import SharedPath
from aislewise.sources.scratch import stage

NUM_WORD_FEATURES = 1 << 17

# Shrinkage pseudo-count: each effect is estimated as if it had this many extra average products.
_PRIOR_PRODUCTS = 3

# Prices are bucketed by their log2 ratio to this price.
_REFERENCE_PRICE = 50

# Log prices within plus or minus this limit exponentiate to a positive, finite double.
_LOG_PRICE_LIMIT = 700

_MAX_VOCAB_SIZE = 2**31 - 1


class Model(NamedTuple):
    """A fitted pipeline and, for regressions, an additive `effect` per `company_id`."""

    pipeline: PipelineModel
    company_effects: DataFrame | None = None

    def save(self, model_dir: str) -> None:
        """Save the model to a new directory."""
        self.pipeline.save(f"{model_dir}/pipeline")
        if self.company_effects is not None:
            self.company_effects.write.parquet(f"{model_dir}/companies")

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load a saved model."""
        effects_path = f"{model_dir}/companies"
        return cls(
            PipelineModel.load(f"{model_dir}/pipeline"),
            (
                spark.read.parquet(effects_path)
                if SharedPath(spark, effects_path).exists()
                else None
            ),
        )


class Predictor(ABC):
    """Base class that defines a predictor's inputs, label and evaluation metric.

    Attributes:
        name: the predicted field.
        measure: the name of the metric that `score` computes.
    """

    name: str
    measure: str

    @abstractmethod
    def examples(self, read_table: TableReader) -> DataFrame:
        """Return the rows for training and prediction, with only the required columns."""

    @abstractmethod
    def label(self) -> Column:
        """Return the label expression, which is null for rows to be imputed."""

    @abstractmethod
    def fit(self, train_df: DataFrame, num_rows: int) -> Model:
        """Fit a model to `train_df`, which holds `num_rows` rows that have a `label`."""

    @abstractmethod
    def predict(self, model: Model, df: DataFrame) -> DataFrame:
        """Add a `predicted` column to a DataFrame that has the predictor's input columns."""

    @abstractmethod
    def baseline(self, train_df: DataFrame) -> DataFrame:
        """Return the constant prediction of a baseline model that uses no features."""

    @abstractmethod
    def score(self, predicted: Column) -> Column:
        """Return an aggregate expression that evaluates predictions against `label`."""


class CategoryPredictor(Predictor):
    """Predicts `category_name` from the words of `name` with Naive Bayes.

    The complement variant learns each category from the titles of all the others, which makes it
    robust to class imbalance.
    """

    name = "category"
    measure = "accuracy"

    def examples(self, read_table: TableReader) -> DataFrame:
        products = with_category(
            read_table("products"), read_table("categories"), "left"
        )
        return products.select("id", "product_id", "name", "category_name")

    def label(self) -> Column:
        return col("category_name")

    def fit(self, train_df: DataFrame, num_rows: int) -> Model:
        label_indexer = StringIndexer(inputCol="label", outputCol="class").fit(train_df)
        classifier = NaiveBayes(labelCol="class", modelType="complement", smoothing=0.1)
        stages = [
            HashingTF(
                inputCol="words",
                outputCol="features",
                numFeatures=NUM_WORD_FEATURES,
                binary=True,
            ),
            label_indexer.setInputCol("target"),
            classifier.setProbabilityCol("").setRawPredictionCol(""),
            IndexToString(
                inputCol="prediction", outputCol="output", labels=label_indexer.labels
            ),
        ]
        input_cols = {"words": _tokenize_title(), "target": col("label")}
        return Model(Pipeline(stages=stages).fit(train_df.withColumns(input_cols)))

    def predict(self, model: Model, df: DataFrame) -> DataFrame:
        scored_df = model.pipeline.transform(df.withColumn("words", _tokenize_title()))
        return scored_df.select(*df.columns, col("output").alias("predicted"))

    def baseline(self, train_df: DataFrame) -> DataFrame:
        return train_df.select(mode("label", deterministic=True))

    def score(self, predicted: Column) -> Column:
        return avg((predicted == col("label")).cast("double"))


class RidgePredictor(Predictor):
    """Ridge regression on a bounded token vocabulary, with company effects fitted to the residuals.

    Fitting raises `ConvergenceError` if the regression reaches `max_iter` iterations.
    """

    def __init__(self, max_iter: int = 1_000):
        self._max_steps = max_iter

    @abstractmethod
    def tokens(self) -> Column:
        """Return a row's feature tokens, excluding company. Each becomes a binary feature."""

    @abstractmethod
    def target(self) -> Column:
        """Return the label transformed to the scale used for training."""

    @abstractmethod
    def prediction(self, output: Column) -> Column:
        """Convert the model's output back to the scale of the label."""

    def fit(self, train_df: DataFrame, num_rows: int) -> Model:
        vectorizer = CountVectorizer(
            inputCol="tokens", outputCol="features", vocabSize=_MAX_VOCAB_SIZE
        )
        ridge = LinearRegression(
            labelCol="target",
            predictionCol="output",
            regParam=_PRIOR_PRODUCTS / num_rows,
            standardization=False,
            solver="l-bfgs",
            tol=1e-3,
            maxIter=self._max_steps,
        )
        features_df = train_df.withColumns(
            {"tokens": self.tokens(), "target": self.target()}
        )
        pipeline = Pipeline(stages=[vectorizer.setBinary(True), ridge]).fit(features_df)
        if pipeline.stages[-1].summary.totalIterations >= self._max_steps:
            raise ConvergenceError(f"the {self.name} regression", self._max_steps)

        effect = F.sum(col("target") - col("output")) / (count("*") + _PRIOR_PRODUCTS)
        by_company = pipeline.transform(features_df).groupBy("company_id")
        return Model(pipeline, stage(by_company.agg(effect.alias("effect"))))

    def predict(self, model: Model, df: DataFrame) -> DataFrame:
        joined_df = df.join(model.company_effects, "company_id", "left")
        output = col("output") + coalesce("effect", lit(0.0))
        scored_df = model.pipeline.transform(
            joined_df.withColumn("tokens", self.tokens())
        )
        return scored_df.select(*df.columns, self.prediction(output).alias("predicted"))


class PricePredictor(RidgePredictor):
    """Regresses log `price` on the words of `name`, `category_id` and `company_id`."""

    name = "price"
    measure = "mean_absolute_log_error"

    def examples(self, read_table: TableReader) -> DataFrame:
        products = read_table("products")
        return products.select(
            "id", "product_id", "name", "category_id", "company_id", "price"
        )

    def label(self) -> Column:
        return when(col("price") > 0, col("price").cast("double"))

    def tokens(self) -> Column:
        word_tokens = transform(
            _tokenize_title(),
            lambda word: _token("word", pmod(F.hash(word), NUM_WORD_FEATURES)),
        )
        return array_append(word_tokens, _token("category", "category_id"))

    def target(self) -> Column:
        return ln("label")

    def prediction(self, output: Column) -> Column:
        return exp(_clamp(output, -_LOG_PRICE_LIMIT, _LOG_PRICE_LIMIT))

    def baseline(self, train_df: DataFrame) -> DataFrame:
        single_group_df = train_df.withColumn("group", lit("all"))
        return price_quantiles(single_group_df, "group", MEDIAN).select(*MEDIAN)

    def score(self, predicted: Column) -> Column:
        return avg(F.abs(ln(predicted / col("label"))))


class RatingPredictor(RidgePredictor):
    """Regresses `avg_rating` on `price`, `category_id` and `company_id`."""

    name = "rating"
    measure = "root_mean_squared_error"

    def examples(self, read_table: TableReader) -> DataFrame:
        products = with_newest_snapshot(
            read_table("products"), read_table("product_metrics")
        )
        # Training scans the rows several times, so stage them to avoid recomputing the join.
        return stage(
            products.select(
                "product_id", "price", "category_id", "company_id", "avg_rating"
            )
        )

    def label(self) -> Column:
        return col("avg_rating").cast("double")

    def tokens(self) -> Column:
        # Cumulative encoding: emit a token for every bucket from the reference price to this one,
        # both globally and per category, so that similar prices share coefficients.
        price_bucket = F.round(log2(col("price") / _REFERENCE_PRICE)).cast("int")
        price_tokens = transform(
            sequence(lit(0), coalesce(price_bucket, lit(0))),
            lambda bucket: array(
                _token("price", bucket), _token("price in", bucket, "category_id")
            ),
        )
        return array_append(flatten(price_tokens), _token("category", "category_id"))

    def target(self) -> Column:
        return col("label")

    def prediction(self, output: Column) -> Column:
        return _clamp(output, 0, rules.MAX_RATING)

    def baseline(self, train_df: DataFrame) -> DataFrame:
        return train_df.select(avg("label"))

    def score(self, predicted: Column) -> Column:
        return sqrt(avg((predicted - col("label")) ** 2))


PREDICTORS: dict[str, Predictor] = {
    predictor.name: predictor
    for predictor in (CategoryPredictor(), PricePredictor(), RatingPredictor())
}


def _tokenize_title() -> Column:
    """Split the title into runs of letters, marks and digits.

    Upper-casing also makes 'ß' match 'SS'.
    """
    return regexp_extract_all(upper("name"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _token(prefix: str, *values: str | Column) -> Column:
    return concat_ws(":", lit(prefix), *values)


def _clamp(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))
