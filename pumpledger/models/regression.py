"""Helpers that fit a Spark ML logistic or linear regression and add a prediction column.

Both handle an empty training set or constant labels, as in the first days of a new feed.
"""

from collections.abc import Sequence

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit

from pumpledger.folders import passing_folder


def to_feature_vector(columns: Sequence[Column | str]) -> Column:
    """Assemble numeric columns into a feature vector."""
    return array_to_vector(array(*columns).cast("array<double>"))


def _build_training_set(
    df: DataFrame, training: Column, features: Column, label: Column
) -> DataFrame:
    train_df = df.where(training)
    return train_df.select(
        features.alias("features"), label.cast("double").alias("label")
    )


def _make_serializable(model: Model, spark: SparkSession) -> Model:
    """Save and reload a model to get a copy that can be sent to the executors.

    A freshly fitted model references its session, which cannot be serialised once any of its jobs
    has observed a metric.
    """
    with passing_folder(spark, "model") as temp_dir:
        model.save(f"{temp_dir}/fitted")
        return type(model).load(f"{temp_dir}/fitted")


def with_probability(
    df: DataFrame,
    output_col: str,
    *,
    training: Column,
    features: Column,
    label: Column,
    penalty: float,
) -> DataFrame:
    """Fit a logistic regression on ``training`` rows and add the probability ``label`` is true."""
    train_df = _build_training_set(df, training, features, label)
    positive_rate = train_df.agg(avg("label")).first()[0]
    if positive_rate in (None, 0.0, 1.0):
        return df.withColumn(
            output_col, lit(0.5 if positive_rate is None else positive_rate)
        )
    model = LogisticRegression(regParam=penalty, maxIter=50).fit(train_df)
    scored_df = _make_serializable(model, df.sparkSession).transform(
        df.withColumn("features", features)
    )
    return scored_df.select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )


def with_estimate(
    df: DataFrame,
    output_col: str,
    *,
    training: Column,
    features: Column,
    label: Column,
    penalty: float,
) -> DataFrame:
    """Fit a no-intercept ridge regression on ``training`` rows and add the predicted ``label``."""
    train_df = _build_training_set(df, training, features, label)
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return df.withColumn(output_col, lit(min_label or 0.0))
    model = LinearRegression(regParam=penalty, fitIntercept=False, solver="normal").fit(
        train_df
    )
    scored_df = _make_serializable(model, df.sparkSession).transform(
        df.withColumn("features", features)
    )
    return scored_df.select(*df.columns, col("prediction").alias(output_col))
