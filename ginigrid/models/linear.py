"""Linear and logistic regression on Spark ML, with support for nullable features.

Models train on rows with a non-null target and score every row. The input is read several times,
so pass a materialized DataFrame.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Just enough regularisation to keep the solution unique when features are constant or collinear.
_RIDGE_PENALTY = 1e-4


def feature_vector(required: Sequence[str], optional: Sequence[str]) -> Column:
    """Build a vector from SQL expressions, filling nulls with 0 and flagging ``optional`` nulls."""
    feature_exprs = [f"coalesce(double({expr}), 0D)" for expr in (*required, *optional)]
    null_flags = [f"double(({expr}) IS NULL)" for expr in optional]
    return array_to_vector(F.expr(f"array({', '.join(feature_exprs + null_flags)})"))


def with_linear_prediction(
    df: DataFrame, features: Column, target: Column
) -> DataFrame:
    """Add the least-squares ``prediction`` of ``target``; null if no row has a target."""
    labelled_df = df.withColumns({"features": features, "label": target})
    train_df = labelled_df.filter("label IS NOT NULL").select("features", "label")
    if train_df.isEmpty():
        return df.withColumn("prediction", F.lit(None).cast("double"))
    model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(train_df)
    return model.transform(labelled_df).select(*df.columns, "prediction")


def with_probability(df: DataFrame, features: Column, target: Column) -> DataFrame:
    """Add the ``probability`` that ``target`` is true; null if no row has a target."""
    labelled_df = df.withColumns({"features": features, "label": target.cast("double")})
    train_df = labelled_df.filter("label IS NOT NULL").select("features", "label")
    if train_df.isEmpty():
        return df.withColumn("probability", F.lit(None).cast("double"))
    estimator = LogisticRegression(family="binomial", regParam=_RIDGE_PENALTY, tol=1e-4)
    predictions_df = estimator.fit(train_df).transform(labelled_df)
    return predictions_df.select(
        *df.columns, vector_to_array("probability")[1].alias("probability")
    )
