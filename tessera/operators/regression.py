"""Linear regression of one numeric column on others, with Spark ML, and a
k-fold evaluation computed from per-fold sufficient statistics."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ordering import contiguous_folds


def complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with no null among ``columns``."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def assemble_features(df: DataFrame, inputs: Sequence[str], output: str = "features") -> DataFrame:
    """Pack numeric ``inputs`` into one ML vector column."""
    return VectorAssembler(inputCols=list(inputs), outputCol=output).transform(df)


def features_as_array(df: DataFrame, column: str = "features") -> DataFrame:
    """The ML vector column as a plain ``array<double>``."""
    return df.withColumn(column, vector_to_array(F.col(column)))


def fit_linear(df: DataFrame, features: str = "features", label: str = "label") -> LinearRegressionModel:
    """Ordinary least squares with an intercept and no regularisation.  The
    normal-equation solver aggregates the Gram matrix in one distributed pass."""
    model = LinearRegression(
        featuresCol=features, labelCol=label, regParam=0.0, elasticNetParam=0.0, fitIntercept=True, solver="normal"
    )
    return model.fit(df)


def coefficient_row(df: DataFrame, model: LinearRegressionModel) -> DataFrame:
    """One row: ``coefficient, intercept, n_rows`` of a one-feature model."""
    spark = df.sparkSession
    row = [(float(model.coefficients[0]), float(model.intercept), int(model.summary.numInstances))]
    return spark.createDataFrame(row, "coefficient double, intercept double, n_rows bigint")


def coefficient_table(df: DataFrame, model: LinearRegressionModel, inputs: Sequence[str]) -> DataFrame:
    """``feature, coefficient`` for every input of the model, in their order."""
    rows = [(name, float(value)) for name, value in zip(inputs, model.coefficients, strict=True)]
    return df.sparkSession.createDataFrame(rows, "feature string, coefficient double")


def least_squares(df: DataFrame, inputs: Sequence[str], label: str) -> DataFrame:
    """``term, coefficient, n_rows`` of ``label`` fitted on ``inputs`` and an
    intercept; no rows give no terms.

    One pass collects the means and covariances of the few columns, which is
    all that the solution needs.  Dependent inputs get the smallest solution."""
    names = [*inputs, label]
    value = {name: F.col(name).cast("double") for name in names}
    complete = complete_rows(df, names)
    found = complete.agg(
        F.count("*").alias("n"),
        F.array(*[F.avg(value[a]) for a in names]).alias("mean"),
        F.array(*[F.covar_pop(value[a], value[b]) for a in names for b in names]).alias("covariance"),
    ).first()
    schema = "term string, coefficient double, n_rows bigint"
    if not found.n:
        return df.sparkSession.createDataFrame([], schema)
    mean, covariance = np.array(found.mean), np.array(found.covariance).reshape(len(names), -1)
    scale = np.sqrt(np.diag(covariance))[:-1]
    scale[scale == 0] = 1
    slopes = np.linalg.lstsq(covariance[:-1, :-1] / np.outer(scale, scale), covariance[:-1, -1] / scale, rcond=1e-12)[0] / scale
    terms = [("intercept", mean[-1] - slopes @ mean[:-1]), *zip(inputs, slopes, strict=True)]
    return df.sparkSession.createDataFrame([(term, float(c), found.n) for term, c in terms], schema)


def predict_linear(model: LinearRegressionModel, df: DataFrame) -> DataFrame:
    """Add ``prediction`` to ``df``."""
    return model.transform(df)


def kfold_linear_eval(df: DataFrame, x: str, y: str, order: str, k: int = 5) -> DataFrame:
    """``fold, n_train, n_test, rmse`` for OLS of ``y`` on ``x`` fitted on the
    other folds (contiguous blocks in ``order``).

    One aggregate gives each fold's sums; the training sums of fold ``i``
    are the totals minus fold ``i``'s, so all ``k`` models come from a
    ``k``-row table.  A second pass scores each row with its fold's model.
    Both columns are first shifted by their overall mean, so that the sums of
    squares keep their digits where values lie far from zero."""
    means = df.agg(F.avg(x).alias("x"), F.avg(y).alias("y")).first()
    shifted = df.select(
        order, (F.col(x) - F.lit(means.x or 0.0)).alias(x), (F.col(y) - F.lit(means.y or 0.0)).alias(y)
    )
    folded = contiguous_folds(shifted, order, k)
    sums = folded.groupBy("fold").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(x).alias("sx"),
        F.sum(y).alias("sy"),
        F.sum(F.col(x) * F.col(x)).alias("sxx"),
        F.sum(F.col(x) * F.col(y)).alias("sxy"),
    )
    everything = Window.partitionBy()  # over the k-row table of fold sums
    train = sums.select(
        "fold",
        F.col("n").alias("n_test"),
        *[(F.sum(c).over(everything) - F.col(c)).alias(f"t_{c}") for c in ["n", "sx", "sy", "sxx", "sxy"]],
    )
    slope = (F.col("t_sxy") - F.col("t_sx") * F.col("t_sy") / F.col("t_n")) / (
        F.col("t_sxx") - F.col("t_sx") * F.col("t_sx") / F.col("t_n")
    )
    models = train.select(
        "fold", F.col("t_n").cast("bigint").alias("n_train"), "n_test", slope.alias("b"), "t_sx", "t_sy", "t_n"
    ).select("fold", "n_train", "n_test", "b", ((F.col("t_sy") - F.col("b") * F.col("t_sx")) / F.col("t_n")).alias("a"))
    residual = F.col(y) - (F.col("a") + F.col("b") * F.col(x))
    scored = folded.join(F.broadcast(models), "fold").groupBy("fold", "n_train", "n_test").agg(
        F.sqrt(F.avg(residual * residual)).alias("rmse")
    )
    return scored.select(F.col("fold").cast("int"), "n_train", "n_test", "rmse")
