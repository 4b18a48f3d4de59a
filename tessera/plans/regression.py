"""Revenue model: revenue regressed on page speed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import regression as ops
from tessera.session import workspace
from tessera.sources.tables import read_table

FOLDS = 5

_TRAINING_CTE = """
WITH training AS (SELECT * FROM speed_revenue WHERE page_speed IS NOT NULL AND revenue IS NOT NULL)
"""


def _training(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.complete_rows(read_table(spark, data_dir, "speed_revenue"), ["page_speed", "revenue"])


ASSEMBLE_FEATURES_SQL = _TRAINING_CTE + "SELECT obs_id, [page_speed] AS features, revenue AS label FROM training"


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete observations with page speed packed as the feature vector."""
    rows = ops.assemble_features(_training(spark, data_dir), ["page_speed"])
    return ops.features_as_array(rows).select("obs_id", "features", F.col("revenue").alias("label"))


FIT_LINEAR_REVENUE_SQL = _TRAINING_CTE + """
SELECT regr_slope(revenue, page_speed) AS coefficient, regr_intercept(revenue, page_speed) AS intercept,
       count(*) AS n_rows FROM training
"""


def _fit(spark: SparkSession, data_dir: str):
    rows = ops.assemble_features(_training(spark, data_dir), ["page_speed"])
    return rows, ops.fit_linear(rows, label="revenue")


def fit_linear_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, keep the model in the shared folder for scoring, and report the
    coefficient and intercept."""
    rows, model = _fit(spark, data_dir)
    model.write().save(f"{workspace(spark, 'fit_linear_revenue')}/model")
    return ops.coefficient_row(rows, model)


PREDICT_REVENUE_SQL = _TRAINING_CTE + """
, model AS (SELECT regr_slope(revenue, page_speed) AS b, regr_intercept(revenue, page_speed) AS a FROM training)
SELECT obs_id, page_speed, revenue, a + b * page_speed AS prediction FROM training, model
"""


def predict_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training rows scored by the fitted revenue model."""
    rows, model = _fit(spark, data_dir)
    return ops.predict_linear(model, rows).select("obs_id", "page_speed", "revenue", "prediction")


REVENUE_KFOLD_EVAL_SQL = _TRAINING_CTE + f"""
, folded AS (
  SELECT page_speed AS x, revenue AS y,
         CAST(((row_number() OVER (ORDER BY obs_id) - 1) * {FOLDS}) // count(*) OVER () + 1 AS INTEGER) AS fold
  FROM training
), folds AS (SELECT DISTINCT fold FROM folded),
models AS (
  SELECT f.fold, count(*) AS n_train, regr_slope(t.y, t.x) AS b, regr_intercept(t.y, t.x) AS a
  FROM folds f JOIN folded t ON t.fold <> f.fold GROUP BY f.fold
)
SELECT m.fold, m.n_train, count(*) AS n_test, sqrt(avg((y - (a + b * x)) * (y - (a + b * x)))) AS rmse
FROM folded JOIN models m USING (fold) GROUP BY m.fold, m.n_train
"""


def revenue_kfold_eval(spark: SparkSession, data_dir: str, k: int = FOLDS) -> DataFrame:
    """Held-out error of the revenue model on each of ``k`` contiguous folds."""
    return ops.kfold_linear_eval(_training(spark, data_dir), "page_speed", "revenue", "obs_id", k)
