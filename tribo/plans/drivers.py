"""What drives the bearing models: the effect of each vibration feature on predicted degradation and life."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tribo.operators.attribution import shapley_values
from tribo.plans import bearings
from tribo.plans.models import SEED, pipeline, with_balanced_weight
from tribo.session import run_dir, stable

INPUTS = [*bearings.VIBRATION, "temp_mean"]
MODELS = ["degradation", "life"]
COLUMNS = "model string, feature string, mean_phi double, mean_abs double, rank int, test_score double, train_score double"


def rank_drivers(features: DataFrame, values_path: str) -> DataFrame:
    """Rank the features by how much they move each model's score on the test units, see ``degradation_drivers``.

    The single values, one for each model, snapshot and feature, are stored at ``values_path``.
    """
    rows = stable(features.fillna(0.0, INPUTS).withColumn("target", F.col("label").cast("double")))
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    if train.isEmpty() or test.isEmpty():
        return rows.sparkSession.createDataFrame([], COLUMNS)
    options = dict(numTrees=100, maxDepth=8, minInstancesPerNode=2, seed=SEED)
    classes = pipeline(RandomForestClassifier(labelCol="target", weightCol="weight", **options), INPUTS, scale=False)
    degradation = classes.fit(with_balanced_weight(train, "target")).stages[-1]
    lives = pipeline(RandomForestRegressor(labelCol="rul", **options), INPUTS, scale=False)
    life = lives.fit(train.withColumn("rul", F.col("rul").cast("double"))).stages[-1]

    def score(df: DataFrame) -> DataFrame:
        # With one class only, the forest has no second probability.
        judged = degradation.transform(df).withColumn("degradation", F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0)))
        return life.transform(judged.drop("rawPrediction", "probability", "prediction")).withColumnRenamed("prediction", "life")

    found, means = shapley_values(test, train, INPUTS, ["unit", "step"], score, MODELS)
    long = found.select("unit", "step", "feature", F.inline(F.array(*[F.struct(F.lit(m).alias("model"), F.col(m).alias("phi")) for m in MODELS])))
    long.write.parquet(values_path)
    values = rows.sparkSession.read.parquet(values_path)
    scores = rows.sparkSession.createDataFrame([(m, *means[m]) for m in MODELS], "model string, test_score double, train_score double")
    ranked = values.groupBy("model", "feature").agg(F.avg("phi").alias("mean_phi"), F.avg(F.abs("phi")).alias("mean_abs"))
    rank = F.row_number().over(Window.partitionBy("model").orderBy(F.desc("mean_abs"), "feature"))
    return ranked.withColumn("rank", rank).join(F.broadcast(scores), "model").select("model", "feature", "mean_phi", "mean_abs", "rank", "test_score", "train_score")


def degradation_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Mean effect of each feature on degradation probability and predicted life, over the test bearings.

    ``mean_phi`` keeps the direction and ``mean_abs`` does not; ranks follow the
    latter. The mean effects of a model add up to ``test_score`` - ``train_score``.
    """
    return rank_drivers(bearings._features(spark, root), f"{run_dir(spark, 'degradation_drivers')}/values")
