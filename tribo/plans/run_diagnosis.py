"""Failure, risk and failure type of whole machine runs.

A run is judged from all of its steps. Models are cross-fitted: machines are
dealt into folds, and the runs of a fold are judged by models that learned from
the other folds only, so no model has seen the machine that it judges.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tribo.functions.columns import half_up
from tribo.operators import clean, series
from tribo.operators.clean import DERIVED, SENSORS
from tribo.plans import machines, runs
from tribo.plans.models import SEED, concurrently, union_all, with_balanced_weight
from tribo.session import lookup, stable

FOLDS = 3
SIGNALS = [*SENSORS, *DERIVED]
# Risk level below each probability; from the last one on a run is urgent.
RISKS = [("normal", 0.30), ("caution", 0.55), ("danger", 0.75)]
ALARM = 0.75


def run_features(steps: DataFrame) -> DataFrame:
    """One row per run: how each signal ran over all its steps (``features``), and the labels of its last step."""
    shape = {
        "mean": F.avg, "std": F.stddev_pop, "min": F.min, "max": F.max,
        "slope": lambda c: F.coalesce(F.regr_slope(c, F.col("step").cast("double")), F.lit(0.0)), "last": lambda c: F.max_by(c, "step"),
    }
    aggregates = {f"{c}_{name}": of(F.col(c).cast("double")) for c in SIGNALS for name, of in shape.items()}
    found = clean.machine_features(steps).groupBy("machine_id", "run_no").agg(
        F.max_by("machine_failure", "step").cast("int").alias("failure"),
        F.max_by("failure_type", "step").alias("failure_type"),
        *[value.alias(name) for name, value in aggregates.items()],
    )
    features = VectorAssembler(inputCols=list(aggregates), outputCol="features").transform(found)
    return features.select("machine_id", "run_no", "failure", "failure_type", "features")


def judged(train: DataFrame, rows: DataFrame, label: str) -> DataFrame:
    """``rows`` with the class that a balanced forest gives them (``guess``) and, for two classes, the probability of the last (``score``).

    If ``train`` has one class only, every row gets it.
    """
    known = train.where(F.col(label).isNotNull()).withColumn("target", F.col(label).cast("string"))
    names = sorted(r[0] for r in known.select("target").distinct().collect())
    if len(names) < 2:
        only = names[0] if names else None
        return rows.withColumn("guess", F.lit(only).cast("string")).withColumn("score", F.lit(only).try_cast("double"))
    forest = RandomForestClassifier(
        labelCol="target_index", weightCol="weight", numTrees=100, maxDepth=8, minInstancesPerNode=3, seed=SEED
    )
    indexer = StringIndexer(inputCol="target", outputCol="target_index", stringOrderType="alphabetAsc")
    model = Pipeline(stages=[indexer, forest]).fit(with_balanced_weight(known, "target"))
    scored = model.stages[1].transform(rows)
    named = IndexToString(inputCol="prediction", outputCol="guess", labels=names).transform(scored)
    return named.withColumn("score", vector_to_array("probability")[1]).drop("rawPrediction", "probability", "prediction")


def risk_level(probability: Column) -> Column:
    level = F.when(probability.isNotNull(), "urgent")
    for name, below in reversed(RISKS):
        level = F.when(probability < below, name).otherwise(level)
    return level


def diagnose_runs(steps: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Diagnosis of every run beside what happened: ``prob_pct``, ``pred_label``, ``risk`` and ``pred_type``.

    ``steps`` are rows of numbered runs. With the runs of one machine only there is
    nothing to learn from, so the four columns are null.
    """
    table = run_features(steps)
    dealt = table.join(lookup(series.group_folds(table, folds, "machine_id")), "machine_id")
    # Forests draw their samples row by row, so a fixed order makes them repeatable.
    data = stable(dealt.repartition("machine_id", "run_no").sortWithinPartitions("machine_id", "run_no"))
    used = sorted(r[0] for r in data.select("fold").distinct().collect())

    def judge(fold: int) -> DataFrame:
        train, rows = data.where(F.col("fold") != fold), data.where(F.col("fold") == fold)
        failing = judged(train, rows, "failure").withColumnRenamed("score", "chance").drop("guess")
        return judged(train, failing, "failure_type").drop("score").withColumnRenamed("guess", "pred_type")

    if len(used) < 2:
        found = data.withColumns({"chance": F.lit(None).cast("double"), "pred_type": F.lit(None).cast("string")})
    else:
        found = union_all(concurrently(data.sparkSession, [lambda f=f: judge(f) for f in used]))
    probability = F.col("chance")
    return found.select(
        "machine_id", "run_no", "failure", "failure_type",
        half_up(100 * probability, 1).alias("prob_pct"),
        (probability >= ALARM).cast("int").alias("pred_label"),
        risk_level(probability).alias("risk"),
        "pred_type",
    )


def machine_run_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    """Failure probability, risk level and failure type of every 50-reading run."""
    return diagnose_runs(runs.runs_of(machines.readings(spark, root)))
