"""Model training, comparison, tuning and batch scoring with MLlib.

Every model is an MLlib pipeline fitted on a DataFrame: the work of each fit
(gradient sums, tree statistics, Gram matrices) is aggregated across the
cluster, and only model parameters reach the driver. Class balance enters as
a weight column. Splits and folds are hash-based (see
:mod:`tribo.operators.sampling`), so they do not depend on partitioning.
Metrics on scored rows reuse :mod:`tribo.operators.metrics`.
"""

from __future__ import annotations

import random
import time

from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    NaiveBayes,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tribo.functions.columns import half_up
from tribo.operators import clean, metrics, sampling, series
from tribo.operators.attribution import shapley_values
from tribo.operators.clean import DERIVED, GRADES, SENSORS
from tribo.operators.trees import Forest
from tribo.plans import bearings, diagnosis, machines, runs
from tribo.plans.trials import active_models
from tribo.session import lookup, run_dir, shared_root, stable, written
from tribo.sources.tables import load

FEATURES = [*SENSORS, *DERIVED, *[f"type_{g}" for g in GRADES]]
LABEL = "machine_failure"
THRESHOLD = 0.5
SEED = 42


# ---------------------------------------------------------------- data


def model_inputs(rows: DataFrame) -> DataFrame:
    """The eleven model features and the label of clean readings.

    The grade columns are those of the model, whatever grades the rows have, so
    a reading scores the same alone and among others.
    """
    feats = clean.one_hot(clean.machine_features(rows), GRADES)
    return feats.withColumns({c: F.col(c).cast("double") for c in [*FEATURES, LABEL]})


def failure_table(spark: SparkSession, root: str) -> DataFrame:
    """Clean distinct readings with model features, the label and a train/test split.

    They are stored once, as every fit reads them many times.
    """
    feats = written(model_inputs(machines.complete_readings(machines.readings(spark, root))), "model-inputs")
    return written(sampling.stratified_split(feats, "reading_id", LABEL, 0.2, SEED).where("reading_id IS NOT NULL"), "failure-table")


def with_balanced_weight(df: DataFrame, label: str = LABEL) -> DataFrame:
    """weight = n / (2 n_class), from one grouped count joined back (two rows)."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_c"))
    total = df.count()
    return df.join(F.broadcast(counts), label).withColumn("weight", F.lit(float(total)) / (2.0 * F.col("_c"))).drop("_c")


def positive_weight(df: DataFrame, label: str = LABEL) -> DataFrame:
    """weight = negatives / positives on positive rows, 1 on negatives (boosting's class weight)."""
    row = df.agg(F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) != 1).alias("n")).first()
    ratio = row["n"] / max(row["p"], 1)
    return df.withColumn("weight", F.when(F.col(label) == 1, F.lit(float(ratio))).otherwise(F.lit(1.0)))


def pipeline(estimator, features=FEATURES, scale: bool = True) -> Pipeline:
    stages = [VectorAssembler(inputCols=list(features), outputCol="raw_features", handleInvalid="keep")]
    if scale:
        stages.append(StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True))
    else:
        stages[0].setOutputCol("features")
    return Pipeline(stages=[*stages, estimator])


def probability(df: DataFrame) -> DataFrame:
    """Adds ``score`` = probability of class 1 (or the raw margin when the model has no probability)."""
    if "probability" in df.columns:
        return df.withColumn("score", vector_to_array("probability")[1])
    return df.withColumn("score", vector_to_array("rawPrediction")[1])


def evaluate(scored: DataFrame, name: str, label: str = LABEL, threshold: float = THRESHOLD) -> DataFrame:
    """One row: model, AUC and thresholded accuracy, precision, recall, F1. The model scores the rows once."""
    kept = scored.select("rawPrediction", "score", F.col(label), F.col(label).cast("int").alias("_y")).persist()
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol=label, metricName="areaUnderROC").evaluate(kept)
    rates = metrics.rates(metrics.confusion_counts(kept, "score", "_y", threshold), None).select("accuracy", "precision", "recall", "f1").first()
    kept.unpersist()
    schema = "model string, auc double, accuracy double, precision double, recall double, f1 double"
    return scored.sparkSession.createDataFrame([(name, float(auc), *rates)], schema)


def logistic(C: float = 1.0, n: int = 1, l1: bool = False) -> LogisticRegression:
    """L2 (or L1) logistic regression with inverse strength C expressed as an MLlib regParam."""
    return LogisticRegression(
        featuresCol="features",
        labelCol=LABEL,
        weightCol="weight",
        regParam=1.0 / (C * max(n, 1)),
        elasticNetParam=1.0 if l1 else 0.0,
        standardization=False,
        maxIter=100,
    )


def forest(trees: int = 300, min_leaf: int = 2, depth: int = 12) -> Forest:
    """Random forest. Its trees are to stop at the leaf size; the depth only bounds the size of the model."""
    return Forest(
        featuresCol="features",
        labelCol=LABEL,
        weightCol="weight",
        numTrees=trees,
        minInstancesPerNode=min_leaf,
        maxDepth=depth,
        seed=SEED,
    )


def boosted(rounds: int = 300, depth: int = 4, rate: float = 0.1) -> GBTClassifier:
    return GBTClassifier(
        featuresCol="features",
        labelCol=LABEL,
        weightCol="weight",
        maxIter=rounds,
        maxDepth=depth,
        stepSize=rate,
        subsamplingRate=0.9,
        featureSubsetStrategy="0.9",
        seed=SEED,
    )


def concurrently(spark: SparkSession, tasks: list) -> list:
    """Run independent fits from a small thread pool and return their results in task order.

    Each fit is a chain of Spark jobs whose tasks are few when the training
    table is small; submitting several fits at once lets the scheduler fill
    idle slots. ``tribo.fit.parallelism`` sets the pool size (default 4).
    """
    from concurrent.futures import ThreadPoolExecutor

    workers = max(1, min(len(tasks), int(spark.conf.get("tribo.fit.parallelism", "4"))))
    if workers == 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(lambda t: t(), tasks))


def union_all(parts: list) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fit_and_score(table: DataFrame, estimator, name: str, weighting=with_balanced_weight, scale: bool = True):
    train = weighting(table.filter(F.col("split") == "train"))
    test = table.filter(F.col("split") == "test").withColumn("weight", F.lit(1.0))
    model = pipeline(estimator, scale=scale).fit(train)
    return model, evaluate(probability(model.transform(test)), name)


def fit_logistic(spark: SparkSession, root: str) -> DataFrame:
    """Class-balanced L2 logistic regression on standardised features: test metrics."""
    table = failure_table(spark, root)
    n = table.filter(F.col("split") == "train").count()
    return fit_and_score(table, logistic(1.0, n), "logistic")[1]


def fit_forest(spark: SparkSession, root: str) -> DataFrame:
    """Class-balanced random forest, 300 trees, minimum leaf 2: test metrics."""
    return fit_and_score(failure_table(spark, root), forest(), "forest", scale=False)[1]


def fit_boosted(spark: SparkSession, root: str) -> DataFrame:
    """Boosted trees, 300 rounds, depth 4, rate 0.1, positives weighted negatives/positives."""
    return fit_and_score(failure_table(spark, root), boosted(), "boosted", weighting=positive_weight, scale=False)[1]


def compare_classifiers(spark: SparkSession, root: str) -> DataFrame:
    """Eight classifier families on one split, ranked by test AUC."""
    table = failure_table(spark, root)
    n = table.filter(F.col("split") == "train").count()
    families = [
        ("logistic", logistic(1.0, n), with_balanced_weight, True),
        ("forest", forest(), with_balanced_weight, False),
        ("boosted", boosted(), positive_weight, False),
        ("boosted_shallow", boosted(300, 3, 0.1), positive_weight, False),
        ("tree", DecisionTreeClassifier(featuresCol="features", labelCol=LABEL, weightCol="weight", maxDepth=8, seed=SEED), with_balanced_weight, False),
        ("naive_bayes", NaiveBayes(featuresCol="features", labelCol=LABEL, weightCol="weight", modelType="gaussian"), with_balanced_weight, False),
        ("linear_svm", LinearSVC(featuresCol="features", labelCol=LABEL, weightCol="weight", regParam=0.01), with_balanced_weight, True),
    ]
    tasks = [lambda e=est, m=name, w=w, s=s: fit_and_score(table, e, m, w, scale=s)[1] for name, est, w, s in families]
    tasks.append(lambda: knn_metrics(table))
    return union_all(concurrently(spark, tasks)).orderBy(F.desc("auc"), "model")


def knn_metrics(table: DataFrame, k: int = 5) -> DataFrame:
    """The nearest-neighbour family: share of failures among the k nearest training rows."""
    from tribo.operators.neighbours import knn

    train = table.filter(F.col("split") == "train")
    test = table.filter(F.col("split") == "test")
    stats = clean.fit_standard(train, FEATURES)

    def vec(df: DataFrame, key: str) -> DataFrame:
        return df.select(F.col("reading_id").alias(key), F.array(*[(F.col(c) - m) / s for c, (m, s) in stats.items()]).alias("vec"))

    hits = knn(vec(test, "query_id"), vec(train, "id"), k, "l2")
    labels = train.select(F.col("reading_id").alias("id"), F.col(LABEL).alias("y"))
    prob = hits.join(labels, "id").groupBy("query_id").agg(F.avg("y").alias("score"))
    scored = test.join(prob.withColumnRenamed("query_id", "reading_id"), "reading_id").withColumn(
        "rawPrediction", array_to_vector(F.array(-F.col("score"), F.col("score")))
    )
    return evaluate(scored, "knn")


# ---------------------------------------------------------------- validation and tuning


def cross_validate(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Per-fold test AUC and F1 of a refitted scaler and logistic model; mean, std and pooled rows."""
    table = failure_table(spark, root)
    data = sampling.stratified_folds(table.select("reading_id", LABEL, *FEATURES), "reading_id", LABEL, k, SEED).cache()

    def fold(f: int):
        train = with_balanced_weight(data.filter(F.col("fold") != f))
        model = pipeline(logistic(1.0, train.count())).fit(train)
        scored = probability(model.transform(data.filter(F.col("fold") == f)))
        return evaluate(scored, f"fold_{f}"), scored.select("score", "rawPrediction", LABEL)

    fits = concurrently(spark, [lambda f=f: fold(f) for f in range(k)])
    per_fold = union_all([r for r, _ in fits])
    pooled = union_all([p for _, p in fits])
    summary = per_fold.agg(
        F.lit("mean").alias("model"), F.avg("auc").alias("auc"), F.avg("accuracy").alias("accuracy"),
        F.avg("precision").alias("precision"), F.avg("recall").alias("recall"), F.avg("f1").alias("f1"),
    )
    spread = per_fold.agg(
        F.lit("std").alias("model"), F.stddev_pop("auc").alias("auc"), F.stddev_pop("accuracy").alias("accuracy"),
        F.stddev_pop("precision").alias("precision"), F.stddev_pop("recall").alias("recall"), F.stddev_pop("f1").alias("f1"),
    )
    return per_fold.unionByName(summary).unionByName(spread).unionByName(evaluate(pooled, "pooled_out_of_fold"))


# Evaluators of the metrics that tuning can select on. F1 and recall are those of the failures.
TUNING = {
    "f1": lambda: MulticlassClassificationEvaluator(labelCol=LABEL, metricName="fMeasureByLabel", metricLabel=1.0),
    "recall": lambda: MulticlassClassificationEvaluator(labelCol=LABEL, metricName="recallByLabel", metricLabel=1.0),
    "rmse": lambda: RegressionEvaluator(labelCol=LABEL, predictionCol="score", metricName="rmse"),
}


def trial_settings(search: str, trials: int = 6, seed: int = SEED) -> list[tuple[int, int]]:
    """Depth and number of trees of each trial: the grid, or random draws within its range."""
    if search == "grid":
        return [(depth, trees) for depth in (4, 8) for trees in (20, 50)]
    draw = random.Random(seed)
    return [(draw.randint(3, 10), draw.randint(10, 60)) for _ in range(trials)]


def tune_hyperparameters(spark: SparkSession, root: str, metric: str = "f1", search: str = "random") -> DataFrame:
    """Tune the forest's depth and size on ``metric`` with stratified folds; every trial, and the refitted best on the test rows."""
    table = failure_table(spark, root)
    train = with_balanced_weight(table.filter(F.col("split") == "train"))
    folds = sampling.stratified_folds(train.select("reading_id", LABEL), "reading_id", LABEL, 3, SEED)
    train = stable(train.join(folds.select("reading_id", "fold"), "reading_id"))
    measure = lambda model, rows: TUNING[metric]().evaluate(probability(model.transform(rows)))
    fit = lambda rows, depth, trees: pipeline(forest(trees, depth=depth), scale=False).fit(rows)

    def trial(depth: int, trees: int) -> float:
        parts = [(train.filter(F.col("fold") != f), train.filter(F.col("fold") == f)) for f in range(3)]
        return sum(measure(fit(seen, depth, trees), held_out) for seen, held_out in parts) / len(parts)

    settings = trial_settings(search)
    found = concurrently(spark, [lambda s=s: trial(*s) for s in settings])
    best = (min if metric == "rmse" else max)(range(len(found)), key=found.__getitem__)
    tested = measure(fit(train, *settings[best]), table.filter(F.col("split") == "test"))
    rows = [(i, *s, metric, float(m), i == best, float(tested) if i == best else None) for i, (s, m) in enumerate(zip(settings, found))]
    return spark.createDataFrame(rows, "trial int, max_depth int, num_trees int, metric string, cv_value double, best boolean, test_value double")


def learning_curve(spark: SparkSession, root: str, fractions=(0.10, 0.25, 0.50, 0.75, 1.0)) -> DataFrame:
    """Test metrics of the logistic model trained on growing hash-selected shares of the training rows."""
    table = failure_table(spark, root)

    def point(frac: float) -> DataFrame:
        train = table.filter((F.col("split") == "train") & (sampling.uniform(SEED, "reading_id") < frac))
        sub = table.filter(F.col("split") == "test").unionByName(train)
        n = train.count()
        _, res = fit_and_score(sub, logistic(1.0, n), f"train_{int(frac * 100)}pct")
        return res.withColumn("train_rows", F.lit(n))

    return union_all(concurrently(spark, [lambda f=f: point(f) for f in fractions]))


def train_test_auc(table: DataFrame, estimator, name: str, scale: bool = True) -> DataFrame:
    train = with_balanced_weight(table.filter(F.col("split") == "train"))
    model = pipeline(estimator, scale=scale).fit(train)
    tr = evaluate(probability(model.transform(train)), name).select("auc").first()[0]
    te = evaluate(probability(model.transform(table.filter(F.col("split") == "test"))), name).select("auc").first()[0]
    return table.sparkSession.createDataFrame([(name, tr, te, tr - te)], "setting string, train_auc double, test_auc double, gap double")


def overfit_gap(spark: SparkSession, root: str) -> DataFrame:
    """Train AUC minus test AUC for several regularisation strengths and tree depths."""
    table = failure_table(spark, root)
    n = table.filter(F.col("split") == "train").count()
    tasks = [lambda c=c: train_test_auc(table, logistic(c, n), f"logistic_C{c}") for c in (0.01, 1.0, 100.0)]
    tasks += [
        lambda d=d: train_test_auc(
            table, DecisionTreeClassifier(featuresCol="features", labelCol=LABEL, weightCol="weight", maxDepth=d), f"tree_depth{d}", False
        )
        for d in (3, 10)
    ]
    return union_all(concurrently(spark, tasks))


def l1_path(spark: SparkSession, root: str, Cs=(0.01, 0.05, 0.2, 1.0)) -> DataFrame:
    """L1 logistic coefficients, non-zero count and test metrics per C, with the L2 baseline."""
    table = failure_table(spark, root)
    n = table.filter(F.col("split") == "train").count()

    def fit(C: float, l1: bool) -> tuple:
        model, res = fit_and_score(table, logistic(C, n, l1), f"{'l1' if l1 else 'l2'}_C{C}")
        coefs = [float(v) for v in model.stages[-1].coefficients]
        r = res.first()
        return (r["model"], C, "l1" if l1 else "l2", sum(1 for v in coefs if abs(v) > 1e-12), coefs, r["auc"], r["f1"])

    rows = concurrently(spark, [lambda c=c, l1=l1: fit(c, l1) for c, l1 in [*[(c, True) for c in Cs], (1.0, False)]])
    return spark.createDataFrame(rows, "model string, C double, penalty string, nonzero int, coefficients array<double>, auc double, f1 double")


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Features ranked by absolute logistic coefficient and by forest importance."""
    table = failure_table(spark, root)
    n = table.filter(F.col("split") == "train").count()
    lr, _ = fit_and_score(table, logistic(1.0, n), "logistic")
    rf, _ = fit_and_score(table, forest(100, 2), "forest", scale=False)
    rows = [("logistic", f, abs(float(v))) for f, v in zip(FEATURES, lr.stages[-1].coefficients)]
    rows += [("forest", f, float(v)) for f, v in zip(FEATURES, rf.stages[-1].featureImportances)]
    df = spark.createDataFrame(rows, "model string, feature string, importance double")
    return df.withColumn("rank", F.row_number().over(Window.partitionBy("model").orderBy(F.desc("importance"), "feature")).cast("int"))


def prune_and_refit(spark: SparkSession, root: str) -> DataFrame:
    """Refit with the top k features by |coefficient| for k from p down to 2."""
    table = failure_table(spark, root)
    n = table.filter(F.col("split") == "train").count()
    lr, _ = fit_and_score(table, logistic(1.0, n), "logistic")
    order = [f for _, f in sorted(zip([-abs(float(v)) for v in lr.stages[-1].coefficients], FEATURES))]

    def refit(k: int) -> DataFrame:
        keep = order[:k]
        train = with_balanced_weight(table.filter(F.col("split") == "train"))
        model = pipeline(logistic(1.0, n), features=keep).fit(train)
        test = table.filter(F.col("split") == "test")
        return evaluate(probability(model.transform(test)), f"top_{k}").withColumn("features", F.lit(",".join(keep)))

    return union_all(concurrently(spark, [lambda k=k: refit(k) for k in range(len(order), 1, -1)]))


def compare_datasets(spark: SparkSession, root: str) -> DataFrame:
    """One logistic model across data variants: real, augmented, both, outliers replaced, decoy columns."""
    table = failure_table(spark, root)
    test = table.filter(F.col("split") == "test")
    real = table.filter(F.col("split") == "train")
    aug_raw = sampling.bootstrap_jitter(machines.complete_readings(real.select(*machines.readings(spark, root).columns)), "reading_id")
    cats = [g for g in GRADES]
    aug = clean.one_hot(clean.machine_features(aug_raw), cats).withColumns({c: F.col(c).cast("double") for c in FEATURES})
    aug = aug.withColumn(LABEL, F.col(LABEL).cast("double")).withColumn("split", F.lit("train")).select(*table.columns)
    outl = clean.machine_features(clean.replace_outliers(real, SENSORS, "mean")).withColumns({c: F.col(c).cast("double") for c in FEATURES})
    decoy = sampling.add_noise(real, [], "reading_id", 0.0, extra=3)
    variants = {"real": (real, FEATURES), "augmented": (aug, FEATURES), "both": (real.unionByName(aug), FEATURES), "outliers_replaced": (outl.select(*table.columns), FEATURES), "decoys": (decoy, [*FEATURES, "decoy_0", "decoy_1", "decoy_2"])}

    def fit(name: str, train: DataFrame, cols: list) -> DataFrame:
        w = with_balanced_weight(train)
        model = pipeline(logistic(1.0, w.count()), features=cols).fit(w)
        t = sampling.add_noise(test, [], "reading_id", 0.0, extra=3) if name == "decoys" else test
        return evaluate(probability(model.transform(t)), name)

    return union_all(concurrently(spark, [lambda m=m, t=t, c=c: fit(m, t, c) for m, (t, c) in variants.items()]))


def sampled_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Shapley values of the failure probability of each test reading, against the training readings as background."""
    table = failure_table(spark, root)
    train = with_balanced_weight(table.filter(F.col("split") == "train"))
    model = PipelineModel(pipeline(logistic(1.0, train.count())).fit(train).stages[1:])  # scaler and classifier

    def score(df: DataFrame) -> DataFrame:
        scored = probability(model.transform(df.withColumnRenamed("features", "raw_features")))
        return scored.drop("raw_features", "rawPrediction", "probability", "prediction").withColumnRenamed("score", "phi")

    test = table.filter(F.col("split") == "test")
    return shapley_values(test, train, FEATURES, ["reading_id"], score, ["phi"])[0]


# ---------------------------------------------------------------- registry and batch scoring


def registry_root(spark: SparkSession) -> str:
    return spark.conf.get("tribo.registry.dir", None) or f"{shared_root(spark)}/tribo-output/model-registry"


def register(spark: SparkSession, model: PipelineModel, name: str, threshold: float, evaluation: DataFrame) -> DataFrame:
    """Save the pipeline and append a registry row; the newest row per name is the active model."""
    root = registry_root(spark)
    version = int(time.time() * 1000)
    path = f"{root}/models/{name}/{version}"
    model.save(path)
    m = evaluation.first()
    row = [(name, version, path, threshold, ",".join(FEATURES), float(m["auc"]), float(m["f1"]))]
    entry = spark.createDataFrame(row, "name string, version bigint, path string, threshold double, features string, auc double, f1 double")
    entry.withColumn("trained_at", F.current_timestamp()).write.mode("append").parquet(f"{root}/registry")
    return spark.read.parquet(f"{root}/registry")


def failure_model_training(spark: SparkSession, root: str) -> DataFrame:
    """Train logistic and forest failure models on an 80:20 stratified split, register the better one."""
    table = failure_table(spark, root)
    n = table.filter(F.col("split") == "train").count()
    fits = concurrently(
        spark,
        [lambda: fit_and_score(table, logistic(1.0, n), "logistic"), lambda: fit_and_score(table, forest(100, 2), "forest", scale=False)],
    )
    best_model, best_eval = max(fits, key=lambda f: f[1].first()["auc"])
    register(spark, best_model, "failure", 0.75, best_eval)
    return fits[0][1].unionByName(fits[1][1])


def register_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit and register the failure model; return the registry's active rows."""
    failure_model_training(spark, root)
    registry = spark.read.parquet(f"{registry_root(spark)}/registry")
    return registry.join(active_models(registry.select("name", "version", "trained_at")).select("name", "version"), ["name", "version"])


def active_bundle(spark: SparkSession, name: str = "failure"):
    """The active model of a name and its threshold, or None if none is registered."""
    try:
        registry = spark.read.parquet(f"{registry_root(spark)}/registry")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    row = active_models(registry.select("name", "version", "trained_at")).filter(F.col("name") == name).first()
    if row is None:
        return None
    entry = registry.filter((F.col("name") == name) & (F.col("version") == row["version"])).first()
    return PipelineModel.load(entry["path"]), float(entry["threshold"])


def machine_batch_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Score uploaded readings with the active failure model; store the cleaning report and confusion counts beside them."""
    bundle = active_bundle(spark)
    if bundle is None:
        failure_model_training(spark, root)
        bundle = active_bundle(spark)
    model, threshold = bundle
    out = run_dir(spark, "machine_batch_scoring")
    raw = machines.readings(spark, root)
    clean.cleaning_report(raw).write.parquet(f"{out}/cleaning_report")
    scored = probability(model.transform(model_inputs(machines.complete_readings(raw))))
    scored.select(
        "reading_id",
        half_up(F.col("score"), 4).alias("pred_proba"),
        (F.col("score") >= threshold).cast("int").alias("pred_label"),
        F.col(LABEL).cast("int").alias("actual"),
    ).withColumn("match", F.col("pred_label") == F.col("actual")).write.parquet(f"{out}/predictions")
    stored = spark.read.parquet(f"{out}/predictions")
    metrics.confusion_counts(stored, "pred_label", "actual", 0.5).write.parquet(f"{out}/confusion")
    return stored


# ---------------------------------------------------------------- bearing models


def bearing_table(spark: SparkSession, root: str) -> DataFrame:
    return bearings._features(spark, root)


def degradation_model_training(spark: SparkSession, root: str) -> DataFrame:
    """Tune a logistic degradation classifier on train units with unit-grouped folds; test metrics."""
    feats = bearing_table(spark, root).withColumn("label", F.col("label").cast("double"))
    cols = bearings.FEATURES
    filled = feats.fillna({c: 0.0 for c in cols})
    train = filled.filter(F.col("split") == "train")
    folds = series.group_folds(train, 3)
    train = train.join(folds, "unit")
    train = with_balanced_weight(train, "label")
    est = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=200)
    grid = ParamGridBuilder().addGrid(est.regParam, [0.001, 0.01, 0.1]).build()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label")
    n_folds = train.select("fold").distinct().count()
    if n_folds >= 2:
        fitted = CrossValidator(estimator=pipeline(est, cols), estimatorParamMaps=grid, evaluator=evaluator, foldCol="fold").fit(train).bestModel
    else:
        fitted = pipeline(est, cols).fit(train)
    test = filled.filter(F.col("split") == "test")
    scored = probability(fitted.transform(test))
    return evaluate(scored, "degradation_logistic", label="label")


LIFE_INPUTS = ["h_rms", "h_kurt", "v_rms", "v_kurt", "temp_mean"]


def life_windows(spark: SparkSession, root: str, steps: int = 30) -> DataFrame:
    """Lookback windows as regression rows: the features of the last ``steps`` steps, oldest first, and the next step's RUL."""
    seq = bearings.lookback_sequences(spark, root)
    split = load(spark, root, "unit_manifest")
    inputs = F.flatten(F.slice("inputs", -steps, steps))
    filled = F.transform(inputs, lambda x: F.coalesce(x, F.lit(0.0)))
    return seq.join(lookup(split), "unit").select("unit", "split", array_to_vector(filled).alias("features"), F.col("target").cast("double").alias("rul"))


def life_forest(trees: int = 200) -> RandomForestRegressor:
    """Every split may use every feature, so the trees differ by their samples only."""
    return RandomForestRegressor(featuresCol="features", labelCol="rul", numTrees=trees, featureSubsetStrategy="all", seed=SEED)


def rul_model_training(spark: SparkSession, root: str) -> DataFrame:
    """Forest regressor of remaining life on all steps of the lookback windows; RMSE on the test units."""
    rows = stable(life_windows(spark, root))
    model = life_forest().fit(rows.filter(F.col("split") == "train"))
    pred = model.transform(rows.filter(F.col("split") == "test"))
    return metrics.regression_metrics(pred, "prediction", "rul", 0.0).withColumn("model", F.lit("rul_forest"))


def fit_life_regressor(spark: SparkSession, root: str) -> DataFrame:
    """Forest on the last step of each window: out-of-fold RMSE by unit-grouped fold, then refitted on all train units."""
    rows = life_windows(spark, root, 1).filter(F.col("split") == "train")
    data = stable(rows.join(lookup(series.group_folds(rows, 3)), "unit"))
    rate = lambda model, part, name: metrics.regression_metrics(model.transform(part), "prediction", "rul", 0.0).withColumn("fold", F.lit(name))
    k = data.select("fold").distinct().count()
    found = []
    for f in range(k if k >= 2 else 0):  # an out-of-fold error takes at least two units
        found.append(rate(life_forest().fit(data.filter(F.col("fold") != f)), data.filter(F.col("fold") == f), str(f)))
    return union_all([*found, rate(life_forest().fit(data), data, "refit_in_sample")])


def fit_sequence_model(spark: SparkSession, root: str) -> DataFrame:
    """Failure of a whole 50-reading run from its flattened, standardised sensor matrix (MLP)."""
    packed = runs.pack_runs(spark, root)
    flat = packed.select("machine_id", "run_no", F.flatten("matrix").alias("x"), F.col("failure").cast("double").alias(LABEL))
    split = sampling.stratified_split(flat.withColumn("key", F.concat_ws(":", "machine_id", "run_no")), "key", LABEL, 0.2, SEED)
    data = stable(split.withColumn("raw_features", array_to_vector("x")))
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    width = 50 * len(SENSORS)
    mlp = MultilayerPerceptronClassifier(featuresCol="features", labelCol=LABEL, layers=[width, 32, 2], maxIter=100, seed=SEED)
    model = Pipeline(stages=[scaler, mlp]).fit(data.filter(F.col("split") == "train"))
    scored = probability(model.transform(data.filter(F.col("split") == "test")))
    return evaluate(scored, "run_mlp")


def diagnose_batch(spark: SparkSession, root: str) -> DataFrame:
    """Score diagnosis requests with a degradation classifier and a life regressor trained on bearings."""
    feats = bearing_table(spark, root).withColumn("label", F.col("label").cast("double"))
    cols = bearings.VIBRATION
    train = with_balanced_weight(feats.filter(F.col("split") == "train").fillna({c: 0.0 for c in cols}), "label")
    clf = pipeline(LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", regParam=0.01), cols).fit(train)
    reg = pipeline(RandomForestRegressor(featuresCol="features", labelCol="rul", numTrees=100, seed=SEED), cols, scale=False).fit(
        train.withColumn("rul", F.col("rul").cast("double"))
    )
    req = diagnosis.requests(spark, root).fillna({c: 0.0 for c in [*cols, "temp_mean"]})
    p = probability(clf.transform(req)).select("request_id", *cols, "score")
    r = reg.transform(p).select("request_id", "score", F.col("prediction").alias("_rul"))
    return r.select(
        "request_id",
        F.least(F.greatest(half_up(F.col("score") * 100.0, 1), F.lit(0.0)), F.lit(100.0)).alias("prob_pct"),
        (F.col("score") >= THRESHOLD).cast("int").alias("label"),
        F.when(F.col("_rul").isNotNull(), F.greatest(F.col("_rul"), F.lit(0.0))).alias("rul_pred"),
    )
