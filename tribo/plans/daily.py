"""Daily plant series: sigma filtering, chronological splits and a recursive power forecast.

A plant's series is one row per day, so a plant is bounded by the calendar
(hundreds of rows a year) however many plants there are; per-plant windows
here sort those rows only. The forecast model is one pooled linear
regression fitted by MLlib on all plants' lagged rows; the recursive
seven-day rollout is an array expression per plant, evaluated in the JVM.
"""

from __future__ import annotations

import time

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tribo.operators import clean, sampling
from tribo.session import job_dir, stable
from tribo.sources.tables import load, table_path

LAGS = 7
HORIZON = 7
TRAIN_SHARE = 0.8


def daily(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "daily_plant")


def sigma_filtered(df: DataFrame, k: float = 3.0) -> DataFrame:
    """Rows with inflow and power, kept when within k sample std of the plant mean, inflow then power."""
    complete = df.filter(F.col("inflow").isNotNull() & F.col("power").isNotNull() & ~F.isnan("power") & ~F.isnan("inflow"))
    return clean.filter_sigma(complete, ["inflow", "power"], k, by=["plant"])


def filter_sigma(spark: SparkSession, root: str) -> DataFrame:
    """Daily rows within three sample standard deviations, inflow first, then power."""
    return sigma_filtered(daily(spark, root)).select("plant", "day", "inflow", "power")


def chronological_split(spark: SparkSession, root: str, validation: float | None = None) -> DataFrame:
    """First 80% of each plant's distinct days train, the rest test (optionally a validation tail)."""
    rows = daily(spark, root).dropDuplicates(["plant", "day"])
    return sampling.chronological_split(rows, ["plant"], "day", TRAIN_SHARE, validation).select("plant", "day", "split")


def lagged(df: DataFrame, lags: int = LAGS) -> DataFrame:
    """Rows with the previous ``lags`` powers of the plant (lag_1 is the day before)."""
    w = Window.partitionBy("plant").orderBy("day")
    out = df.withColumns({f"lag_{i}": F.lag("power", i).over(w) for i in range(1, lags + 1)})
    return out.filter(F.col(f"lag_{lags}").isNotNull())


def prepared(df: DataFrame) -> DataFrame:
    """Repeats and NULL powers dropped, then the sigma filter."""
    clean_rows = df.dropDuplicates(["plant", "day"]).filter(F.col("power").isNotNull())
    return sigma_filtered(clean_rows)


def fit_lag_model(rows: DataFrame, lags: int = LAGS, share: float = TRAIN_SHARE):
    """Pooled least-squares power model on the first ``share`` of each plant's lagged rows."""
    feats = [f"lag_{i}" for i in range(1, lags + 1)]
    w = Window.partitionBy("plant").orderBy("day")
    numbered = rows.withColumn("_k", F.row_number().over(w)).withColumn("_m", F.count(F.lit(1)).over(Window.partitionBy("plant")))
    train = numbered.filter(F.col("_k") <= F.floor(F.col("_m") * share))
    assembled = VectorAssembler(inputCols=feats, outputCol="features").transform(train)
    model = LinearRegression(featuresCol="features", labelCol="power", solver="normal", regParam=0.0).fit(assembled)
    return [float(c) for c in model.coefficients], float(model.intercept)


def ahead(history: Column, coefs: list[float], intercept: float, lags: int = LAGS, horizon: int = HORIZON) -> Column:
    """Forecasts of the days after the ``lags`` powers in ``history``, each fed back for the next."""

    def append_prediction(acc, _):
        # acc holds the history and earlier predictions in day order; lag_i is the i-th from the end.
        pred = F.lit(intercept)
        for i, c in enumerate(coefs, start=1):
            pred = pred + F.lit(c) * F.element_at(acc, F.size(acc) - i + 1)
        return F.concat(acc, F.array(pred))

    return F.slice(F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), history, append_prediction), lags + 1, horizon)


def rollout(df: DataFrame, coefs: list[float], intercept: float, lags: int = LAGS, horizon: int = HORIZON) -> DataFrame:
    """Per plant: the forecast for days last+1 .. last+horizon, each fed back as a lag.

    The last ``lags`` powers per plant come from a top-n per plant window
    (planned as a group limit); the rollout is one ``aggregate`` over the
    horizon on an array of the latest values.
    """
    w = Window.partitionBy("plant").orderBy(F.desc("day"))
    last = df.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= lags)
    per_plant = last.groupBy("plant").agg(
        F.max("day").alias("last_day"),
        F.transform(F.array_sort(F.collect_list(F.struct("day", "power"))), lambda s: s["power"]).alias("hist"),
        F.count(F.lit(1)).alias("_n"),
    ).filter(F.col("_n") == lags)

    preds = ahead(F.col("hist"), coefs, intercept, lags, horizon)
    out = per_plant.select("plant", "last_day", F.posexplode(preds).alias("_h", "forecast"))
    return out.select(
        "plant", F.date_add("last_day", F.col("_h") + 1).alias("day"), (F.col("_h") + 1).cast("int").alias("horizon"), "forecast"
    )


def forecast(df: DataFrame) -> DataFrame:
    rows = prepared(df)
    coefs, intercept = fit_lag_model(lagged(rows))
    return rollout(rows, coefs, intercept)


def forecast_recursive(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day recursive daily power forecast per plant from seven lags."""
    return forecast(daily(spark, root))


def backtest(rows: DataFrame) -> DataFrame:
    """Errors of the forecasts that each later day would have given, see ``forecast_backtest``; ``rows`` are prepared ones."""
    by_day = Window.partitionBy("plant").orderBy("day")
    numbered = stable(
        rows.select("plant", "day", "power")
        .withColumn("k", F.row_number().over(by_day))
        .withColumn("history", F.collect_list("power").over(by_day.rowsBetween(1 - LAGS, 0)))
        .withColumn("known", F.col("k") <= F.floor(F.count("*").over(Window.partitionBy("plant")) * TRAIN_SHARE))
    )
    learned = lagged(numbered.where("known"))
    if learned.isEmpty():
        return rows.sparkSession.createDataFrame([], "plant string, horizon int, pairs long, mae double, naive_mae double")
    coefs, intercept = fit_lag_model(learned, share=1.0)
    origins = numbered.where(~F.col("known") & (F.col("k") >= LAGS))
    forecasts = origins.select("plant", "day", F.col("power").alias("naive"), F.posexplode(ahead(F.col("history"), coefs, intercept)).alias("h", "forecast"))
    due = forecasts.select("plant", F.date_add("day", F.col("h") + 1).alias("day"), (F.col("h") + 1).alias("horizon"), "naive", "forecast")
    error = lambda c: F.avg(F.abs(F.col(c) - F.col("power")))
    return due.join(numbered.select("plant", "day", "power"), ["plant", "day"]).groupBy("plant", "horizon").agg(
        F.count("*").alias("pairs"), error("forecast").alias("mae"), error("naive").alias("naive_mae")
    )


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How far off the week-ahead forecasts would have been, per plant and days ahead, beside repeating the last day.

    The model learns from the first 80% of each plant's days; every later day with
    a full week behind it is a start of forecasts.
    """
    return backtest(prepared(daily(spark, root)))


def publish(fc: DataFrame, path: str) -> DataFrame:
    """Replace the published forecast (yyyy-MM-dd days, decimal(10,2) values) and read it back.

    The table at ``path`` keeps each publication as a version; the newest is the
    published one, so readers never meet a half-written table.
    """
    table = fc.select(
        "plant",
        F.date_format("day", "yyyy-MM-dd").alias("day"),
        "horizon",
        F.round("forecast", 2).cast("decimal(10,2)").alias("forecast"),
    )
    version = time.time_ns()
    table.withColumn("version", F.lit(version)).write.mode("append").partitionBy("version").parquet(path)
    stored = published(fc.sparkSession, path)
    written, expected = stored.count(), table.count()
    if written != expected:
        raise RuntimeError(f"published forecast has {written} rows, expected {expected}")
    return stored


def published(spark: SparkSession, path: str) -> DataFrame:
    """The newest publication of the table at ``path``."""
    versions = spark.read.parquet(path)
    newest = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == F.lit(newest)).drop("version")


def daily_forecast_publish(spark: SparkSession, root: str) -> DataFrame:
    """Forecast each plant's power a week ahead and publish the forecast table."""
    return publish(forecast(daily(spark, root)), f"{job_dir(spark, 'daily_forecast', table_path(root, 'daily_plant'))}/forecast")


# Results of the split and the sigma filter, in SQL over the raw table.
CHRONOLOGICAL_SPLIT_SQL = """
WITH d AS (SELECT DISTINCT plant, day FROM daily_plant),
r AS (SELECT plant, day, ROW_NUMBER() OVER (PARTITION BY plant ORDER BY day) AS i, COUNT(*) OVER (PARTITION BY plant) AS n FROM d)
SELECT plant, day, CASE WHEN i <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS split FROM r
"""

FILTER_SIGMA_SQL = """
WITH a AS (SELECT plant, day, inflow, power FROM daily_plant WHERE inflow IS NOT NULL AND power IS NOT NULL),
s1 AS (SELECT a.*, AVG(inflow) OVER (PARTITION BY plant) AS m, STDDEV_SAMP(inflow) OVER (PARTITION BY plant) AS s FROM a),
b AS (SELECT plant, day, inflow, power FROM s1 WHERE s > 0 AND abs(inflow - m) < 3 * s),
s2 AS (SELECT b.*, AVG(power) OVER (PARTITION BY plant) AS m, STDDEV_SAMP(power) OVER (PARTITION BY plant) AS s FROM b)
SELECT plant, day, inflow, power FROM s2 WHERE s > 0 AND abs(power - m) < 3 * s
"""
