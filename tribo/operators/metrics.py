"""Classification and regression metrics as aggregates over scored rows.

Every metric is a fold over (score, actual) pairs: counts are summed in a
partial aggregate on the map side, so only a handful of numbers per task
cross the network. Curves (ROC, average precision) first reduce the rows to
one row per distinct score, then take running totals over the scores with
the range-partitioned running sum, so no single task sorts the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tribo.functions.columns import div_or_zero, half_up
from tribo.functions.ordinal import running_sums
from tribo.operators.stats import medians


def _count(cond: Column) -> Column:
    return F.count_if(cond).cast("long")


def confusion_counts(df: DataFrame, score: str, actual: str, threshold: float | Column = 0.5, by: Sequence[str] = ()) -> DataFrame:
    """tp, fp, fn, tn of ``score >= threshold`` against the 0/1 ``actual``."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    pred = F.col(score) >= t
    act = F.col(actual) == 1
    aggs = [
        _count(pred & act).alias("tp"),
        _count(pred & ~act).alias("fp"),
        _count(~pred & act).alias("fn"),
        _count(~pred & ~act).alias("tn"),
    ]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def rates(counts: DataFrame, digits: int | None = 4) -> DataFrame:
    """accuracy, precision, recall, F1 and MCC from tp/fp/fn/tn; a zero denominator gives 0."""
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    precision = div_or_zero(tp, tp + fp)
    recall = div_or_zero(tp, tp + fn)
    mcc_den = F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
    out = {
        "accuracy": div_or_zero(tp + tn, tp + fp + fn + tn),
        "precision": precision,
        "recall": recall,
        "f1": div_or_zero(2.0 * tp, 2.0 * tp + fp + fn),
        "mcc": F.when(mcc_den > 0, (tp * tn - fp * fn) / mcc_den).otherwise(F.lit(0.0)),
    }
    if digits is not None:
        out = {k: half_up(v, digits) for k, v in out.items()}
    return counts.withColumns(out)


def confusion_metrics(df: DataFrame, score: str, actual: str, threshold: float = 0.5, by: Sequence[str] = ()) -> DataFrame:
    return rates(confusion_counts(df, score, actual, threshold, by))


def class_report(df: DataFrame, score: str, actual: str, threshold: float = 0.5) -> DataFrame:
    """Per class 0 and 1: precision, recall, F1, support; then macro and weighted means."""
    c = confusion_counts(df, score, actual, threshold)
    tp, fp, fn, tn = (F.col(x).cast("double") for x in ("tp", "fp", "fn", "tn"))

    def cls(name: str, t: Column, f_p: Column, f_n: Column) -> Column:
        p = div_or_zero(t, t + f_p)
        r = div_or_zero(t, t + f_n)
        f1 = div_or_zero(2.0 * p * r, p + r)
        return F.struct(F.lit(name).alias("class"), p.alias("precision"), r.alias("recall"), f1.alias("f1"), (t + f_n).cast("long").alias("support"))

    per = c.select(cls("0", tn, fn, fp).alias("c0"), cls("1", tp, fp, fn).alias("c1"))
    total = F.col("c0.support") + F.col("c1.support")

    def mean(field: str, weighted: bool) -> Column:
        if not weighted:
            return (F.col(f"c0.{field}") + F.col(f"c1.{field}")) / 2.0
        return div_or_zero(F.col(f"c0.{field}") * F.col("c0.support") + F.col(f"c1.{field}") * F.col("c1.support"), total.cast("double"))

    avgs = [
        F.struct(
            F.lit(name).alias("class"),
            mean("precision", w).alias("precision"),
            mean("recall", w).alias("recall"),
            mean("f1", w).alias("f1"),
            total.cast("long").alias("support"),
        )
        for name, w in (("macro", False), ("weighted", True))
    ]
    return per.select(F.explode(F.array("c0", "c1", *avgs)).alias("s")).select("s.*")


def score_counts(df: DataFrame, score: str, actual: str) -> DataFrame:
    """One row per distinct score with its positive and negative counts (partial aggregate)."""
    return df.groupBy(F.col(score).alias("score")).agg(
        F.sum(F.when(F.col(actual) == 1, 1.0).otherwise(0.0)).alias("pos"),
        F.sum(F.when(F.col(actual) == 1, 0.0).otherwise(1.0)).alias("neg"),
    )


def _cumulative(df: DataFrame, score: str, actual: str) -> tuple[DataFrame, float, float]:
    """Per distinct score (descending): counts, running totals and the class totals P and N."""
    counts = score_counts(df, score, actual)
    totals = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    P, N = float(totals["P"] or 0.0), float(totals["N"] or 0.0)
    cum = running_sums(counts, [F.desc("score")], ["pos", "neg"])
    return cum.withColumns({"P": F.lit(P), "N": F.lit(N)}), P, N


def roc_curve(df: DataFrame, score: str, actual: str) -> DataFrame:
    """(fpr, tpr) at every distinct score, descending, plus the (0, 0) start; trapezoid AUC.

    The start point and each score's trapezoid slice only need that score's
    counts and running totals, so the area is one more aggregate.
    """
    cum, P, N = _cumulative(df, score, actual)
    both = F.lit(P > 0 and N > 0)
    points = cum.select(
        "score",
        F.when(both, F.col("neg_cum") / F.col("N")).alias("fpr"),
        F.when(both, F.col("pos_cum") / F.col("P")).alias("tpr"),
        F.when(both, (F.col("neg") / F.col("N")) * (2.0 * F.col("pos_cum") - F.col("pos")) / (2.0 * F.col("P"))).alias("_slice"),
    )
    auc = points.agg(F.sum("_slice")).first()[0] if P > 0 and N > 0 else None
    origin = 0.0 if P > 0 and N > 0 else None
    start = df.sparkSession.range(1).select(
        F.lit(None).cast("double").alias("score"),
        F.lit(origin).cast("double").alias("fpr"),
        F.lit(origin).cast("double").alias("tpr"),
    )
    curve = start.unionByName(points.drop("_slice"))
    return curve.withColumn("auc", F.lit(auc).cast("double"))


def average_precision(df: DataFrame, score: str, actual: str) -> DataFrame:
    """AP = sum over distinct thresholds (descending) of recall step x precision; NULL without positives."""
    cum, P, _ = _cumulative(df, score, actual)
    step = F.col("pos") / F.lit(P) * (F.col("pos_cum") / (F.col("pos_cum") + F.col("neg_cum")))
    return cum.agg(F.when(F.lit(P > 0), F.sum(step)).alias("average_precision"))


def threshold_sweep(df: DataFrame, score: str, actual: str, steps: int = 100) -> DataFrame:
    """Unrounded confusion metrics at thresholds 0, 1/steps, ..., 1; ``best`` marks the top F1.

    Each row falls in the bucket of the largest threshold it reaches, so one
    aggregate gives a histogram of at most steps + 2 rows; the counts at each
    threshold are its reverse running sums over that tiny table.
    """
    s = F.col(score)
    j = F.floor(s * steps).cast("int")
    j = F.when(s >= (j + 1) / F.lit(float(steps)), j + 1).when(s < j / F.lit(float(steps)), j - 1).otherwise(j)
    j = F.greatest(F.least(j, F.lit(steps)), F.lit(-1))
    hist = df.groupBy(j.alias("j")).agg(
        F.count_if(F.col(actual) == 1).alias("pos"), F.count_if(F.col(actual) != 1).alias("neg")
    )
    grid = df.sparkSession.range(0, steps + 1).select(F.col("id").cast("int").alias("k"))
    above = grid.join(F.broadcast(hist), F.col("j") >= F.col("k"), "left").groupBy("k").agg(
        F.coalesce(F.sum("pos"), F.lit(0)).cast("long").alias("tp"), F.coalesce(F.sum("neg"), F.lit(0)).cast("long").alias("fp")
    )
    P = hist.agg(F.sum("pos")).first()[0] or 0
    out = above.withColumn("P", F.lit(P)).select(
        (F.col("k") / F.lit(float(steps))).alias("threshold"),
        "tp",
        "fp",
        F.col("tp").cast("double").alias("_tp"),
        F.col("fp").cast("double").alias("_fp"),
        (F.col("P") - F.col("tp")).cast("double").alias("_fn"),
    )
    out = out.withColumns(
        {
            "precision": div_or_zero(F.col("_tp"), F.col("_tp") + F.col("_fp")),
            "recall": div_or_zero(F.col("_tp"), F.col("_tp") + F.col("_fn")),
            "f1": div_or_zero(2.0 * F.col("_tp"), 2.0 * F.col("_tp") + F.col("_fp") + F.col("_fn")),
        }
    )
    best = out.agg(F.min_by("threshold", F.struct(-F.col("f1"), F.col("threshold")))).first()[0]
    return out.select(
        "threshold", "tp", "fp", "precision", "recall", "f1", (F.col("threshold") == F.lit(best)).alias("best")
    )


def confidence_profile(df: DataFrame, score: str, actual: str, threshold: float = 0.5) -> DataFrame:
    p = F.col(score)
    conf = F.greatest(p, 1.0 - p)
    right = (p >= threshold).cast("int") == F.col(actual)
    middle = medians(df.select(conf.alias("conf")), ["conf"])["conf"]
    return df.agg(
        half_up(F.avg(conf), 3).alias("mean_conf"),
        half_up(F.lit(middle), 3).alias("median_conf"),
        half_up(F.avg(F.when(conf >= 0.9, 1.0).otherwise(0.0)), 3).alias("share_high"),
        half_up(F.avg(F.when(right, conf)), 3).alias("mean_right"),
        half_up(F.avg(F.when(~right, conf)), 3).alias("mean_wrong"),
    )


def outcome(score: str, actual: str, threshold: float = 0.5) -> Column:
    pred = F.col(score) >= threshold
    act = F.col(actual) == 1
    return F.when(pred & act, "tp").when(pred, "fp").when(act, "fn").otherwise("tn")


def regression_metrics(df: DataFrame, pred: str, actual: str, floor: float | None = 0.0) -> DataFrame:
    """n, RMSE, MAE and R^2 = 1 - SSE/SST (NULL when SST = 0) over rows with both values."""
    p = F.col(pred) if floor is None else F.greatest(F.col(pred), F.lit(float(floor)))
    pairs = df.filter(F.col(pred).isNotNull() & F.col(actual).isNotNull()).select(p.alias("p"), F.col(actual).alias("y"))
    err = F.col("p") - F.col("y")
    sst = F.var_pop("y") * F.count(F.lit(1))
    return pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.when(sst > 0, 1.0 - F.sum(err * err) / sst).alias("r2"),
    )


def probability_losses(df: DataFrame, score: str, actual: str, gamma: float = 2.0, alpha: float = 0.65, eps: float = 1e-7) -> DataFrame:
    p = F.least(F.greatest(F.col(score), F.lit(eps)), F.lit(1.0 - eps))
    y = F.col(actual) == 1
    log_loss = F.when(y, -F.log(p)).otherwise(-F.log(1.0 - p))
    focal = F.when(y, -alpha * F.pow(1.0 - p, gamma) * F.log(p)).otherwise(-(1.0 - alpha) * F.pow(p, gamma) * F.log(1.0 - p))
    return df.agg(F.avg(log_loss).alias("log_loss"), F.avg(focal).alias("focal_loss"))
