"""Bearing diagnosis jobs over diagnosis requests: gates, verdicts, bands, fleet views and metrics.

A request carries one snapshot's sensor features, the model's degradation
probability and threshold, the model's remaining life (RUL) with its alarm
level, similar past cases and manual passages. Every job here is a
projection or an aggregate over the requests table, so it scales with the
number of requests and never moves a request to the driver.

Scored-row metrics use the requests as a labelled set: the score is
``ml_prob`` and the truth is whether the model RUL had reached the alarm.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tribo.functions.columns import half_up
from tribo.operators import clean, metrics
from tribo.operators.neighbours import knn, l2_normalise
from tribo.operators.signal import vibration_features as derive_vibration
from tribo.operators.stats import medians
from tribo.session import run_dir
from tribo.sources.tables import load

TRAIN_CUTOFF = "2024-05-01"
SCALED = ["h_rms", "h_kurt", "v_rms", "v_kurt", "temp_mean"]
# Plausible sensor ranges (inclusive) for the input gate, in check order.
GATE_RANGES = {"h_rms": (0.0, 5.0), "v_rms": (0.0, 5.0), "h_kurt": (0.0, 50.0), "temp_mean": (-10.0, 100.0)}
# Anomaly flags of a report, in order: column and the level it must exceed.
ANOMALY_LIMITS = (("h_rms", 0.5), ("h_kurt", 5.0), ("temp_mean", 40.0))
# A probability this close to the threshold is hedged.
HEDGE_MARGIN = 0.15
DOC_BASIS_CHARS = 80


def requests(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "diagnosis_requests")


# ---------------------------------------------------------------- column rules


def degraded() -> Column:
    """ml_prob >= ml_threshold; a NULL on either side is not degraded."""
    return F.coalesce(F.col("ml_prob") >= F.col("ml_threshold"), F.lit(False))


def rul_urgent() -> Column:
    """The model RUL is trusted and has reached the alarm level (0 counts)."""
    return F.coalesce(F.col("rul_reliable") & F.col("rul").isNotNull() & (F.col("rul") <= F.col("alarm")), F.lit(False))


def verdict() -> tuple[Column, Column]:
    """(status, reason) from degradation and RUL evidence: both danger, one caution, none normal."""
    d, u = degraded(), rul_urgent()
    status = F.when(d & u, "danger").when(d | u, "caution").otherwise("normal")
    reason = F.when(d & u, "both").when(d, "degraded").when(u, "rul").otherwise("none")
    return status, reason


def report_rule() -> tuple[Column, Column]:
    """(status, urgency): degraded with RUL under the alarm is danger, degraded caution, else normal."""
    d = degraded()
    near = F.coalesce(F.col("rul").isNotNull() & (F.col("rul") < F.col("alarm")), F.lit(False))
    status = F.when(d & near, "danger").when(d, "caution").otherwise("normal")
    urgency = F.when(d & near, "immediate").when(d, "within_24h").otherwise("routine")
    return status, urgency


def anomalies() -> Column:
    flags = [F.when(F.col(c) > lim, F.lit(c)) for c, lim in ANOMALY_LIMITS]
    return F.array_compact(F.array(*flags))


def gate(df: DataFrame) -> DataFrame:
    """``violations`` (failing columns in check order) and ``ok`` for every request."""
    return clean.range_gate(df, GATE_RANGES)


def actual_alarm() -> Column:
    """Truth of the scored-row metrics: the model RUL is known and at or under the alarm."""
    return F.coalesce(F.col("rul").isNotNull() & (F.col("rul") <= F.col("alarm")), F.lit(False)).cast("int")


def scored(spark: SparkSession, root: str) -> DataFrame:
    """Requests with a probability, as (score, actual) pairs plus the sensor columns."""
    return requests(spark, root).filter(F.col("ml_prob").isNotNull()).withColumns(
        {"score": F.col("ml_prob"), "actual": actual_alarm()}
    )


# ---------------------------------------------------------------- jobs


def range_gate(spark: SparkSession, root: str) -> DataFrame:
    """Requests whose sensors fall outside plausible bounds, with the list of violations."""
    return gate(requests(spark, root)).select("request_id", "ok", "violations")


def vibration_features(spark: SparkSession, root: str) -> DataFrame:
    """Energy, RMS ratio and both health indices of each request's snapshot."""
    return derive_vibration(requests(spark, root), health="both").select(
        "request_id", "energy", "rms_ratio", "health_train", "health_serve"
    )


def minmax_scale(spark: SparkSession, root: str) -> DataFrame:
    """Sensors scaled to the range of the training period, not clipped."""
    df = requests(spark, root)
    stats = clean.fit_minmax(df.filter(F.col("requested_at") < F.lit(TRAIN_CUTOFF).cast("timestamp")), SCALED)
    return clean.minmax_scale(df, stats).select("request_id", *SCALED)


def impute_median(spark: SparkSession, root: str) -> DataFrame:
    """Missing sensors filled with the unit median, else the table median, else 0."""
    from tribo.operators.stats import fill_with_group_median

    return fill_with_group_median(requests(spark, root), SCALED, "unit").select("request_id", *SCALED)


def combined_verdict(spark: SparkSession, root: str) -> DataFrame:
    """normal, caution or danger from degradation and remaining-life evidence, with the reason."""
    status, reason = verdict()
    return requests(spark, root).select("request_id", status.alias("status"), reason.alias("reason"))


def diagnosis_report(spark: SparkSession, root: str) -> DataFrame:
    """Rule-based report: status, urgency, anomalies, document basis and case count."""
    status, urgency = report_rule()
    first_passage = F.try_element_at(F.col("passages"), F.lit(1))
    return requests(spark, root).select(
        "request_id",
        status.alias("status"),
        urgency.alias("urgency"),
        anomalies().alias("anomalies"),
        F.coalesce(F.substring(first_passage, 1, DOC_BASIS_CHARS), F.lit("")).alias("doc_basis"),
        F.coalesce(F.when(F.col("cases").isNotNull(), F.size("cases")), F.lit(0)).cast("int").alias("n_cases"),
    )


def guarded(df: DataFrame) -> DataFrame:
    """Gate, abstain, decide: status, urgency, hedged, gate_failed, anomalies and violations.

    The range gate runs first; a request failing it is undetermined. A
    probability within the hedge margin of its threshold (or missing) is
    hedged; hedged with no case, no passage and no positive RUL abstains.
    Otherwise the report rule decides, and a hedged request takes its status
    from the combined verdict instead.
    """
    gated = gate(df)
    hedged = F.coalesce(F.abs(F.col("ml_prob") - F.col("ml_threshold")) < HEDGE_MARGIN, F.lit(True))
    has_case = F.coalesce(F.size("cases") > 0, F.lit(False))
    has_passage = F.coalesce(F.size("passages") > 0, F.lit(False))
    has_rul = F.coalesce(F.col("rul") > 0, F.lit(False))
    thin = hedged & ~has_case & ~has_passage & ~has_rul
    failed = ~F.col("ok")
    undetermined = failed | thin
    report_status, urgency = report_rule()
    verdict_status, _ = verdict()
    status = F.when(undetermined, "undetermined").when(hedged, verdict_status).otherwise(report_status)
    return gated.select(
        "request_id",
        status.alias("status"),
        F.when(undetermined, F.lit(None).cast("string")).otherwise(urgency).alias("urgency"),
        hedged.alias("hedged"),
        failed.alias("gate_failed"),
        F.when(undetermined, F.array().cast("array<string>")).otherwise(anomalies()).alias("anomalies"),
        "violations",
    )


def guarded_diagnosis_batch(spark: SparkSession, root: str) -> DataFrame:
    """Rule-checked diagnosis of every request; the gate runs before any other step.

    The stored table also holds each request's list of range violations.
    """
    path = f"{run_dir(spark, 'guarded_diagnosis')}/diagnoses"
    guarded(requests(spark, root)).write.parquet(path)
    return spark.read.parquet(path).drop("violations")


def risk_bands(spark: SparkSession, root: str) -> DataFrame:
    """Probability, model-RUL and neighbour-RUL bands of each request."""
    p = F.col("ml_prob")
    prob = F.when(p < 0.30, "normal").when(p < 0.55, "caution").when(p < 0.75, "danger").when(p.isNotNull(), "urgent")
    r, a = F.col("rul"), F.col("alarm")
    rul = F.when(r <= a, "urgent").when(r <= 2 * a, "caution").when(r.isNotNull() & a.isNotNull(), "good")
    case_rul = F.aggregate(
        F.coalesce(F.col("cases"), F.array().cast("array<struct<unit:string,rul:double,similarity:double>>")),
        F.struct(F.lit(0.0).alias("s"), F.lit(0).alias("n")),
        lambda acc, c: F.struct(
            (acc["s"] + F.coalesce(c["rul"], F.lit(0.0))).alias("s"),
            (acc["n"] + F.when(c["rul"].isNotNull(), 1).otherwise(0)).alias("n"),
        ),
        lambda acc: F.when(acc["n"] > 0, acc["s"] / acc["n"]),
    )
    case = F.when(case_rul < 50, "urgent").when(case_rul < 150, "caution").when(case_rul.isNotNull(), "good")
    return requests(spark, root).select("request_id", prob.alias("prob_band"), rul.alias("rul_band"), case.alias("case_band"))


def fleet_status(spark: SparkSession, root: str) -> DataFrame:
    """Per unit: degraded count and rate, mean probability and RUL, alert level."""
    return unit_status(requests(spark, root))


def unit_status(df: DataFrame) -> DataFrame:
    """The fleet status of requests, from a table or a stream."""
    per_unit = df.groupBy("unit").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(degraded()).alias("degraded"),
        F.avg("ml_prob").alias("mean_prob"),
        F.avg("rul").alias("mean_rul"),
    )
    rate = F.col("degraded") / F.col("n")
    level = F.when(rate >= 0.5, "warning").when(rate >= 0.2, "caution").otherwise("normal")
    return per_unit.select("unit", "n", "degraded", rate.alias("rate"), "mean_prob", "mean_rul", level.alias("level"))


def riskiest_units(spark: SparkSession, root: str, k: int = 1) -> DataFrame:
    """The ``k`` units with the highest mean degradation probability (ties by name)."""
    means = requests(spark, root).groupBy("unit").agg(F.avg("ml_prob").alias("mean_prob")).filter(F.col("mean_prob").isNotNull())
    top = means.orderBy(F.desc("mean_prob"), "unit").limit(k)
    return top.select("unit", "mean_prob", F.row_number().over(Window.orderBy(F.desc("mean_prob"), "unit")).cast("int").alias("rank"))


# ---------------------------------------------------------------- scored-row metrics


def confusion_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts and rates of the degradation probability at 0.5."""
    return metrics.confusion_metrics(scored(spark, root), "score", "actual", 0.5).select(
        "tp", "fp", "fn", "tn", "accuracy", "precision", "recall", "f1", "mcc"
    )


def fleet_confusion_by_unit(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts, F1 and MCC of every unit in one grouped aggregate."""
    return metrics.confusion_metrics(scored(spark, root), "score", "actual", 0.5, by=["unit"]).select(
        "unit", "tp", "fp", "fn", "tn", "f1", "mcc"
    )


def class_report(spark: SparkSession, root: str) -> DataFrame:
    return metrics.class_report(scored(spark, root), "score", "actual", 0.5)


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    return metrics.roc_curve(scored(spark, root), "score", "actual")


def average_precision(spark: SparkSession, root: str) -> DataFrame:
    return metrics.average_precision(scored(spark, root), "score", "actual")


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    return metrics.threshold_sweep(scored(spark, root), "score", "actual", 100)


def confidence_profile(spark: SparkSession, root: str) -> DataFrame:
    return metrics.confidence_profile(scored(spark, root), "score", "actual", 0.5)


def error_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Count and mean sensors per prediction outcome (tp, fp, fn, tn)."""
    df = scored(spark, root).withColumn("outcome", metrics.outcome("score", "actual", 0.5))
    return df.groupBy("outcome").agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in ("h_rms", "h_kurt", "v_rms", "temp_mean")]
    )


def case_mean_rul() -> Column:
    """Mean RUL over a request's cases with a known RUL; NULL when there is none."""
    known = F.filter(F.coalesce(F.col("cases"), F.array().cast("array<struct<unit:string,rul:double,similarity:double>>")), lambda c: c["rul"].isNotNull())
    total = F.aggregate(known, F.lit(0.0), lambda acc, c: acc + c["rul"])
    return F.when(F.size(known) > 0, total / F.size(known))


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """RMSE, MAE and R^2 of model RUL against the mean RUL of the similar cases."""
    df = requests(spark, root).select(F.col("rul").alias("pred"), case_mean_rul().alias("actual"))
    return metrics.regression_metrics(df, "pred", "actual", 0.0).select("n", "rmse", "mae", "r2")


def probability_losses(spark: SparkSession, root: str) -> DataFrame:
    return metrics.probability_losses(scored(spark, root), "score", "actual")


# ---------------------------------------------------------------- similar past cases

CASE_FEATURES = ["h_rms", "h_kurt", "h_skew", "h_crest", "v_rms", "v_kurt", "v_skew", "v_crest", "temp_mean"]
INDEX_CUTOFF = "2024-06-01"


def case_index(df: DataFrame, cols=CASE_FEATURES) -> tuple[DataFrame, dict]:
    """Median-filled, min-max scaled, unit-length case vectors and the statistics used.

    Medians, minima and maxima are whole-table aggregates collected as a few
    numbers; the vectors are array expressions on each row.
    """
    filled = df.fillna(medians(df, cols))
    bounds = clean.fit_minmax(filled, cols)
    return scaled_vectors(filled, bounds, cols), bounds


def scaled_vectors(df: DataFrame, bounds: dict, cols=CASE_FEATURES) -> DataFrame:
    """``vec`` = min-max scaled features (NULL as 0), divided by its L2 norm."""
    scaled = clean.minmax_scale(df.fillna({c: 0.0 for c in cols}), bounds)
    return scaled.withColumn("vec", F.array(*[F.col(c) for c in cols])).withColumn("vec", l2_normalise("vec"))


def build_case_index(spark: SparkSession, root: str) -> DataFrame:
    """Scaled unit-length case vectors of all requests with their unit and RUL."""
    index, _ = case_index(requests(spark, root))
    return index.select("request_id", "unit", "rul", "vec")


def matches(df: DataFrame, k: int = 5, exclude_same_unit: bool = False) -> tuple[DataFrame, DataFrame]:
    """Top ``k`` cases by cosine for each later request: (query_id, rank, case_id, similarity)."""
    before = F.col("requested_at") < F.lit(INDEX_CUTOFF).cast("timestamp")
    index, bounds = case_index(df.filter(before))
    queries = scaled_vectors(df.filter(~before), bounds)
    q = queries.select(F.col("request_id").alias("query_id"), "vec", F.col("unit").alias("grp"))
    x = index.select(F.col("request_id").alias("id"), "vec", F.col("unit").alias("grp"))
    hits = knn(q, x, k, "cosine", exclude_same_group=exclude_same_unit)
    out = hits.select("query_id", "rank", F.col("id").alias("case_id"), half_up(F.col("distance") * 100.0, 1).alias("similarity"))
    return out, index


def similar_cases(spark: SparkSession, root: str, exclude_same_unit: bool = False) -> DataFrame:
    """Five most similar earlier cases (cosine) of every request from June on."""
    out, _ = matches(requests(spark, root), 5, exclude_same_unit)
    return out


def neighbour_life(spark: SparkSession, root: str) -> DataFrame:
    """Similarity-weighted RUL of each query's matched cases, with match count and mean similarity."""
    hits, index = matches(requests(spark, root), 5)
    joined = hits.join(index.select(F.col("request_id").alias("case_id"), "rul"), "case_id")
    usable = (F.col("similarity") > 0) & F.col("rul").isNotNull()
    num = F.sum(F.when(usable, F.col("rul") * F.col("similarity")))
    den = F.sum(F.when(usable, F.col("similarity")))
    return joined.groupBy("query_id").agg(
        half_up(F.try_divide(num, den), 1).alias("est_rul"),
        F.count(F.lit(1)).cast("int").alias("n_matches"),
        F.avg("similarity").alias("mean_sim"),
    )


def evidence_context(spark: SparkSession, root: str, top_cases: int = 3) -> DataFrame:
    """Per request: a retrieval query string and the text block handed to a report writer.

    The block lists the sensors, the model's probability and verdict, the RUL,
    the top similar cases and the numbered manual passages; all of it is
    string functions on the request row.
    """
    df = requests(spark, root)

    def num(c: str, digits: int = 3) -> Column:
        return F.coalesce(F.format_number(F.col(c), digits), F.lit("n/a"))

    sensors = F.concat_ws(", ", *[F.concat(F.lit(f"{c}="), num(c)) for c in CASE_FEATURES])
    status, _ = verdict()
    by_similarity = F.transform("cases", lambda c: F.struct(c["similarity"], c["rul"], c["unit"]))
    cases = F.slice(F.coalesce(F.sort_array(by_similarity, asc=False), F.array()), 1, top_cases)
    case_lines = F.transform(
        cases,
        lambda c: F.concat(
            F.lit("- "), F.coalesce(c["unit"], F.lit("?")), F.lit(" rul="), F.coalesce(F.format_number(c["rul"], 1), F.lit("n/a")),
            F.lit(" similarity="), F.coalesce(F.format_number(c["similarity"], 1), F.lit("n/a")),
        ),
    )
    passages = F.coalesce(F.col("passages"), F.array().cast("array<string>"))
    numbered = F.transform(passages, lambda p, i: F.concat(F.lit("["), (i + 1).cast("string"), F.lit("] "), p))
    query = F.concat_ws(" ", F.lit("bearing"), anomalies_text(), status)
    block = F.concat_ws(
        "\n",
        F.concat(F.lit("sensors: "), sensors),
        F.concat(F.lit("degradation probability: "), num("ml_prob"), F.lit(" (threshold "), num("ml_threshold"), F.lit(")")),
        F.concat(F.lit("remaining life: "), num("rul", 1), F.lit(" (alarm "), num("alarm", 1), F.lit(")")),
        F.concat(F.lit("similar cases:\n"), F.array_join(case_lines, "\n")),
        F.concat(F.lit("manual passages:\n"), F.array_join(numbered, "\n")),
    )
    return df.select("request_id", query.alias("query"), block.alias("context"))


def anomalies_text() -> Column:
    return F.array_join(F.transform(anomalies(), lambda a: F.concat(a, F.lit(" high"))), " ")


# Statements of some results in SQL over the raw tables, as views named by table.
COMBINED_VERDICT_SQL = """
WITH f AS (SELECT request_id, COALESCE(ml_prob >= ml_threshold, false) AS d,
                  COALESCE(rul_reliable AND rul IS NOT NULL AND rul <= alarm, false) AS u
           FROM diagnosis_requests)
SELECT request_id,
       CASE WHEN d AND u THEN 'danger' WHEN d OR u THEN 'caution' ELSE 'normal' END AS status,
       CASE WHEN d AND u THEN 'both' WHEN d THEN 'degraded' WHEN u THEN 'rul' ELSE 'none' END AS reason
FROM f
"""

FLEET_STATUS_SQL = """
WITH g AS (SELECT unit, COUNT(*) AS n, COUNT(*) FILTER (WHERE ml_prob >= ml_threshold) AS degraded,
                  AVG(ml_prob) AS mean_prob, AVG(rul) AS mean_rul
           FROM diagnosis_requests GROUP BY unit)
SELECT unit, n, degraded, degraded / n AS rate, mean_prob, mean_rul,
       CASE WHEN degraded / n >= 0.5 THEN 'warning' WHEN degraded / n >= 0.2 THEN 'caution' ELSE 'normal' END AS level
FROM g
"""

CONFUSION_METRICS_SQL = """
WITH s AS (SELECT ml_prob >= 0.5 AS p, COALESCE(rul IS NOT NULL AND rul <= alarm, false) AS a
           FROM diagnosis_requests WHERE ml_prob IS NOT NULL),
c AS (SELECT COUNT(*) FILTER (WHERE p AND a)::DOUBLE AS tp, COUNT(*) FILTER (WHERE p AND NOT a)::DOUBLE AS fp,
             COUNT(*) FILTER (WHERE NOT p AND a)::DOUBLE AS fn, COUNT(*) FILTER (WHERE NOT p AND NOT a)::DOUBLE AS tn FROM s)
SELECT tp::BIGINT AS tp, fp::BIGINT AS fp, fn::BIGINT AS fn, tn::BIGINT AS tn,
       ROUND(CASE WHEN tp + fp + fn + tn > 0 THEN (tp + tn) / (tp + fp + fn + tn) ELSE 0 END, 4) AS accuracy,
       ROUND(CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END, 4) AS precision,
       ROUND(CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END, 4) AS recall,
       ROUND(CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END, 4) AS f1,
       ROUND(CASE WHEN (tp + fp) * (tp + fn) * (tn + fp) * (tn + fn) > 0
                  THEN (tp * tn - fp * fn) / SQRT((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)) ELSE 0 END, 4) AS mcc
FROM c
"""

RANGE_GATE_SQL = """
SELECT request_id, len(v) = 0 AS ok, v AS violations FROM (
  SELECT request_id, list_filter([
      CASE WHEN h_rms < 0 OR h_rms > 5 THEN 'h_rms' END,
      CASE WHEN v_rms < 0 OR v_rms > 5 THEN 'v_rms' END,
      CASE WHEN h_kurt < 0 OR h_kurt > 50 THEN 'h_kurt' END,
      CASE WHEN temp_mean < -10 OR temp_mean > 100 THEN 'temp_mean' END], lambda x: x IS NOT NULL) AS v
  FROM diagnosis_requests)
"""

RISK_BANDS_SQL = """
SELECT request_id,
       CASE WHEN ml_prob < 0.30 THEN 'normal' WHEN ml_prob < 0.55 THEN 'caution' WHEN ml_prob < 0.75 THEN 'danger'
            WHEN ml_prob IS NOT NULL THEN 'urgent' END AS prob_band,
       CASE WHEN rul <= alarm THEN 'urgent' WHEN rul <= 2 * alarm THEN 'caution' WHEN rul IS NOT NULL THEN 'good' END AS rul_band,
       CASE WHEN m < 50 THEN 'urgent' WHEN m < 150 THEN 'caution' WHEN m IS NOT NULL THEN 'good' END AS case_band
FROM (SELECT *, list_avg(list_transform(cases, lambda c: c.rul)) AS m FROM diagnosis_requests)
"""

FLEET_CONFUSION_BY_UNIT_SQL = """
WITH s AS (SELECT unit, ml_prob >= 0.5 AS p, COALESCE(rul IS NOT NULL AND rul <= alarm, false) AS a
           FROM diagnosis_requests WHERE ml_prob IS NOT NULL),
c AS (SELECT unit, COUNT(*) FILTER (WHERE p AND a)::DOUBLE AS tp, COUNT(*) FILTER (WHERE p AND NOT a)::DOUBLE AS fp,
             COUNT(*) FILTER (WHERE NOT p AND a)::DOUBLE AS fn, COUNT(*) FILTER (WHERE NOT p AND NOT a)::DOUBLE AS tn
      FROM s GROUP BY unit)
SELECT unit, tp::BIGINT AS tp, fp::BIGINT AS fp, fn::BIGINT AS fn, tn::BIGINT AS tn,
       ROUND(CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END, 4) AS f1,
       ROUND(CASE WHEN (tp + fp) * (tp + fn) * (tn + fp) * (tn + fn) > 0
                  THEN (tp * tn - fp * fn) / SQRT((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)) ELSE 0 END, 4) AS mcc
FROM c
"""

VIBRATION_FEATURES_SQL = """
SELECT request_id, h_rms * h_rms + v_rms * v_rms AS energy, h_rms / (v_rms + 1e-9) AS rms_ratio,
       h_rms * h_kurt AS health_train, 1.0 / (1.0 + h_kurt + v_kurt) AS health_serve
FROM diagnosis_requests
"""

MINMAX_SCALE_SQL = """
WITH s AS (SELECT MIN(h_rms) AS a1, MAX(h_rms) AS b1, MIN(h_kurt) AS a2, MAX(h_kurt) AS b2, MIN(v_rms) AS a3, MAX(v_rms) AS b3,
                  MIN(v_kurt) AS a4, MAX(v_kurt) AS b4, MIN(temp_mean) AS a5, MAX(temp_mean) AS b5
           FROM diagnosis_requests WHERE requested_at < TIMESTAMPTZ '2024-05-01 00:00:00+00')
SELECT request_id,
       CASE WHEN b1 > a1 THEN (h_rms - a1) / (b1 - a1) ELSE h_rms * 0 END AS h_rms,
       CASE WHEN b2 > a2 THEN (h_kurt - a2) / (b2 - a2) ELSE h_kurt * 0 END AS h_kurt,
       CASE WHEN b3 > a3 THEN (v_rms - a3) / (b3 - a3) ELSE v_rms * 0 END AS v_rms,
       CASE WHEN b4 > a4 THEN (v_kurt - a4) / (b4 - a4) ELSE v_kurt * 0 END AS v_kurt,
       CASE WHEN b5 > a5 THEN (temp_mean - a5) / (b5 - a5) ELSE temp_mean * 0 END AS temp_mean
FROM diagnosis_requests, s
"""

IMPUTE_MEDIAN_SQL = """
WITH u AS (SELECT unit, MEDIAN(h_rms) AS m1, MEDIAN(h_kurt) AS m2, MEDIAN(v_rms) AS m3, MEDIAN(v_kurt) AS m4, MEDIAN(temp_mean) AS m5
           FROM diagnosis_requests GROUP BY unit),
t AS (SELECT MEDIAN(h_rms) AS m1, MEDIAN(h_kurt) AS m2, MEDIAN(v_rms) AS m3, MEDIAN(v_kurt) AS m4, MEDIAN(temp_mean) AS m5
      FROM diagnosis_requests)
SELECT r.request_id,
       COALESCE(r.h_rms, u.m1, t.m1, 0) AS h_rms, COALESCE(r.h_kurt, u.m2, t.m2, 0) AS h_kurt,
       COALESCE(r.v_rms, u.m3, t.m3, 0) AS v_rms, COALESCE(r.v_kurt, u.m4, t.m4, 0) AS v_kurt,
       COALESCE(r.temp_mean, u.m5, t.m5, 0) AS temp_mean
FROM diagnosis_requests r JOIN u ON r.unit = u.unit CROSS JOIN t
"""

DIAGNOSIS_REPORT_SQL = """
WITH f AS (SELECT *, COALESCE(ml_prob >= ml_threshold, false) AS d FROM diagnosis_requests)
SELECT request_id,
       CASE WHEN d AND rul IS NOT NULL AND rul < alarm THEN 'danger' WHEN d THEN 'caution' ELSE 'normal' END AS status,
       CASE WHEN d AND rul IS NOT NULL AND rul < alarm THEN 'immediate' WHEN d THEN 'within_24h' ELSE 'routine' END AS urgency,
       list_filter([CASE WHEN h_rms > 0.5 THEN 'h_rms' END, CASE WHEN h_kurt > 5 THEN 'h_kurt' END,
                    CASE WHEN temp_mean > 40 THEN 'temp_mean' END], lambda x: x IS NOT NULL) AS anomalies,
       COALESCE(substring(passages[1], 1, 80), '') AS doc_basis,
       COALESCE(len(cases), 0)::INT AS n_cases
FROM f
"""

# Evaluation results over the stand-in scores (score = ml_prob, actual = rul within the alarm), in SQL.
_SCORED = """
WITH s AS (SELECT unit, ml_prob AS score, COALESCE(rul IS NOT NULL AND rul <= alarm, false)::INT AS y, rul, cases
           FROM diagnosis_requests WHERE ml_prob IS NOT NULL)
"""

CLASS_REPORT_SQL = _SCORED + """,
c AS (SELECT COUNT(*) FILTER (WHERE score >= 0.5 AND y = 1)::DOUBLE AS tp, COUNT(*) FILTER (WHERE score >= 0.5 AND y = 0)::DOUBLE AS fp,
             COUNT(*) FILTER (WHERE score < 0.5 AND y = 1)::DOUBLE AS fn, COUNT(*) FILTER (WHERE score < 0.5 AND y = 0)::DOUBLE AS tn FROM s),
k AS (SELECT '0' AS class, CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r,
             (tn + fp)::BIGINT AS support FROM c
      UNION ALL
      SELECT '1', CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END,
             (tp + fn)::BIGINT FROM c),
f AS (SELECT class, p AS precision, r AS recall, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END AS f1, support FROM k)
SELECT * FROM f
UNION ALL SELECT 'macro', AVG(precision), AVG(recall), AVG(f1), SUM(support)::BIGINT FROM f
UNION ALL SELECT 'weighted', SUM(precision * support) / SUM(support), SUM(recall * support) / SUM(support),
                 SUM(f1 * support) / SUM(support), SUM(support)::BIGINT FROM f
"""

ROC_CURVE_SQL = _SCORED + """,
t AS (SELECT SUM(y)::DOUBLE AS P, SUM(1 - y)::DOUBLE AS N FROM s),
g AS (SELECT score, SUM(y) AS pos, SUM(1 - y) AS neg FROM s GROUP BY score),
c AS (SELECT score, SUM(pos) OVER (ORDER BY score DESC) AS tp, SUM(neg) OVER (ORDER BY score DESC) AS fp FROM g),
pts AS (SELECT NULL::DOUBLE AS score, 0.0 AS fpr, 0.0 AS tpr, 0 AS o
        UNION ALL SELECT score, fp / N, tp / P, 1 FROM c, t),
a AS (SELECT *, (fpr - LAG(fpr) OVER w) * (tpr + LAG(tpr) OVER w) / 2 AS slice FROM pts WINDOW w AS (ORDER BY o, score DESC))
SELECT score, fpr, tpr, CASE WHEN (SELECT P FROM t) > 0 AND (SELECT N FROM t) > 0 THEN SUM(slice) OVER () END AS auc FROM a
"""

AVERAGE_PRECISION_SQL = _SCORED + """,
t AS (SELECT SUM(y)::DOUBLE AS P FROM s),
g AS (SELECT score, SUM(y) AS pos, COUNT(*) AS n FROM s GROUP BY score),
c AS (SELECT score, SUM(pos) OVER (ORDER BY score DESC) AS tp, SUM(n) OVER (ORDER BY score DESC) AS k FROM g),
r AS (SELECT tp / P AS recall, tp / k AS precision, score FROM c, t WHERE P > 0),
d AS (SELECT (recall - COALESCE(LAG(recall) OVER (ORDER BY score DESC), 0)) * precision AS step FROM r)
SELECT (SELECT SUM(step) FROM d) AS average_precision
"""

THRESHOLD_SWEEP_SQL = _SCORED + """,
th AS (SELECT i / 100.0 AS threshold FROM range(0, 101) AS r(i)),
c AS (SELECT threshold, COUNT(*) FILTER (WHERE score >= threshold AND y = 1) AS tp, COUNT(*) FILTER (WHERE score >= threshold AND y = 0) AS fp,
             COUNT(*) FILTER (WHERE score < threshold AND y = 1) AS fn
      FROM th LEFT JOIN s ON true GROUP BY threshold),
m AS (SELECT threshold, tp::BIGINT AS tp, fp::BIGINT AS fp, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall,
             CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1 FROM c)
SELECT *, ROW_NUMBER() OVER (ORDER BY f1 DESC, threshold) = 1 AS best FROM m
"""

REGRESSION_METRICS_SQL = """
WITH p AS (SELECT CASE WHEN rul < 0 THEN 0 ELSE rul END AS yhat, list_avg(list_transform(cases, lambda c: c.rul)) AS y FROM diagnosis_requests),
q AS (SELECT * FROM p WHERE yhat IS NOT NULL AND y IS NOT NULL)
SELECT COUNT(*) AS n, SQRT(AVG((yhat - y) * (yhat - y))) AS rmse, AVG(abs(yhat - y)) AS mae,
       CASE WHEN SUM((y - m) * (y - m)) > 0 THEN 1 - SUM((yhat - y) * (yhat - y)) / SUM((y - m) * (y - m)) END AS r2
FROM q, (SELECT AVG(y) AS m FROM q)
"""

PROBABILITY_LOSSES_SQL = _SCORED + """,
c AS (SELECT y, least(greatest(score, 1e-7), 1 - 1e-7) AS p FROM s)
SELECT AVG(-(y * ln(p) + (1 - y) * ln(1 - p))) AS log_loss,
       AVG(CASE WHEN y = 1 THEN -0.65 * pow(1 - p, 2) * ln(p) ELSE -(1 - 0.65) * pow(p, 2) * ln(1 - p) END) AS focal_loss
FROM c
"""

RISKIEST_UNITS_SQL = """
SELECT unit, mean_prob, rank FROM (
  SELECT unit, AVG(ml_prob) AS mean_prob, ROW_NUMBER() OVER (ORDER BY AVG(ml_prob) DESC, unit)::INT AS rank
  FROM diagnosis_requests WHERE ml_prob IS NOT NULL GROUP BY unit)
WHERE rank <= 1
"""

ERROR_ANALYSIS_SQL = """
WITH s AS (SELECT *, CASE WHEN ml_prob >= 0.5 THEN CASE WHEN a THEN 'tp' ELSE 'fp' END ELSE CASE WHEN a THEN 'fn' ELSE 'tn' END END AS outcome
           FROM (SELECT *, COALESCE(rul IS NOT NULL AND rul <= alarm, false) AS a FROM diagnosis_requests WHERE ml_prob IS NOT NULL))
SELECT outcome, COUNT(*) AS n, AVG(h_rms) AS h_rms, AVG(h_kurt) AS h_kurt, AVG(v_rms) AS v_rms, AVG(temp_mean) AS temp_mean
FROM s GROUP BY outcome
"""

CONFIDENCE_PROFILE_SQL = _SCORED + """,
c AS (SELECT greatest(score, 1 - score) AS conf, (score >= 0.5) = (y = 1) AS right_ FROM s)
SELECT ROUND(AVG(conf), 3) AS mean_conf, ROUND(MEDIAN(conf), 3) AS median_conf,
       ROUND(AVG(CASE WHEN conf >= 0.9 THEN 1.0 ELSE 0.0 END), 3) AS share_high,
       ROUND(AVG(conf) FILTER (WHERE right_), 3) AS mean_right, ROUND(AVG(conf) FILTER (WHERE NOT right_), 3) AS mean_wrong
FROM c
"""


def _case_vectors_sql(rows: str, bounds_from: str, fill_median: bool) -> str:
    """SQL of (request_id, unit, rul, vec): fill, min-max scale with the bounds of ``bounds_from``, L2-normalise."""
    fills = ", ".join(
        f"COALESCE({c}, (SELECT MEDIAN({c}) FROM {rows}), 0.0) AS {c}" if fill_median else f"COALESCE({c}, 0.0) AS {c}"
        for c in CASE_FEATURES
    )
    scaled = ", ".join(
        f"CASE WHEN b.hi_{c} > b.lo_{c} THEN (f.{c} - b.lo_{c}) / (b.hi_{c} - b.lo_{c}) ELSE 0.0 END" for c in CASE_FEATURES
    )
    return f"""(
      SELECT request_id, unit, rul,
             CASE WHEN n > 0 THEN list_transform(v, lambda x: x / n) ELSE list_transform(v, lambda x: x * 0.0) END AS vec
      FROM (SELECT *, sqrt(list_sum(list_transform(v, lambda x: x * x))) AS n
            FROM (SELECT f.request_id, f.unit, f.rul, [{scaled}] AS v
                  FROM (SELECT request_id, unit, rul, {fills} FROM {rows}) f, {bounds_from} b)))"""


def _bounds_sql(filled: str) -> str:
    cols = ", ".join(f"MIN({c}) AS lo_{c}, MAX({c}) AS hi_{c}" for c in CASE_FEATURES)
    return f"(SELECT {cols} FROM {filled})"


def _filled_sql(rows: str) -> str:
    fills = ", ".join(f"COALESCE({c}, (SELECT MEDIAN({c}) FROM {rows}), 0.0) AS {c}" for c in CASE_FEATURES)
    return f"(SELECT {fills} FROM {rows})"


_PAST = "(SELECT * FROM diagnosis_requests WHERE requested_at < TIMESTAMPTZ '2024-06-01 00:00:00+00')"
_LATER = "(SELECT * FROM diagnosis_requests WHERE requested_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00')"

BUILD_CASE_INDEX_SQL = "SELECT * FROM " + _case_vectors_sql(
    "diagnosis_requests", _bounds_sql(_filled_sql("diagnosis_requests")), True
)

_MATCHES = f"""
WITH idx AS (SELECT * FROM {_case_vectors_sql(_PAST, _bounds_sql(_filled_sql(_PAST)), True)}),
q AS (SELECT * FROM {_case_vectors_sql(_LATER, _bounds_sql(_filled_sql(_PAST)), False)}),
c AS (SELECT q.request_id AS query_id, idx.request_id AS case_id, idx.rul, list_dot_product(q.vec, idx.vec) AS cos FROM q, idx),
m AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY query_id ORDER BY cos DESC, case_id)::INT AS rank FROM c)
"""

SIMILAR_CASES_SQL = _MATCHES + "SELECT query_id, rank, case_id, ROUND(100 * cos, 1) AS similarity FROM m WHERE rank <= 5"

NEIGHBOUR_LIFE_SQL = _MATCHES + """,
s AS (SELECT query_id, rul, ROUND(100 * cos, 1) AS sim FROM m WHERE rank <= 5)
SELECT query_id,
       ROUND(SUM(rul * sim) FILTER (WHERE sim > 0 AND rul IS NOT NULL) / SUM(sim) FILTER (WHERE sim > 0 AND rul IS NOT NULL), 1) AS est_rul,
       COUNT(*)::INT AS n_matches, AVG(sim) AS mean_sim
FROM s GROUP BY query_id
"""

GUARDED_DIAGNOSIS_BATCH_SQL = """
WITH f AS (
  SELECT *,
         COALESCE(h_rms < 0 OR h_rms > 5, false) OR COALESCE(v_rms < 0 OR v_rms > 5, false)
           OR COALESCE(h_kurt < 0 OR h_kurt > 50, false) OR COALESCE(temp_mean < -10 OR temp_mean > 100, false) AS gate_failed,
         COALESCE(abs(ml_prob - ml_threshold) < 0.15, true) AS hedged,
         COALESCE(ml_prob >= ml_threshold, false) AS d,
         COALESCE(len(cases), 0) > 0 OR COALESCE(len(passages), 0) > 0 OR COALESCE(rul > 0, false) AS evidence,
         COALESCE(rul_reliable AND rul IS NOT NULL AND rul <= alarm, false) AS u
  FROM diagnosis_requests),
g AS (SELECT *, gate_failed OR (hedged AND NOT evidence) AS abstain FROM f)
SELECT request_id,
       CASE WHEN abstain THEN 'undetermined'
            WHEN hedged THEN CASE WHEN d AND u THEN 'danger' WHEN d OR u THEN 'caution' ELSE 'normal' END
            WHEN d AND rul IS NOT NULL AND rul < alarm THEN 'danger' WHEN d THEN 'caution' ELSE 'normal' END AS status,
       CASE WHEN abstain THEN NULL WHEN d AND rul IS NOT NULL AND rul < alarm THEN 'immediate' WHEN d THEN 'within_24h'
            ELSE 'routine' END AS urgency,
       hedged, gate_failed,
       CASE WHEN abstain THEN []::VARCHAR[]
            ELSE list_filter([CASE WHEN h_rms > 0.5 THEN 'h_rms' END, CASE WHEN h_kurt > 5 THEN 'h_kurt' END,
                              CASE WHEN temp_mean > 40 THEN 'temp_mean' END], lambda x: x IS NOT NULL) END AS anomalies
FROM g
"""
