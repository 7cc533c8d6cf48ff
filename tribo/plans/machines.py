"""Machine reading jobs: ingest, cleaning, profiling, encodings, splits and augmentation.

Each job takes ``(spark, root)`` with ``root`` the folder of the raw tables.
Readings recorded before ``TRAIN_CUTOFF`` are the training period for every
fitted statistic (scalers, encoders).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tribo.functions.columns import nan_to_null, trim_ws
from tribo.functions.ordinal import number_rows
from tribo.operators import clean, profile, sampling
from tribo.operators.clean import DERIVED, SENSORS
from tribo.session import run_dir, stable
from tribo.sources.tables import load

log = logging.getLogger(__name__)

TRAIN_CUTOFF = "2024-05-01"
FLAGS = ["twf", "hdf", "pwf", "osf", "rnf"]
CORRELATED = [*SENSORS, *DERIVED, "machine_failure"]
READING_COLUMNS = [
    "reading_id",
    "machine_id",
    "product_id",
    "type",
    *SENSORS,
    "recorded_at",
    "machine_failure",
]


def readings(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "machine_readings")


def distinct_readings(df: DataFrame) -> DataFrame:
    """One row per reading id; repeated rows of the feed are exact copies."""
    return df.dropDuplicates(["reading_id"])


def is_training(df_col: str = "recorded_at"):
    return F.col(df_col) < F.lit(TRAIN_CUTOFF).cast("timestamp")


def complete_readings(df: DataFrame) -> DataFrame:
    """Distinct readings with every sensor present (NaN counts as missing)."""
    ok, _ = clean.clean_rows(distinct_readings(df))
    return ok


def profile_table(spark: SparkSession, root: str) -> DataFrame:
    """Rows, columns and missing cells of the raw readings."""
    return profile.profile_table(readings(spark, root))


def describe_features(spark: SparkSession, root: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of each sensor."""
    return profile.describe_features(readings(spark, root), SENSORS)


def group_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot statistics of each sensor per failure class."""
    return profile.group_distribution(readings(spark, root), SENSORS, "machine_failure")


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Count, share and class weights of each failure class."""
    return profile.class_balance(readings(spark, root), "machine_failure")


def feature_histogram(spark: SparkSession, root: str) -> DataFrame:
    """30-bin equal-width histogram of each sensor."""
    return profile.histogram(readings(spark, root), SENSORS, 30)


def _with_features(spark: SparkSession, root: str) -> DataFrame:
    return clean.machine_features(readings(spark, root))


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r of every pair of numeric machine features, pairwise complete."""
    return profile.correlation_matrix(_with_features(spark, root), CORRELATED)


def top_target_correlations(spark: SparkSession, root: str) -> DataFrame:
    """The three features most correlated with failure, by |r|."""
    corr = profile.correlation_matrix(_with_features(spark, root), CORRELATED)
    return profile.top_correlations(corr, "machine_failure", 3)


def outlier_report(spark: SparkSession, root: str) -> DataFrame:
    """Count and percent of each sensor's values outside the IQR fences."""
    return profile.outlier_report(readings(spark, root), SENSORS)


def machine_features(spark: SparkSession, root: str) -> DataFrame:
    """Power, overstrain and temperature difference of each reading."""
    return _with_features(spark, root).select("reading_id", *DERIVED)


def failure_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rule-based failure flags of each reading and their union."""
    return clean.failure_rules(readings(spark, root)).select("reading_id", "hdf", "pwf", "osf", "twf", "target")


def _training_categories(df: DataFrame) -> list[str]:
    return clean.fit_categories(df.filter(is_training()))


def one_hot_grade(spark: SparkSession, root: str) -> DataFrame:
    """0/1 column per machine grade seen in the training period."""
    df = readings(spark, root)
    cats = _training_categories(df)
    return clean.one_hot(df, cats).select("reading_id", *[f"type_{c}" for c in cats])


def ordinal_encode(spark: SparkSession, root: str) -> DataFrame:
    """Grade as an integer: a fixed L/M/H map and the rank of the sorted grades."""
    df = readings(spark, root)
    fixed = clean.ordinal_encode(df, mapping=clean.FIXED_GRADE_CODES, name="fixed_code")
    return clean.ordinal_encode(fixed, name="rank_code").select("reading_id", "fixed_code", "rank_code")


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """Eleven-value model input per reading with all sensors present."""
    df = readings(spark, root)
    return clean.assemble_features(df, _training_categories(df)).select("reading_id", "features")


def polynomial_features(spark: SparkSession, root: str) -> DataFrame:
    """Degree-2 monomials of the eight numeric features."""
    ok, _ = clean.clean_rows(readings(spark, root))
    feats = clean.machine_features(ok)
    return clean.polynomial_features(feats, [*SENSORS, *DERIVED], 2).select("reading_id", "poly")


def fit_training_scaler(df: DataFrame) -> dict[str, tuple[float, float]]:
    ok, _ = clean.clean_rows(df.filter(is_training()))
    return clean.fit_standard(ok, SENSORS)


def sensor_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per week and sensor, the largest gap between the distributions of the week and of the training readings.

    Readings are reduced to a count per distinct sensor value first, so what is
    sorted grows with the resolution of the sensors, not with the readings.
    """
    df = clean.sensors_to_null(distinct_readings(readings(spark, root)))
    week = F.when(~is_training(), F.to_date(F.date_trunc("week", "recorded_at")))
    cells = F.array(*[F.struct(F.lit(c).alias("sensor"), F.col(c).cast("double").alias("x")) for c in SENSORS])
    counts = stable(df.select(week.alias("week"), F.inline(cells)).groupBy("week", "sensor", "x").agg(F.count("*").alias("n")))
    later = counts.where("week IS NOT NULL")
    weeks = later.groupBy("week", "sensor").agg(
        F.sum("n").alias("readings"), (F.coalesce(F.sum(F.when(F.col("x").isNull(), F.col("n"))), F.lit(0)) / F.sum("n")).alias("missing")
    )
    trained = counts.where("week IS NULL AND x IS NOT NULL").select("sensor", "x", F.col("n").alias("trained"))
    both = trained.join(weeks.select("week", "sensor"), "sensor").withColumn("n", F.lit(0)).unionByName(
        later.where("x IS NOT NULL").withColumn("trained", F.lit(0))
    )
    points = both.groupBy("week", "sensor", "x").agg(F.sum("n").alias("n"), F.sum("trained").alias("trained"))
    group = Window.partitionBy("week", "sensor")
    share = lambda c: F.try_divide(F.sum(c).over(group.orderBy("x")), F.sum(c).over(group))
    gaps = points.withColumn("gap", F.abs(share("n") - share("trained"))).groupBy("week", "sensor").agg(F.max("gap").alias("drift"))
    return weeks.join(gaps, ["week", "sensor"], "left").select("week", "sensor", "readings", "missing", "drift")


# The same gaps in SQL, comparing the shares at every value of either side.
SENSOR_DRIFT_SQL = f"""
WITH d AS (SELECT DISTINCT ON (reading_id) * FROM machine_readings),
l AS ({" UNION ALL ".join(f"SELECT '{c}' AS sensor, recorded_at, CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END AS x FROM d" for c in SENSORS)}),
t AS (SELECT sensor, x, COUNT(*) AS c FROM l WHERE recorded_at < TIMESTAMPTZ '2024-05-01 00:00:00+00' AND x IS NOT NULL GROUP BY ALL),
w AS (SELECT sensor, date_trunc('week', recorded_at)::DATE AS week, x, COUNT(*) AS c FROM l
      WHERE recorded_at >= TIMESTAMPTZ '2024-05-01 00:00:00+00' GROUP BY ALL),
g AS (SELECT sensor, week, SUM(c)::BIGINT AS readings, COALESCE(SUM(c) FILTER (WHERE x IS NULL), 0) / SUM(c) AS missing FROM w GROUP BY ALL),
p AS (SELECT g.sensor, g.week, t.x FROM g JOIN t USING (sensor) UNION SELECT sensor, week, x FROM w WHERE x IS NOT NULL),
s AS (SELECT p.sensor, p.week,
             (SELECT SUM(c) FILTER (WHERE t.x <= p.x) / SUM(c) FROM t WHERE t.sensor = p.sensor) AS a,
             (SELECT SUM(c) FILTER (WHERE w.x <= p.x) / SUM(c) FROM w WHERE w.sensor = p.sensor AND w.week = p.week AND w.x IS NOT NULL) AS b
      FROM p)
SELECT week, sensor, readings, missing, (SELECT MAX(abs(a - b)) FROM s WHERE s.sensor = g.sensor AND s.week = g.week) AS drift FROM g
"""


def standard_scale(spark: SparkSession, root: str) -> DataFrame:
    """Sensors standardised with training mean and population std."""
    df = clean.sensors_to_null(readings(spark, root))
    return clean.standard_scale(df, fit_training_scaler(df)).select("reading_id", *SENSORS)


def replace_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Sensor values outside the IQR fences replaced with the column mean."""
    return clean.replace_outliers(readings(spark, root), SENSORS, "mean").select("reading_id", *SENSORS)


def dedupe_readings(spark: SparkSession, root: str) -> DataFrame:
    """One row per reading id from a feed that repeats rows."""
    return distinct_readings(readings(spark, root)).select(
        "reading_id", "machine_id", "recorded_at", "ingested_at", "machine_failure"
    )


def failure_pareto(spark: SparkSession, root: str) -> DataFrame:
    """Pareto table of the five failure flags."""
    return profile.failure_pareto(distinct_readings(readings(spark, root)), FLAGS)


def latest_records(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The newest ``n`` distinct readings by recording time."""
    return (
        distinct_readings(readings(spark, root))
        .orderBy(F.desc("recorded_at"), F.desc("reading_id"))
        .limit(n)
        .select("reading_id", "machine_id", "recorded_at")
    )


def setting_changes_of(df: DataFrame, last: int = 10) -> DataFrame:
    """First row and every grade change per machine; the latest ``last`` of them.

    Neighbouring rows are paired by an equi-join on (machine, position)
    rather than a ``lag`` window, so a machine with a large share of the
    readings does not land in one task; the final top-``last`` per machine
    is a window limit that Spark applies before the shuffle.
    """
    rows = distinct_readings(df).select("machine_id", "reading_id", "recorded_at", trim_ws("type").alias("grade"))
    ranked = number_rows(rows, ["machine_id"], ["recorded_at", "reading_id"], "_pos")
    prev = ranked.select("machine_id", (F.col("_pos") + 1).alias("_pos"), F.col("grade").alias("_prev"))
    paired = ranked.join(prev, ["machine_id", "_pos"], "left")
    changed = paired.filter((F.col("_pos") == 1) | ~F.col("grade").eqNullSafe(F.col("_prev")))
    w = Window.partitionBy("machine_id").orderBy(F.desc("recorded_at"), F.desc("reading_id"))
    return (
        changed.withColumn("_r", F.row_number().over(w))
        .filter(F.col("_r") <= last)
        .select("machine_id", "reading_id", "recorded_at", "grade")
    )


def setting_changes(spark: SparkSession, root: str) -> DataFrame:
    """Latest ten grade changes of each machine."""
    return setting_changes_of(readings(spark, root))


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """20% of each failure class held out as test, by hash of id and seed."""
    df = distinct_readings(readings(spark, root)).select("reading_id", "machine_failure")
    return sampling.stratified_split(df, "reading_id", "machine_failure", 0.2, 42).select("reading_id", "split")


def stratified_folds(spark: SparkSession, root: str) -> DataFrame:
    """Five folds that keep class shares."""
    df = distinct_readings(readings(spark, root)).select("reading_id", "machine_failure")
    return sampling.stratified_folds(df, "reading_id", "machine_failure", 5, 42).select("reading_id", "fold")


def bootstrap_jitter(spark: SparkSession, root: str) -> DataFrame:
    """Augmented readings: resampled, jittered, clipped, rounded and relabelled."""
    ok = complete_readings(readings(spark, root))
    return sampling.bootstrap_jitter(ok, "reading_id")


def union_sources(spark: SparkSession, root: str) -> DataFrame:
    """Real and augmented readings stacked with a source tag."""
    raw = readings(spark, root)
    augmented = sampling.bootstrap_jitter(complete_readings(raw), "reading_id")
    both = sampling.union_sources({"real": raw, "augmented": augmented})
    return both.select("source", "reading_id", "machine_failure")


def add_noise(spark: SparkSession, root: str) -> DataFrame:
    """Sensors multiplied by N(1, 0.075) noise, with two decoy columns."""
    df = clean.sensors_to_null(readings(spark, root))
    return sampling.add_noise(df, SENSORS, "reading_id", 0.075, extra=2).select(
        "reading_id", *SENSORS, "decoy_0", "decoy_1", "machine_failure"
    )


def ingest(df: DataFrame, out: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Clean raw readings into ``out``: clean table, quarantine and report.

    Returns the three stored tables read back. Exact repeats are kept; the
    report counts rows in and out, trimmed cells and rows quarantined for a
    missing sensor (n_in = n_out + dropped_na).

    The raw input is scanned once: every row is written with its quarantine
    flag as the partition (``rows/quarantined=false`` is the clean table,
    ``rows/quarantined=true`` the quarantine) and the number of cells that
    trimming changed. The report is then an aggregate over two narrow
    columns of the stored rows, not another pass over the raw table.
    """
    strings = [c for c in clean.STRING_COLUMNS if c in df.columns]
    stripped = sum((F.when(F.col(c).isNotNull() & (trim_ws(c) != F.col(c)), 1).otherwise(0) for c in strings), F.lit(0))
    good, bad = clean.clean_rows(df.withColumn("_stripped", stripped.cast("int")))
    good.withColumn("quarantined", F.lit(False)).unionByName(bad.withColumn("quarantined", F.lit(True))).write.mode(
        "errorifexists"
    ).partitionBy("quarantined").parquet(f"{out}/rows")
    spark = df.sparkSession
    # Partition values come back as text; the cast keeps the filters on the partition column, so they prune folders.
    rows = spark.read.parquet(f"{out}/rows").withColumn("quarantined", F.col("quarantined").cast("boolean"))
    rows.agg(
        F.count(F.lit(1)).alias("n_in"),
        F.count_if(~F.col("quarantined")).alias("n_out"),
        F.coalesce(F.sum("_stripped"), F.lit(0)).cast("long").alias("stripped_cells"),
        F.count_if(F.col("quarantined")).alias("dropped_na"),
    ).write.mode("errorifexists").parquet(f"{out}/report")
    return (
        rows.filter(~F.col("quarantined")).select(*READING_COLUMNS),
        rows.filter(F.col("quarantined")).select(*df.columns),
        spark.read.parquet(f"{out}/report"),
    )


def ingest_machine_readings(spark: SparkSession, root: str) -> DataFrame:
    """Read readings with the declared schema, clean, quarantine and store them."""
    stored, _, report = ingest(readings(spark, root), run_dir(spark, "ingest_readings"))
    r = report.first()
    log.info("%s", f"n_in={r['n_in']} n_out={r['n_out']} stripped_cells={r['stripped_cells']} dropped_na={r['dropped_na']}")
    return stored


def sensor_view(df: DataFrame) -> DataFrame:
    """NaN-free sensor columns of the raw readings."""
    return df.withColumns({c: nan_to_null(c) for c in SENSORS})


# Statements of some results in SQL over the raw tables, as views named by table.
CLASS_BALANCE_SQL = """
WITH c AS (SELECT machine_failure, COUNT(*) AS count FROM machine_readings GROUP BY machine_failure),
t AS (SELECT SUM(count) AS total,
             SUM(CASE WHEN machine_failure = 0 THEN count ELSE 0 END) AS neg,
             SUM(CASE WHEN machine_failure = 1 THEN count ELSE 0 END) AS pos FROM c)
SELECT machine_failure, count, count / total AS share, total / (2.0 * count) AS balanced_weight,
       CASE WHEN machine_failure = 1 THEN neg / GREATEST(pos, 1) ELSE 1.0 END AS ratio_weight,
       1 - count / total AS complement_weight
FROM c, t
"""

SETTING_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT ON (reading_id) reading_id, machine_id, recorded_at,
                  regexp_replace(type, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g') AS grade
           FROM machine_readings),
o AS (SELECT *, LAG(grade) OVER (PARTITION BY machine_id ORDER BY recorded_at, reading_id) AS prev,
             ROW_NUMBER() OVER (PARTITION BY machine_id ORDER BY recorded_at, reading_id) AS pos FROM d),
k AS (SELECT * FROM o WHERE pos = 1 OR grade IS DISTINCT FROM prev),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY machine_id ORDER BY recorded_at DESC, reading_id DESC) AS back FROM k)
SELECT machine_id, reading_id, recorded_at, grade FROM r WHERE back <= 10
"""

LATEST_RECORDS_SQL = """
SELECT DISTINCT reading_id, machine_id, recorded_at FROM machine_readings
ORDER BY recorded_at DESC, reading_id DESC LIMIT 10
"""

# Results of the feature, rule, de-duplication, profile and Pareto jobs, in SQL over the raw table.
MACHINE_FEATURES_SQL = """
WITH r AS (SELECT reading_id, CASE WHEN isnan(torque_nm) THEN NULL ELSE torque_nm END AS t, rotational_speed_rpm AS rpm, tool_wear_min AS wear,
                  CASE WHEN isnan(air_temp_k) THEN NULL ELSE air_temp_k END AS air, CASE WHEN isnan(process_temp_k) THEN NULL ELSE process_temp_k END AS proc
           FROM machine_readings)
SELECT reading_id, t * rpm * 2 * pi() / 60 AS power_w, wear * t AS overstrain, proc - air AS temp_diff_k FROM r
"""

FAILURE_RULES_SQL = """
WITH r AS (SELECT reading_id, regexp_replace(type, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g') AS g,
                  CASE WHEN isnan(torque_nm) THEN NULL ELSE torque_nm END * rotational_speed_rpm * 2 * pi() / 60 AS power,
                  tool_wear_min * CASE WHEN isnan(torque_nm) THEN NULL ELSE torque_nm END AS strain,
                  CASE WHEN isnan(process_temp_k) THEN NULL ELSE process_temp_k END - CASE WHEN isnan(air_temp_k) THEN NULL ELSE air_temp_k END AS td,
                  rotational_speed_rpm AS rpm, tool_wear_min AS wear
           FROM machine_readings),
f AS (SELECT reading_id,
             CASE WHEN td IS NULL OR rpm IS NULL THEN NULL WHEN td < 8.6 AND rpm < 1380 THEN 1 ELSE 0 END AS hdf,
             CASE WHEN power IS NULL THEN NULL WHEN power < 3500 OR power > 9000 THEN 1 ELSE 0 END AS pwf,
             CASE WHEN strain IS NULL THEN NULL
                  WHEN strain > CASE g WHEN 'L' THEN 11000 WHEN 'M' THEN 12000 WHEN 'H' THEN 13000 ELSE 12000 END THEN 1 ELSE 0 END AS osf,
             CASE WHEN wear IS NULL THEN NULL WHEN wear >= 220 THEN 1 ELSE 0 END AS twf
      FROM r)
SELECT reading_id, hdf, pwf, osf, twf,
       CASE WHEN hdf = 1 OR pwf = 1 OR osf = 1 OR twf = 1 THEN 1
            WHEN hdf IS NULL OR pwf IS NULL OR osf IS NULL OR twf IS NULL THEN NULL ELSE 0 END AS target
FROM f
"""

DEDUPE_READINGS_SQL = """
SELECT DISTINCT ON (reading_id) reading_id, machine_id, recorded_at, ingested_at, machine_failure FROM machine_readings
"""

DESCRIBE_FEATURES_SQL = """
WITH v AS (
  SELECT 'air_temp_k' AS feature, CASE WHEN isnan(air_temp_k) THEN NULL ELSE air_temp_k END AS x FROM machine_readings
  UNION ALL SELECT 'process_temp_k', CASE WHEN isnan(process_temp_k) THEN NULL ELSE process_temp_k END FROM machine_readings
  UNION ALL SELECT 'rotational_speed_rpm', rotational_speed_rpm::DOUBLE FROM machine_readings
  UNION ALL SELECT 'torque_nm', CASE WHEN isnan(torque_nm) THEN NULL ELSE torque_nm END FROM machine_readings
  UNION ALL SELECT 'tool_wear_min', tool_wear_min::DOUBLE FROM machine_readings)
SELECT feature, COUNT(x) AS count, AVG(x) AS mean, STDDEV_SAMP(x) AS std, MIN(x) AS min,
       QUANTILE_CONT(x, 0.25) AS p25, QUANTILE_CONT(x, 0.5) AS p50, QUANTILE_CONT(x, 0.75) AS p75, MAX(x) AS max
FROM v WHERE x IS NOT NULL GROUP BY feature
"""

FAILURE_PARETO_SQL = """
WITH d AS (SELECT DISTINCT ON (reading_id) * FROM machine_readings),
c AS (SELECT 'twf' AS failure, COUNT(*) FILTER (WHERE twf = 1) AS count FROM d
      UNION ALL SELECT 'hdf', COUNT(*) FILTER (WHERE hdf = 1) FROM d
      UNION ALL SELECT 'pwf', COUNT(*) FILTER (WHERE pwf = 1) FROM d
      UNION ALL SELECT 'osf', COUNT(*) FILTER (WHERE osf = 1) FROM d
      UNION ALL SELECT 'rnf', COUNT(*) FILTER (WHERE rnf = 1) FROM d),
p AS (SELECT failure, count, COALESCE(100.0 * count / NULLIF(SUM(count) OVER (), 0), 0.0) AS pct FROM c),
q AS (SELECT *, SUM(pct) OVER (ORDER BY count DESC, failure ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_pct FROM p)
SELECT failure, count::BIGINT AS count, pct, cum_pct,
       COALESCE(LAG(cum_pct) OVER (ORDER BY count DESC, failure) < 80, true) AS vital
FROM q
"""

OUTLIER_REPORT_SQL = """
WITH v AS (
  SELECT 'air_temp_k' AS feature, CASE WHEN isnan(air_temp_k) THEN NULL ELSE air_temp_k END AS x FROM machine_readings
  UNION ALL SELECT 'process_temp_k', CASE WHEN isnan(process_temp_k) THEN NULL ELSE process_temp_k END FROM machine_readings
  UNION ALL SELECT 'rotational_speed_rpm', rotational_speed_rpm::DOUBLE FROM machine_readings
  UNION ALL SELECT 'torque_nm', CASE WHEN isnan(torque_nm) THEN NULL ELSE torque_nm END FROM machine_readings
  UNION ALL SELECT 'tool_wear_min', tool_wear_min::DOUBLE FROM machine_readings),
q AS (SELECT feature, QUANTILE_CONT(x, 0.25) AS p25, QUANTILE_CONT(x, 0.75) AS p75, COUNT(x) AS n FROM v GROUP BY feature),
f AS (SELECT feature, n, p25 - 1.5 * (p75 - p25) AS lo, p75 + 1.5 * (p75 - p25) AS hi FROM q)
SELECT f.feature, COUNT(*) FILTER (WHERE v.x < f.lo OR v.x > f.hi) AS n_outliers,
       ROUND(100.0 * COUNT(*) FILTER (WHERE v.x < f.lo OR v.x > f.hi) / f.n, 2) AS pct, f.lo AS lo_fence, f.hi AS hi_fence
FROM f JOIN v ON v.feature = f.feature WHERE v.x IS NOT NULL GROUP BY f.feature, f.n, f.lo, f.hi
"""

PROFILE_TABLE_SQL = """
SELECT COUNT(*) AS n_rows, 18 AS n_cols,
       (COUNT(*) FILTER (WHERE reading_id IS NULL) + COUNT(*) FILTER (WHERE machine_id IS NULL)
        + COUNT(*) FILTER (WHERE product_id IS NULL) + COUNT(*) FILTER (WHERE type IS NULL)
        + COUNT(*) FILTER (WHERE air_temp_k IS NULL OR isnan(air_temp_k))
        + COUNT(*) FILTER (WHERE process_temp_k IS NULL OR isnan(process_temp_k))
        + COUNT(*) FILTER (WHERE rotational_speed_rpm IS NULL) + COUNT(*) FILTER (WHERE torque_nm IS NULL OR isnan(torque_nm))
        + COUNT(*) FILTER (WHERE tool_wear_min IS NULL) + COUNT(*) FILTER (WHERE recorded_at IS NULL)
        + COUNT(*) FILTER (WHERE ingested_at IS NULL) + COUNT(*) FILTER (WHERE machine_failure IS NULL)
        + COUNT(*) FILTER (WHERE twf IS NULL) + COUNT(*) FILTER (WHERE hdf IS NULL) + COUNT(*) FILTER (WHERE pwf IS NULL)
        + COUNT(*) FILTER (WHERE osf IS NULL) + COUNT(*) FILTER (WHERE rnf IS NULL)
        + COUNT(*) FILTER (WHERE failure_type IS NULL))::BIGINT AS missing_cells
FROM machine_readings
"""


def _nan_free(c: str) -> str:
    return f"CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END"


_FEATURE_ROWS = f"""
WITH f AS (
  SELECT {_nan_free("air_temp_k")} AS air_temp_k, {_nan_free("process_temp_k")} AS process_temp_k,
         rotational_speed_rpm::DOUBLE AS rotational_speed_rpm, {_nan_free("torque_nm")} AS torque_nm,
         tool_wear_min::DOUBLE AS tool_wear_min,
         {_nan_free("torque_nm")} * rotational_speed_rpm * 2 * pi() / 60 AS power_w,
         tool_wear_min * {_nan_free("torque_nm")} AS overstrain,
         {_nan_free("process_temp_k")} - {_nan_free("air_temp_k")} AS temp_diff_k,
         machine_failure::DOUBLE AS machine_failure
  FROM machine_readings)
"""

# Pearson r of every ordered pair of features on the rows where both are present.
CORRELATION_MATRIX_SQL = _FEATURE_ROWS + "\n UNION ALL ".join(
    f"SELECT '{a}' AS a, '{b}' AS b, CASE WHEN VAR_POP({a}) > 0 AND VAR_POP({b}) > 0 THEN CORR({a}, {b}) END AS r, COUNT(*) AS n "
    f"FROM f WHERE {a} IS NOT NULL AND {b} IS NOT NULL"
    for a in CORRELATED
    for b in CORRELATED
)

TOP_TARGET_CORRELATIONS_SQL = f"""
SELECT feature, r, rank FROM (
  SELECT a AS feature, r, ROW_NUMBER() OVER (ORDER BY abs(r) DESC NULLS LAST, a)::INT AS rank
  FROM ({CORRELATION_MATRIX_SQL}) WHERE b = 'machine_failure' AND a <> 'machine_failure')
WHERE rank <= 3
"""

_SENSOR_VALUES = "\n  UNION ALL ".join(
    f"SELECT machine_failure, '{c}' AS feature, {_nan_free(c)} AS x FROM machine_readings" for c in SENSORS
)

GROUP_DISTRIBUTION_SQL = f"""
WITH v AS ({_SENSOR_VALUES}),
q AS (SELECT machine_failure, feature, AVG(x) AS mean, QUANTILE_CONT(x, 0.25) AS p25, QUANTILE_CONT(x, 0.5) AS p50,
             QUANTILE_CONT(x, 0.75) AS p75
      FROM v WHERE x IS NOT NULL GROUP BY ALL),
b AS (SELECT *, p25 - 1.5 * (p75 - p25) AS lo, p75 + 1.5 * (p75 - p25) AS hi FROM q)
SELECT b.machine_failure, b.feature, b.mean, b.p25, b.p50, b.p75,
       MIN(v.x) FILTER (WHERE v.x >= b.lo) AS whisker_lo, MAX(v.x) FILTER (WHERE v.x <= b.hi) AS whisker_hi,
       COUNT(*) FILTER (WHERE v.x < b.lo OR v.x > b.hi) AS n_outliers
FROM b JOIN v ON v.machine_failure = b.machine_failure AND v.feature = b.feature AND v.x IS NOT NULL
GROUP BY b.machine_failure, b.feature, b.mean, b.p25, b.p50, b.p75
"""

FEATURE_HISTOGRAM_SQL = f"""
WITH v AS ({_SENSOR_VALUES}),
r AS (SELECT feature, MIN(x) AS mn, MAX(x) AS mx, (MAX(x) - MIN(x)) / 30.0 AS w FROM v WHERE x IS NOT NULL GROUP BY feature),
c AS (SELECT v.feature, CASE WHEN r.mx = r.mn THEN 0 ELSE least(floor((v.x - r.mn) / r.w)::INT, 29) END AS bin, COUNT(*) AS n
      FROM v JOIN r USING (feature) WHERE v.x IS NOT NULL GROUP BY ALL),
g AS (SELECT feature, mn, w, range AS bin FROM r, range(0, 30))
SELECT g.feature, g.bin::INT AS bin, g.mn + g.bin * g.w AS lo, g.mn + (g.bin + 1) * g.w AS hi, COALESCE(c.n, 0)::BIGINT AS count
FROM g LEFT JOIN c ON c.feature = g.feature AND c.bin = g.bin
"""

STANDARD_SCALE_SQL = f"""
WITH v AS (SELECT reading_id, recorded_at, {", ".join(f"{_nan_free(c)} AS {c}" for c in SENSORS)} FROM machine_readings),
s AS (SELECT {", ".join(f"AVG({c}) AS m_{c}, CASE WHEN STDDEV_POP({c}) = 0 THEN 1 ELSE STDDEV_POP({c}) END AS s_{c}" for c in SENSORS)}
      FROM v WHERE recorded_at < TIMESTAMPTZ '2024-05-01 00:00:00+00' AND {" AND ".join(f"{c} IS NOT NULL" for c in SENSORS)})
SELECT reading_id, {", ".join(f"({c} - m_{c}) / s_{c} AS {c}" for c in SENSORS)} FROM v, s
"""

_GRADE = "regexp_replace(type, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')"

ONE_HOT_GRADE_SQL = f"""
SELECT reading_id, COALESCE(({_GRADE}) = 'H', false)::INT AS type_H, COALESCE(({_GRADE}) = 'L', false)::INT AS type_L,
       COALESCE(({_GRADE}) = 'M', false)::INT AS type_M
FROM machine_readings
"""

ORDINAL_ENCODE_SQL = f"""
WITH r AS (SELECT reading_id, {_GRADE} AS g FROM machine_readings),
k AS (SELECT g, (ROW_NUMBER() OVER (ORDER BY g) - 1)::INT AS rank_code FROM (SELECT DISTINCT g FROM r WHERE g IS NOT NULL))
SELECT r.reading_id, (CASE r.g WHEN 'L' THEN 0 WHEN 'M' THEN 1 WHEN 'H' THEN 2 END)::INT AS fixed_code, k.rank_code
FROM r LEFT JOIN k ON r.g = k.g
"""

REPLACE_OUTLIERS_SQL = f"""
WITH v AS (SELECT reading_id, {", ".join(f"{_nan_free(c)} AS {c}" for c in SENSORS)} FROM machine_readings),
s AS (SELECT {", ".join(f"QUANTILE_CONT({c}, 0.25) AS a_{c}, QUANTILE_CONT({c}, 0.75) AS b_{c}, AVG({c}) AS m_{c}" for c in SENSORS)} FROM v)
SELECT reading_id, {", ".join(
    f"CASE WHEN {c} < a_{c} - 1.5 * (b_{c} - a_{c}) OR {c} > b_{c} + 1.5 * (b_{c} - a_{c}) THEN m_{c} ELSE {c} END AS {c}"
    for c in SENSORS)}
FROM v, s
"""

_INPUTS = [*SENSORS, *DERIVED]

POLYNOMIAL_FEATURES_SQL = f"""
WITH f AS (
  SELECT reading_id, {_nan_free("air_temp_k")} AS air_temp_k, {_nan_free("process_temp_k")} AS process_temp_k,
         rotational_speed_rpm::DOUBLE AS rotational_speed_rpm, {_nan_free("torque_nm")} AS torque_nm,
         tool_wear_min::DOUBLE AS tool_wear_min,
         {_nan_free("torque_nm")} * rotational_speed_rpm * 2 * pi() / 60 AS power_w,
         tool_wear_min * {_nan_free("torque_nm")} AS overstrain,
         {_nan_free("process_temp_k")} - {_nan_free("air_temp_k")} AS temp_diff_k
  FROM machine_readings),
x AS (SELECT reading_id, [{", ".join(_INPUTS)}] AS x FROM f WHERE {" AND ".join(f"{c} IS NOT NULL" for c in _INPUTS)})
SELECT reading_id, x || [{", ".join(f"x[{i + 1}] * x[{j + 1}]" for i in range(8) for j in range(i, 8))}] AS poly FROM x
"""

INGEST_MACHINE_READINGS_SQL = f"""
SELECT reading_id, machine_id, regexp_replace(product_id, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g') AS product_id, {_GRADE} AS type,
       air_temp_k, process_temp_k, rotational_speed_rpm, torque_nm, tool_wear_min, recorded_at, machine_failure
FROM machine_readings
WHERE air_temp_k IS NOT NULL AND NOT isnan(air_temp_k) AND process_temp_k IS NOT NULL AND NOT isnan(process_temp_k)
  AND rotational_speed_rpm IS NOT NULL AND torque_nm IS NOT NULL AND NOT isnan(torque_nm) AND tool_wear_min IS NOT NULL
"""

ASSEMBLE_FEATURES_SQL = f"""
WITH f AS (
  SELECT reading_id, {_GRADE} AS g, {_nan_free("air_temp_k")} AS air_temp_k, {_nan_free("process_temp_k")} AS process_temp_k,
         rotational_speed_rpm::DOUBLE AS rotational_speed_rpm, {_nan_free("torque_nm")} AS torque_nm,
         tool_wear_min::DOUBLE AS tool_wear_min
  FROM machine_readings)
SELECT reading_id,
       [air_temp_k, process_temp_k, rotational_speed_rpm, torque_nm, tool_wear_min, torque_nm * rotational_speed_rpm * 2 * pi() / 60,
        tool_wear_min * torque_nm, process_temp_k - air_temp_k, COALESCE(g = 'H', false)::DOUBLE, COALESCE(g = 'L', false)::DOUBLE,
        COALESCE(g = 'M', false)::DOUBLE] AS features
FROM f WHERE {" AND ".join(f"{c} IS NOT NULL" for c in SENSORS)}
"""
