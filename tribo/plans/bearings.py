"""Bearing vibration jobs: raw file lines to labelled per-snapshot features.

Every function named after a job takes ``(spark, root)``, where ``root`` is
the folder holding the raw tables, and returns a DataFrame.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tribo.functions.ordinal import number_rows, trailing_lists
from tribo.operators import selection, series, signal
from tribo.session import lookup, run_dir
from tribo.sources import snapshots
from tribo.sources.tables import load


VIBRATION = ["h_rms", "h_kurt", "h_skew", "h_crest", "v_rms", "v_kurt", "v_skew", "v_crest"]
FEATURES = [*VIBRATION, "temp_mean", "energy", "health_idx", "rms_ratio"]
FEATURE_COLUMNS = [
    "unit",
    "step",
    "split",
    *FEATURES,
    "threshold",
    "label",
    "rul",
    "rul_pct",
]


def readable_snapshots(acc_lines: DataFrame, temp_lines: DataFrame) -> DataFrame:
    """Readable snapshots with wide channel statistics and the raw temperature mean."""
    wide = signal.snapshot_features_wide(acc_lines)
    with_temp = snapshots.attach_temperature(wide, temp_lines)
    return with_temp.filter("ok").drop("ok")


def feature_rows(acc_lines: DataFrame, temp_lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """One labelled feature row per readable snapshot of the listed units."""
    listed = series.assign_split(readable_snapshots(acc_lines, temp_lines), manifest)
    filled = series.interpolate_gaps(listed, ["temp_mean"])
    derived = signal.vibration_features(filled)
    labelled = series.degradation_labels(derived)
    return series.remaining_life(labelled).select(*FEATURE_COLUMNS)


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return load(spark, root, "acc_lines"), load(spark, root, "temp_lines"), load(spark, root, "unit_manifest")


def _features(spark: SparkSession, root: str) -> DataFrame:
    return feature_rows(*_inputs(spark, root))


def read_vibration_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Parse raw acceleration lines into long sample rows, flagging unreadable files."""
    return snapshots.read_snapshots(load(spark, root, "acc_lines"))


def snapshot_features(spark: SparkSession, root: str) -> DataFrame:
    """RMS, kurtosis, skewness and crest factor per snapshot and channel."""
    return signal.snapshot_features(load(spark, root, "acc_lines"))


def attach_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Mean of the same-numbered temperature file for every acceleration file."""
    acc = load(spark, root, "acc_lines")
    files = acc.select("unit", "file_name").distinct()
    return snapshots.attach_temperature(files, load(spark, root, "temp_lines")).select(
        "unit", "file_name", "temp_mean"
    )


def assign_split(spark: SparkSession, root: str) -> DataFrame:
    """Split of every recorded unit that the manifest lists."""
    units = load(spark, root, "acc_lines").select("unit").distinct()
    return series.assign_split(units, load(spark, root, "unit_manifest"))


def interpolate_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Readable snapshots with missing temperatures filled linearly within the unit."""
    acc, temp, _ = _inputs(spark, root)
    rows = readable_snapshots(acc, temp).select("unit", "step", "temp_mean")
    return series.interpolate_gaps(rows, ["temp_mean"])


def _h_channel(spark: SparkSession, root: str) -> DataFrame:
    return signal.snapshot_features(load(spark, root, "acc_lines")).filter(F.col("channel") == "h")


def degradation_labels(spark: SparkSession, root: str) -> DataFrame:
    """Degraded flag per snapshot against 2.5 x the mean RMS of the unit's first ten."""
    rows = _h_channel(spark, root).select("unit", "step", "rms")
    return series.degradation_labels(rows, value="rms").select("unit", "step", "threshold", "label")


def remaining_life(spark: SparkSession, root: str) -> DataFrame:
    """Remaining life of each readable snapshot as rows left in its unit."""
    rows = _h_channel(spark, root).select("unit", "step")
    return series.remaining_life(rows).select("unit", "step", "rul", "rul_pct")


def rms_trend(spark: SparkSession, root: str, window: int = 10) -> DataFrame:
    """Least-squares slope of horizontal RMS over each snapshot's trailing ``window`` readable snapshots.

    A rising slope warns of wear before the RMS crosses the degradation
    threshold. x is the snapshot's position in its unit; ``n`` is the number
    of snapshots in the window (fewer at the start of a unit; the slope is
    NULL below two). Each row is copied to the ``window`` windows it belongs
    to and the windows are grouped by (unit, end position), so a unit with
    very many snapshots spreads over many tasks instead of one window task.
    """
    rows = _h_channel(spark, root).select("unit", "step", "rms")
    ranked = number_rows(rows, ["unit"], ["step"], "pos")
    copies = ranked.withColumn("end_pos", F.explode(F.sequence(F.col("pos"), F.col("pos") + F.lit(window - 1))))
    windows = copies.groupBy("unit", "end_pos").agg(
        F.regr_slope("rms", F.col("pos").cast("double")).alias("slope"), F.count(F.lit(1)).alias("n")
    )
    ends = ranked.select("unit", F.col("pos").alias("end_pos"), "step")
    return windows.join(ends, ["unit", "end_pos"]).select("unit", "step", "slope", "n")


ALARM_LEVELS = [1.5, 2.0, 2.5, 3.0, 4.0]


def alarm_level_backtest(spark: SparkSession, root: str, levels=ALARM_LEVELS) -> DataFrame:
    """Per alarm level, how early it would have warned of each bearing's end of life, and how often falsely.

    A snapshot is in alarm if its horizontal RMS exceeds ``level`` times the mean
    of the unit's first ten; an alarm is an unbroken run of such snapshots. A
    unit's last snapshot is its end of life: an alarm that includes it has
    warned, all others were false.
    """
    rows = _h_channel(spark, root).select("unit", "step", "rms")
    pairs = trailing_lists(rows, F.col("rms"), 1, "unit", "step", "pair")
    base = pairs.where("_pos <= 10").groupBy("unit").agg(F.avg("rms").alias("base"))
    table = spark.createDataFrame([(float(level),) for level in levels], "level double")
    judged = pairs.join(lookup(base), "unit").withColumn("level", F.explode(F.array(*map(F.lit, map(float, levels))))).withColumns(
        {"now": F.col("rms") > F.col("level") * F.col("base"), "before": (F.col("_pos") > 1) & (F.get("pair", F.lit(0)) > F.col("level") * F.col("base"))}
    )
    units = judged.groupBy("level", "unit").agg(
        F.max_by("now", "_pos").alias("warned"),
        (F.max("step") - F.max(F.when(F.col("now") & ~F.col("before"), F.col("step")))).alias("lead"),
        F.count_if(F.col("before") & ~F.col("now")).alias("ended"),
    )
    found = units.groupBy("level").agg(
        F.count("*").alias("units"), F.count_if("warned").alias("warned"), F.avg(F.when(F.col("warned"), F.col("lead"))).alias("mean_lead"),
        F.sum("ended").alias("false_alarms"),
    )
    return table.join(found, "level", "left").fillna(0, ["units", "warned", "false_alarms"])


def pivot_series(spark: SparkSession, root: str) -> DataFrame:
    """Step x unit matrix of mean horizontal RMS, one column per unit."""
    return series.pivot_series(_h_channel(spark, root).select("unit", "step", "rms"))


def group_folds(spark: SparkSession, root: str) -> DataFrame:
    """Units with readable snapshots dealt into min(3, units) folds."""
    return series.group_folds(_h_channel(spark, root).select("unit"))


def lookback_sequences(spark: SparkSession, root: str) -> DataFrame:
    """30-row windows of bearing features with the next row's remaining life as target."""
    return series.lookback_sequences(
        _features(spark, root), ["h_rms", "h_kurt", "v_rms", "v_kurt", "temp_mean"], "rul", 30
    )


def unit_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per bearing: snapshot count, last step, degraded percent and RUL range."""
    return series.unit_summary(_features(spark, root))


def split_summary(spark: SparkSession, root: str) -> DataFrame:
    """Units, rows and degraded percent per split and overall."""
    return series.split_summary(_features(spark, root))


def vif(spark: SparkSession, root: str) -> DataFrame:
    """VIF and band of each of the twelve bearing features."""
    return selection.vif(_features(spark, root), FEATURES)


def select_by_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Features left after pruning pairs correlated above 0.95, on train rows."""
    train = _features(spark, root).filter(F.col("split") == "train")
    return selection.select_by_correlation(train, FEATURES, "label")


def select_by_vif(spark: SparkSession, root: str) -> DataFrame:
    """Features with VIF below 10, or correlation pruning when no VIF is finite."""
    feats = _features(spark, root)
    return selection.select_by_vif(feats, FEATURES, "label", train=feats.filter(F.col("split") == "train"))


def bearing_feature_build(spark: SparkSession, root: str) -> DataFrame:
    """Build, store and summarise the labelled bearing feature table.

    Writes the features partitioned by split (so later jobs prune to the
    split they need), the VIF table and the selected feature list into a new
    run folder, prints the per-split summary, and returns the stored
    features read back from storage.
    """
    out = run_dir(spark, "bearing_features")
    feats = _features(spark, root)
    feats.write.mode("errorifexists").partitionBy("split").parquet(f"{out}/features")
    stored = spark.read.parquet(f"{out}/features").select(*FEATURE_COLUMNS)
    selection.vif(stored, FEATURES).write.mode("errorifexists").parquet(f"{out}/vif")
    train = stored.filter(F.col("split") == "train")
    selection.select_by_vif(stored, FEATURES, "label", train=train).write.mode("errorifexists").parquet(
        f"{out}/selected"
    )
    series.split_summary(stored).orderBy(F.col("split").asc_nulls_last()).show(truncate=False)
    return stored


# Results of the raw-file jobs in SQL over the line tables: parsed samples, snapshot
# statistics, labels, remaining life, splits and attached temperatures.
_SNAPSHOT_ROWS = """
WITH p AS (SELECT unit, file_name, line_no, line, string_split(line, ',') AS f, COALESCE(len(string_split(line, ',')), 0) AS n
           FROM acc_lines),
q AS (SELECT *, TRY_CAST(CASE WHEN n = 2 THEN f[1] WHEN n >= 6 THEN f[n - 1] END AS DOUBLE) AS h,
                TRY_CAST(CASE WHEN n = 2 THEN f[2] WHEN n >= 6 THEN f[n] END AS DOUBLE) AS v FROM p),
files AS (SELECT unit, file_name,
                 bool_and(COALESCE(line IS NOT NULL AND (n = 2 OR n >= 6) AND h IS NOT NULL AND v IS NOT NULL, false))
                 AND MIN(n) = MAX(n) AS ok
          FROM q GROUP BY unit, file_name),
numbered AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY unit ORDER BY file_name)::INT AS step FROM files),
snap AS (SELECT q.unit, numbered.step, q.file_name, q.line_no, true AS ok, q.h AS h_acc, q.v AS v_acc
         FROM q JOIN numbered ON q.unit = numbered.unit AND q.file_name = numbered.file_name WHERE numbered.ok
         UNION ALL
         SELECT unit, step, file_name, NULL::INT, false, NULL::DOUBLE, NULL::DOUBLE FROM numbered WHERE NOT ok),
ch AS (SELECT unit, step, 'h' AS channel, h_acc AS x FROM snap WHERE ok
       UNION ALL SELECT unit, step, 'v', v_acc FROM snap WHERE ok),
mu AS (SELECT unit, step, channel, AVG(x) AS m FROM ch GROUP BY ALL),
mom AS (SELECT ch.unit, ch.step, ch.channel, SQRT(AVG(x * x)) AS rms, AVG(power(x - m, 2)) AS m2, AVG(power(x - m, 3)) AS m3,
               AVG(power(x - m, 4)) AS m4, MAX(abs(x)) AS peak
        FROM ch JOIN mu ON ch.unit = mu.unit AND ch.step = mu.step AND ch.channel = mu.channel GROUP BY ALL),
feat AS (SELECT unit, step, channel, rms, CASE WHEN m2 > 0 THEN m4 / (m2 * m2) END AS kurt,
                CASE WHEN m2 > 0 THEN m3 / power(m2, 1.5) END AS skew, peak / (rms + 1e-10) AS crest FROM mom)
"""

READ_VIBRATION_SNAPSHOTS_SQL = _SNAPSHOT_ROWS + "SELECT * FROM snap"

SNAPSHOT_FEATURES_SQL = _SNAPSHOT_ROWS + "SELECT * FROM feat"

DEGRADATION_LABELS_SQL = _SNAPSHOT_ROWS + """,
r AS (SELECT unit, step, rms, ROW_NUMBER() OVER (PARTITION BY unit ORDER BY step) AS i FROM feat WHERE channel = 'h'),
t AS (SELECT unit, 2.5 * AVG(rms) FILTER (WHERE i <= 10) AS threshold FROM r GROUP BY unit)
SELECT r.unit, r.step, t.threshold, (r.rms > t.threshold)::INT AS label FROM r JOIN t ON r.unit = t.unit
"""

REMAINING_LIFE_SQL = _SNAPSHOT_ROWS + """,
r AS (SELECT unit, step, COUNT(*) OVER (PARTITION BY unit) AS rows FROM feat WHERE channel = 'h')
SELECT unit, step, (rows - step)::INT AS rul, greatest(least((rows - step) / rows, 1.0), 0.0) AS rul_pct FROM r
"""

ASSIGN_SPLIT_SQL = """
SELECT DISTINCT a.unit, m.split FROM acc_lines a JOIN unit_manifest m ON a.unit = m.unit
"""

ATTACH_TEMPERATURE_SQL = """
WITH t AS (SELECT unit, regexp_extract(file_name, '(\\d+)', 1)::INT AS file_no, string_split(line, ',') AS f,
                  len(string_split(line, ',')) AS n FROM temp_lines),
v AS (SELECT unit, file_no, TRY_CAST(CASE WHEN n = 2 THEN f[1] WHEN n >= 6 THEN f[n - 1] END AS DOUBLE) AS x FROM t),
m AS (SELECT unit, file_no, CASE WHEN COUNT(*) = COUNT(x) THEN AVG(x) END AS temp_mean FROM v GROUP BY ALL),
a AS (SELECT DISTINCT unit, file_name, regexp_extract(file_name, '(\\d+)', 1)::INT AS file_no FROM acc_lines)
SELECT a.unit, a.file_name, m.temp_mean FROM a LEFT JOIN m ON a.unit = m.unit AND a.file_no = m.file_no
"""

_TEMPERATURE_ROWS = """,
tv AS (SELECT unit, regexp_extract(file_name, '(\\d+)', 1)::INT AS file_no, string_split(line, ',') AS f,
              len(string_split(line, ',')) AS n FROM temp_lines),
tx AS (SELECT unit, file_no, TRY_CAST(CASE WHEN n = 2 THEN f[1] WHEN n >= 6 THEN f[n - 1] END AS DOUBLE) AS x FROM tv),
tm AS (SELECT unit, file_no, CASE WHEN COUNT(*) = COUNT(x) THEN AVG(x) END AS temp_mean FROM tx GROUP BY ALL),
rows_ AS (SELECT k.unit, k.step, tm.temp_mean, ROW_NUMBER() OVER (PARTITION BY k.unit ORDER BY k.step) AS i
          FROM numbered k LEFT JOIN tm ON k.unit = tm.unit AND regexp_extract(k.file_name, '(\\d+)', 1)::INT = tm.file_no
          WHERE k.ok AND {units}),
nb AS (SELECT *,
              last_value(CASE WHEN temp_mean IS NOT NULL THEN i END IGNORE NULLS) OVER back AS i0,
              last_value(temp_mean IGNORE NULLS) OVER back AS v0,
              first_value(CASE WHEN temp_mean IS NOT NULL THEN i END IGNORE NULLS) OVER ahead AS i1,
              first_value(temp_mean IGNORE NULLS) OVER ahead AS v1
       FROM rows_
       WINDOW back AS (PARTITION BY unit ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
              ahead AS (PARTITION BY unit ORDER BY i ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
filled AS (SELECT unit, step, CASE WHEN temp_mean IS NOT NULL THEN temp_mean
                                   WHEN i0 IS NOT NULL AND i1 IS NOT NULL THEN v0 + (v1 - v0) * (i - i0) / (i1 - i0)
                                   WHEN i0 IS NOT NULL THEN v0 WHEN i1 IS NOT NULL THEN v1 END AS t FROM nb),
interp AS (SELECT unit, step, COALESCE(t, (SELECT MEDIAN(t) FROM filled), 0.0) AS temp_mean FROM filled)
"""

INTERPOLATE_GAPS_SQL = _SNAPSHOT_ROWS + _TEMPERATURE_ROWS.format(units="true") + "SELECT * FROM interp"

BEARING_FEATURE_BUILD_SQL = _SNAPSHOT_ROWS + _TEMPERATURE_ROWS.format(
    units="k.unit IN (SELECT unit FROM unit_manifest)"
) + """,
hv AS (SELECT h.unit, h.step, h.rms AS h_rms, h.kurt AS h_kurt, h.skew AS h_skew, h.crest AS h_crest,
              v.rms AS v_rms, v.kurt AS v_kurt, v.skew AS v_skew, v.crest AS v_crest,
              ROW_NUMBER() OVER (PARTITION BY h.unit ORDER BY h.step) AS i, COUNT(*) OVER (PARTITION BY h.unit) AS rows
       FROM feat h JOIN feat v ON h.unit = v.unit AND h.step = v.step AND h.channel = 'h' AND v.channel = 'v'),
th AS (SELECT unit, 2.5 * AVG(h_rms) FILTER (WHERE i <= 10) AS threshold FROM hv GROUP BY unit)
SELECT hv.unit, hv.step, m.split, h_rms, h_kurt, h_skew, h_crest, v_rms, v_kurt, v_skew, v_crest, interp.temp_mean,
       h_rms * h_rms + v_rms * v_rms AS energy, h_rms * h_kurt AS health_idx, h_rms / (v_rms + 1e-9) AS rms_ratio,
       th.threshold, (h_rms > th.threshold)::INT AS label, (rows - hv.step)::INT AS rul,
       greatest(least((rows - hv.step) / rows, 1.0), 0.0) AS rul_pct
FROM hv JOIN unit_manifest m ON hv.unit = m.unit JOIN th ON hv.unit = th.unit
     JOIN interp ON hv.unit = interp.unit AND hv.step = interp.step
"""

UNIT_SUMMARY_SQL = f"""
SELECT unit, COUNT(*) AS snapshots, MAX(step) AS last_step, ROUND(100.0 * AVG(label), 1) AS degraded_pct,
       MIN(rul) AS rul_min, MAX(rul) AS rul_max
FROM ({BEARING_FEATURE_BUILD_SQL}) GROUP BY unit
"""

SPLIT_SUMMARY_SQL = f"""
SELECT split, COUNT(DISTINCT unit) AS units, COUNT(*) AS rows, ROUND(100.0 * AVG(label), 1) AS degraded_pct
FROM ({BEARING_FEATURE_BUILD_SQL}) GROUP BY ROLLUP (split)
"""

LOOKBACK_SEQUENCES_SQL = f"""
WITH b AS ({BEARING_FEATURE_BUILD_SQL}),
r AS (SELECT unit, step, rul, [h_rms, h_kurt, v_rms, v_kurt, temp_mean] AS x, ROW_NUMBER() OVER (PARTITION BY unit ORDER BY step) AS i
      FROM b),
w AS (SELECT unit, step, rul, i, list(x) OVER (PARTITION BY unit ORDER BY i ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS inputs FROM r)
SELECT unit, step AS end_step, inputs, rul AS target FROM w WHERE i > 30
"""

RMS_TREND_SQL = _SNAPSHOT_ROWS + """,
r AS (SELECT unit, step, rms, ROW_NUMBER() OVER (PARTITION BY unit ORDER BY step) AS i FROM feat WHERE channel = 'h')
SELECT unit, step, regr_slope(rms, i::DOUBLE) OVER w AS slope, COUNT(*) OVER w AS n
FROM r WINDOW w AS (PARTITION BY unit ORDER BY i ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
"""

ALARM_LEVEL_BACKTEST_SQL = _SNAPSHOT_ROWS + """,
r AS (SELECT unit, step, rms, ROW_NUMBER() OVER (PARTITION BY unit ORDER BY step) AS i FROM feat WHERE channel = 'h'),
b AS (SELECT unit, AVG(rms) FILTER (WHERE i <= 10) AS base, MAX(i) AS last, MAX(step) AS final FROM r GROUP BY unit),
l AS (SELECT unnest([1.5, 2.0, 2.5, 3.0, 4.0])::DOUBLE AS level),
a AS (SELECT level, r.unit, step, i, i - ROW_NUMBER() OVER (PARTITION BY level, r.unit ORDER BY i) AS island
      FROM r JOIN b ON r.unit = b.unit, l WHERE rms > level * base),
alarms AS (SELECT level, unit, MIN(step) AS start, MAX(i) AS until FROM a GROUP BY level, unit, island)
SELECT level, (SELECT COUNT(*) FROM b) AS units, COUNT(*) FILTER (WHERE until = last) AS warned,
       AVG(final - start) FILTER (WHERE until = last) AS mean_lead, COUNT(*) FILTER (WHERE until < last) AS false_alarms
FROM l LEFT JOIN alarms USING (level) LEFT JOIN b USING (unit) GROUP BY level
"""

GROUP_FOLDS_SQL = _SNAPSHOT_ROWS + """,
c AS (SELECT unit, COUNT(*) AS n FROM feat WHERE channel = 'h' GROUP BY unit),
o AS (SELECT unit, ROW_NUMBER() OVER (ORDER BY n DESC, unit) - 1 AS i, COUNT(*) OVER () AS units FROM c)
SELECT unit, (i % least(3, units))::INT AS fold FROM o
"""

_FILLED_TRAIN = (
    f"WITH b AS ({BEARING_FEATURE_BUILD_SQL}),\nt AS (SELECT * FROM b WHERE split = 'train'),\n"
    + "f AS (SELECT label::DOUBLE AS label, "
    + ", ".join(f"COALESCE({c}, (SELECT MEDIAN({c}) FROM t)) AS {c}" for c in FEATURES)
    + " FROM t)"
)


def _abs_corr(a: str, b: str) -> str:
    """|r| as SQL, 0 for a constant column (DuckDB gives NaN there)."""
    return f"CASE WHEN isnan(CORR({a}, {b})) THEN NULL ELSE abs(CORR({a}, {b})) END"


# Kept features after correlation pruning, in SQL over the line tables (NULL |r| never exceeds the limit).
SELECT_BY_CORRELATION_SQL = (
    _FILLED_TRAIN
    + ",\nr AS ("
    + "\n  UNION ALL ".join(
        f"SELECT {i} AS i, {j} AS j, {_abs_corr(a, b)} AS r, {_abs_corr(a, 'label')} AS ra, {_abs_corr(b, 'label')} AS rb FROM f"
        for i, a in enumerate(FEATURES)
        for j, b in enumerate(FEATURES)
        if i < j
    )
    + "),\ndropped AS (SELECT DISTINCT CASE WHEN COALESCE(ra, 0) < COALESCE(rb, 0) THEN i ELSE j END AS k FROM r WHERE r > 0.95),\n"
    + "names AS (SELECT * FROM (VALUES "
    + ", ".join(f"('{c}', {i})" for i, c in enumerate(FEATURES))
    + ") AS v(feature, idx))\n"
    + "SELECT feature, ROW_NUMBER() OVER (ORDER BY idx)::INT AS ord FROM names WHERE idx NOT IN (SELECT k FROM dropped)\n"
)

PIVOT_SERIES_SQL = _SNAPSHOT_ROWS + """,
h AS (SELECT step, unit, rms FROM feat WHERE channel = 'h')
SELECT * FROM (PIVOT h ON unit USING AVG(rms) GROUP BY step)
"""
