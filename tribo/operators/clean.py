"""Cleaning, physical features, failure rules, encodings and scalers for machine readings.

Scalers and encoders are fitted on training rows with one aggregate each;
the fitted statistics are a handful of numbers collected to the driver and
applied as literals, so applying them is a narrow projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tribo.functions.columns import TWO_PI_OVER_60, nan_to_null, trim_ws

SENSORS = ["air_temp_k", "process_temp_k", "rotational_speed_rpm", "torque_nm", "tool_wear_min"]
DERIVED = ["power_w", "overstrain", "temp_diff_k"]
GRADES = ["H", "L", "M"]
STRING_COLUMNS = ["product_id", "type"]

# Overstrain limits (min x Nm) per machine grade; other or missing grades use the M limit.
OSF_LIMITS = {"L": 11000.0, "M": 12000.0, "H": 13000.0}
OSF_DEFAULT = 12000.0
# Heat dissipation: temperature difference below 8.6 K at under 1380 rpm.
HDF_TEMP_DIFF, HDF_RPM = 8.6, 1380
# Power failure outside 3500..9000 W; tool wear failure from 220 min.
PWF_LOW, PWF_HIGH = 3500.0, 9000.0
TWF_WEAR = 220


def sensors_to_null(df: DataFrame, sensors: Sequence[str] = SENSORS) -> DataFrame:
    """NaN sensor values become NULL (missing)."""
    return df.withColumns({c: nan_to_null(c) for c in sensors})


def trim_strings(df: DataFrame, cols: Sequence[str] = STRING_COLUMNS) -> DataFrame:
    return df.withColumns({c: trim_ws(c) for c in cols if c in df.columns})


def conform_schema(
    df: DataFrame, renames: dict[str, str] | None = None, required: Sequence[str] = (), drop: Sequence[str] = ()
) -> DataFrame:
    """Trim header names, apply renames, drop id/leakage columns and require columns."""
    trimmed = df.toDF(*[c.strip() for c in df.columns])
    if renames:
        trimmed = trimmed.withColumnsRenamed({k: v for k, v in renames.items() if k in trimmed.columns})
    missing = [c for c in required if c not in trimmed.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    return trimmed.drop(*[c for c in drop if c in trimmed.columns])


def clean_rows(df: DataFrame, sensors: Sequence[str] = SENSORS) -> tuple[DataFrame, DataFrame]:
    """Trimmed strings and NULL-for-NaN sensors; returns (clean rows, quarantined rows).

    A row missing any sensor goes to quarantine instead of the clean output.
    """
    prepared = sensors_to_null(trim_strings(df), sensors)
    complete = F.lit(True)
    for c in sensors:
        complete = complete & F.col(c).isNotNull()
    return prepared.filter(complete), prepared.filter(~complete)


def cleaning_report(df: DataFrame, sensors: Sequence[str] = SENSORS, strings: Sequence[str] = STRING_COLUMNS) -> DataFrame:
    """One row: n_in, n_out, stripped_cells (cells changed by trimming), dropped_na."""
    changed = sum(
        (F.count_if(F.col(c).isNotNull() & (trim_ws(c) != F.col(c))) for c in strings if c in df.columns),
        F.lit(0),
    )
    missing = F.lit(False)
    for c in sensors:
        missing = missing | nan_to_null(c).isNull()
    return df.agg(
        F.count(F.lit(1)).alias("n_in"),
        F.count_if(~missing).alias("n_out"),
        changed.cast("long").alias("stripped_cells"),
        F.count_if(missing).alias("dropped_na"),
    )


def machine_features(df: DataFrame) -> DataFrame:
    """power_w = torque x rpm x 2pi/60; overstrain = wear x torque; temp_diff_k = process - air."""
    torque, rpm = nan_to_null("torque_nm"), nan_to_null("rotational_speed_rpm")
    return df.withColumns(
        {
            "power_w": torque * rpm * F.lit(TWO_PI_OVER_60),
            "overstrain": nan_to_null("tool_wear_min") * torque,
            "temp_diff_k": nan_to_null("process_temp_k") - nan_to_null("air_temp_k"),
        }
    )


def _flag(cond: Column, *inputs: str) -> Column:
    """1/0 flag; NULL when any input it needs is missing."""
    any_null = F.lit(False)
    for c in inputs:
        any_null = any_null | F.col(c).isNull()
    return F.when(any_null, F.lit(None).cast("int")).otherwise(cond.cast("int"))


def failure_rules(df: DataFrame, grade: str = "type") -> DataFrame:
    """Rule-based failure flags hdf, pwf, osf, twf and their union ``target``.

    A flag is NULL when an input it needs is missing; target is 1 when a
    known flag is 1, NULL when none is 1 but one is unknown, else 0.
    """
    feats = machine_features(sensors_to_null(df))
    g = trim_ws(grade)
    limit = F.lit(OSF_DEFAULT)
    for k, v in OSF_LIMITS.items():
        limit = F.when(g == k, F.lit(v)).otherwise(limit)
    limit = F.coalesce(limit, F.lit(OSF_DEFAULT))
    out = feats.withColumns(
        {
            "hdf": _flag(
                (F.col("temp_diff_k") < HDF_TEMP_DIFF) & (F.col("rotational_speed_rpm") < HDF_RPM),
                "temp_diff_k",
                "rotational_speed_rpm",
            ),
            "pwf": _flag((F.col("power_w") < PWF_LOW) | (F.col("power_w") > PWF_HIGH), "power_w"),
            "osf": _flag(F.col("overstrain") > limit, "overstrain"),
            "twf": _flag(F.col("tool_wear_min") >= TWF_WEAR, "tool_wear_min"),
        }
    )
    any_flag = (F.col("hdf") == 1) | (F.col("pwf") == 1) | (F.col("osf") == 1) | (F.col("twf") == 1)
    return out.withColumn("target", any_flag.cast("int"))


def fit_categories(train: DataFrame, column: str = "type") -> list[str]:
    """Distinct trimmed, non-NULL values of the training rows, in alphabetical order."""
    rows = train.select(trim_ws(column).alias("g")).where("g IS NOT NULL").distinct().collect()
    return sorted(r["g"] for r in rows)


def one_hot(df: DataFrame, categories: Sequence[str], column: str = "type", prefix: str = "type_") -> DataFrame:
    """One 0/1 column per fitted category; unseen or NULL values give all zeros."""
    g = trim_ws(column)
    return df.withColumns({f"{prefix}{c}": F.coalesce((g == c).cast("int"), F.lit(0)) for c in categories})


def ordinal_encode(df: DataFrame, column: str = "type", mapping: dict[str, int] | None = None, name: str = "code") -> DataFrame:
    """Fixed map (grade L/M/H -> 0/1/2 by default) or the rank of the sorted distinct values."""
    g = trim_ws(column)
    if mapping is None:
        values = sorted(r[0] for r in df.select(g.alias("g")).where("g IS NOT NULL").distinct().collect())
        mapping = {v: i for i, v in enumerate(values)}
    code = F.lit(None).cast("int")
    for k, v in mapping.items():
        code = F.when(g == k, F.lit(v)).otherwise(code)
    return df.withColumn(name, code)


FIXED_GRADE_CODES = {"L": 0, "M": 1, "H": 2}


def assemble_features(df: DataFrame, categories: Sequence[str], grades: Sequence[str] = GRADES) -> DataFrame:
    """Model input array in training order: five sensors, three derived, three grade dummies.

    Rows missing a sensor are dropped; a dummy for a grade absent from
    training is 0. No id, time or label column enters the array.
    """
    clean, _ = clean_rows(df)
    feats = one_hot(machine_features(clean), [g for g in grades if g in categories])
    dummies = [F.col(f"type_{g}") if g in categories else F.lit(0) for g in grades]
    vec = F.array(*[F.col(c).cast("double") for c in [*SENSORS, *DERIVED]], *[d.cast("double") for d in dummies])
    return feats.withColumn("features", vec)


def polynomial_features(df: DataFrame, cols: Sequence[str], degree: int = 2, name: str = "poly") -> DataFrame:
    """All monomials of ``cols`` up to ``degree`` without the constant, in lexicographic order."""
    cols = list(cols)
    terms: list[Column] = []

    def extend(start: int, depth: int, expr: Column | None):
        for i in range(start, len(cols)):
            e = F.col(cols[i]) if expr is None else expr * F.col(cols[i])
            if depth == 1:
                terms.append(e)
            else:
                extend(i, depth - 1, e)

    for d in range(1, degree + 1):
        extend(0, d, None)
    return df.withColumn(name, F.array(*[t.cast("double") for t in terms]))


def fit_standard(train: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and population std per column over the rows given; a zero std becomes 1."""
    row = train.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    out = {}
    for c in cols:
        m = float(row[f"m_{c}"]) if row[f"m_{c}"] is not None else 0.0
        s = float(row[f"s_{c}"]) if row[f"s_{c}"] is not None else 1.0
        out[c] = (m, s if s > 0 else 1.0)
    return out


def standard_scale(df: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    return df.withColumns({c: (F.col(c).cast("double") - F.lit(m)) / F.lit(s) for c, (m, s) in stats.items()})


def inverse_standard(df: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    return df.withColumns({c: F.col(c) * F.lit(s) + F.lit(m) for c, (m, s) in stats.items()})


def fit_minmax(train: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    row = train.agg(*[F.min(c).alias(f"lo_{c}") for c in cols], *[F.max(c).alias(f"hi_{c}") for c in cols]).first()
    return {c: (row[f"lo_{c}"], row[f"hi_{c}"]) for c in cols}


def minmax_scale(df: DataFrame, stats: dict[str, tuple[float | None, float | None]]) -> DataFrame:
    """(x - min) / (max - min), not clipped; a constant column gives 0."""
    out = {}
    for c, (lo, hi) in stats.items():
        if lo is None or hi is None:
            out[c] = F.lit(None).cast("double")
        elif hi == lo:
            out[c] = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            out[c] = (F.col(c).cast("double") - F.lit(float(lo))) / F.lit(float(hi) - float(lo))
    return df.withColumns(out)


def inverse_minmax(df: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    return df.withColumns({c: F.col(c) * F.lit(hi - lo) + F.lit(lo) for c, (lo, hi) in stats.items()})


def quartiles(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """p25 and p75 (linear interpolation) per column, optionally per group."""
    aggs = []
    for c in cols:
        q = F.percentile(c, F.array(F.lit(0.25), F.lit(0.75)))
        aggs += [q[0].alias(f"p25_{c}"), q[1].alias(f"p75_{c}")]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def replace_outliers(df: DataFrame, cols: Sequence[str], method: str = "mean") -> DataFrame:
    """Values outside [p25 - 1.5 IQR, p75 + 1.5 IQR] become the column mean (or 0).

    Fences and means come from one aggregate over the whole table, outliers
    included; values on a fence stay.
    """
    prepared = df.withColumns({c: nan_to_null(c).cast("double") for c in cols})
    q = quartiles(prepared, cols).first()
    means = prepared.agg(*[F.avg(c).alias(c) for c in cols]).first()
    out = {}
    for c in cols:
        p25, p75 = q[f"p25_{c}"], q[f"p75_{c}"]
        if p25 is None:
            out[c] = F.col(c)
            continue
        iqr = p75 - p25
        lo, hi = p25 - 1.5 * iqr, p75 + 1.5 * iqr
        repl = F.lit(float(means[c]) if method == "mean" else 0.0)
        out[c] = F.when((F.col(c) < lo) | (F.col(c) > hi), repl).otherwise(F.col(c))
    return prepared.withColumns(out)


def filter_sigma(df: DataFrame, cols: Sequence[str], k: float = 3.0, by: Sequence[str] = ()) -> DataFrame:
    """Keep rows with |x - mean| < k x sample std, one column after another.

    Each column's statistics are taken over the survivors of the previous
    column, per group. A group whose std is 0 or undefined keeps no row.
    The statistics are a grouped aggregate joined back on the group key.
    """
    out = df
    for c in cols:
        stats = out.groupBy(*by).agg(F.avg(c).alias("_m"), F.stddev_samp(c).alias("_s")) if by else None
        if by:
            out = out.join(stats, list(by))
        else:
            row = out.agg(F.avg(c).alias("_m"), F.stddev_samp(c).alias("_s")).first()
            out = out.withColumns({"_m": F.lit(row["_m"]).cast("double"), "_s": F.lit(row["_s"]).cast("double")})
        keep = (F.col("_s") > 0) & (F.abs(F.col(c) - F.col("_m")) < F.lit(k) * F.col("_s"))
        out = out.filter(F.coalesce(keep, F.lit(False))).drop("_m", "_s")
    return out


def range_gate(df: DataFrame, ranges: dict[str, tuple[float, float]]) -> DataFrame:
    """``violations`` = names of columns outside their inclusive bounds (NULL passes); ``ok``."""
    checks = [F.when((F.col(c) < lo) | (F.col(c) > hi), F.lit(c)) for c, (lo, hi) in ranges.items()]
    return df.withColumn("violations", F.array_compact(F.array(*checks))).withColumn(
        "ok", F.size("violations") == 0
    )
