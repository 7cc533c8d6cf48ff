"""Per-unit time-series operators over one row per snapshot.

These run after the raw samples have been reduced to one row per snapshot,
so a unit is at most a few thousand rows however large the fleet grows; the
per-unit windows here sort those reduced rows only. Counts and first-n means
use aggregates and the skew-safe numbering instead of whole-unit windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tribo.functions.columns import half_up
from tribo.functions.ordinal import number_rows, trailing_lists
from tribo.operators.stats import medians


def assign_split(units: DataFrame, manifest: DataFrame) -> DataFrame:
    """Tag each unit with its split; units missing from either side drop out.

    Names match exactly. The manifest is one row per listed unit; Catalyst
    broadcasts it when its size is below the broadcast threshold and
    shuffles otherwise.
    """
    return units.join(manifest.select("unit", "split"), "unit", "inner")


def degradation_labels(
    df: DataFrame, value: str = "h_rms", n: int = 10, factor: float = 2.5, key: str = "unit", order: str = "step"
) -> DataFrame:
    """threshold = factor x mean of the unit's first ``n`` rows; label = value > threshold.

    The label applies to the first rows as well and does not latch.
    """
    first = (
        number_rows(df.select(key, order, value), [key], [order], "_rn")
        .filter(F.col("_rn") <= n)
        .groupBy(key)
        .agg((F.lit(factor) * F.avg(value)).alias("threshold"))
    )
    out = df.join(first, key, "left")
    return out.withColumn("label", (F.col(value) > F.col("threshold")).cast("int"))


def remaining_life(df: DataFrame, key: str = "unit", order: str = "step") -> DataFrame:
    """rul = rows of the unit - step; rul_pct = rul / rows clipped to [0, 1].

    Steps keep the gaps of skipped files, so rul can be negative.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    out = df.join(counts, key)
    rul = (F.col("_rows") - F.col(order)).cast("int")
    pct = rul / F.col("_rows")
    clipped = F.when(pct < 0, 0.0).when(pct > 1, 1.0).otherwise(pct)
    return out.withColumns({"rul": rul, "rul_pct": clipped}).drop("_rows")


def interpolate_gaps(
    df: DataFrame,
    cols: Sequence[str],
    key: str = "unit",
    order: str = "step",
    fallback: str = "median",
) -> DataFrame:
    """Fill NULLs linearly by row position within each unit; edges take the nearest value.

    A unit with no value at all takes the median of all filled values of the
    table (``fallback="median"``), or 0 when the column has no value anywhere.
    Present values are unchanged.
    """
    w = Window.partitionBy(key).orderBy(order)
    before = w.rowsBetween(Window.unboundedPreceding, 0)
    after = w.rowsBetween(0, Window.unboundedFollowing)
    out = df.withColumn("_pos", F.row_number().over(w))
    for c in cols:
        known_pos = F.when(F.col(c).isNotNull(), F.col("_pos"))
        out = out.withColumns(
            {
                "_pv": F.last(c, ignorenulls=True).over(before),
                "_pp": F.last(known_pos, ignorenulls=True).over(before),
                "_nv": F.first(c, ignorenulls=True).over(after),
                "_np": F.first(known_pos, ignorenulls=True).over(after),
            }
        )
        span = F.col("_np") - F.col("_pp")
        linear = F.col("_pv") + (F.col("_nv") - F.col("_pv")) * (F.col("_pos") - F.col("_pp")) / span
        filled = (
            F.when(F.col(c).isNotNull(), F.col(c))
            .when(F.col("_pv").isNotNull() & F.col("_nv").isNotNull() & (span > 0), linear)
            .otherwise(F.coalesce(F.col("_pv"), F.col("_nv")))
        )
        out = out.withColumn(c, filled).drop("_pv", "_pp", "_nv", "_np")
    out = out.drop("_pos")
    if fallback == "median":
        out = out.fillna(medians(out, cols))
    else:
        out = out.fillna({c: 0.0 for c in cols})
    return out


def lookback_sequences(
    df: DataFrame,
    cols: Sequence[str],
    target: str,
    window: int = 30,
    key: str = "unit",
    order: str = "step",
) -> DataFrame:
    """For each row after the first ``window`` rows: the previous ``window`` rows as inputs.

    ``inputs`` is an array of ``window`` arrays (one per earlier row, in order,
    NULLs kept in place); the target is the value of the current row, so a
    unit of n rows yields max(n - window, 0) rows.
    """
    vec = F.array(*[F.col(c).cast("double") for c in cols])
    listed = trailing_lists(df.select(key, order, target, vec.alias("_vec")), F.col("_vec"), window, key, order, "inputs", skip=1)
    return listed.filter(F.col("_pos") > window).select(key, F.col(order).alias("end_step"), "inputs", F.col(target).alias("target"))


def unit_summary(features: DataFrame) -> DataFrame:
    """Per unit: snapshots, last step, degraded percent (1 dp) and RUL range."""
    return (
        features.groupBy("unit")
        .agg(
            F.count(F.lit(1)).alias("snapshots"),
            F.max("step").alias("last_step"),
            half_up(F.lit(100.0) * F.avg("label"), 1).alias("degraded_pct"),
            F.min("rul").alias("rul_min"),
            F.max("rul").alias("rul_max"),
        )
        .orderBy(F.desc("degraded_pct"), "unit")
    )


def split_summary(features: DataFrame) -> DataFrame:
    """Distinct units, rows and degraded percent per split, plus an overall row (split NULL)."""
    return features.rollup("split").agg(
        F.count_distinct("unit").alias("units"),
        F.count(F.lit(1)).alias("rows"),
        half_up(F.lit(100.0) * F.avg("label"), 1).alias("degraded_pct"),
    )


def pivot_series(df: DataFrame, value: str = "rms", units: Sequence[str] | None = None) -> DataFrame:
    """Step x unit matrix of mean ``value``; NULL where a unit has no row at that step."""
    if units is None:
        units = [r[0] for r in df.select("unit").distinct().orderBy("unit").collect()]
    units = list(units)
    listed = df.filter(F.col("unit").isin(units))
    return listed.groupBy("step").pivot("unit", units).agg(F.avg(value)).orderBy("step")


def group_folds(df: DataFrame, k: int = 3, key: str = "unit") -> DataFrame:
    """Deal units into min(k, units) folds by row count (descending, then name), round robin.

    No unit spans two folds; folds are numbered from 0.
    """
    sizes = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    n_units = sizes.count()
    folds = max(min(k, n_units), 1)
    ranked = number_rows(sizes, [], [F.desc("_n"), F.col(key)], "_r")
    return ranked.select(key, ((F.col("_r") - 1) % folds).cast("int").alias("fold"))
