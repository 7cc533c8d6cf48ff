"""Table profiles: counts, distributions, histograms, correlations and Pareto tables.

Whole-table statistics are single aggregates: each task folds its rows into
a small buffer and only those buffers cross the network, so no raw rows are
shuffled. Results with one row per column are unpivoted after the aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tribo.functions.columns import half_up, nan_to_null
from tribo.session import lookup


def _stack(row_df: DataFrame, names: Sequence[str], fields: Sequence[str], key: str = "feature") -> DataFrame:
    """Turn a one-row result with ``<field>_<name>`` columns into one row per name."""
    structs = [
        F.struct(F.lit(n).alias(key), *[F.col(f"{f}_{n}").alias(f) for f in fields]) for n in names
    ]
    return row_df.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def profile_table(df: DataFrame) -> DataFrame:
    """One row: rows (repeats included), columns and missing cells (NaN counts as missing)."""
    numeric = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    missing = [
        F.count_if(nan_to_null(c).isNull() if c in numeric else F.col(c).isNull()) for c in df.columns
    ]
    total = sum(missing[1:], missing[0]) if missing else F.lit(0)
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(df.columns)).cast("int").alias("n_cols"),
        total.cast("long").alias("missing_cells"),
    )


def describe_features(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, quartiles (linear) and max of each column, one row per column."""
    aggs = []
    for c in cols:
        x = nan_to_null(c).cast("double")
        q = F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
        aggs += [
            F.count(x).alias(f"count_{c}"),
            F.avg(x).alias(f"mean_{c}"),
            F.stddev_samp(x).alias(f"std_{c}"),
            F.min(x).alias(f"min_{c}"),
            q[0].alias(f"p25_{c}"),
            q[1].alias(f"p50_{c}"),
            q[2].alias(f"p75_{c}"),
            F.max(x).alias(f"max_{c}"),
        ]
    return _stack(df.agg(*aggs), cols, ["count", "mean", "std", "min", "p25", "p50", "p75", "max"])


def _long(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """(keep..., feature, value) rows for the non-NULL values of ``cols``."""
    structs = [F.struct(F.lit(c).alias("feature"), nan_to_null(c).cast("double").alias("value")) for c in cols]
    return (
        df.select(*keep, F.explode(F.array(*structs)).alias("s"))
        .select(*keep, "s.feature", "s.value")
        .filter(F.col("value").isNotNull())
    )


def group_distribution(df: DataFrame, cols: Sequence[str], by: str) -> DataFrame:
    """Box-plot statistics of each column per group: mean, quartiles, whiskers, outlier count.

    Quartiles come from one grouped aggregate (partial on the map side);
    the whiskers and outlier counts from a second pass that joins the small
    per-group fences back.
    """
    long = _long(df, cols, [by])
    stats = long.groupBy(by, "feature").agg(
        F.avg("value").alias("mean"),
        F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"),
    )
    stats = stats.select(
        by, "feature", "mean", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75")
    )
    fences = stats.select(
        by,
        "feature",
        (F.col("p25") - 1.5 * (F.col("p75") - F.col("p25"))).alias("_lo"),
        (F.col("p75") + 1.5 * (F.col("p75") - F.col("p25"))).alias("_hi"),
    )
    v = F.col("value")
    tails = (
        long.join(lookup(fences), [by, "feature"])
        .groupBy(by, "feature")
        .agg(
            F.min(F.when(v >= F.col("_lo"), v)).alias("whisker_lo"),
            F.max(F.when(v <= F.col("_hi"), v)).alias("whisker_hi"),
            F.count_if((v < F.col("_lo")) | (v > F.col("_hi"))).alias("n_outliers"),
        )
    )
    return stats.join(tails, [by, "feature"]).select(
        by, "feature", "mean", "p25", "p50", "p75", "whisker_lo", "whisker_hi", "n_outliers"
    )


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """Count and share per class, with balanced, ratio and complement weights.

    balanced = total / (2 x count); ratio = negatives / max(positives, 1) for
    class 1 and 1 for class 0; complement = 1 - share.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy()
    total = F.sum("count").over(w)
    neg = F.sum(F.when(F.col(label) == 0, F.col("count")).otherwise(0)).over(w)
    pos = F.sum(F.when(F.col(label) == 1, F.col("count")).otherwise(0)).over(w)
    return counts.select(
        label,
        "count",
        (F.col("count") / total).alias("share"),
        (total / (F.lit(2.0) * F.col("count"))).alias("balanced_weight"),
        F.when(F.col(label) == 1, neg / F.greatest(pos, F.lit(1))).otherwise(F.lit(1.0)).cast("double").alias("ratio_weight"),
        (F.lit(1.0) - F.col("count") / total).alias("complement_weight"),
    )


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 30) -> DataFrame:
    """Equal-width bins from min to max per column; the last bin also holds the max.

    Bin b holds [min + b w, min + (b + 1) w) with w = (max - min) / bins; a
    constant column puts every value in bin 0. Empty bins appear with 0.
    """
    long = _long(df, cols)
    ranges = long.groupBy("feature").agg(F.min("value").alias("_min"), F.max("value").alias("_max"))
    w = (F.col("_max") - F.col("_min")) / F.lit(float(bins))
    b = F.when(F.col("_max") == F.col("_min"), F.lit(0)).otherwise(
        F.least(F.floor((F.col("value") - F.col("_min")) / w).cast("int"), F.lit(bins - 1))
    )
    counts = long.join(lookup(ranges), "feature").groupBy("feature", b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = ranges.select("feature", "_min", "_max", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (
        grid.join(counts, ["feature", "bin"], "left")
        .select(
            "feature",
            "bin",
            (F.col("_min") + F.col("bin") * w).alias("lo"),
            (F.col("_min") + (F.col("bin") + 1) * w).alias("hi"),
            F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        )
    )


def pairwise_moments(df: DataFrame, cols: Sequence[str]) -> dict:
    """Per-pair counts and centred second moments over pairwise-complete rows.

    Rows are grouped by which columns they have (a bit mask); each group
    sums the values and the pairwise products of its present columns after
    shifting by the column means. One plain-sum aggregate with a handful of
    groups (at most one per missing-value pattern) crosses the network, and
    the driver adds up the groups that hold each pair.
    """
    import numpy as np

    cols = list(cols)
    x = {c: nan_to_null(c).cast("double") for c in cols}
    centre = df.agg(*[F.avg(x[c]).alias(c) for c in cols]).first()
    shift = {c: float(centre[c]) if centre[c] is not None else 0.0 for c in cols}
    y = {c: F.coalesce(x[c] - F.lit(shift[c]), F.lit(0.0)) for c in cols}
    mask = sum((F.when(x[c].isNotNull(), F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(cols)), F.lit(0))
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(y[c]).alias(f"s_{i}") for i, c in enumerate(cols)]
    aggs += [F.sum(y[a] * y[b]).alias(f"p_{i}_{j}") for i, a in enumerate(cols) for j, b in enumerate(cols) if j >= i]
    groups = df.groupBy(mask.alias("mask")).agg(*aggs).collect()
    p = len(cols)
    n = np.zeros((p, p))
    sa = np.zeros((p, p))  # sum of column i over rows where i and j are present
    sab = np.zeros((p, p))
    saa = np.zeros((p, p))  # sum of column i squared over rows where i and j are present
    for g in groups:
        present = [i for i in range(p) if g["mask"] >> i & 1]
        for i in present:
            for j in present:
                n[i, j] += g["n"]
                sa[i, j] += g[f"s_{i}"]
                lo, hi = min(i, j), max(i, j)
                sab[i, j] += g[f"p_{lo}_{hi}"]
                saa[i, j] += g[f"p_{i}_{i}"]
    return {"n": n, "sa": sa, "sab": sab, "saa": saa}


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r and n for every ordered pair, each on its pairwise-complete rows.

    r is NULL when either column is constant on those rows, and r(a, a) = 1
    otherwise. The moments come from :func:`pairwise_moments`.
    """
    import numpy as np

    cols = list(cols)
    m = pairwise_moments(df, cols)
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            n = m["n"][i, j]
            r = None
            if n > 0:
                ma, mb = m["sa"][i, j] / n, m["sa"][j, i] / n
                cov = m["sab"][i, j] / n - ma * mb
                va = m["saa"][i, j] / n - ma * ma
                vb = m["saa"][j, i] / n - mb * mb
                if va > 1e-12 * max(1.0, m["saa"][i, j] / n) and vb > 1e-12 * max(1.0, m["saa"][j, i] / n):
                    r = 1.0 if i == j else float(np.clip(cov / np.sqrt(va * vb), -1.0, 1.0))
            rows.append((a, b, r, int(n)))
    return df.sparkSession.createDataFrame(rows, "a string, b string, r double, n bigint")


def outlier_report(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Values strictly outside the IQR fences per column: count, percent (2 dp) and fences."""
    aggs = []
    for c in cols:
        q = F.percentile(nan_to_null(c).cast("double"), F.array(F.lit(0.25), F.lit(0.75)))
        aggs += [q[0].alias(f"p25_{c}"), q[1].alias(f"p75_{c}")]
    q = df.agg(*aggs).first()
    counts = []
    fences = {}
    for c in cols:
        p25, p75 = q[f"p25_{c}"], q[f"p75_{c}"]
        lo = p25 - 1.5 * (p75 - p25) if p25 is not None else None
        hi = p75 + 1.5 * (p75 - p25) if p25 is not None else None
        fences[c] = (lo, hi)
        x = nan_to_null(c).cast("double")
        out = (x < F.lit(lo)) | (x > F.lit(hi)) if lo is not None else F.lit(False)
        counts += [F.count_if(out).alias(f"n_outliers_{c}"), F.count(x).alias(f"count_{c}")]
    row = df.agg(*counts)
    for c in cols:
        lo, hi = fences[c]
        row = row.withColumns(
            {
                f"pct_{c}": half_up(F.try_divide(F.lit(100.0) * F.col(f"n_outliers_{c}"), F.col(f"count_{c}")), 2),
                f"lo_fence_{c}": F.lit(lo).cast("double"),
                f"hi_fence_{c}": F.lit(hi).cast("double"),
            }
        )
    return _stack(row, cols, ["n_outliers", "pct", "lo_fence", "hi_fence"])


def failure_pareto(df: DataFrame, flags: Sequence[str], cut: float = 80.0) -> DataFrame:
    """Counts of each failure flag, share, cumulative percent and the vital few.

    A type is vital while the cumulative percent before it is under ``cut``
    (the first type always is). Types with no failure appear with 0.
    """
    row = df.agg(*[F.count_if(F.col(f) == 1).alias(f"count_{f}") for f in flags])
    long = _stack(row, flags, ["count"], key="failure")
    w_all = Window.partitionBy()
    w_run = Window.orderBy(F.desc("count"), "failure").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("count").over(w_all)
    pct = F.coalesce(F.try_divide(F.lit(100.0) * F.col("count"), total), F.lit(0.0))
    out = long.withColumn("pct", pct).withColumn("cum_pct", F.sum("pct").over(w_run))
    prev = F.lag("cum_pct").over(Window.orderBy(F.desc("count"), "failure"))
    return out.withColumn("vital", F.coalesce(prev < F.lit(cut), F.lit(True))).select(
        "failure", F.col("count").cast("long").alias("count"), "pct", "cum_pct", "vital"
    )


def top_correlations(corr: DataFrame, target: str, k: int = 3) -> DataFrame:
    """The ``k`` features with the largest |r| against ``target`` (signed r kept; NULL last)."""
    pairs = corr.filter((F.col("b") == target) & (F.col("a") != target))
    w = Window.orderBy(F.abs("r").desc_nulls_last(), F.col("a"))
    return (
        pairs.select(F.col("a").alias("feature"), "r", F.row_number().over(w).alias("rank"))
        .filter(F.col("rank") <= k)
        .withColumn("rank", F.col("rank").cast("int"))
    )
