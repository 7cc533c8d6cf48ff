"""Exact grouped percentiles that stay balanced when one group holds most rows.

``percentile`` as an aggregate keeps every distinct value of a group in one
buffer on one task. When one unit or one class holds a third of the table,
that buffer is a third of the table. Here a percentile is read off the sorted
order instead: rows are numbered within their group by the range-partitioned
numbering (a hot group spreads over many tasks), and only the two rows that
bracket each requested position are kept and interpolated linearly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tribo.functions.columns import nan_to_null
from tribo.functions.ordinal import number_rows
from tribo.session import lookup


def long_values(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """(keys..., feature, value) for the non-NULL, non-NaN values of ``cols``."""
    structs = [F.struct(F.lit(c).alias("feature"), nan_to_null(c).cast("double").alias("value")) for c in cols]
    return (
        df.select(*keys, F.explode(F.array(*structs)).alias("_s"))
        .select(*keys, "_s.feature", "_s.value")
        .filter(F.col("value").isNotNull())
    )


def exact_quantiles(long: DataFrame, keys: Sequence[str], probs: Sequence[float], value: str = "value") -> DataFrame:
    """Linear-interpolation percentiles of ``value`` per ``keys``: columns ``q<i>`` for ``probs[i]``.

    Position h = (n - 1) p (0-based); the result is x[floor h] + (h - floor h)
    (x[ceil h] - x[floor h]), the same definition as ``percentile``.
    """
    keys = list(keys)
    counts = long.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    ranked = number_rows(long.select(*keys, value), keys, [F.col(value)], "_rn")
    joined = ranked.join(lookup(counts), keys)
    picks = []
    for i, p in enumerate(probs):
        h = (F.col("_n") - 1) * F.lit(float(p))
        lo = F.floor(h) + 1
        hi = F.ceil(h) + 1
        frac = h - F.floor(h)
        picks.append((i, lo, hi, frac))
    needed = F.lit(False)
    for _, lo, hi, _ in picks:
        needed = needed | (F.col("_rn") == lo) | (F.col("_rn") == hi)
    kept = joined.filter(needed)
    aggs = []
    for i, lo, hi, frac in picks:
        x_lo = F.max(F.when(F.col("_rn") == lo, F.col(value)))
        x_hi = F.max(F.when(F.col("_rn") == hi, F.col(value)))
        aggs.append((x_lo + F.first(frac) * (x_hi - x_lo)).alias(f"q{i}"))
    return kept.groupBy(*keys).agg(*aggs)


def medians(df: DataFrame, cols: Sequence[str]) -> dict[str, float]:
    """Exact median of each column, 0 for one without values."""
    found = {r["feature"]: r["q0"] for r in exact_quantiles(long_values(df, cols), ["feature"], [0.5]).collect()}
    return {c: found.get(c, 0.0) for c in cols}


def fill_with_group_median(df: DataFrame, cols: Sequence[str], group: str) -> DataFrame:
    """NULL (or NaN) cells take the group's median, else the table's median, else 0."""
    cols = list(cols)
    long = long_values(df, cols, [group])
    per_group = exact_quantiles(long, [group, "feature"], [0.5]).groupBy(group).pivot("feature", cols).agg(F.first("q0"))
    per_group = per_group.select(F.col(group).alias("_gm_key"), *[F.col(c).alias(f"_gm_{c}") for c in cols])
    overall = {r["feature"]: r["q0"] for r in exact_quantiles(long.drop(group), ["feature"], [0.5]).collect()}
    out = df.join(per_group, df[group].eqNullSafe(per_group["_gm_key"]), "left").drop("_gm_key")
    fills = {
        c: F.coalesce(nan_to_null(c).cast("double"), F.col(f"_gm_{c}"), F.lit(overall.get(c)).cast("double"), F.lit(0.0))
        for c in cols
    }
    return out.withColumns(fills).drop(*[f"_gm_{c}" for c in cols])
