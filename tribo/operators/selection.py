"""Feature selection from one distributed pass of second moments.

Covariances and correlations are aggregated across the cluster in a single
``agg``; only the p x p matrix reaches the driver, where the small linear
algebra runs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tribo.operators.stats import medians

VIF_BANDS = (("good", 5.0), ("caution", 10.0))
COLLINEAR_TOL = 1e-10


def covariance_matrix(df: DataFrame, cols: Sequence[str]) -> tuple[int, np.ndarray]:
    """Row count and population covariance matrix of ``cols`` over the rows given."""
    cols = list(cols)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, a in enumerate(cols):
        for b in cols[i:]:
            aggs.append(F.covar_pop(a, b).alias(f"c_{a}__{b}"))
    row = df.agg(*aggs).first()
    p = len(cols)
    cov = np.zeros((p, p))
    for i, a in enumerate(cols):
        for j in range(i, p):
            v = row[f"c_{a}__{cols[j]}"]
            cov[i, j] = cov[j, i] = float(v) if v is not None else 0.0
    return int(row["n"]), cov


def correlation_from_cov(cov: np.ndarray) -> np.ndarray:
    """Pearson r from a covariance matrix; NULL (nan) where a column is constant."""
    sd = np.sqrt(np.clip(np.diag(cov), 0.0, None))
    with np.errstate(divide="ignore", invalid="ignore"):
        r = cov / np.outer(sd, sd)
    r[:, sd == 0] = np.nan
    r[sd == 0, :] = np.nan
    for i in range(len(sd)):
        if sd[i] > 0:
            r[i, i] = 1.0
    return np.clip(r, -1.0, 1.0)


def vif_values(n: int, cov: np.ndarray, min_rows: int = 10) -> list[float | None]:
    """1/(1 - R^2) of each column on all the others, with intercept.

    Each column is solved by least squares on the others, so a singular
    (collinear) design gives infinity instead of a failed inversion.
    """
    p = cov.shape[0]
    if n < min_rows:
        return [None] * p
    out: list[float | None] = []
    for j in range(p):
        others = [i for i in range(p) if i != j]
        var_j = cov[j, j]
        if var_j <= 0:
            out.append(math.inf)
            continue
        s_oo = cov[np.ix_(others, others)]
        s_oj = cov[others, j]
        beta = np.linalg.lstsq(s_oo, s_oj, rcond=None)[0]
        resid = var_j - float(s_oj @ beta)
        one_minus_r2 = resid / var_j
        out.append(math.inf if one_minus_r2 < COLLINEAR_TOL else float(1.0 / one_minus_r2))
    return out


def vif_band(v: float | None) -> str | None:
    if v is None:
        return None
    if math.isinf(v):
        return "collinear"
    for name, limit in VIF_BANDS:
        if v < limit:
            return name
    return "severe"


def vif(df: DataFrame, cols: Sequence[str], min_rows: int = 10) -> DataFrame:
    """Variance inflation factor and band per feature, over rows with every feature present."""
    cols = list(cols)
    complete = df.select(*cols).dropna()
    n, cov = covariance_matrix(complete, cols)
    values = vif_values(n, cov, min_rows)
    rows = [(c, v, vif_band(v)) for c, v in zip(cols, values)]
    schema = T.StructType(
        [T.StructField("feature", T.StringType()), T.StructField("vif", T.DoubleType()), T.StructField("band", T.StringType())]
    )
    return df.sparkSession.createDataFrame(rows, schema)


def median_fill(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill NULLs with each column's median (0 when a column has no value)."""
    return df.fillna(medians(df, cols))


def correlation_drop_order(cols: Sequence[str], r: np.ndarray, r_label: np.ndarray, limit: float) -> list[str]:
    """Pairs (i < j) with |r| > limit drop the one less correlated with the label (tie: j).

    A feature already dropped still knocks out later partners.
    """
    dropped: set[int] = set()
    p = len(cols)
    for i in range(p):
        for j in range(i + 1, p):
            rij = r[i, j]
            if np.isnan(rij) or abs(rij) <= limit:
                continue
            ri = 0.0 if np.isnan(r_label[i]) else abs(r_label[i])
            rj = 0.0 if np.isnan(r_label[j]) else abs(r_label[j])
            dropped.add(i if ri < rj else j)
    return [c for k, c in enumerate(cols) if k not in dropped]


def _ordered(spark: SparkSession, kept: Sequence[str]) -> DataFrame:
    schema = T.StructType([T.StructField("feature", T.StringType()), T.StructField("ord", T.IntegerType())])
    return spark.createDataFrame([(c, i + 1) for i, c in enumerate(kept)], schema)


def select_by_correlation(df: DataFrame, cols: Sequence[str], label: str, limit: float = 0.95) -> DataFrame:
    """Kept features (with 1-based order) after correlation pruning on median-filled rows."""
    cols = list(cols)
    filled = median_fill(df.select(*cols, F.col(label).cast("double").alias(label)), [*cols, label])
    _, cov = covariance_matrix(filled, [*cols, label])
    r = correlation_from_cov(cov)
    kept = correlation_drop_order(cols, r[: len(cols), : len(cols)], r[: len(cols), len(cols)], limit)
    return _ordered(df.sparkSession, kept)


def select_by_vif(
    df: DataFrame, cols: Sequence[str], label: str, train: DataFrame | None = None, limit: float = 10.0
) -> DataFrame:
    """Features with VIF below ``limit`` in feature order; all when none passes.

    When no VIF is finite the choice falls back to correlation pruning on the
    training rows (``train``, default ``df``).
    """
    cols = list(cols)
    complete = df.select(*cols).dropna()
    n, cov = covariance_matrix(complete, cols)
    values = vif_values(n, cov)
    finite = [v for v in values if v is not None and not math.isinf(v)]
    if not finite:
        return select_by_correlation(train if train is not None else df, cols, label)
    kept = [c for c, v in zip(cols, values) if v is not None and v < limit]
    return _ordered(df.sparkSession, kept or cols)
