"""Splits, folds, resampling and noise, all driven by hashes of key and seed.

Randomness is a hash of the row key and a seed, so a result does not depend
on how the data is partitioned or on which executor computes it, and a
recomputed task after an executor loss reproduces the same rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tribo.functions.ordinal import number_rows
from tribo.session import lookup

_MASK_53 = (1 << 53) - 1


def hash_order(key: str | Column, seed: int) -> Column:
    """A sortable pseudo-random value per key: the hex MD5 of ``key:seed``."""
    k = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat_ws(":", k.cast("string"), F.lit(str(seed))))


def uniform(seed: int, *keys: Column | str) -> Column:
    """Uniform [0, 1) value from a 64-bit hash of the keys and seed."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(seed), *cols)
    return F.abs(h % F.lit(_MASK_53)).cast("double") / F.lit(float(_MASK_53))


def normal(seed: int, *keys: Column | str) -> Column:
    """Standard normal value by the Box-Muller transform of two hashed uniforms."""
    u1 = F.greatest(uniform(seed, *keys), F.lit(1e-300))
    u2 = uniform(seed + 7919, *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def _hash_positions(df: DataFrame, key: str, label: str, seed: int) -> DataFrame:
    """Add ``_pos``, the 1-based position of each row within its class in hash order of (key, seed), and ``_n``, the class's rows.

    The first digits of the hash cut every class into slices of about equal
    size. Rows are numbered within their slice, after the counted rows of the
    slices before it, so a large class (the negatives of a rare failure) is
    spread over many tasks.
    """
    sliced = df.withColumn("_hash", hash_order(key, seed)).withColumn("_slice", F.substring("_hash", 1, 3))
    whole = Window.partitionBy("_class")
    earlier = whole.orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    counts = sliced.groupBy(F.col(label).alias("_class"), F.col("_slice").alias("_of")).agg(F.count(F.lit(1)).alias("_rows"))
    counts = lookup(
        counts.select("_class", "_of", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"), F.sum("_rows").over(whole).alias("_n"))
    )
    within = F.row_number().over(Window.partitionBy(label, "_slice").orderBy("_hash", key))
    ranked = sliced.withColumn("_pos", within).join(counts, F.col(label).eqNullSafe(F.col("_class")) & F.col("_slice").eqNullSafe(F.col("_of")))
    return ranked.withColumn("_pos", F.col("_pos") + F.col("_before")).drop("_hash", "_slice", "_class", "_of", "_before")


def stratified_split(df: DataFrame, key: str, label: str, test: float = 0.2, seed: int = 42) -> DataFrame:
    """Hold out round(test x n) rows of each class, taken in hash order of (key, seed)."""
    held_out = F.col("_pos") <= F.floor(F.col("_n") * F.lit(test) + F.lit(0.5))
    return _hash_positions(df, key, label, seed).withColumn("split", F.when(held_out, "test").otherwise("train")).drop("_pos", "_n")


def stratified_folds(df: DataFrame, key: str, label: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Fold = position within the class (hash order, 0-based) modulo ``k``."""
    return _hash_positions(df, key, label, seed).withColumn("fold", ((F.col("_pos") - 1) % k).cast("int")).drop("_pos", "_n")


def chronological_split(
    df: DataFrame, by: Sequence[str], order: str, train: float = 0.8, validation: float | None = None
) -> DataFrame:
    """First floor(train x n) rows of each series train, the rest test.

    With ``validation``, the last max(1, floor(validation x n_train)) training
    rows become ``validation``.
    """
    ranked = number_rows(df, list(by), [F.col(order)], "_pos")
    sizes = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    out = ranked.join(lookup(sizes), list(by))
    n_train = F.floor(F.col("_n") * F.lit(train))
    split = F.when(F.col("_pos") <= n_train, "train").otherwise("test")
    if validation is not None:
        n_val = F.greatest(F.lit(1), F.floor(n_train * F.lit(validation)))
        split = F.when((F.col("_pos") <= n_train) & (F.col("_pos") > n_train - n_val), "validation").otherwise(split)
    return out.withColumn("split", split).drop("_pos", "_n")


def union_sources(sources: dict[str, DataFrame], tag: str = "source") -> DataFrame:
    """Stack tables by column name with a source tag; duplicates are kept."""
    out = None
    for name, df in sources.items():
        tagged = df.withColumn(tag, F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def resample(df: DataFrame, key: str, n: int | None = None, seed: int = 7) -> DataFrame:
    """Draw ``n`` rows with replacement (default: as many as there are rows).

    Rows are numbered once (skew-safe), draw i picks row floor(u_i x N) + 1,
    and the draws are joined to the rows on that number. The join key is
    uniform, so no task gets a hot key.
    """
    numbered = number_rows(df, [], [F.col(key)], "_idx")
    total = df.count()
    if total == 0:
        return df.limit(0).withColumn("draw", F.lit(0).cast("long"))
    n = total if n is None else n
    draws = df.sparkSession.range(n).select(
        F.col("id").alias("draw"), (F.floor(uniform(seed, "id") * F.lit(total)) + 1).cast("long").alias("_idx")
    )
    return draws.join(numbered, "_idx").drop("_idx")


def add_noise(df: DataFrame, cols: Sequence[str], key: str, level: float = 0.075, extra: int = 0, seed: int = 11) -> DataFrame:
    """Multiply each cell by N(1, level); optionally append ``extra`` N(0, 1) decoy columns."""
    out = df.withColumns(
        {c: F.col(c).cast("double") * (F.lit(1.0) + F.lit(level) * normal(seed + i, key)) for i, c in enumerate(cols)}
    )
    for j in range(extra):
        out = out.withColumn(f"decoy_{j}", normal(seed + 1000 + j, key))
    return out


# Jitter of the bootstrap resampler: normal sigma per sensor and the tool-wear
# step (uniform integer in -3..3), then clipping to plausible ranges.
JITTER_SIGMA = {"air_temp_k": 0.3, "process_temp_k": 0.3, "rotational_speed_rpm": 25.0, "torque_nm": 1.0}
WEAR_STEP = 3
CLIP = {
    "air_temp_k": (295.0, 305.0),
    "process_temp_k": (305.0, 315.0),
    "rotational_speed_rpm": (1100.0, 3000.0),
    "torque_nm": (3.0, 80.0),
    "tool_wear_min": (0.0, 260.0),
}
# Tool wear failures happen at a wear drawn from U(200, 240) with probability
# 51/120; random failures hit 0.1% of rows.
TWF_RANGE = (200.0, 240.0)
TWF_PROB = 51.0 / 120.0
RANDOM_FAILURE = 0.001
# Failure type by flag. A reading with several flags has the type of the first.
FAILURE_TYPES = {
    "hdf": "Heat Dissipation Failure",
    "pwf": "Power Failure",
    "osf": "Overstrain Failure",
    "twf": "Tool Wear Failure",
    "rnf": "Random Failures",
}


def bootstrap_jitter(df: DataFrame, key: str, n: int | None = None, seed: int = 7) -> DataFrame:
    """Resample readings with replacement, jitter and clip the sensors, round, and relabel.

    Labels follow the failure rules, except that tool wear fails at a random
    wear level with a fixed probability, and a small share of rows fail at
    random. ``reading_id`` of an augmented row is its draw number.
    """
    from tribo.operators.clean import failure_rules

    drawn = resample(df, key, n, seed)
    jit = {}
    for i, (c, s) in enumerate(JITTER_SIGMA.items()):
        lo, hi = CLIP[c]
        v = F.col(c).cast("double") + F.lit(s) * normal(seed + 100 + i, "draw")
        jit[c] = F.least(F.greatest(v, F.lit(lo)), F.lit(hi))
    step = F.floor(uniform(seed + 200, "draw") * F.lit(2 * WEAR_STEP + 1)) - F.lit(WEAR_STEP)
    lo, hi = CLIP["tool_wear_min"]
    jit["tool_wear_min"] = F.least(F.greatest(F.col("tool_wear_min") + step, F.lit(lo)), F.lit(hi))
    out = drawn.withColumns(jit).withColumns(
        {
            "air_temp_k": F.round("air_temp_k", 1),
            "process_temp_k": F.round("process_temp_k", 1),
            "rotational_speed_rpm": F.round("rotational_speed_rpm").cast("int"),
            "torque_nm": F.round("torque_nm", 1),
            "tool_wear_min": F.col("tool_wear_min").cast("int"),
        }
    )
    ruled = failure_rules(out)
    wear_limit = F.lit(TWF_RANGE[0]) + F.lit(TWF_RANGE[1] - TWF_RANGE[0]) * uniform(seed + 300, "draw")
    twf = ((F.col("tool_wear_min") >= wear_limit) & (uniform(seed + 400, "draw") < TWF_PROB)).cast("int")
    rnf = (uniform(seed + 500, "draw") < RANDOM_FAILURE).cast("int")
    ruled = ruled.withColumns({"twf": twf, "rnf": rnf})
    failure = F.greatest("hdf", "pwf", "osf", "twf", "rnf")
    kinds = F.coalesce(*[F.when(F.col(flag) == 1, name) for flag, name in FAILURE_TYPES.items()], F.lit("No Failure"))
    return ruled.withColumns(
        {"machine_failure": F.coalesce(failure, F.lit(0)).cast("int"), "failure_type": kinds, key: F.col("draw")}
    ).drop("draw", "target", "power_w", "overstrain", "temp_diff_k")
