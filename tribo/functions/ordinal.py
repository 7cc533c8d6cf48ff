"""Exact positions and running totals that stay balanced when one group is hot.

A window partitioned by a key sends the whole key to one task. When one key
(one machine, one class of a binary label, one bearing) can hold a large share
of the rows, that task becomes the bottleneck. The helpers here range-partition
on (key, order) instead, so a hot key is spread over many tasks, work out
positions inside each partition, and add the counts of the earlier partitions.
The per-partition table they join back has at most (keys + partitions) rows.

The range-partitioned rows are checkpointed once before they feed both the
per-partition counts and the rows themselves: the partition bounds come from
a sample, and two evaluations could otherwise split the rows differently.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tribo.session import lookup, stable


def _n_partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _null_safe_join(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    cond = [left[c].eqNullSafe(right[c]) for c in cols]
    joined = left.join(right, cond, "inner")
    for c in cols:
        joined = joined.drop(right[c])
    return joined


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    name: str = "rn",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1-based position of each row within ``keys`` by ``order``.

    Equal to ``row_number() over (partition by keys order by order)`` when the
    order is total; with ties the tied rows get distinct positions in some order.
    """
    keys = list(keys)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    n = _n_partitions(df, partitions)
    ranged = stable(
        df.repartitionByRange(n, *[F.col(k) for k in keys], *order_cols)
        .sortWithinPartitions(*[F.col(k) for k in keys], *order_cols)
        .withColumn("__nr_pid", F.spark_partition_id())
        .withColumn("__nr_pos", F.monotonically_increasing_id())
    )
    stats = ranged.groupBy("__nr_pid", *keys).agg(F.min("__nr_pos").alias("__nr_first"), F.count(F.lit(1)).alias("__nr_n"))
    earlier = Window.partitionBy(*keys).orderBy("__nr_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("__nr_offset", F.coalesce(F.sum("__nr_n").over(earlier), F.lit(0))).drop("__nr_n")
    out = _null_safe_join(ranged, lookup(stats), ["__nr_pid", *keys])
    return out.withColumn(name, (F.col("__nr_offset") + F.col("__nr_pos") - F.col("__nr_first") + F.lit(1)).cast("long")).drop(
        "__nr_pid", "__nr_pos", "__nr_first", "__nr_offset"
    )


def trailing_lists(
    df: DataFrame, value: Column, reach: int, key: str, order: str, name: str, skip: int = 0, block: int = 5000
) -> DataFrame:
    """Add ``name``: ``value`` of the ``reach`` rows before each row and of itself, in order, without the last ``skip``; and ``_pos``.

    Rows near the start of a group get shorter lists. A long group is cut into
    blocks of positions, which also get the last rows of the block before, so it
    spreads over many tasks and still no list misses a row.
    """
    home = F.floor((F.col("_pos") - 1) / block)
    near_end = (F.col("_pos") - 1) % block >= block - reach
    blocks = F.when(near_end, F.array(home, home + 1)).otherwise(F.array(home))
    spread = number_rows(df, [key], [order], "_pos").withColumn("_block", F.explode(blocks))
    window = Window.partitionBy(key, "_block").orderBy("_pos").rowsBetween(-reach, -skip)
    return spread.withColumn(name, F.collect_list(value).over(window)).where(F.col("_block") == home).drop("_block")


def running_sums(
    df: DataFrame,
    order: Sequence[Column | str],
    values: Sequence[str],
    suffix: str = "_cum",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``<v><suffix>`` = running sum of each value column over the global ``order``.

    The order must be total (for example, rows already grouped by the sort key).
    Range partitioning spreads the rows; each task sums its own slice in one
    vectorised pass and the partition totals (one row per partition) give the
    offsets.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    n = _n_partitions(df, partitions)
    ranged = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("__nr_pid", F.spark_partition_id())
    )
    values = list(values)
    schema = T.StructType(ranged.schema.fields + [T.StructField(v + suffix, T.DoubleType()) for v in values])

    def local_cumsum(batches):
        carry = {v: 0.0 for v in values}
        for pdf in batches:
            pdf = pdf.copy()
            for v in values:
                cs = pdf[v].astype("float64").fillna(0.0).cumsum() + carry[v]
                if len(cs):
                    carry[v] = float(cs.iloc[-1])
                pdf[v + suffix] = cs
            yield pdf

    local = stable(ranged.mapInPandas(local_cumsum, schema))
    totals = local.groupBy("__nr_pid").agg(*[F.sum(v).alias("__nr_t_" + v) for v in values])
    earlier = Window.orderBy("__nr_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "__nr_pid", *[F.coalesce(F.sum("__nr_t_" + v).over(earlier), F.lit(0.0)).alias("__nr_o_" + v) for v in values]
    )
    out = local.join(F.broadcast(offsets), "__nr_pid")
    for v in values:
        out = out.withColumn(v + suffix, F.col(v + suffix) + F.col("__nr_o_" + v)).drop("__nr_o_" + v)
    return out.drop("__nr_pid")


def running_extreme(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    value: str,
    largest: bool = True,
    name: str = "best",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = running max (or min) of ``value`` within ``keys`` over ``order``.

    NULL values are skipped: a row keeps the best so far, and rows before the
    first value get NULL. A hot key is range-partitioned over many tasks;
    each task takes the running best of its slice, and the best of the
    earlier slices of the same key (one row per key and task) is folded in.
    """
    keys = list(keys)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    n = _n_partitions(df, partitions)
    ranged = (
        df.repartitionByRange(n, *[F.col(k) for k in keys], *order_cols)
        .sortWithinPartitions(*[F.col(k) for k in keys], *order_cols)
        .withColumn("__nr_pid", F.spark_partition_id())
    )
    schema = T.StructType(ranged.schema.fields + [T.StructField(name, T.DoubleType())])

    def local_best(batches):
        prev_key, carry = None, float("nan")
        for pdf in batches:
            pdf = pdf.reset_index(drop=True)
            if pdf.empty:
                yield pdf.assign(**{name: pd.Series([], dtype="float64")})
                continue
            group = pdf[keys].astype("object").where(pdf[keys].notna(), None).apply(tuple, axis=1)
            x = pdf[value].astype("float64")
            by = x.groupby(group, sort=False)
            best = (by.cummax() if largest else by.cummin()).groupby(group, sort=False).ffill()
            head = group == group.iloc[0]
            if group.iloc[0] == prev_key and carry == carry:
                pick = np.fmax if largest else np.fmin
                best[head] = pick(best[head].to_numpy(), carry)
            prev_key, carry = group.iloc[-1], float(best.iloc[-1])
            pdf[name] = best
            yield pdf

    local = stable(ranged.mapInPandas(local_best, schema))
    agg = F.max if largest else F.min
    slices = local.groupBy("__nr_pid", *keys).agg(agg(value).alias("__nr_b"))
    earlier = Window.partitionBy(*keys).orderBy("__nr_pid").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("__nr_prev", agg("__nr_b").over(earlier)).drop("__nr_b")
    out = _null_safe_join(local, lookup(slices), ["__nr_pid", *keys])
    pick = F.greatest if largest else F.least
    return out.withColumn(name, pick(F.col(name), F.col("__nr_prev"))).drop("__nr_pid", "__nr_prev")


def empty_pdf(columns: Sequence[str]) -> pd.DataFrame:
    return pd.DataFrame({c: [] for c in columns})
