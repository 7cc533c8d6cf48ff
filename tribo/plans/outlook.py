"""Each machine's chance of failing on a day, from what was known when that day began.

Readings may arrive days late, so a day's forecast counts a reading only once it
was both recorded and received. The chance follows from how many readings the
machine takes a day and how often they fail; with few readings the rate of all
machines weighs in. Per machine, only one row a day is sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tribo.plans.machines import TRAIN_CUTOFF, distinct_readings, readings
from tribo.session import lookup, stable

# The failure rate of all machines counts as much as so many readings of the machine itself.
PRIOR_READINGS = 50


def failure_outlook(df: DataFrame, start: str = TRAIN_CUTOFF) -> DataFrame:
    """``risk`` and what happened (``failed``) for each day from ``start`` on and each machine known by then.

    Days are those with a reading of any machine, and the day after the last,
    for which ``failed`` is null.
    """
    rows = distinct_readings(df).select("machine_id", F.to_date("recorded_at").alias("day"), F.to_date("ingested_at").alias("received"), "machine_failure")
    failing = F.coalesce(F.col("machine_failure") == 1, F.lit(False))
    daily = stable(rows.groupBy("machine_id", "day", "received").agg(F.count("*").alias("n"), F.count_if(failing).alias("failures")))

    covered = daily.where(F.col("day") >= F.lit(start).cast("date")).select("day").distinct()
    tomorrow = covered.agg(F.date_add(F.max("day"), 1).alias("day")).where("day IS NOT NULL")
    days = covered.withColumn("ahead", F.lit(False)).unionByName(tomorrow.withColumn("ahead", F.lit(True)))

    known = daily.groupBy("machine_id", F.date_add(F.greatest("day", "received"), 1).alias("known")).agg(
        F.sum("n").alias("n"), F.sum("failures").alias("failures"), F.min("day").alias("since")
    )
    # A row per machine and calendar day from its first known reading on, then totals so far.
    span = known.groupBy("machine_id").agg(F.min("known").alias("first")).join(F.broadcast(days.agg(F.max("day").alias("last")))).where("first <= last")
    calendar = span.select("machine_id", F.explode(F.sequence("first", "last")).alias("known"))
    so_far = lambda *keys: Window.partitionBy(*keys).orderBy("known").rowsBetween(Window.unboundedPreceding, 0)
    own = calendar.join(known, ["machine_id", "known"], "left").select(
        "machine_id", F.col("known").alias("day"), F.sum("n").over(so_far("machine_id")).alias("n"),
        F.sum("failures").over(so_far("machine_id")).alias("failures"), F.min("since").over(so_far("machine_id")).alias("since"),
    )
    fleet = own.groupBy("day").agg((F.sum("failures") / F.sum("n")).alias("rate"))

    rate = (F.col("failures") + PRIOR_READINGS * F.col("rate")) / (F.col("n") + PRIOR_READINGS)
    a_day = F.col("n") / F.datediff("day", "since")
    happened = daily.groupBy("machine_id", "day").agg(F.max((F.col("failures") > 0).cast("int")).alias("failed"))
    found = own.join(lookup(days), "day").join(lookup(fleet), "day").join(happened, ["machine_id", "day"], "left")
    failed = F.when(~F.col("ahead"), F.coalesce("failed", F.lit(0))).alias("failed")
    return found.select("day", "machine_id", (1 - F.exp(-a_day * rate)).alias("risk"), failed)


def machine_failure_outlook(spark: SparkSession, root: str) -> DataFrame:
    """Chance of failing on each coming day per machine, beside what happened."""
    return failure_outlook(readings(spark, root))


MACHINE_FAILURE_OUTLOOK_SQL = """
WITH r AS (SELECT DISTINCT ON (reading_id) machine_id, recorded_at::DATE AS day, greatest(recorded_at, ingested_at)::DATE AS seen,
                  COALESCE(machine_failure = 1, false) AS bad FROM machine_readings),
c AS (SELECT DISTINCT day FROM r WHERE day >= DATE '2024-05-01'),
d AS (SELECT day, false AS ahead FROM c UNION ALL SELECT max(day) + 1, true FROM c HAVING max(day) IS NOT NULL),
k AS (SELECT d.day, ahead, machine_id, COUNT(*) AS n, COUNT(*) FILTER (bad) AS f, MIN(r.day) AS since
      FROM d JOIN r ON r.seen < d.day GROUP BY ALL),
g AS (SELECT day, SUM(f) / SUM(n) AS rate FROM k GROUP BY day),
h AS (SELECT machine_id, day, MAX(bad::INT) AS failed FROM r GROUP BY ALL)
SELECT k.day, k.machine_id, 1 - exp(-(n / (k.day - since)) * (f + 50 * rate) / (n + 50)) AS risk,
       CASE WHEN NOT ahead THEN COALESCE(failed, 0) END AS failed
FROM k JOIN g ON k.day = g.day LEFT JOIN h ON h.machine_id = k.machine_id AND h.day = k.day
"""
