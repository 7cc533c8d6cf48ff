"""Conversation context for live captioning and translation.

Each turn gets the recent distinct history a translator is prompted with:
a bounded sliding window over the conversation's turns, so the work per
turn is constant however long the conversation runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tribo.sources.tables import load

KEEP = 8  # turns looked at, the current one included
USE = 6  # earlier turns joined into the context
_BLANK = r"^[\s\p{Z}]*$"


def rolling_context_of(df: DataFrame, keep: int = KEEP, use: int = USE) -> DataFrame:
    """Per turn: the last ``use`` of the previous ``keep - 1`` turns that are not blank and differ from it."""
    w = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(-(keep - 1), 0)
    recent = F.collect_list(F.struct(F.col("turn").alias("t"), F.col("text").alias("x"))).over(w)
    out = df.withColumn("_recent", F.array_sort(recent))
    current = F.col("text")
    kept = F.filter(
        "_recent",
        lambda s: s["x"].isNotNull() & ~s["x"].rlike(_BLANK) & (current.isNull() | (s["x"] != current)) & (s["t"] != F.col("turn")),
    )
    last = F.slice(kept, F.greatest(F.size(kept) - use + 1, F.lit(1)), use)
    context = F.array_join(F.transform(last, lambda s: s["x"]), "\n")
    return out.select("conv_id", F.col("turn").cast("int").alias("turn"), F.coalesce(context, F.lit("")).alias("context"))


def rolling_context(spark: SparkSession, root: str) -> DataFrame:
    """Context text of up to six earlier distinct non-blank turns, for every turn."""
    return rolling_context_of(load(spark, root, "conversations"))


# The context of every turn, in SQL over the raw table.
ROLLING_CONTEXT_SQL = """
WITH w AS (
  SELECT conv_id, turn, text,
         list(struct_pack(t := turn, x := text)) OVER (PARTITION BY conv_id ORDER BY turn ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS recent
  FROM conversations),
k AS (
  SELECT conv_id, turn,
         list_filter(list_sort(recent), lambda s: s.x IS NOT NULL AND NOT regexp_full_match(s.x, '[\\s\\p{Z}]*')
                     AND (text IS NULL OR s.x <> text) AND s.t <> turn) AS kept
  FROM w)
SELECT conv_id, turn::INT AS turn,
       COALESCE(array_to_string(list_transform(list_slice(kept, greatest(len(kept) - 5, 1), len(kept)), lambda s: s.x), chr(10)), '') AS context
FROM k
"""
