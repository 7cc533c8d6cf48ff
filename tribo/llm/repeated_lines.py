"""Lines that many documents repeat, such as licence headers and menus: all but the first document lose them.

Lines are compared by hash. The hashes are range-partitioned, and each
partition is sorted by hash, document and position, so the first document with
a line comes first and every later one loses it. Texts never move: the result is
a bitmap for each document that loses a line.

All steps are SQL functions, without Python workers.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tribo.session import written
from tribo.sources.tables import load

# Shorter lines, such as brackets and bullets, may repeat.
MIN_LENGTH = 10
BLANKS = " \t\n\v\f\r"
# The most frequent lines are told apart by a sketch that tracks so many. Any other line holds a small share of all.
COMMON, TRACKED = 1000, 10_000
WORD = 64

KEPT_LINES_SQL = """
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
        generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS position
    FROM documents
), keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """The line without blanks at its ends and with A to Z in lower case; other letters keep their case."""
    bare = F.trim(line, F.lit(BLANKS))
    ascii_only = F.octet_length(bare) == F.length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, string.ascii_uppercase, string.ascii_lowercase))


def repeated_lines(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Each line that an earlier document has too: ``doc_id`` and ``position`` (from 0).

    Lines repeated within their first document stay. The most frequent lines
    would fill whole partitions, so their first documents, a bounded table, go
    to the lines instead.
    """
    key = line_key(F.col("line"))
    split = docs.where("doc_id IS NOT NULL").select("doc_id", F.posexplode(lines_of(F.col("text"))).alias("position", "line"))
    hashed = split.select("doc_id", "position", key.alias("key")).where(F.length("key") >= min_length)
    lines = written(hashed.select("doc_id", "position", F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("check")), "lines")

    frequent = lines.agg(F.expr(f"approx_top_k(hash, {COMMON}, {TRACKED})").alias("top")).select(F.explode("top.item").alias("hash"))
    firsts = lines.join(F.broadcast(frequent), "hash").groupBy("hash", "check").agg(F.min("doc_id").alias("first_doc"))
    common = F.broadcast(written(firsts, "common-lines"))
    of_common = lines.join(common, ["hash", "check"])

    order = Window.partitionBy("hash", "check").orderBy("doc_id", "position")
    others = lines.join(common, ["hash", "check"], "left_anti").repartitionByRange("hash", "check")
    of_others = others.withColumn("first_doc", F.first("doc_id").over(order))
    return of_common.unionByName(of_others).where("doc_id > first_doc").select("doc_id", "position")


def keep_bitmaps(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """The lines that each document keeps: ``doc_id`` and ``keep``, an array of ``word`` and ``bits``.

    Bit i of word w stands for line 64 w + i and is 0 if the line goes. Words
    without a 0 are left out, and so are documents that keep every line. A null
    text has one empty line. Rows that repeat a doc_id are one document. Rows
    without a doc_id are left alone and count for no other.
    """
    bit = F.expr(f"shiftleft(1L, position % {WORD})")
    gone = repeated_lines(docs, min_length).repartition("doc_id").groupBy("doc_id", F.expr(f"position div {WORD}").alias("word"))
    words = gone.agg(F.bitwise_not(F.bit_or(bit)).alias("bits"))
    return words.groupBy("doc_id").agg(F.collect_list(F.struct("word", "bits")).alias("keep"))


def kept_text(text: Column, keep: Column) -> Column:
    """The text without the lines that its bitmap drops; a null bitmap keeps all."""
    lines, words = lines_of(text), F.map_from_entries(keep)
    numbers = F.sequence(F.lit(0).cast("long"), F.floor((F.size(lines) - 1) / WORD))
    parts = F.transform(
        numbers,
        lambda w: F.struct(F.coalesce(F.try_element_at(words, w), F.lit(-1)).alias("bits"), F.slice(lines, w.cast("int") * WORD + 1, WORD).alias("lines")),
    )
    kept = F.flatten(F.transform(parts, lambda p: F.filter(p["lines"], lambda _, i: F.getbit(p["bits"], i) == 1)))
    return F.when(keep.isNull(), F.coalesce(text, F.lit(""))).otherwise(F.array_join(kept, "\n"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document has and loses, and a digest of the text that stays."""
    docs = load(spark, root, "documents").select("doc_id", "text")
    bitmaps = written(keep_bitmaps(docs), "keep-bitmaps")
    dropped = F.aggregate("keep", F.lit(0).cast("long"), lambda n, w: n + WORD - F.bit_count(w["bits"]))
    # Bitmaps grow with the documents, so they are never broadcast, not even small ones.
    return docs.join(bitmaps.hint("shuffle_hash"), "doc_id", "left").select(
        "doc_id",
        F.size(lines_of(F.col("text"))).cast("long").alias("n_lines"),
        F.coalesce(dropped, F.lit(0)).cast("long").alias("n_dropped"),
        F.sha2(kept_text(F.col("text"), F.col("keep")), 256).alias("kept_sha256"),
    )
