"""Secrets in texts: known formats, and strings that look random.

Known formats are found by pattern. Any other long string is judged by two
character models, one of random strings and one of ordinary identifiers and
words. The log-likelihood ratio of the two says which one more likely wrote it.
The models are trained on strings of the corpus that the patterns label.
Everything is built from SQL functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tribo.llm.texts import running_total
from tribo.sources.tables import load

# Pattern, the group whose length counts, and the least length of each known format.
FORMATS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    "access": (r"(AKIA[A-Z0-9]+)", 1, 18),
    "hex": (r"([0-9a-f]{16,})", 1, 16),
}
# Strings that the character models judge.
RANDOM = "random"
CANDIDATE = r"([A-Za-z0-9+/_=-]{20,})"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
# About so many documents, spread evenly over the corpus by a hash, have strings that the models are trained on.
SAMPLE_DOCS = 4_000
# Log odds per character pair, and number of different characters, from which a string counts as random.
RATIO, DIFFERENT = 0.5, 10
NO_SPANS = "array<struct<start:int,order:int,kind:string,end:int,found:string>>"


def find_spans(docs: DataFrame, kind: str, pattern: str, group: int, least: int, order: int) -> DataFrame:
    """Add column ``kind``: (start, order, kind, end, found) of the matches whose ``group`` has ``least`` characters.

    The text between the matches gives their positions, counted in code points.
    """
    text, hit = F.col("text"), F.col("text").rlike(pattern)
    matches = F.when(hit, F.regexp_extract_all(text, F.lit(f"(?:{pattern})"), F.lit(0)))
    gaps = F.when(hit, F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap)))
    steps = F.zip_with(F.slice("gaps", 1, F.size("matches")), "matches", lambda gap, match: gap + F.length(match))
    span = lambda end, match: F.struct(
        (end - F.length(match)).alias("start"),
        F.lit(order).alias("order"),
        F.lit(kind).alias("kind"),
        end.alias("end"),
        F.regexp_extract(match, pattern, group).alias("found"),
    )
    return (
        docs.withColumns({"matches": matches, "gaps": gaps})
        .withColumn("ends", running_total(steps))
        .withColumn(kind, F.filter(F.zip_with("ends", "matches", span), lambda s: F.length(s["found"]) >= least))
        .withColumn(kind, F.coalesce(kind, F.array().cast(NO_SPANS)))
        .drop("matches", "gaps", "ends")
    )


def known_formats(docs: DataFrame) -> DataFrame:
    """Add a column of spans for each known format."""
    for order, (kind, (pattern, group, least)) in enumerate(FORMATS.items()):
        docs = find_spans(docs, kind, pattern, group, least, order)
    return docs


def pairs(string: Column) -> Column:
    """The character pairs of a string, as positions in a table with a row and a column per character."""
    places = F.transform(F.split(string, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    inner = F.size(places) - 1
    table = F.zip_with(F.slice(places, 1, inner), F.slice(places, 2, inner), lambda a, b: F.when((a >= 0) & (b >= 0), a * len(ALPHABET) + b))
    return F.filter(table, lambda place: place.isNotNull())


def train(docs: DataFrame) -> list[float]:
    """Log-likelihood ratio, random over ordinary, of each pair of characters of the alphabet.

    Strings of a known format are the random ones; ordinary ones are the other
    identifiers and words of the same documents. Without any of those, all
    ratios are 0.
    """
    share = min(1.0, SAMPLE_DOCS / max(1, docs.count()))
    drawn = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) < share * (1 << 30)
    sample = docs.select("text").where(F.col("text").isNotNull() & drawn)
    labelled = known_formats(sample).select(F.flatten(F.array(*FORMATS))["found"].alias("random"), "text")
    words = F.regexp_extract_all("text", F.lit(r"([A-Za-z][A-Za-z0-9_-]{5,})"), F.lit(1))
    classes = {1: F.array_distinct("random"), 0: F.array_except(words, "random")}
    both = F.array(*[F.struct(F.lit(label).alias("label"), strings.alias("strings")) for label, strings in classes.items()])
    strings = labelled.select(F.inline(both)).select("label", F.explode("strings").alias("string"))
    seen = strings.select("label", F.explode(pairs(F.col("string"))).alias("pair"))
    size = len(ALPHABET)
    counts, likely = [[0] * size**2 for _ in range(2)], [[], []]
    for row in seen.groupBy("label", "pair").count().collect():  # one row per pair of characters at most
        counts[row["label"]][row["pair"]] = row["count"]
    smooth = (0.5, 5.0)  # a random string can have any pair, also one that the known formats lack
    for label, count in enumerate(counts):
        for row in range(0, size**2, size):
            total = sum(count[row : row + size]) + smooth[label] * size
            likely[label] += [(n + smooth[label]) / total for n in count[row : row + size]]
    ratio = lambda pair: math.log(likely[1][pair] / likely[0][pair])
    return [ratio(pair) if any(counts[0]) else 0.0 for pair in range(size**2)]


def scan(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """doc_id, a column of spans for each known format, and ``random`` for strings that only the models find.

    A null text has no spans. Repeated rows give repeated rows, a null doc_id
    stays null, other columns are ignored.
    """
    found = find_spans(known_formats(docs.select("doc_id", "text")), RANDOM, CANDIDATE, 1, 1, len(FORMATS))
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")
    score = lambda string: F.aggregate(pairs(string), F.lit(0.0), lambda total, pair: total + F.get(table, pair)) / F.length(string)
    known = F.flatten(F.array(*FORMATS))
    odd = lambda s: (
        (F.size(F.array_distinct(F.split(s["found"], ""))) >= DIFFERENT)
        & ~F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
        & (score(s["found"]) > RATIO)
    )
    return found.select("doc_id", *FORMATS, F.filter(RANDOM, odd).alias(RANDOM))


def joined(found: Column) -> Column:
    """Spans as kind:start:end, by start and then by kind."""
    return F.array_join(F.transform(F.array_sort(found), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: the number of each known format, a digest of their spans, and all spans."""
    docs = load(spark, root, "documents")
    known = F.flatten(F.array(*FORMATS))
    return scan(docs, train(docs)).select(
        "doc_id",
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in FORMATS],
        F.sha2(joined(known), 256).alias("base_sha256"),
        joined(F.concat(known, RANDOM)).alias("spans"),
    )
