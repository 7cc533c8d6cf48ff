"""Personal data in texts, and the terms that give away whom it belongs to.

Email addresses, IP addresses, card and phone numbers are found by their form.
They are the protected entities. A term that keeps appearing next to one of them
and hardly anywhere else reveals it even when the entity itself is masked. How
much it reveals is estimated from the whole corpus, as the share of the entity's
information that the term carries; terms above one threshold are generalised,
those above a higher one are removed, wherever they stand in a text with the entity.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tribo.llm.texts import map_texts
from tribo.session import lookup, stable
from tribo.sources.tables import load

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[^\W\d_]{3,}")

# Whether a term reveals an entity is estimated from where it stands up to so many characters before or after it,
# on other lines too: in a signature the name is above the address.
CONTEXT = 60
# Different contexts in which a term must accompany an entity. Copies of one passage count once.
SUPPORT = 3
# Shares of an entity's information from which a term is generalised, and from which it is removed.
GENERALISE, REMOVE = 0.7, 0.95
# Up to so many terms are sent to every task; more are joined by shuffling.
BROADCAST_ROWS = 100_000


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from the left. Going back from each @ keeps this linear in very long words."""
    end = 0
    while (at := text.find("@", end)) >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        end = found.end() if found else at + 1
        if found:
            yield start, end


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def personal_data(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (exclusive) of the personal data in a text, by kind and start."""
    digits = lambda m: "".join(filter(str.isdigit, m.group()))
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in ADDRESS.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m.group().split("."))]
    found += [("card", *m.span()) for m in CARD.finditer(text) if 13 <= len(digits(m)) <= 19 and _luhn(digits(m))]
    return found + [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]


def _covered(text: str, spans: list[tuple[str, int, int]]) -> bytearray:
    """One for each character within a span, zero for the others."""
    covered = bytearray(len(text))
    for _, start, end in spans:
        covered[start:end] = b"\1" * (end - start)
    return covered


def _neighbours(text: str, spans: list[tuple[str, int, int]]) -> Iterator[tuple[str, str, str | None]]:
    """Entity, context and term of the terms near each span, other personal data excepted. Without any, the term is null."""
    covered = _covered(text, spans)
    for kind, start, end in spans:
        entity = f"{kind}:{xxhash.xxh3_128_hexdigest(text[start:end].lower())}"
        near = WORD.finditer(text, max(0, start - CONTEXT), end + CONTEXT)
        terms = sorted({m.group().lower() for m in near if covered.find(1, *m.span()) < 0})
        context = xxhash.xxh3_64_hexdigest(" ".join(terms))
        for term in terms or [None]:
            yield entity, context, term


def mentions(docs: DataFrame) -> DataFrame:
    """Personal data and the terms near it, one row each: digest, entity, context, term."""

    def find(batches):
        for batch in batches:
            rows = [
                (digest, *row)
                for digest, text in zip(*(c.to_pylist() for c in batch.columns))
                if text and (spans := personal_data(text))
                for row in dict.fromkeys(_neighbours(text, spans))
            ]
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], ["digest", "entity", "context", "term"])

    texts = docs.select(F.md5("text").alias("digest"), "text").where("text RLIKE '[@0-9]'")
    return texts.mapInArrow(find, "digest string, entity string, context string, term string")


def document_frequency(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """In how many different texts each of the terms occurs: term, documents. The empty term has the number of all texts.

    Other terms may have rows too.
    """
    few = terms.count() <= BROADCAST_ROWS
    wanted = docs.sparkSession.sparkContext.broadcast({r["term"] for r in terms.collect()}) if few else None

    def find(batches):
        for batch in batches:
            texts = dict(zip(*(c.to_pylist() for c in batch.columns)))
            words = ({w.lower() for w in set(WORD.findall(text))} for text in texts.values())
            held = [["", *(w & wanted.value if wanted else w)] for w in words]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), pa.array(held, pa.list_(pa.string()))], ["digest", "terms"])

    def count(batches):
        seen = Counter()
        for batch in batches:
            seen.update(batch.column("terms").flatten().to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["term", "documents"])

    texts = docs.select(F.md5("text").alias("digest"), "text").where("text IS NOT NULL")
    once = texts.mapInArrow(find, "digest string, terms array<string>").groupBy("digest").agg(F.first("terms").alias("terms"))
    counts = once.select("terms").mapInArrow(count, "term string, documents long")
    return counts.groupBy("term").agg(F.sum("documents").alias("documents"))


def revealing_terms(docs: DataFrame) -> DataFrame:
    """Which terms reveal an entity of a text: digest, ``terms`` (term, and whether it is removed).

    All numbers are of different texts, so copies change nothing.
    """
    near = stable(mentions(docs))
    together = near.where("term IS NOT NULL").groupBy("entity", "term")
    together = together.agg(F.countDistinct("context").alias("contexts"), F.countDistinct("digest").alias("texts"))
    likely = stable(together.where(F.col("contexts") >= SUPPORT))
    none = near.limit(0).groupBy("digest").agg(F.collect_set(F.struct("term", F.lit(True).alias("removed"))).alias("terms"))
    if likely.isEmpty():
        return none
    frequency = stable(document_frequency(docs, likely.select("term").distinct()))
    total = frequency.where("term = ''").first()["documents"]
    entities = near.groupBy("entity").agg(F.countDistinct("digest").alias("entity_texts"))
    information = F.log(F.lit(float(total)) / F.col("entity_texts"))
    carried = information + F.log(F.col("texts") / F.col("documents"))
    strong = (
        likely.join(frequency, "term")
        .join(entities, "entity")
        .withColumn("disclosed", F.try_divide(carried, information))
        .where(F.col("disclosed") >= GENERALISE)
        .select("entity", "term", (F.col("disclosed") >= REMOVE).alias("removed"))
    )
    held = near.select("digest", "entity").distinct()
    found = held.join(strong, "entity").groupBy("digest", "term").agg(F.max("removed").alias("removed"))
    return found.groupBy("digest").agg(F.collect_set(F.struct("term", "removed")).alias("terms"))


def with_terms(docs: DataFrame) -> DataFrame:
    """The documents with the terms that reveal an entity of their text as ``__terms``."""
    terms = lookup(revealing_terms(docs).toDF("__digest", "__terms"))
    return docs.withColumn("__digest", F.md5("text")).join(terms, "__digest", "left").drop("__digest")


def revealing(text: str, terms: list[dict] | None, spans: list[tuple[str, int, int]]) -> list[tuple[int, int, bool]]:
    """Start and end of each of the terms in the whole text, outside of the spans, and whether it is removed."""
    if not terms:
        return []
    removed, covered = {t["term"]: t["removed"] for t in terms}, _covered(text, spans)
    found = ((*m.span(), removed.get(m.group().lower())) for m in WORD.finditer(text))
    return [(start, end, gone) for start, end, gone in found if gone is not None and covered.find(1, start, end) < 0]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id, and the kind, start and end of personal data (``based``) and of revealing terms (``revealing``), in order.

    A null text has none. Copies of a text have the same findings, repeated
    rows give repeated rows, a null doc_id stays null, other columns are ignored.
    """

    def find(text: str, terms: list[dict] | None) -> tuple[list[str], list[str]]:
        spans = personal_data(text)
        based = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        return based, [f"{TERM}:{start}:{end}" for start, end, _ in revealing(text, terms, spans)]

    found = with_terms(docs.select("doc_id", "text"))
    return map_texts(found, {"based": "array<string>", "revealing": "array<string>"}, find, using=["__terms"])


def mask(text: str, terms: list[dict] | None) -> str:
    """The text with its personal data replaced by their kinds, and revealing terms generalised or removed."""
    based = personal_data(text)
    spans = [(start, end, f"[{kind.upper()}]") for kind, start, end in based]
    spans += [(start, end, "" if removed else "[TERM]") for start, end, removed in revealing(text, terms, based)]
    out, at = [], 0
    for start, end, name in sorted(spans):
        if start >= at:
            out += [text[at:start], name]
        at = max(at, end)
    return "".join(out) + text[at:]


def sanitise(docs: DataFrame) -> DataFrame:
    """The documents, all columns as they were, with masked texts. A null text stays null."""
    found = with_terms(docs).withColumn("__null", F.col("text").isNull())
    others = [c for c in docs.columns if c != "text"]
    masked = map_texts(found, {"__masked": "string"}, lambda text, terms: (mask(text, terms),), [*others, "__null"], ["__terms"])
    return masked.withColumn("text", F.when(~F.col("__null"), F.col("__masked"))).select(*docs.columns)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: the number of each kind, a digest of their spans, and all spans."""
    found = find_personal_data(load(spark, root, "documents"))
    number = lambda kind: F.size(F.filter("based", lambda s: s.startswith(f"{kind}:"))).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(number, KINDS),
        F.sha2(F.array_join("based", ","), 256).alias("base_sha256"),
        F.array_join(F.concat("based", "revealing"), ",").alias("spans"),
    )
