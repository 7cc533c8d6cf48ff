"""Near-duplicate documents by weighted Jaccard similarity of their five-word shingles.

A shingle weighs its count in the text times how rare its words are in the
corpus. Improved consistent weighted sampling turns these weights into a short
signature, in which two texts agree at a place with a probability equal to
their similarity. Texts whose signatures agree in a whole band are compared,
first by signature and then exactly, and linked texts form a class.

Equal texts count once until the end, so a text that is repeated a million
times costs as much as any other.
"""

from __future__ import annotations

import math
from collections import Counter
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tribo.llm.components import components
from tribo.llm.texts import map_texts
from tribo.session import stable
from tribo.sources.tables import load

SHINGLE = 5
SIMILARITY = 0.8
# 12 bands of 4 places: texts of similarity 0.8 meet in at least one band with probability 0.998, those of 0.85 with 0.9998.
BANDS, ROWS = 12, 4
PLACES = BANDS * ROWS
# Signatures of texts of similarity 0.8 agree in this share of places at least, four standard deviations below 0.8.
ALIKE = 0.57
# Texts this alike by signature share their neighbours, see ``gather``.
SAME = 0.85
# A word in fewer documents than this share counts as equally rare, so only the words above it, at most the mean
# length of a document divided by the share, have a frequency that must be known everywhere.
FREQUENT = 0.01
# Texts of one group that a task compares; a larger group is split into pairs of parts of half that size.
GROUP = 4000


def word_rarity(docs: DataFrame) -> dict[bytes, float]:
    """ln(documents / documents with the word) of each frequent word, counted over all documents.

    A task first leaves out words that too few of its documents have, which lowers
    a share by a tenth of ``FREQUENT`` at most. The words that may be frequent by
    that are then counted in full, so the partitions make no difference.
    """

    def count(batches):
        seen, total = Counter(), 0
        for batch in batches:
            for text in batch.column("text").to_pylist():
                seen.update(set(text.encode().split()))
                total += 1
        words = {w: n for w, n in seen.items() if n >= FREQUENT / 10 * total} | {b"": total}
        yield pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.binary()), pa.array(words.values(), pa.int64())], ["word", "n"])

    texts = docs.select("text").where("text IS NOT NULL")
    added = lambda counts: counts.groupBy("word").agg(F.sum("n").alias("n"))
    counts = stable(added(texts.mapInArrow(count, "word binary, n long")))
    total = counts.where("word = X''").first()["n"] if not counts.isEmpty() else 0
    likely = counts.where((F.col("n") >= 0.89 * FREQUENT * total) & (F.col("word") != F.lit(b""))).collect()
    likely = frozenset(bytes(r["word"]) for r in likely)

    def recount(batches):
        seen = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                seen.update(likely.intersection(text.encode().split()))
        yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], ["word", "n"])

    frequent = added(texts.mapInArrow(recount, "word binary, n long")).where(F.col("n") >= FREQUENT * total).collect()
    return {bytes(r["word"]): math.log(total / r["n"]) for r in frequent}


def shingles(text: str, rarity: dict[bytes, float]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of a text, sorted, and their weights. A shorter text is one shingle."""
    words = text.encode().split()
    size, n = min(SHINGLE, len(words)), len(words)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.float32)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, n)
    rare = np.fromiter(map(rarity.get, words, repeat(-math.log(FREQUENT))), np.float32, n)
    joined, weight = np.zeros(n - size + 1, np.uint64), np.ones(n - size + 1, np.float32)
    for k in range(size):
        joined = (joined ^ hashes[k : n - size + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        joined ^= joined >> np.uint64(29)
        weight += rare[k : n - size + 1 + k] / size
    joined, first, count = np.unique(joined, return_index=True, return_counts=True)
    return joined, weight[first] * count


class Sampler:
    """Improved consistent weighted sampling, with the random numbers of a shingle looked up by its hash."""

    def __init__(self):
        draw = np.random.default_rng(7)
        self.steps = draw.gamma(2, 1, 1 << 14).astype(np.float32)
        self.costs = np.log(draw.gamma(2, 1, 1 << 14)).astype(np.float32)
        self.places = draw.integers(0, 1 << 63, PLACES, np.uint64) * np.uint64(2) + np.uint64(1)

    def signature(self, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """For each place the sampled shingle and the level of its weight, as one hash."""
        best, found, place = np.full(PLACES, np.inf, np.float32), np.zeros(PLACES, np.uint64), np.arange(PLACES)
        for at in range(0, len(hashes), 512):  # so many that the intermediate arrays stay in the processor's cache
            part, logs = hashes[at : at + 512], np.log(weights[at : at + 512])[:, None]
            mixed = part[:, None] * self.places
            step = self.steps.take((mixed >> np.uint64(50)).view(np.int64))
            cost = self.costs.take(((mixed >> np.uint64(36)) & np.uint64(0x3FFF)).view(np.int64))
            shift = (mixed >> np.uint64(4)).astype(np.uint32).astype(np.float32) * np.float32(2**-32)
            level = np.floor(logs / step + shift)
            cost -= step * (level - shift + 1)
            row = cost.argmin(0)
            lowest, level = cost[row, place], level[row, place].astype(np.int64).view(np.uint64)
            found = np.where(lowest < best, part[row] + level * np.uint64(0xD6E8FEB86659FD93), found)
            best = np.minimum(lowest, best)
        return found


def signatures(docs: DataFrame, rarity: dict[bytes, float]) -> DataFrame:
    """One row per distinct text: ``digest``, a document that has it, the keys of its bands, and a short signature."""
    shared = docs.sparkSession.sparkContext.broadcast((Sampler(), rarity))  # bounded by FREQUENT

    def sign(text: str) -> tuple[list[int], bytes]:
        sampler, rare = shared.value
        places = sampler.signature(*shingles(text, rare))
        keys = [xxhash.xxh3_64_intdigest(band.tobytes(), seed=i) - (1 << 63) for i, band in enumerate(places.reshape(BANDS, ROWS))]
        return keys, (places >> np.uint64(40)).astype(np.uint8).tobytes()

    rows = docs.select("doc_id", "text", F.md5("text").alias("digest")).where("text RLIKE '[^ \\\\t-\\\\r]'")
    signed = map_texts(rows, {"keys": "array<long>", "signature": "binary"}, sign, keep=["digest", "doc_id"])
    return signed.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.first("keys").alias("keys"), F.first("signature").alias("signature"))


def agreement(signature: np.ndarray, others: np.ndarray) -> np.ndarray:
    return (others == signature).mean(1)


def gather(members: list[tuple[str, bytes]]) -> tuple[list[tuple[str, str]], list[tuple[str, bytes]]]:
    """Join texts that may be similar to a few of them, the hubs: the edges, and the hubs.

    A text is joined to the hubs whose signatures are alike, unless these are
    connected already, and becomes a hub itself unless one is nearly the same.
    Distance obeys the triangle inequality, so whatever is similar to a text
    that is nearly the same as a hub is alike to that hub too, and no similar
    pair ends up unconnected. There are fewer edges than texts.
    """
    edges, hubs, known, group = [], [], np.zeros((16, PLACES), np.uint8), np.zeros(16, int)
    for digest, signature in members:
        own = np.frombuffer(signature, np.uint8)
        share = agreement(own, known[: len(hubs)])
        near = np.flatnonzero(share >= ALIKE)
        joined, first = np.unique(group[near], return_index=True)
        edges += [(digest, hubs[i][0]) for i in near[first]]
        if len(joined) > 1:
            group[np.isin(group, joined)] = joined[0]
        if not (share >= SAME).any():
            if len(hubs) == len(known):
                known, group = np.concatenate([known, np.zeros_like(known)]), np.concatenate([group, np.zeros_like(group)])
            known[len(hubs)], group[len(hubs)] = own, joined[0] if len(joined) else len(hubs) + 1
            hubs.append((digest, signature))
    return edges, hubs


MEETING = "key long, digest string, signature binary, hub string"


def meet(batches):
    """Within a task, gather the texts of each band key. Rows are edges (with ``hub``) or hubs (without)."""
    groups: dict[int, list[tuple[str, bytes]]] = {}
    for batch in batches:
        for key, digest, signature in zip(*(batch.column(c).to_pylist() for c in ("key", "digest", "signature"))):
            groups.setdefault(key, []).append((digest, signature))
    out = []
    for key, members in groups.items():
        edges, hubs = gather(members) if len(members) > 1 else ([], members)
        out += [(key, digest, signature, None) for digest, signature in hubs]
        out += [(None, digest, None, hub) for digest, hub in dict.fromkeys(edges)]
    columns = zip(*out) if out else [[]] * 4
    kinds = [pa.int64(), pa.string(), pa.binary(), pa.string()]
    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["key", "digest", "signature", "hub"])


def candidate_groups(signed: DataFrame) -> DataFrame:
    """Groups outside of which no text has a similar one: node, root.

    Texts meet by band key twice: first within the tasks that hold them, then
    only the hubs of each task, so a key that very many texts share is never in
    one task as a whole.
    """
    bands = signed.select(F.explode("keys").alias("key"), "digest", "signature")
    local = stable(bands.mapInArrow(meet, MEETING))
    hubs = local.where("hub IS NULL").select("key", "digest", "signature")
    between = hubs.repartition("key").mapInArrow(meet, MEETING)
    edges = local.unionByName(between).where("hub IS NOT NULL")
    return components(edges.select(F.col("digest").alias("a"), F.col("hub").alias("b")))


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity: the common weight over the joint weight."""
    if len(a[0]) > len(b[0]):
        a, b = b, a
    if not len(a[0]):
        return float(not len(b[0]))
    at = np.minimum(np.searchsorted(b[0], a[0]), len(b[0]) - 1)
    common = np.where(b[0][at] == a[0], np.minimum(a[1], b[1][at]), 0).sum()
    return float(common / (a[1].sum() + b[1].sum() - common))


def link(texts: dict[str, tuple[bytes, str]], rarity: dict[bytes, float]) -> list[tuple[str, str]]:
    """Edges that connect exactly the texts that similar pairs connect.

    A text is compared with those alike by signature, well-connected ones
    first, and not with texts that it is connected to already.
    """
    names = sorted(texts)
    signs = np.array([np.frombuffer(texts[n][0], np.uint8) for n in names])
    weighed = [shingles(texts[n][1], rarity) for n in names]
    group, links, edges = np.arange(len(names)), np.zeros(len(names)), []
    for i in range(1, len(names)):
        share = agreement(signs[i], signs[:i])
        near = np.flatnonzero(share >= ALIKE)
        for j in near[np.lexsort((-share[near], -links[near]))]:
            if group[i] != group[j] and similarity(weighed[i], weighed[j]) >= SIMILARITY:
                group[group == group[i]] = group[j]
                links[[i, j]] += 1
                edges.append((names[i], names[j]))
    return edges


def text_classes(docs: DataFrame) -> DataFrame:
    """The class of each distinct text that has a word: ``digest``, ``class_id``, and the digest of its first text."""
    rarity = word_rarity(docs)
    signed = stable(signatures(docs, rarity))
    groups = candidate_groups(signed)
    members = signed.join(groups, F.col("digest") == F.col("node")).select("digest", "doc_id", "signature", "root")
    parts = members.groupBy("root").agg(F.ceil(F.count("*") / F.lit(GROUP / 2)).cast("int").alias("parts"))
    # A part meets every other part of its group; a group of one or two parts stays whole.
    own = F.pmod(F.xxhash64("digest"), F.col("parts")).cast("int")
    cells = F.when(F.col("parts") <= 2, F.array(F.lit("0"))).otherwise(
        F.transform(
            F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: p != F.col("part")),
            lambda p: F.concat_ws("-", F.least(p, F.col("part")), F.greatest(p, F.col("part"))),
        )
    )
    placed = members.join(parts, "root").withColumn("part", own).withColumn("cells", cells).select("digest", "doc_id", "signature", "root", "cells")
    texts = docs.select("doc_id", "text", F.md5("text").alias("digest"))
    same = placed["doc_id"].eqNullSafe(texts["doc_id"]) & (placed["digest"] == texts["digest"])
    found = texts.join(placed, same).select(placed["digest"], "signature", "text", "root", F.explode("cells").alias("cell"))
    shared = docs.sparkSession.sparkContext.broadcast(rarity)

    def compare(batches):
        """Rows come sorted by group and part pair, so only one of them is held at a time."""
        held, texts, edges = None, {}, []
        for batch in batches:
            for root, cell, digest, signature, text in zip(*(c.to_pylist() for c in batch.columns)):
                if (root, cell) != held:
                    edges += link(texts, shared.value)
                    held, texts = (root, cell), {}
                texts[digest] = signature, text
        edges += link(texts, shared.value)
        yield pa.RecordBatch.from_arrays([pa.array([e[i] for e in edges], pa.string()) for i in (0, 1)], ["a", "b"])

    sorted_cells = found.select("root", "cell", "digest", "signature", "text").repartition("root", "cell").sortWithinPartitions("root", "cell")
    linked = components(sorted_cells.mapInArrow(compare, "a string, b string"))
    first = (
        signed.join(linked, F.col("digest") == F.col("node"), "left")
        .select("digest", "doc_id", F.coalesce("root", "digest").alias("root"))
    )
    heads = first.groupBy("root").agg(F.min(F.struct("doc_id", "digest")).alias("head"))
    return first.join(heads, "root").select("digest", F.col("head.doc_id").alias("class_id"), F.col("head.digest").alias("first_digest"))


def classes(docs: DataFrame) -> DataFrame:
    """Class of every document: doc_id, ``class_id``, the smallest doc_id of those connected by similar pairs.

    Equal texts are in one class, also those shorter than a shingle. A null
    text, or one of white space only, belongs to no other: its class is its own
    doc_id. Repeated rows give repeated rows, a null doc_id gets the class of
    its text, other columns are ignored.
    """
    rows = docs.select("doc_id", F.md5("text").alias("digest"))
    return rows.join(text_classes(docs), "digest", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def deduplicate(docs: DataFrame) -> DataFrame:
    """The documents without near-duplicates: of each class the one with the smallest doc_id stays, whole.

    Documents without a word stay, null texts too. Repeated rows count as
    copies of each other, so one of them stays; which one, where other columns
    differ, is left open. They change nothing for other documents.
    """
    rows = docs.select("doc_id", F.md5("text").alias("digest"))
    named = stable(rows.join(text_classes(docs), "digest"))
    keyed = lambda found: found.select(F.col("doc_id").alias("__doc_id"), F.col("digest").alias("__digest"))
    here = F.expr("doc_id <=> __doc_id AND md5(text) = __digest")
    surplus = keyed(named.where("NOT (doc_id <=> class_id AND digest = first_digest)").select("doc_id", "digest").distinct())
    kept = docs.join(surplus, here, "left_anti")
    repeated = keyed(named.groupBy("doc_id", "digest").count().where("count > 1"))
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, here, "left_anti").unionByName(kept.join(repeated, here, "left_semi").dropDuplicates(["doc_id", "text"]))


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return classes(load(spark, root, "documents"))
