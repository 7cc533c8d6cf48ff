"""Ranked search with the corpus as the stream: many items look for their best documents in one reading.

The items' terms form an inverted index, which is small and goes to every task.
Documents stream past it. Each adds its score to the items with which it shares
terms, and every item keeps its best few in a heap. The heaps of all tasks are
merged at the end, so neither texts nor an index of the corpus are ever moved.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tribo.llm.texts import map_rows
from tribo.sources.tables import load

TOP = 10
# Items are searched for in blocks of about so many bytes of text, which bounds the index of a block.
BLOCK_BYTES = 32_000_000
# Letters and digits of ASCII and all other characters beyond ASCII belong to terms; only A to Z are lower-cased.
TERM_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))

RANKED_DOCUMENTS_SQL = r"""
WITH counts AS (
    SELECT doc_id, term, count(*) AS tf FROM (
        SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[0-9a-z\x{80}-\x{10FFFF}]+')) AS term
        FROM documents)
    GROUP BY ALL
), sizes AS (SELECT doc_id, sum(tf)::BIGINT AS n FROM counts GROUP BY doc_id),
corpus AS (SELECT count(*) AS docs, sum(n)::BIGINT AS total FROM sizes),
holders AS (SELECT term, count(*) AS df FROM counts GROUP BY term),
wanted AS (
    SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[0-9a-z\x{80}-\x{10FFFF}]+')) AS term
    FROM (SELECT DISTINCT item_id, text FROM benchmark)
), scored AS (
    SELECT item_id, doc_id, sum(floor(1000 * ln((2 * docs + 2) / (2 * df + 1)))::BIGINT
        * ((1000000000 * tf) // (1000 * tf + 8 * (25 + (75 * n * docs) // total))))::BIGINT AS score
    FROM wanted JOIN counts USING (term) JOIN holders USING (term) JOIN sizes USING (doc_id) CROSS JOIN corpus
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 10
"""


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERM_BYTES).split()


class ItemIndex:
    """Inverted index over the terms of a block of items; its weights are set once the corpus is counted."""

    def __init__(self, items: list[tuple]):
        """``items``: id and text of each."""
        self.ids = [item for item, _ in items]
        postings: dict[bytes, list[tuple[int, int]]] = {}
        for number, (_, text) in enumerate(items):
            for term, repeats in Counter(terms(text)).items():
                postings.setdefault(term, []).append((number, repeats))
        self.terms = {term: i for i, term in enumerate(postings)}
        flat = np.array([p for found in postings.values() for p in found], np.int64).reshape(-1, 2)
        self.lengths = np.array([len(found) for found in postings.values()], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.items, self.weights = flat[:, 0], flat[:, 1]

    def weigh(self, docs: int, total: int, holders: dict[int, int]) -> None:
        """``docs`` with a term, ``total`` of their terms, and the documents that hold each term of the index."""
        self.docs, self.total = docs, total
        rare = [math.floor(1000 * math.log((2 * docs + 2) / (2 * holders.get(i, 0) + 1))) for i in range(len(self.terms))]
        self.weights = self.weights * np.repeat(np.array(rare, np.int64), self.lengths)

    def scores(self, text: str | None) -> np.ndarray | None:
        """Score of a document for each item; None if it shares no term with any."""
        counts = Counter(terms(text))
        found = [(self.terms[t], n) for t, n in counts.items() if t in self.terms]
        if not found:
            return None
        term, tf = np.array(found, np.int64).T
        size = 25 + 75 * counts.total() * self.docs // self.total
        gain, lengths = 10**9 * tf // (1000 * tf + 8 * size), self.lengths[term]
        before = np.cumsum(lengths) - lengths
        places = np.arange(lengths.sum()) + np.repeat(self.starts[term] - before, lengths)
        scores = np.zeros(len(self.ids), np.int64)
        np.add.at(scores, self.items[places], self.weights[places] * np.repeat(gain, lengths))
        return scores


def search_block(docs: DataFrame, items: list[tuple], top: int) -> DataFrame:
    """The best documents of each of the items: item_id, ``rank``, doc_id, ``score``."""
    context, index = docs.sparkSession.sparkContext, ItemIndex(items)
    vocabulary = context.broadcast(index.terms)

    def count(rows: Iterator[tuple]) -> Iterator[tuple]:
        holders, filled, total = Counter(), 0, 0
        for (text,) in rows:
            found = terms(text)
            filled, total = filled + bool(found), total + len(found)
            holders.update(vocabulary.value[t] for t in set(found) if t in vocabulary.value)
        yield from [(-1, filled), (-2, total), *holders.items()]

    counted = map_rows(docs.select("text"), {"term": "long", "n": "long"}, count).groupBy("term").agg(F.sum("n").alias("n"))
    counts = {r.term: r.n for r in counted.collect()}  # at most one row for each term of the block
    index.weigh(counts.pop(-1, 0), counts.pop(-2, 0), counts)
    shared = context.broadcast(index)

    def search(rows: Iterator[tuple]) -> Iterator[tuple]:
        index = shared.value
        best, entry = [[] for _ in index.ids], np.ones(len(index.ids), np.int64)  # the lowest score that still gets in
        for doc_id, text in rows:
            scores = index.scores(text)
            for i in np.flatnonzero(scores >= entry) if scores is not None else ():
                if len(best[i]) < top:
                    heapq.heappush(best[i], (int(scores[i]), -doc_id))
                else:
                    heapq.heappushpop(best[i], (int(scores[i]), -doc_id))
                if len(best[i]) == top:
                    entry[i] = best[i][0][0]
        for number, heap in enumerate(best):
            yield from ((number, index.ids[number], -doc, score) for score, doc in heap)

    named = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    heaps = map_rows(named, {"item": "long", "item_id": "long", "doc_id": "long", "score": "long"}, search)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return heaps.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def best_documents(docs: DataFrame, items: DataFrame, top: int = TOP, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """For each item the ``top`` documents with the highest score above 0: item_id, ``rank`` from 1, doc_id, ``score``.

    Equal scores go by ascending doc_id. Null texts have no terms. A document
    without a doc_id counts in the corpus but can't be found. Repeated rows of
    ``items`` are one item, different texts with one item_id are several;
    repeated documents are found repeatedly. Documents are read twice for each
    block of items.
    """
    items = items.select(F.col("item_id").cast("long"), "text").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(max(total, 1) / block_bytes)
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = [search_block(docs, [tuple(r) for r in items.where(block == i).collect()], top) for i in range(blocks)]
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def benchmark_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents most like each benchmark item."""
    return best_documents(load(spark, root, "documents"), load(spark, root, "benchmark"))
