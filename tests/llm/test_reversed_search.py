"""The best documents of each item, against scores worked out one pair at a time. All texts are made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tribo.llm.reversed_search import best_documents, terms

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id long, text string, score double, item long", "item_id long, text string, rank int"


def split(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain(docs, items, top: int) -> set:
    counts = [(doc, Counter(split(text))) for doc, text in docs]
    held = Counter(t for _, c in counts for t in c)
    n, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    found = set()
    for item, text in set(items):
        scored = []
        for doc, c in counts:
            size = 25 + 75 * c.total() * n // max(total, 1)
            weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1)))
            scored.append((-sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 8 * size)) for t in split(text)), doc))
        best = sorted(s for s in scored if s[0] < 0 and s[1] is not None)[:top]
        found |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(best, 1)}
    return found


def test_terms_keep_other_letters():
    text = "Élan_vital 3.14 ÀB-c\x7f\x80x\tİzmir 漢字、Z"
    assert [t.decode() for t in terms(text)] == split(text)
    assert terms(None) == terms(" .,\n") == []


@pytest.mark.parametrize("block_bytes", [10**6, 60])
def test_best_documents_equal_a_plain_ranking(spark, block_bytes):
    draw = random.Random(5)
    words = ["the", "of", "Heron", "été", "x1", "quartz", "ÉTÉ", "lathe", "spindle", "wear", "漢字"]
    text = lambda n: " ".join(draw.choices(words, weights=range(len(words), 0, -1), k=n))
    docs = [(i, text(draw.randrange(1, 30))) for i in range(60)]
    docs += [(100 + i, docs[3][1]) for i in range(8)] + [(200, None), (201, ""), (202, "..."), (203, "the " * 20_000), (None, "quartz heron")]
    items = [(i, text(6)) for i in range(7)] + [(7, None), (8, "absent"), (9, "the"), (None, "lathe lathe"), (0, "spindle wear")]
    found = best_documents(
        spark.createDataFrame([(*d, 0.5, 1) for d in docs], DOCS).repartition(5),
        spark.createDataFrame([(*i, 1) for i in [*items, items[1]]], ITEMS),
        top=5,
        block_bytes=block_bytes,
    )
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plain(docs, items, 5)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "one two", 0.0, 1)], DOCS), spark.createDataFrame([(1, "one", 1)], ITEMS)
    assert best_documents(docs.limit(0), items).count() == best_documents(docs, items.limit(0)).count() == 0
