"""Near-duplicates and fingerprints against comparing all pairs."""

from __future__ import annotations

import math
import os
import random
from itertools import combinations

import pytest

from tribo.llm import fingerprints
from tribo.llm.components import components
from tribo.llm.fingerprints import distance, fingerprint, near_classes, simhash
from tribo.llm.near_duplicates import classes, deduplicate, word_rarity

WORDS = [a + b + c for a in "bdgkmprst" for b in "aeiou" for c in "lnrstz"]


def groups_of(nodes, pairs) -> set[frozenset]:
    group = {n: {n} for n in nodes}
    for a, b in pairs:
        if group[a] is not group[b]:
            group[a] |= group[b]
            for n in group[b]:
                group[n] = group[a]
    return {frozenset(g) for g in group.values()}


def test_components_equal_merging_by_hand(spark):
    draw = random.Random(2)
    edges = [(draw.randrange(300), draw.randrange(300)) for _ in range(170)] + [(1000 + i, 1001 + i) for i in range(40)]
    found: dict[int, set] = {}
    for r in components(spark.createDataFrame([*edges, (None, 1), (5, None)], "a long, b long")).collect():
        found.setdefault(r.root, set()).add(r.node)
    assert {frozenset(g) for g in found.values()} == {g for g in groups_of({n for e in edges for n in e}, edges) if len(g) > 1}
    assert components(spark.createDataFrame([(1, 1)], "a long, b long")).count() == 0


def edit(text: str, changes: int, draw: random.Random) -> str:
    words = text.split()
    for i in draw.sample(range(len(words)), changes):
        words[i] = draw.choice(WORDS)
    return " ".join(words)


def shingles(text: str) -> set:
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def test_classes_equal_comparing_all_pairs(spark):
    draw = random.Random(4)
    texts = []
    for changes in [0, 1, 2, 3, 30] * 6:
        first = " ".join(draw.choices(WORDS, k=200))
        texts += [first, edit(first, changes, draw), edit(first, changes, draw)]
    hub = " ".join(draw.choices(WORDS, k=300))  # a large group whose members are less alike than each is to the first
    texts += [hub, *(edit(hub, 5, draw) for _ in range(150)), *[hub] * 50, "short one", "short one", "short two"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, class_id string")
    sets = list(map(shingles, texts))
    share = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a, b in combinations(range(len(texts)), 2)}
    want = groups_of(range(len(texts)), [p for p, s in share.items() if s >= 0.8])
    found: dict[int, set] = {}
    for r in classes(docs).collect():
        found.setdefault(r.class_id, set()).add(r.doc_id)
    assert {frozenset(g) for g in found.values()} == want
    assert all(first == min(group) for first, group in found.items())
    assert {r.doc_id for r in deduplicate(docs).collect()} == set(found)


def test_word_rarity_counts_all_documents_however_they_are_split(spark):
    texts = ["common often" if i % 50 else "common seldom" for i in range(900)] + ["common once"]
    docs = spark.createDataFrame([(t,) for t in [*texts, None]], "text string")
    want = {w.encode(): math.log(901 / n) for w, n in {"common": 901, "often": 882, "seldom": 18}.items()}
    for parts in (docs.coalesce(1), docs.repartitionByRange(6, "text"), docs.repartition(40)):
        assert word_rarity(parts) == pytest.approx(want)


def test_duplicates_among_odd_rows(spark):
    text = " ".join(WORDS[:50])
    rows = [(1, None), (2, None), (3, ""), (4, " \n"), (5, text), (5, text), (None, text), (6, text), (None, "alone"), (7, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((str(r.doc_id), r.class_id) for r in classes(docs).collect()) == sorted(
        [("1", 1), ("2", 2), ("3", 3), ("4", 4), ("5", 5), ("5", 5), ("None", 5), ("6", 5), ("None", 7), ("7", 7)]
    )
    assert sorted(r.doc_id for r in deduplicate(docs).collect()) == [1, 2, 3, 4, 5, 7]
    assert classes(docs.limit(0)).count() == deduplicate(docs.limit(0)).count() == 0


@pytest.mark.parametrize("radius, group", [(3, 1 << 16), (13, 1 << 16), (13, 8)])
def test_fingerprint_classes_equal_comparing_all_pairs(spark, monkeypatch, radius, group):
    monkeypatch.setattr(fingerprints, "GROUP", group)  # the small one splits every byte over several tasks
    draw = random.Random(6)
    flip = lambda value, n: f"{value ^ sum(1 << b for b in draw.sample(range(128), n)):032x}"
    values = [draw.getrandbits(128) for _ in range(60)]
    prints = sorted({flip(v, n) for v in values for n in (0, 1, 2, 3, 5, 12, 13, 14)} | {flip(values[0], 4) for _ in range(200)})
    bits = {p: int(p, 16) for p in prints}
    pairs = [(a, b) for a, b in combinations(prints, 2) if (bits[a] ^ bits[b]).bit_count() <= radius]
    found: dict[str, set] = {}
    table = spark.createDataFrame([(p,) for p in [*prints, prints[0], None]], "fingerprint string")
    for r in near_classes(table, radius).collect():
        found.setdefault(r.root, set()).add(r.fingerprint)
    assert {frozenset(g) for g in found.values()} == {g for g in groups_of(prints, pairs) if len(g) > 1}
    both = spark.createDataFrame(pairs[:20], "a string, b string")
    assert [r.d for r in both.select(distance(both.a, both.b).alias("d")).collect()] == [(bits[a] ^ bits[b]).bit_count() for a, b in pairs[:20]]


def test_edited_texts_keep_most_bits(spark):
    draw = random.Random(8)
    texts = [" ".join(draw.choice(WORDS) + draw.choice(WORDS) for _ in range(400)) for _ in range(40)]
    apart = lambda a, b: (int(simhash(a), 16) ^ int(simhash(b), 16)).bit_count()
    near = [apart(t, t[: len(t) * 2 // 3] + texts[i - 1][: len(t) // 3]) for i, t in enumerate(texts)]
    assert sum(near) / len(near) < 45 < sum(apart(t, texts[i - 1]) for i, t in enumerate(texts)) / len(texts)
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (None, texts[0], 0), (3, texts[0], 0)], "doc_id long, text string, fingerprint int")
    rows = [r.fingerprint for r in fingerprint(docs).collect()]
    assert rows == ["0" * 32, "0" * 32, simhash(texts[0]), simhash(texts[0])] and fingerprint(docs.limit(0)).count() == 0
