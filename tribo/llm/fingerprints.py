"""SimHash fingerprints, and the search for fingerprints that differ in few bits.

Each word of a text votes for or against every bit with the bits of its hash.
Long words say more about a text than the short ones all texts share, so they
weigh more. Texts with many words in common get fingerprints that differ in few
bits, and the share of equal bits estimates how alike they are.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tribo.llm.components import components
from tribo.llm.texts import map_texts
from tribo.session import stable

BITS = 128
# Texts that share four fifths of their five-word sequences mostly differ in fewer bits, unrelated ones in over 40.
RADIUS = 13
# Fingerprints with a common byte that one task compares; more are split into pairs of parts of half that number.
GROUP = 1 << 16


def simhash(text: str) -> str:
    """Fingerprint of a text as 32 hexadecimal digits; all zero without a word."""
    words = Counter(text.encode().split())
    if not words:
        return "0" * (BITS // 4)
    hashes = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, words)), np.uint8).reshape(-1, BITS // 8)
    weights = np.fromiter((len(word) ** 2 * math.sqrt(n) for word, n in words.items()), np.float32, len(words))
    votes = weights @ np.unpackbits(hashes, axis=1).astype(np.float32)
    return np.packbits(2 * votes > weights.sum()).tobytes().hex()


def fingerprint(docs: DataFrame, keep=("doc_id",), others: dict[str, str] | None = None) -> DataFrame:
    """The columns in ``keep`` and the ``fingerprint`` of the text.

    ``others`` names more text columns and the column for the fingerprint of
    each. Null texts count as empty. Repeated rows give repeated rows.
    """
    others = others or {}
    columns = dict.fromkeys(["fingerprint", *others.values()], "string")
    return map_texts(docs, columns, lambda *texts: tuple(simhash(text or "") for text in texts), keep, list(others))


def distance(a: Column, b: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    half = lambda column, start: F.conv(F.substring(column, start, 16), 16, -10).cast("long")
    return sum((F.bit_count(half(a, start).bitwiseXOR(half(b, start))) for start in (1, 17)), F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """Estimated cosine of the weighted words of two texts, from 0 (nothing in common) to 1."""
    return F.greatest(F.lit(0.0), F.cos(distance(a, b) * (math.pi / BITS)))


def near_edges(groups: np.ndarray, values: np.ndarray, radius: int) -> list[tuple[bytes, bytes]]:
    """Edges that connect the same fingerprints as all pairs within the radius do, fewer than there are fingerprints.

    ``groups`` says which rows have met, and by which byte: 256 times its place
    plus its value, plus a multiple of 4096. Rows are compared if a later byte
    of the same half is equal too, and unless they are connected already.
    """
    bits, place = values.view(np.uint64), groups % 4096 // 256
    names, node = np.unique(values.view(f"V{BITS // 8}").ravel(), return_inverse=True)
    root, edges = np.arange(len(names)), []
    for step in range(1, 8):
        rows = np.flatnonzero(place % 8 + step < 8)
        code = groups[rows] * 256 + values[rows, place[rows] + step]
        order = np.argsort(code)
        rows, code = rows[order], code[order]
        if not len(rows):
            continue
        starts = np.flatnonzero(np.diff(code, prepend=code[0] - 1))
        roots, sizes = root[node[rows]], np.diff(starts, append=len(rows))
        linkable = np.repeat(np.minimum.reduceat(roots, starts) != np.maximum.reduceat(roots, starts), sizes)
        rows, code = rows[linkable], code[linkable]
        at, gap = np.arange(len(rows)), 1
        while len(at := at[: np.searchsorted(at, len(rows) - gap)]) and len(at := at[code[at] == code[at + gap]]):
            a, b = rows[at], rows[at + gap]
            apart = root[node[a]] != root[node[b]]
            a, b = a[apart], b[apart]
            near = np.bitwise_count(bits[a] ^ bits[b]).sum(1) <= radius
            for x, y in zip(node[a[near]].tolist(), node[b[near]].tolist()):
                ends = x, y
                while root[x] != x:
                    x = root[x]
                while root[y] != y:
                    y = root[y]
                if x != y:
                    root[y] = x
                    edges.append((names[ends[0]].tobytes(), names[ends[1]].tobytes()))
            while near.any() and (root != root[root]).any():
                root = root[root]
            gap += 1
    return edges


def near_classes(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Classes of fingerprints connected by steps of at most ``radius`` bits, 13 at most: fingerprint, ``root``.

    Of 13 different bits at most six are in one of the two halves, which leaves two
    of its eight bytes equal. There is a table for each byte but the last of a
    half; fingerprints meet in the table of the first equal byte and are
    compared if a second one is equal. So all within the radius are found.

    Equal fingerprints count once. One with no other within the radius has no
    row, nor has null. A byte that very many share is split over several tasks.
    """
    if radius > 13:
        raise ValueError("two fingerprints with more than 13 different bits may have no two bytes of a half in common")
    byte = lambda i: F.conv(F.substring("fingerprint", 2 * i + 1, 2), 16, 10).cast("long") + 256 * i
    keys = F.array(*[byte(i) for i in range(BITS // 8) if i % 8 < 7])
    distinct = stable(prints.select("fingerprint").where("fingerprint IS NOT NULL").distinct())
    table = distinct.select(F.explode(keys).alias("key"), F.unhex("fingerprint").alias("value"))
    large = table.groupBy("key").count().where(F.col("count") > GROUP).collect()  # 3,584 keys exist
    if large:
        parts = F.coalesce(F.create_map(*[F.lit(x) for r in large for x in (r["key"], -(-2 * r["count"] // GROUP))])[F.col("key")], F.lit(1))
        own = F.pmod(F.xxhash64("value"), F.col("parts"))
        pairs = F.transform(
            F.filter(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda p: p != F.col("part")),
            lambda p: F.least(p, F.col("part")) * F.col("parts") + F.greatest(p, F.col("part")),
        )
        cells = F.when(F.col("parts") == 1, F.array(F.lit(0).cast("long"))).otherwise(pairs)
        table = table.withColumn("parts", parts.cast("long")).withColumn("part", own).select("key", "value", F.explode(cells).alias("cell"))
        table = table.select((F.col("key") + 4096 * F.col("cell")).alias("key"), "value")

    def compare(batches):
        rows = [(b.column("key").to_numpy(), b"".join(b.column("value").to_pylist())) for b in batches]
        if rows:
            values = np.frombuffer(b"".join(v for _, v in rows), np.uint8).reshape(-1, BITS // 8)
            edges = near_edges(np.concatenate([k for k, _ in rows]), values, radius)
            yield pa.RecordBatch.from_arrays([pa.array([e[i].hex() for e in edges], pa.string()) for i in (0, 1)], ["a", "b"])

    return components(table.repartition("key").mapInArrow(compare, "a string, b string")).withColumnRenamed("node", "fingerprint")
