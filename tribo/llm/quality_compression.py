"""A quality classifier made of two compression dictionaries.

One zstandard dictionary is built from texts labelled good, one from texts
labelled bad. A text that the good dictionary makes smaller than the bad one
does reads like the good texts. The difference of the two sizes, divided by the
plain size, is calibrated into the probability of the good label.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tribo.llm.texts import map_texts
from tribo.sources.tables import load

# Texts are compressed in blocks of this many bytes, so that a long text leans on the dictionary throughout.
BLOCK = 1024
DICTIONARY_BYTES = 32768
# The sample that the classifier is fitted on: labelled documents of each class, three quarters of them for the
# dictionaries and the rest for the calibration, and the blocks that a document adds to a dictionary.
SAMPLE_DOCS = 4000
SAMPLE_BLOCKS = 4
HELD_OUT = 5
THRESHOLD = 0.3


def blocks(text: str) -> list[bytes]:
    data = text.encode()
    return [data[i : i + BLOCK] for i in range(0, len(data), BLOCK)]


def build_dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary, or the samples themselves where they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


@dataclass
class CompressionClassifier:
    """Dictionaries of both classes and the line that turns a size difference into log odds."""

    good: bytes
    bad: bytes
    intercept: float = 0.0
    slope: float = 0.0
    compressors: list = field(default_factory=list, repr=False)

    def __getstate__(self):
        return self.__dict__ | {"compressors": []}

    def gap(self, text: str) -> float:
        """Bytes that the good dictionary saves over the bad one, as a share of the text."""
        if not self.compressors:
            self.compressors = [
                zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False, write_dict_id=False)
                for d in (self.good, self.bad)
            ]
        parts = blocks(text)
        good, bad = (sum(len(c.compress(part)) for part in parts) for c in self.compressors)
        return (bad - good) / max(1, sum(map(len, parts)))

    def score(self, text: str) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.intercept + self.slope * self.gap(text)))))


def calibrate(gaps: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a weighted logistic regression of the label on the gap, by Newton steps."""
    scale = gaps.std() or 1.0
    x = np.column_stack([np.ones(len(gaps)), gaps / scale])
    beta, prior = np.zeros(2), np.diag([1e-3, 1e-1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weights * (labels - p)) - prior @ beta
        step = np.linalg.solve((x * (weights * p * (1 - p))[:, None]).T @ x + prior, slope)
        beta = beta + np.clip(step, -2, 2)
        if abs(step).max() < 1e-6:
            break
    return float(beta[0]), float(max(0.0, beta[1]) / scale)


def fit(docs: DataFrame, labels: DataFrame) -> CompressionClassifier:
    """Fit on at most ``SAMPLE_DOCS`` labelled documents of each class.

    ``labels`` holds doc_id and ``quality`` (1 good, 0 bad); null labels and
    labels without a document are ignored. Without labels of either class the
    score is the share of good labels, or a half if there are none at all.
    """
    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where("doc_id IS NOT NULL AND quality IN (0, 1)")
    counts = {row["quality"]: row["count"] for row in known.groupBy("quality").count().collect()}
    order = F.xxhash64("doc_id")
    chosen = [known.where(F.col("quality") == q).orderBy(order, "doc_id").limit(SAMPLE_DOCS) for q in (0, 1)]
    sample = F.broadcast(chosen[0].unionByName(chosen[1]).withColumn("calibrates", order % 4 == 0))
    texts = docs.select("doc_id", "text").where("text IS NOT NULL").join(sample, "doc_id")

    def spread(text: str) -> tuple[bytes]:
        parts = blocks(text)
        return (b"".join(parts[:: max(1, -(-len(parts) // SAMPLE_BLOCKS))]),)

    parts: dict[int, list[bytes]] = {0: [], 1: []}
    for row in map_texts(texts.where("NOT calibrates"), {"data": "binary"}, spread, keep=["quality"]).collect():  # bounded by the sample
        data = bytes(row["data"])
        parts[row["quality"]] += [data[i : i + BLOCK] for i in range(0, len(data), BLOCK)]
    model = CompressionClassifier(build_dictionary(parts[1]), build_dictionary(parts[0]))
    rows = map_texts(texts.where("calibrates"), {"gap": "double"}, lambda text: (model.gap(text),), keep=["quality"]).collect()
    y = np.array([row["quality"] for row in rows], dtype=float)
    if 0 < y.sum() < len(y) and parts[0] and parts[1]:
        share = {q: counts[q] / (y == q).sum() for q in (0, 1)}
        weights = np.where(y == 1, share[1], share[0]) * len(y) / sum(counts.values())
        model.intercept, model.slope = calibrate(np.array([row["gap"] for row in rows]), y, weights)
    elif counts:
        model.intercept = math.log((counts.get(1, 0) + 0.5) / (counts.get(0, 0) + 0.5))
    return model


def score_quality(docs: DataFrame, model: CompressionClassifier) -> DataFrame:
    """doc_id and ``score``, the probability that a reader labels the whole text good.

    A null text scores as an empty one. Repeated rows give repeated rows, a
    null doc_id stays null, other columns are ignored.
    """
    return map_texts(docs, {"score": "double"}, lambda text: (model.score(text),))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from the labels of four documents in five."""
    docs, labels = load(spark, root, "documents"), load(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % HELD_OUT == 0
    scored = score_quality(docs, fit(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
