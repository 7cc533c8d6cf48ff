"""Language identification in two steps: the family first, then the language within it.

Both steps use linear support vector machines. Each family has one that tells it
from all others, so their number grows with the families, not with their pairs.
Within a family there is one for each pair of languages, and they vote: a machine
that only has to tell two relatives apart can weigh the few letter sequences in
which they differ.
"""

from __future__ import annotations

import zlib
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tribo.llm.texts import map_texts
from tribo.sources.tables import load

# Languages of each family, by ISO 639-1 code. A language that is not listed counts as a family of its own.
FAMILIES = {
    "germanic": "en de nl af sv da no nb nn is",
    "romance": "fr es pt it ro ca gl",
    "slavic": "ru uk be pl cs sk sl hr sr bs bg mk",
    "baltic": "lt lv",
    "celtic": "ga cy gd br",
    "uralic": "fi et hu",
    "turkic": "tr az kk uz ky tk",
    "indo-aryan": "hi bn pa gu mr ne ur si",
    "iranian": "fa ps ku tg",
    "dravidian": "ta te kn ml",
    "semitic": "ar he mt am",
    "austronesian": "id ms tl jv",
    "sinitic": "zh yue",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

# Letter sequences are hashed into this many features.
FEATURES = 4096
# The fit reads about this many documents of each language, and of each family.
SAMPLE_DOCS = 600
# Each document of a family's sample is a counterexample for so many other families, which take turns.
OTHERS = 2
SNIPPET = 60
UNDETERMINED = "und"


def profile(text: str) -> np.ndarray | None:
    """Unit vector of the hashed sequences of one to three bytes of the lower-cased text; None without a letter."""
    if not any(map(str.isalpha, text)):
        return None
    a = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(np.uint32)
    pairs = a[:-1] * 256 + a[1:]
    grams = np.concatenate([a, pairs + (1 << 16), pairs[:-1] * 256 + a[2:] + (1 << 25)])
    counts = np.bincount((grams * np.uint32(2654435761)) >> np.uint32(20), minlength=FEATURES)
    return np.sqrt(counts / counts.sum()).astype(np.float32)


def separate(x: np.ndarray, y: np.ndarray, ridge: float = 0.05) -> np.ndarray:
    """Weights, the bias last, of a linear machine with squared hinge loss; ``y`` is 1 or -1.

    Newton steps in the dual: solve for the rows inside the margin, look which
    rows those are now, and repeat until they stay the same. Only a part of the
    features is held in double precision at once.
    """
    parts = [x[:, at : at + 256] for at in range(0, x.shape[1], 256)]
    kernel, inside = np.ones((len(x), len(x))), np.ones(len(x), bool)  # the bias is a feature of ones
    for part in parts:
        part = part.astype(np.float64)
        kernel += part @ part.T
    kernel[np.diag_indices_from(kernel)] += ridge
    for _ in range(20):
        alpha = np.zeros(len(x))
        alpha[inside] = np.linalg.solve(kernel if inside.all() else kernel[np.ix_(inside, inside)], y[inside])
        now = y * (kernel @ alpha - ridge * alpha) < 1
        if not now.any() or (now == inside).all():
            break
        inside = now
    return np.concatenate([*(part.T @ alpha for part in parts), [alpha.sum()]])


class LanguageModel:
    """A machine for each family, and one for each pair of languages within a family."""

    def __init__(self, families: dict[str, str], machines: dict[tuple[str, str], np.ndarray]):
        """``families``: learned language to family. ``machines``: weights that are positive for the first of a pair.

        The pair of a family and an empty name stands for that family and all others.
        """
        self.members: dict[str, list[str]] = {}
        for language, family in sorted(families.items()):
            self.members.setdefault(family, []).append(language)
        unknown = np.append(np.zeros(FEATURES), -1.0)
        self.families = np.array([machines.get((f, ""), unknown) for f in self.members], np.float32).reshape(-1, FEATURES + 1)
        self.contests = {}
        for family, rivals in self.members.items():
            pairs = [p for p in combinations(rivals, 2) if p in machines]
            self.contests[family] = rivals, pairs, np.array([machines[p] for p in pairs]).reshape(-1, FEATURES + 1)

    def family(self, x: np.ndarray) -> tuple[str, float]:
        """The family whose machine is surest, and how sure it is."""
        margins = self.families[:, :-1] @ x + self.families[:, -1]
        best = int(margins.argmax())
        return list(self.members)[best], float(1 / (1 + np.exp(-4 * margins[best]))) if len(margins) > 1 else 1.0

    def winner(self, family: str, x: np.ndarray) -> tuple[str, float]:
        """The language with most votes (on a tie the larger sum of margins), and how sure its closest vote was."""
        rivals, pairs, weights = self.contests[family]
        chance = 1 / (1 + np.exp(-4 * (weights[:, :-1] @ x + weights[:, -1])))
        votes = {r: [c if r == a else 1 - c for (a, b), c in zip(pairs, chance) if r in (a, b)] for r in rivals}
        best = max(rivals, key=lambda r: (sum(c > 0.5 for c in votes[r]), sum(votes[r])))
        return best, float(min(votes[best], default=1.0))

    def predict(self, text: str) -> tuple[str, float]:
        x = profile(text)
        if x is None or not self.members:
            return UNDETERMINED, 0.0
        family, sure = self.family(x)
        language, surer = self.winner(family, x)
        return language, sure * surer


def fit(docs: DataFrame) -> LanguageModel:
    """Learn from the text and ``lang`` of a bounded sample, spread evenly over the table by a hash.

    Rows without a language, a text or a letter are ignored. Every machine is
    trained in a task of its own. All values of ``lang`` are learned; the model
    takes 16 KB for each family and 32 KB for each pair of relatives.
    """
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / (1 << 30)
    known = docs.select("text", F.col("lang").alias("language"), draw.alias("draw")).where("text IS NOT NULL AND language IS NOT NULL")
    counts = {r["language"]: r["count"] for r in known.groupBy("language").count().collect()}
    families = {language: FAMILY_OF.get(language, language) for language in counts}
    members: dict[str, list[str]] = {}
    for language, family in sorted(families.items()):
        members.setdefault(family, []).append(language)
    if len(counts) < 2:
        return LanguageModel(families, {})

    order = {family: i for i, family in enumerate(members)}
    wanted = docs.sparkSession.createDataFrame(
        [
            (language, min(1.0, SAMPLE_DOCS / n), order[family], 1 / len(members[family]), [p for p in combinations(members[family], 2) if language in p])
            for language, n in counts.items()
            for family in [families[language]]
        ],
        "language string, share double, family int, family_share double, pairs array<struct<first: string, second: string>>",
    )
    sample = known.join(F.broadcast(wanted), "language").where("draw < share")
    # The family itself comes first, then the others for which the document is a counterexample.
    n, others = len(members), min(OTHERS, len(members) - 1)
    rival = f"IF(i = 0, family, pmod(family + 1 + pmod(xxhash64(text) + i, {max(n - 1, 1)}), {n}))"
    between = f"transform(sequence(0, {others}), i -> struct(string(family) AS role, string({rival}) AS first, '' AS second))"
    within = "transform(pairs, p -> struct(language AS role, p.first AS first, p.second AS second))"

    def profiles(text: str) -> tuple[bytes, int]:
        """The profiles of a text and of a snippet, compressed as most features are 0, and their number."""
        half = max(0, len(text) - SNIPPET) // 2
        found = [x.tobytes() for part in (text, text[half : half + SNIPPET]) if (x := profile(part)) is not None]
        return zlib.compress(b"".join(found), 1), len(found)

    contests = F.expr(f"IF({n} > 1 AND draw < share * family_share, concat({between}, {within}), {within})")
    rows = map_texts(sample.withColumn("contests", contests), {"data": "binary", "n": "int"}, profiles, keep=["contests"]).select("data", "n", F.inline("contests"))

    def train(group: pd.DataFrame) -> pd.DataFrame:
        first, second = group["first"].iloc[0], group["second"].iloc[0]
        x = np.frombuffer(b"".join(map(zlib.decompress, group["data"])), np.float32).reshape(-1, FEATURES)
        y = np.repeat(np.where(group["role"] == first, 1.0, -1.0), group["n"])
        return pd.DataFrame({"first": [first], "second": [second], "weights": [separate(x, y).tobytes()]})

    trained = rows.groupBy("first", "second").applyInPandas(train, "first string, second string, weights binary").collect()
    name = lambda r: (r["first"], r["second"]) if r["second"] else (list(members)[int(r["first"])], "")
    return LanguageModel(families, {name(r): np.frombuffer(r["weights"]) for r in trained})


def identify(docs: DataFrame, model: LanguageModel, keep=("doc_id",), names=("lang_pred", "score")) -> DataFrame:
    """The columns in ``keep`` with the language and how sure it is (0 to 1), from the whole text.

    ``names`` are those of the two new columns; none of ``keep`` may have them.

    Texts that are null or have no letter are undetermined (``und``, score 0).
    Repeated rows give repeated rows; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a fixed number of weights for each pair
    return map_texts(docs, dict(zip(names, ("string", "double"))), lambda text: shared.value.predict(text), keep=keep)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three documents in four."""
    docs = load(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return identify(docs, fit(docs.where(~held_out))).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
