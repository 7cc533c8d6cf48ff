"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements
and one bit for each failed rule, so choosing another set of rules later (a
policy) or asking what one rule costs (an ablation) needs only bit operations
on the ledger and never reads a text again.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tribo.llm.texts import map_texts
from tribo.sources.tables import load

WINDOW = 5
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\f\r"

MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_letters", "n_capitals", "n_doubled",
)

# Name and failure condition of each rule. A rule's bit is its position, so new rules go at the end.
RULES = {
    "too_short": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "symbol_heavy": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "few_letters": "2 * n_letters < word_chars",
    "shouting": "10 * n_capitals > 6 * n_letters",
    "stutter": "10 * n_doubled > 3 * n_words",
}

# Released policies never change; a new choice of rules gets a new name.
POLICIES = {
    "base-1": ("too_short", "repeated_passages"),
    "prose-1": tuple(RULES),
}


def repeated_words(words: list[bytes], size: int = WINDOW) -> int:
    """Words that lie in a window of ``size`` words found more than once in the text."""
    windows = list(zip(*(words[k:] for k in range(size))))
    if len(set(windows)) == len(windows):
        return 0
    counts, covered, end = Counter(windows), 0, 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + size - max(start, end)
            end = start + size
    return covered


def _measure(text: str) -> tuple[int, ...]:
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    letters = sum(map(str.isalpha, text))
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(words),
        letters,
        sum(map(str.isupper, text)),
        sum(map(bytes.__eq__, words, words[1:])),
    )


def ledger(docs: DataFrame) -> DataFrame:
    """Measurements and failure bits of every document: doc_id, the measures, ``failures``.

    Words are runs of characters other than ASCII white space. A null or empty
    text measures 0 throughout and fails only ``too_short``. Repeated rows give
    repeated rows, a null doc_id stays null, other columns are ignored, and an
    empty table gives an empty ledger.
    """
    measured = map_texts(docs, dict.fromkeys(MEASURES, "long"), _measure)
    bits = " + ".join(f"IF({failed}, {1 << bit}L, 0L)" for bit, failed in enumerate(RULES.values()))
    return measured.withColumn("failures", F.expr(bits))


def policy_mask(policy: str) -> int:
    """The bits of the rules that a policy enforces."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def passes(policy: str):
    """True for ledger rows without a failure that the policy enforces."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy costs: rule, n_failed, n_only_this, n_kept_without.

    The ledger is first reduced to a count per combination of failure bits, of
    which there are at most 2 to the number of rules, whatever its length.
    """
    mask = policy_mask(policy)
    counts = rows.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("bits")).count()
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).cast("long").alias("bit")) for r in POLICIES[policy]])
    each = counts.select("bits", "count", F.inline(rules))
    total = lambda condition: F.coalesce(F.sum(F.when(F.expr(condition), F.col("count"))), F.lit(0))
    return each.groupBy("rule").agg(
        total("bits & bit != 0").alias("n_failed"),
        total("bits = bit").alias("n_only_this"),
        total("bits = bit OR bits = 0").alias("n_kept_without"),
    )


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ledger of all documents with the verdicts of the base rules and of the prose policy."""
    rows = ledger(load(spark, root, "documents"))
    return rows.withColumn("base_failed", ~passes("base-1")).withColumn("kept", passes("prose-1"))
