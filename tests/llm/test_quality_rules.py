"""The rule ledger against counting by hand, and policies against the rules themselves."""

from __future__ import annotations

import re

from tribo.llm.quality_rules import POLICIES, RULES, ablation, ledger, passes

TEXTS = [
    None,
    "",
    " \t\n",
    "one two three",
    "a b c d e f g h i j k l",
    "a b c d e x a b c d e y a b c d e",
    "é😀 word\x0bnext\n\nsame line here\nsame line here\nsame line here \r\n#*$% &|<>",
    "non breaking space stays one word " * 3,
    "w " * 30,
    "SHOUTING IS NOT PROSE BUT THIS IS LONG ENOUGH TO COUNT TWELVE",
]


def by_hand(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated),
    )


def test_measures_match_counting_by_hand(spark):
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate([*TEXTS, TEXTS[4]])] + [(None, "x", 1)], "doc_id long, text string, n_words int")
    rows = {r.doc_id: r for r in ledger(docs).collect()}
    for i, text in enumerate(TEXTS):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == by_hand(text), text
    assert rows[len(TEXTS)][1:] == rows[4][1:] and None in rows
    assert ledger(docs.limit(0)).count() == 0


def test_policies_and_ablation_follow_the_bits(spark):
    rows = ledger(spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")).cache()
    failures = [r.failures for r in rows.collect()]
    for policy, names in POLICIES.items():
        bits = {name: 1 << list(RULES).index(name) for name in names}
        mask = sum(bits.values())
        assert rows.where(passes(policy)).count() == sum(f & mask == 0 for f in failures)
        for r in ablation(rows, policy).collect():
            bit = bits[r.rule]
            assert r.n_failed == sum(f & bit > 0 for f in failures)
            assert r.n_only_this == sum(f & mask == bit for f in failures)
            assert r.n_kept_without == sum(f & (mask ^ bit) == 0 for f in failures)
