"""What each stage of the corpus pipeline keeps. All texts are made up for the test."""

from __future__ import annotations

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the stages might use for columns of their own.
EXTRA = ["score", "lang_pred", "digest", "class_id", "signature", "count", "root", "spans", "tokens", "budget", "ids", "decoded"]
WORDS = "the heron waits by a quiet river while small boats drift past under old stone bridges towards open sea".split()


def texts():
    """Different texts of one language, a near copy of the first, and odd rows."""
    rows = [(i, " ".join(WORDS[(i * 7 + j * (i + 3)) % len(WORDS)] + str(i * j % 11) for j in range(40))) for i in range(1, 9)]
    return [*rows, (20, rows[0][1] + " end"), (21, None), (22, None), (23, ""), (24, "...")]


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], COLUMNS)


@pytest.mark.parametrize("stage", corpus_pipeline.STAGES, ids=lambda stage: stage[0])
def test_extra_columns_change_nothing(spark, stage):
    docs = table(spark, texts())
    plain = stage[1](spark, docs, "")
    more = stage[1](spark, docs.selectExpr("*", *[f"doc_id AS {name}" for name in EXTRA]), "")
    rows = lambda found: sorted((tuple(r) for r in found.select(plain.columns).collect()), key=str)
    assert rows(more) == rows(plain)


def test_a_repeated_row_changes_nothing_for_others(spark):
    ids = lambda rows: sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, table(spark, rows), "").collect())
    once = [1, 2, 3, 4, 5, 6, 7, 8, 21, 22, 23, 24]
    assert ids(texts()) == once
    assert ids([*texts(), texts()[3], texts()[3]]) == once
    assert ids([*texts(), (21, None)]) == sorted([*once, 21])
