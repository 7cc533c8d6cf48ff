"""Lines that documents share, against a plain count over small texts made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tribo.llm import repeated_lines
from tribo.llm.repeated_lines import keep_bitmaps, kept_text

LICENCE = "Provided as is, Without warranty"
BLANK = " \t\n\x0b\x0c\r"
UPPER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def plain(rows) -> dict:
    key = lambda line: line.strip(BLANK).translate(UPPER)
    first: dict[str, int] = {}
    for doc, text in sorted(r for r in rows if r[0] is not None):
        for line in (text or "").split("\n"):
            first.setdefault(key(line), doc)
    gone = lambda doc, line: doc is not None and len(key(line)) >= 10 and first[key(line)] < doc
    return {doc: "\n".join(line for line in (text or "").split("\n") if not gone(doc, line)) for doc, text in rows}


def kept(docs) -> dict:
    rows = docs.join(keep_bitmaps(docs), "doc_id", "left").select("doc_id", kept_text(F.col("text"), F.col("keep")).alias("stays"))
    return {r.doc_id: r.stays for r in rows.collect()}


@pytest.fixture(params=[1000, 1], ids=["common lines apart", "most lines sorted"])
def common(request, monkeypatch):
    monkeypatch.setattr(repeated_lines, "COMMON", request.param)


def test_all_but_the_first_document_lose_a_shared_line(spark, common):
    own = [f"Line {i} of this very text" for i in range(200)]
    rows = [
        (3, f"{LICENCE}\nabc\n{LICENCE}\nunique to three"),
        (7, f"start\n\t {LICENCE.upper()} \r\nabc\nend"),
        (9, LICENCE),
        (10, None),
        (11, ""),
        (12, "\n\n"),
        (13, "\n".join([*own[:130], LICENCE, *own[130:]])),
        (14, "\n".join(["first words here", *own])),
        (15, "ÉTÉ à la plage\nlast"),
        (16, "été à la plage\nÉTÉ À LA PLAGE"),
        (17, "ÉtÉ à lA PLAGE"),
        (None, LICENCE),
    ]
    docs = spark.createDataFrame([(d, t, "x", 0, 1) for d, t in rows], "doc_id long, text string, hash string, position int, keep int")
    docs = docs.drop("keep").unionByName(docs.drop("keep").where("doc_id = 9"))
    assert kept(docs) == plain(rows)


def test_no_documents(spark):
    assert keep_bitmaps(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_documents_that_share_nothing_have_no_bitmap(spark):
    docs = spark.createDataFrame([(i, f"This is text number {i}\nshort") for i in range(50)], "doc_id long, text string")
    assert keep_bitmaps(docs).count() == 0
