"""Encoding against the tiktoken library, and edits against encoding anew."""

from __future__ import annotations

import os
import random

import pyarrow.parquet as pq
import pytest
import tiktoken

from tribo.llm.byte_bpe import RANKS_FILE, SPLIT, EditableText, PrefixEncoder, encode_documents, read_ranks

LETTERS = "ab  ' 'll's\n\t!?12é한글😀  tionthe<|endoftext|>"


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))


def test_ids_equal_those_of_tiktoken(spark, data_dir, ranks):
    library = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    texts = pq.read_table(os.path.join(data_dir, "odd", "documents.parquet"), columns=["text"])["text"].to_pylist()
    texts += ["x" * 5000, "\n" * 700 + " a", " ", "", None]
    docs = spark.createDataFrame([(i if i % 9 else None, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    rows = encode_documents(docs, ranks).collect()
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts):
        want = library.encode_ordinary(text or "")
        assert list(memoryview(bytes(row.ids)).cast("I")) == want and row.n_tokens == len(want)
        assert bytes(row.decoded) == (text or "").encode()
    assert encode_documents(docs.limit(0), ranks).count() == 0


def test_edits_and_appends_equal_encoding_anew(ranks):
    encoder, draw = PrefixEncoder(ranks), random.Random(3)
    some = lambda n: "".join(draw.choices(LETTERS, k=draw.randrange(n)))
    for _ in range(3000):
        text = some(30)
        edited = EditableText(encoder, text)
        start = draw.randrange(len(text) + 1)
        end, new, more = draw.randrange(start, len(text) + 1), some(6), some(4)
        edited.replace(start, end, new)
        edited.append(more)
        want = text[:start] + new + text[end:] + more
        assert edited.text == want and edited.ids == encoder.encode(want), want
