"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes the documents that the one before it kept, stored as Parquet,
and returns documents with the same columns; the last returns tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tribo.llm import byte_bpe, disclosure, language_id, near_duplicates, source_mix
from tribo.session import run_dir
from tribo.sources.tables import load

# Part of all tokens that goes into the mix. Without repeats this leaves out the surplus of the largest sources only.
MIX_SHARE = 0.9


def identify_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Set the language of every document to the identified one; texts without a letter go."""
    named = language_id.identify(docs, language_id.fit(docs), keep=docs.columns, names=("__lang", "__sure"))
    known = named.where(F.col("__lang") != language_id.UNDETERMINED)
    return known.withColumn("lang", F.col("__lang")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return near_duplicates.deduplicate(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mask personal data and the terms that reveal it; n_chars follows the text."""
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return disclosure.sanitise(docs).withColumn("n_chars", length)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take the share of each domain, language and source in the mix, no document twice."""
    return source_mix.mix(docs, share=MIX_SHARE, max_epochs=1).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, with a digest of the text that they decode to."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE))
    encoded = byte_bpe.encode_documents(docs, ranks)
    return encoded.select("doc_id", "n_tokens", "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("language ID", identify_languages),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; each stage's result is stored before the next begins."""
    docs, out = load(spark, root, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/stage-{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
