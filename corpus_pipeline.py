"""From raw documents to token ids of a mixed training corpus.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, tables_dir)`` and returns the documents
that the next one works on; the last returns their token ids. ``run`` writes every stage as Parquet and
reads it again, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.llm import byte_bpe, mixing, repeats, simhash_dedup, toxicity
from quire.llm.jobs import tokenizer_file
from quire.session import run_dir, table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model rejects go."""
    return toxicity.without_toxic(docs, table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents with fingerprints at most two bits apart, the one with the smallest id stays."""
    return simhash_dedup.keep_first(docs, shingle=3, radius=2)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Passages of 250 bytes, about 50 short words, and more stay only where they occur first."""
    return repeats.without_repeats(docs, length=250)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every source gives the words that its weight allows, some documents twice."""
    return mixing.mix(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``(doc_id, ids)`` by byte-level BPE."""
    return byte_bpe.encode(docs, byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash near-dedup", drop_near_duplicates),
    ("suffix-array dedup", cut_repeated_passages),
    ("source mixing", mix_sources),
    ("byte-level bpe", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = table(spark, tables_dir, "documents")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
