"""The operators as jobs over a folder of tables, each a function of ``(spark, tables_dir)``."""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm import (
    alignment,
    byte_bpe,
    chat,
    embeddings,
    fingerprints,
    grammar,
    host_rules,
    language,
    merkle,
    mixing,
    repeats,
    simhash_dedup,
    toxicity,
)
from quire.llm.rows import fold
from quire.session import run_dir, table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprints of all documents and of edited copies, with the near documents of every hundredth id."""
    return fingerprints.fingerprint_edits(table(spark, tables_dir, "documents"))


def grammar_token_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token ids in grammar-compressed files, read back with each document's place."""
    return grammar.store_tokens(
        table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), run_dir(spark, "tokens")
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    return toxicity.score_toxicity(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    return language.identify_languages(table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document lies in 400-byte strings that occur more than once, and a digest of the rest."""
    cut = repeats.remove_repeats(table(spark, tables_dir, "documents"), length=400, keep_first=False)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["length"])
    return cut.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def host_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures of every document and the verdict of its own and its source's rules."""
    return host_rules.judge(table(spark, tables_dir, "documents")).drop("host")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document go into a mix with target weights by source."""
    return mixing.take_words(table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def chat_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation rendered from each speaker's point of view, with the spans to learn."""
    return chat.rotate_perspectives(table(spark, tables_dir, "conversations"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents whose fingerprints of three-word shingles differ in at most two bits."""
    found = simhash_dedup.near_duplicates(table(spark, tables_dir, "documents"), shingle=3, radius=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text they decode to."""
    return byte_bpe.round_trip(table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of embeddings of the same label with a cosine of at least 0.98."""
    return embeddings.near_duplicates(table(spark, tables_dir, "embeddings"), threshold=0.98)


def merkle_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's leaf, its proof up to the root, and whether lower-casing a third of the texts is noticed."""
    docs = table(spark, tables_dir, "documents")
    fields, chosen = ("doc_id", "source", "lang", "n_chars", "text"), fold(F.col("doc_id"), 3) == 0
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.when(chosen & F.col("doc_id").isNotNull(), lower).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "lang", merkle.row_digest(*fields).alias("digest"), changed.alias("text"), "source", "n_chars")
    leaves = leaves.select("doc_id", "lang", "digest", merkle.row_digest(*fields).alias("seen"))
    proven = merkle.manifest(leaves, part="lang", order="doc_id")
    folded = proven.withColumn("folded_root", merkle.fold(F.col("seen"), F.col("path")))
    return folded.select(
        "doc_id",
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        F.sha2(merkle.siblings(F.col("path")), 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level BPE and a sentencepiece vocabulary align on every document."""
    files = map(tokenizer_file, ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    found = alignment.align(table(spark, tables_dir, "documents"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.withColumn("groups_sha256", digest).drop("groups")
