"""The corpus operators applied to a folder of Parquet tables.

Each job takes a session and the folder and returns one row per document (or
vector).  Models are learned from part of the labelled rows; ``held_out`` marks
the others, so that accuracy can be measured on rows no model has seen.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import byte_bpe, collocations, copied_windows, embedding_dedup, exact_dedup, jaccard_join, language_id, repeated_passages as repeated_passages_, shard_placement, source_divergence, source_mixing, surrogates, toxicity
from starmart.sources.tables import checkpoint_root, read_table

SHARDS = [f"shard-{i:03d}" for i in range(64)]
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts and the document that stays of each."""
    return exact_dedup.find_copies(read_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix with source weights 5, 2, 1 takes."""
    checkpoint_root(spark)
    return source_mixing.mix(read_table(spark, tables_dir, "documents")).drop("times")


def shard_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id")
    return shard_placement.place(docs, SHARDS)


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and decoded bytes.

    ``tokenizer_dir`` holds the rank file and defaults to the environment's TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return byte_bpe.round_trip_digests(spark, read_table(spark, tables_dir, "documents"), path)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    model = language_id.fit(docs.where(_fold(5) != 0))
    held_out = docs.select("doc_id", "text", _fold(5).alias("fold"))
    return language_id.identify(held_out, model).select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    checkpoint_root(spark)
    return jaccard_join.link(read_table(spark, tables_dir, "documents"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from two thirds of the labelled ones."""
    checkpoint_root(spark)
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic").where(_fold(3) != 1)
    model = toxicity.fit(docs, labels)
    return toxicity.score(docs, model).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def private_data_replaced(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """Every document with personal data replaced by surrogates.

    With the same secret ``key``, another run gives the same surrogates.  Without one, a
    random key is used and forgotten, so nobody can retrace them.
    """
    checkpoint_root(spark)
    return surrogates.replace_entities(read_table(spark, tables_dir, "documents"), key or secrets.token_hex(32))


def near_copy_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors of one label with cosine 0.93 or more."""
    checkpoint_root(spark)
    return embedding_dedup.find_near_copies(read_table(spark, tables_dir, "embeddings"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words and more that occur more than once in the documents."""
    return repeated_passages_.find_repeats(read_table(spark, tables_dir, "documents"))


def texts_without_copied_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document stand in a repeated window, and a digest of the others."""
    out = copied_windows.remove_copied(read_table(spark, tables_dir, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language among those with 100 places or more."""
    return collocations.find_collocations(read_table(spark, tables_dir, "documents"))


def source_vocabularies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each language's sources are apart, and the terms that mark each source."""
    return source_divergence.audit(read_table(spark, tables_dir, "documents"))
