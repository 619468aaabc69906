"""The training-corpus pipeline: documents in, token counts and digests out.

``STAGES`` lists the stages in order.  Each takes (spark, docs, tables_dir) and
returns a DataFrame, which is written as Parquet and read again as the next
stage's ``docs``, so a lost executor costs part of one stage.  All stages but
the last return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import byte_bpe, exact_dedup, jaccard_join, jobs, language_id, source_mixing
from starmart.operators.lookup import fits_broadcast
from starmart.sources.tables import read_table, scratch_root

BROADCAST_IDS = 1_000_000


def _without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id is in ``gone``; while these are few, no text is shuffled."""
    gone = gone.persist()
    gone = F.broadcast(gone) if fits_broadcast(gone, BROADCAST_IDS) else gone
    return docs.join(gone, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language can be told; null and empty texts and others without any letter go.

    Where no document names its language there is nothing to learn from, and all with letters stay.
    """
    model = language_id.fit(docs)
    languages = language_id.identify(docs, model)
    rejected = languages.where(languages["lang_pred"] == language_id.UNDETERMINED).select("doc_id")
    return _without(docs, rejected)


def distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts: the longest, and of equally long ones that with the smallest id."""
    return exact_dedup.drop_copies(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    groups = jaccard_join.link(docs)
    copies = groups.where(groups["doc_id"] != groups["component_id"]).select("doc_id")
    return _without(docs, copies)


def weighted_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return source_mixing.apply_mix(docs)


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token count and digests of each document."""
    return byte_bpe.round_trip_digests(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANKS_FILE))


STAGES = [
    ("known language", known_language),
    ("distinct texts", distinct_texts),
    ("distinct contents", distinct_contents),
    ("weighted mix", weighted_mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, tables_dir, "documents")
    folder = scratch_root(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
