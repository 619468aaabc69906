"""Exact de-duplication of texts that no group of copies can slow down.

Texts are equal when they are identical after every ASCII white-space
character is deleted.  Copies are combined in three steps, and each compares
the full text, not only its digest:

1. inside each input task (Spark's map-side combine), so a text repeated a
   million times leaves a task once;
2. per digest and salt, the salt being the input task's number modulo
   ``salts``, so the task winners of one hot text meet in many tasks;
3. over the ``salts`` winners of each text.

All work is done by built-in expressions.  The row that stays is packed into
one decimal number (text length first, then the smaller id), which keeps every
step a hash aggregation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = (" ", "\t", "\n", "\x0b", "\x0c", "\r")
_SHIFT = Decimal(2**64)
_TOP = Decimal(2**63 - 1)


def without_white_space(text: Column) -> Column:
    """The text with every ASCII white-space character deleted; null gives an empty text."""
    out = F.coalesce(text, F.lit(""))
    for c in WHITE_SPACE:
        out = F.replace(out, F.lit(c), F.lit(""))
    return out


def find_copies(docs: DataFrame, salts: int = 32) -> DataFrame:
    """One row per document: which document of its group of equal texts stays.

    ``docs`` has ``doc_id`` (bigint) and ``text``; other columns are ignored.
    Returns doc_id, keep_id, group_size, kept and text_sha256 (lower-case hex of
    the text without white space).  The longest original text stays, and of
    those the one with the smallest doc_id.  A null text counts as empty, and
    all empty texts are one group.  Rows that repeat a doc_id and its text are
    counted singly and share one answer.  An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    length = F.length(text).cast("decimal(38,0)")
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        without_white_space(F.col("text")).alias("body"),
        # Longer texts rank higher; among equals, smaller ids do.
        (length * F.lit(_SHIFT) + (F.lit(_TOP) - F.col("doc_id").cast("decimal(38,0)"))).alias("rank"),
    ).select("doc_id", "body", "rank", F.sha2("body", 256).alias("digest"), F.xxhash64("body").alias("second"))
    per_salt = (
        rows.withColumn("salt", F.spark_partition_id() % F.lit(salts))
        .groupBy("digest", "second", "body", "salt")
        .agg(F.max("rank").alias("rank"), F.count(F.lit(1)).alias("n"))
    )
    winners = (
        per_salt.groupBy("digest", "second", "body")
        .agg(F.max("rank").alias("rank"), F.sum("n").alias("group_size"))
        .select("digest", "second", "group_size", (F.lit(_TOP) - F.col("rank") % F.lit(_SHIFT)).cast("long").alias("keep_id"))
    )
    return rows.select("doc_id", "digest", "second").join(winners, ["digest", "second"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, salts: int = 32) -> DataFrame:
    """``docs`` without the copies that :func:`find_copies` does not keep; columns stay as they are."""
    kept = find_copies(docs, salts).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns])
