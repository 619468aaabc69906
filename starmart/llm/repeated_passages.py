"""Passages that repeat within or across texts, by sparse suffix arrays.

A full suffix array of a corpus has an entry for every word.  Here only
suffixes that start at minimisers are kept: positions whose 16-word hash is the
smallest of a window.  The choice depends on content alone, so every repeat of
``MIN_WORDS`` words contains a kept position at the same place of both copies.

Kept suffixes whose first words occur once are dropped.  The others are sorted
by the words that follow and compared with their neighbours, then once more by
the words before them.  Each match is extended right and left, and what reaches
``MIN_WORDS`` words is reported; overlapping matches of one text are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.byte_text import blocks, mix, ngram_hashes, words

MIN_WORDS = 50
SEED_WORDS = 16
_WINDOW = MIN_WORDS - SEED_WORDS + 1
_LEFT = _WINDOW - 1


def _running(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of each run of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The minimiser positions of each text (word numbers) and the hash of the words there."""
    for batch in batches:
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        for block in blocks(batch.column("text")):
            found = words(block)
            seeds = ngram_hashes(found.hash, SEED_WORDS)
            if len(seeds) < _WINDOW:
                continue
            least = _running(seeds, _WINDOW, np.minimum)
            edge = np.zeros(_LEFT, np.uint64)
            best = _running(np.concatenate([edge, least, edge]), _WINDOW, np.maximum)
            text = np.repeat(np.arange(len(block)), np.diff(found.first))[: len(seeds)]
            inside = np.arange(len(seeds)) + SEED_WORDS <= found.first[text + 1]
            # The smallest of a window is also the largest of the windows' minima around it.
            at = np.flatnonzero((best == seeds) & inside)
            of = text[at]
            yield pa.record_batch(
                [pa.array(seeds[at].view(np.int64)), pa.array(ids[block.first + of]), pa.array(at - found.first[of])], ["seed", "doc_id", "at"]
            )


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words after and before each given position, as sortable bytes."""
    for batch in batches:
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        for block in blocks(batch.column("text")):
            found = words(block)
            for i in range(len(block)):
                own = found.hash[found.first[i] : found.first[i + 1]]
                at = np.array(batch.column("places")[block.first + i].as_py(), np.int64)
                # Beyond the text's ends stand values that equal nothing else.
                wall = mix(np.arange(_LEFT + MIN_WORDS, dtype=np.uint64) + mix(ids[block.first + i : block.first + i + 1].astype(np.uint64)))
                padded = (np.concatenate([wall[:_LEFT], own, wall[_LEFT:]]) >> np.uint64(32)).astype(">u4")
                right = padded[at[:, None] + _LEFT + np.arange(MIN_WORDS)]
                left = padded[at[:, None] + _LEFT - 1 - np.arange(_LEFT)]
                seed = ngram_hashes(own, SEED_WORDS)[at].view(np.int64)
                yield pa.record_batch(
                    [pa.array(seed), pa.array(np.full(len(at), ids[block.first + i])), pa.array(at), pa.array([r.tobytes() for r in right], pa.binary()), pa.array([r.tobytes() for r in left], pa.binary())],
                    ["seed", "doc_id", "at", "right", "left"],
                )


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The longest match of each suffix with one of its neighbours, if it is long enough."""

    def agreeing(own: pa.Array, other: pa.Array, width: int) -> np.ndarray:
        a, b = (np.frombuffer(b"".join(c.fill_null(b"\0" * 4 * width).to_pylist()), np.uint32).reshape(-1, width) for c in (own, other))
        return np.logical_and.accumulate(a == b, axis=1).sum(axis=1)

    for batch in batches:
        start = stop = np.zeros(batch.num_rows, np.int64)
        for side in ("1", "2", "3", "4"):
            right = agreeing(batch.column("right"), batch.column("right" + side), MIN_WORDS)
            left = agreeing(batch.column("left"), batch.column("left" + side), _LEFT)
            good = right + left >= MIN_WORDS
            start, stop = np.maximum(start, left * good), np.maximum(stop, right * good)
        at, keep = batch.column("at").to_numpy(), stop > 0
        yield pa.record_batch([batch.column("doc_id"), pa.array(at - start), pa.array(at + stop)], ["doc_id", "start", "stop"]).filter(pa.array(keep))


def find_repeats(docs: DataFrame) -> DataFrame:
    """Repeated passages: (doc_id, first_word, n_words), word numbers counted from 0.

    ``docs`` has doc_id (bigint, one row each) and text; other columns are
    ignored.  Every occurrence is listed, the first one included.  Texts under
    ``MIN_WORDS`` words, null and empty ones among them, have none.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    same = Window.partitionBy("seed")
    anchors = texts.mapInArrow(_anchors, "seed long, doc_id long, at long").withColumn("n", F.count(F.lit(1)).over(same))
    places = anchors.where("n > 1").groupBy("doc_id").agg(F.collect_list("at").alias("places"))
    suffixes = texts.join(places, "doc_id").mapInArrow(_suffixes, "seed long, doc_id long, at long, right binary, left binary")
    after, before = same.orderBy("right", "left", "doc_id", "at"), same.orderBy("left", "right", "doc_id", "at")
    beside = suffixes
    for side, (move, order) in enumerate([(F.lag, after), (F.lead, after), (F.lag, before), (F.lead, before)], 1):
        beside = beside.withColumn(f"right{side}", move("right").over(order)).withColumn(f"left{side}", move("left").over(order))
    spans = beside.mapInArrow(_extend, "doc_id long, start long, stop long")
    in_text = Window.partitionBy("doc_id").orderBy("start", "stop")
    reach = F.max("stop").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("new", F.coalesce(F.col("start") > reach, F.lit(True)).cast("int"))
        .withColumn("passage", F.sum("new").over(in_text))
        .groupBy("doc_id", "passage")
        .agg(F.min("start").alias("first_word"), (F.max("stop") - F.min("start")).alias("n_words"))
        .drop("passage")
    )
