"""Removing passages that stand elsewhere too, by relative Lempel-Ziv parsing.

A text is parsed relative to the rest of the corpus: greedily into factors that
are copied from a reference place.  Every window of ``WINDOW`` words that
occurs twice anywhere is found, and all words it covers are removed.

* **Reference index.**  A text is cut into phrases by its content alone: a phrase
  is the run of windows whose smallest ``SEED_WORDS``-word hash stands at one
  position, the seed.  Equal windows have equal seeds, wherever they stand.  The
  index, spread over the cluster by seed, holds for each phrase its number of
  copies and the first place where it stands.
* **Greedy factors.**  Each text looks its phrases up.  Phrases that follow each
  other in the text and at their reference place are one factor, which is extended
  as long as that holds.
* **Boundaries.**  A phrase that stands nowhere else may still hold windows that
  do, where a copied factor begins, ends or was edited.  These phrases share
  their seed with other phrases.  Their windows are counted one by one, together
  with those of one copy of each phrase they could share windows with.

Phrases and windows are counted by grouped aggregation, so a passage in a third
of all texts is combined inside each task first.  Phrases are compared by 128
bits of hash, windows by 64 bits within the texts that share a seed's 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.byte_text import Words, blocks, mix, ngram_hashes, words
from starmart.llm.storage import stored

WINDOW = 35
SEED_WORDS = 8
_PLACES = 2**32  # word numbers of one text


def _leftmost_least(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest of each run of ``width`` values, the leftmost on a tie."""
    at, done = np.arange(len(values)), 1
    while done < width:
        step = min(done, width - done)
        a, b = at[:-step], at[step:]
        at = np.where(values[a] <= values[b], a, b)
        done += step
    return at


def _windows(found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, text, hash and seed of every window that lies within one text."""
    if len(found.hash) < WINDOW:
        none = np.zeros(0, np.int64)
        return none, none, none.view(np.uint64), none.view(np.uint64)
    text = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
    seeds = ngram_hashes(found.hash, SEED_WORDS)
    at = _leftmost_least(seeds, WINDOW - SEED_WORDS + 1)
    start = np.flatnonzero(text[: len(at)] == text[WINDOW - 1 :])
    return start, text[start], ngram_hashes(found.hash, WINDOW)[start], at[start]


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The phrases of each text: seed, hash, first window and number of windows."""
    for batch in batches:
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        for block in blocks(batch.column("text")):
            found = words(block, cased=True)
            start, text, window, at = _windows(found)
            if not len(start):
                continue
            new = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (text[1:] != text[:-1])]))
            last = np.append(new[1:], len(start)) - 1
            n = last - new + 1
            # The first and the last window overlap, so they stand for all words of the phrase.
            phrase = mix(window[new] + mix(window[last] + n.astype(np.uint64)))
            seed = ngram_hashes(found.hash, SEED_WORDS)[at[new]]
            columns = [seed.view(np.int64), phrase.view(np.int64), ids[block.first + text[new]], start[new] - found.first[text[new]], n]
            yield pa.record_batch([pa.array(c) for c in columns], ["seed", "phrase", "doc_id", "at", "n"])


def _window_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of the phrases listed in ``open``, with their hashes."""
    for batch in batches:
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        lists = batch.column("open")
        for block in blocks(batch.column("text")):
            found = words(block, cased=True)
            start, text, window, at = _windows(found)
            own = lists.slice(block.first, len(block))
            of = np.repeat(np.arange(len(block)), own.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            first, n, copies = (own.flatten().field(c).to_numpy(zero_copy_only=False) for c in ("at", "n", "copies"))
            # Windows of one phrase follow each other.
            here = np.searchsorted(start, found.first[of] + first)
            there = here + n <= len(start)
            here, n, copies = here[there], n[there], copies[there]
            each = np.repeat(here - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
            seed = ngram_hashes(found.hash, SEED_WORDS)[at[each]] if len(each) else at.view(np.uint64)
            columns = [seed.view(np.int64), window[each].view(np.int64), ids[block.first + text[each]], start[each] - found.first[text[each]], np.repeat(copies, n)]
            yield pa.record_batch([pa.array(c) for c in columns], ["seed", "window", "doc_id", "at", "copies"])


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")


def indexed_phrases(docs: DataFrame) -> DataFrame:
    """Each phrase of each text whose seed stands in more than one place.

    Columns: seed, doc_id, at (word number), n (windows), copies of the phrase,
    ``variants`` (phrases with this seed), and the first place of the phrase,
    ``ref_doc`` and ``ref_at``.
    """
    found = _texts(docs).mapInArrow(_phrases, "seed long, phrase long, doc_id long, at long, n long")
    place = (F.col("doc_id").cast("decimal(20,0)") * F.lit(_PLACES).cast("decimal(10,0)") + F.col("at")).cast("decimal(38,0)")
    index = found.groupBy("seed", "phrase").agg(F.count(F.lit(1)).alias("copies"), F.min(place).alias("first"))
    seeds = index.groupBy("seed").agg(F.sum("copies").alias("places"), F.count(F.lit(1)).alias("variants")).where("places > 1")
    ref_doc = F.floor(F.col("first") / _PLACES).cast("long")
    return found.join(index.join(seeds, "seed"), ["seed", "phrase"]).select(
        "seed", "doc_id", "at", "n", "copies", "variants", ref_doc.alias("ref_doc"), F.pmod("first", F.lit(_PLACES)).cast("long").alias("ref_at")
    )


def greedy_factors(phrases: DataFrame) -> DataFrame:
    """Copied factors: (doc_id, at, n, ref_doc, ref_at), ``n`` counting windows.

    A factor goes on while the next phrase also follows at the reference place.
    A text that holds the first copy is its own reference.
    """
    in_text = Window.partitionBy("doc_id").orderBy("at")
    before = lambda c: F.lag(c).over(in_text)
    follows = (before(F.col("at") + F.col("n")) == F.col("at")) & (before("ref_doc") == F.col("ref_doc")) & (before(F.col("ref_at") + F.col("n")) == F.col("ref_at"))
    return (
        phrases.where("copies > 1")
        .withColumn("new", (~F.coalesce(follows, F.lit(False))).cast("int"))
        .withColumn("factor", F.sum("new").over(in_text))
        .groupBy("doc_id", "factor")
        .agg(F.min("at").alias("at"), F.sum("n").alias("n"), F.min("ref_doc").alias("ref_doc"), F.min("ref_at").alias("ref_at"))
        .drop("factor")
    )


def boundary_windows(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """Windows that stand elsewhere although their phrase does not: (doc_id, at)."""
    # One copy of each phrase is enough to compare with.
    sole = phrases.where("variants > 1 and doc_id = ref_doc and at = ref_at")
    lists = sole.groupBy(F.col("doc_id").alias("of")).agg(F.collect_list(F.struct("at", "n", "copies")).alias("open"))
    texts = _texts(docs)
    windows = texts.join(lists, texts["doc_id"] == lists["of"]).select("doc_id", "text", "open")
    hashed = stored(windows.mapInArrow(_window_hashes, "seed long, window long, doc_id long, at long, copies long"), "windows")
    repeated = hashed.groupBy("seed", "window").agg(F.sum("copies").alias("places")).where("places > 1").select("seed", "window")
    return hashed.where("copies = 1").join(repeated, ["seed", "window"], "left_semi").select("doc_id", "at")


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's words outside its spans, joined by one space."""
    for batch in batches:
        counts, removed, kept = [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            found = text.as_buffer().to_pybytes().split() if text.is_valid else []
            gone = 0
            if spans.is_valid:
                at, n = (spans.values.field(c).to_numpy() for c in ("at", "n"))
                depth = np.zeros(len(found) + 1, np.int64)
                np.add.at(depth, np.minimum(at, len(found)), 1)
                np.add.at(depth, np.minimum(at + n + WINDOW - 1, len(found)), -1)
                keep = np.cumsum(depth[:-1]) == 0
                gone = len(found) - int(keep.sum())
                counts.append(len(found))
                found = [found[i] for i in np.flatnonzero(keep)]
            else:
                counts.append(len(found))
            removed.append(gone)
            kept.append(b" ".join(found))
        yield pa.record_batch(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "n_removed", "kept_text"],
        )


def remove_copied(docs: DataFrame) -> DataFrame:
    """Each text without the words that repeated windows cover: (doc_id, n_words, n_removed, kept_text).

    ``docs`` has doc_id (bigint, one row each) and text; other columns are
    ignored.  Words are runs of characters other than ASCII white space, taken as
    they stand.  Every copy of a window goes, the first one included, and windows
    are judged on the input, not on what is left.  Null and empty texts and texts
    of fewer than ``WINDOW`` words lose nothing; a null text gives an empty one.
    Rows that repeat a doc_id with its text count as copies of each other.  An
    empty table gives an empty result.
    """
    phrases = stored(indexed_phrases(docs), "phrases")
    spans = greedy_factors(phrases).select("doc_id", "at", "n").unionByName(boundary_windows(docs, phrases).withColumn("n", F.lit(1).cast("long")))
    lists = spans.groupBy(F.col("doc_id").alias("of")).agg(F.collect_list(F.struct("at", "n")).alias("spans"))
    texts = _texts(docs)
    return texts.join(lists, texts["doc_id"] == lists["of"], "left").select("doc_id", "text", "spans").mapInArrow(
        _without_spans, "doc_id long, n_words long, n_removed long, kept_text string"
    )
