"""Near-duplicate texts: an exact Jaccard join on word shingles with partition signatures.

Two texts are linked when the Jaccard similarity of their sets of five-word
shingles is at least ``PERCENT`` / 100.  Candidates come from partition
signatures:

* The shingle domain is divided into partitions by hash.  The signature of a
  partition is a hash of all the shingles a set has in it.
* Two similar sets of sizes a and b differ in at most (a + b) / 7 shingles, so
  they can differ in no more partitions than that and must agree on all others.
* A set signs with more partitions than the number in which a similar set could
  differ, so two similar sets share several.  Partitions with many shingles come
  first, because they rarely agree by chance.
* Once signatures are grouped, their real frequency is known, and each set lets
  go of its most frequent ones, as many as it signed in excess.  A text that
  shares only a passage with others is left with signatures of its own and
  drops out, however many texts hold that passage.
* Sets are grouped into bands by size; each band has its own number of
  partitions, in the lowest band one for every shingle.  A set near the upper
  end of its band also signs for the next.
* A set lacks at most a seventh of the smaller set's shingles but up to a quarter
  of the larger one's.  So a signature counts for a pair only if it is among the
  rarest of the smaller set.

Equal sets are one vertex from the start.  Of the sets that share a signature,
the first is compared with the others; later rounds compare further ones, but
only across components that are still apart.  So large groups of near copies
cost one comparison each, no list of partners is cut short, and the components
are those of all links.  Each comparison is exact, on the full sets.
"""

from __future__ import annotations

import gc
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.byte_text import blocks, mix
from starmart.llm.shingles import shingle_sets
from starmart.operators.components import connected_components

PERCENT = 75
FINE = 1024  # smaller sets have a partition for every shingle
EXCESS = 5  # percent of a set's size signed beyond what is needed
FINE_EXCESS = 20
LET_GO = 3  # what a larger set may let go: its smaller partners signed less in excess
BROADCAST_IDS = 1_000_000
JOINING_ROUNDS = 2


def most_differences(size: int) -> int:
    """The largest number of shingles in which a set of ``size`` and a similar one can differ."""
    return (size + size * 100 // PERCENT) * (100 - PERCENT) // (100 + PERCENT)


def bands(size: int) -> set[int]:
    """The size bands in which a set signs: its own and that of its largest similar set."""
    return {0 if s < FINE else s.bit_length() - 1 for s in (size, size * 100 // PERCENT)}


def _fine_count(size):
    """How many of its shingles a set of the lowest band signs."""
    return np.minimum(size, size * (100 - PERCENT) // 100 + 1 + size * FINE_EXCESS // 100)


@lru_cache(maxsize=None)
def _fine_spare(size: int) -> tuple[int, int]:
    """How many signatures a set of the lowest band may let go of, as the larger and as the smaller of a pair.

    Two prefixes of sets in one order, each k longer than the number of shingles
    the set may lack in the other, share more than k elements.
    """

    def least(other: np.ndarray) -> int:
        overlap = -(-PERCENT * (size + other) // (100 + PERCENT))
        shared = np.minimum(_fine_count(size) - (size - overlap), _fine_count(other) - (other - overlap))
        return int(np.minimum(shared, overlap).min()) - 1

    return least(np.arange(-(-size * PERCENT // 100), size + 1)), least(np.arange(size, size * 100 // PERCENT + 1))


def signatures(shingles: np.ndarray) -> Iterator[tuple[np.ndarray, int, int]]:
    """For each band of a set (sorted distinct hashes), its signatures and how many of them do not count.

    These are the most frequent ones: first as the larger set of a pair, then as the smaller.
    """
    size = len(shingles)
    if not size:
        return
    mixed = mix(shingles)
    for band in sorted(bands(size)):
        if band == 0:
            value = mix(mixed + np.uint64(1))
            keep = int(_fine_count(size))
            yield np.partition(value, keep - 1)[:keep] if keep < size else value, *_fine_spare(size)
            continue
        # The top bits of the hash name the partition, so each is one run of the sorted set.
        part = shingles >> np.uint64(64 - band)
        start = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        value = mix(np.add.reduceat(mixed, start) + np.uint64(band + 1))
        keep = most_differences(size) + 1 + -(-size * EXCESS // 100)
        spare = size * LET_GO // 100
        if keep < len(value):
            count = np.minimum(np.diff(np.append(start, len(shingles))), 31).astype(np.uint64)
            order = ((np.uint64(31) - count) << np.uint64(59)) | (value >> np.uint64(5))
            value = value[np.argpartition(order, keep - 1)[:keep]]
        yield value, spare, spare


def _set_key(shingles: np.ndarray) -> int:
    """One number for a whole set."""
    total = mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total])).view(np.int64)[0])


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's set size and key."""
    for batch in batches:
        found = [(len(s), _set_key(s)) for block in blocks(batch.column("text")) for s in shingle_sets(block)]
        size, key = np.array(found, np.int64).reshape(-1, 2).T
        yield pa.record_batch([batch.column("doc_id"), pa.array(size), pa.array(key)], ["doc_id", "n_shingles", "key"])


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Signatures of each distinct set.  ``role`` tells a set's bands apart and holds what does not count in them."""
    seen = set()
    for batch in batches:
        for block in blocks(batch.column("text")):
            found, keys, roles = [], [], []
            for shingles in shingle_sets(block):
                key = _set_key(shingles)
                if key in seen:
                    continue
                seen.add(key)
                for nth, (value, larger, smaller) in enumerate(signatures(shingles)):
                    found.append(value)
                    keys.append(np.full(len(value), key))
                    roles.append(np.full(len(value), (smaller << 32) + (larger << 1) + nth))
            if found:
                columns = [np.concatenate(found).view(np.int64), np.concatenate(keys), np.concatenate(roles)]
                yield pa.record_batch([pa.array(c) for c in columns], ["signature", "key", "role"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column("text")):
            sets = [s.tobytes() for s in shingle_sets(block)]
            yield pa.record_batch([batch.column("id").slice(block.first, len(block)), pa.array(sets, pa.binary())], ["id", "shingles"])


def _single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each shingle of the sets."""
    for batch in batches:
        for row_id, shingles in zip(batch.column("id").to_pylist(), batch.column("shingles")):
            found = np.frombuffer(shingles.as_buffer(), np.int64)
            same = [np.full(len(found), v) for v in (row_id, len(found))]
            yield pa.record_batch([pa.array(c) for c in (found, *same)], ["signature", "id", "size"])


def _rarest_first(sets: DataFrame) -> DataFrame:
    """Lists of sets that share one of their rarest shingles, in the layout of the signature lists.

    Similar sets share one even among the few that either may lack in the other
    and one more.  A set with more shingles of its own than that is in no list.
    """
    mine = Window.partitionBy("id")
    lists = (
        sets.mapInArrow(_single, "signature long, id long, size long")
        .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("signature")))
        # Shingles of one set only are its rarest; their number is all that is needed of them.
        .where("n > 1")
        .withColumn("alone", F.col("size") - F.count(F.lit(1)).over(mine))
        .withColumn("place", F.col("alone") + F.row_number().over(mine.orderBy("n", "signature")))
        .where(F.col("place") <= F.floor(F.col("size") * (100 - PERCENT) / 100) + 1)
    )
    as_smaller = F.col("place") <= F.floor(F.col("size") * (100 - PERCENT) / (100 + PERCENT)) + 1
    return lists.select("signature", "id", "size", as_smaller.alias("as_smaller"))


def _forget_old_rounds(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files and checkpoints of rounds that nothing refers to any more.

    It does so when the JVM collects its garbage, which a driver with memory to spare may not do for long.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The components that pairs of similar sets join."""
    for batch in batches:
        keep = np.zeros(batch.num_rows, bool)
        for i in range(batch.num_rows):
            a = np.frombuffer(batch.column("left")[i].as_buffer(), np.uint64)
            b = np.frombuffer(batch.column("right")[i].as_buffer(), np.uint64)
            both = np.sort(np.concatenate([a, b]))
            same = int((both[1:] == both[:-1]).sum())
            keep[i] = 100 * same >= PERCENT * (len(both) - same)
        yield batch.select(["component_a", "component_b"]).rename_columns(["a", "b"]).filter(pa.array(keep))


def link(docs: DataFrame) -> DataFrame:
    """The near-duplicate group of each text: (doc_id, n_shingles, component_id).

    ``docs`` has doc_id (bigint, one row each) and text; other columns are
    ignored.  ``component_id`` is the smallest doc_id reachable over links, the
    text's own included.  Texts without words, null texts among them, have no
    shingles and stay alone.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profile = texts.mapInArrow(_profiles, "doc_id long, n_shingles long, key long").checkpoint()
    classes = profile.where("n_shingles > 0").groupBy("key").agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("size"))
    same = Window.partitionBy("signature")
    shared = (
        texts.mapInArrow(_sign, "signature long, key long, role long")
        .withColumn("low", F.min("key").over(same))
        .withColumn("high", F.max("key").over(same))
        .where("low < high")
        .select("signature", "key", "role")
        .distinct()
        .withColumn("n", F.count(F.lit(1)).over(same))
        .withColumn("place", F.row_number().over(Window.partitionBy("key", "role").orderBy(F.desc("n"), "signature")))
        .where(F.col("place") > F.shiftright("role", 1).bitwiseAND((1 << 31) - 1))
        .withColumn("as_smaller", F.col("place") > F.shiftright("role", 32))
        .withColumn("useful", F.max("as_smaller").over(same) & (F.count(F.lit(1)).over(same) > 1))
        .where("useful")
        .join(classes, "key")
        .select("signature", "id", "size", "as_smaller")
        .checkpoint()
    )
    ids = shared.select("id").distinct()
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    sets = texts.withColumnRenamed("doc_id", "id").join(ids, "id", "left_semi").mapInArrow(_sets, "id long, shingles binary").checkpoint()

    _forget_old_rounds(spark)
    component = _join_up(shared, sets)
    named = classes.join(component, "id", "left").select("key", F.coalesce("component", "id").alias("component_id"))
    return profile.join(named, "key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def _join_up(shared: DataFrame, sets: DataFrame) -> DataFrame:
    """Components (id, component) of the links between sets that share a signature.

    Each round compares the first members of every signature's list with all
    after them, then takes them off the list.  In the first rounds these are a few
    members of the list's largest component, which most others join at little
    cost.  Sets still apart from others on their lists are then listed anew by their
    rarest shingles, so members of a large group that were changed too much to
    be similar no longer meet.  From there on, members of the rarest components
    come first, so a large group and a few strangers need one more round.  Lists
    whose members are all in one component are done.
    """
    component = shared.select("id").distinct().withColumn("component", F.col("id"))
    open_lists, number, leaders = shared, 0, 1
    while True:
        mine, largest = Window.partitionBy("signature"), F.desc("of_component")
        lists = (
            open_lists.join(component, "id")
            .withColumn("low", F.min("component").over(mine))
            .withColumn("high", F.max("component").over(mine))
            .withColumn("useful", F.max("as_smaller").over(mine))
            .where("low < high and useful")
            .withColumn("of_component", F.count(F.lit(1)).over(Window.partitionBy("signature", "component")))
            .withColumn("place", F.row_number().over(mine.orderBy(largest if number < JOINING_ROUNDS else "of_component", "component", "id")))
            .select("signature", "id", "size", "as_smaller", "component", "place")
            .checkpoint()
        )
        if lists.isEmpty():
            return component
        _forget_old_rounds(shared.sparkSession)
        first = lists.where(F.col("place") <= leaders).select(
            "signature", *[F.col(c).alias(f"{c}_a") for c in ("id", "size", "as_smaller", "component", "place")]
        )
        pairs = (
            lists.join(first, "signature")
            .where("place_a < place and component_a != component")
            .where("(size_a > size or as_smaller_a) and (size > size_a or as_smaller)")
            .where(100 * F.least("size_a", "size") >= PERCENT * F.greatest("size_a", "size"))
            .select(F.col("id_a").alias("a"), F.col("id").alias("b"), "component_a", F.col("component").alias("component_b"))
            .distinct()
        )
        found = (
            pairs.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b")
            .join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a")
            .mapInArrow(_compare, "a long, b long")
            .distinct()
            .checkpoint()
        )
        if not found.isEmpty():
            # Only components that a link joins take part; each is one vertex, however many sets it holds.
            ends = found.select(F.explode(F.array("a", "b")).alias("id")).distinct()
            joined = connected_components(ends, found).select(F.col("id").alias("component"), F.col("component").alias("joined"))
            component = component.join(joined, "component", "left").select("id", F.coalesce("joined", "component").alias("component")).checkpoint()
        open_lists = lists.where(F.col("place") > leaders).select("signature", "id", "size", "as_smaller")
        number += 1
        if number == JOINING_ROUNDS:
            open_lists = _rarest_first(sets.join(lists.select("id").distinct(), "id", "left_semi"))
        leaders *= 4
