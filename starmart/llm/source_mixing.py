"""Mixing sources to target weights by hash thresholds.

Each document has a fixed pseudo-random place in its source, a hash of its id.
A source's share of the mix is everything below a threshold, and the threshold
is found from histograms: sizes are summed by source and hash bucket, the
bucket in which the running total crosses the budget is found, and only that
bucket is split into finer ones, three times over.  Documents are then kept by
comparing their place with the threshold, so nothing is sorted, and a hot
source is only ever summed.  The document that crosses the budget is left out.
What it leaves open is filled from the documents beyond it: with the largest one
that fits, then with all below a new threshold, and so on until none fits.

Sources larger than their target lose documents.  Smaller ones are taken whole,
and those below the threshold a second time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (5.0, 2.0, 1.0)
LEVEL_BITS = 10
LEVELS = 4


def word_count(text) -> F.Column:
    """Number of runs of non-white-space characters (ASCII white space); null gives 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, repeat: float = 2.0) -> DataFrame:
    """The words each source should give: (source, source_size, target).

    Sources in code-point order (null last) take ``weights`` in turn and share
    ``share`` times all words.  No target exceeds ``repeat`` times its source;
    the excess is shared out again by weight until none is above.  That end
    state is a common level per unit of weight below which sources are full.
    The full ones have the smallest limits per unit of weight, so a running sum
    over the sources in that order finds the level.  One row per source is
    sorted here, never documents.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    weighed = total.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int"))).withColumn(
        "limit", F.col("source_size") * F.lit(float(repeat))
    )
    by_level = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    below = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("limit").over(below), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(below), F.lit(0.0))
    )
    # The level rises with every full source taken out, and falls once sources are taken out that are not full.
    common = F.max("level").over(everything)
    return weighed.withColumn("level", level).select(
        "source", "source_size", F.least(F.col("limit"), common * F.col("weight")).alias("target")
    )


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, seed: int = 0) -> DataFrame:
    """How often the mix takes each document: (doc_id, size, source_size, target, times, taken).

    ``docs`` has doc_id, text and source; other columns are ignored.  ``size`` is
    the number of words, ``times`` is 0, 1 or 2, and ``taken`` = size * times.
    A null text has size 0, and documents without words are taken like others
    but add nothing.  A null source is a source of its own.  Rows that repeat a
    doc_id share one place and are taken alike.  Reruns give the same mix.

    The narrow table of sizes is checkpointed, because each histogram reads it.
    """
    place = F.shiftrightunsigned(F.xxhash64(F.col("doc_id"), F.lit(seed)), 64 - LEVEL_BITS * LEVELS)
    sizes = docs.select(
        F.col("doc_id"), F.col("source"), word_count(F.col("text")).alias("size"), place.alias("place")
    ).checkpoint()
    targets = source_targets(sizes, weights, share).checkpoint()
    # What a threshold has to select: the target, or what is missing after taking a source once.
    budget = F.when(F.col("target") < F.col("source_size"), F.col("target")).otherwise(F.col("target") - F.col("source_size"))
    found = _threshold(sizes, targets.select("source", budget.alias("budget")))
    fillers = _fill(sizes, found).select(F.col("source").alias("from"), F.col("place").alias("filler"))
    plan = targets.join(found, targets["source"].eqNullSafe(found["source"])).select(
        targets["source"].alias("of"), "source_size", "target", "threshold"
    )
    whole = (F.col("target") >= F.col("source_size")).cast("int")
    chosen = (F.col("place") < F.col("threshold")) | F.col("filler").isNotNull()
    return (
        sizes.join(plan, sizes["source"].eqNullSafe(plan["of"]))
        .join(fillers, F.col("source").eqNullSafe(F.col("from")) & (F.col("place") == F.col("filler")), "left")
        .withColumn("times", whole + chosen.cast("int"))
        .select("doc_id", "size", "source_size", "target", "times", (F.col("size") * F.col("times")).alias("taken"))
    )


def _threshold(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """The place up to which each source fits its budget, and the budget left there: (source, budget, threshold)."""
    found = budgets.select("source", "budget", F.lit(0).cast("long").alias("threshold"))
    for level in range(1, LEVELS + 1):
        found = _refine(sizes, found, LEVEL_BITS * (LEVELS - level))
    return found


def _refine(sizes: DataFrame, found: DataFrame, shift: int) -> DataFrame:
    """Move each source's threshold up within its boundary bucket by ``LEVEL_BITS`` finer buckets.

    ``found`` holds the words still to select above the threshold.
    """
    width = 1 << (shift + LEVEL_BITS)
    bound = found.withColumnRenamed("source", "of")
    inside = sizes.join(bound, sizes["source"].eqNullSafe(bound["of"])).where(
        (F.col("place") >= F.col("threshold")) & (F.col("place") < F.col("threshold") + F.lit(width))
    )
    bucket = F.shiftright(F.col("place") - F.col("threshold"), shift)
    histogram = inside.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("size"))
    so_far = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    sums = histogram.withColumn("sum", F.sum("size").over(so_far)).withColumnRenamed("source", "of")
    steps = found.join(sums, found["source"].eqNullSafe(sums["of"]), "left")
    fits = F.col("sum") <= F.col("budget")
    return (
        steps.groupBy("source", "budget", "threshold")
        .agg(
            F.max(F.when(fits, F.col("sum"))).alias("done"),
            F.min(F.when(~fits, F.col("bucket"))).alias("crossing"),
        )
        .select(
            "source",
            (F.col("budget") - F.coalesce("done", F.lit(0))).alias("budget"),
            # Without a crossing bucket everything in reach is selected.
            (F.col("threshold") + F.coalesce(F.col("crossing") * F.lit(1 << shift), F.lit(width))).alias("threshold"),
        )
        .checkpoint()
    )


def _fitting(sizes: DataFrame, found: DataFrame) -> DataFrame:
    """What lies beyond each source's threshold and fits its budget: (source, place, size), one row a place."""
    bound = found.withColumnRenamed("source", "of")
    beyond = sizes.join(bound, sizes["source"].eqNullSafe(bound["of"])).where(
        (F.col("place") >= F.col("threshold")) & F.col("size").between(1, F.col("budget"))
    )
    # Rows that repeat a document are taken together or not at all.
    return beyond.groupBy("source", "place", "budget").agg(F.sum("size").alias("size")).where("size <= budget").drop("budget").checkpoint()


def _fill(sizes: DataFrame, found: DataFrame) -> DataFrame:
    """The places beyond each source's threshold that fill its budget until nothing more fits: (source, place)."""
    rest = _fitting(sizes, found)
    taken = rest.select("source", "place").limit(0)
    # One number that orders places by size; 8 million words and more are left to the threshold.
    packed = F.when(F.col("size") < 1 << (63 - LEVEL_BITS * LEVELS), F.shiftleft(F.col("size"), LEVEL_BITS * LEVELS) + F.col("place"))
    while not rest.isEmpty():
        largest = rest.groupBy("source").agg(F.max(packed).alias("packed")).where("packed IS NOT NULL").select(
            F.col("source").alias("of"),
            F.shiftright("packed", LEVEL_BITS * LEVELS).alias("most"),
            F.col("packed").bitwiseAND((1 << LEVEL_BITS * LEVELS) - 1).alias("at"),
        ).checkpoint()
        budgets = found.join(largest, found["source"].eqNullSafe(largest["of"]), "left").select(
            "source", (F.col("budget") - F.coalesce("most", F.lit(0))).alias("budget")
        )
        others = rest.join(largest, rest["source"].eqNullSafe(largest["of"]) & (rest["place"] == largest["at"]), "left_anti")
        taken = taken.unionByName(largest.select(F.col("of").alias("source"), F.col("at").alias("place")))
        rest = _fitting(others, budgets.withColumn("threshold", F.lit(0).cast("long")))
        if rest.isEmpty():
            break
        found = _threshold(rest, budgets)
        bound = found.select(F.col("source").alias("of"), "threshold")
        below = rest.join(bound, rest["source"].eqNullSafe(bound["of"])).where("place < threshold")
        taken = taken.unionByName(below.select("source", "place"))
        rest = _fitting(rest, found)
    return taken


def apply_mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, seed: int = 0) -> DataFrame:
    """``docs`` as the mix takes them: each row repeated ``times`` times, columns as they are."""
    times = mix(docs, weights, share, seed).where("times > 0").select("doc_id", "times").dropDuplicates(["doc_id"])
    repeated = docs.join(times.withColumnRenamed("times", "__times"), "doc_id").withColumn(
        "__copy", F.explode(F.sequence(F.lit(1), F.col("__times")))
    )
    return repeated.select(*[F.col(f"`{c}`") for c in docs.columns])
