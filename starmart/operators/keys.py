"""Deterministic surrogate keys.

A surrogate key must be the same every time the same input is keyed, or a
fact recomputed after a lost executor could point at members that the
written dimension does not hold.  ``monotonically_increasing_id`` depends on
partitioning and row order, so it is not used.

Rows are spread over ``buckets`` hash buckets of their ordering columns; each
bucket is ranked on the full ordering, which is a total order on distinct
rows.  Two layouts are offered:

* ``bucketed``: key = bucket * 2**40 + rank.  One shuffle, no extra pass;
  suited to the fact, whose rows are spread evenly because they are
  distinct (the hash of a distinct row is uniform).
* ``dense``: keys 0..n-1.  Bucket sizes (``buckets`` rows) are summed into
  offsets and joined back by broadcast, a join whose small side is bounded
  by the bucket count.  Suited to dimensions.  The input is read twice.

The number of buckets is the same for every input size and far above the
number of tasks, so keys do not depend on size and the ranking spreads over
the whole cluster.

Input rows must be distinct over ``order_cols``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANK_BITS = 40
MAX_BUCKETS = 1 << 22
BUCKETS = 1 << 20


def _bucket_expr(order_cols: list[str], buckets: int):
    return F.pmod(F.xxhash64(*[F.col(c) for c in order_cols]), F.lit(buckets)).cast("long")


def add_surrogate_key(
    df: DataFrame,
    name: str,
    order_cols: list[str],
    buckets: int = BUCKETS,
    layout: str = "dense",
) -> DataFrame:
    """Append a unique, non-negative, deterministic bigint key column ``name``."""
    if not 1 <= buckets <= MAX_BUCKETS:
        raise ValueError(f"buckets must be in 1..{MAX_BUCKETS}")
    if layout not in ("dense", "bucketed"):
        raise ValueError("layout must be 'dense' or 'bucketed'")
    b, r, h = f"__{name}_bucket", f"__{name}_rank", f"__{name}_hash"
    # Rank on a 64-bit hash first: the sort then settles nearly every
    # comparison on its 8-byte prefix; the full columns break hash ties, so
    # the order stays total and deterministic.
    w = Window.partitionBy(b).orderBy(F.col(h), *[F.col(c).asc_nulls_first() for c in order_cols])
    ranked = (
        df.withColumn(h, F.xxhash64(*[F.col(c) for c in order_cols], F.lit("rank")))
        .withColumn(b, _bucket_expr(order_cols, buckets))
        .withColumn(r, (F.row_number().over(w) - 1).cast("long"))
        .drop(h)
    )
    if layout == "bucketed":
        return ranked.withColumn(name, F.col(b) * F.lit(1 << RANK_BITS) + F.col(r)).drop(b, r)
    sizes = ranked.groupBy(b).agg(F.count(F.lit(1)).alias("__n"))
    # One row per bucket, so this single-partition running sum is bounded.
    offsets = sizes.select(
        b,
        (F.sum("__n").over(Window.orderBy(b).rowsBetween(Window.unboundedPreceding, -1)))
        .cast("long")
        .alias("__off"),
    ).fillna(0, subset=["__off"])
    return (
        ranked.join(F.broadcast(offsets), b, "inner")
        .withColumn(name, F.col("__off") + F.col(r))
        .drop(b, r, "__off")
    )
