"""Replace natural-key columns with a dimension's surrogate key.

``lookup_key`` is the one join the star builder needs.  In the default
``null_safe`` form it matches with ``<=>`` so a null part matches a null
member, and a ``left`` join never drops a row; because members are distinct
over the matched columns, no row is multiplied either.

Broadcasting is decided by a size check: the dimension is counted (it is
small and usually cached) and broadcast only when at most
``broadcast_max_rows`` rows; larger dimensions go through a shuffle join.
Adaptive execution may still switch to a broadcast at run time from measured
sizes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_MAX_ROWS = 2_000_000


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows (counts at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def lookup_key(
    df: DataFrame,
    dim: DataFrame,
    on: Mapping[str, str] | Sequence[str],
    key: str,
    key_as: str | None = None,
    how: str = "left",
    null_safe: bool = True,
    drop_matched: bool = False,
    broadcast: bool | None = None,
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
    carry: Mapping[str, str] | None = None,
) -> DataFrame:
    """Join ``dim[key]`` onto ``df`` by the ``on`` columns (df column -> dim column).

    ``carry`` brings further dimension columns along (dim column -> new name).

    ``drop_matched`` removes the df-side natural-key columns afterwards.
    Dimension columns are renamed to private names first, so the join is
    unambiguous even when both sides derive from the same source.
    """
    pairs = dict(on) if isinstance(on, Mapping) else {c: c for c in on}
    out_key = key_as or key
    tmp = {d: f"__lk_{i}" for i, d in enumerate(pairs.values())}
    carry = dict(carry or {})
    carried = {d: f"__lc_{i}" for i, d in enumerate(carry)}
    right = dim.select(
        F.col(key).alias("__lk_key"),
        *[F.col(d).alias(t) for d, t in tmp.items()],
        *[F.col(d).alias(t) for d, t in carried.items()],
    )
    if broadcast is None:
        broadcast = fits_broadcast(dim, broadcast_max_rows)
    if broadcast:
        right = F.broadcast(right)
    conds = [
        (F.col(s).eqNullSafe(F.col(tmp[d])) if null_safe else F.col(s) == F.col(tmp[d]))
        for s, d in pairs.items()
    ]
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    joined = df.join(right, cond, how).drop(*tmp.values())
    if out_key in df.columns:
        joined = joined.drop(out_key)
    joined = joined.withColumnRenamed("__lk_key", out_key)
    for d, t in carried.items():
        joined = joined.withColumnRenamed(t, carry[d])
    if drop_matched:
        joined = joined.drop(*[s for s in pairs if s != out_key])
    return joined
