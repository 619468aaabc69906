"""Generic star builder: dimensions and a fact from one flat input.

A model is plain data (:class:`StarModel`) that drives DataFrame calls:

* a :class:`Dimension` is the distinct tuples of some input columns, renamed,
  optionally pointed at parent dimensions and extended with derived columns,
  then given a deterministic surrogate key;
* the :class:`Fact` takes the input, replaces natural-key columns with the
  dimensions' keys through :class:`Lookup` joins, removes exact repeats over
  its grain and gets its own key.

Member derivation happens after ``distinct`` so derived expressions run once
per member, not once per input row.  Lookups run before the fact's
de-duplication: they swap wide text keys for 64-bit keys, so the one big
shuffle of the job (the fact's ``distinct``) moves narrower rows, and they
are broadcast hash joins whenever the dimension passes the size check.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.keys import RANK_BITS, add_surrogate_key
from starmart.operators.lookup import DEFAULT_BROADCAST_MAX_ROWS, lookup_key


@dataclass(frozen=True)
class Lookup:
    """Join a dimension's key onto rows by matching columns.

    ``on`` maps row columns to dimension columns.  ``drops`` lists the row
    columns removed after the join (defaults to the matched row columns).
    ``many`` says that several members may match, so that a row is repeated for
    each; a fact's last lookup then repeats its rows only after they are distinct.
    """

    dimension: str
    on: Mapping[str, str]
    key_as: str
    how: str = "left"
    null_safe: bool = True
    drops: tuple[str, ...] | None = None
    carry: Mapping[str, str] = field(default_factory=dict)
    many: bool = False

    def dropped(self) -> tuple[str, ...]:
        cols = self.drops if self.drops is not None else tuple(self.on)
        return tuple(c for c in cols if c != self.key_as)


@dataclass(frozen=True)
class Dimension:
    """A dimension: distinct input tuples, parents, derived columns and a key.

    ``members`` maps member column names to input column names; the member
    grain is the distinct tuple of those columns.  ``parents`` are lookups
    against dimensions built earlier.  ``derived`` maps new column names to
    functions returning a Column over member columns.  ``columns`` is the
    output order.  ``order`` lists the columns the key is ranked on (defaults
    to the member columns followed by parent keys).
    """

    name: str
    key: str
    members: Mapping[str, str]
    columns: tuple[str, ...]
    parents: tuple[Lookup, ...] = ()
    derived: Mapping[str, Callable[[], Column]] = field(default_factory=dict)
    order: tuple[str, ...] | None = None


@dataclass(frozen=True)
class Fact:
    """The fact: input rows with natural keys swapped for surrogate keys.

    ``key=None`` keeps the input's own key and adds none.
    """

    name: str
    key: str | None
    source_columns: tuple[str, ...]
    lookups: tuple[Lookup, ...]
    columns: tuple[str, ...]
    dedupe: bool = True


@dataclass(frozen=True)
class StarModel:
    """Dimensions in build order (parents first) and one fact."""

    dimensions: tuple[Dimension, ...]
    fact: Fact

    def dimension(self, name: str) -> Dimension:
        for d in self.dimensions:
            if d.name == name:
                return d
        raise KeyError(name)

    @property
    def table_names(self) -> list[str]:
        return [d.name for d in self.dimensions] + [self.fact.name]


def build_dimension(
    source: DataFrame,
    spec: Dimension,
    built: Mapping[str, DataFrame] | None = None,
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Distinct members -> parent keys -> derived columns -> surrogate key."""
    members = dimension_members(source, spec, built or {}, broadcast_max_rows)
    order = list(spec.order or (list(spec.members) + [p.key_as for p in spec.parents]))
    return add_surrogate_key(members.cache(), spec.key, order).select(*spec.columns)


def dimension_members(
    source: DataFrame,
    spec: Dimension,
    built: Mapping[str, DataFrame],
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
) -> DataFrame:
    """A dimension's rows without their own key."""
    members = source.select(*[F.col(src).alias(dst) for dst, src in spec.members.items()]).distinct()
    # Parent lookups keep the member columns (``drops=()`` is implied below).
    members = attach_keys(
        members, tuple(_keeping(p) for p in spec.parents), built, broadcast_max_rows
    )
    for name, fn in spec.derived.items():
        members = members.withColumn(name, fn())
    return members


def new_members(
    source: DataFrame,
    spec: Dimension,
    built: Mapping[str, DataFrame],
    existing: DataFrame | None,
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Members that ``existing`` lacks, with keys above all of its keys."""
    cols = [c for c in spec.columns if c != spec.key]
    members = dimension_members(source, spec, built, broadcast_max_rows).select(*cols)
    first = 0
    if existing is not None:
        # One job gives both the size check and the largest key in use.
        n, top = existing.agg(F.count(F.lit(1)), F.max(spec.key)).collect()[0]
        first = 0 if top is None else int(top) + 1
        known = existing.select(*[F.col(c).alias("__e_" + c) for c in cols])
        same = reduce(and_, [F.col(c).eqNullSafe(F.col("__e_" + c)) for c in cols])
        members = members.join(F.broadcast(known) if n <= broadcast_max_rows else known, same, "left_anti")
    keyed = add_surrogate_key(members.cache(), spec.key, cols)
    return keyed.withColumn(spec.key, F.col(spec.key) + F.lit(first)).select(*spec.columns)


def _keeping(lookup: Lookup) -> Lookup:
    """The same lookup, dropping none of the matched columns."""
    return Lookup(
        lookup.dimension, lookup.on, lookup.key_as, lookup.how, lookup.null_safe, drops=(), carry=lookup.carry
    )


def attach_keys(
    rows: DataFrame,
    lookups: tuple[Lookup, ...],
    dims: Mapping[str, DataFrame],
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Apply lookups in order, dropping the natural-key columns each consumes.

    A built dimension's key is its first column.
    """
    out = rows
    for lk in lookups:
        dim = dims[lk.dimension]
        out = lookup_key(
            out,
            dim,
            lk.on,
            key=dim.columns[0],
            key_as=lk.key_as,
            how=lk.how,
            null_safe=lk.null_safe,
            broadcast_max_rows=broadcast_max_rows,
            carry=lk.carry,
        )
        out = out.drop(*lk.dropped())
    return out


def distinct_keyed_rows(
    source: DataFrame,
    lookups: tuple[Lookup, ...],
    dims: Mapping[str, DataFrame],
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
    key: str | None = None,
) -> DataFrame:
    """Lookups -> distinct over the remaining columns -> surrogate key ``key``, if named.

    Where the last lookup finds several members, rows carry the first of them through
    the shuffles and are repeated for the others at the end.  Members matched by other
    values have other keys, so the repeated rows are distinct too.
    """
    last, members = lookups[-1], None
    if last.many:
        dim = dims[last.dimension]
        member = dim.columns[0]
        # One row per member reaches these windows, partitioned by what is matched.
        same = Window.partitionBy(*last.on.values())
        members = dim.select(
            "*", F.min(member).over(same).alias("__first"), (F.row_number().over(same.orderBy(member)) - 1).alias("__nth")
        ).cache()
        dims = {**dims, last.dimension: members.where("__nth = 0").select(*dim.columns)}
    rows = attach_keys(source, lookups, dims, broadcast_max_rows).distinct()
    if key is not None:
        rows = add_surrogate_key(rows, key, rows.columns, layout="bucketed")
    if members is None:
        return rows
    if key is not None:
        # Ranks within a bucket move apart to leave room for each row's copies.
        most = (members.agg(F.max("__nth")).head()[0] or 0) + 1
        rank = F.col(key).bitwiseAND(F.lit((1 << RANK_BITS) - 1))
        rows = rows.withColumn(key, F.col(key) + rank * F.lit(most - 1))
    rows = lookup_key(
        rows,
        members,
        {last.key_as: "__first"},
        key=member,
        key_as=last.key_as,
        null_safe=False,
        broadcast_max_rows=broadcast_max_rows,
        carry={"__nth": "__nth"},
    )
    if key is not None:
        rows = rows.withColumn(key, F.col(key) + F.coalesce("__nth", F.lit(0)))
    return rows.drop("__nth")


def build_fact(
    source: DataFrame,
    spec: Fact,
    dims: Mapping[str, DataFrame],
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
    keyed: bool = True,
) -> DataFrame:
    """Lookups -> distinct over the remaining columns -> surrogate key -> output order.

    ``keyed=False`` leaves out the fact's own key (and the shuffle that ranks
    it), for checks that do not read it.
    """
    source, key = source.select(*spec.source_columns), spec.key if keyed else None
    if spec.dedupe and spec.lookups:
        rows = distinct_keyed_rows(source, spec.lookups, dims, broadcast_max_rows, key)
    else:
        rows = attach_keys(source, spec.lookups, dims, broadcast_max_rows)
        if spec.dedupe:
            rows = rows.distinct()
        if key is not None:
            rows = add_surrogate_key(rows, key, rows.columns, layout="bucketed")
    return rows.select(*[c for c in spec.columns if key is not None or c != spec.key])


def build_dimensions(
    source: DataFrame,
    model: StarModel,
    names: list[str] | None = None,
    cache_dimensions: bool = True,
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
) -> dict[str, DataFrame]:
    """Build the named dimensions and the parents they need, parents first."""
    wanted = set(names) if names is not None else {d.name for d in model.dimensions}
    changed = True
    while changed:
        changed = False
        for d in model.dimensions:
            if d.name in wanted:
                for p in d.parents:
                    if p.dimension not in wanted:
                        wanted.add(p.dimension)
                        changed = True
    built: dict[str, DataFrame] = {}
    for spec in model.dimensions:
        if spec.name not in wanted:
            continue
        dim = build_dimension(source, spec, built, broadcast_max_rows)
        if cache_dimensions:
            dim = dim.cache()
        built[spec.name] = dim
    return built


def build_star(
    source: DataFrame,
    model: StarModel,
    cache_dimensions: bool = True,
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
    keyed_fact: bool = True,
) -> dict[str, DataFrame]:
    """Build every dimension (parents first) and then the fact.

    Dimensions are cached: each is read by the fact's lookups, by child
    dimensions and by the writer, and keys are deterministic, so a lost
    cached block is recomputed to the same values.
    """
    built = build_dimensions(source, model, None, cache_dimensions, broadcast_max_rows)
    built[model.fact.name] = build_fact(source, model.fact, built, broadcast_max_rows, keyed=keyed_fact)
    return built
