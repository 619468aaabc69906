"""Near-duplicate vectors by small-world graph search.

Equal vectors are merged first, so a vector repeated a million times is searched
once.  The others of one label are dealt over shards of bounded size, and each
shard gets one hierarchical navigable small-world graph, which is stored: every
node has a random top layer, and on each of its layers it is joined, both ways, to its nearest
neighbours there and to its nearest nodes of the layer above.

Every vector queries every shard of its label, from the sparse top layer down.
On the lowest layer a beam holds the best nodes that are not similar enough;
similar ones are all followed, so large groups need no wider beam.  How wide the
beam must be is measured per shard: queries are made that lie exactly at the
threshold from a known vector, and the beam is doubled until it finds the
required share of them.  So each audit has true links, however rare they are in the data.

Similar vectors are confirmed by cosine in double precision.  A task returns a
count per vector and the links that hold its groups together, never all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import stored
from starmart.operators.components import connected_components

THRESHOLD = 0.93
SHARD = 8192
NEIGHBOURS = 12
UPWARD = 4
BEAM = 16
AUDITED = 512
RECALL = 0.995
_QUERIES = 128  # searched together
_SLICE = 1 << 17  # vector pairs multiplied at once
_SALTS = 16
_SPACE = ["label", "length"]


def _cosines(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    parts = [np.einsum("nd,nd->n", a[i[k : k + _SLICE]], b[j[k : k + _SLICE]]) for k in range(0, len(i), _SLICE)]
    return np.concatenate(parts) if parts else np.zeros(0, a.dtype)


def build_graph(x: np.ndarray, seed: int = 0) -> pa.Array:
    """Per unit vector, its neighbours on each of its layers, the lowest first."""
    n = len(x)
    level = np.random.default_rng(seed).geometric(1 - 1 / NEIGHBOURS, n) - 1
    first = np.concatenate([[0], np.cumsum(level + 1)])
    ends = []
    for height in range(int(level.max()) + 1):
        nodes = np.flatnonzero(level >= height)
        above = np.flatnonzero(level[nodes] > height)
        for a in range(0, len(nodes), 1024):
            own = np.arange(a, min(a + 1024, len(nodes)))
            near = x[nodes[own]] @ x[nodes].T
            near[np.arange(len(own)), own] = -2
            for columns, wanted in ((np.arange(len(nodes)), NEIGHBOURS), (above, UPWARD)):
                k = min(wanted, len(columns))
                if k:
                    best = columns[np.argpartition(-near[:, columns], k - 1, axis=1)[:, :k]]
                    i, j = nodes[np.repeat(own, k)], nodes[best.ravel()]
                    ends += [((first[i] + height) * n + j)[i != j], ((first[j] + height) * n + i)[i != j]]
    slot, to = np.divmod(np.unique(np.concatenate(ends)), n)
    lists = pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum(np.bincount(slot, minlength=first[-1]))]), pa.int32()), pa.array(to, pa.int32())
    )
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), lists)


class Graph:
    """A shard's unit vectors with their stored neighbours, ready for searches."""

    def __init__(self, x: np.ndarray, neighbours: pa.Array):
        self.x, self.near = x, x.astype(np.float32)
        self.first = neighbours.offsets.to_numpy() - neighbours.offsets[0].as_py()
        lists = neighbours.flatten()
        self.start = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        self.to = lists.flatten().to_numpy()
        self.layers = np.diff(self.first)

    def search(self, queries: np.ndarray, beam: int, threshold: float = THRESHOLD) -> tuple[np.ndarray, np.ndarray]:
        """Positions (query, vector) with cosine at least ``threshold``, as far as the search finds them."""
        n, fast = len(self.x), queries.astype(np.float32)
        limit = threshold - 1e-5
        top = int(self.layers.max()) - 1
        nodes = np.flatnonzero(self.layers > top)
        q, v = np.repeat(np.arange(len(queries)), len(nodes)), np.tile(nodes, len(queries))
        for height in range(top, -1, -1):
            # Similar nodes count as found on the lowest layer only; above, they are part of the beam.
            bar, width = (limit, beam) if height == 0 else (np.inf, BEAM)
            seen = np.zeros(len(queries) * n, bool)
            held_q, held_v, held_s = (np.zeros(0, t) for t in (np.int64, np.int64, np.float32))
            worst = np.full(len(queries), -2, np.float32)
            hits = []
            seen[q * n + v] = True
            while len(q):
                score = _cosines(fast, self.near, q, v)
                hit = score >= bar
                hits.append((q[hit], v[hit]))
                good = ~hit & (score > worst[q])
                fresh = np.concatenate([np.zeros(len(held_q), bool), np.ones(int(good.sum()), bool)])
                held_q, held_v, held_s = (np.concatenate(p) for p in ((held_q, q[good]), (held_v, v[good]), (held_s, score[good])))
                order = np.argsort(held_q * 4.0 - held_s)
                held_q, held_v, held_s, fresh = held_q[order], held_v[order], held_s[order], fresh[order]
                rank = np.arange(len(held_q)) - np.searchsorted(held_q, held_q)
                last = rank == width - 1
                worst[held_q[last]] = held_s[last]
                kept = rank < width
                held_q, held_v, held_s, fresh = held_q[kept], held_v[kept], held_s[kept], fresh[kept]
                q, v = self._beyond(np.concatenate([held_q[fresh], q[hit]]), np.concatenate([held_v[fresh], v[hit]]), height, seen)
            q, v = held_q, held_v
        q, v = (np.concatenate([h[side] for h in hits]) for side in (0, 1))
        sure = _cosines(queries, self.x, q, v) >= threshold
        return q[sure], v[sure]

    def _beyond(self, q: np.ndarray, v: np.ndarray, height: int, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Neighbours of the given nodes that their queries have not seen; marks them as seen."""
        reached = np.zeros_like(seen)
        for a in range(0, len(q), _SLICE):
            slot = self.first[v[a : a + _SLICE]] + height
            size = self.start[slot + 1] - self.start[slot]
            at = np.repeat(self.start[slot] - np.cumsum(size) + size, size) + np.arange(size.sum())
            reached[np.repeat(q[a : a + _SLICE], size) * len(self.x) + self.to[at]] = True
        reached &= ~seen
        seen |= reached
        return np.divmod(np.flatnonzero(reached), len(self.x))

    def needed_beam(self, threshold: float = THRESHOLD) -> int:
        """The beam that finds enough of the queries made to lie at the threshold from a known vector."""
        draw = np.random.default_rng(1)
        aim = draw.integers(0, len(self.x), AUDITED)
        away = draw.standard_normal((AUDITED, self.x.shape[1]))
        away -= np.einsum("nd,nd->n", away, self.x[aim])[:, None] * self.x[aim]
        away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-300)
        close = threshold + 1e-6
        made = close * self.x[aim] + np.sqrt(1 - close**2) * away
        beam = BEAM
        while beam < len(self.x):
            found = 0
            for a in range(0, AUDITED, _QUERIES):
                q, v = self.search(made[a : a + _QUERIES], beam, threshold)
                found += int((aim[a + q] == v).sum())
            if found >= RECALL * AUDITED:
                break
            beam *= 2
        return beam


def _matrix(table: pa.Table) -> np.ndarray:
    return table.column("unit").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)


def _graph_rows(table: pa.Table) -> pa.Table:
    x = _matrix(table)
    neighbours = build_graph(x.astype(np.float32))
    beam = Graph(x, neighbours).needed_beam()
    return table.append_column("neighbours", neighbours).append_column("beam", pa.array(np.full(len(x), beam), pa.int32()))


def _join_groups(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked vertices the same, smallest number in ``group``."""
    while (group[a] != group[b]).any():
        low = np.minimum(group[a], group[b])
        np.minimum.at(group, group[a], low)
        np.minimum.at(group, group[b], low)
        while (group[group] != group).any():
            group[:] = group[group]


def _links(nodes: pa.Table, queries: pa.Table) -> pa.Table:
    """For each vector with links: how many this shard adds, and a vector of its group."""
    if not nodes.num_rows or not queries.num_rows:
        return pa.table({c: pa.array([], pa.int64()) for c in ("a", "b", "n")})
    graph = Graph(_matrix(nodes), nodes.column("neighbours").combine_chunks())
    beam, copies = nodes.column("beam")[0].as_py(), nodes.column("copies").to_numpy()
    ids = np.concatenate([nodes.column("id").to_numpy(), queries.column("id").to_numpy()])
    wanted, m = _matrix(queries), nodes.num_rows
    group, count = np.arange(len(ids)), np.zeros(len(ids), np.int64)
    for a in range(0, len(wanted), _QUERIES):
        q, v = graph.search(wanted[a : a + _QUERIES], beam)
        q += m + a
        other = ids[q] != ids[v]
        np.add.at(count, q[other], copies[v[other]])
        _join_groups(group, q, v)
    told = (count > 0) | (ids[group] != ids)
    return pa.table({"a": ids[told], "b": ids[group[told]], "n": count[told]})


def find_near_copies(vectors: DataFrame, shard: int = SHARD) -> DataFrame:
    """Links between similar vectors of one label: (vec_id, n_links, component_id, kept).

    ``vectors`` has vec_id (bigint, one row each), embedding and label; other
    columns are ignored.  Vectors without a label, null or zero vectors and those
    with null or non-finite components link with nothing, and neither do vectors
    of different lengths.  An empty table gives an empty result.
    """
    parts = F.transform("embedding", lambda v: v.cast("double"))
    norm = F.sqrt(F.aggregate(parts, F.lit(0.0), lambda s, v: s + v * v))
    fit = F.col("label").isNotNull() & (norm > 0) & (norm < float("inf"))
    unit = vectors.where(fit).select(
        F.col("vec_id").cast("long").alias("vec_id"), "label", F.size("embedding").alias("length"), F.transform(parts, lambda v: v / norm).alias("unit")
    ).withColumn("digest", F.sha2(F.to_json(F.struct("label", "unit")), 256))
    unit = stored(unit, "vectors")
    classes = stored(
        unit.groupBy("digest").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"), *[F.first(c).alias(c) for c in (*_SPACE, "unit")]),
        "classes",
    )

    sizes = classes.groupBy(*_SPACE).agg(F.count(F.lit(1)).alias("size"))
    parts_of = lambda rows: F.ceil(F.col("size") / rows).cast("int")
    dealt = classes.join(sizes, _SPACE).select(
        *_SPACE, "id", "copies", "unit", parts_of(shard).alias("shards"), parts_of(2 * shard).alias("blocks")
    )
    part = lambda count, use: F.pmod(F.xxhash64("id", F.lit(use)), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    members = dealt.select(*_SPACE, part("shards", "shard").alias("shard"), "blocks", "id", "copies", "unit")
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in members.schema)
    graphs = stored(
        members.groupBy(*_SPACE, "shard").applyInArrow(_graph_rows, f"{kinds}, neighbours array<array<int>>, beam int"), "graphs"
    )
    # Each task holds one shard's graph and one block of queries.
    nodes = graphs.select("*", every("blocks").alias("block")).drop("blocks")
    queries = dealt.select(*_SPACE, every("shards").alias("shard"), part("blocks", "block").alias("block"), "id", "unit")
    task = [*_SPACE, "shard", "block"]
    found = stored(nodes.groupBy(*task).cogroup(queries.groupBy(*task)).applyInArrow(_links, "a long, b long, n long"), "links")

    links = found.where("a != b").select("a", "b").distinct()
    linked = found.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    ends = links.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    groups = connected_components(ends, links).join(linked, "id", "left")
    # Copies of a hot vector are spread over several tasks to learn their class.
    salted = classes.where("copies > 1").select("digest", F.col("id").alias("class"), "copies", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))).alias("salt"))
    known = unit.select("vec_id", "digest", F.pmod(F.xxhash64("vec_id"), F.lit(_SALTS)).cast("int").alias("salt"))
    member = known.join(salted, ["digest", "salt"], "left").select("vec_id", F.coalesce("class", "vec_id").alias("id"), F.coalesce("copies", F.lit(1)).alias("copies"))
    told = member.join(groups, "id", "left").select(
        "vec_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "id").alias("component")
    )
    component = F.coalesce("component", F.col("vec_id").cast("long"))
    return vectors.select("vec_id").join(told, "vec_id", "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")
    )
