"""How far the vocabularies of a corpus's sources are apart.

A corpus has far more text than different strings between white space.  So the
text is only split there, and each of these chunks is counted per document and
source.  Every chunk is then taken apart into terms once, however often it
occurs, and its terms are joined back to its counts.

Each source of a language gives every term a share of its text, with one count
added so that no share is zero.  The divergence of two shares p and q is
(p - q)^2 / q, in billionths and rounded down.  Summed over all terms it compares
two sources; for single terms it names what a source uses more than its language.
Only terms in at least three documents of a language count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.byte_text import split_words
from starmart.llm.storage import stored

UNIT = 10**9
_BATCH_BYTES = 32 << 20
_CELLS = 1 << 21  # of one matrix of terms and sources
_AS_IS = np.arange(256, dtype=np.uint8)
# Terms are runs of letters: ASCII ones, in lower case, and all characters beyond ASCII.
_LETTERS = np.where((_AS_IS >= 128) | ((_AS_IS >= 97) & (_AS_IS <= 122)), _AS_IS, 32).astype(np.uint8)
_LETTERS[65:91] = _LETTERS[97:123]


def _merged(key: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that sorts by key, where each key starts in it, and the sum of ``n`` per key."""
    order = np.argsort(key, kind="stable")
    start = np.flatnonzero(np.concatenate([[True], np.diff(key[order]) != 0]))
    return order, start, np.add.reduceat(n[order], start)


def _lists(row: np.ndarray, rows: int, values: np.ndarray, kind: pa.DataType) -> pa.Array:
    """One list per row; ``row`` is sorted."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(rows + 1)), pa.int32()), pa.array(values, kind))


def _count_chunks(sources: dict[str, list[str]]):
    """Per chunk: its documents, the first and the last of these, and its occurrences by source (number in the lang's list)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch.column("lang")):
                own = batch.filter(pc.equal(batch.column("lang"), lang))
                size = np.cumsum(pc.binary_length(own.column("text")).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
                cuts = np.flatnonzero(np.diff(size // _BATCH_BYTES)) + 1
                names = sources[lang.as_py()]
                for a, b in zip([0, *cuts], [*cuts, own.num_rows]):
                    part = own.slice(a, b - a)
                    found, row = split_words(part.column("text"), _AS_IS)
                    if not len(found):
                        continue
                    coded = found.dictionary_encode()
                    width = len(coded.dictionary)
                    in_doc, n = np.unique(row * width + coded.indices.to_numpy(), return_counts=True)
                    doc, chunk = in_doc // width, in_doc % width
                    source = pc.index_in(part.column("source"), pa.array(names, pa.string())).to_numpy().astype(np.int64)
                    key = chunk * len(names) + source[doc]
                    order, start, total = _merged(key, n)
                    docs, key, ids = np.bincount(chunk), key[order[start]], part.column("doc").to_numpy()[doc[order]]
                    end = np.cumsum(docs)
                    yield pa.record_batch(
                        [pa.repeat(lang, width), coded.dictionary.cast(pa.string()), pa.array(docs), pa.array(ids[end - docs]), pa.array(ids[end - 1]),
                         _lists(key // len(names), width, key % len(names), pa.int32()), _lists(key // len(names), width, total, pa.int64())],
                        ["lang", "chunk", "docs", "first", "last", "sources", "n"],
                    )

    return run


def _take_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counts of each chunk, added up, for each of its terms.  Rows come sorted by chunk and lang."""
    for batch in batches:
        if not batch.num_rows:
            continue
        chunk, lang = (batch.column(c).dictionary_encode() for c in ("chunk", "lang"))
        code = chunk.indices.to_numpy()
        new = np.concatenate([[True], (np.diff(code) != 0) | (np.diff(lang.indices.to_numpy()) != 0)])
        start, run = np.flatnonzero(new), np.cumsum(new) - 1
        docs, first, last = (f.reduceat(batch.column(c).to_numpy(), start) for f, c in ((np.add, "docs"), (np.minimum, "first"), (np.maximum, "last")))
        source = batch.column("sources").flatten().to_numpy().astype(np.int64)
        width = int(source.max()) + 1
        key = np.repeat(run, batch.column("sources").value_lengths().to_numpy()) * width + source
        order, at, total = _merged(key, batch.column("n").flatten().to_numpy())
        key = key[order[at]]
        # Each distinct chunk is taken apart once; its terms then go to its rows.
        terms, of = split_words(chunk.dictionary, _LETTERS)
        begin = np.searchsorted(of, np.arange(len(chunk.dictionary) + 1))
        n_terms = np.diff(begin)[code[start]]
        row = np.repeat(np.arange(len(start)), n_terms)
        term = np.repeat(begin[code[start]] - np.cumsum(n_terms) + n_terms, n_terms) + np.arange(len(row))
        columns = [batch.column("lang").take(pa.array(start[row])), terms.take(pa.array(term)).cast(pa.string())]
        columns += [pa.array(c[row]) for c in (docs, first, last)]
        columns += [_lists(key // width, len(start), v, k).take(pa.array(row)) for v, k in ((key % width, pa.int32()), (total, pa.int64()))]
        yield pa.record_batch(columns, ["lang", "term", "docs", "first", "last", "sources", "n"])


def _named(docs: DataFrame) -> DataFrame:
    return docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")], "text")


def term_counts(docs: DataFrame, sources: dict[str, list[str]]) -> DataFrame:
    """Occurrences of each term by source: (lang, term, counts), ``counts`` an array of (source, n).

    Sources are numbered as in the lang's list in ``sources``.  Only terms in at
    least three documents of the language are listed.
    """
    counts = "docs long, first long, last long, sources array<int>, n array<long>"
    rows = _named(docs).withColumn("doc", F.monotonically_increasing_id())
    chunks = rows.mapInArrow(_count_chunks(sources), f"lang string, chunk string, {counts}").repartition("chunk").sortWithinPartitions("chunk", "lang")
    found = stored(chunks.mapInArrow(_take_apart, f"lang string, term string, {counts}"), "terms")
    # Of a chunk in one or two documents, the first and the last are all.
    seen = F.when(F.col("docs") < 3, F.array_distinct(F.array("first", "last"))).otherwise(F.array(F.lit(None).cast("long")))
    kept = (
        found.select("lang", "term", "docs", F.explode(seen).alias("doc"))
        .groupBy("lang", "term")
        .agg(F.max("docs").alias("docs"), F.count_distinct("doc").alias("others"))
        .where("docs > 2 or others > 2")
    )
    each = found.select("lang", "term", F.explode(F.arrays_zip("sources", "n")).alias("c")).select("lang", "term", F.col("c.sources").alias("source"), "c.n")
    summed = each.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"))
    return summed.join(kept.select("lang", "term"), ["lang", "term"]).groupBy("lang", "term").agg(F.collect_list(F.struct("source", "n")).alias("counts"))


def _share(count: np.ndarray, total, terms: int) -> np.ndarray:
    """1 + floor(UNIT (count + 1) / (total + terms)), exactly."""
    if len(count) and UNIT * (int(count.max()) + 1) >= 2**63:
        return (1 + UNIT * (count.astype(object) + 1) // (np.asarray(total).astype(object) + terms)).astype(np.int64)
    return 1 + UNIT * (count + 1) // (total + terms)


def divergences(counts: np.ndarray, totals: np.ndarray, terms: int) -> tuple[np.ndarray, np.ndarray]:
    """For a matrix of terms and sources: the summed divergence of each two sources, and that of each cell from its language.

    Cells no more frequent than in the language, and empty ones, give -1.
    """
    p = _share(counts, totals, terms)
    between = np.array([((p[:, i : i + 1] - p) ** 2 // p).sum(axis=0) for i in range(len(totals))])
    q = _share(counts.sum(axis=1), int(totals.sum()), terms)[:, None]
    return between, np.where((counts > 0) & (p > q), (p - q) ** 2 // q, -1)


def _compare(groups: dict[str, tuple[list[str], np.ndarray, int]], top: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch.column("lang")):
                own = batch.filter(pc.equal(batch.column("lang"), lang))
                sources, totals, terms = groups[lang.as_py()]
                names, step = pa.array(sources, pa.string()), max(1, _CELLS // len(sources))
                for a in range(0, own.num_rows, step):
                    part = own.slice(a, step)
                    cells = part.column("counts")
                    matrix = np.zeros((part.num_rows, len(sources)), np.int64)
                    matrix[pc.list_parent_indices(cells).to_numpy(), cells.flatten().field("source").to_numpy()] = cells.flatten().field("n").to_numpy()
                    between, alone = divergences(matrix, totals, terms)
                    i, j = np.nonzero(~np.eye(len(sources), dtype=bool))
                    yield _rows(lang, names.take(pa.array(i)), "pair", names.take(pa.array(j)), between[i, j])
                    # Whatever is among the first of all terms is among the first of these.
                    least = np.partition(alone, -top, axis=0)[-top] if len(alone) > top else np.zeros(len(sources))
                    term, of = np.nonzero((alone >= least) & (alone >= 0))
                    yield _rows(lang, names.take(pa.array(of)), "term", part.column("term").take(pa.array(term)), alone[term, of])

    return run


def _rows(lang: pa.Scalar, source: pa.Array, part: str, item: pa.Array, value: np.ndarray) -> pa.RecordBatch:
    n = len(value)
    return pa.record_batch([pa.repeat(lang, n), source, pa.repeat(part, n), item, pa.array(value)], ["lang", "source", "part", "item", "value"])


def _ranked(rows: DataFrame) -> DataFrame:
    place: Column = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return rows.select("lang", "source", "part", "item", "value", place.alias("rank"))


def audit(docs: DataFrame, top: int = 200) -> DataFrame:
    """Divergence between the sources of each language: (lang, source, part, item, value, rank).

    Rows with part ``pair`` compare a source with each other one (``item``) of its
    language.  Rows with part ``term`` list the ``top`` terms that a source uses more
    than its language.  ``docs`` has text, lang and source; null counts as empty in
    each, and other columns are ignored.  Every row is a document, repeated ones too.
    A source without terms has shares too, from the counts added.  Where no term is
    in three documents, pairs have the value 0.  Equal values are ranked by item.  An
    empty table gives an empty result.
    """
    every = stored(_named(docs).select("lang", "source").distinct(), "sources")
    # The result holds a row for each two sources, so their list is small beside it.
    sources: dict[str, list[str]] = {}
    for row in every.sort("lang", "source").toLocalIterator():
        sources.setdefault(row["lang"], []).append(row["source"])
    counts = stored(term_counts(docs, sources), "counts")
    known = {lang: (names, np.zeros(len(names), np.int64), 0) for lang, names in sources.items()}
    sums = counts.select("lang", F.explode("counts").alias("c")).groupBy("lang", "c.source").agg(F.sum("c.n").alias("total"))
    for row in sums.toLocalIterator():
        known[row["lang"]][1][row["source"]] = row["total"]
    for row in counts.groupBy("lang").count().toLocalIterator():
        known[row["lang"]] = (*known[row["lang"]][:2], row["count"])
    found = stored(counts.mapInArrow(_compare(known, top), "lang string, source string, part string, item string, value long"), "divergence")
    others = every.select("lang", F.col("source").alias("item"))
    sums = found.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    pairs = every.select("lang", "source", F.lit("pair").alias("part")).join(others, "lang").where("source != item")
    pairs = pairs.join(sums, ["lang", "source", "part", "item"], "left").fillna(0, ["value"])
    return _ranked(pairs).unionByName(_ranked(found.where("part = 'term'")).where(F.col("rank") <= top))
