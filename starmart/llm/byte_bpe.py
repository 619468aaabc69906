"""Byte-level BPE encoding and decoding of whole texts.

A text longer than ``chunk_chars`` is cut into chunks, each of which also
carries the first ``overlap`` characters of the next.  Chunks are pre-tokenised
in parallel, each from its own start, which may lie inside a pre-token.  A
pre-token depends only on the text from its start on, so once two chunks agree
on one boundary in the part they share, they agree on all later ones.  There
the text is stitched: the first chunk gives the pieces before that boundary,
the next chunk the pieces after it.  Pieces are encoded in parallel and joined
in order.  If two chunks never agree (one run of letters longer than the
overlap), the text is encoded whole.

Decoding concatenates the tokens' raw bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 1 << 16
OVERLAP = 1 << 10


@lru_cache(maxsize=2)
def _encoding(ranks: bytes, pattern: str):
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
    return tiktoken.Encoding("bytes", pat_str=pattern, mergeable_ranks=table, special_tokens={})


def read_ranks(path: str) -> bytes:
    """A rank file: one base64 token and its rank per line."""
    with open(path, "rb") as f:
        return f.read()


def encode(
    docs: DataFrame,
    ranks: bytes,
    pattern: str = SPLIT_PATTERN,
    chunk_chars: int = CHUNK_CHARS,
    overlap: int = OVERLAP,
) -> DataFrame:
    """Encode each text: (doc_id, ids array<int>).

    ``docs`` has doc_id and text; other columns are ignored.  Null and empty
    texts give an empty array.  Strings of special tokens are ordinary text.
    Texts over ``chunk_chars`` need a doc_id of their own; shorter rows may
    repeat one.
    """
    if not 0 < overlap <= chunk_chars:
        raise ValueError("overlap must be between 1 and chunk_chars")
    shared = docs.sparkSession.sparkContext.broadcast((ranks, pattern))
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text")
    is_long = F.coalesce(F.length("text"), F.lit(0)) > chunk_chars

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(*shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [encoding.encode_ordinary(t or "") for t in part.column("text").to_pylist()]
                yield pa.record_batch([part.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    short = texts.where(~is_long).mapInArrow(whole, f"doc_id {kind}, ids array<int>")
    chunks = texts.where(is_long).mapInArrow(
        _cutter(chunk_chars, overlap), f"doc_id {kind}, chunk int, at long, text string, last boolean"
    )
    # Long texts are few but heavy: their chunks are dealt out evenly.
    chunks = chunks.repartition("doc_id", "chunk")
    edges = chunks.mapInArrow(
        _pre_tokeniser(pattern, chunk_chars), f"doc_id {kind}, chunk int, head array<long>, tail array<long>, last boolean"
    )
    in_text = Window.partitionBy("doc_id").orderBy("chunk")
    agreed = F.array_min(F.array_intersect("head", F.lag("tail").over(in_text)))
    stitched = edges.select(
        "doc_id", "chunk", "last", F.when(F.col("chunk") == 0, F.lit(0).cast("long")).otherwise(agreed).alias("start")
    ).withColumn("end", F.lead("start").over(in_text))
    broken = F.col("start").isNull() | (F.col("end").isNull() & ~F.col("last"))
    stitched = stitched.withColumn("broken", F.max(broken).over(Window.partitionBy("doc_id")))

    pieces = chunks.join(stitched.where("not broken").drop("last"), ["doc_id", "chunk"]).select(
        F.struct("doc_id", "chunk").alias("doc_id"),
        F.expr("substring(text, cast(start - at + 1 as int), cast(coalesce(end - start, length(text)) as int))").alias("text"),
    )
    encoded = (
        pieces.mapInArrow(whole, f"doc_id struct<doc_id:{kind},chunk:int>, ids array<int>")
        .groupBy(F.col("doc_id.doc_id").alias("doc_id"))
        .agg(F.sort_array(F.collect_list(F.struct(F.col("doc_id.chunk").alias("chunk"), "ids"))).alias("pieces"))
        .select("doc_id", F.flatten("pieces.ids").alias("ids"))
    )
    unbroken = texts.where(is_long).join(stitched.where("broken").select("doc_id").distinct(), "doc_id", "left_semi")
    return short.unionByName(encoded).unionByName(unbroken.mapInArrow(whole, f"doc_id {kind}, ids array<int>"))


def _cutter(chunk_chars: int, overlap: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                text, doc = batch.column("text")[row].as_py(), batch.column("doc_id").slice(row, 1)
                starts = list(range(0, len(text), chunk_chars))
                for i, at in enumerate(starts):
                    last = i == len(starts) - 1
                    yield pa.record_batch(
                        [doc, pa.array([i], pa.int32()), pa.array([at]), pa.array([text[at : at + chunk_chars + overlap]]), pa.array([last])],
                        ["doc_id", "chunk", "at", "text", "last"],
                    )

    return cut


def _pre_tokeniser(pattern: str, chunk_chars: int):
    """Boundaries of each chunk that lie in the parts shared with its neighbours."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        find = regex.compile(pattern).finditer
        for batch in batches:
            heads, tails = [], []
            for text, at in zip(batch.column("text").to_pylist(), batch.column("at").to_pylist()):
                # The pre-token that touches the chunk's end may go on.  After white space a boundary
                # also depends on what follows, so the text is only cut after other characters.
                ends = [m.end() for m in find(text)]
                ends = [at + e for e in ends if e < len(text) and not text[e - 1].isspace()]
                heads.append([e for e in ends if e < at + chunk_chars])
                tails.append([e for e in ends if e >= at + chunk_chars])
            yield pa.record_batch(
                [
                    batch.column("doc_id"),
                    batch.column("chunk"),
                    pa.array(heads, pa.list_(pa.int64())),
                    pa.array(tails, pa.list_(pa.int64())),
                    batch.column("last"),
                ],
                ["doc_id", "chunk", "head", "tail", "last"],
            )

    return split


def decode(encoded: DataFrame, ranks: bytes, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Decode each row's ids: ``encoded`` with a binary column ``decoded``, the tokens' bytes in order.

    Null ids decode to no bytes.  An id outside the vocabulary fails the job.
    """
    shared = encoded.sparkSession.sparkContext.broadcast((ranks, pattern))
    kind = encoded.schema["doc_id"].dataType.simpleString()

    def join_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(*shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                raw = [encoding.decode_bytes(i or []) for i in part.column("ids").to_pylist()]
                yield pa.record_batch([part.column("doc_id"), part.column("ids"), pa.array(raw, pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(join_bytes, f"doc_id {kind}, ids array<int>, decoded binary")


def round_trip_digests(spark: SparkSession, docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode and decode every text: (doc_id, n_tokens, ids_sha256, decoded_sha256).

    ``ids_sha256`` is over the decimal ids joined by commas, ``decoded_sha256``
    over the decoded bytes, which equal the text's UTF-8 bytes.
    """
    ranks = read_ranks(ranks_path)
    return decode(encode(docs, ranks), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
