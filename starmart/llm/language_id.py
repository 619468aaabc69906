"""Language identification with a string kernel.

Two texts are similar when they hold the same character sequences.  The
blended-spectrum presence kernel counts the byte n-grams (two to four bytes,
letters only, lower case) present in both texts and divides by the geometric
mean of their numbers.  Presence, not frequency, makes it robust to repeated
lines, and every text is read whole.

The kernel machine is ridge regression, one language against the rest.  It is
fitted on a bounded sample of labelled texts, and the Nystroem method keeps it
small: texts are compared with ``landmarks`` sample texts only.  A block of
texts is scored by two matrix products, presence x landmarks, then kernel
values x coefficients.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.byte_text import Block, blocks

UNDETERMINED = "und"
LENGTHS = (2, 3, 4)
COLUMNS = 1 << 13
_BITS = 13
_ROWS = 256  # texts per presence matrix

_SYMBOL = np.zeros(256, np.uint32)  # everything but letters reads as a space
_SYMBOL[97:123] = np.arange(1, 27)
_SYMBOL[65:91] = np.arange(1, 27)
_SYMBOL[128:] = np.arange(27, 155)


@dataclass
class Model:
    """``languages``; landmark presence vectors, normalised; coefficients per landmark and language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, presence: np.ndarray) -> np.ndarray:
        kernel = _normalised(presence) @ self.landmarks.T
        return kernel @ self.weights


def presence_rows(block: Block) -> Iterator[tuple[int, np.ndarray]]:
    """Presence vectors of a block's texts, ``_ROWS`` texts at a time, each with its first row."""
    symbol = _SYMBOL[block.data]
    for a in range(0, len(block), _ROWS):
        b = min(a + _ROWS, len(block))
        low, high = block.offsets[a], block.offsets[b]
        row = np.repeat(np.arange(b - a, dtype=np.uint32) << np.uint32(_BITS), np.diff(block.offsets[a : b + 1]))
        out = np.zeros((b - a) << _BITS, np.float32)
        part = symbol[low:high]
        code = part
        for n in range(2, max(LENGTHS) + 1):
            if len(part) < n:
                break
            code = code[:-1] * np.uint32(193) + part[n - 1 :]
            if n in LENGTHS:
                column = ((code + np.uint32(n)) * np.uint32(2654435761)) >> np.uint32(32 - _BITS)
                # An n-gram must not reach into the next text.
                inside = row[: len(column)] == row[n - 1 :]
                out[(row[: len(column)] | column)[inside]] = 1
        yield block.first + a, out.reshape(b - a, COLUMNS)


def _normalised(presence: np.ndarray) -> np.ndarray:
    size = np.sqrt(presence.sum(axis=1, keepdims=True))
    return presence / np.maximum(size, 1)


def fit(docs: DataFrame, per_language: int = 500, landmarks: int = 48, ridge: float = 1e-3) -> Model:
    """Fit the classifier on rows of ``docs`` whose ``lang`` is not null.

    About ``per_language`` texts of each language are drawn by a hash of doc_id,
    so refitting gives the same model, and ``landmarks`` of each become
    landmarks.  Only their presence bits (1 KB a text) reach the driver.
    Without any labelled text the model knows no language.
    """
    labelled = docs.where(F.col("lang").isNotNull() & (F.coalesce(F.length("text"), F.lit(0)) > 0))
    counts = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return Model([], np.zeros((0, COLUMNS), np.float32), np.zeros((0, 0), np.float32))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    rate = F.element_at(F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_language * 1.3 / n))]), F.col("lang"))
    drawn = labelled.select("lang", "text", draw.alias("draw")).where(F.col("draw") < rate)
    found = drawn.mapInArrow(_presence_bits, "lang string, draw double, bits binary").toPandas()
    found = found.sort_values(["draw", "bits"]).groupby("lang").head(per_language)
    languages = sorted(found["lang"].unique())
    x = _normalised(np.unpackbits(np.frombuffer(b"".join(found["bits"]), np.uint8).reshape(len(found), -1), axis=1).astype(np.float32))
    y = (found["lang"].to_numpy()[:, None] == np.array(languages)).astype(np.float64)
    chosen = found["lang"].reset_index(drop=True).groupby(found["lang"].to_numpy()).head(landmarks).index
    marks = x[chosen]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    useful = values > values.max() * 1e-6
    root = vectors[:, useful] / np.sqrt(values[useful])
    features = (x @ marks.T).astype(np.float64) @ root
    # Each language counts alike, however many of its texts were drawn.
    weight = (y / y.sum(axis=0)).sum(axis=1, keepdims=True)
    gram = features.T @ (features * weight) + ridge * np.eye(features.shape[1])
    return Model(languages, marks, (root @ np.linalg.solve(gram, features.T @ (y * weight))).astype(np.float32))


def _presence_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = []
        for block in blocks(batch.column("text")):
            for _, rows in presence_rows(block):
                bits += [r.tobytes() for r in np.packbits(rows.astype(bool), axis=1)]
        yield pa.record_batch([batch.column("lang"), batch.column("draw"), pa.array(bits, pa.binary())], ["lang", "draw", "bits"])


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """The language of each text: (doc_id, lang_pred, score).

    ``docs`` has doc_id and text; other columns are ignored.  ``score`` is the
    winning language's regression value, held between 0 and 1.  A text that is null, empty or
    without any letter is ``und`` with score 0.  Ties go to the language that
    comes first by name.  Repeated rows get equal answers, and an empty table
    gives an empty result.  A model that knows no language gives texts with letters null.
    """
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if not model.languages:
        return docs.select("doc_id", F.when(~letters, UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            best = np.zeros(batch.num_rows, np.int64)
            value = np.zeros(batch.num_rows)
            for block in blocks(batch.column("text")):
                for first, rows in presence_rows(block):
                    scores = own.scores(rows)
                    best[first : first + len(rows)] = scores.argmax(axis=1)
                    value[first : first + len(rows)] = scores.max(axis=1)
            names = pa.array(own.languages, pa.string()).take(pa.array(best))
            yield pa.record_batch(
                [batch.column("doc_id"), names, pa.array(np.clip(value, 0, 1)), batch.column("letters")],
                ["doc_id", "lang_pred", "score", "letters"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text", letters.alias("letters")).mapInArrow(
        score, f"doc_id {kind}, lang_pred string, score double, letters boolean"
    )
    return scored.select(
        "doc_id",
        F.when(F.col("letters"), F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"),
    )
