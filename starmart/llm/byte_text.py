"""Vectorised work on the UTF-8 bytes of Arrow text columns.

Tasks see text as Arrow batches.  The helpers here cut a batch into blocks of
bounded size and hash words and word n-grams of a whole block with a handful
of numpy operations, so no Python loop runs over words.

White space is the ASCII set space, tab, line feed, vertical tab, form feed
and carriage return; A-Z count as lower case unless stated otherwise.  Both are
safe on UTF-8 bytes, because no multi-byte character holds an ASCII byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20  # temporary arrays take some 15 times as much
_SPAN = 1 << 18  # bytes hashed at once
_SEED = np.random.default_rng(20170101)
_BYTE_CODE = _SEED.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CASED_CODE = _BYTE_CODE.copy()
_BYTE_CODE[65:91] = _BYTE_CODE[97:123]  # A-Z hash as a-z
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, np.uint64(base))
    out[0] = 1
    return np.multiply.accumulate(out)


_POWER = _powers(_BASE, _SPAN + 1)
_INVERSE = _powers(pow(_BASE, -1, 1 << 64), _SPAN + 1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a fixed bijection)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


@dataclass
class Block:
    """Texts ``first .. first + len(offsets) - 2`` of a batch as one byte array."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into blocks of at most ``max_bytes``, or one text if that is longer.

    Null counts as empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield Block(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


@dataclass
class Words:
    """Words of a block: byte range, hash, and the first word of each text."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def words(block: Block, cased: bool = False) -> Words:
    """The runs of non-space bytes of each text, with a 64-bit hash of the lower-cased word.

    With ``cased``, the word is hashed as it stands.
    """
    data, n = block.data, len(block.data)
    solid = np.ones(n + 2, bool)
    solid[1:-1] = ~_IS_SPACE[data]
    solid[0] = solid[-1] = False
    edge = solid[1:] != solid[:-1]
    # Where a text ends inside a run of non-space bytes, that run is two words.
    cut = block.offsets[1:-1]
    cut = np.unique(cut[(cut > 0) & (cut < n)])
    cut = cut[solid[cut] & solid[cut + 1]]
    edges = np.flatnonzero(edge)
    start, end = edges[0::2], edges[1::2]
    if len(cut):
        start = np.sort(np.concatenate([start, cut]))
        end = np.sort(np.concatenate([end, cut]))
    return Words(start, end, _hash_ranges(data, start, end, _CASED_CODE if cased else _BYTE_CODE), np.searchsorted(start, block.offsets))


def _hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Polynomial hash of each byte range; ranges are sorted and do not overlap."""
    out = np.zeros(len(start), np.uint64)
    at = 0
    while at < len(start):
        low = int(start[at])
        stop = max(int(np.searchsorted(end, low + _SPAN, "right")), at)
        if stop == at:  # one word longer than a span
            value = np.uint64(0)
            for piece in range(low, int(end[at]), _SPAN):
                part = code[data[piece : min(piece + _SPAN, int(end[at]))]]
                value = mix(np.array([value]))[0] + (part * _POWER[: len(part)]).sum(dtype=np.uint64)
            out[at] = value
            at += 1
            continue
        part = code[data[low : int(end[stop - 1])]]
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * _POWER[: len(part)], out=total[1:])
        a, b = start[at:stop] - low, end[at:stop] - low
        out[at:stop] = (total[b] - total[a]) * _INVERSE[a]
        at = stop
    return mix(out)


def ngram_hashes(word_hash: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive words; empty if there are fewer."""
    count = len(word_hash) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = word_hash[:count].copy()
    for i in range(1, n):
        out *= np.uint64(_WORD_BASE)
        out += word_hash[i : i + count]
    return mix(out)


def split_words(texts: pa.Array, table: np.ndarray, separator: str | None = None) -> tuple[pa.Array, np.ndarray]:
    """All words of a text column in order, and the number of the row each stands in.

    ``table`` maps every byte first, so it can lower-case letters or turn
    punctuation into white space.  With a ``separator``, rows are cut there and
    each piece counts as a row.  Null counts as empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    mapped = table[np.frombuffer(data, np.uint8)] if data is not None else np.zeros(0, np.uint8)
    texts = pa.Array.from_buffers(pa.large_string(), len(texts), [None, offsets, pa.py_buffer(mapped)], offset=texts.offset)
    if separator:
        texts = pc.list_flatten(pc.split_pattern(texts, separator))
    found = pc.ascii_split_whitespace(texts)
    flat, row = pc.list_flatten(found), pc.list_parent_indices(found).to_numpy()
    real = pc.greater(pc.binary_length(flat), 0)
    return flat.filter(real), row[real.to_numpy(zero_copy_only=False)]
