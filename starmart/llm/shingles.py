"""Sets of word shingles, hashed to 64 bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from starmart.llm.byte_text import Block, ngram_hashes, words

WORDS = 5


def shingle_sets(block: Block, n: int = WORDS) -> Iterator[np.ndarray]:
    """For each text of a block, the sorted distinct hashes of its runs of ``n`` words.

    A text with fewer words gives its whole word sequence as one shingle, and a
    text without words an empty set.
    """
    found = words(block)
    all_runs = ngram_hashes(found.hash, n)
    for first, last in zip(found.first[:-1].tolist(), found.first[1:].tolist()):
        if last - first >= n:
            runs = np.sort(all_runs[first : last - n + 1])
            yield runs[np.concatenate([[True], runs[1:] != runs[:-1]])]
        else:
            yield ngram_hashes(found.hash[first:last], last - first) if last > first else found.hash[:0]
