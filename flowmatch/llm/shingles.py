"""Sets of word shingles as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from flowmatch.llm.words import mixed, split_words

_random = np.random.default_rng(5150)
_PLACE = _random.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def shingle_sets(texts: pa.Array, width: int = 5) -> list[np.ndarray]:
    """The distinct ``width``-word shingles of each text, sorted.

    A text of fewer words has its whole word sequence as its only shingle, one without words none.
    """
    words = split_words(texts)
    n = len(words.hashes)
    rolled = np.zeros(n, np.uint64)
    for place in range(min(width, n)):
        rolled[:n - place] += words.hashes[place:] * _PLACE[place]
    rolled = mixed(rolled)
    sets = []
    for begin, end in zip(words.first[:-1], words.first[1:]):
        if end - begin >= width:
            own = np.sort(rolled[begin:end - width + 1])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        elif end > begin:
            whole = (words.hashes[begin:end] * _PLACE[:end - begin]).sum(dtype=np.uint64)
            sets.append(mixed(np.array([whole ^ np.uint64(end - begin)])))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
