"""Word shingles of a text as sorted 64-bit hashes.

Words are the maximal runs of bytes that are not ASCII white space, with A-Z
lower-cased.  A text shorter than one shingle is one shingle as a whole.  All
arithmetic wraps at 64 bits, so hashes are equal in every process and run.
"""

from __future__ import annotations

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_VALUE = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64)
_WORD_STEP = 0x9E3779B97F4A7C15
_SHINGLE_STEP = 0xD6E8FEB86659FD93
_powers = np.ones(1, np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _step_powers(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        steps = np.full(max(n, 64), _WORD_STEP, np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps)
    return _powers


def word_hashes(text: str | None, lower: bool = True) -> np.ndarray:
    """One hash per word, in order."""
    data = (text or "").encode("utf-8", "surrogatepass")
    data = np.frombuffer(data.lower() if lower else data, np.uint8)
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = ends - starts
    inside = np.flatnonzero(~space[1:-1])
    place = inside - np.repeat(starts, lengths)
    values = _BYTE_VALUE[data[inside]] * _step_powers(int(lengths.max()))[place]
    return mix(np.add.reduceat(values, np.cumsum(lengths) - lengths))


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the text's ``width``-word shingles."""
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(width, len(words))
    total = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        total = total * np.uint64(_SHINGLE_STEP) + words[k : k + len(total)]
    return np.unique(mix(total))
