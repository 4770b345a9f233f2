"""Words of a text and their 64-bit hashes, as numpy arrays.

A word is a run of bytes other than ASCII white space (space and the control
characters from tab to carriage return), so UTF-8 text needs no decoding.
Hashes are polynomials over random byte codes modulo 2**64, taken from one
running sum per text: their cost does not depend on the number of words.
"""

from __future__ import annotations

import numpy as np

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_CODES = np.random.default_rng(20240401).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_POWERS = {1: np.ones(1, np.uint64), -1: np.ones(1, np.uint64)}
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _powers(sign: int, size: int) -> np.ndarray:
    """Powers 0 to size - 1 of the hash base (sign 1) or of its inverse (sign -1)."""
    if len(_POWERS[sign]) < size:
        factors = np.full(max(size, 2 * len(_POWERS[sign])), pow(_BASE, sign, 2**64), np.uint64)
        factors[0] = 1
        _POWERS[sign] = np.multiply.accumulate(factors)
    return _POWERS[sign][:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value, one to one."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def word_spans(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where the words of ``data`` start and end."""
    space = _SPACE[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(np.diff(space, prepend=True, append=True))
    return edges[::2], edges[1::2]


def span_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each span of ``data``; equal bytes give equal hashes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[np.frombuffer(data, np.uint8)] * _powers(1, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(-1, len(data) + 1)[starts])


def word_hashes(data: bytes) -> np.ndarray:
    """Hashes of the words of ``data`` in order, with A-Z lower-cased."""
    data = data.lower()
    return span_hashes(data, *word_spans(data))


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` neighbouring word hashes (none for shorter texts)."""
    size = max(0, len(words) - n + 1)
    out = np.full(size, n, np.uint64)
    for k in range(n):
        out = (out ^ words[k:k + size]) * _STEP
        out ^= out >> np.uint64(31)
    return mix(out)


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, ascending."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values
