"""Hashed word shingles of whole texts, with NumPy inside tasks.

Words are what stands between ASCII white space, A-Z lower-cased. A text's set holds the
64-bit hashes of its distinct runs of five words; a shorter text is one run; a text without
words has an empty set.
"""

from __future__ import annotations

import numpy as np

WIDTH = 5
#: Texts are hashed in pieces of about this many bytes, ending after a word.
PIECE = 1 << 20

_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]  # A-Z count as a-z
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_PLACE = _rng.integers(1, 2**63, WIDTH, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.full(PIECE, _BASE, np.uint64), dtype=np.uint64)
_INVERSE = np.cumprod(np.full(PIECE, pow(_BASE, -1, 2**64), np.uint64), dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def range_sums(data: np.ndarray, values: np.ndarray = _BYTE) -> np.ndarray:
    """Running sums of at most PIECE bytes, from which any range's hash follows."""
    return np.concatenate(([np.uint64(0)], np.cumsum(values[data] * _POWERS[: len(data)], dtype=np.uint64)))


def hashes_of_ranges(sums: np.ndarray, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Hashes of byte ranges, the same wherever the bytes stand."""
    return (sums[stop] - sums[first]) * _INVERSE[first]


def word_hashes(data: np.ndarray) -> np.ndarray:
    """A hash for each word of a text given as UTF-8 bytes."""
    found, start, inside = [], 0, False
    while start < len(data):
        end = min(start + PIECE, len(data))
        if end < len(data):
            spaces = np.flatnonzero(_SPACE[data[start:end]])
            end = start + int(spaces[-1]) + 1 if len(spaces) else end
        piece = data[start:end]
        space = np.concatenate(([True], _SPACE[piece], [True]))
        edges = np.flatnonzero(space[1:] != space[:-1])
        first, stop = edges[::2], edges[1::2]
        hashes = mix(hashes_of_ranges(range_sums(piece, _FOLDED), first, stop))
        if inside and len(first) and first[0] == 0:  # the rest of a word longer than a piece
            found[-1][-1:] = mix(found[-1][-1:] * _PLACE[0] + hashes[0])
            hashes = hashes[1:]
        if len(hashes):
            found.append(hashes)
        inside, start = not _SPACE[piece[-1]], end
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values and how often each occurs. For short arrays of integers, a sort takes
    a fraction of the time of ``np.unique``."""
    values = np.sort(values)
    first = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))[: len(values)])
    return values[first], np.diff(first, append=len(values))


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct shingle hashes of a text."""
    words = word_hashes(np.frombuffer((text or "").encode(), np.uint8))
    if len(words) == 0:
        return words
    if len(words) < WIDTH:
        return mix((words * _PLACE[: len(words)]).sum(keepdims=True) + np.uint64(len(words)))
    n = len(words) - WIDTH + 1
    return distinct(mix(sum(words[i : i + n] * _PLACE[i] for i in range(WIDTH))))[0]
