"""Word shingles of texts as 64-bit hashes, computed for a whole Arrow batch at once.

Words are runs of bytes other than space and the control characters 9 to 13; A to Z count as
lower case. A text's set holds its distinct runs of five words, or its whole sequence of words
if there are fewer, and is empty without words.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORDS = 5
CHUNK = 1 << 18  # bytes handled at once


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit finaliser: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.cache
def numbers(n: int, seed: int) -> np.ndarray:
    """n fixed pseudo-random odd numbers."""
    return mixed(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)) | np.uint64(1)


def distinct(x: np.ndarray) -> np.ndarray:
    """The sorted distinct numbers of x. Sorting hashes is several times faster than np.unique."""
    x = np.sort(x)
    first = np.ones(len(x), bool)
    np.not_equal(x[1:], x[:-1], out=first[1:])
    return x[first]


@functools.cache
def _letters() -> np.ndarray:
    """A number for every byte; 0 for white space, the same for both cases of A to Z."""
    table = numbers(256, 1).copy()
    table[65:91] = table[97:123]
    table[[32, *range(9, 14)]] = 0
    return table


def _chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    wide = texts.cast(pa.large_string())
    offsets = np.frombuffer(wide.buffers()[1], np.int64)[wide.offset : wide.offset + len(wide) + 1]
    body = np.frombuffer(wide.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK, "right")) - 1)
        yield body[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for data, bounds in _chunks(texts) if len(texts) else ():
        value = _letters()[data]
        inside = value != 0
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        edges = bounds[:-1][np.diff(bounds) > 0]
        first[edges] = inside[edges]
        starts = np.flatnonzero(first)
        if len(starts):
            # A word's hash is the sum of its bytes' numbers, each times a number for its place.
            sizes = np.diff(np.append(starts, len(data)))
            place = np.arange(starts[0], len(data)) - np.repeat(starts, sizes)
            most = 1 << int(place.max()).bit_length()
            words = mixed(np.add.reduceat(value[starts[0] :] * numbers(most, 2)[place], starts - starts[0]))
        else:
            words = np.zeros(0, np.uint64)
        factors = numbers(WORDS, 3)
        runs = sum((words[i : len(words) - WORDS + 1 + i] * factors[i] for i in range(WORDS)), np.uint64(0)) if len(words) >= WORDS else words[:0]
        runs = mixed(runs)
        places = np.searchsorted(starts, bounds).tolist()
        for a, b in zip(places, places[1:]):
            if b - a >= WORDS:
                yield distinct(runs[a : b - WORDS + 1])
            elif b > a:
                whole = (words[a:b] * factors[: b - a]).sum(keepdims=True) + np.uint64(b - a)
                yield mixed(whole)
            else:
                yield words[:0]
