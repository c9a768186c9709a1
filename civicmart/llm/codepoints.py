"""Texts of an Arrow batch as flat arrays of code points, for vectorised scans."""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK = 1 << 20  # bytes of text handled at once, so that memory does not follow the batch size

NONE, LETTER, NUMBER, OTHER, SPACE, WHITE = range(6)
WHITE_SPACE = (*range(9, 14), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)


@functools.cache
def classes() -> np.ndarray:
    """The class of every code point: letter, number, plain space, other white space or other."""
    table = np.full(0x110000, OTHER, np.uint8)
    for code in range(0x110000):
        major = unicodedata.category(chr(code))[0]
        if major in "LN":
            table[code] = LETTER if major == "L" else NUMBER
    table[list(WHITE_SPACE)] = WHITE
    table[0x20] = SPACE
    return table


class Texts(NamedTuple):
    data: bytes  # the texts' UTF-8 bytes, one after another
    codes: np.ndarray  # their code points
    leads: np.ndarray  # byte offset of each code point
    bounds: np.ndarray  # code point offsets of the texts: text i is bounds[i] to bounds[i + 1]


def chunks(texts: pa.Array) -> Iterator[Texts]:
    """The texts in their order, in runs of about CHUNK bytes; longer texts stand alone."""
    if not len(texts):
        return
    wide = texts.cast(pa.large_string())
    offsets = np.frombuffer(wide.buffers()[1], np.int64)[wide.offset : wide.offset + len(wide) + 1]
    body = wide.buffers()[2] or pa.py_buffer(b"")
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK, "right")) - 1)
        data = body.slice(int(offsets[at]), int(offsets[to] - offsets[at])).to_pybytes()
        leads = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
        codes = np.frombuffer(data.decode("utf-8").encode("utf-32-le"), np.uint32)
        yield Texts(data, codes, leads, np.searchsorted(leads, offsets[at : to + 1] - offsets[at]))
        at = to
