"""Vectorised word hashing over Arrow text columns.

Words are maximal runs of bytes between white space, or other separators. Hashes are
64 bits wide and depend on the bytes alone, so they agree between workers and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed in slices of about this many bytes, which bounds the arrays a task holds.
SLICE_BYTES = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x5851F42D4C957F2D
#: The six ASCII white-space characters.
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODE = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _ODD)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_LOWER_CODE = _BYTE_CODE[_LOWER]


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(n, base, dtype=np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps, dtype=np.uint64))
        return cls.up[:n], cls.down[:n]


class Words(NamedTuple):
    """The words of some texts: ``data[starts[i]:ends[i]]`` is word i, with hash ``hashes[i]``;
    text k holds the words ``first[k]`` up to ``first[k + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, UTF-8 bytes, offsets) for runs of whole texts of bounded size.
    NULL counts as empty; a single larger text forms a slice of its own. Only one slice at a
    time is copied."""
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts) or pa.types.is_null(texts.type):
        ends = np.zeros(len(texts) + 1, dtype=np.int64)
    else:
        ends = np.frombuffer(texts.buffers()[1], dtype=kind)[texts.offset : texts.offset + len(texts) + 1]
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(ends, ends[at] + SLICE_BYTES, side="right")) - 1)
        part = pc.fill_null(texts.slice(at, end - at).cast(pa.large_string()), "")
        _, offsets, data = part.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[part.offset : part.offset + len(part) + 1]
        data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
        yield at, data[offsets[0] : offsets[-1]], offsets - offsets[0]
        at = end


def split_words(data: np.ndarray, offsets: np.ndarray, lower: bool, breaks: np.ndarray = SPACE) -> Words:
    """Words and their hashes; ``lower`` maps A-Z to a-z first, ``breaks`` flags the byte values
    that separate words."""
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Words(data, none, none, none.astype(np.uint64), np.zeros(len(offsets), dtype=np.int64))
    inside = ~breaks[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    before = np.empty_like(inside)
    before[0], before[1:] = False, inside[:-1]
    starts = np.flatnonzero(inside & (~before | cut[:-1]))
    after = np.empty_like(inside)
    after[-1], after[:-1] = False, inside[1:]
    ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
    up, down = _Powers.upto(len(data))
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_LOWER_CODE if lower else _BYTE_CODE)[data] * up, out=total[1:])
    hashes = mix((total[ends] - total[starts]) * down[starts])
    return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets))
