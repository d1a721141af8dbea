"""Whole texts as numpy arrays: bytes, words and hashes of word windows.

Python tasks that read every word of a corpus work on these arrays, so no
Python statement runs per word.  A word is a run of bytes other than space
and the control characters 9 to 13, which never occur inside a multi-byte
UTF-8 character.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21
_SEGMENT = 1 << 20

_random = np.random.default_rng(20260301)
_BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[32, 9, 10, 11, 12, 13]] = False

# An odd base has an inverse modulo 2**64.
_BASE = 0x5851F42D4C957F2B
_POWERS = {True: np.ones(1, np.uint64), False: np.ones(1, np.uint64)}


def _powers(count: int, inverse: bool = False) -> np.ndarray:
    """The first ``count`` powers of the base, or of its inverse, modulo 2**64."""
    known = _POWERS[inverse]
    if len(known) < count:
        base = pow(_BASE, -1, 1 << 64) if inverse else _BASE
        steps = np.full(max(count, 2 * _SEGMENT), base, np.uint64)
        steps[0] = 1
        known = _POWERS[inverse] = np.cumprod(steps, dtype=np.uint64)
    return known[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts of about ``size`` bytes: first row, bytes, row offsets.

    A NULL text counts as empty; a text is never cut.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and each text's first word (one more at the end)."""
    inside = _IN_WORD[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    starts[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word's bytes; with ``lower``, A-Z count as a-z."""
    values = _LOWER_VALUES if lower else _BYTE_VALUES
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(starts, low + _SEGMENT)))
        high = ends[to - 1]
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(values[data[low:high]] * _powers(high - low), out=sums[1:])
        a, b = starts[at:to] - low, ends[at:to] - low
        out[at:to] = (sums[b] - sums[a]) * _powers(high - low, inverse=True)[a]
        at = to
    return mix(out)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` consecutive word hashes."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    if width <= 8:
        out = np.zeros(count, np.uint64)
        for k in range(width):
            out = out * np.uint64(_BASE) + hashes[k : k + count]
        return mix(out)
    out = np.empty(count, np.uint64)
    for at in range(0, count, _SEGMENT):
        to = min(at + _SEGMENT, count)
        n = to - at + width - 1
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(hashes[at : at + n] * _powers(n), out=sums[1:])
        out[at:to] = (sums[width:] - sums[: to - at]) * _powers(to - at, inverse=True)
    return mix(out)
