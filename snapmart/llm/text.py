"""Words and word n-grams of whole texts as numpy arrays.

Texts arrive in Arrow batches. They are handled a slice at a time, so memory
stays bounded however many rows a batch has; a slice is a few texts of about
``SLICE_BYTES`` together, or one longer text. Words are the runs of bytes
other than space and the control characters 9 to 13. Hashes are the same in
every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

IS_WORD = np.ones(256, bool)
IS_WORD[[9, 10, 11, 12, 13, 32]] = False
#: Letters, digits and every byte of other characters; ASCII punctuation parts words.
IS_LETTER = np.array([chr(b).isalnum() or b > 127 for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BYTE_VALUE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    have = len(_POWERS.get("up", ()))
    if have < n:
        size = max(n, SLICE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"][:n], _POWERS["down"][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


class Slice(NamedTuple):
    """Rows ``first`` to ``first + len(offsets) - 1`` of a column: their bytes and where each begins."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


def slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a string column into slices; a null text counts as empty."""
    begin = 0
    for part in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        part = part.cast(pa.large_string()).fill_null("")
        _, where, data = part.buffers()
        if not len(part):
            continue
        at = np.frombuffer(where, np.int64)[part.offset : part.offset + len(part) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
        row = 0
        while row < len(part):
            end = max(row + 1, int(np.searchsorted(at, at[row] + limit, "right")) - 1)
            yield Slice(begin + row, data[at[row] : at[end]], at[row : end + 1] - at[row])
            row = end
        begin += len(part)


class Words(NamedTuple):
    """``hash`` of each word, and ``bounds``: row r has the words from bounds[r] to bounds[r + 1]."""

    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray
    hash: np.ndarray


def words_of(part: Slice, lower: bool = True, within: np.ndarray = IS_WORD) -> Words:
    """The words of a slice: runs of the bytes marked in ``within``, with A-Z as a-z if ``lower``."""
    data = LOWER[part.data] if lower else part.data
    n = len(data)
    inside = within[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = part.offsets[(part.offsets > 0) & (part.offsets < n)]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    up, down = _powers(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up[:n], out=total[1:])
    return Words(start, end, np.searchsorted(start, part.offsets), mix((total[end] - total[start]) * down[start]))


def ngrams(hashes: np.ndarray, length: int, base: int = 0xC2B2AE3D27D4EB4F) -> np.ndarray:
    """Hash of the ``length`` words from each position on; the last ``length - 1`` positions are left out.

    N-grams that cross from one row into the next are in the result too;
    :func:`whole` tells them apart.
    """
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out, covered, run, size = np.zeros(n, np.uint64), 0, hashes, 1
    while True:
        if length & size:
            out = out * np.uint64(pow(base, size, 1 << 64)) + run[covered : covered + n]
            covered += size
        if covered == length:
            return mix(out)
        run = run[:-size] * np.uint64(pow(base, size, 1 << 64)) + run[size:]
        size *= 2


def whole(bounds: np.ndarray, length: int) -> np.ndarray:
    """Marks the positions whose ``length`` words all lie in one row."""
    n = bounds[-1] - length + 1
    if n <= 0:
        return np.empty(0, bool)
    ok = np.ones(bounds[-1] + 1, np.int32)
    step = np.zeros(bounds[-1] + 1, np.int32)
    np.add.at(step, np.maximum(bounds[1:] - length + 1, bounds[:-1]), 1)
    np.add.at(step, bounds[1:], -1)
    return (ok - np.cumsum(step) > 0)[:n]
