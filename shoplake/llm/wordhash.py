"""Words of whole Arrow text batches as 64-bit hashes, computed with numpy on the UTF-8 bytes.

A table of 256 flags says which bytes belong to words, so any word pattern that is
decided byte by byte works. Letters A-Z are lower-cased. Every word gets a polynomial
hash taken from one running sum over the bytes, so no Python object is made per word.
Texts are handled in blocks of bounded size; only a single longer text makes a block
larger.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

#: Word bytes when only ASCII white space separates words.
NOT_SPACE = np.array([not (b == 0x20 or 0x09 <= b <= 0x0D) for b in range(256)])
#: Word bytes when words are runs of ASCII letters, digits and non-ASCII characters.
ALPHANUMERIC = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])

_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint64) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


@dataclass
class Words:
    """The words of consecutive texts: text ``i`` has ``hashes[first[i]:first[i + 1]]``."""

    row: int
    first: np.ndarray
    hashes: np.ndarray

    def __len__(self) -> int:
        return len(self.first) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    large = pa.types.is_large_string(column.type)
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64 if large else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    return data, offsets


def blocks(offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose texts together have about ``size`` bytes (one row at least)."""
    start, n = 0, len(offsets) - 1
    while start < n:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1)
        yield start, min(end, n)
        start = min(end, n)


def _power(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        known[0] = 1
        _powers[base] = known = np.multiply.accumulate(known)
    return known[:n]


def words(column: pa.Array, inside: np.ndarray) -> Iterator[Words]:
    """The hashed words of every text of ``column``, block by block in row order."""
    data, offsets = text_bytes(column)
    for start, end in blocks(offsets):
        begin = offsets[start]
        text = data[begin : offsets[end]]
        bounds = offsets[start : end + 1] - begin
        flags = np.zeros(len(text) + 1, dtype=bool)
        flags[:-1] = inside[text]
        starts_here = flags.copy()
        starts_here[1:] &= ~flags[:-1]
        starts_here[bounds[:-1]] = flags[bounds[:-1]]
        ends_here = np.zeros(len(text) + 1, dtype=bool)
        ends_here[1:] = flags[:-1] & ~flags[1:]
        inner = bounds[1:][bounds[1:] > 0]
        ends_here[inner] = flags[inner - 1]
        first, last = np.flatnonzero(starts_here), np.flatnonzero(ends_here)
        sums = np.zeros(len(text) + 1, dtype=np.uint64)
        np.cumsum(_LOWER[text] * _power(_BASE, len(text)), out=sums[1:])
        hashes = mix((sums[last] - sums[first]) * _power(_INVERSE, len(text) + 1)[first])
        yield Words(start, np.searchsorted(first, bounds), hashes)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """One order-dependent hash for each run of ``size`` consecutive words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out = out * np.uint64(_BASE) + hashes[k : n + k]
    return mix(out)


def one_word(text: str) -> int:
    """The hash that :func:`words` gives to a single word."""
    value = sum(int(_LOWER[b]) * pow(_BASE, i, 1 << 64) for i, b in enumerate(text.encode())) % (1 << 64)
    return int(mix(np.array([value], dtype=np.uint64))[0])
