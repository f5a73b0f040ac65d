"""Words, lines and word shingles of Arrow text columns as 64-bit hashes, computed with NumPy.

A column's UTF-8 bytes are handled as one array. A word's hash comes from a
running polynomial sum over its bytes (modulo 2**64), so the cost per byte is a
few vector operations, whatever the number of words. Long columns are handled
in slabs of about ``SLAB_BYTES``; one text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLAB_BYTES = 2_000_000
_BASE = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = np.asarray(x, dtype=np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random 64-bit value for each byte, A-Z like a-z, and for each byte as it is.
_AS_IS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER = _AS_IS.copy()
_LOWER[65:91] = _AS_IS[97:123]
#: Space and the control characters from tab to carriage return.
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for positions below ``size``."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def slabs(texts: pa.Array, max_bytes: int = SLAB_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of rows; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8) if texts.buffers()[2] else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(ends, ends[row] + max_bytes, side="right")) - 1)
        yield row, data[ends[row]:ends[last]], ends[row:last + 1] - ends[row]
        row = last


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """Hashes of the byte spans ``data[start:end]``; with ``lower``, A-Z count as a-z."""
    size = 1 << max(21, int(len(data)).bit_length())
    power, inverse = _powers(size)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_LOWER if lower else _AS_IS)[data] * power[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word (a run without white space), and the word count before each text."""
    black = ~_SPACE[data]
    before = np.zeros(len(data), dtype=bool)
    before[1:] = black[:-1]
    inner = offsets[:-1][offsets[:-1] < len(data)]
    before[inner] = False
    starts = np.flatnonzero(black & ~before)
    after = np.zeros(len(data), dtype=bool)
    after[:-1] = black[1:]
    after[inner[inner > 0] - 1] = False
    ends = np.flatnonzero(black & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (row, sorted distinct hashes) of each text's ``width``-word shingles, A-Z lower-cased.

    A text with fewer words has its whole word sequence as its one shingle; a
    text without words has none.
    """
    for row, data, offsets in slabs(texts):
        starts, ends, first = word_spans(data, offsets)
        words = np.concatenate([hash_spans(data, starts, ends), np.zeros(width, dtype=np.uint64)])
        n = len(starts)
        rolled = np.zeros(n, dtype=np.uint64)
        for k in range(width):
            rolled = mix(rolled + words[k:k + n] + np.uint64(k + 1))
        for i in range(len(offsets) - 1):
            a, b = int(first[i]), int(first[i + 1])
            if b - a >= width:
                yield row + i, np.unique(rolled[a:b - width + 1])
            elif b > a:
                value = np.zeros(1, dtype=np.uint64)
                for k in range(width):
                    word = words[a + k] if a + k < b else np.uint64(0)
                    value = mix(value + word + np.uint64(k + 1))
                yield row + i, value
            else:
                yield row + i, rolled[:0]


def set_hash(values: np.ndarray) -> int:
    """One signed 64-bit hash of a set of hashes, whatever their order."""
    total = np.array([len(values)], dtype=np.uint64) + np.add.reduce(mix(values), keepdims=True)
    return int(mix(total).view(np.int64)[0])


def hash_runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the runs ``values[start:end]`` of 64-bit values, order included."""
    power, inverse = _powers(1 << max(21, int(len(values)).bit_length()))
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * power[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
