"""Static range asymmetric numeral system for runs of token ids, on NumPy arrays.

A run shares one pair of frequency tables: of the ids' upper parts, and of the
lower byte given the upper part. The run is cut into independent blocks of equal
length; each block interleaves ``LANES`` coder states. A block's states and the
place of its first 16-bit word are a checkpoint, so blocks can be decoded alone,
or all at once as here, where each step handles every lane of every block. Each
block has a CRC-32 of its ids.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

LANES = 64
#: Fewest and most ids that a block aims at and a run has blocks.
BLOCK_IDS, MAX_BLOCKS = 4096, 64
UPPER_BITS, LOWER_BITS = 14, 12
#: Ids lie below this, so that every upper part can have a slot of its own.
MAX_ID = 1 << 20


@dataclass
class Run:
    """An encoded run: number of ids, tables, and per block its states, first word and checksum."""

    n: int
    tables: bytes
    states: bytes
    points: list[int]
    checksums: list[int]
    words: bytes


def _scaled(counts: np.ndarray, bits: int) -> np.ndarray:
    """Frequencies that sum to ``2**bits``, at least 1 for each value that occurs."""
    total = int(counts.sum())
    if not total:
        return counts.astype(np.uint32)
    out = np.where(counts > 0, np.maximum(1, counts * (1 << bits) // total), 0)
    over = int(out.sum()) - (1 << bits)
    for k in np.argsort(-out, kind="stable"):
        step = min(over, int(out[k]) - 1) if over > 0 else over
        out[k] -= step
        over -= step
        if not over:
            break
    return out.astype(np.uint32)


def _starts(freqs: np.ndarray) -> np.ndarray:
    return (np.cumsum(freqs, axis=-1) - freqs).astype(np.uint32)


def encode(ids: np.ndarray) -> Run:
    """Encode ids below ``MAX_ID``."""
    n = len(ids)
    if not n:
        return Run(0, b"", b"", [], [], b"")
    if int(ids.max()) >= MAX_ID:
        raise ValueError(f"token id {int(ids.max())} is not below {MAX_ID}")
    blocks = min(MAX_BLOCKS, max(1, n // BLOCK_IDS))
    steps = -(-n // (blocks * LANES))
    padded = np.full(blocks * steps * LANES, ids[-1], dtype=np.int64)
    padded[:n] = ids
    size = (int(ids.max()) >> 8) + 1
    counts = np.bincount(padded, minlength=size << 8).reshape(size, 256)
    upper, lower = _scaled(counts.sum(axis=1), UPPER_BITS), np.array([_scaled(c, LOWER_BITS) for c in counts])
    upper_start, lower_start = _starts(upper), _starts(lower).ravel()
    flat = lower.ravel()

    cube = padded.reshape(blocks, steps, LANES)
    x = np.full((blocks, LANES), 1 << 16, dtype=np.uint32)
    owners, words = [], []
    for step in range(steps - 1, -1, -1):
        now = cube[:, step, :]
        for freq, start, bits in ((flat[now], lower_start[now], LOWER_BITS),
                                  (upper[now >> 8], upper_start[now >> 8], UPPER_BITS)):
            full = (x >> np.uint32(32 - bits)) >= freq
            at = np.nonzero(full)
            owners.append(at[0].astype(np.uint8))
            words.append(x[at].astype(np.uint16))
            x[at] >>= np.uint32(16)
            whole = x // freq
            x = (whole << np.uint32(bits)) + (x - whole * freq) + start
    # Decoding meets the words in the opposite order, block by block.
    owner, word = np.concatenate(owners[::-1]), np.concatenate(words[::-1])
    word = word[np.argsort(owner, kind="stable")]
    points = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=blocks))[:-1]])
    sums = [zlib.crc32(block.astype("<u4").tobytes()) for block in cube]
    tables = zlib.compress(np.concatenate([upper, flat]).astype("<u2").tobytes(), 6)
    return Run(n, tables, x.astype("<u4").tobytes(), points.tolist(), sums, word.astype("<u2").tobytes())


def decode(run: Run) -> np.ndarray:
    """The ids of a run; ``ValueError`` when a block's checksum does not match."""
    if not run.n:
        return np.zeros(0, dtype=np.uint32)
    tables = np.frombuffer(zlib.decompress(run.tables), dtype="<u2").astype(np.uint32)
    size = len(tables) // 257
    upper, lower = tables[:size], tables[size:].reshape(size, 256)
    upper_start, lower_start = _starts(upper), _starts(lower).ravel()
    upper_of = np.repeat(np.arange(size), upper)
    lower_of = np.zeros((size, 1 << LOWER_BITS), dtype=np.int64)
    for k in np.flatnonzero(upper):
        lower_of[k] = np.repeat(np.arange(256), lower[k]) + (k << 8)
    flat, lower_of = lower.ravel(), lower_of.ravel()

    blocks = len(run.points)
    steps = -(-run.n // (blocks * LANES))
    x = np.frombuffer(run.states, dtype="<u4").astype(np.uint32).reshape(blocks, LANES)
    words = np.frombuffer(run.words + b"\0\0", dtype="<u2").astype(np.uint32)
    at = np.array(run.points, dtype=np.int64)
    out = np.empty((blocks, steps, LANES), dtype=np.uint32)

    def advance(x, at, freq, start, slot, bits):
        x = freq * (x >> np.uint32(bits)) + slot - start
        low = x < (1 << 16)
        place = np.cumsum(low, axis=1)
        hit = np.nonzero(low)
        x[hit] = (x[hit] << np.uint32(16)) | words[np.minimum((place - 1 + at[:, None])[hit], len(words) - 1)]
        return x, at + place[:, -1]

    for step in range(steps):
        slot = x & np.uint32((1 << UPPER_BITS) - 1)
        top = upper_of[slot]
        x, at = advance(x, at, upper[top], upper_start[top], slot, UPPER_BITS)
        slot = x & np.uint32((1 << LOWER_BITS) - 1)
        ids = lower_of[(top << LOWER_BITS) + slot]
        x, at = advance(x, at, flat[ids], lower_start[ids], slot, LOWER_BITS)
        out[:, step, :] = ids
    for k, (block, expected) in enumerate(zip(out, run.checksums)):
        if zlib.crc32(block.astype("<u4").tobytes()) != expected:
            raise ValueError(f"block {k} does not match its checksum")
    return out.ravel()[:run.n]
