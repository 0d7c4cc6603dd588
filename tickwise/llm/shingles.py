"""Hashed word shingles of whole texts, MinHash samples and odd sketches in NumPy.

Words are maximal runs of bytes other than space and the control characters
tab to carriage return; A-Z count as a-z.  All hashes are 64 bits wide and
the same on every machine.
"""

from __future__ import annotations

import numpy as np

BANDS, ROWS = 20, 4
SAMPLES = BANDS * ROWS
SKETCH_BITS = 256

_BASE = np.uint64(0x9E3779B97F4A7C15)
_rng = np.random.Generator(np.random.PCG64(20240607))
_MULTIPLY = _rng.integers(0, 2**63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ADD = _rng.integers(0, 2**63, SAMPLES, dtype=np.uint64)
_LEFT, _RIGHT, _ALONE = (np.uint64(2 * int(x) + 1) for x in _rng.integers(0, 2**62, 3))

_LOWER = np.arange(256, dtype=np.uint64) + np.uint64(1)
_LOWER[65:91] += np.uint64(32)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self):
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int):
        if len(self.up) < n:
            size = max(n, 2 * len(self.up), 1 << 16)
            base = np.full(size, _BASE, dtype=np.uint64)
            inverse = np.full(size, np.uint64(pow(int(_BASE), -1, 2**64)), dtype=np.uint64)
            base[0] = inverse[0] = 1
            self.up, self.down = np.multiply.accumulate(base), np.multiply.accumulate(inverse)
        return self.up, self.down


_powers = _Powers()


def word_hashes(text: str) -> np.ndarray:
    """One 64-bit hash per word, in text order."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    if not len(data):
        return np.empty(0, dtype=np.uint64)
    up, down = _powers.upto(len(data) + 1)
    space = _SPACE[data]
    edge = np.flatnonzero(np.diff(np.concatenate(([True], space, [True])).view(np.int8)))
    start, end = edge[::2], edge[1::2]
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_LOWER[data] * up[: len(data)], out=total[1:])
    return mix((total[end] - total[start]) * down[start])


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``words`` words.

    A text with fewer words gives its whole word sequence as one shingle; a
    text without words gives none.
    """
    h = word_hashes(text or "")
    if not len(h):
        return h
    runs = min(words, len(h))
    code = np.full(len(h) - runs + 1, np.uint64(runs) * _ALONE, dtype=np.uint64)
    for i in range(runs):
        code = (code ^ h[i : len(h) - runs + 1 + i]) * _LEFT + _RIGHT
        code ^= code >> np.uint64(29)
    code = np.sort(mix(code))
    return code[np.concatenate(([True], code[1:] != code[:-1]))]


def set_digest(shingles: np.ndarray) -> bytes:
    """128 bits that differ for different sets."""
    return b"".join(int(mix(shingles ^ s).sum(dtype=np.uint64)).to_bytes(8, "big") for s in (_LEFT, _RIGHT))


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a non-empty set."""
    least = np.full(SAMPLES, np.uint64(2**64 - 1))
    for i in range(0, len(shingles), 1024):
        part = shingles[i : i + 1024]
        np.minimum(least, (_MULTIPLY[:, None] * part + _ADD[:, None]).min(axis=1), out=least)
    return least


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One key per band; two sets share it when all rows of the band agree."""
    rows = samples.reshape(BANDS, ROWS)
    key = np.arange(BANDS, dtype=np.uint64)
    for i in range(ROWS):
        key = mix(key ^ rows[:, i]) + np.uint64(i)
    return key.view(np.int64)


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Parity bitmap of the samples as four signed 64-bit words.

    Each sample flips one bit, so the bits in which two sketches differ count
    the samples that the two sets do not share.
    """
    bit = mix(samples + np.arange(SAMPLES, dtype=np.uint64)) % np.uint64(SKETCH_BITS)
    odd = np.bincount(bit.astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)
