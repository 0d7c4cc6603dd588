"""Binary fuse filters: static sets of 64-bit keys in about nine bits a key.

A key belongs to three slots in neighbouring segments of a table of bytes,
and the bytes there combine to its fingerprint.  A key of the set always
passes; another one passes with a chance of 1 in 256.
"""

from __future__ import annotations

import math
from itertools import count
from typing import NamedTuple

import numpy as np

from tickwise.llm.shingles import mix


class FuseFilter(NamedTuple):
    seed: int
    segment: int
    table: bytes


def _slots(keys: np.ndarray, seed: int, segment: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(the three slots, the fingerprint) of every key."""
    hashed = mix(keys ^ mix(np.array([seed + 1], dtype=np.uint64)))
    first = (hashed >> np.uint64(32)) % np.uint64(size // segment - 2)
    places = [(first + np.uint64(i)) * np.uint64(segment) + (mix(hashed + np.uint64(i + 1)) & np.uint64(segment - 1))
              for i in range(3)]
    return np.array(places, dtype=np.int64), (hashed & np.uint64(255)).astype(np.uint8)


def build_filter(keys: np.ndarray) -> FuseFilter:
    """The filter of a non-empty array of unsigned 64-bit keys; repeated ones count once.

    Keys that are alone in a slot are set aside, which leaves others alone,
    until none is left; their bytes are then written in the opposite order.
    """
    keys = np.unique(keys)
    n = max(len(keys), 2)
    segment = 1 << int(math.log(n) / math.log(3.33) + 2.25)
    spare = max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
    size = max(3, math.ceil(n * spare / segment) + 2) * segment
    for seed in count():
        slots, prints = _slots(keys, seed, segment, size)
        held = np.bincount(slots.ravel(), minlength=size)
        inside = np.zeros(size, dtype=np.int64)  # the keys of each slot, combined
        np.bitwise_xor.at(inside, slots, np.arange(len(keys)))
        alone, aside = np.flatnonzero(held == 1), []
        while len(alone):
            who, at = np.unique(inside[alone], return_index=True)
            aside.append((who, alone[at]))
            left = slots[:, who]
            np.subtract.at(held, left, 1)
            np.bitwise_xor.at(inside, left, who)
            touched = np.unique(left)
            alone = touched[held[touched] == 1]
        if sum(len(who) for who, _ in aside) == len(keys):
            break
    table = np.zeros(size, dtype=np.uint8)
    for who, where in reversed(aside):
        table[where] = prints[who] ^ np.bitwise_xor.reduce(table[slots[:, who]])
    return FuseFilter(seed, segment, table.tobytes())


def may_hold(filter_: FuseFilter, keys: np.ndarray) -> np.ndarray:
    """True for every key of the filter's set, and for about 1 in 256 others."""
    table = np.frombuffer(filter_.table, dtype=np.uint8)
    slots, prints = _slots(keys, filter_.seed, filter_.segment, len(table))
    return np.bitwise_xor.reduce(table[slots]) == prints
