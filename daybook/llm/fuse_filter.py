"""A static binary-fuse filter over 64-bit keys, built and probed with numpy."""

from __future__ import annotations

import math

import numpy as np

_HEADER = 3  # 64-bit words before the table: seed, segment length, number of segments


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """Murmur's 64-bit finisher: spreads the keys anew for each seed."""
    h = keys + np.uint64(seed)
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        h = (h ^ (h >> np.uint64(33))) * np.uint64(factor)
    return h ^ (h >> np.uint64(33))


def _slots(h: np.ndarray, length: int, segments: int) -> np.ndarray:
    """Three slots for each hash, in three neighbouring segments of the table."""
    first = ((h >> np.uint64(40)) % np.uint64(segments)).astype(np.int64)
    within = [(h >> np.uint64(shift)) % np.uint64(length) for shift in (0, 13, 26)]
    return np.stack([(first + i) * length + w.astype(np.int64) for i, w in enumerate(within)])


def _prints(h: np.ndarray) -> np.ndarray:
    return ((h ^ (h >> np.uint64(32))) & np.uint64(0xFF)).astype(np.uint8)


def build(keys: np.ndarray) -> bytes:
    """The filter of ``keys`` (uint64; repeats allowed): one byte a slot, about 1.2 slots a key."""
    keys = np.unique(keys.astype(np.uint64))
    n = max(len(keys), 2)
    length = 1 << max(2, min(13, int(math.log(n) / math.log(3.33) + 2.25)))
    slots = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n)) + 8
    for attempt in range(200):
        segments = max(1, math.ceil(slots * (1 + attempt / 20) / length) - 2)
        table = _fill(_mix(keys, attempt), length, segments)
        if table is not None:
            return np.array([attempt, length, segments], np.uint64).tobytes() + table.tobytes()
    raise RuntimeError("no seed gives a filter for these keys")


def _fill(h: np.ndarray, length: int, segments: int) -> np.ndarray | None:
    """Peel keys that are alone in a slot, round by round; then fill the slots in reverse."""
    at, prints = _slots(h, length, segments), _prints(h)
    size = (segments + 2) * length
    left, rounds = np.arange(len(h)), []
    while len(left):
        here = at[:, left]
        alone = np.bincount(here.ravel(), minlength=size)[here] == 1
        free = alone.any(axis=0)
        if not free.any():
            return None
        rounds.append((left[free], alone.argmax(axis=0)[free]))
        left = left[~free]
    table = np.zeros(size, np.uint8)
    for keys, which in reversed(rounds):
        # The key's own slot is still zero, so all three may be combined.
        a, b, c = at[:, keys]
        table[at[which, keys]] = prints[keys] ^ table[a] ^ table[b] ^ table[c]
    return table


def contains(blob: bytes, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the filter: always true for its own, rarely for others."""
    seed, length, segments = (int(x) for x in np.frombuffer(blob, np.uint64, _HEADER))
    table = np.frombuffer(blob, np.uint8, offset=8 * _HEADER)
    h = _mix(keys.astype(np.uint64), seed)
    a, b, c = _slots(h, length, segments)
    return (table[a] ^ table[b] ^ table[c]) == _prints(h)
