"""A small causal self-attention model over subword ids, trained and applied with numpy.

Frequent ids are symbols of their own; the others share symbols by frequency and keep their share
within it. The next symbol follows from the last one and from what attention gathers before it.
It is foretold in two steps, first its class of 16 symbols, then itself within that class, so that
each place takes 24 exponentials instead of 128.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SYMBOLS = 128
SINGLE = 112  # ids with a symbol of their own, the end included
END, NOTHING = 0, SYMBOLS - 1  # the text's end, which also starts it; and what pads a window
WIDTH = 16
# A window scores its last half; the first half is context that the window before has scored.
STRIDE = 16
CLASS = 16  # symbols foretold together
CLASSES = SYMBOLS // CLASS
_DISTANCE = np.arange(STRIDE)[:, None] + STRIDE - np.arange(2 * STRIDE)
_REACH = np.maximum(_DISTANCE, 0)


@dataclass
class SymbolTable:
    """``symbol`` of each id, and the log ``share`` that an id has of its symbol.

    The number after the last id stands for the text's end.
    """

    symbol: np.ndarray
    share: np.ndarray

    @classmethod
    def of_counts(cls, counts: np.ndarray) -> SymbolTable:
        order = np.argsort(-counts, kind="stable")
        symbol = np.empty(len(counts), np.int64)
        symbol[order[: SINGLE - 1]] = np.arange(1, SINGLE)
        rest = order[SINGLE - 1 :]
        mass = np.cumsum(counts[rest] + 0.1)
        symbol[rest] = SINGLE + np.minimum(mass / mass[-1] * (NOTHING - SINGLE), NOTHING - SINGLE - 1).astype(np.int64)
        smooth = counts + 0.1
        share = np.log(smooth / np.bincount(symbol, smooth, SYMBOLS)[symbol])
        return cls(np.append(symbol, END), np.append(share, 0.0))


def windows(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows over the symbols of texts, and the next symbol at each scored place.

    Every symbol of every text, and its end, is next exactly once.
    """
    parts, after = [], []
    for text in texts:
        fill = np.full(-(len(text) + 1) % STRIDE, NOTHING)
        parts += [np.full(STRIDE, NOTHING), [END], text, fill]
        after += [text, [END], fill]
    flat = np.concatenate(parts).astype(np.int64)
    following = np.concatenate(after).astype(np.int64).reshape(-1, STRIDE)
    # A text's own padding precedes its first window; no window starts at the text before.
    places = np.flatnonzero(np.concatenate([np.arange((len(t) // STRIDE + 1) + 1) > 0 for t in texts]))
    halves = flat.reshape(-1, STRIDE)
    return np.hstack([halves[places - 1], halves[places]]), following


def _attended(strength: np.ndarray, least: float) -> np.ndarray:
    """Exponentials in proportion, free of overflow and never 0."""
    return np.exp(np.maximum(strength - strength.max(axis=-1, keepdims=True), np.float32(least)))


class _Foretold:
    """The next symbols' classes and places within them, as the model foretells them.

    Places are kept in the ``order`` of the classes that follow, as each class has its own table.
    """

    def __init__(self, w: dict[str, np.ndarray], now: np.ndarray, gathered: np.ndarray, following: np.ndarray) -> None:
        self.order = np.argsort((following // CLASS).astype(np.uint8), kind="stable")
        self.now, self.gathered = now[self.order], gathered[self.order]
        self.group, self.member = np.divmod(following[self.order], CLASS)
        ends = np.cumsum(np.bincount(self.group, minlength=CLASSES)).tolist()
        self.blocks = [(slice(a, b), slice(c * CLASS, (c + 1) * CLASS)) for c, (a, b) in enumerate(zip([0, *ends], ends, strict=False)) if a < b]
        self.groups = w["class_last"].take(self.now, axis=0)
        self.groups += self.gathered @ w["class_out"]
        self.members = w["last"].reshape(-1, CLASS).take(self.now * CLASSES + self.group, axis=0)
        for places, own in self.blocks:
            self.members[places] += self.gathered[places] @ w["out"][:, own]
        self.rows = np.arange(len(now))


class AttentionModel:
    """Tables of queries, keys and values by symbol, and how they and the last symbol foretell."""

    def __init__(self, seed: int = 1) -> None:
        random = np.random.default_rng(seed)

        def table(*shape: int, scale: float) -> np.ndarray:
            return random.normal(0, scale, shape).astype(np.float32)

        self.weights = {
            "query": table(SYMBOLS, WIDTH, scale=0.3),
            "key": table(SYMBOLS, WIDTH, scale=0.3),
            "value": table(SYMBOLS, WIDTH, scale=0.3),
            "distance": np.zeros(2 * STRIDE, np.float32),
            "out": table(WIDTH, SYMBOLS, scale=0.1),
            "last": np.zeros((SYMBOLS, SYMBOLS), np.float32),
            "class_out": table(WIDTH, CLASSES, scale=0.1),
            "class_last": np.zeros((SYMBOLS, CLASSES), np.float32),
        }

    def _strengths(self) -> tuple[np.ndarray, np.ndarray]:
        """How strongly each symbol attends to each other one, and each place of a window to each."""
        by_symbol = _attended(self.weights["query"] @ self.weights["key"].T, -60)
        by_symbol[:, NOTHING] = 0
        return by_symbol, np.where(_DISTANCE < 0, np.float32(0), _attended(self.weights["distance"], -20)[_REACH])

    def _attend(self, seen: np.ndarray, strengths: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, ...]:
        """Per place of the windows: symbol pairs, attention to what was seen, its values, their mean."""
        by_symbol, by_distance = strengths
        pairs = seen[:, STRIDE:, None] * SYMBOLS + seen[:, None, :]
        attention = by_symbol.ravel().take(pairs, mode="clip")
        attention *= by_distance
        attention /= (attention @ np.ones(2 * STRIDE, np.float32))[..., None]
        values = self.weights["value"].take(seen, axis=0)
        return pairs, attention, values, attention @ values

    def log_shares(self, seen: np.ndarray, following: np.ndarray, at_once: int = 128) -> np.ndarray:
        """The log probability of the next symbol at every scored place of the windows."""
        found, strengths = np.empty(following.size, np.float32), self._strengths()
        for i in range(0, len(seen), at_once):
            some = seen[i : i + at_once]
            gathered = self._attend(some, strengths)[-1].reshape(-1, WIDTH)
            told = _Foretold(self.weights, some[:, STRIDE:].ravel(), gathered, following[i : i + at_once].ravel())
            chosen = told.groups[told.rows, told.group] + told.members[told.rows, told.member]
            # Trained scores are far from the range in which their exponentials overflow.
            both = _row_sums(np.exp(told.groups)) * _row_sums(np.exp(told.members))
            found[i * STRIDE + told.order] = chosen - np.log(both)
        return found.reshape(following.shape)

    def start_from(self, pairs: np.ndarray) -> None:
        """Let the last symbol foretell the next as often as the counted ``pairs`` say."""
        overall = (pairs.sum(axis=0) + 0.1) / (pairs.sum() + 0.1 * SYMBOLS)
        shares = (pairs + 20 * overall) / (pairs.sum(axis=1, keepdims=True) + 20)
        classes = shares.reshape(SYMBOLS, CLASSES, CLASS).sum(axis=-1)
        self.weights["class_last"][:] = np.log(classes)
        self.weights["last"][:] = np.log(shares / classes.repeat(CLASS, axis=1))

    def fit(self, seen: np.ndarray, following: np.ndarray, steps: int = 300, batch: int = 128, rate: float = 0.01) -> None:
        """Train by Adam on the windows in random order, again and again, from the present weights on."""
        w, random = self.weights, np.random.default_rng(2)
        state = {name: (np.zeros_like(x), np.zeros_like(x)) for name, x in w.items()}
        order = np.resize(random.permutation(len(seen)), (steps, batch))
        for step, chosen in enumerate(order, 1):
            for name, slope in self._slopes(seen[chosen], following[chosen]).items():
                mean, square = state[name]
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                now = rate * (1 - step / (steps + 1))
                w[name] -= now * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)

    def _slopes(self, seen: np.ndarray, following: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean negative log probability."""
        w = self.weights
        pairs, attention, values, gathered = self._attend(seen, self._strengths())
        told = _Foretold(w, seen[:, STRIDE:].ravel(), gathered.reshape(-1, WIDTH), following.ravel())
        real = told.group * CLASS + told.member != NOTHING
        part = (real / max(real.sum(), 1)).astype(np.float32)
        for error, right in ((told.groups, told.group), (told.members, told.member)):
            np.exp(error, out=error)
            error *= (part / _row_sums(error))[:, None]
            error[told.rows, right] -= part
        sorted_back, out = told.groups @ w["class_out"].T, np.zeros_like(w["out"])
        for places, own in told.blocks:
            sorted_back[places] += told.members[places] @ w["out"][:, own].T
            out[:, own] = told.gathered[places].T @ told.members[places]
        to_gathered = np.empty_like(sorted_back)
        to_gathered[told.order] = sorted_back
        to_gathered = to_gathered.reshape(gathered.shape)
        to_score = to_gathered @ values.transpose(0, 2, 1)
        to_score -= np.einsum("ijk,ijk->ij", to_gathered, gathered)[..., None]
        to_score *= attention
        by_pair = np.bincount(pairs.ravel(), to_score.ravel(), SYMBOLS**2).reshape(SYMBOLS, SYMBOLS).astype(np.float32)
        return {
            "query": by_pair @ w["key"],
            "key": by_pair.T @ w["query"],
            "value": _summed(seen.ravel(), attention.transpose(0, 2, 1) @ to_gathered, SYMBOLS),
            "distance": np.bincount(_REACH.ravel(), to_score.sum(axis=0).ravel(), 2 * STRIDE).astype(np.float32),
            "out": out,
            "last": _summed(told.now * CLASSES + told.group, told.members, SYMBOLS * CLASSES).reshape(SYMBOLS, SYMBOLS),
            "class_out": told.gathered.T @ told.groups,
            "class_last": _summed(told.now, told.groups, SYMBOLS),
        }


def counted_pairs(seen: np.ndarray, following: np.ndarray) -> np.ndarray:
    """How often each symbol follows each other one in the windows, as one flat table."""
    return np.bincount((seen[:, STRIDE:] * SYMBOLS + following)[following != NOTHING], minlength=SYMBOLS**2)


def _row_sums(rows: np.ndarray) -> np.ndarray:
    """The sum of each row; for short rows a product is faster than ``sum``."""
    return rows @ np.ones(rows.shape[-1], rows.dtype)


def _summed(keys: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """The sum of the rows of each key."""
    width = rows.shape[-1]
    places = keys[:, None] * width + np.arange(width)
    return np.bincount(places.ravel(), rows.ravel(), size * width).reshape(size, width).astype(np.float32)
