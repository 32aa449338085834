"""Word frequencies that depend on the kind of text, which the words so far reveal."""

from __future__ import annotations

import numpy as np


class WordGroups:
    """A mixture of word distributions, one for each kind of text (such as its language)."""

    def __init__(self, texts: list[np.ndarray], shares: np.ndarray, groups: int = 6, rounds: int = 25, steady: float = 3000.0) -> None:
        """Fit by expectation maximisation to texts of word numbers, with -1 for all other words.

        ``shares`` are the numbered words' shares of the whole corpus; ``steady`` is their weight,
        in words, in every group's distribution. What they leave of it belongs to the other words.
        """
        random, self.shares, self.steady = np.random.default_rng(5), shares, steady
        lengths = np.array([len(t) for t in texts], np.int64)
        words = np.concatenate([*texts, np.empty(0, np.int64)])
        owner = np.repeat(np.arange(len(texts)), lengths)
        words, owner = words[words >= 0], owner[words >= 0]
        belongs = random.dirichlet(np.full(groups, 0.3), len(texts))
        for _ in range(rounds):
            counts = np.stack([np.bincount(words, belongs[owner, g], len(shares)) for g in range(groups)], axis=1)
            self.learn(counts, lengths @ belongs, belongs.sum(axis=0))
            fit = self.prior + np.stack([np.bincount(owner, self.logs[words, g], len(texts)) for g in range(groups)], axis=1)
            fit = np.exp(fit - fit.max(axis=1, keepdims=True))
            belongs = fit / fit.sum(axis=1, keepdims=True)

    def learn(self, counts: np.ndarray, lengths: np.ndarray, texts: np.ndarray) -> None:
        """Take the distributions from each group's word ``counts``, all its words, and its texts."""
        chances = (counts + self.steady * self.shares[:, None]) / (lengths + self.steady)
        # The last row, which the number -1 finds, is that of all other words.
        self.chances = np.vstack([chances, np.maximum(1 - chances.sum(axis=0), 1e-12)])
        self.logs = np.log(self.chances)
        self.prior = np.log((texts + 1) / (texts.sum() + len(texts)))

    def group_of(self, words: np.ndarray) -> int:
        """The group that a whole text fits best."""
        return int(np.argmax(self.prior + self.logs[words[words >= 0]].sum(axis=0)))

    def log_shares(self, words: np.ndarray) -> np.ndarray:
        """Log probability of each word of a text after those before it.

        For the number -1 it is that of all other words together, which tell nothing of the kind.
        """
        so_far = np.zeros((len(self.prior), len(words)))
        np.cumsum(np.where(words >= 0, self.logs[words].T, 0.0)[:, :-1], axis=1, out=so_far[:, 1:])
        so_far += self.prior[:, None]
        belongs = np.exp(so_far - so_far.max(axis=0))
        return np.log((belongs * self.chances[words].T).sum(axis=0) / belongs.sum(axis=0))
