"""A window network in numpy that predicts a word from two words on either side.

A word's number is written as two digits of base 64. The network predicts the first
digit, then the second one given the first, so that a word costs 128 outputs instead
of 4,096.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np

BASE = 64
VOCABULARY = BASE * BASE
EDGE = 0
SIDE = 2
OFFSETS = (-2, -1, 1, 2)
WIDTH = 16
BATCH = 8192
RATE = 0.1


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(1, keepdims=True)
    return x - np.log(np.exp(x).sum(1, keepdims=True))


@dataclass
class WindowNetwork:
    near: np.ndarray    # offset, word, width: what a neighbour says
    first: np.ndarray   # width, digit
    second: np.ndarray  # width, digit
    first_bias: np.ndarray   # digit
    second_bias: np.ndarray  # first digit, second digit

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> WindowNetwork:
        """A network that predicts each word by its share of `counts`, whatever is around it."""
        share = (counts + 0.5).reshape(BASE, BASE)
        rng = np.random.default_rng(0)
        small = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
        return cls(small(len(OFFSETS), VOCABULARY, WIDTH), small(WIDTH, BASE), small(WIDTH, BASE),
                   np.log(share.sum(1) / share.sum()).astype(np.float32),
                   np.log(share / share.sum(1, keepdims=True)).astype(np.float32))

    def _parts(self) -> list[np.ndarray]:
        return [getattr(self, f.name) for f in fields(self)]

    def copy(self) -> WindowNetwork:
        return WindowNetwork(*[p.copy() for p in self._parts()])

    def flat(self, width: int) -> np.ndarray:
        """All weights as rows of `width` numbers."""
        every = np.concatenate([p.ravel() for p in self._parts()])
        return np.pad(every, (0, -len(every) % width)).reshape(-1, width)

    def from_flat(self, rows: np.ndarray) -> WindowNetwork:
        """A network of this shape with the weights that `flat` gave."""
        every, parts = rows.ravel().astype(np.float32), []
        for p in self._parts():
            parts.append(every[:p.size].reshape(p.shape))
            every = every[p.size:]
        return WindowNetwork(*parts)

    def _forward(self, words: np.ndarray, at: np.ndarray):
        around = [words[at + o] for o in OFFSETS]
        hidden = np.tanh(sum(table[w] for table, w in zip(self.near, around)))
        a, b = np.divmod(words[at], BASE)
        return (around, hidden, a, b, _log_softmax(hidden @ self.first + self.first_bias),
                _log_softmax(hidden @ self.second + self.second_bias[a]))

    def log_probabilities(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of all words that are no edge, and log p(word | its neighbours) for each."""
        at, out = np.flatnonzero(words != EDGE), []
        for i in range(0, len(at), BATCH):
            *_, a, b, log_a, log_b = self._forward(words, at[i:i + BATCH])
            rows = np.arange(len(a))
            out.append(log_a[rows, a] + log_b[rows, b])
        return at, np.concatenate(out) if out else np.empty(0)

    def learn(self, words: np.ndarray) -> int:
        """Gradient steps over all words, with step sizes that shrink per weight (Adagrad)."""
        if not hasattr(self, "_squares"):
            self._squares = [np.full(p.shape[:2] if p is self.near else p.shape, 1e-4, np.float32)
                             for p in self._parts()]
        at = np.flatnonzero(words != EDGE)
        for i in range(0, len(at), BATCH):
            around, hidden, a, b, log_a, log_b = self._forward(words, at[i:i + BATCH])
            n, rows = len(a), np.arange(len(a))
            da, db = np.exp(log_a), np.exp(log_b)
            da[rows, a] -= 1
            db[rows, b] -= 1
            da, db = da / n, db / n
            back = (da @ self.first.T + db @ self.second.T) * (1 - hidden * hidden)
            bias = np.zeros_like(self.second_bias)
            digits, sums = self._by_word(a, db)
            bias[digits] = sums
            grads = (hidden.T @ da, hidden.T @ db, da.sum(0), bias)
            for part, squares, grad in zip(self._parts()[1:], self._squares[1:], grads):
                squares += grad * grad
                part -= RATE * grad / np.sqrt(squares)
            for table, squares, near in zip(self.near, self._squares[0], around):
                seen, grad = self._by_word(near, back)
                squares[seen] += (grad * grad).mean(1)
                table[seen] -= RATE * grad / np.sqrt(squares[seen])[:, None]
        return len(at)

    @staticmethod
    def _by_word(words: np.ndarray, grads: np.ndarray):
        """The distinct words and, for each, the sum of its rows of `grads`."""
        order = np.argsort(words.astype(np.uint16), kind="stable")
        ordered = words[order]
        first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
        return ordered[first], np.add.reduceat(grads[order], first, axis=0)
