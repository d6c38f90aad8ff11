"""Numpy side of the toxicity classifier: text features, training and scoring.

A text is seen as its five-byte windows, after lower-casing and with every ASCII
character other than a letter or digit read as a space. They reach into compounds
and inflected forms, which whole words would miss. A feature is that a window occurs
at least once, at least twice or at least three times: what is harmless once may not be
when it comes again and again.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WINDOW = 5
BUCKET_BITS = 20
LEVELS = 3


def _byte_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint64)
    for code in range(128):
        if not chr(code).isalnum():
            table[code] = 32
    return table


BYTES = _byte_table()


def windows(text: str | None) -> np.ndarray:
    """Buckets of the text's five-byte windows, repeats included (null and short: few or none)."""
    raw = f" {(text or '').lower()} ".encode("utf-8", "replace")
    codes = BYTES[np.frombuffer(raw, np.uint8)]
    n = len(codes) - WINDOW + 1
    if n <= 0:
        return np.empty(0, np.int64)
    packed = np.zeros(n, np.uint64)
    for i in range(WINDOW):
        packed = (packed << np.uint64(8)) | codes[i:i + n]
    mixed = packed * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def features(found: np.ndarray) -> np.ndarray:
    """Distinct features of a text with the windows `found`."""
    buckets, times = np.unique(found, return_counts=True)
    return np.concatenate([buckets[times > level] + (level << BUCKET_BITS) for level in range(LEVELS)])


@dataclass
class LinearModel:
    """score = sigmoid(bias + sum of the weights of the features that a text has)."""

    features: np.ndarray  # ascending
    weights: np.ndarray
    bias: float

    def __post_init__(self):
        self._used = None

    def __getstate__(self):
        return self.__dict__ | {"_used": None}  # made anew where it is needed

    def positions(self, text: str | None) -> np.ndarray:
        """Positions in `features` of those that the text has."""
        if self._used is None:
            self._used = np.zeros(1 << BUCKET_BITS, bool)
            self._used[self.features % (1 << BUCKET_BITS)] = True
        found = windows(text)
        return np.flatnonzero(np.isin(self.features, features(found[self._used[found]])))

    def score(self, text: str | None) -> float:
        return float(_sigmoid(self.bias + self.weights[self.positions(text)].sum()))


def _sums(values: np.ndarray, rows: list[np.ndarray]):
    """Per row the sum of its positions' values; the rows' numbers and positions, flat."""
    sizes = np.fromiter((len(r) for r in rows), np.int64, len(rows))
    owner = np.repeat(np.arange(len(rows)), sizes)
    flat = np.concatenate(rows) if rows else np.empty(0, np.int64)
    return np.bincount(owner, values[flat], len(rows)), owner, flat


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(positive: list[np.ndarray], unlabelled: list[np.ndarray], n_features: int,
          prior: float, epochs: int = 400, rate: float = 0.05, decay: float = 3e-4):
    """Weights and bias that minimise the non-negative PU risk with the logistic loss.

    The risk is prior * E_p[loss(+)] + max(0, E_u[loss(-)] - prior * E_p[loss(-)]).
    Where the second part turns negative, the step goes against it, so that the
    classifier cannot gain by fitting the unlabelled texts beyond their share of
    negatives. Rows are arrays of feature positions. Steps use the whole sample,
    so the result depends on the rows alone.
    """
    w, b = np.zeros(n_features), np.log(prior / (1 - prior))
    m, v = np.zeros(n_features + 1), np.zeros(n_features + 1)
    for step in range(1, epochs + 1):
        zp, own_p, flat_p = _sums(w, positive)
        zu, own_u, flat_u = _sums(w, unlabelled)
        p, u = _sigmoid(zp + b), _sigmoid(zu + b)
        negative = np.logaddexp(0, zu + b).mean() - prior * np.logaddexp(0, zp + b).mean()
        plus = prior * (p - 1) / len(positive)      # d loss(+), over the positives
        minus_p = -prior * p / len(positive)        # d loss(-), taken off for the positives
        minus_u = u / len(unlabelled)
        gp, gu = (plus + minus_p, minus_u) if negative >= 0 else (-minus_p, -minus_u)
        grad = np.append(np.bincount(flat_p, gp[own_p], n_features)
                         + np.bincount(flat_u, gu[own_u], n_features) + decay * w,
                         gp.sum() + gu.sum())
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad ** 2
        move = rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        w, b = w - move[:-1], b - move[-1]
    # a text without any of the features is no likelier toxic than the prior says
    return w, float(min(b, np.log(prior / (1 - prior))))
