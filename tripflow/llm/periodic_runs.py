"""Passages of a text that repeat with a period, found by suffix trees.

A run is a stretch of words in which each word equals the one a period later, as far as
it goes both ways. Every run holds, from some place, the longest Lyndon word that starts
there under one of two opposite orders of words; its length is the period. So each place
offers two periods, and two lookups tell how far each one reaches: forwards in the suffix
tree of the words, backwards in that of their reversal. A lookup is the length that two
suffixes share, which is the depth of their lowest common ancestor, read from an Euler
tour as a range minimum.

In a run of three periods or more, and of at least 24 words, every 8 neighbouring words
come twice. Trees are therefore built only for the stretches where all words lie in such
repeats; most texts have none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_LENGTH, MIN_PERIODS = 24, 3
_WINDOW = 8
_BLOCK = 16


class SuffixTree:
    """Ukkonen's suffix tree of a row of numbers from 0 on, with constant-time shared lengths."""

    def __init__(self, items: list[int]):
        n = self.n = len(items)
        text = [*items, -1]                       # -1 ends the row and sorts before all others
        begin, end, link, children = [0], [0], [0], [{}]
        node = edge = length = left = 0
        for i, c in enumerate(text):
            left += 1
            waiting = 0
            while left:
                if not length:
                    edge = i
                child = children[node].get(text[edge])
                if child is None:
                    children[node][c] = len(begin)
                    begin.append(i), end.append(n + 1), link.append(0), children.append(None)
                    if waiting:
                        link[waiting] = node
                    waiting = node
                else:
                    size = (end[child] if end[child] <= i else i + 1) - begin[child]
                    if length >= size:
                        edge += size
                        length -= size
                        node = child
                        continue
                    at = begin[child]
                    if text[at + length] == c:
                        length += 1
                        if waiting:
                            link[waiting] = node
                        break
                    split = len(begin)
                    begin.append(at), end.append(at + length), link.append(0)
                    children.append({text[at + length]: child, c: split + 1})
                    begin.append(i), end.append(n + 1), link.append(0), children.append(None)
                    children[node][text[edge]] = split
                    begin[child] = at + length
                    if waiting:
                        link[waiting] = split
                    waiting = split
                left -= 1
                if not node and length:
                    length -= 1
                    edge = i - left + 1
                elif node:
                    node = link[node]
        self._tour(begin, end, children)

    def _tour(self, begin: list[int], end: list[int], children: list[dict[int, int] | None]) -> None:
        """Walks the tree in order: depths as visited, and where and in which place each suffix comes.

        `rank` orders suffixes by their words, `opposite` by the reversed order of words; a
        suffix that is the beginning of another comes first in both.
        """
        n = self.n
        depths, first, rank = [], [0] * (n + 1), [0] * (n + 1)
        stack, seen = [(0, 0)], 0
        while stack:
            node, depth = stack.pop()
            depths.append(depth)
            if node < 0:                           # back at a node after one of its children
                continue
            own = children[node]
            if own is None:
                suffix = n + 1 - depth
                first[suffix], rank[suffix] = len(depths) - 1, seen
                seen += 1
                continue
            for c in sorted(own, reverse=True):
                child = own[c]
                stack.append((-1, depth))
                stack.append((child, depth + end[child] - begin[child]))
        order, stack, seen = [0] * (n + 1), [(0, 0)], 0
        while stack:
            node, depth = stack.pop()
            own = children[node]
            if own is None:
                order[n + 1 - depth] = seen
                seen += 1
                continue
            for c in sorted(own):
                if c >= 0:
                    stack.append((own[c], depth + end[own[c]] - begin[own[c]]))
            if -1 in own:
                stack.append((own[-1], depth + end[own[-1]] - begin[own[-1]]))
        self.rank, self.opposite, self.first = rank, order, np.array(first)
        self._prepare(np.array(depths, np.int32))

    def _prepare(self, depths: np.ndarray) -> None:
        """Minima from each place to both ends of its block, and of 1, 2, 4, ... whole blocks."""
        blocks = np.pad(depths, (0, -len(depths) % _BLOCK), constant_values=np.iinfo(np.int32).max).reshape(-1, _BLOCK)
        self.depths = blocks.ravel()
        self.to_left = np.minimum.accumulate(blocks, axis=1).ravel()
        self.to_right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        self.whole = [blocks.min(1)]
        while len(self.whole[-1]) > 1 << len(self.whole) - 1:
            last, step = self.whole[-1], 1 << len(self.whole) - 1
            self.whole.append(np.minimum(last[:-step], last[step:]))

    def shared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many items the suffixes from a and from b (another place, n at most) have in common."""
        low, high = np.sort([self.first[a], self.first[b]], axis=0)
        x, y = low // _BLOCK, high // _BLOCK
        out = np.minimum(self.to_right[low], self.to_left[high])
        near = np.flatnonzero(x == y)
        if len(near):
            reach = low[near, None] + np.arange(_BLOCK)
            out[near] = self.depths[np.minimum(reach, high[near, None])].min(1)
        far = np.flatnonzero(y - x > 1)
        level = np.frexp((y - x - 1)[far])[1] - 1
        for k in np.unique(level):
            some = far[level == k]
            table = self.whole[k]
            out[some] = np.minimum(out[some], np.minimum(table[x[some] + 1], table[y[some] - (1 << k)]))
        return out


def _next_smaller(rank: list[int]) -> np.ndarray:
    """For each suffix but the empty one the next later suffix that sorts before it."""
    n = len(rank) - 1
    after = [0] * (n + 1)
    after[n] = n
    for i in range(n - 1, -1, -1):
        j, own = i + 1, rank[i]
        while rank[j] > own:
            j = after[j]
        after[i] = j
    return np.array(after[:n])


def find(items: np.ndarray, min_length: int, min_periods: int) -> np.ndarray:
    """(start, length, period) of all runs of a row of numbers, by start, then period."""
    n = len(items)
    if n < 2:
        return np.empty((0, 3), np.int64)
    ahead, back = SuffixTree(items.tolist()), SuffixTree(items[::-1].tolist())
    place = np.tile(np.arange(n), 2)
    other = np.r_[_next_smaller(ahead.rank), _next_smaller(ahead.opposite)]
    period = other - place
    end = other + ahead.shared(place, other)
    start = place - back.shared(n - place, n - other)
    long_ = end - start >= np.maximum(min_length, min_periods * period)
    return np.unique(np.c_[start, period, end - start][long_], axis=0)[:, [0, 2, 1]]


def repeated_stretches(items: np.ndarray) -> Iterator[tuple[int, int]]:
    """(from, to) of the stretches in which every item lies in a window of 8 that comes twice.

    Windows are told apart by a hash; should two of them share one, a stretch is only longer.
    """
    n = len(items) - _WINDOW + 1
    if n < 2:
        return
    mixed = (items.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    hashes = np.zeros(n, np.uint64)
    for k in range(_WINDOW):
        hashes = hashes * np.uint64(0xBF58476D1CE4E5B9) + mixed[k:k + n]
    ordered = np.sort(hashes)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return
    slot = np.minimum(np.searchsorted(twice, hashes), len(twice) - 1)
    at = np.flatnonzero(twice[slot] == hashes)
    opens = np.flatnonzero(np.r_[True, np.diff(at) > _WINDOW])
    yield from zip(at[opens].tolist(), (at[np.r_[opens[1:] - 1, len(at) - 1]] + _WINDOW).tolist())


def runs(words: list, min_length: int = MIN_LENGTH, min_periods: int = MIN_PERIODS) -> np.ndarray:
    """(start, length, period) of the runs in a list of words, by start, then period."""
    if min_length < MIN_LENGTH or min_periods < MIN_PERIODS:
        raise ValueError(f"runs have at least {MIN_LENGTH} words and {MIN_PERIODS} periods")
    number = {w: i for i, w in enumerate(dict.fromkeys(words))}
    items = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    found = [np.empty((0, 3), np.int64)]
    for a, b in repeated_stretches(items):
        if b - a >= min_length:
            found.append(find(items[a:b], min_length, min_periods) + [a, 0, 0])
    return np.concatenate(found)


def repeats(found: np.ndarray, n: int) -> np.ndarray:
    """Whether each of n words lies in a run, after that run's first period."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, found[:, 0] + found[:, 2], 1)
    np.add.at(steps, found[:, 0] + found[:, 1], -1)
    return np.cumsum(steps)[:n] > 0


def periodic_runs(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  min_length: int = MIN_LENGTH, min_periods: int = MIN_PERIODS) -> DataFrame:
    """(doc_id, runs, collapsed) for every row of `documents`.

    `runs` lists (start, length, period), counted in words, which ASCII white space parts.
    `collapsed` is the text with each run cut to its first period, words joined by blanks.
    Null, empty and blank texts have no runs and an empty `collapsed`. Repeated rows stay.
    A text is worked on by one task, whose memory grows with its repeated stretches.
    """
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, left = [], []
            for own in batch["text"]:
                words = (own or "").encode("utf-8", "replace").split()
                rows = runs(words, min_length, min_periods)
                if len(rows):
                    words = [w for w, again in zip(words, repeats(rows, len(words)).tolist()) if not again]
                found.append([dict(zip(("start", "length", "period"), r)) for r in rows.tolist()])
                left.append(b" ".join(words).decode())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "runs": found, "collapsed": left})

    kept = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = kept.schema["doc_id"].dataType.simpleString()
    return kept.mapInPandas(
        search, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
