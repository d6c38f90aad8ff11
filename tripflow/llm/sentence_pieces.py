"""Byte-pair encoding of whole texts into sentence pieces, and back.

Texts are cut into words, and a word's characters are merged pair by pair, best piece
first, as the vocabulary's scores say. Here all words of a batch are merged side by side:
their symbols lie in one flat array, each round finds the best pair of every word at
once, merges its leftmost place (all places, where a merge can't bring up a better pair)
and closes the gaps, until no word has a pair left.
"""

from __future__ import annotations

import codecs
import heapq
import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BLANK = "▁"
#: Characters merged at once, and the longest word merged in rounds; they set memory and time, not results.
AT_ONCE, LONG_WORD = 1 << 21, 256
#: Once a task knows more words than this, it starts afresh.
MOST_KNOWN = 500_000
NO_PAIR = np.int32(2**31 - 1)
_SHIFT = 21     # symbols are below 2 ** 21: piece ids, then characters without one
_WORD = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")
_CUT = re.compile(r"(?<=[^ ▁])(?=[ ▁])")

# each byte that is no part of a character becomes one replacement character
codecs.register_error("replace-each-byte", lambda e: ("�" * (e.end - e.start), e.end))


def _lists(flat: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), pa.array(flat, pa.int32()))


class PieceModel:
    """The vocabulary as arrays: which symbols merge into which piece, and how early."""

    def __init__(self, content: bytes):
        from sentencepiece import sentencepiece_model_pb2 as format_
        model = format_.ModelProto()
        model.ParseFromString(content)
        kinds = format_.ModelProto.SentencePiece
        trained, normal = model.trainer_spec, model.normalizer_spec
        score = {p.piece: p.score for p in model.pieces if p.type == kinds.NORMAL}
        if (trained.model_type != format_.TrainerSpec.BPE or not trained.byte_fallback or normal.precompiled_charsmap
                or normal.remove_extra_whitespaces or any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in model.pieces)
                or any(BLANK in p.lstrip(BLANK) for p in score)):
            raise ValueError("only byte-pair models that keep texts as they are and know every byte are supported")
        self.prefix = BLANK if normal.add_dummy_prefix else ""
        self.size = len(model.pieces)
        number = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
        self.chars = {ord(p): i for p, i in number.items() if len(p) == 1}
        symbol = lambda s: number.get(s, self.size + ord(s) if len(s) == 1 else None)
        place = {s: i for i, s in enumerate(sorted(set(score.values()), reverse=True))}
        pairs, early = {}, np.full(self.size, NO_PAIR)
        for piece, own in number.items():
            for cut in range(1, len(piece)):
                left, right = symbol(piece[:cut]), symbol(piece[cut:])
                if left is not None and right is not None:
                    pairs[left << _SHIFT | right] = own
                    for part in (left, right):
                        if part < self.size:
                            early[part] = min(early[part], place[score[piece]])
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k] for k in self.pairs.tolist()], np.int32)
        self.place = np.array([place.get(score.get(p.piece), 0) for p in model.pieces], np.int32)
        #: Pieces of which every longer piece is merged later.
        self.settled = early > self.place
        self.bytes = np.zeros(256, np.int32)
        self.surface = []
        for i, p in enumerate(model.pieces):
            if p.type == kinds.BYTE:
                self.bytes[int(p.piece[1:-1], 16)] = i
            self.surface.append(bytes([int(p.piece[1:-1], 16)]) if p.type == kinds.BYTE
                                else trained.unk_surface.encode() if p.type == kinds.UNKNOWN
                                else b"" if p.type == kinds.CONTROL else p.piece.replace(BLANK, " ").encode())
        self.silent = {i for i, p in enumerate(model.pieces) if p.type == kinds.CONTROL}
        self.opening = {i for p, i in number.items() if p.startswith(BLANK)}

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k not in ("_known", "_of_char")}

    def _find(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For the pairs that start at `at`: when they are merged, and into what."""
        after = np.minimum(at + 1, len(symbols) - 1)
        key = symbols[at].astype(np.int64) << _SHIFT | symbols[after]
        slot = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        known = (self.pairs[slot] == key) & (word[after] == word[at]) & (after > at)
        piece = self.merged[slot]
        return np.where(known, self.place[piece], NO_PAIR), piece

    def _merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbols left when no word has a pair, with their words; `word` ascends."""
        done = []
        place, piece = self._find(symbols, word, np.arange(len(symbols)))
        while len(symbols):
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            best = np.repeat(np.minimum.reduceat(place, first), np.diff(np.r_[first, len(word)]))
            live = best < NO_PAIR
            if not live.all():
                done.append((symbols[~live], word[~live]))
                symbols, word, place, piece, best = (x[live] for x in (symbols, word, place, piece, best))
            hit = np.flatnonzero(place == best)
            if not len(hit):
                break
            # of pairs that overlap, every other one from the left
            opens = np.r_[True, hit[1:] != hit[:-1] + 1]
            nth = np.arange(len(hit))
            turn = (nth - np.maximum.accumulate(np.where(opens, nth, 0))) % 2 == 0
            leftmost = np.r_[True, word[hit[1:]] != word[hit[:-1]]]
            hit = hit[leftmost | (turn & self.settled[piece[hit]])]
            symbols[hit] = piece[hit]
            keep = np.ones(len(symbols), bool)
            keep[hit + 1] = False
            now = hit - np.arange(len(hit))
            symbols, word, place, piece = (x[keep] for x in (symbols, word, place, piece))
            changed = np.r_[now, now[now > 0] - 1]
            place[changed], piece[changed] = self._find(symbols, word, changed)
        symbols = np.concatenate([s for s, _ in done]) if done else symbols
        word = np.concatenate([w for _, w in done]) if done else word
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """The same for one long word, a pair at a time from a heap: rounds would take quadratic time."""
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        heap: list[tuple[int, int, int, int, int]] = []

        def offer(at: np.ndarray, right: np.ndarray) -> None:
            left_, right_ = np.array([symbols[i] for i in at]), np.array([symbols[i] for i in right])
            key = left_.astype(np.int64) << _SHIFT | right_
            slot = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            for i in np.flatnonzero(self.pairs[slot] == key).tolist():
                piece = int(self.merged[slot[i]])
                heapq.heappush(heap, (int(self.place[piece]), int(at[i]), int(left_[i]), int(right_[i]), piece))

        offer(np.arange(len(symbols) - 1), np.arange(1, len(symbols)))
        while heap:
            _, at, left, right, piece = heapq.heappop(heap)
            next_ = after[at]
            if symbols[at] != left or next_ >= len(symbols) or symbols[next_] != right:
                continue
            symbols[at], symbols[next_] = piece, -1
            after[at] = after[next_]
            if after[at] < len(symbols):
                before[after[at]] = at
                offer(np.array([at]), np.array([after[at]]))
            if before[at] >= 0:
                offer(np.array([before[at]]), np.array([at]))
        return [s for s in symbols if s >= 0]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and how many each has."""
        of_char = self.__dict__.get("_of_char")
        if of_char is None:
            of_char = self._of_char = np.arange(self.size, self.size + 0x110000, dtype=np.int32)
            of_char[list(self.chars)] = list(self.chars.values())
        length = np.fromiter(map(len, words), np.int64, len(words))
        symbols = of_char[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        word = np.repeat(np.arange(len(words)), length)
        long_ = np.flatnonzero(length > LONG_WORD)
        short = ~np.isin(word, long_)
        parts = [self._merge(symbols[short], word[short])]
        for w in long_.tolist():
            ids = np.array(self._merge_long(symbols[word == w].tolist()), np.int32)
            parts.append((ids, np.full(len(ids), w)))
        symbols, word = (np.concatenate(x) for x in zip(*parts))
        if len(long_):
            order = np.argsort(word, kind="stable")
            symbols, word = symbols[order], word[order]
        # characters without a piece are spelled in bytes
        code = np.maximum(symbols - self.size, 0)
        n = np.where(symbols < self.size, 1, 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF))
        odd = np.repeat(symbols >= self.size, n)
        spelled = "".join(map(chr, code[symbols >= self.size].tolist())).encode()
        symbols, word = np.repeat(symbols, n), np.repeat(word, n)
        symbols[odd] = self.bytes[np.frombuffer(spelled, np.uint8)]
        return symbols, np.bincount(word, minlength=len(words))

    def _number(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A number for each word, and for all words numbered so far their ids and how many each has."""
        number, flat, n = self.__dict__.get("_known", ({}, np.empty(0, np.int32), np.empty(0, np.int64)))
        if len(number) > MOST_KNOWN:
            number, flat, n = {}, flat[:0], n[:0]
        new = [w for w in dict.fromkeys(words) if w not in number]
        if new:
            number.update(zip(new, range(len(number), len(number) + len(new))))
            more, sizes = self.encode_words(new)
            flat, n = np.r_[flat, more], np.r_[n, sizes]
        self._known = number, flat, n
        return np.fromiter(map(number.__getitem__, words), np.int32, len(words)), flat, n

    def _groups(self, texts: Iterable[str | None]) -> Iterator[list[tuple[int, str]]]:
        """(row, part of its text) in groups of bounded length; long texts are cut between words."""
        group, held = [], 0
        for row, text in enumerate(texts):
            at, text = 0, self.prefix + text if text else ""
            while at < len(text):
                cut = _CUT.search(text, at + AT_ONCE)
                end = cut.start() if cut and cut.start() > at else len(text)
                group.append((row, text[at:end].replace(" ", BLANK)))
                held += end - at
                at = end
                if held >= AT_ONCE:
                    yield group
                    group, held = [], 0
        yield group

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and how many each has."""
        ids, sizes = [np.empty(0, np.int32)], np.zeros(len(texts), np.int64)
        for group in self._groups(texts):
            words, rows = [], []
            for row, part in group:
                found = _WORD.findall(part)
                words += found
                rows.append((row, len(found)))
            if not words:
                continue
            # a word that comes again is not merged again
            which, flat, n = self._number(words)
            ids.append(_lists(flat, n).take(pa.array(which)).flatten().to_numpy())
            row, count = np.array(rows).T
            last = np.r_[0, np.cumsum(n[which])][np.cumsum(count)]
            np.add.at(sizes, row, np.diff(np.r_[0, last]))
        return np.concatenate(ids), sizes

    def decode(self, ids: list[int]) -> str:
        """The text of `ids`; bytes that form no character become replacement characters."""
        if not self.silent.isdisjoint(ids):     # these part the bytes around them
            parts = [list(own) for silent, own in groupby(ids, self.silent.__contains__) if not silent]
        else:
            parts = [ids]
        text = "".join(b"".join(map(self.surface.__getitem__, own)).decode("utf-8", "replace-each-byte") for own in parts)
        return text[1:] if self.prefix and parts and parts[0] and parts[0][0] in self.opening else text


def load(path: str) -> PieceModel:
    """The model file `path`, which the driver reads; tasks get its arrays."""
    with open(path, "rb") as f:
        return PieceModel(f.read())


def encode(text: Column, model: PieceModel) -> Column:
    """Each whole text's piece ids as array<int>, without ids for its begin and end; null: none."""
    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        flat, sizes = model.encode(texts.to_pylist())
        return _lists(flat, sizes)
    return ids(text)


def decode(ids: Column, model: PieceModel) -> Column:
    """The text that each array of piece ids stands for; null and empty ones: an empty text."""
    @F.arrow_udf("string")
    def texts(lists: pa.Array) -> pa.Array:
        # one text's ids at a time: as Python numbers they take many times their space
        sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        flat, ends = lists.flatten().to_numpy(), np.cumsum(sizes)
        return pa.array((model.decode(flat[a:b].tolist()) for a, b in zip(ends - sizes, ends)), pa.string())
    return texts(ids)
