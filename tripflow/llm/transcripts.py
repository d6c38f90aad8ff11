"""Recovers who speaks in raw chat transcripts and renders canonical turns.

Markers such as "User:" or "### Assistant" are often missing, misspelt or quoted. A hidden
Markov model treats the speaker of each line, and whether the line begins a turn, as a
hidden state that shows itself in markers and other features of the line. The Viterbi
algorithm finds the most likely states of the whole transcript.

A transcript comes as numbered pieces of text. Long ones are cut into stretches that are
worked on side by side: for each stretch the best path between any two states at its ends
is found first, these are chained to fix the states at all cuts, then the stretches are
decoded. The result is that of one pass over the whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.storage import stored

ROLES = ("system", "user", "assistant")
#: Pieces of one transcript that a task works on at once.
STRETCH = 1024

NAMES = {"system": "system|instructions?|context", "user": "user|human|customer|question|me|q",
         "assistant": "assistant|ai|bot|agent|answer|model|a"}
MARKER = re.compile(r"^[\s#*>\[(<|]*(?:" + "|".join(f"(?P<{r}>{n})" for r, n in NAMES.items())
                    + r")[\s\])*|]*(?:[:>]|\s-|$)[\s*]*", re.I)

# States are (role, begins a turn) in the order role * 2 + begins.
_STATES = [(r, begins) for r in range(3) for begins in (0, 1)]
#: P(role of the next turn | role): rows and columns as ROLES.
NEXT_ROLE = np.array([[0.02, 0.90, 0.08], [0.02, 0.08, 0.90], [0.02, 0.90, 0.08]])
#: P(role of the first turn).
FIRST_ROLE = np.array([0.2, 0.7, 0.1])
#: P(a line begins a turn), where pieces meet and elsewhere.
BEGINS_PIECE, BEGINS_LINE = 0.6, 0.05
#: P(marker | state): of the line's own role, of another role, none.
BEGIN_MARKS, INSIDE_MARKS = (0.80, 0.01, 0.18), (0.004, 0.004, 0.988)
#: P(line ends with a question mark | role).
QUESTIONS = np.array([0.02, 0.30, 0.10])


def _steps() -> dict[bool, np.ndarray]:
    """log P(state | state before), for lines that start a piece and for others."""
    out = {}
    for starts, p in ((True, BEGINS_PIECE), (False, BEGINS_LINE)):
        out[starts] = np.log([[p * NEXT_ROLE[r, s] if begins else (1 - p) * (r == s) + 1e-300
                               for s, begins in _STATES] for r, _ in _STATES])
    return out


STEPS = _steps()
START = np.log([FIRST_ROLE[r] if begins else 1e-300 for r, begins in _STATES])


def marker(line: str) -> tuple[int | None, str]:
    """The role that the line's marker names, if any, and the line without it."""
    found = MARKER.match(line)
    if not found:
        return None, line
    return next(i for i, r in enumerate(ROLES) if found[r]), line[found.end():]


def emission(line: str) -> np.ndarray:
    """log P(features of the line | state)."""
    role, _ = marker(line)
    asks = line.rstrip().endswith("?")
    marks = [(BEGIN_MARKS if begins else INSIDE_MARKS)[2 if role is None else int(role != r)] for r, begins in _STATES]
    return np.log([m * (QUESTIONS[r] if asks else 1 - QUESTIONS[r]) for m, (r, _) in zip(marks, _STATES)])


def lines_of(pieces: list[str]) -> list[tuple[int, str]]:
    """(piece, line) for every line; an empty piece has one empty line."""
    return [(i, line) for i, text in enumerate(pieces) for line in (text or "").split("\n")]


def _ahead(lines: list[tuple[int, str]], first: np.ndarray):
    """Scores of the best paths to every state after each line, and where each came from.

    `first` has a row of starting scores per case and counts as the step into the first line.
    """
    scores, came = first + emission(lines[0][1]), []
    for (before, _), (piece, line) in zip(lines, lines[1:]):
        ways = scores[:, :, None] + STEPS[piece != before]
        came.append(ways.argmax(1))
        scores = ways.max(1) + emission(line)
    return scores, came


def decode(pieces: list[str], entry: int = -1, leave: int = -1) -> list[int]:
    """The most likely state of every line, given the states before and at the end (-1: free)."""
    lines = lines_of(pieces)
    scores, came = _ahead(lines, (START if entry < 0 else STEPS[True][entry])[None])
    path = [int(scores[0].argmax()) if leave < 0 else leave]
    for step in reversed(came):
        path.append(int(step[0][path[-1]]))
    return path[::-1]


def _stretches(batches: Iterator[pd.DataFrame]):
    rows = (r for batch in batches for r in batch.itertuples(index=False))
    for _, own in groupby(rows, key=lambda r: (r.transcript, r.stretch)):
        yield list(own)


def _summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per stretch the scores of the best paths from each state before it to each at its end."""
    for own in _stretches(batches):
        first = own[0]
        begin = np.vstack([STEPS[True], START])
        best, _ = _ahead(lines_of([r.text for r in own]), begin)
        yield pd.DataFrame({"transcript": [first.transcript], "stretch": [first.stretch], "best": [best.ravel()]})


def _cuts(stretches: pd.DataFrame) -> pd.DataFrame:
    """The states before and at the end of each stretch of one transcript."""
    stretches = stretches.sort_values("stretch")
    best = [np.asarray(b).reshape(-1, len(_STATES)) for b in stretches["best"]]
    scores, came = best[0][-1], []
    for b in best[1:]:
        ways = scores[:, None] + b[:-1]
        came.append(ways.argmax(0))
        scores = ways.max(0)
    ends = [int(scores.argmax())]
    for step in reversed(came):
        ends.append(int(step[ends[-1]]))
    ends.reverse()
    return stretches[["transcript", "stretch"]].assign(entry=[-1, *ends[:-1]], leave=ends)


def _render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = ["transcript", "piece", "part", "role", "begins", "rendered"]
    out = []
    for own in _stretches(batches):
        pieces = [r.text for r in own]
        states = decode(pieces, int(own[0].entry), int(own[0].leave))
        parts: list[list] = []
        for (piece, line), state in zip(lines_of(pieces), states):
            role, begins = _STATES[state]
            if begins or not parts or parts[-1][1] != piece:
                part = parts[-1][2] + 1 if parts and parts[-1][1] == piece else 0
                parts.append([own[piece], piece, part, ROLES[role], bool(begins), []])
            parts[-1][5].append(marker(line)[1] if begins else line)
        for row, _, part, role, begins, text in parts:
            body = "\n".join(text).strip("\n") + "\n"
            out.append((row.transcript, row.piece, part, role, begins, f"<|{role}|>\n{body}" if begins else body))
        if len(out) > 5000:
            yield pd.DataFrame(out, columns=names)
            out = []
    if out:
        yield pd.DataFrame(out, columns=names)


def turns(pieces: DataFrame, transcript: str = "transcript", piece: str = "piece", text: str = "text",
          stretch: int = STRETCH) -> DataFrame:
    """(transcript, piece, part, role, begins, rendered): the speakers' parts of every piece.

    `begins` is false where a turn goes on from the piece before. The `rendered` texts of a
    transcript, put together in order, are its canonical form: each turn under `<|role|>`,
    without its marker. `piece` numbers order a transcript; equal numbers go by text, and
    null ones come first. A null text is an empty line. Rows with a null transcript form one.
    """
    cut = pieces.select(F.col(transcript).cast("string").alias("transcript"), F.col(piece).cast("string").alias("piece"),
                        F.floor(F.coalesce(F.col(piece), F.lit(0)) / stretch).cast("long").alias("stretch"),
                        F.col(piece).cast("long").alias("place"), F.col(text).alias("text"))
    ordered = lambda df: df.repartition("transcript", "stretch").sortWithinPartitions(
        "transcript", "stretch", "place", "text")
    several = (cut.groupBy("transcript").agg(F.min("stretch").alias("a"), F.max("stretch").alias("b"))
               .where("a < b").select(F.col("transcript").alias("long_one")))
    long_ones = cut.join(several, F.col("transcript").eqNullSafe(F.col("long_one")), "left_semi")
    cuts = stored(ordered(long_ones).mapInPandas(_summaries, "transcript string, stretch long, best array<double>")
                  .groupBy("transcript").applyInPandas(
                      _cuts, "transcript string, stretch long, entry int, leave int"), "cuts")
    known = cuts.select(F.col("transcript").alias("_t"), F.col("stretch").alias("_s"), "entry", "leave")
    joined = cut.join(known, F.col("transcript").eqNullSafe(F.col("_t")) & (F.col("stretch") == F.col("_s")), "left")
    states = joined.select("transcript", "piece", "stretch", "place", "text",
                           F.coalesce("entry", F.lit(-1)).alias("entry"), F.coalesce("leave", F.lit(-1)).alias("leave"))
    return ordered(states).mapInPandas(
        _render, "transcript string, piece string, part int, role string, begins boolean, rendered string"
    ).withColumn("piece", F.col("piece").cast("long"))
