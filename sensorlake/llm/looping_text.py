"""Find passages that say the same words over and over, and cut each to one round.

Such loops come from broken generators, scrapers caught in a menu and pages
that pad themselves.  A loop is a *run*: a stretch of words that equals itself
moved by some period, and that no neighbouring word extends.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.words import WHITE_SPACE, Separators, Words, hash_words, mix, slices

CASED = Separators(WHITE_SPACE, cased=True)
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
# Suffixes looked at together.
BLOCK = 1 << 20


class Run(NamedTuple):
    start: int
    length: int
    period: int


def suffix_array(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes in order, and the place of each suffix in that order.

    Suffixes are ranked by their first 1, 2, 4 and so on words until all differ.
    """
    n, width = len(words), 1
    rank = np.unique(words, return_inverse=True)[1].astype(np.int64)
    while True:
        ahead = np.zeros(n, np.int64)
        ahead[: n - width] = rank[width:] + 1
        key = rank * (n + 1) + ahead
        order = np.argsort(key)
        key = key[order]
        rank[order] = np.cumsum(np.append(False, key[1:] != key[:-1]))
        if rank[order[-1]] == n - 1:
            return order, rank
        width *= 2


def common_prefixes(words: list[int], order: list[int], rank: list[int]) -> list[int]:
    """How many words each suffix shares with the one before it in order; -1 for the first."""
    shared, length = [-1] * len(order), 0
    words = [*words, -1]
    for i, place in enumerate(rank):
        if not place:
            length = 0
            continue
        j = order[place - 1]
        while words[i + length] == words[j + length]:
            length += 1
        shared[place] = length
        length -= length > 0
    return shared


def intervals(shared: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """First and last place around each place ``i`` whose suffixes share ``shared[i]`` words.

    Of equal values next to each other, each takes in those to its right
    only, so two branches of an interval meet at one place.
    """
    n = len(shared)
    first, last, open_places = [0] * n, [n - 1] * n, [0]
    for i in range(1, n):
        value = shared[i]
        while shared[open_places[-1]] > value:
            last[open_places.pop()] = i - 1
        first[i] = open_places[-1]
        open_places.append(i)
    return np.array(first), np.array(last)


def branching_squares(words: np.ndarray, longest: int) -> Iterator[tuple[int, int]]:
    """``(start, period)`` of each stretch said twice in a row that goes on differently after it.

    Two suffixes that lie ``period`` words apart and share exactly that many
    words stand in different branches of one interval.  So for each suffix of
    the smaller branch, the one ``period`` words before and after it is looked
    up in the other branch.
    """
    order, rank = suffix_array(words)
    shared = common_prefixes(np.unique(words, return_inverse=True)[1].tolist(), order.tolist(), rank.tolist())
    first, last = intervals(shared)
    depth = np.array(shared)
    at = np.flatnonzero((depth > 0) & (depth <= longest))
    left = at - first[at] <= last[at] - at + 1
    size = np.where(left, at - first[at], last[at] - at + 1)
    begin, low, high = np.where(left, first[at], at), np.where(left, at, first[at]), np.where(left, last[at], at - 1)
    ends, done = np.cumsum(size), 0
    while done < len(at):
        before = ends[done - 1] if done else 0
        to = max(done + 1, int(np.searchsorted(ends, before + BLOCK, "right")))
        part = np.repeat(np.arange(done, to), size[done:to])
        suffix = order[begin[part] + before + np.arange(len(part)) - (ends - size)[part]]
        period = depth[at[part]]
        for other in (suffix - period, suffix + period):
            place = rank[np.clip(other, 0, len(words) - 1)]
            found = (other >= 0) & (other < len(words)) & (place >= low[part]) & (place <= high[part])
            yield from zip(np.minimum(suffix, other)[found].tolist(), period[found].tolist(), strict=True)
        done = to


def rotations(words: np.ndarray, start: int, period: int) -> int:
    """How many words to the left a square can move and stay one."""
    moved, step = 0, 16
    while moved < start:
        low, high = max(0, start - moved - step), start - moved
        same = words[low:high] == words[low + period : high + period]
        if not same.all():
            return moved + int(np.argmin(same[::-1]))
        moved, step = moved + high - low, step * 2
    return moved


def runs_of(words: np.ndarray, min_length: int, min_rounds: int) -> list[Run]:
    """All runs of at least ``min_length`` words and ``min_rounds`` periods, by start and period."""
    found: dict[int, list[Run]] = {}
    squares = sorted((period, start) for start, period in set(branching_squares(words, len(words) // min_rounds)))
    for period, start in squares:
        # Every run ends with one square of its period, and with those of its multiples.
        end = start + 2 * period
        same_end = found.setdefault(end, [])
        if not any(period % run.period == 0 and run.start <= start for run in same_end):
            start -= rotations(words, start, period)
            same_end.append(Run(start, end - start, period))
    runs = [run for same_end in found.values() for run in same_end]
    return sorted((r for r in runs if r.length >= max(min_length, min_rounds * r.period)), key=lambda r: (r.start, r.period))


def repeated_stretches(words: Words, width: int) -> Iterator[tuple[int, int, int]]:
    """``(text, begin, end)`` of the stretches whose every word lies in ``width`` words that their text repeats."""
    bounds = words.bounds
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    starts = np.arange(max(0, len(text) - width + 1))
    starts = starts[text[starts] == text[starts + width - 1]]
    if not len(starts):
        return
    window = mix(text[starts].astype(np.uint64) + np.uint64(1))
    for i in range(width):
        window = window * np.uint64(0x9E3779B97F4A7C15) + words.hashes[starts + i]
    order = np.argsort(window)
    again = np.append(window[order][1:] == window[order][:-1], False)
    again[1:] |= again[:-1].copy()
    change = np.zeros(len(text) + 1, np.int64)
    np.add.at(change, starts[order[again]], 1)
    np.add.at(change, starts[order[again]] + width, -1)
    inside = np.cumsum(change)[:-1] > 0
    edge = np.flatnonzero(np.append(True, (inside[1:] != inside[:-1]) | (text[1:] != text[:-1])))
    for begin, end in zip(edge, np.append(edge[1:], len(text)), strict=True):
        if inside[begin]:
            yield int(text[begin]), int(begin - bounds[text[begin]]), int(end - bounds[text[begin]])


def without_repeats(text: str | None, runs: list[Run]) -> str:
    """The words of a text joined by one space, with only the first period of each run."""
    words = (text or "").encode().split()
    if runs:
        keep = np.ones(len(words), bool)
        for run in runs:
            keep[run.start + run.period : run.start + run.length] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return b" ".join(words).decode()


def cut_loops(docs: DataFrame, min_length: int = 24, min_rounds: int = 3) -> DataFrame:
    """Find the runs of every text and keep one round of each.

    Words are separated by blanks, tabs and line ends and compared with
    their case.  A run has at least ``min_length`` words and ``min_rounds`` (2
    or more) times its smallest period.  Returns per row doc_id; ``runs``
    (start and period in words, ordered by start, then period); ``strongest``,
    the run with most periods (of equal ones the first, then the shortest
    period), null without runs; and ``text`` with only the first period of
    each run, its words joined by one space.

    Every row is a document of its own, also with a null or repeated id.  A
    null, empty or blank text has no words and no runs.  Columns other than
    doc_id and text are ignored, and an empty table gives an empty one.

    Any run holds two equal stretches of ``min_length * (1 - 1 / min_rounds)``
    words, so only words in such stretches go into a suffix array.  A text is
    read whole in one task, which takes memory in proportion to its length.
    """
    width = min_length - min_length // min_rounds

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = hash_words(part.column("text"), CASED)
            runs: list[list[Run]] = [[] for _ in range(part.num_rows)]
            for text, begin, end in repeated_stretches(words, width):
                if end - begin >= min_length:
                    stretch = words.hashes[words.bounds[text] :][begin:end]
                    runs[text] += [Run(r.start + begin, r.length, r.period) for r in runs_of(stretch, min_length, min_rounds)]
            best = [max(rs, key=lambda r: (Fraction(r.length, r.period), -r.start, -r.period), default=None) for rs in runs]
            texts = [without_repeats(t, rs) for t, rs in zip(part.column("text").to_pylist(), runs, strict=True)]
            rows = [[r._asdict() for r in rs] for rs in runs]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(rows, pa.list_(RUN)), pa.array([r and r._asdict() for r in best], RUN), pa.array(texts, pa.string())],
                ["doc_id", "runs", "strongest", "text"],
            )

    run = "struct<start: long, length: long, period: long>"
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id {kind}, runs array<{run}>, strongest {run}, text string")


def loop_digests(found: DataFrame) -> DataFrame:
    """The strongest run of each document, and digests of all its runs and of the text left.

    ``found`` is what ``cut_loops`` returns.  ``exponent_milli`` is how many
    periods the run holds, in thousandths, rounded down.
    """
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "strongest.*",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(line, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
    )
