"""Pack whole documents into as few training sequences as possible.

Only documents longer than a sequence are cut.  How the others are combined
depends on how many there are of each length, and not on which they are.  So
Spark counts the lengths, a plan says which lengths go together and how
often, and each document finds its place from its rank among those of its
length.
"""

from __future__ import annotations

import json
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sensorlake.llm.packing import bytes_of_signs
from sensorlake.session import materialize_small, stage_table

# Documents of a pattern, at most.
PATTERN_DOCUMENTS = 6
FIT_STEPS = 400
# Shares of the fitted repeats to try.
SHARES = (1, 0.75, 0.5, 0.25, 0)

# What stands apart from the letters around it, in lower case.
APART = regex.compile(r"'(?:s|t|re|ve|m|ll|d)|\p{N}|[^\s\p{L}\p{N}]+")
# Anything but characters that normalisation only lower-cases: Latin, Greek and
# Cyrillic letters, common punctuation and signs, kana, Han and Hangul.
UNUSUAL = regex.compile(
    r"[^\x00-\x1b\x20-˿Έ-΢Τ-҂Ҋ-՗‐-⁞₠-₿"
    r"ぁ-ゖァ-ヺ一-鿿가-힣]|<\|"
)

PIECE = pa.schema(
    [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("part", pa.int32()), ("nth", pa.int64()), ("ids", pa.binary())]
)


class WordTokenizer:
    """Token ids of texts, as little-endian unsigned 32-bit numbers.

    The file is one of the tokenizers library whose tokens mark the ends of
    lower-cased words.  Usual texts go to a faster encoder: each word is
    followed by a blank, which stands for the mark.
    """

    def __init__(self, path: str):
        self.path = path
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        byte, ranks = bytes_of_signs(), {}
        for token, token_id in vocabulary.items():
            word = token.removesuffix("</w>") or token
            ranks[bytes(byte[sign] for sign in word) + b" " * (word != token)] = token_id
        self.fast = tiktoken.Encoding(path, pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def complete(self) -> Tokenizer:
        return Tokenizer.from_file(self.path)

    def encode(self, text: str) -> bytes:
        if UNUSUAL.search(text):
            return np.array(self.complete.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        words = APART.sub(r" \g<0> ", " ".join(text.lower().split()))
        return self.fast.encode_to_numpy(words + " ").astype("<u4").tobytes()


@lru_cache(maxsize=1)
def tokenizer_of(path: str) -> WordTokenizer:
    """The tokenizer of this Python worker, which runs many tasks."""
    return WordTokenizer(path)


class Plan:
    """Where the documents of each length go, in order of their rank.

    An entry covers the next ``count`` documents of a length: ``per`` of them
    lie side by side from ``offset`` on in each sequence from ``sequence`` on.
    """

    def __init__(self, capacity: int):
        self.capacity, self.sequences = capacity, 0
        self.placed = np.zeros(capacity + 1, np.int64)
        self.entries: list[tuple[int, int, int, int, int]] = []

    def new_sequences(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count

    def place(self, length: int, count: int, per: int, sequence: int, offset: int) -> None:
        self.entries.append((length, int(self.placed[length]), per, sequence, offset))
        self.placed[length] += count


def fit_patterns(counts: np.ndarray, many: np.ndarray, one: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """How often to repeat each pattern so that the lengths used come closest to ``counts``.

    Non-negative least squares by multiplicative updates: each step scales a
    pattern by how many documents of its lengths there are over how many all
    patterns use.  Pattern ``i`` holds ``copies[i]`` documents of length ``many[i]``
    and one of length ``one[i]`` (0 for none).
    """

    def wanted(of_length: np.ndarray) -> np.ndarray:
        return copies * of_length[many] + np.where(one > 0, of_length[one], 0)

    target, times = wanted(counts), np.ones(len(many))
    for _ in range(FIT_STEPS):
        used = np.bincount(many, copies * times, len(counts)) + np.bincount(one, times, len(counts))
        times *= target / np.maximum(wanted(used), 1e-9)
    return times


def place_patterns(plan: Plan, counts: np.ndarray, share: float) -> None:
    """Fill sequences exactly with few documents each, by a share of the fitted repeats rounded to whole ones.

    ``counts`` keeps the documents that no pattern takes.
    """
    capacity = plan.capacity
    copies = np.repeat(np.arange(1, PATTERN_DOCUMENTS), capacity)
    many = np.tile(np.arange(1, capacity + 1), PATTERN_DOCUMENTS - 1)
    one = capacity - copies * many
    # Of a pair, only the form with the longer document first is kept.
    there = (one >= 0) & ((copies > 1) | (many >= one)) & (counts[many] > 0) & ((one == 0) | (counts[np.maximum(one, 0)] > 0))
    copies, many, one = copies[there], many[there], one[there]
    times = np.rint(share * fit_patterns(counts.astype(float), many, one, copies)).astype(np.int64)
    for i in np.argsort(-times, kind="stable")[: np.count_nonzero(times)]:
        length, rest, per = int(many[i]), int(one[i]), int(copies[i])
        if rest == length:
            per, rest = per + 1, 0
        repeats = min(int(times[i]), int(counts[length]) // per, int(counts[rest]) if rest else capacity * int(times[i]))
        if repeats:
            sequence = plan.new_sequences(repeats)
            plan.place(length, repeats * per, per, sequence, 0)
            counts[length] -= repeats * per
            if rest:
                plan.place(rest, repeats, 1, sequence, length * per)
                counts[rest] -= repeats


def place_rest(plan: Plan, counts: np.ndarray) -> None:
    """Put the remaining documents, longest first, where each leaves the least room.

    Sequences with equal room are handled together, so the work depends on the
    number of lengths and not of documents.
    """
    rooms: list[int] = []
    waiting: dict[int, list[tuple[int, int]]] = {}

    def leave(room: int, sequence: int, count: int) -> None:
        if room and count:
            if room not in waiting:
                insort(rooms, room)
                waiting[room] = []
            waiting[room].append((sequence, count))

    for length in range(plan.capacity, 0, -1):
        left = int(counts[length])
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                count = -(-left // (plan.capacity // length))
                leave(plan.capacity, plan.new_sequences(count), count)
                continue
            room = rooms[at]
            sequence, count = waiting[room].pop()
            if not waiting[room]:
                del waiting[room], rooms[at]
            per = min(room // length, left)
            filled = min(count, left // per)
            plan.place(length, filled * per, per, sequence, plan.capacity - room)
            left -= filled * per
            leave(room - per * length, sequence, filled)
            leave(room, sequence + filled, count - filled)
    counts[:] = 0


def plan_sequences(counts: np.ndarray) -> Plan:
    """Combine documents, given how many there are of each length from 0 to the longest allowed.

    Patterns can use up the short documents that long ones need beside them,
    so fewer repeats are tried too, and the plan with the fewest sequences counts.
    """
    plans = []
    for share in SHARES:
        plan, left = Plan(len(counts) - 1), counts.copy()
        place_patterns(plan, left, share)
        place_rest(plan, left)
        plans.append(plan)
    return min(plans, key=lambda plan: plan.sequences)


def tokenised(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int) -> DataFrame:
    """Token ids of all documents in pieces of at most ``capacity``; each is the ``nth`` of its length in its ``part``."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part = tokenizer_of(tokenizer_file), TaskContext.get().partitionId()
        seen, end, rows, held = [0] * (capacity + 1), end_id.to_bytes(4, "little"), [], 0

        def flushed() -> pa.RecordBatch:
            columns = zip(*rows, strict=True) if rows else [[]] * len(PIECE)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PIECE, strict=True)], schema=PIECE)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = (tokenizer.encode(text) if text else b"") + end
                for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                    own = ids[4 * start : 4 * (start + capacity)]
                    length = len(own) // 4
                    rows.append((doc_id, piece, start, length, part, seen[length], own))
                    seen[length] += 1
                held += len(ids)
                if held > 1 << 23:
                    yield flushed()
                    rows, held = [], 0
        yield flushed()

    return docs.select("doc_id", "text").mapInArrow(pieces, "doc_id long, piece int, start long, length long, part int, nth long, ids binary")


def pack_whole(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenise documents and pack them into as few sequences of at most ``capacity`` tokens as possible.

    Each document is its ids and then ``end_id``; a null or empty text is the
    end id alone.  Documents of more than ``capacity`` ids are cut into pieces
    of that many, and the last piece is packed like a document.  First,
    patterns of a few documents that fill a sequence exactly are repeated as
    often as best fits the counts of all lengths; the documents left over go
    where they leave the least room.

    Each row is a document of its own, also with a null or repeated id;
    columns other than doc_id and text are ignored; an empty table gives an
    empty result.  Returns one row per piece: doc_id, piece (from 0), start (ids
    of the document before it), length, sequence_id (from 0), offset in the
    sequence, and ids (little-endian unsigned 32-bit).
    """
    pieces = stage_table(tokenised(docs, tokenizer_file, capacity, end_id), "pieces")
    # A piece's rank among all of its length: those of earlier parts, and then its place in its own.
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = pieces.groupBy("length", "part").count().withColumn("before", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
    parts = materialize_small(parts)
    counts = np.zeros(capacity + 1, np.int64)
    for row in parts.groupBy("length").agg(F.sum("count").alias("n")).collect():
        counts[row.length] = row.n
    entries = np.array(sorted(plan_sequences(counts).entries), np.int64).reshape(-1, 5)
    longest = np.searchsorted(entries[:, 0], np.arange(capacity + 2))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            entry = np.zeros(len(length), np.int64)
            for n in np.unique(length):
                own, rows = slice(longest[n], longest[n + 1]), length == n
                entry[rows] = longest[n] + np.searchsorted(entries[own, 1], rank[rows], "right") - 1
            _, first, per, sequence, offset = entries[entry].T
            there, side = np.divmod(rank - first, per)
            columns = {name: batch.column(name) for name in ("doc_id", "piece", "start", "length")}
            columns |= {"sequence_id": pa.array(sequence + there), "offset": pa.array(offset + side * length), "ids": batch.column("ids")}
            yield pa.RecordBatch.from_pydict(columns)

    ranked = pieces.join(parts.drop("count"), ["length", "part"]).withColumn("rank", F.col("before") + F.col("nth"))
    return ranked.select("doc_id", "piece", "start", "length", "rank", "ids").mapInArrow(
        place, "doc_id long, piece int, start long, length long, sequence_id long, offset long, ids binary"
    )
