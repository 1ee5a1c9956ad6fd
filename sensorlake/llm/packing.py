"""Pack tokenised documents into training sequences without padding."""

from __future__ import annotations

import json
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import cached_property, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

# Ends of documents that wait for a sequence in a task.
WAITING = 2048

# How byte-level BPE splits texts before it joins bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
)


def bytes_of_signs() -> dict[str, int]:
    """The sign that stands for each byte in a byte-level vocabulary file.

    Visible Latin-1 characters stand for themselves, and the signs from
    U+0100 on for the other bytes in order.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


class ByteTokenizer:
    """Token ids of texts, as little-endian unsigned 32-bit numbers.

    The file is one of the tokenizers library, with byte-level BPE whose ids
    follow the order of the merges.  Names of special tokens in a text are these tokens.
    """

    def __init__(self, path: str):
        self.path = path
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        vocabulary = content["model"]["vocab"]
        self.special = [token["content"] for token in content["added_tokens"]]
        byte = bytes_of_signs()
        ranks = {bytes(byte[sign] for sign in token): token_id for token, token_id in vocabulary.items()}
        self.fast = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def patient(self) -> Tokenizer:
        return Tokenizer.from_file(self.path)

    def encode(self, text: str) -> bytes:
        try:
            if not any(name in text for name in self.special):
                return self.fast.encode_to_numpy(text).astype("<u4").tobytes()
        except ValueError:  # a million spaces in a row exhaust its pattern search
            pass
        return np.array(self.patient.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@lru_cache(maxsize=1)
def tokenizer_of(path: str) -> ByteTokenizer:
    """The tokenizer of this Python worker, which runs many tasks."""
    return ByteTokenizer(path)


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // 4

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[: 4 * at]), self._replace(start=self.start + at, ids=self.ids[4 * at :])


class Waiting:
    """Pieces shorter than a sequence, by length."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.by_length: dict[int, list[Piece]] = {}
        self.lengths: list[int] = []
        self.count = 0

    def add(self, piece: Piece) -> None:
        if piece.length not in self.by_length:
            insort(self.lengths, piece.length)
            self.by_length[piece.length] = []
        self.by_length[piece.length].append(piece)
        self.count += 1

    def take(self, length: int) -> Piece:
        piece = self.by_length[length].pop()
        if not self.by_length[length]:
            del self.by_length[length]
            self.lengths.remove(length)
        self.count -= 1
        return piece

    def fill(self, room: int) -> list[int]:
        """The lengths of waiting pieces whose sum comes closest to ``room`` from below.

        Bit ``s`` of ``sums`` tells that some of the lengths seen so far add up
        to ``s``.  Copies of a length are added in groups of 1, 2, 4 and so on,
        and the steps are walked back to tell how many of each were used.
        """
        sums, steps, all_sums = 1, [], (2 << room) - 1
        for length in reversed(self.lengths[: bisect_right(self.lengths, room)]):
            left, group = min(len(self.by_length[length]), room // length), 1
            while left:
                group = min(group, left)
                steps.append((length, group, sums))
                sums |= sums << length * group & all_sums
                left, group = left - group, group * 2
            if sums >> room & 1:
                break
        best, used = sums.bit_length() - 1, []
        for length, group, before in reversed(steps):
            if not before >> best & 1:
                best -= length * group
                used += [length] * group
        return used

    def next_sequence(self) -> list[Piece]:
        """The longest piece with those that best fill the rest of a sequence.

        Room that no choice fills goes to the first part of one more piece.
        """
        pieces = [self.take(self.lengths[-1])]
        room = self.capacity - pieces[0].length
        chosen = [self.take(length) for length in self.fill(room)] if room else []
        room -= sum(p.length for p in chosen)
        if room and self.count:
            part, rest = self.take(self.lengths[-1]).cut(room)
            chosen.append(part)
            self.add(rest)
        return pieces + chosen


def by_powers_of_two(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """Deal the last pieces of a task out to sequences whose lengths are powers of two."""
    left = sum(p.length for p in pieces)
    pieces = pieces[::-1]
    while left:
        room = 1 << left.bit_length() - 1
        left -= room
        sequence = []
        while room:
            piece = pieces.pop()
            if piece.length > room:
                piece, rest = piece.cut(room)
                pieces.append(rest)
            sequence.append(piece)
            room -= piece.length
        yield sequence


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """Tokenise documents and pack them into sequences of ``capacity`` tokens.

    Each document is its byte-level BPE ids and then ``end_id``; a null or
    empty text is the end id alone.  Whole sequences are cut from the front of
    long documents.  The ends of documents wait in their task, and each
    sequence takes the set of them that fills it best.  What remains at the end
    of a task is cut at powers of two, so no sequence needs padding: all have
    ``capacity`` tokens, a power of two, or fewer at a smaller power of two.

    No rows move between tasks.  Each row is a document of its own, also with
    a null or repeated id; columns other than doc_id and text are ignored.
    Returns one row per piece: doc_id, start (ids of the document before it),
    length, doc_tokens, sequence_id, offset in the sequence, and ids
    (little-endian unsigned 32-bit).
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, waiting = tokenizer_of(tokenizer_file), Waiting(capacity)
        sequence_id = (TaskContext.get().partitionId() << 40) - 1
        end = end_id.to_bytes(4, "little")
        rows: list[tuple] = []

        def emit(pieces: list[Piece]) -> None:
            nonlocal sequence_id
            sequence_id, offset = sequence_id + 1, 0
            for p in pieces:
                rows.append((p.doc_id, p.start, p.length, p.doc_tokens, sequence_id, offset, p.ids))
                offset += p.length

        def flushed() -> pa.RecordBatch:
            columns = zip(*rows, strict=True) if rows else [[]] * 7
            kinds = [pa.int64()] * 6 + [pa.binary()]
            names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
            batch = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)
            rows.clear()
            return batch

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = (tokenizer.encode(text) if text else b"") + end
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    piece = Piece(doc_id, start, total, ids[4 * start : 4 * (start + capacity)])
                    if piece.length == capacity:
                        emit([piece])
                    else:
                        waiting.add(piece)
                while waiting.count > WAITING:
                    emit(waiting.next_sequence())
                if len(rows) >= 4096:
                    yield flushed()
        last: list[Piece] = []
        while waiting.count:
            sequence = waiting.next_sequence()
            if sum(p.length for p in sequence) == capacity:
                emit(sequence)
            else:
                last = sequence
        for sequence in by_powers_of_two(last):
            emit(sequence)
        yield flushed()

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)
