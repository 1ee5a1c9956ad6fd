"""Count the word-piece tokens of documents without building the pieces."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.words import Remembered

# Runs of letters, digits and underscores, and runs of other visible characters.
WORD = re.compile(r"\w+|[^\w\s]+")
# Marks of pieces that continue a word: the usual one, and one that no piece can begin with.
CONTINUED = "##"
BLANK = " "


class LongestMatch(Remembered):
    """Number of pieces of a word under greedy longest match, in linear time.

    The vocabulary is a trie; pieces inside a word, which begin with ``mark``,
    hang below a node of their own.  Where a word cannot go on from a node, the
    longest piece on the way there is done: the node's failure link leads to the
    node that spells what was read after that piece, or after several, and the
    node knows how many pieces were popped.  No character is read twice and no piece is built.
    A word that no pieces spell has no count: as a whole it is one unknown token.

    As a dict it remembers the counts of words, 0 for unknown ones.
    """

    def __init__(self, vocabulary: Iterable[str], mark: str = CONTINUED):
        super().__init__()
        self.next: list[dict[str, int]] = [{}, {}]
        self.inside = 1
        is_piece = [False, False]
        for piece in vocabulary:
            node, rest = (1, piece[len(mark) :]) if piece.startswith(mark) and piece != mark else (0, piece)
            for char in rest:
                if char not in self.next[node]:
                    self.next[node][char] = len(self.next)
                    self.next.append({})
                    is_piece.append(False)
                node = self.next[node][char]
            is_piece[node] |= node > 1
        self.link: list[int | None] = [None] * len(self.next)
        self.popped = [0] * len(self.next)
        level = [0, 1]
        while level:
            below = []
            for parent in level:
                for char, node in self.next[parent].items():
                    below.append(node)
                    if is_piece[node]:
                        self.link[node], self.popped[node] = self.inside, 1
                        continue
                    to, count = self.link[parent], self.popped[parent]
                    while to is not None and char not in self.next[to]:
                        count, to = count + self.popped[to], self.link[to]
                    if to is not None:
                        self.link[node], self.popped[node] = self.next[to][char], count
            level = below

    def make(self, word: str) -> int:
        """The number of pieces, or 0 if the vocabulary cannot spell the word."""
        node, count = 0, 0
        for char in word:
            while char not in self.next[node]:
                if self.link[node] is None:
                    return 0
                count, node = count + self.popped[node], self.link[node]
            node = self.next[node][char]
        while node != self.inside:
            if self.link[node] is None:
                return 0
            count, node = count + self.popped[node], self.link[node]
        return count


def word_pieces(model_file: str) -> list[str]:
    """A word-piece vocabulary from a SentencePiece model.

    Pieces that the model starts words with stand for beginnings of words, the
    others, marked by a blank, for what follows.  Control and byte pieces are left out.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    pieces = (model.id_to_piece(i) for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    return [p[1:] if p[0] == "\u2581" else BLANK + p for p in pieces if p != "\u2581"]


def count_tokens(docs: DataFrame, vocabulary: list[str], mark: str = CONTINUED) -> DataFrame:
    """Words, word-piece tokens and unknown words of every document.

    Pieces that continue a word begin with ``mark``.  A word that the vocabulary
    cannot spell counts as one token.  Null and empty texts have none, very long
    ones are counted whole, and an empty table gives an empty one.  Each row
    counts by itself, whatever its id; columns other than doc_id and text are
    ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = LongestMatch(shared.value, mark)
        for batch in batches:
            words, tokens, unknown = [], [], []
            for text in batch.column("text").to_pylist():
                counts = list(map(known.__getitem__, WORD.findall(text or "")))
                words.append(len(counts))
                unknown.append(counts.count(0))
                tokens.append(sum(counts) + unknown[-1])
            columns = [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in (words, tokens, unknown))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_tokens", "n_unknown"])

    return docs.select("doc_id", F.col("text")).mapInArrow(count, "doc_id long, n_words long, n_tokens long, n_unknown long")
