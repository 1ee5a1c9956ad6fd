"""Packed sequences hold every token of every document once."""

import os
from collections import defaultdict
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

from sensorlake.llm.packing import ByteTokenizer, Piece, Waiting, pack_documents

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Invented texts with unusual spaces, no words, and more tokens than a sequence.
TEXTS = [None, "", " ", "a", "a  b", "\n a\n  b \n", "it's 12 o'clock  now　", " lead", "trail ", "tab\t tab", "日本語 テキスト", "One, two.\nThree,four\n\nfive.\n Six Über, ñandú. end.\n", "word " * 3000, "x" * 5000]


def unpacked(pieces):
    docs = defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length > 0
        docs[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4").tolist(), p.doc_tokens))
    for doc_id, parts in docs.items():
        ids = []
        for start, part, total in sorted(parts):
            assert start == len(ids)
            ids += part
        assert len(ids) == total
        docs[doc_id] = ids
    return docs


def test_round_trip_without_padding(spark):
    rows = [(i, t, "extra") for i, t in enumerate(TEXTS * 7)]
    pieces = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(2), FILE).collect()
    tokenizer = Tokenizer.from_file(FILE)
    assert unpacked(pieces) == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t, _ in rows}
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end in {2**k for k in range(11)}


def test_fill_is_the_best_choice():
    rng = np.random.default_rng(3)
    for _ in range(60):
        lengths = [int(x) for x in rng.integers(20, 90, 8)]
        room = int(rng.integers(50, 300))
        waiting = Waiting(1024)
        for n in lengths:
            waiting.add(Piece(0, 0, n, bytes(4 * n)))
        best = max(sum(c) for k in range(9) for c in combinations(lengths, k) if sum(c) <= room)
        chosen = waiting.fill(room)
        assert sum(chosen) == best
        for n in chosen:
            waiting.take(n)


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), FILE).count() == 0


def test_ids_are_those_of_the_tokenizer_file():
    reference = Tokenizer.from_file(FILE)
    signs = ["a", "B", "é", "中", "😀", "\u200d", "\u0301", "٣", "½", "\n", "\r\n", " ", "  ", "\u00a0", "\x85", "\x1f", "\u2028", "'s", "'", ".", "<|endoftext|>", "\0"]
    rng = np.random.default_rng(5)
    texts = ["".join(rng.choice(signs, n)) for n in rng.integers(1, 15, 3000)] + ["x" + " " * 1_000_000 + "y"]
    tokenizer = ByteTokenizer(FILE)
    for text in texts:
        assert np.frombuffer(tokenizer.encode(text), "<u4").tolist() == reference.encode(text, add_special_tokens=False).ids
