"""Packed pieces hold every token of every document once, in hardly more sequences than their tokens fill."""

import os
import random
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from llm.corpus import ODD, sentence
from sensorlake.llm.pattern_packing import WordTokenizer, fit_patterns, pack_whole, plan_sequences

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_are_those_of_the_tokenizer_file():
    reference, tokenizer = Tokenizer.from_file(FILE), WordTokenizer(FILE)
    signs = ["a", "B", "É", "İ", "ß", "中", "カ", "한", "😀", "‍", "é", "Σ", "Жд", "٣", "½", "7", "\n", "\r\n", " ", "  ", " ", "\x85", "\x1f", " ", "'s", "'LL", "'", ".", "_", "-", "<|endoftext|>", "<|", "\0", "…", "“"]
    rng = np.random.default_rng(5)
    texts = ["".join(rng.choice(signs, n)) for n in rng.integers(0, 15, 4000)] + ["x" + " " * 100_000 + "y"]
    usual = [s for s in signs if s not in ("😀", "‍", "é", "Σ", "٣", "\x1f", " ", "<|endoftext|>", "<|")]
    texts += ["".join(rng.choice(usual, n)) for n in rng.integers(0, 15, 4000)]
    for text in texts:
        assert np.frombuffer(tokenizer.encode(text), "<u4").tolist() == reference.encode(text, add_special_tokens=False).ids, text


def check_sequences(places, capacity):
    sequences = defaultdict(list)
    for sequence, offset, length in places:
        sequences[sequence].append((offset, length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_round_trip(spark):
    rng = random.Random(2)
    texts = [*ODD, *(" ".join(sentence(rng) for _ in range(rng.randrange(40))) for _ in range(300)), *["the same text"] * 200]
    rows = [(i if i % 50 else None, t, "extra") for i, t in enumerate(texts)]
    pieces = pack_whole(spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(5), FILE, capacity=256).collect()
    tokenizer = Tokenizer.from_file(FILE)
    expected = sorted((i or -1, tokenizer.encode(t or "", add_special_tokens=False).ids + [1]) for i, t, _ in rows)
    cut = sorted((i, n, ids[n * 256 : n * 256 + 256]) for i, ids in expected for n in range(-(-len(ids) // 256)))
    assert sorted((p.doc_id or -1, p.piece, np.frombuffer(p.ids, "<u4").tolist()) for p in pieces) == cut
    assert all(p.start == 256 * p.piece and 4 * p.length == len(p.ids) for p in pieces)
    tokens = sum(p.length for p in pieces)
    assert check_sequences([(p.sequence_id, p.offset, p.length) for p in pieces], 256) <= -(-tokens // 256) + 1


def one_by_one(counts):
    """Sequences needed when each document, longest first, goes where it leaves the least room."""
    rooms = []
    for length in range(len(counts) - 1, 0, -1):
        for _ in range(counts[length]):
            at = bisect_left(rooms, length)
            room = rooms.pop(at) if at < len(rooms) else len(counts) - 1
            insort(rooms, room - length)
    return len(rooms)


def test_plans_place_every_document_in_few_sequences():
    rng = np.random.default_rng(6)
    for _ in range(60):
        capacity = int(rng.integers(1, 80))
        counts = rng.integers(0, rng.choice([2, 5, 300]), capacity + 1)
        counts[0] = 0
        counts[rng.integers(1, capacity + 1)] += 1000
        plan, places = plan_sequences(counts), []
        assert (plan.placed == counts).all()
        entries = sorted(plan.entries)
        for (length, first, per, sequence, offset), after in zip(entries, [*entries[1:], (None,)]):
            last = after[1] if after[0] == length else counts[length]
            places += [(sequence + i // per, offset + i % per * length, length) for i in range(last - first)]
        assert check_sequences(places, capacity) == plan.sequences <= one_by_one(counts) + 1


def test_patterns_fit_counts_they_can_make():
    many, one, copies = np.array([6, 5, 3, 2]), np.array([4, 0, 1, 4]), np.array([1, 2, 3, 3])
    times = np.array([30, 7, 0, 12])
    counts = np.bincount(many, copies * times, 11) + np.bincount(one, times * (one > 0), 11)
    assert np.allclose(fit_patterns(counts, many, one, copies), times, atol=0.5)


def test_empty_table(spark):
    assert pack_whole(spark.createDataFrame([], "doc_id long, text string"), FILE).count() == 0
