"""Runs of repeated words, against a search of every period at every place."""

import hashlib
import random
from fractions import Fraction

import numpy as np

from llm.corpus import ODD
from sensorlake.llm.looping_text import Run, cut_loops, loop_digests, runs_of


def all_runs(words, min_length, min_rounds):
    runs, n = [], len(words)
    for period in range(1, n // min_rounds + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(min_length, min_rounds * period):
                part = words[start:end]
                if not any(part[q:] == part[:-q] for q in range(1, period)):
                    runs.append(Run(start, end - start, period))
            start = max(start + 1, end - period + 1)
    return sorted(runs, key=lambda r: (r.start, r.period))


def looping(rng):
    words = [rng.choice("abc") for _ in range(rng.randrange(0, 30))]
    for _ in range(rng.randrange(0, 3)):
        loop = [rng.choice("abAB") for _ in range(rng.randrange(1, 9))]
        words += (loop * 12)[: rng.randrange(1, 60)] + [rng.choice("abcd") for _ in range(rng.randrange(0, 9))]
    return words


def test_runs_equal_a_search_of_all_periods():
    rng = random.Random(4)
    for _ in range(300):
        words = looping(rng)
        for min_length, min_rounds in ((24, 3), (4, 2), (6, 3)):
            if words:
                codes = np.array([ord(w) for w in words], np.uint64)
                assert runs_of(codes, min_length, min_rounds) == all_runs(words, min_length, min_rounds), words


def test_texts_keep_one_round_of_each_run(spark):
    rng = random.Random(5)
    texts = [" ".join(looping(rng)).replace(" ", rng.choice([" ", "\n", "\t "])) for _ in range(400)]
    rows = [(i % 390, t, "extra") for i, t in enumerate(texts)]
    found = cut_loops(spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3))
    got = [(r.doc_id, tuple(tuple(x) for x in r.runs), r.strongest and tuple(r.strongest), r.text) for r in found.collect()]
    expected = []
    for doc_id, text, _ in rows:
        words = text.split()
        runs = all_runs(words, 24, 3)
        dropped = {i for r in runs for i in range(r.start + r.period, r.start + r.length)}
        best = max(runs, key=lambda r: (Fraction(r.length, r.period), -r.start, -r.period), default=None)
        expected.append((doc_id, tuple(map(tuple, runs)), best and tuple(best), " ".join(w for i, w in enumerate(words) if i not in dropped)))
    assert sum(len(e[1]) > 0 for e in expected) > 50
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_odd_texts_and_digests(spark):
    rows = [(i, t) for i, t in enumerate(ODD)] + [(None, "a b " * 100_000 + "c")]
    found = {r.doc_id: r for r in loop_digests(cut_loops(spark.createDataFrame(rows, "doc_id long, text string"))).collect()}
    assert [found[i].n_runs for i in range(len(ODD))] == [0, 0, 0, 0, 1, 0]
    assert tuple(found[4][1:6]) == (1, 0, 40_000, 1, 40_000_000)
    assert tuple(found[None][1:6]) == (1, 0, 200_000, 2, 100_000_000)
    assert found[None].runs_sha256 == hashlib.sha256(b"0,200000,2\n").hexdigest()
    assert found[None].collapsed_sha256 == hashlib.sha256(b"a b c").hexdigest()
    assert found[0].runs_sha256 == found[0].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert found[0].start is None and found[0].exponent_milli is None


def test_empty_table(spark):
    assert loop_digests(cut_loops(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
