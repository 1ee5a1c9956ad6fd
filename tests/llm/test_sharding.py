"""Shards of nearly equal bytes that keep equal texts together."""

import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np

from sensorlake.llm.sharding import cut, shard_documents


def test_cut_is_the_smallest_possible():
    rng = np.random.default_rng(5)
    for _ in range(50):
        sizes = rng.integers(1, 30, rng.integers(1, 9))
        shards = int(rng.integers(1, 5))

        def largest(firsts, sizes=sizes):
            return max(part.sum() for part in np.split(sizes, firsts))

        best = min(largest(c) for k in range(min(shards, len(sizes))) for c in combinations(range(1, len(sizes)), k))
        firsts = cut(sizes, shards)
        assert len(firsts) <= shards and largest(firsts[1:]) == best


def test_shards_are_even_whole_and_gapless(spark):
    # Invented texts; a third of the rows are one text, some are null, empty or repeated.
    texts = ["copy " * 40 if i % 3 == 0 else [None, "", f"text {i} é" * (i % 50)][min(i % 40, 2)] for i in range(3000)]
    rows = [(None if i == 7 else i // 2 * 2 if i < 20 else i, t, 1) for i, t in enumerate(texts)]
    got = shard_documents(spark.createDataFrame(rows, "doc_id long, text string, size int"), 10).collect()
    data = [(t or "").encode() for t in texts]
    assert sorted((str(r.doc_id), r.size, r.text_crc32) for r in got) == sorted((str(row[0]), len(d) + 16, zlib.crc32(d)) for row, d in zip(rows, data, strict=True))
    slots, weights, of_text = defaultdict(list), defaultdict(int), defaultdict(set)
    for r in got:
        slots[r.shard].append(r.slot)
        weights[r.shard] += r.size
        of_text[r.text_crc32].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(slots) == set(range(10))
    assert all(len(s) == 1 for s in of_text.values())
    others = sorted(weights.values())[:-1]
    assert max(others) < 1.05 * min(others)


def test_empty_table(spark):
    assert shard_documents(spark.createDataFrame([], "doc_id long, text string"), 4).count() == 0
