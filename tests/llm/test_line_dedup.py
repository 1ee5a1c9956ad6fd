"""Removal of repeated lines, against a plain count over all lines."""

from collections import defaultdict

import numpy as np
import pytest

from sensorlake.llm.line_dedup import PerfectHash, drop_repeated_lines

SHARED = "This sentence stands in many documents."
# Invented texts with repeated, padded, short, empty and very long lines.
TEXTS = [
    (1, f"{SHARED}\nown line of the first document\n{SHARED}"),
    (2, f"  {SHARED.upper()}\t\nshort"),
    (3, f"{SHARED}\nshort\r"),
    (4, "short\n\n"),
    (5, "a line that only two documents have\nx"),
    (6, "a line that only two documents have"),
    (7, None),
    (8, ""),
    (9, "ééééééééééééééééééé\n" * 2),
    (10, "ééééééééééééééééééé"),
    (11, "ééééééééééééééééééé"),
    (12, "long " * 50_000 + "\n" + SHARED),
    (12, SHARED),
    (None, SHARED),
]


def expected(rows, min_chars=20, min_docs=3):
    def key(line):
        line = line.strip(" \t\n\v\f\r")
        return "".join(c.lower() if c.isascii() else c for c in line)

    holders = defaultdict(list)
    for doc_id, text in rows:
        if doc_id is not None:
            for k in {key(line) for line in (text or "").split("\n")}:
                holders[k].append(doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        gone = [doc_id is not None and len(key(x)) >= min_chars and len(holders[key(x)]) >= min_docs and max(holders[key(x)]) != doc_id for x in lines]
        out.append((doc_id, "\n".join(x for x, g in zip(lines, gone, strict=True) if not g), len(lines), sum(gone)))
    return sorted(out, key=str)


@pytest.mark.parametrize("common", [0, 20_000])
def test_matches_plain_count(spark, monkeypatch, common):
    # With no line common, all are looked up shard by shard.
    monkeypatch.setattr("sensorlake.llm.line_dedup.COMMON_LINES", common)
    docs = spark.createDataFrame([(t, i, "extra") for i, t in TEXTS], "text string, doc_id long, n_lines string")
    got = drop_repeated_lines(docs)
    assert got.columns == ["text", "doc_id", "n_lines", "n_dropped"]
    assert sorted(((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in got.collect()), key=str) == expected(TEXTS)


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_perfect_hash_gives_each_key_its_own_place():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**64, 10_000, np.uint64))
    assert sorted(PerfectHash(keys).places(keys)) == list(range(len(keys)))
