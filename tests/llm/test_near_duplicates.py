"""Components of near duplicates, against a comparison of all pairs."""

import random
import re

from sensorlake.llm import near_duplicates
from sensorlake.llm.near_duplicates import group_near_duplicates, least_reachable


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def expected(rows):
    sets = [shingles(t) for _, t in rows]
    component = [i for i, _ in rows]
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and 100 * len(a & b) >= 75 * len(a | b) and component[i] != component[j]:
                    component[i] = component[j] = min(component[i], component[j])
                    changed = True
    return sorted((i, len(s), c, i == c) for (i, _), s, c in zip(rows, sets, component, strict=True))


def corpus():
    """Invented texts: copies, chains of ever more changed copies, short, empty and unrelated ones."""
    rng = random.Random(8)
    word = lambda: rng.choice("abcdefghijklmnop") + str(rng.randrange(300))
    texts = [None, "", " \t", "one two", "One  TWO", "one two three", "É a b c d e f", "é a b c d e f"]
    for _ in range(25):
        text = [word() for _ in range(rng.choice([6, 40, 120]))]
        texts += [" ".join(text).upper()] * 2
        for _ in range(rng.randrange(12)):
            text[rng.randrange(len(text))] = word()
            texts.append("\n".join(text))
    rng.shuffle(texts)
    return list(enumerate(texts))


def original_and_copies(rng):
    """An invented text with the largest id, and copies that are like it but unlike each other."""
    base = [f"w{i}" for i in range(200)]
    rows = [(500, " ".join(base))]
    for i in range(40):
        text = list(base)
        for start in range(5, 190, 38):
            text[start + rng.randrange(0, 33)] = f"new{i}-{start}"
        rows.append((i, " ".join(text)))
    return rows


def rows_of(frame):
    return sorted(tuple(r) for r in frame.collect())


def test_matches_all_pairs(spark):
    rows = corpus()
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, region int")
    assert rows_of(group_near_duplicates(docs)) == expected(rows)


def test_large_regions_are_split_without_losing_copies(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "REGION_SHINGLES", 300)
    base = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join([*base, f"end{i}"])) for i in range(80)]
    assert {c for _, _, c, _ in rows_of(group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")))} == {0}


def test_copies_linked_only_through_an_original_in_a_crowd(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "REGION_SHINGLES", 400)
    rows = original_and_copies(random.Random(3))
    sets = [shingles(t) for _, t in rows]
    assert not any(100 * len(a & b) >= 75 * len(a | b) for i, a in enumerate(sets[1:]) for b in sets[1 : i + 1])
    assert rows_of(group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))) == expected(rows)


def test_pairs_too_long_for_a_region_are_compared(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "REGION_SHINGLES", 300)
    rows = []
    for i in range(150):
        text = [f"w{i}-{k}" for k in range(180)]
        rows.append((2 * i, " ".join(text)))
        text[10:170:32] = ["new"] * 5
        rows.append((2 * i + 1, " ".join(text)))
    got = rows_of(group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [c for _, _, c, _ in got] == [i - i % 2 for i in range(300)]


def test_rows_without_id_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b"), (2, "a b"), (2, "a b"), (3, "a b")], "doc_id long, text string")
    got = [tuple(r) for r in group_near_duplicates(docs).collect()]
    assert sorted(got, key=str) == [(2, 1, 2, True), (2, 1, 2, True), (3, 1, 2, False), (None, 1, None, True)]
    assert group_near_duplicates(docs.limit(0)).count() == 0


def test_long_chains_end_in_their_smallest_node(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(10, 60)] + [(5, 3)], "a long, b long")
    assert {(r.node, r.least) for r in least_reachable(links).collect()} == {(i, 10) for i in range(10, 61)} | {(5, 3), (3, 3)}
