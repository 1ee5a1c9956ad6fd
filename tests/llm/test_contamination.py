"""Passages of test items in documents, against a search of every window."""

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa

from sensorlake.llm import contamination
from sensorlake.llm.contamination import Passages, contaminated_documents, find_passages, index_documents
from sensorlake.llm.words import hash_words


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(docs, items, size=10):
    out = []
    for doc_id, text in docs:
        doc, hit, found = words(text), set(), set()
        for item_id, item in items:
            item = words(item)
            for i in range(max(1, len(item) - size + 1) if item else 0):
                run = item[i : i + size]
                for at in range(len(doc) - len(run) + 1):
                    if doc[at : at + len(run)] == run:
                        hit |= set(range(at, at + len(run)))
                        found.add(str(item_id))
        out.append((doc_id, len(doc), len(hit), sorted(found), bool(hit)))
    return sorted(out, key=str)


def corpus():
    """Invented texts of few distinct words, so that passages recur by chance and on purpose."""
    rng = random.Random(4)
    text = lambda n: " ".join(rng.choice(["le", "café", "A1", "x,", "The", "of-the", "9"]) for _ in range(n))
    items = [(i, text(rng.choice([3, 9, 10, 14, 30]))) for i in range(12)] + [(90, ""), (91, None), (92, "..."), (93, "le"), (93, "le"), (None, "The")]
    docs = [(i, text(rng.randrange(60)) + " " + rng.choice(items[:12])[1].upper()) for i in range(60)]
    return docs + [(100, None), (101, ""), (102, "le"), (102, "le"), (None, "le"), (103, "x " * 30_000 + items[4][1])], items


def test_matches_plain_search(spark):
    docs, items = corpus()
    frame = spark.createDataFrame([(*d, "extra") for d in docs], "doc_id long, text string, spans string")
    got = contaminated_documents(frame, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((tuple(r) for r in got.collect()), key=str) == expected(docs, [i for i in items if i[0] is not None])


def test_repeated_words_take_little_memory():
    # Tables of zeros look like this: a text of 1,000,000 equal words and an item of 60.
    zero = hash_words(pa.array(["0"]), contamination.ALPHANUMERIC).hashes
    n = 1_000_000
    tracemalloc.start()
    passages = Passages(["zeros", "others"], pa.array(["0 " * 60, "0 0 0 1 " * 20]), 10)
    run, start, exact = passages.occurrences(zero, np.array([n]), np.arange(n), 0)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert exact.all() and not passages.item[run].any()
    assert np.array_equal(np.sort(start), np.arange(n - 9))
    assert peak < 300e6


def test_passages_with_words_out_of_place(spark):
    item = "one two three four five six seven eight nine ten"
    docs = [(1, item), (2, item.replace("five", "so five")), (3, item.replace("five", "5")), (4, "one two three")]
    index = index_documents(spark.createDataFrame(docs, "doc_id long, text string"))
    found = find_passages(index, spark.createDataFrame([("a", item)], "item_id string, text string"), slop=1)
    assert {r.doc_id: {s.exact for s in r.spans} for r in found.collect()} == {1: {True}, 2: {False}, 3: set(), 4: set()}


def test_rows_without_an_id_of_their_own_stay_apart_in_several_turns(spark, monkeypatch):
    monkeypatch.setattr(contamination, "ITEM_BYTES", 8)
    docs = spark.createDataFrame([(None, "one two"), (None, "six"), (7, "three four five"), (7, "one two three four")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "one two"), ("b", "three four")], "item_id string, text string")
    found = contaminated_documents(docs, items).select("doc_id", "n_words", "item_ids").collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(None, 2, ["a"]), (None, 1, []), (7, 3, ["b"]), (7, 4, ["a", "b"])], key=str
    )


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert contaminated_documents(docs, items).count() == 0
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert contaminated_documents(one, items).collect()[0].n_words == 2
