"""Toxicity and quality scores on labelled texts that the models have not seen."""

import tracemalloc

import pyarrow as pa
import pytest

from sensorlake.llm.quality import TEXTS, NeighbourVote, score_quality
from sensorlake.llm.toxicity import LONGEST_WORD, fit_insults, score_toxicity, words_of
from sensorlake.llm.words import slices
from tests.llm.corpus import ODD, labelled

ROWS = labelled(400)
LABELS = "doc_id long, toxic int, quality int"


@pytest.mark.parametrize(("score", "column"), [(score_toxicity, 2), (score_quality, 3)])
def test_held_out_texts(spark, score, column):
    docs = spark.createDataFrame([(*r[:2], "x") for r in ROWS] + [(1000 + i, t, "x") for i, t in enumerate(ODD)] + [(None, "a", "x"), (1, "a", "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(r[0], r[2], r[3]) for r in ROWS[:300]] + [(None, 1, 1), (7777, 0, 0), (301, None, None)], LABELS)
    rows = score(docs, labels).collect()
    assert len(rows) == len(ROWS) + len(ODD) + 2
    assert all(0 <= r.score <= 1 for r in rows)
    scores = {r.doc_id: r.score for r in rows}
    right = [(scores[r[0]] >= 0.5) == r[column] for r in ROWS[300:]]
    assert sum(right) >= 0.97 * len(right)


@pytest.mark.parametrize("score", [score_toxicity, score_quality])
def test_no_documents_or_no_labels(spark, score):
    docs, none = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string"), spark.createDataFrame([], LABELS)
    assert score(docs.limit(0), none).count() == 0
    assert len({r.score for r in score(docs, none).collect()}) == 1


def test_many_short_texts_take_little_memory():
    model = NeighbourVote([r[1].encode() for r in ROWS], [r[3] for r in ROWS])
    batch = pa.record_batch({"text": pa.array(["two words"] * 10_000)})
    tracemalloc.start()
    scores = [s for part in slices([batch], rows=TEXTS) for s in model.score(part.column("text"))]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(scores) == 10_000 and max(scores) - min(scores) < 1e-6
    assert peak < 100e6


def test_disguised_insults():
    # Made-up disguises of the made-up insults.
    model = fit_insults([r[1].encode() for r in ROWS], [r[2] for r in ROWS])
    clean, *disguised = model.score([b"ka lo mirentos", b"a block-head", b"a numb_skull!", b"a d.i.m.w.i.t", b"a n u m b s k u l l", b"a blockkhead"])
    assert clean < 0.1 and min(disguised) > 0.5


@pytest.mark.parametrize("length", [LONGEST_WORD - 1, LONGEST_WORD, LONGEST_WORD + 1, 2 * LONGEST_WORD + 1, 1000])
def test_all_of_a_long_word_is_read(length):
    word = b"".join(b"%d" % i for i in range(length))[:length]
    read = {word.find(w[:LONGEST_WORD]) + i for w in words_of(b"a " + word) if w != b"a" for i in range(len(w[:LONGEST_WORD]))}
    assert read == set(range(length))


@pytest.mark.parametrize("length", [LONGEST_WORD, LONGEST_WORD + 1, 2 * LONGEST_WORD + 1, 1000])
def test_all_of_a_long_spelled_passage_is_read(length):
    # No run of four letters comes twice, so each is found where it stands.
    letters = "".join(chr(97 + i // 26 % 26) + chr(97 + i % 26) for i in range(length))[:length].encode()
    read = [w for w in words_of(b" ".join(letters[i : i + 1] for i in range(length))) if len(w) > 1]
    assert max(map(len, read)) <= LONGEST_WORD
    assert all(any(letters[i : i + 4] in w for w in read) for i in range(length - 3))
