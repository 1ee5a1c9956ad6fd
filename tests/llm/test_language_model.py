"""Code length under the context tree, and the word model against a plain count."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from sensorlake.llm import language_model
from sensorlake.llm.language_model import Counts, byte_grams, log_estimate, score_texts
from tests.llm.corpus import ODD, labelled


def costs(texts, wanted):
    """Costs of grams under the tree of some texts, without splitting the work."""
    counts = Counts()
    counts.add(byte_grams(texts)[0])
    grams, n = counts.merged()
    levels = language_model.levels_of(grams, n, range(language_model.SPLIT, language_model.DEPTH + 1))
    below = language_model.weigh(levels)
    top = language_model.TopOfTree(levels[0].nodes, levels[0].zeros, levels[0].ones, below)
    return top.costs(grams, n, wanted)


def log10_probability(texts, text):
    return costs(texts, byte_grams([text])[0]).sum()


class PlainNode:
    """Context-tree weighting as it is defined: a node for every context and the bits known of the next byte."""

    def __init__(self):
        self.n, self.longer = [0, 0], {}

    def add(self, context, bit):
        self.n[bit] += 1
        if context:
            self.longer.setdefault(context[-1], PlainNode()).add(context[:-1], bit)

    def weigh(self):
        zeros, ones = self.n
        # Krichevsky-Trofimov: each next bit has (seen + 1/2) / (all + 1).
        self.own = sum(math.log((i + 0.5) / (i + 1)) for i in range(zeros)) + sum(math.log((i + 0.5) / (zeros + i + 1)) for i in range(ones))
        self.all = self.own
        if self.longer:
            split = sum(node.weigh() for node in self.longer.values())
            self.all = np.logaddexp(self.own, split) - math.log(2)
        return self.all

    def one(self, context):
        estimate = (self.n[1] + 0.5) / (sum(self.n) + 1)
        longer = self.longer.get(context[-1]) if context else None
        if longer is None:
            return estimate
        share = math.exp(self.own - math.log(2) - self.all)
        return share * estimate + (1 - share) * longer.one(context[:-1])


def plain_scores(training, texts):
    trees = {}

    def bits(text):
        data = b"\xff" * 5 + text + b"\xff"
        for i in range(5, len(data)):
            for k in range(8):
                yield data[i - 5 : i], (1 << k) | data[i] >> 8 - k, data[i] >> 7 - k & 1

    for text in training:
        for context, known, bit in bits(text):
            trees.setdefault(known, PlainNode()).add(context, bit)
    for tree in trees.values():
        tree.weigh()

    def chance(context, known, bit):
        one = trees[known].one(context) if known in trees else 0.5
        return one if bit else 1 - one

    return [sum(math.log10(chance(*step)) for step in bits(text)) for text in texts]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or "")) + ["\n"]


@pytest.mark.parametrize("common", [1, 1 << 20])
def test_word_scores_match_plain_counts(spark, monkeypatch, common):
    # With few common words, most are looked up by a join.
    monkeypatch.setattr(language_model, "COMMON_WORDS", common)
    rows = [(i, t, "x") for i, t in enumerate([r[1] for r in labelled(60)] + ODD)] + [(None, "ka", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    training = docs.filter("doc_id % 3 > 0")
    counts = Counter(w for i, t, _ in rows if i is not None and i % 3 for w in words(t))
    total = sum(counts.values())
    got = {r.doc_id: r for r in score_texts(docs, training).collect()}
    assert len(got) == len(rows)
    for doc_id, text, _ in rows:
        tokens, row = words(text), got[doc_id]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(w in counts for w in tokens), total)
        assert row.base_score == pytest.approx(base)
        assert -math.inf < row.score < 0


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "ab")], "doc_id long, text string")
    assert score_texts(docs.limit(0), docs).count() == 0
    # Without training each bit is as likely as not.
    assert score_texts(docs, docs.limit(0)).first().score == pytest.approx(-24 * math.log10(2))


@pytest.mark.parametrize("frequent,part", [(1 << 20, 1 << 19), (50, 300), (0, 1000)])
def test_scores_are_those_of_the_whole_tree(spark, monkeypatch, frequent, part):
    # With few grams held in tasks, most are looked up by a join, and the tree is split over many tasks.
    monkeypatch.setattr(language_model, "FREQUENT_GRAMS", frequent)
    monkeypatch.setattr(language_model, "PART_GRAMS", part)
    texts = [r[1] for r in labelled(40)] + [None, "", "é 日本", "qqqq", "ka" * 50]
    docs = spark.createDataFrame([(i // 2, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    training = docs.filter("doc_id < 15")
    plain = plain_scores([t.encode() for t in texts[:30]], [(t or "").encode() for t in texts])
    got = sorted((r.doc_id, r.score) for r in score_texts(docs, training).collect())
    assert [i for i, _ in got] == [i // 2 for i in range(len(texts))]
    assert [x for _, x in got] == pytest.approx([x for _, x in sorted((i // 2, x) for i, x in enumerate(plain))], rel=1e-5)


def test_chances_of_all_bytes_add_up():
    texts = [r[1].encode() for r in labelled(50)]
    for context in (b"\xff" * 5, b"kalom", b"qqqqq", b"qq lo"):
        grams = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)], np.uint64)
        assert (10 ** costs(texts, grams)).sum() == pytest.approx(1)


def test_likely_texts_are_short_to_code():
    texts = [r[1].encode() for r in labelled(200)]
    bits = -sum(log10_probability(texts[:150], t) for t in texts[150:]) / math.log10(2) / sum(map(len, texts[150:]))
    scrambled = bytes(random.Random(1).sample(texts[151], len(texts[151])))
    assert bits < 2.2
    assert log10_probability(texts[:150], scrambled) < 2 * log10_probability(texts[:150], texts[151])


def test_estimate_of_sequences():
    # One, one, zero: 1/2 * 3/4 * 1/6.
    assert np.exp(log_estimate(np.array([1.0]), np.array([2.0]))) == pytest.approx([1 / 16])
