"""Score texts for insults with a support vector machine over character subsequences."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.words import slices

# The kernel compares words by their runs of four letters with up to three others
# between them; every letter of the run's span multiplies its weight by DECAY.
LETTERS, SPAN, DECAY = 4, 7, 0.8
RUNS = [(0, *rest) for rest in combinations(range(1, SPAN), LETTERS - 1)]
LONGEST_WORD = 40
KNOWN_WORDS = 500_000

SENTENCE = re.compile(rb"[.!?\n]+")
# Words spelled with a space or sign after each letter.
SPELLED = re.compile(rb"\b[a-z](?:[^a-z\n][a-z]){3,}\b")
# Words to be read in parts, such as addresses or text without spaces.
LONG = re.compile(rb"\S{%d,}" % (LONGEST_WORD + 1))

# Letters a-z, letters beyond ASCII (by their last byte) and the two ends of a word
# make runs; other characters are gaps between them.
BEGIN, END = b"\1", b"\2"
_CLASS = np.zeros(256, np.int64)
_CLASS[97:123] = np.arange(1, 27)
_CLASS[128:192] = 27 + np.arange(64) % 3
_CLASS[1:3] = 30, 31


def subsequences(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the gapped runs of each word, and their weights scaled to length one.

    Words are rows.  Only the first ``LONGEST_WORD`` bytes of a word count;
    ``words_of`` gives the rest of longer ones as words of their own.
    """
    width = min(LONGEST_WORD, max(map(len, words), default=0)) + 2
    letters = np.frombuffer(b"".join((BEGIN + w[: width - 2] + END).ljust(width + SPAN, b"\0") for w in words), np.uint8)
    classes = _CLASS[letters].reshape(len(words), width + SPAN)
    codes, weights = [], []
    for run in RUNS:
        parts = [classes[:, at : at + width] for at in run]
        code, letters_only = parts[0], parts[0] > 0
        for part in parts[1:]:
            code, letters_only = code << 5 | part, letters_only & (part > 0)
        codes.append(code)
        weights.append(letters_only * np.float32(DECAY ** (run[-1] + 1)))
    code, weight = np.concatenate(codes, 1), np.concatenate(weights, 1)
    length = np.sqrt((weight * weight).sum(1, keepdims=True))
    return code, weight / np.maximum(length, np.float32(1e-9))


def kernel(words: list[bytes], landmarks: list[bytes]) -> np.ndarray:
    """Similarity of every word to every landmark."""
    code, weight = subsequences(landmarks)
    known, at = np.unique(code[weight > 0], return_inverse=True)
    table = np.zeros((len(known) + 1, len(landmarks)), np.float32)
    np.add.at(table, (at, np.nonzero(weight > 0)[0]), weight[weight > 0])
    row = np.full(1 << 5 * LETTERS, len(known), np.int32)
    row[known] = np.arange(len(known))
    out = []
    for i in range(0, len(words), 256):
        code, weight = subsequences(words[i : i + 256])
        out.append(np.einsum("wr,wrl->wl", weight, table[row[code]]))
    return np.concatenate(out) if out else np.zeros((0, len(landmarks)), np.float32)


def support_vectors(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Linear machine with squared hinge loss; ``x`` ends in a column of ones."""
    w = np.zeros(x.shape[1])
    penalty = ridge * np.eye(len(w))
    penalty[-1, -1] = 1e-6
    for _ in range(50):
        inside = y * (x @ w) < 1
        part = x[inside] * weight[inside, None]
        new = np.linalg.solve(penalty + part.T @ x[inside], part.T @ y[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def words_of(text: bytes) -> list[bytes]:
    """Words between white space, words spelled letter by letter, and overlapping later parts of long ones of both."""
    text = text.lower()
    half = LONGEST_WORD // 2
    spelled = [w[::2] for w in SPELLED.findall(text)]
    parts = [w[i : i + LONGEST_WORD] for w in LONG.findall(text) + spelled for i in range(half, len(w) - half, half)]
    return text.split() + [w[:LONGEST_WORD] for w in spelled] + parts


class InsultModel:
    """The value of each character run, and how a document's worst word becomes a score."""

    def __init__(self, runs: np.ndarray, bias: float, slope: float, level: float):
        self.runs, self.bias, self.slope, self.level = runs, bias, slope, level
        self.known: dict[bytes, float] = {}

    def worst(self, texts: Iterable[bytes]) -> np.ndarray:
        """The highest value among the words of each text; that of no word if there are none."""
        texts = [words_of(t) for t in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = list({w for t in texts for w in t}.difference(self.known))
        # Similar lengths go together, so that little is computed for padding.
        new.sort(key=len)
        for i in range(0, len(new), 1024):
            code, weight = subsequences(new[i : i + 1024])
            self.known.update(zip(new[i : i + 1024], (self.bias + (self.runs[code] * weight).sum(1)).tolist(), strict=True))
        return np.array([max(map(self.known.__getitem__, t), default=self.bias) for t in texts])

    def score(self, texts: Iterable[bytes]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.worst(texts) + self.level, -30, 30)))


def telling_words(toxic: set[bytes], clean: set[bytes]) -> list[bytes]:
    """Words that stand in toxic sentences more often than chance allows, the surest first."""
    bad = Counter(w for s in toxic for w in set(words_of(s)))
    good = Counter(w for s in clean for w in bad.keys() & words_of(s))
    share = len(toxic) / max(1, len(toxic) + len(clean))
    found = {}
    for word, n in bad.items():
        if len(word) >= LETTERS and n > 8 * good[word]:
            rate = n / (n + good[word])
            surprise = n * np.log(rate / share) + (good[word] * np.log((1 - rate) / (1 - share)) if good[word] else 0)
            # So many words are tried that some stand out by chance.
            if surprise > np.log(len(bad)) + 3:
                found[word] = surprise
    return sorted(found, key=lambda w: -found[w])[:400]


def fit_insults(texts: list[bytes], labels: list[int], landmarks: int = 256, seed: int = 0) -> InsultModel:
    """Learn from labelled documents which words are insults.

    Each distinct sentence carries the label of its documents.  The words that
    mark toxic sentences are the positive examples, the other words of all
    sentences the negative ones.  The machine sees each word by its similarity
    to landmark words; afterwards its verdict is folded into one value per
    character run, which gives the same result without comparing to landmarks.
    """
    toxic = {s.strip().lower() for t, y in zip(texts, labels, strict=True) if y for s in SENTENCE.split(t)}
    clean = {s.strip().lower() for t, y in zip(texts, labels, strict=True) if not y for s in SENTENCE.split(t)}
    toxic, clean = toxic - clean - {b""}, clean - {b""}
    insults = telling_words(toxic, clean)
    rate = float(np.clip(np.mean(labels), 0.01, 0.99)) if labels else 0.01
    if not insults:
        return InsultModel(np.zeros(1 << 5 * LETTERS, np.float32), 0.0, 0.0, float(np.log(rate / (1 - rate))))
    rng = np.random.default_rng(seed)
    others = sorted({w for s in clean for w in words_of(s) if len(w) >= LETTERS} - set(insults))
    others = [others[i] for i in rng.permutation(len(others))[:20_000]]
    # Half of the landmarks are insults, the rest the words most easily taken for them.
    marks = insults[: landmarks // 2]
    alike = kernel(others, marks).max(1)
    others = [others[i] for i in np.argsort(-alike, kind="stable")]
    marks = marks + others[: landmarks - len(marks)]
    others = others[:4000] + others[4000::4]
    words = insults + others
    y = np.where(np.arange(len(words)) < len(insults), 1.0, -1.0)
    values, vectors = np.linalg.eigh(kernel(marks, marks).astype(float))
    usable = values > 1e-4 * values.max()
    root = vectors[:, usable] / np.sqrt(values[usable])
    x = np.hstack([kernel(words, marks) @ root, np.ones((len(words), 1))])
    weight = np.where(y > 0, max(1.0, 0.05 * len(others) / len(insults)), 1.0)
    w = support_vectors(x, y, weight, ridge=0.1)
    runs = np.zeros(1 << 5 * LETTERS, np.float32)
    code, share = subsequences(marks)
    np.add.at(runs, code, share * (root @ w[:-1]).astype(np.float32)[:, None])
    model = InsultModel(runs, float(w[-1]), 1.0, 0.0)
    # A logistic curve turns the worst word of a document into a probability.
    worst = np.concatenate([model.worst(texts[i : i + 256]) for i in range(0, len(texts), 256)])
    z = np.column_stack([worst, np.ones(len(texts))])
    curve, target = np.zeros(2), np.array(labels, float)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(z @ curve, -30, 30)))
        curve += np.linalg.solve(z.T @ (z * (p * (1 - p))[:, None]) + 1e-2 * np.eye(2), z.T @ (target - p) - 1e-2 * curve)
    return InsultModel(runs, float(w[-1]), float(curve[0]), float(curve[1]))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, at_most: int) -> tuple[list[bytes], list[int]]:
    """Texts and labels of up to ``at_most`` labelled documents, chosen by a hash of their ids."""
    known = labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(at_most)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")).join(F.broadcast(known), "doc_id").orderBy("doc_id").toArrow()
    return rows.column("text").to_pylist(), rows.column("label").to_pylist()


def score_toxicity(docs: DataFrame, labels: DataFrame, training_docs: int = 8000) -> DataFrame:
    """Probability that each document insults someone, learned from ``labels`` (doc_id, toxic).

    The model is fitted to a sample of at most ``training_docs`` labelled
    documents and then reads every whole text.  Null and empty texts get the
    score of a text without any insult; without usable labels every text gets
    the same low score.  Each row is scored by itself, whatever its id; columns
    other than doc_id and text are ignored.  Returns doc_id and score.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_insults(*training_sample(docs, labels, "toxic", training_docs)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = model.value.score([t or b"" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(score, "doc_id long, score double")
