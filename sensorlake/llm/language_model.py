"""Probability of texts under a context-tree weighting model of their bytes."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.words import hash_words, slices
from sensorlake.session import stage_table

# A byte is predicted from up to so many bytes before it.
DEPTH = 5
# The tree is split at contexts of so many bytes: what lies above them has at most 256 ** 2 * 255 nodes.
SPLIT = 2
# Grams (bytes with their contexts) of the corpus whose subtrees are worked out in one task.
PART_GRAMS = 1 << 19
# The most frequent grams, which every task holds; the costs of others are looked up by a join.
FREQUENT_GRAMS = 1 << 20
# Words rarer than one in so many are looked up by a join instead of in every task.
COMMON_WORDS = 1 << 20

# Never part of UTF-8: stands before a text and ends it.
EDGE = b"\xff"
GRAM, WORD = 0, 1


class Counts:
    """Numbers of 64-bit keys, added up in sorted runs."""

    def __init__(self):
        self.runs: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, keys: np.ndarray, numbers: np.ndarray | None = None) -> None:
        if numbers is None:
            keys = np.sort(keys)
        else:
            order = np.argsort(keys)
            keys, numbers = keys[order], numbers[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
        total = np.diff(first, append=len(keys)) if numbers is None else np.add.reduceat(numbers, first) if len(first) else numbers
        self.runs.append((keys[first], total))
        self.size += len(first)

    def merged(self) -> tuple[np.ndarray, np.ndarray]:
        runs, self.runs, self.size = self.runs, [], 0
        if runs:
            self.add(*(np.concatenate(part) for part in zip(*runs, strict=True)))
        return self.runs[0] if self.runs else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def byte_grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte and end of the texts with the bytes before it, and where each text's begin."""
    data = np.frombuffer(b"".join(EDGE * DEPTH + t + EDGE for t in texts), np.uint8)
    lengths = np.array([len(t) + 1 for t in texts], np.int64)
    grams = np.zeros(max(0, len(data) - DEPTH), np.uint64)
    for k in range(DEPTH + 1):
        grams = grams << np.uint64(8) | data[k : len(data) - DEPTH + k]
    # Windows that end in the bytes before the next text are none of ours.
    ours = np.ones(len(grams), bool)
    ends = np.cumsum(lengths + DEPTH)[:-1] - DEPTH
    ours[(ends[:, None] + np.arange(DEPTH)).ravel()] = False
    return grams[ours], np.cumsum(lengths) - lengths


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after moving small arguments up."""
    up = x + 8
    series = (up - 0.5) * np.log(up) - up + 0.5 * math.log(2 * math.pi) + 1 / (12 * up) - 1 / (360 * up**3)
    return series - sum(np.log(x + i) for i in range(8))


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Krichevsky-Trofimov probability of a sequence with so many zeros and ones."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - math.log(math.pi)


def node(grams: np.ndarray, bit: int, depth: int = DEPTH) -> np.ndarray:
    """Nodes of the tree: the bits of the byte before ``bit``, after a leading one, above ``depth`` bytes of context."""
    known = (grams & np.uint64(255)) >> np.uint64(8 - bit) | np.uint64(1 << bit)
    return known << np.uint64(8 * DEPTH) | grams >> np.uint64(8) & np.uint64((1 << 8 * depth) - 1)


def shorter(nodes: np.ndarray, depth: int) -> np.ndarray:
    """The nodes with only ``depth`` bytes of context."""
    return nodes & np.uint64((1 << 8 * depth) - 1 | 511 << 8 * DEPTH)


def bit_of(grams: np.ndarray, bit: int) -> np.ndarray:
    return (grams >> np.uint64(7 - bit) & np.uint64(1)).astype(bool)


class Level:
    """The nodes of one depth, in order, and how often a zero and a one followed each."""

    def __init__(self, depth: int, nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray):
        self.depth = depth
        self.nodes, at = np.unique(nodes, return_inverse=True)
        self.zeros, self.ones = (np.bincount(at, c, len(self.nodes)) for c in (zeros, ones))
        self.share = np.ones(len(self.nodes))

    def find(self, nodes: np.ndarray) -> np.ndarray:
        """The places of nodes that are all there."""
        return np.searchsorted(self.nodes, shorter(nodes, self.depth))


def levels_of(grams: np.ndarray, counts: np.ndarray, depths: range) -> list[Level]:
    levels = []
    for depth in depths:
        nodes = np.concatenate([node(grams, bit, depth) for bit in range(8)])
        ones = np.concatenate([counts * bit_of(grams, bit) for bit in range(8)])
        levels.append(Level(depth, nodes, np.tile(counts, 8) - ones, ones))
    return levels


def weigh(levels: list[Level], below: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
    """Set the share of each node's own estimate, from the longest contexts up.

    ``below`` has the nodes one byte longer than the last level, if any, with the
    log-probability of all that the corpus has under them.  Returns that of the first level.
    """
    for level in reversed(levels):
        own = log_estimate(level.zeros, level.ones)
        if below is None:
            chance = own
        else:
            split = np.bincount(level.find(below[0]), below[1], len(level.nodes))
            chance = np.logaddexp(own, split) - math.log(2)
            level.share = np.exp(own - math.log(2) - chance)
        below = level.nodes, chance
    return below[1]


class Chances:
    """The chance of a one at each node of some levels: the mixture of the estimates on the way to it.

    ``mixed`` and ``left`` are what the shorter contexts add to the first level's
    nodes, and the weight they leave.
    """

    def __init__(self, levels: list[Level], mixed: np.ndarray, left: np.ndarray):
        self.levels, self.one = levels, []
        for i, level in enumerate(levels):
            if i:
                up = levels[i - 1].find(level.nodes)
                mixed, left = mixed[up], left[up]
            estimate = (level.ones + 0.5) / (level.zeros + level.ones + 1)
            mixed, left = mixed + left * level.share * estimate, left * (1 - level.share)
            self.one.append(mixed + left * estimate)
        self.mixed, self.left = mixed, left


class TopOfTree:
    """The tree down to contexts of ``SPLIT`` bytes, built from what their subtrees found."""

    def __init__(self, nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray):
        levels = [Level(depth, shorter(nodes, depth), zeros, ones) for depth in range(SPLIT)]
        weigh(levels, (nodes, below))
        self.chances = Chances(levels, np.zeros(len(levels[0].nodes)), np.ones(len(levels[0].nodes)))

    def costs(self, grams: np.ndarray, counts: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Base-10 logarithms of the probability of the last byte of the ``wanted`` grams.

        ``grams`` are those of the corpus that share the last ``SPLIT`` bytes of context with them.
        """
        levels = levels_of(grams, counts, range(SPLIT, DEPTH + 1))
        weigh(levels)
        up = self.chances.levels[-1].find(levels[0].nodes)
        chances = Chances(levels, self.chances.mixed[up], self.chances.left[up])
        known = [*zip(self.chances.levels, self.chances.one, strict=True), *zip(levels, chances.one, strict=True)]
        total = np.zeros(len(wanted))
        for bit in range(8):
            # Each bit is predicted at the deepest node that the tree has for it.
            chance, open_, nodes = np.full(len(wanted), 0.5), np.arange(len(wanted)), node(wanted, bit)
            for level, one in reversed(known):
                if len(level.nodes) and len(open_):
                    own = shorter(nodes[open_], level.depth)
                    at = np.minimum(np.searchsorted(level.nodes, own), len(level.nodes) - 1)
                    hit = level.nodes[at] == own
                    chance[open_[hit]] = one[at[hit]]
                    open_ = open_[~hit]
            total += np.log10(np.where(bit_of(wanted, bit), chance, 1 - chance))
        return total


class FrequentCosts:
    """Costs of frequent grams.  The most frequent one of each slot is found at once; a search finds the others."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, costs: np.ndarray):
        order = np.argsort(grams)
        self.grams, self.costs = grams[order], costs[order].astype(np.float32)
        self.slots = max(10, len(grams).bit_length() + 1)
        self.slot_gram = np.full(1 << self.slots, np.uint64(2**64 - 1))
        self.slot_cost = np.zeros(1 << self.slots, np.float32)
        order = np.argsort(counts, kind="stable")
        slot = self._slot(grams[order])
        self.slot_gram[slot], self.slot_cost[slot] = grams[order], costs[order]

    def _slot(self, grams: np.ndarray) -> np.ndarray:
        return (grams * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.slots)).astype(np.int64)

    def look_up(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The costs of grams, 0 for those that are not frequent, and the places of these."""
        slot = self._slot(grams)
        cost = self.slot_cost[slot].astype(float)
        other = np.flatnonzero(self.slot_gram[slot] != grams)
        if not len(self.grams):
            return np.zeros(len(grams)), np.arange(len(grams))
        at = np.minimum(np.searchsorted(self.grams, grams[other]), len(self.grams) - 1)
        hit = self.grams[at] == grams[other]
        cost[other] = np.where(hit, self.costs[at], 0)
        return cost, other[~hit]


def count_corpus(docs: DataFrame) -> DataFrame:
    """How often each byte follows each context, and how often each word occurs: kind, key, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counts(), Counts()

        def emptied(kind: int) -> pa.RecordBatch:
            keys, numbers = counts[kind].merged()
            counts[kind].__init__()
            columns = [pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys.view(np.int64)), pa.array(numbers)]
            return pa.RecordBatch.from_arrays(columns, ["kind", "key", "n"])

        for batch in slices(batches):
            counts[GRAM].add(byte_grams([(t or "").encode() for t in batch.column("text").to_pylist()])[0])
            counts[WORD].add(hash_words(batch.column("text")).hashes)
            for kind in (GRAM, WORD):
                if counts[kind].size > 2_000_000 and len(counts[kind].merged()[0]) > 1_000_000:
                    yield emptied(kind)
        for kind in (GRAM, WORD):
            yield emptied(kind)

    return docs.select("text").mapInArrow(count, "kind int, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n"))


def gram_part(n_grams: int) -> Column:
    """The task in which a gram's subtree is worked out; all grams with the same last bytes of context meet."""
    last = F.shiftright("key", 8).bitwiseAND(F.lit((1 << 8 * SPLIT) - 1))
    return F.pmod(F.xxhash64(last), F.lit(-(-n_grams // PART_GRAMS) or 1)).alias("part")


def columns_of(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [table.column(name).to_numpy() for name in names]


def top_of_tree(grams: DataFrame, part: Column) -> TopOfTree:
    """Work out all subtrees in tasks, and what lies above them from their results."""

    def subtrees(table: pa.Table) -> pa.Table:
        keys, counts = columns_of(table, "key", "n")
        levels = levels_of(keys.view(np.uint64), counts, range(SPLIT, DEPTH + 1))
        below, first = weigh(levels), levels[0]
        return pa.table({"node": first.nodes.view(np.int64), "zeros": first.zeros, "ones": first.ones, "below": below})

    found = grams.select("key", "n", part).groupBy("part").applyInArrow(subtrees, "node long, zeros double, ones double, below double")
    nodes, zeros, ones, below = columns_of(found.toArrow(), "node", "zeros", "ones", "below")
    return TopOfTree(nodes.view(np.uint64), zeros, ones, below)


def gram_costs(grams: DataFrame, wanted: DataFrame, part: Column, top) -> DataFrame:
    """Costs of the ``wanted`` grams (key, and a count that is handed on as ``times``) under the tree of ``grams`` (key, n)."""

    def costs(table: pa.Table) -> pa.Table:
        keys, counts, times = columns_of(table, "key", "n", "times")
        keys, seen, asked = keys.view(np.uint64), counts > 0, times > 0
        cost = top.value.costs(keys[seen], counts[seen], keys[asked])
        return pa.table({"key": keys[asked].view(np.int64), "times": times[asked], "cost": cost})

    zero = F.lit(0).cast("long")
    rows = grams.select("key", "n", zero.alias("times"), part).unionByName(wanted.select("key", zero.alias("n"), "times", part))
    return rows.groupBy("part").applyInArrow(costs, "key long, times long, cost double")


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Log-probability of every text under a model of bytes and one of words.

    Both learn from all texts of ``training``.  ``score`` is the base-10
    logarithm of the text's probability under context-tree weighting, exact
    to the end of the text: the bits of each byte are predicted from up to
    ``DEPTH`` bytes before it, and every context the corpus has counts.
    ``base_score`` is that of its words (separated by white space, without
    regard to the case of A-Z) and one end, each with its share of the training
    tokens after adding one to every count.

    Null texts are empty: one token, the end.  Each row is a document of its
    own, also with a null or repeated id; columns other than doc_id and text are
    ignored.  Without training texts every bit is as likely as not.  Returns
    doc_id, n_tokens, n_known, train_tokens, base_score and score.

    Subtrees of the context tree are worked out in separate tasks.  Frequent
    words and grams are held by every task, and the others looked up by joins.
    """
    spark = docs.sparkSession
    counts = stage_table(count_corpus(training), "corpus-counts")
    grams, words = counts.filter(F.col("kind") == GRAM), counts.filter(F.col("kind") == WORD)
    n_texts = training.count()
    is_word = F.col("kind") == WORD
    steps = [F.count_if(~is_word & (F.col("n") >= 1 << k)) for k in range(63)]
    n_words, n_distinct, *n_grams = counts.agg(F.coalesce(F.sum(F.when(is_word, F.col("n"))), F.lit(0)), F.count_if(is_word), *steps).first()
    part = gram_part(n_grams[0])
    top = spark.sparkContext.broadcast(top_of_tree(grams, part))
    frequent = 1 << next(k for k, n in enumerate([*n_grams, 0]) if n <= FREQUENT_GRAMS)
    held = gram_costs(grams, grams.filter(F.col("n") >= frequent).select("key", F.col("n").alias("times")), part, top).toArrow()
    keys, times, costs = columns_of(held, "key", "times", "cost")
    frequent_costs = spark.sparkContext.broadcast(FrequentCosts(keys.view(np.uint64), times, costs))

    train_tokens = n_words + n_texts
    unit = math.log10(max(train_tokens + n_distinct + (n_texts > 0) + 1, 1))
    is_common = F.col("n") * COMMON_WORDS >= n_words
    table = words.filter(is_common).select("key", "n").orderBy("key").toArrow()
    common = spark.sparkContext.broadcast((table.column("key").to_numpy(), np.log10(table.column("n").to_numpy() + 1.0)))

    def look_up(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys, logs = common.value
        if not len(keys) or not len(hashes):
            return np.zeros(len(hashes), bool), np.zeros(len(hashes))
        at = np.minimum(np.searchsorted(keys, hashes.view(np.int64)), len(keys) - 1)
        known = keys[at] == hashes.view(np.int64)
        return known, logs[at] * known

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in slices(batches):
            words = hash_words(batch.column("text"))
            known, logs = look_up(words.hashes)
            before = [np.concatenate([[0], np.cumsum(x)]) for x in (known.astype(np.int64), logs)]
            sums = [np.diff(x[words.bounds]) for x in before]
            grams, starts = byte_grams([(t or "").encode() for t in batch.column("text").to_pylist()])
            cost, rare = frequent_costs.value.look_up(grams)
            rare_words = np.flatnonzero(~known)
            lists = [
                pa.LargeListArray.from_arrays(np.searchsorted(places, bounds), keys[places].view(np.int64)).cast(pa.list_(pa.int64()))
                for places, bounds, keys in ((rare_words, words.bounds, words.hashes), (rare, np.append(starts, len(grams)), grams))
            ]
            columns = [pa.array(np.arange(row, row + batch.num_rows)), batch.column("doc_id"), pa.array(np.diff(words.bounds) + 1)]
            columns += [*map(pa.array, (*sums, np.add.reduceat(cost, starts))), *lists]
            yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "n_tokens", "known", "logs", "score", "rare_words", "rare_grams"])
            row += batch.num_rows

    scores = "row long, doc_id long, n_tokens long, known long, logs double, score double, rare_words array<long>, rare_grams array<long>"
    scored = stage_table(docs.select("doc_id", "text").mapInArrow(score, scores), "text-scores")
    more_words = (
        scored.select("row", F.explode("rare_words").alias("key"))
        .join(words.filter(~is_common).select("key", "n").hint("shuffle_hash"), "key")
        .groupBy("row")
        .agg(F.count(F.lit(1)).alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs"))
    )
    rare = scored.select("row", F.explode("rare_grams").alias("key")).groupBy("row", "key").agg(F.count(F.lit(1)).alias("n"))
    wanted = rare.select("key").distinct().withColumn("times", F.lit(1).cast("long"))
    more_grams = (
        rare.join(gram_costs(grams, wanted, part, top).select("key", "cost"), "key")
        .groupBy("row")
        .agg(F.sum(F.col("n") * F.col("cost")).alias("more_score"))
    )
    end_known, end_log = int(n_texts > 0), math.log10(n_texts + 1)

    def added(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0))

    return scored.drop("rare_words", "rare_grams").join(more_words, "row", "left").join(more_grams, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("known") + added("more_known") + end_known).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + added("more_logs") + end_log - F.col("n_tokens") * unit).alias("base_score"),
        (F.col("score") + added("more_score")).alias("score"),
    )
