"""Remove lines that many documents repeat, keeping each in one document."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.words import WHITE_SPACE, mix, stream
from sensorlake.session import work_dir

# Lines found in more than one of so many lines are looked up in every task;
# there can be no more than this many of them.
COMMON_LINES = 20_000
# Lines that are looked up in one shard of the index, on average.
SHARD_LINES = 200_000


class PerfectHash:
    """A minimal perfect hash: ``n`` distinct keys get the places 0 to n - 1.

    Each level is a row of bits in which every key of the level picks one; keys
    alone on their bit stay, the others go on to the next level.  A key's place
    is the number of set bits before its own.  A key that is not in the set may
    get any place, so callers compare fingerprints.
    """

    def __init__(self, keys: np.ndarray, spread: float = 1.5):
        self.levels: list[np.ndarray] = []
        self.ranks: list[np.ndarray] = []
        before = 0
        while len(keys):
            at = self._bit(keys, len(self.levels), size := int(len(keys) * spread) + 1)
            bits = np.bincount(at, minlength=size) == 1
            self.levels.append(bits)
            self.ranks.append(before + np.cumsum(bits) - bits)
            before += int(bits.sum())
            keys = keys[~bits[at]]

    @staticmethod
    def _bit(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + stream(3, level + 1)[-1]) % np.uint64(size)).astype(np.int64)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, or -1 where no level holds it."""
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (bits, ranks) in enumerate(zip(self.levels, self.ranks, strict=True)):
            at = self._bit(keys[left], level, len(bits))
            hit = bits[at]
            found[left[hit]] = ranks[at[hit]]
            left = left[~hit]
        return found


class LineIndex(NamedTuple):
    """Arrays of fingerprints and of the documents that keep a line, by place."""

    places: PerfectHash
    fingerprints: np.ndarray
    keepers: np.ndarray

    @classmethod
    def of(cls, lines: pa.Table) -> LineIndex:
        keys, keepers = lines.column("line").to_numpy().view(np.uint64), lines.column("keeper").to_numpy()
        places = PerfectHash(keys)
        order = np.argsort(places.places(keys))
        return cls(places, keys[order], keepers[order])

    def keepers_of(self, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each line is in the index, and the document that keeps it."""
        if not len(self.fingerprints) or not len(lines):
            return np.zeros(len(lines), bool), np.zeros(len(lines), np.int64)
        keys = lines.view(np.uint64)
        at = self.places.places(keys)
        return (at >= 0) & (self.fingerprints[at] == keys), self.keepers[at]


def hash_lines(texts: list[bytes | None], min_chars: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every line's key, 0 where the key is too short, and the lines of each text."""
    hashes, counts = [], []
    for text in texts:
        lines = (text or b"").split(b"\n")
        counts.append(len(lines))
        for line in lines:
            key = line.strip(WHITE_SPACE)
            # A character has one to four bytes, so only few keys need decoding.
            if len(key) < min_chars or (len(key) < 4 * min_chars and len(key.decode()) < min_chars):
                hashes.append(0)
            else:
                hashes.append(xxhash.xxh3_64_intdigest(key.lower()) or 1)
    return np.array(hashes, np.uint64).view(np.int64), np.array(counts, np.int64)


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Drop lines repeated across documents, except in the last document holding them.

    A line's key is the line without white space at its ends and with A-Z in
    lower case.  Keys of at least ``min_chars`` characters found in at least
    ``min_docs`` documents lose all their lines except in the document with the
    largest ``doc_id`` among them.  A null or empty text is one empty line.
    Each row counts as one document, and rows with equal ids keep the same
    lines.  A row without an id does not count and keeps all its lines.

    Keys are compared by 64-bit hashes.  Returns the columns of ``docs`` with
    the new ``text``, and ``n_lines`` (before dropping) and ``n_dropped``,
    which replace columns of those names.
    """
    spark = docs.sparkSession
    work_dir(spark)
    texts = docs.filter("doc_id is not null").select("doc_id", F.col("text").cast("binary").alias("text"))

    # Only sizes follow from this count, so lines of repeated tasks may count again.
    seen = spark.sparkContext.accumulator(0)

    def lines_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each long enough line of a document once."""
        for batch in batches:
            lines, counts = hash_lines(batch.column("text").to_pylist(), min_chars)
            rows = np.repeat(np.arange(batch.num_rows), counts)
            order = np.lexsort((lines, rows))
            lines, rows = lines[order], rows[order]
            new = lines != 0
            new[1:] &= (lines[1:] != lines[:-1]) | (rows[1:] != rows[:-1])
            seen.add(int(new.sum()))
            ids = batch.column("doc_id").to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(ids[rows[new]]), pa.array(lines[new])], ["doc_id", "line"])

    repeated = (
        texts.mapInArrow(lines_of, "doc_id long, line long")
        .groupBy("line")
        .agg(F.count(F.lit(1)).alias("docs"), F.max("doc_id").alias("keeper"))
        .filter(F.col("docs") >= min_docs)
        .checkpoint()
    )
    n_lines = seen.value
    is_common = F.col("docs") * COMMON_LINES > n_lines
    common = LineIndex.of(repeated.filter(is_common).toArrow())

    # The other lines are looked up shard by shard; none of them loads a shard much.
    shards = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n_lines // SHARD_LINES))
    shard = F.pmod(F.col("line"), F.lit(shards)).alias("shard")

    def uncommon(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in lines_of(batches):
            yield batch.filter(pa.array(~common.keepers_of(batch.column("line").to_numpy())[0]))

    def probe(index: pa.Table, probes: pa.Table) -> pa.Table:
        known, keepers = LineIndex.of(index).keepers_of(probes.column("line").to_numpy())
        return probes.select(["doc_id", "line"]).filter(pa.array(known & (probes.column("doc_id").to_numpy() != keepers)))

    probes = texts.mapInArrow(uncommon, "doc_id long, line long").select("doc_id", "line", shard)
    dropped = (
        repeated.filter(~is_common)
        .select("line", "keeper", shard)
        .groupBy("shard")
        .cogroup(probes.groupBy("shard"))
        .applyInArrow(probe, "doc_id long, line long")
        .groupBy("doc_id")
        .agg(F.collect_set("line").alias("_gone"))
    )

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or b"" for text in batch.column("text").to_pylist()]
            lines, counts = hash_lines(texts, min_chars)
            ids = batch.column("doc_id")
            known, keepers = common.keepers_of(lines)
            gone = known & np.repeat(ids.is_valid().to_numpy(zero_copy_only=False), counts)
            gone &= keepers != np.repeat(ids.fill_null(0).to_numpy(), counts)
            ends = np.cumsum(counts)
            drops = []
            for i, more in enumerate(batch.column("_gone").to_pylist()):
                mine = slice(ends[i] - counts[i], ends[i])
                if more:
                    gone[mine] |= np.isin(lines[mine], more)
                drops.append(int(gone[mine].sum()))
                if drops[-1]:
                    texts[i] = b"\n".join(t for t, d in zip(texts[i].split(b"\n"), gone[mine], strict=True) if not d)
            new = {"text": pa.array(texts, pa.binary()), "n_lines": pa.array(counts), "n_dropped": pa.array(drops, pa.int64())}
            yield pa.RecordBatch.from_arrays([new[n] if n in new else batch.column(n) for n in names], names)

    kept = docs.drop("n_lines", "n_dropped", "_gone")
    names = [*kept.columns, "n_lines", "n_dropped"]
    schema = kept.withColumns({"text": F.col("text").cast("binary"), "n_lines": F.lit(0).cast("long"), "n_dropped": F.lit(0).cast("long")}).schema
    return (
        kept.withColumn("text", F.col("text").cast("binary"))
        .join(dropped, "doc_id", "left")
        .mapInArrow(rewrite, schema)
        .withColumn("text", F.col("text").cast("string"))
    )
