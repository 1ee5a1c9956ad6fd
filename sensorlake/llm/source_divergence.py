"""Audit how far the sources of a corpus differ in the words they use.

For every two sources of a language the audit adds up, over all terms, how far
their shares of the term lie apart.  Most terms are rare, so many terms have
the same count in a source.  The terms of each count are stored as the bits of
numbers; those that two sources hold with given counts are then counted at
once, and each pair of counts needs its distance worked out only once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.session import small_side, stage_table

# Letters A-Z and all characters beyond ASCII.
TERM = re.compile(rb"[a-z\x80-\xff]+")
# Different terms a task holds before it passes their counts on.
HELD_TERMS = 400_000
# Terms whose bits are compared in one task.
BLOCK_TERMS = 1 << 14
# Pairs of counts looked at together.
CELLS = 1 << 20
SHARE = 1_000_000_000

COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])


class GroupCounts:
    """Occurrences of each term of one group, and how many documents hold it."""

    def __init__(self):
        self.occurrences: Counter[bytes] = Counter()
        self.documents: Counter[bytes] = Counter()

    def add(self, text: str | None) -> int:
        """Count the terms of a text; returns how many terms are new to the group."""
        before = len(self.documents)
        terms = TERM.findall((text or "").encode().lower())
        self.occurrences.update(terms)
        self.documents.update(set(terms))
        return len(self.documents) - before

    def rows(self, lang: str, source: str) -> pa.RecordBatch:
        """One row per term, and one without a term that tells of the group itself."""
        terms = pa.array([*self.documents, None], pa.binary()).cast(pa.string())
        counts = [pa.array([*map(of.__getitem__, self.documents), 0], pa.int64()) for of in (self.occurrences, self.documents)]
        group = [pa.array([name], pa.string()).take(pa.array(np.zeros(len(terms), np.int64))) for name in (lang, source)]
        return pa.RecordBatch.from_arrays([*group, terms, *counts], schema=COUNTS)


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the terms of a task's texts by language and source."""
    groups: dict[tuple[str, str], GroupCounts] = {}
    held = 0
    for batch in batches:
        for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text")), strict=True):
            group = groups.setdefault((lang or "", source or ""), GroupCounts())
            held += group.add(text)
            if held > HELD_TERMS:
                yield from (counts.rows(*name) for name, counts in groups.items())
                groups, held = {}, 0
    yield from (counts.rows(*name) for name, counts in groups.items())


def share(count: str, total: str, terms: str) -> Column:
    """A count's share in billionths, each term counted twice more; exact for any counts."""
    return F.expr(f"1 + CAST({SHARE} AS DECIMAL(10,0)) * CAST({count} + 2 AS DECIMAL(19,0)) div greatest({total} + 2 * {terms}, 1)")


def distance(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")


def kept_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """Terms of at least ``min_docs`` documents of their language, with their count in each source and in all.

    Each source also has one row without a term.
    """
    names = "lang string, source string, term string, n long, docs long"
    counted = docs.select("lang", "source", "text").mapInArrow(count_terms, names)
    of_term = Window.partitionBy("lang", "term")
    # Dealt by term once: the counts of each source and of the whole language need no other shuffle.
    counts = counted.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    everywhere = counts.withColumn("docs", F.sum("docs").over(of_term)).withColumn("lang_n", F.sum("n").over(of_term))
    everywhere = everywhere.withColumn("first", F.col("source") == F.min("source").over(of_term))
    return everywhere.filter((F.col("docs") >= min_docs) | F.col("term").isNull()).drop("docs")


def with_shares(kept: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``kept`` with each term's share in its source (p) and language (q), and the sources with the share of a term they lack."""
    sizes = kept.groupBy("lang", "source").agg(F.sum("n").alias("source_total"), F.count_if(F.col("first") & F.col("term").isNotNull()).alias("firsts"))
    lang = Window.partitionBy("lang")
    sizes = sizes.withColumn("lang_total", F.sum("source_total").over(lang)).withColumn("terms", F.sum("firsts").over(lang)).drop("firsts")
    sizes = sizes.checkpoint()
    sources = sizes.withColumn("n", F.lit(0)).select("lang", "source", "terms", share("n", "source_total", "terms").alias("p"))
    shares = kept.filter("term IS NOT NULL").join(small_side(sizes), ["lang", "source"])
    return shares.withColumn("p", share("n", "source_total", "terms")).withColumn("q", share("lang_n", "lang_total", "terms")), sources


def blocks(terms: str) -> Column:
    return F.expr(f"CAST(greatest(ceil({terms} / {BLOCK_TERMS}), 1) AS INT)")


def count_bitmaps(shares: DataFrame) -> DataFrame:
    """The terms of each source and count as bits: one number for every 64 terms with some of that count.

    Terms are dealt to blocks and numbered there from the most frequent on,
    so that 64 neighbours have few different counts.
    """
    terms = shares.filter("first").select("lang", "term", "lang_n", F.pmod(F.xxhash64("term"), blocks("terms")).cast("int").alias("block"))
    place = F.row_number().over(Window.partitionBy("lang", "block").orderBy(F.desc("lang_n"), "term")) - 1
    placed = shares.select("lang", "source", "term", "n", "p").join(terms.withColumn("place", place), ["lang", "term"])
    bit = F.expr("shiftleft(1L, place % 64)")
    return placed.groupBy("lang", "block", F.expr("place div 64").alias("word"), "source", "n", "p").agg(F.bit_or(bit).alias("bits"))


def add_distances(total: np.ndarray, source: np.ndarray, p: np.ndarray, bits: np.ndarray) -> None:
    """Add the distances between all sources over 64 terms to ``total``.

    Row ``i`` stands for the terms ``bits[i]`` that have the share ``p[i]`` in ``source[i]``.
    """
    # A source lacks the terms that none of its counts has.
    present = np.zeros(len(total), np.uint64)
    np.bitwise_or.at(present, source[len(total) :], bits[len(total) :])
    bits[: len(total)] = np.bitwise_or.reduce(present) & ~present
    some = np.flatnonzero(bits)
    some = some[np.argsort(source[some], kind="stable")]
    source, p, bits = source[some], p[some], bits[some]
    begins = np.flatnonzero(np.append(True, source[1:] != source[:-1]))
    step = max(1, CELLS // len(bits))
    for at in range(0, len(bits), step):
        part = slice(at, at + step)
        terms = np.bitwise_count(bits[part, None] & bits).astype(np.int64)
        apart = (p[part, None] - p) ** 2 // (p[part, None] + p)
        np.add.at(total, source[part], np.add.reduceat(terms * apart, begins, axis=1))


def compare_sources(bitmaps: pd.DataFrame) -> pd.DataFrame:
    """Distances between all sources of a language over one block of terms."""
    bitmaps = bitmaps.sort_values(["word", "source"])
    lacking = bitmaps[bitmaps.word < 0]
    names = lacking.source.to_numpy()
    total = np.zeros((len(names), len(names)), np.int64)
    present = bitmaps[bitmaps.word >= 0]
    number = pd.Index(names).get_indexer(present.source)
    p, bits = present.p.to_numpy(np.int64), present.bits.to_numpy(np.int64).view(np.uint64)
    for rows in np.split(np.arange(len(present)), np.flatnonzero(np.diff(present.word.to_numpy())) + 1):
        if len(rows):
            first = np.arange(len(names))
            add_distances(
                total, np.append(first, number[rows]), np.append(lacking.p.to_numpy(np.int64), p[rows]), np.append(np.zeros(len(names), np.uint64), bits[rows])
            )
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    return pd.DataFrame({"lang": bitmaps.lang.iloc[0], "source": names[one], "item": names[other], "value": total[one, other]})


def audit_sources(docs: DataFrame, min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """Distances between the sources of each language, and the terms each source uses most beyond the others.

    Terms are runs of letters and characters beyond ASCII, with A-Z
    lower-cased; a language keeps those of at least ``min_docs`` of its
    documents.  A term's share in a source is ``p``, and in the language
    ``q``, in billionths of all kept terms.  The distance of two shares is
    ``(p - q)² / (p + q)``, rounded down.  Rows of part ``pair`` give the sum of
    distances to every other source (item) of the language, those of part
    ``term`` the ``top_terms`` terms (items) with the greatest distance to the
    language of those the source holds more of.  ``rank`` counts from 1 for the
    greatest value, equal ones by item.

    Null languages, sources and texts are empty ones.  Every row counts,
    repeated ids included; columns other than lang, source and text are
    ignored.  Languages without kept terms have pairs of value 0, a single
    source has none, and an empty table gives an empty result.
    """
    kept = stage_table(kept_terms(docs, min_docs), "term-counts")
    shares, sources = with_shares(kept)
    lacking = sources.select(
        "lang", F.explode(F.sequence(F.lit(0), blocks("terms") - 1)).alias("block"), F.lit(-1).cast("long").alias("word"), "source", F.lit(0).cast("long").alias("n"), "p", F.lit(0).cast("long").alias("bits")
    )
    pairs = (
        count_bitmaps(shares)
        .unionByName(lacking)
        .groupBy("lang", "block")
        .applyInPandas(compare_sources, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"))
    )
    ranked = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    above = shares.filter("n > 0 AND p > q").select("lang", "source", F.col("term").alias("item"), distance("p", "q").alias("value"))
    terms = above.withColumn("rank", ranked).filter(F.col("rank") <= top_terms)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("rank", ranked).withColumn("part", F.lit("pair")).select(columns).unionByName(
        terms.withColumn("part", F.lit("term")).select(columns)
    )
