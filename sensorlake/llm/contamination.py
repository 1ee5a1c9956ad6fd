"""Find where training documents contain passages of test items."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.words import Separators, hash_words, mix, slices
from sensorlake.session import stage_table

# Words are runs of 0-9, a-z (in either case) and all characters beyond ASCII.
ALPHANUMERIC = Separators(bytes(b for b in range(128) if not chr(b).isalnum()))

# Text of test items that is sent to every task at once; more is searched in turns.
ITEM_BYTES = 16 << 20
# Text of the documents that one row of the index covers.
INDEX_BYTES = 2 << 20
# Places that are compared with an item's words at once.
PROPOSALS = 1 << 20

INDEX = "doc_ids array<long>, bounds binary, terms binary, term_ends binary, positions binary"
SPANS = "array<struct<item_id:string,start:long,end:long,exact:boolean>>"
MATCHES = f"index_row long, place long, doc_id long, n_words long, spans {SPANS}"


def index_documents(docs: DataFrame) -> DataFrame:
    """A positional inverted index of ``docs``, each row covering some whole documents.

    ``terms`` holds the sorted hashes of the words in these documents, and
    ``positions`` the places of each term in turn, up to its ``term_ends``.
    Documents follow each other at the places in ``bounds``.  ``index_row``
    tells the rows apart, as ids may be missing or repeated.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=INDEX_BYTES):
            words = hash_words(batch.column("text"), ALPHANUMERIC)
            order = np.argsort(words.hashes, kind="stable")
            terms = words.hashes[order]
            new = np.flatnonzero(np.diff(terms, prepend=terms[:1] + np.uint64(1)) != 0)
            ends = np.append(new[1:], len(terms)) if len(terms) else new
            parts = (words.bounds.astype(np.int64), terms[new], ends.astype(np.int64), order.astype(np.int32))
            ids = pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, *(pa.array([p.tobytes()], pa.binary()) for p in parts)], INDEX_NAMES)

    return docs.select("doc_id", "text").mapInArrow(build, INDEX).withColumn("index_row", F.monotonically_increasing_id())


INDEX_NAMES = ["doc_ids", "bounds", "terms", "term_ends", "positions"]


class Passages:
    """Runs of ``size`` words of the test items; a shorter item is one run."""

    def __init__(self, item_ids: list[str], texts: pa.Array, size: int):
        words = hash_words(texts, ALPHANUMERIC)
        self.terms, at = np.unique(words.hashes, return_inverse=True)
        lengths = np.diff(words.bounds)
        runs = np.where(lengths > 0, np.maximum(lengths - size + 1, 1), 0)
        self.item = np.repeat(np.arange(len(lengths)), runs)
        self.item_ids = item_ids
        first = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs) + words.bounds[:-1][self.item]
        self.length = np.minimum(lengths, size)[self.item]
        place = np.minimum(np.arange(size), self.length[:, None] - 1)
        #: The terms of each run; a short run repeats its last one.
        self.words = at[first[:, None] + place] if len(at) else np.zeros((0, size), np.int64)
        self.place = place
        # Equal runs of an item occur in the same places, so one of them is enough.
        key = mix(self.item.astype(np.uint64))
        for k in range(size if len(at) else 0):
            key = mix(key + self.words[:, k].astype(np.uint64))
        distinct = np.unique(key, return_index=True)[1]
        self.item, self.length, self.words, self.place = (x[distinct] for x in (self.item, self.length, self.words, self.place))

    def occurrences(self, terms: np.ndarray, ends: np.ndarray, positions: np.ndarray, slop: int) -> tuple[np.ndarray, ...]:
        """Run, first position and exactness of each occurrence, by intersecting postings.

        The places of a run's rarest term propose where it may begin.  Each
        further term, rarest first, keeps the proposals that have the term at
        its distance from there, or up to ``slop`` places off.
        """
        if not len(terms) or not len(self.terms):
            return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, bool),)
        at = np.minimum(np.searchsorted(terms, self.terms), len(terms) - 1)
        count = np.where(terms[at] == self.terms, np.diff(ends, prepend=0)[at], 0)
        run = np.flatnonzero((count[self.words] > 0).all(1))
        order = np.argsort(count[self.words[run]], axis=1, kind="stable")
        by_rarity = np.take_along_axis(self.words[run], order, 1)
        distance = np.take_along_axis(self.place[run], order, 1)

        begin = (ends - np.diff(ends, prepend=0))[at]
        # Postings of all terms as one sorted list of (term, position).
        span = np.int64(len(positions) + 1)
        postings = np.repeat(np.arange(len(terms)), np.diff(ends, prepend=0)) * span + positions

        def follow(part: slice) -> tuple[np.ndarray, ...]:
            counts = count[by_rarity[part, 0]]
            row = np.repeat(np.arange(len(run))[part], counts)
            nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            start = positions[begin[by_rarity[row, 0]] + nth] - distance[row, 0]
            exact = np.ones(len(row), bool)
            for k in range(1, self.words.shape[1]):
                wanted = at[by_rarity[row, k]] * span + start + distance[row, k]
                after = np.searchsorted(postings, wanted)
                off = np.minimum(
                    np.abs(postings[np.minimum(after, len(postings) - 1)] - wanted),
                    np.abs(postings[np.maximum(after - 1, 0)] - wanted),
                )
                near = (off <= slop) & (start >= 0)
                row, start, exact = row[near], start[near], (exact & (off == 0))[near]
            return run[row], start, exact

        # Runs of frequent words propose many places, so they are followed a block at a time.
        proposed, blocks, done = np.cumsum(count[by_rarity[:, 0]]), [], 0
        while done < len(run):
            before = proposed[done - 1] if done else 0
            to = max(done + 1, int(np.searchsorted(proposed, before + PROPOSALS, "right")))
            blocks.append(follow(slice(done, to)))
            done = to
        return tuple(np.concatenate(part) for part in zip(*blocks, strict=True)) if blocks else follow(slice(0, 0))


def joined_spans(doc: np.ndarray, item: np.ndarray, start: np.ndarray, end: np.ndarray, exact: np.ndarray) -> Iterator[tuple]:
    """Join overlapping passages of an item in a document; all passages of an item have the same length."""
    order = np.lexsort((start, exact, item, doc))
    doc, item, start, end, exact = (x[order] for x in (doc, item, start, end, exact))
    apart = np.ones(len(doc), bool)
    apart[1:] = (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (exact[1:] != exact[:-1]) | (start[1:] > end[:-1])
    first = np.flatnonzero(apart)
    last = np.append(first[1:], len(doc))[: len(first)] - 1
    return zip(*(x.tolist() for x in (doc[first], item[first], start[first], end[last], exact[first])), strict=True)


def find_passages(index: DataFrame, items: DataFrame, size: int = 10, slop: int = 0) -> DataFrame:
    """Where the indexed documents contain ``size`` consecutive words of a test item.

    Words are runs of digits, letters a-z without regard to case, and
    characters beyond ASCII.  An item with fewer words must occur whole; one
    without words never occurs, nor does an item without an id.  With ``slop``,
    passages whose words are each up to so many places off are found too, and
    are not ``exact``.

    Returns a row for every document, also empty or null ones: doc_id, n_words,
    and the spans of words (start to end, end excluded) that belong to an item,
    where overlapping passages of an item are one span.  Rows that repeat an id,
    or have none, are searched each by itself.  Columns other than the ids and
    the text are ignored.
    """
    items = items.filter("item_id is not null and text is not null").select(F.col("item_id").cast("string").alias("item_id"), "text")
    turns = 1 + int(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES
    found = None
    for turn in range(turns):
        part = items.filter(F.pmod(F.xxhash64("text"), F.lit(turns)) == turn).toArrow()
        spans = _search(index, part, size, slop)
        found = spans if found is None else found.unionByName(spans)
    if turns > 1:
        every = F.flatten(F.collect_list("spans")).alias("spans")
        found = found.groupBy("index_row", "place").agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), every)
    return found.select("doc_id", "n_words", "spans")


def _search(index: DataFrame, items: pa.Table, size: int, slop: int) -> DataFrame:
    item_ids, texts = items.column("item_id").to_pylist(), items.column("text").combine_chunks()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = Passages(item_ids, texts, size)
        for batch in batches:
            for doc_ids, *parts, index_row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                kinds = (np.int64, np.uint64, np.int64, np.int32)
                bounds, terms, ends, positions = (np.frombuffer(p, k) for p, k in zip(parts, kinds, strict=True))
                run, start, exact = passages.occurrences(terms, ends, positions.astype(np.int64), slop)
                end = start + passages.length[run]
                doc = np.searchsorted(bounds, start, "right") - 1
                inside = (start >= 0) & (end <= bounds[np.minimum(doc + 1, len(bounds) - 1)])
                doc, item, start, end, exact = (x[inside] for x in (doc, passages.item[run], start, end, exact))
                spans: list[list[dict]] = [[] for _ in doc_ids]
                for d, i, s, e, x in joined_spans(doc, item, start - bounds[doc], end - bounds[doc], exact):
                    spans[d].append({"item_id": item_ids[i], "start": s, "end": e, "exact": x})
                kind = pa.list_(pa.struct([("item_id", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("exact", pa.bool_())]))
                keys = [pa.array(np.full(len(doc_ids), index_row, np.int64)), pa.array(np.arange(len(doc_ids)))]
                columns = [*keys, pa.array(doc_ids, pa.int64()), pa.array(np.diff(bounds)), pa.array(spans, kind)]
                yield pa.RecordBatch.from_arrays(columns, ["index_row", "place", "doc_id", "n_words", "spans"])

    return index.mapInArrow(search, MATCHES)


def contaminated_documents(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """Per document: its words, how many belong to exact passages of test items, and these items.

    Returns doc_id, n_words, n_hit (each word once, whatever the number of
    passages over it), item_ids (distinct, in the order of their text) and
    contaminated.
    """
    matches = find_passages(stage_table(index_documents(docs), "word-index"), items, size)
    exact = F.array_sort(F.transform(F.filter("spans", lambda s: s.exact), lambda s: F.struct(s.start.alias("start"), s.end.alias("end"))))
    begin = F.struct(F.lit(0).cast("long").alias("to"), F.lit(0).cast("long").alias("hit"))
    covered = F.aggregate(
        exact,
        begin,
        lambda done, s: F.struct(
            F.greatest(done.to, s.end).alias("to"),
            (done.hit + F.greatest(F.lit(0), s.end - F.greatest(done.to, s.start))).alias("hit"),
        ),
        lambda done: done.hit,
    )
    items_hit = F.array_sort(F.array_distinct(F.transform(F.filter("spans", lambda s: s.exact), lambda s: s.item_id)))
    return matches.select("doc_id", "n_words", covered.alias("n_hit"), items_hit.alias("item_ids")).withColumn("contaminated", F.col("n_hit") > 0)
