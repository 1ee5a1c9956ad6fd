"""Group documents that share most of their five-word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.words import hash_words, mix, slices, stream
from sensorlake.session import stage_table, work_dir

SHINGLE = 5
# Two documents with three quarters of their shingles in common miss each other in
# all trees of the forest once in 7,000 times; more similar ones hardly ever.
TREES = 16
SHALLOWEST, DEEPEST = 3, 6
# Shingles of the documents that one task compares with each other.
REGION_SHINGLES = 1_000_000

_MIXERS = stream(11, SHINGLE) | np.uint64(1)
_ORDERS = stream(12, TREES * DEEPEST) | np.uint64(1)
_LEVELS = [f"depth{d}" for d in range(SHALLOWEST, DEEPEST + 1)]


def shingle_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's shingles in order, with repeats, and where each text's begin.

    A text of fewer words than a shingle has one for the whole of it.
    """
    words = hash_words(texts)
    lengths = np.diff(words.bounds)
    padded = np.concatenate([words.hashes, np.zeros(SHINGLE, np.uint64)])
    total = sum((padded[k : k + len(words.hashes)] * _MIXERS[k] for k in range(SHINGLE)), np.zeros(len(words.hashes), np.uint64))
    for i in np.flatnonzero((lengths > 0) & (lengths < SHINGLE)):
        own = words.hashes[words.bounds[i] : words.bounds[i + 1]]
        total[words.bounds[i]] = (own * _MIXERS[: len(own)]).sum() + np.uint64(len(own))
    text = np.repeat(np.arange(len(lengths)), lengths)
    left = words.bounds[1:][text] - np.arange(len(text))
    first = left == lengths[text]
    total = mix(total)[(left >= SHINGLE) | first]
    counts = np.where(lengths > 0, np.maximum(lengths - SHINGLE + 1, 1), 0)
    return total, np.concatenate([[0], np.cumsum(counts)])


def signatures(docs: DataFrame) -> DataFrame:
    """The size and a 128-bit hash of each document's set of shingles, and its forest.

    In each tree a document lies under the least of its shingles by several
    orders.  ``depthN`` holds, for every tree, a hash of the first N of them:
    documents under the same prefix are neighbours.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            shingles, bounds = shingle_hashes(batch.column("text"))
            sizes, sums = [], []
            for i in range(batch.num_rows):
                own = np.unique(shingles[bounds[i] : bounds[i + 1]])
                sizes.append(len(own))
                sums.append((own.sum(), mix(own).sum()))
            some = np.flatnonzero(np.diff(bounds))
            least = np.zeros((batch.num_rows, len(_ORDERS)), np.uint64)
            for k, order in enumerate(_ORDERS if len(some) else []):
                least[some, k] = np.minimum.reduceat(shingles * order, bounds[some])
            least = least.reshape(-1, TREES, DEEPEST)
            prefix = np.broadcast_to(np.arange(TREES, dtype=np.uint64), least.shape[:2])
            levels = []
            for depth in range(DEEPEST):
                prefix = mix(prefix * np.uint64(0x9E3779B97F4A7C15) + least[:, :, depth])
                if depth + 1 >= SHALLOWEST:
                    flat = pa.array(prefix.astype(np.uint64).view(np.int64).ravel())
                    levels.append(pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, TREES, dtype=np.int32), flat))
            set_a, set_b = np.array(sums, np.uint64).reshape(-1, 2).T.copy().view(np.int64)
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(set_a), pa.array(set_b), *levels]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_a", "set_b", *_LEVELS])

    levels = ", ".join(f"{name} array<long>" for name in _LEVELS)
    return docs.select("doc_id", "text").mapInArrow(sign, f"doc_id long, n_shingles long, set_a long, set_b long, {levels}")


def regions(forest: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Groups of neighbours small enough to compare, and crowded ones: rows of region and doc_id.

    A region is what lies under a prefix of a tree.  Those too large at the
    shallowest depth are crowded, and returned whole with n_shingles.  To link
    most of their near copies cheaply, they are also cut by longer prefixes,
    and what is still too large at full depth is dealt out to several regions
    that share one document.  Regions with the same documents in several trees
    are one.
    """
    found, large, crowded = [], None, None
    for depth, level in enumerate(_LEVELS):
        if large is None:
            members = forest.select("doc_id", "n_shingles", F.explode(level).alias("prefix"))
        else:
            both = F.explode(F.arrays_zip(F.col(_LEVELS[depth - 1]).alias("above"), F.col(level).alias("prefix"))).alias("at")
            members = forest.select("doc_id", "n_shingles", both).select("doc_id", "n_shingles", "at.*")
            members = members.join(large.select(F.col("prefix").alias("above")), "above", "semi").drop("above")
        sizes = (
            members.groupBy("prefix")
            .agg(
                F.count(F.lit(1)).alias("docs"),
                F.sum("n_shingles").alias("weight"),
                F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("region"),
                F.min("doc_id").alias("shared"),
            )
            .filter("docs > 1")
            .withColumn("region", F.xxhash64("region"))
            .checkpoint()
        )
        fits = F.col("weight") <= REGION_SHINGLES
        found.append(members.join(sizes.filter(fits), "prefix").select("region", "doc_id"))
        large = sizes.filter(~fits)
        if large.isEmpty():
            break
        if crowded is None:
            crowded = members.join(large, "prefix").select("region", "doc_id", "n_shingles").distinct()
    else:
        parts = F.ceil(F.col("weight") / REGION_SHINGLES)
        part = F.pmod(F.xxhash64("doc_id", "region"), parts)
        found.append(members.join(large, "prefix").select(F.xxhash64("region", part).alias("region"), "doc_id"))
        every = large.select("region", F.col("shared").alias("doc_id"), F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"))
        found.append(every.select(F.xxhash64("region", "part").alias("region"), "doc_id"))
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result.distinct(), crowded


def unlinked_neighbours(crowded: DataFrame, least: DataFrame) -> DataFrame:
    """Regions in which all neighbours meet that ``least`` does not link yet: region, doc_id and known.

    ``known`` is the smallest document that links reach so far.  A crowded
    region is cut into blocks of half a region, and every two blocks are
    compared, unless both hold parts of the same linked group.  A crowd of
    copies that are all linked takes no comparison.
    """
    half = REGION_SHINGLES / 2
    reached = least.select(F.col("node").alias("doc_id"), F.col("least").alias("known"))
    members = crowded.join(reached, "doc_id", "left").withColumn("known", F.coalesce("known", "doc_id")).checkpoint()
    groups = members.groupBy("region", "known").agg(F.sum("n_shingles").alias("weight")).checkpoint()
    is_large = F.col("weight") > half
    large = groups.filter(is_large).select("region", "known", F.col("known").alias("own"), F.ceil(F.col("weight") / half).alias("own_parts"))
    mixed = groups.groupBy("region").agg(F.count(F.lit(1)).alias("groups"), F.ceil(F.sum(F.when(~is_large, F.col("weight"))) / half).alias("parts"))
    part = F.when(F.col("own").isNull(), F.pmod(F.xxhash64("known"), "parts")).otherwise(F.pmod(F.xxhash64("doc_id"), "own_parts"))
    placed = (
        members.join(F.broadcast(mixed.filter("groups > 1")), "region")
        .join(F.broadcast(large), ["region", "known"], "left")
        .select("region", "doc_id", "known", "own", F.xxhash64("own", part).alias("block"))
        .checkpoint()
    )
    blocks = placed.select("region", "block", "own").distinct()
    others = blocks.select("region", F.col("block").alias("other"), F.col("own").alias("other_own"))
    pairs = blocks.join(others, "region").filter("block <= other and (own is null or other_own is null or own <> other_own)")
    meetings = pairs.select(
        "region", F.xxhash64("region", "block", "other").alias("meeting"), F.explode(F.array_distinct(F.array("block", "other"))).alias("block")
    )
    return placed.join(meetings, ["region", "block"]).select(F.col("meeting").alias("region"), "doc_id", "known")


def linked_groups(sets: list[np.ndarray], percent: int, known: np.ndarray) -> list[list[int]]:
    """Groups of two or more sets that chains of links hold together.

    Sets are linked if they share ``percent`` of their union, or have the same
    ``known`` group.  From each set of a group, only those not yet in a group
    are compared, so that a thousand copies take few comparisons each and no
    pairs are kept.
    """
    sizes = np.array([len(s) for s in sets])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    in_first = np.zeros(int(flat.max()) + 1, bool)
    left, left_flat = np.arange(len(sets)), flat
    groups = []
    while len(left):
        same = known[left] == known[left[0]]
        group, at = left[same].tolist(), 0
        left_flat, left = left_flat[np.repeat(~same, sizes[left])], left[~same]
        while at < len(group) and len(left):
            own = flat[bounds[group[at]] : bounds[group[at] + 1]]
            in_first[own] = True
            starts = np.cumsum(sizes[left]) - sizes[left]
            shared = np.add.reduceat(in_first[left_flat], starts, dtype=np.int64)
            in_first[own] = False
            near = 100 * shared >= percent * (len(own) + sizes[left] - shared)
            if near.any():
                near = np.isin(known[left], known[left[near]])
                group += left[near].tolist()
                left_flat, left = left_flat[np.repeat(~near, sizes[left])], left[~near]
            at += 1
        if len(group) > 1:
            groups.append(group)
    return groups


def least_reachable(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (a, b) can reach: rows of node and least."""
    edges = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    least = edges.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("least")).checkpoint()
    total = None
    while (now := least.agg(F.sum(F.col("least").cast("decimal(38,0)"))).first()[0]) != total:
        total = now
        near = edges.join(least.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("least").alias("near"))
        least = least.join(near, "node").select("node", F.least("least", "near").alias("least"))
        # What the smallest node so far can reach is reached too.
        jump = least.select(F.col("node").alias("least"), F.col("least").alias("further"))
        least = least.join(jump, "least").select("node", "further").withColumnRenamed("further", "least").checkpoint()
    return least


def group_near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Components of documents linked by ``percent`` or more of common shingles.

    Words are separated by white space and compared without regard to the case
    of A-Z.  A document's set holds its distinct runs of five words, or all of
    its words as one run if there are fewer.  Equal sets are one document to
    the forest, which proposes candidates; links are confirmed on full sets.

    Returns for every row doc_id, n_shingles, component_id (the smallest doc_id
    that links reach, itself included) and kept (whether that is its own).  Null
    and empty texts link with nothing, nor do rows without an id, whose
    component is null and which are kept.
    """
    work_dir(docs.sparkSession)
    signed = stage_table(signatures(docs), "shingle-forest")
    usable = signed.filter("n_shingles > 0 and doc_id is not null")
    classes = usable.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("doc_id"))
    forest = usable.join(classes.select("doc_id", "set_a", "set_b"), ["doc_id", "set_a", "set_b"], "semi")
    near, crowded = regions(forest)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            shingles, bounds = shingle_hashes(batch.column("text"))
            sets = [np.unique(shingles[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], ["doc_id", "shingles"])

    def link(region: pa.Table) -> pa.Table:
        known = region.column("known").to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in region.column("shingles").to_pylist()]
        a, b = [], []
        for group in linked_groups(sets, percent, known):
            linked = np.unique(known[group]).tolist()
            a += linked
            b += linked[:1] * len(linked)
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    def links(members: DataFrame) -> DataFrame:
        members = members.checkpoint()
        compared = docs.select("doc_id", "text").join(members.select("doc_id").distinct(), "doc_id", "semi")
        sets = compared.mapInArrow(gather, "doc_id long, shingles binary")
        return members.join(sets, "doc_id").groupBy("region").applyInArrow(link, "a long, b long").filter("a <> b")

    least = least_reachable(links(near.withColumn("known", F.col("doc_id"))))
    if crowded is not None:
        # Links between groups carry every document on to the smallest of the joined groups.
        further = links(unlinked_neighbours(crowded, least))
        least = least_reachable(further.unionByName(least.filter("node <> least").select(F.col("node").alias("a"), F.col("least").alias("b"))))
    of_class = classes.join(least.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "set_a", "set_b", F.coalesce("least", "doc_id").alias("class_component")
    )
    own = F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.col("set_a")).alias("set_a")
    component = F.coalesce("class_component", "doc_id")
    return (
        signed.select("doc_id", "n_shingles", own, "set_b")
        .join(of_class, ["set_a", "set_b"], "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
    )
