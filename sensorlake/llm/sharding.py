"""Deal documents out to shards of nearly equal bytes, keeping equal texts together."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Equal texts share a cell.  The cells' sizes are all that the driver sees.
CELLS = 1 << 16
# Rows of one shard are numbered in so many separate parts.
SLOT_PARTS = 2048
ROW_BYTES = 16


def cut(sizes: np.ndarray, shards: int) -> list[int]:
    """Where to cut ordered groups into contiguous shards: the first group of each.

    The largest shard is as small as any such cut allows: capacities are
    searched by halving, and each is checked by filling shards greedily.
    """
    ends = np.cumsum(sizes)

    def fill(capacity: int) -> list[int]:
        firsts, at, done = [], 0, 0
        while at < len(sizes) and len(firsts) <= shards:
            firsts.append(at)
            at = int(np.searchsorted(ends, done + capacity, "right"))
            done = int(ends[at - 1])
        return firsts

    total = int(sizes.sum())
    low, high = max(int(sizes.max(initial=0)), -(-total // shards)), total
    while low < high:
        middle = (low + high) // 2
        if len(fill(middle)) <= shards:
            high = middle
        else:
            low = middle + 1
    return fill(low)


def set_apart(sizes: dict[int, int], shards: int) -> list[int]:
    """The cells that outweigh a fair share of what is left, largest first."""
    apart, total = [], sum(sizes.values())
    for size, cell in sorted(((size, cell) for cell, size in sizes.items()), reverse=True):
        if len(apart) == shards - 1 or size * (shards - len(apart)) <= total:
            break
        apart.append(cell)
        total -= size
    return apart


def shard_documents(docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Give every document a shard and a gapless slot within it.

    A document weighs the UTF-8 bytes of its text plus 16.  Equal texts stay in
    one shard, so a text whose copies outweigh a fair share fills a shard of
    its own.  Null texts are equal and weigh 16.  Rows with equal or null ids
    are kept and get slots of their own.  Other columns are ignored.  Returns
    doc_id, size, text_crc32 (null texts: that of no bytes), shard, slot.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(
        F.col(id_column).alias("doc_id"),
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(CELLS)).cast("int").alias("cell"),
    )
    sizes = {r.cell: r.size for r in rows.groupBy("cell").agg(F.sum("size").alias("size")).collect()}
    apart = set_apart(sizes, shards)
    cells = sorted(sizes.keys() - set(apart))
    firsts = cut(np.array([sizes[c] for c in cells], np.int64), shards - len(apart))
    run = sum(((F.col("cell") >= cells[i]).cast("int") for i in firsts[1:]), F.lit(len(apart)))
    alone = [F.when(F.col("cell") == c, i) for i, c in enumerate(apart)]
    rows = rows.withColumn("shard", F.coalesce(*alone, run)).drop("cell")

    # Slots: the rows before this part of the shard, then the order within the part.
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(SLOT_PARTS)))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        rows.groupBy("shard", "part")
        .count()
        .select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    )
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id"))
    return (
        rows.withColumn("within", within)
        .join(parts, ["shard", "part"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("within") - 1).alias("slot"))
    )
