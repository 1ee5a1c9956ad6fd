"""Approximate search for the vectors with the largest inner products."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.session import work_dir

# Random directions on which vectors are projected.
PROJECTIONS = 96
# A vector collides with a query on a projection where both lie in one window.  It is
# verified once that happens on this share of projections; windows grow until this
# share of the vectors has been.
COLLISIONS, VERIFIED = 0.45, 0.15
# Half the width of the first windows, for vectors of length one, and their growth.
FIRST_WINDOW, GROWTH = 0.5, 1.3
# Vectors that one index holds, and queries that every task gets at once.
INDEX_VECTORS, QUERIES_AT_ONCE = 50_000, 20_000


class ProjectionIndex:
    """Vectors sorted by each of their projections.

    A vector and a query of fixed length are the nearer the larger their inner
    product, once every vector is lengthened to that of the longest by one more
    component, which is zero in queries.
    """

    def __init__(self, vectors: np.ndarray, longest: float):
        self.vectors = vectors
        rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(1), 0))
        self.directions = np.random.default_rng(7).standard_normal((vectors.shape[1] + 1, PROJECTIONS))
        places = vectors @ self.directions[:-1] + rest[:, None] * self.directions[-1]
        order = np.argsort(places, axis=0, kind="stable")
        self.places = np.take_along_axis(places, order, 0).T.copy()
        #: Where each vector stands in the order of each projection.
        self.ranks = np.empty(self.places.shape, np.min_scalar_type(len(vectors)))
        np.put_along_axis(self.ranks, order.T, np.arange(len(vectors), dtype=self.ranks.dtype)[None], 1)
        self.longest = longest

    def candidates(self, queries: np.ndarray, at_least: int) -> Iterator[tuple[int, np.ndarray]]:
        """For each query, the vectors that collide with it often enough.

        Windows around the query's projections grow until there are
        ``at_least`` such vectors; one so wide that it holds all ends it.
        """
        n, needed = len(self.vectors), COLLISIONS * PROJECTIONS
        # Queries get the vectors' common length.
        at = queries * (self.longest / np.linalg.norm(queries, axis=1, keepdims=True)) @ self.directions[:-1]
        left, half = np.arange(len(queries)), FIRST_WINDOW * self.longest
        while len(left):
            hits = np.zeros((len(left), n), np.uint8)
            for places, ranks, x in zip(self.places, self.ranks, at[left].T, strict=True):
                low, high = (np.searchsorted(places, x + side).astype(ranks.dtype)[:, None] for side in (-half, half))
                # Ranks below the window wrap around and are large.
                hits += ranks - low < high - low
            enough = hits >= needed
            done = enough.sum(1) >= min(at_least, n)
            for row in np.flatnonzero(done):
                yield int(left[row]), np.flatnonzero(enough[row])
            left, half = left[~done], half * GROWTH


def nearest_of(index: ProjectionIndex, ids: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, int, float]]:
    """The verified best ``k`` of one index for each query, with ties to the smaller id."""
    together = max(1, (1 << 18) // len(ids))
    for i in range(0, len(queries), together):
        for row, found in index.candidates(queries[i : i + together], max(4 * k, int(VERIFIED * len(ids)))):
            query_id, query = query_ids[i + row], queries[i + row]
            found = found[ids[found] != query_id]
            if len(found) > k:
                # Equal vectors may differ in the last digits here; the sums below do not.
                rough = index.vectors[found] @ query
                found = found[rough >= np.partition(rough, -k)[-k] - 1e-9 * index.longest * np.linalg.norm(query)]
            exact = (index.vectors[found] * query).sum(1)
            for j in np.lexsort((ids[found], -exact))[:k]:
                yield int(query_id), int(ids[found[j]]), float(exact[j])


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding of the rows that can be compared.

    Left out are null ids and vectors that are null, zero, or hold null or
    non-finite components, and vectors of another length than most.
    """
    value = F.transform("embedding", lambda x: x.cast("double"))
    finite = lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    rows = vectors.select("vec_id", value.alias("embedding")).filter("vec_id is not null and size(embedding) > 0")
    rows = rows.filter(F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0))
    sizes = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.filter(F.size("embedding") == (sizes.size if sizes else 0))


def search_nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """For every query, the ``k`` vectors found with the largest inner products.

    Both tables have vec_id and embedding.  Vectors with the query's own id are
    not candidates.  Each task indexes its vectors and verifies, per query,
    those that collide with it on many projections; the best of all tasks
    remain.  Queries go to the tasks in turns, so that any number will do.

    Returns query_id, rank (from 1), vec_id and score, the inner product of the
    original vectors in double precision; ties go to the smaller vec_id.  A row
    repeated with one id can be found as often.  If there are fewer than ``k``
    candidates, all are returned.
    """
    work_dir(vectors.sparkSession)
    rows, queries = usable_vectors(vectors), usable_vectors(queries)
    longest = rows.agg(F.max(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x))).first()[0]
    turns = 1 + queries.count() // QUERIES_AT_ONCE
    best = None
    for turn in range(turns):
        part = queries.filter(F.pmod(F.xxhash64("vec_id"), F.lit(turns)) == turn).toArrow()
        found = rows.mapInArrow(_searcher(part, float(longest or 0) ** 0.5, k), "query_id long, vec_id long, score double")
        best = found if best is None else best.unionByName(found)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def matrix_of(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _searcher(queries: pa.Table, longest: float, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def answers() -> pa.RecordBatch:
            table = pa.Table.from_batches(held)
            held.clear()
            index = ProjectionIndex(matrix_of(table.column("embedding"), len(table)), longest)
            ids = table.column("vec_id").to_numpy()
            asked = queries.column("vec_id").to_numpy(), matrix_of(queries.column("embedding"), len(queries))
            found = list(nearest_of(index, ids, *asked, k))
            query_id, vec_id, score = zip(*found, strict=True) if found else ((), (), ())
            columns = [pa.array(query_id, pa.int64()), pa.array(vec_id, pa.int64()), pa.array(score, pa.float64())]
            return pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

        for batch in batches:
            if batch.num_rows and len(queries):
                held.append(batch)
            if sum(b.num_rows for b in held) >= INDEX_VECTORS:
                yield answers()
        if held:
            yield answers()

    return search
