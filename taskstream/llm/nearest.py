"""Exact top-k search by inner product: a Voronoi join of queries and data.

Queries are grouped by their nearest pivot. From summaries alone (the radius of each group of
queries, and the data vectors next to each pivot) follows a score that every query of a group is
sure to reach k times. A data vector is sent only to the groups in which it could do better, and
each group is solved by itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from taskstream.llm.sampling import place
from taskstream.workspace import stage

PIVOTS = 16
BLOCK_VECTORS = 512
BLOCK_SCHEMA = "cell int, ids binary, vectors binary"


def vectors_of(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def nearest_pivot(vectors: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The closest pivot of each vector and the distance to it."""
    square = (vectors**2).sum(axis=1)[:, None] - 2 * vectors @ pivots.T + (pivots**2).sum(axis=1)
    cell = square.argmin(axis=1)
    return cell, np.linalg.norm(vectors - pivots[cell], axis=1)


def summaries(rows: DataFrame, pivots: np.ndarray, closest: int) -> tuple[np.ndarray, np.ndarray]:
    """The radius of each pivot's cell, and up to ``closest`` vectors next to each pivot."""
    size = pivots.shape[1]

    def run(batches):
        radius, kept, near = np.full(len(pivots), -1.0), np.zeros((0, size)), (np.zeros(0, int), np.zeros(0))
        for batch in batches:
            vectors = vectors_of(batch, size)
            cell, distance = nearest_pivot(vectors, pivots)
            np.maximum.at(radius, cell, distance)
            kept, cell, distance = np.vstack([kept, vectors]), np.append(near[0], cell), np.append(near[1], distance)
            order = np.lexsort((distance, cell))
            place_in_cell = np.arange(len(order)) - np.searchsorted(cell[order], cell[order])
            order = order[place_in_cell < closest]
            kept, near = kept[order], (cell[order], distance[order])
        yield pa.RecordBatch.from_arrays(
            [pa.array(near[0], pa.int32()), pa.array(near[1]), pa.array(radius[near[0]]), pa.array(list(kept), pa.list_(pa.float64()))],
            ["cell", "distance", "radius", "vector"],
        )

    found = rows.select("vector").mapInArrow(run, "cell int, distance double, radius double, vector array<double>")
    by_cell = Window.partitionBy("cell")
    found = found.withColumn("rank", F.row_number().over(by_cell.orderBy("distance", "vector")))
    radii = np.full(len(pivots), -1.0)
    for r in found.groupBy("cell").agg(F.max("radius").alias("radius")).collect():
        radii[r.cell] = r.radius
    near = [r.vector for r in found.where(F.col("rank") <= closest).select("vector").collect()]
    return radii, np.array(near, np.float64).reshape(-1, size)


def blocks(rows: DataFrame, size: int, cells_of) -> DataFrame:
    """Vectors in blocks, each for one group; ``cells_of`` says for each vector to which groups it goes."""

    def run(batches):
        waiting: dict[int, list] = {}

        def block(cell: int):
            ids, vectors = (np.concatenate(x) for x in zip(*waiting.pop(cell), strict=True))
            for i in range(0, len(ids), BLOCK_VECTORS):
                part = ids[i : i + BLOCK_VECTORS], vectors[i : i + BLOCK_VECTORS]
                columns = [pa.array([cell], pa.int32()), *(pa.array([x.tobytes()], pa.binary()) for x in part)]
                yield pa.RecordBatch.from_arrays(columns, ["cell", "ids", "vectors"])

        for batch in batches:
            ids, vectors = batch.column("id").to_numpy(), vectors_of(batch, size)
            for cell, chosen in enumerate(cells_of(vectors).T):
                if chosen.any():
                    waiting.setdefault(cell, []).append((ids[chosen], vectors[chosen]))
                    if sum(len(x[0]) for x in waiting[cell]) >= BLOCK_VECTORS:
                        yield from block(cell)
        for cell in list(waiting):
            yield from block(cell)

    return rows.select("id", "vector").mapInArrow(run, BLOCK_SCHEMA)


class Best:
    """The k best candidates so far of each query in a block."""

    def __init__(self, ids: np.ndarray, k: int):
        self.ids, self.k = ids, k
        self.query, self.found, self.score = np.zeros(0, int), np.zeros(0, np.int64), np.zeros(0)
        self.least = np.full(len(ids), -np.inf)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        query, at = np.nonzero((scores >= self.least[:, None]) & (self.ids[:, None] != ids))
        if not len(query):
            return
        score = np.append(self.score, scores[query, at])
        query, found = np.append(self.query, query), np.append(self.found, ids[at])
        order = np.lexsort((found, -score, query))
        rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        full = order[rank == self.k - 1]
        self.least[query[full]] = score[full]
        order = order[rank < self.k]
        self.query, self.found, self.score = query[order], found[order], score[order]


def top_k(data: DataFrame, queries: DataFrame, k: int, id_col: str, vector_col: str, pivots: int = PIVOTS) -> DataFrame:
    """Each query's ``k`` rows of ``data`` with the highest inner product, or all if there are fewer.

    Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score`` (double, exact for integers of
    ordinary size). Ties go to the smaller id, and a row is no answer to the query with its own id.
    Vectors that are null, empty, hold a null or a value that isn't finite, or differ in length from
    most of the data take no part, nor do rows without an id. Rows that repeat an id are answers of
    their own; repeated queries are answered together. Other columns are ignored.

    No more than ``pivots`` vectors and k + 1 data vectors around each reach the driver. Groups are
    joined in blocks of 512 vectors, so one with very many members is spread over many tasks.
    """
    spark = data.sparkSession

    def valid(df: DataFrame) -> DataFrame:
        df = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        return df.where(F.col("id").isNotNull() & (F.size("vector") > 0) & finite)

    data, queries = valid(data), valid(queries)
    size = data.agg(F.mode(F.size("vector"), True)).first()[0] or 0
    data, queries = data.where(F.size("vector") == size), queries.where(F.size("vector") == size)
    chosen = queries.orderBy(place("id"), "id").limit(pivots).collect()
    if not chosen:
        return spark.createDataFrame([], "query_id long, rank int, id long, score double")
    centres = np.unique(np.array([r.vector for r in chosen]), axis=0)

    radii, _ = summaries(queries, centres, 1)
    _, near = summaries(data, centres, k + 1)
    sure = near @ centres.T - np.linalg.norm(near, axis=1)[:, None] * radii
    # One of the vectors may be the query itself, so k + 1 of them make k answers sure.
    reached = np.sort(sure, axis=0)[-k - 1] if len(near) > k else np.full(len(centres), -np.inf)
    reached = np.where(radii < 0, np.inf, reached - 1e-6 * np.abs(reached) - 1e-6)  # no queries: nothing to send

    def own_group(vectors: np.ndarray) -> np.ndarray:
        return nearest_pivot(vectors, centres)[0][:, None] == np.arange(len(centres))

    def useful_groups(vectors: np.ndarray) -> np.ndarray:
        return vectors @ centres.T + np.linalg.norm(vectors, axis=1)[:, None] * np.maximum(radii, 0) >= reached

    def solve(batches):
        best: dict[bytes, Best] = {}
        for batch in batches:
            for query_ids, query_vectors, ids, vectors in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                own = best.setdefault(query_ids, Best(np.frombuffer(query_ids, np.int64), k))
                left, right = (np.frombuffer(x).reshape(-1, size) for x in (query_vectors, vectors))
                own.add(np.frombuffer(ids, np.int64), left @ right.T)
        for own in best.values():
            columns = [own.ids[own.query], own.found, own.score]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "id", "score"])

    asked = stage(blocks(queries.dropDuplicates(["id"]), size, own_group), spark, "query-blocks")
    asked = asked.select("cell", F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"))
    pairs = blocks(data, size, useful_groups).join(asked, "cell").select("query_ids", "query_vectors", "ids", "vectors")
    answers = pairs.mapInArrow(solve, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return answers.select("query_id", F.row_number().over(order).alias("rank"), "id", "score").where(F.col("rank") <= k)
