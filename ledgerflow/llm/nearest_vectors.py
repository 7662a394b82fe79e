"""Nearest vectors by inner product, as a join of matrix blocks.

Queries and vectors are cut into blocks, and every pair of blocks is one tile.
A tile multiplies vectors rounded to int8 and bounds the error of each product
by the norms of what rounding left over.  Only pairs whose upper bound reaches
the query's best scores so far are computed again from the original vectors, in
double precision, and kept in a heap per query.  The heaps of a query's tiles
are merged at the end, so the result is exact.

Vectors that are null, empty, zero, or hold null, infinite or NaN components
take no part, nor do rows without an id.  Only vectors of equal length are
compared.  Rows with the query's own id are not its neighbours.  A repeated
row is a neighbour as often as it occurs, but its id is a query once, with the
smallest of its vectors.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappush, heappushpop

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.staging import stage

# Bytes of one tile's queries, which it holds in memory, and of its vectors, which stream by.
QUERY_BYTES = 16 << 20
VECTOR_BYTES = 256 << 20
# Smaller blocks of vectors are made for the sake of more tasks, down to so many bytes.
LEAST_BYTES = 1 << 20
# Queries and vectors multiplied at once.
STEP = 1024

FOUND_SCHEMA = "query_id long, vec_id long, score double"


class Rounded:
    """Vectors, their int8 form (held as floats for fast products) and norms."""

    def __init__(self, vectors: np.ndarray):
        wide = vectors.astype(np.float64)
        self.scale = np.abs(wide).max(axis=1) / 127
        self.int8 = np.rint(wide / self.scale[:, None]).astype(np.float32)
        near = self.int8 * self.scale[:, None]
        self.norm = np.linalg.norm(wide, axis=1)
        self.near_norm = np.linalg.norm(near, axis=1)
        # What rounding left over, and room for rounding errors of the product itself.
        self.rest = np.linalg.norm(wide - near, axis=1) + self.norm * vectors.shape[1] * 2.0**-22


class Tile:
    """The best neighbours of one block of queries among the vectors it has seen."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.rounded = [Rounded(vectors[i : i + STEP]) for i in range(0, len(ids), STEP)]
        self.heaps: list[list] = [[] for _ in ids]
        self.worst = np.full(len(ids), -np.inf)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        others = Rounded(vectors)
        copies = np.unique(ids, return_counts=True)[1].max()
        for number, queries in enumerate(self.rounded):
            begin = number * STEP
            worst = self.worst[begin : begin + STEP]
            product = (queries.int8 @ others.int8.T).astype(np.float64)
            product *= queries.scale[:, None]
            product *= others.scale
            error = np.outer(queries.rest, others.norm) + np.outer(queries.near_norm, others.rest)
            enough = self.k + copies  # the query's own rows may be among them
            if len(ids) >= enough and np.isneginf(worst).any():
                worst = np.maximum(worst, np.partition(product - error, -enough, axis=1)[:, -enough])
            rows, columns = np.nonzero(product + error >= worst[:, None])
            for i in range(0, len(rows), 1 << 16):
                self._keep(begin + rows[i : i + (1 << 16)], ids, vectors, columns[i : i + (1 << 16)])

    def _keep(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray, columns: np.ndarray) -> None:
        scores = (self.vectors[rows].astype(np.float64) * vectors[columns].astype(np.float64)).sum(axis=1)
        wanted = (self.ids[rows] != ids[columns]) & (scores >= self.worst[rows])
        for row, score, vec_id in zip(rows[wanted].tolist(), scores[wanted].tolist(), ids[columns[wanted]].tolist()):
            heap = self.heaps[row]
            if len(heap) < self.k:
                heappush(heap, (score, -vec_id))
            else:
                heappushpop(heap, (score, -vec_id))
            if len(heap) == self.k:
                self.worst[row] = heap[0][0]

    def found(self) -> Iterator[pa.RecordBatch]:
        for i in range(0, len(self.ids), STEP):
            rows = [
                (query, -other, score)
                for query, heap in zip(self.ids[i : i + STEP].tolist(), self.heaps[i : i + STEP]) for score, other in heap
            ]
            query, other, score = zip(*rows) if rows else ((), (), ())
            yield pa.record_batch(
                [pa.array(query, pa.int64()), pa.array(other, pa.int64()), pa.array(score, pa.float64())],
                ["query_id", "vec_id", "score"],
            )


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by tile, each tile's queries before its vectors."""
        tile, current, held = None, None, []
        for batch in batches:
            dims = batch["dims"].to_numpy()
            keys = np.stack([dims, batch["query_block"].to_numpy(), batch["vector_block"].to_numpy(), batch["role"].to_numpy()], 1)
            cuts = np.concatenate([[0], np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1, [len(keys)]])
            for begin, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                if begin == end:
                    continue
                rows = batch.slice(begin, end - begin)
                ids = rows["vec_id"].to_numpy()
                vectors = rows["vector"].flatten().to_numpy(zero_copy_only=False).reshape(len(ids), int(dims[begin]))
                key = tuple(keys[begin, :3].tolist())
                if key != current:
                    if tile is not None:
                        yield from tile.found()
                    tile, current, held = None, key, []
                if keys[begin, 3] == 0:
                    held.append((ids, vectors))
                    continue
                if tile is None and held:
                    tile = Tile(np.concatenate([i for i, _ in held]), np.concatenate([v for _, v in held]), k)
                    held = []
                if tile is not None:
                    for i in range(0, len(ids), STEP):
                        tile.add(ids[i : i + STEP], vectors[i : i + STEP])
        if tile is not None:
            yield from tile.found()

    return search


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` (columns ``vec_id``, ``embedding``) to
    each row for which ``is_query`` holds, ties to the smaller id.

    Columns: query_id, rank (from 1), vec_id, score.
    """
    spark = vectors.sparkSession
    vector = F.col("embedding")
    usable = (
        F.col("vec_id").isNotNull() & (F.size(vector) > 0)
        & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(vector, lambda x: x != 0)
    )
    rows = stage(
        vectors.filter(usable).select(
            F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"), F.size(vector).alias("dims"),
            F.coalesce(is_query, F.lit(False)).alias("is_query"),
        ),
        "vectors",
    )
    cores = spark.sparkContext.defaultParallelism
    of_all, of_queries = 4 * F.col("dims") * F.count("*"), 4 * F.col("dims") * F.count_if("is_query")
    blocks = rows.groupBy("dims").agg(
        F.ceil(of_queries / QUERY_BYTES).cast("int").alias("query_blocks"),
        F.greatest(F.ceil(of_all / VECTOR_BYTES), F.least(F.ceil(of_all / LEAST_BYTES), F.lit(2 * cores))).cast("int").alias("vector_blocks"),
    ).filter("query_blocks > 0")
    tiles = blocks.agg(F.sum(F.col("query_blocks").cast("long") * F.col("vector_blocks"))).first()[0] or 1
    placed = rows.join(blocks, "dims").withColumn("turn", F.xxhash64("vec_id"))
    count_up = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["dims", "query_block", "vector_block", "role", "vec_id", "vector"]
    once = placed.filter("is_query").groupBy("vec_id", "turn").agg(F.min(F.struct("dims", "vector", "query_blocks", "vector_blocks")).alias("query"))
    queries = once.select("vec_id", "turn", "query.*").withColumn("query_block", F.expr("pmod(turn, query_blocks)").cast("int"))
    queries = queries.withColumn("vector_block", count_up("vector_blocks")).withColumn("role", F.lit(0))
    others = placed.withColumn("vector_block", F.expr("pmod(shiftright(turn, 20), vector_blocks)").cast("int"))
    others = others.withColumn("query_block", count_up("query_blocks")).withColumn("role", F.lit(1))
    found = (
        queries.select(*columns).unionByName(others.select(*columns))
        .repartition(int(tiles), "dims", "query_block", "vector_block")
        .sortWithinPartitions("dims", "query_block", "vector_block", "role")
        .mapInArrow(_search(k), FOUND_SCHEMA)
    )
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
