"""Nearest neighbours by inner product: int8 tiles of a block matrix, then exact scores for survivors."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from txfeatures.jobs.common import raw_table
from txfeatures.llm.storage import stored

BLOCK = "dims int, ids binary, vectors binary"


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, dims, vector`` of the rows with a finite vector that is not all zero."""
    v = F.col(vector_col).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col(id_col).isNotNull() & finite & F.exists(v, lambda x: x != 0))
            .select(F.col(id_col).cast("long").alias("id"), F.size(v).alias("dims"), v.alias("vector")))


def packed(rows: DataFrame, block_rows: int) -> DataFrame:
    """Rows dealt by a hash of their id into blocks of about ``block_rows``, each one matrix.

    A repeated id counts once.
    """
    blocks = max(1, -(-rows.count() // block_rows))

    def pack(table: pa.Table) -> pa.Table:
        ids, dims = table.column("id").to_numpy(), table.column("dims")[0].as_py()
        matrix = table.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, dims)
        order = np.lexsort((*matrix.T[::-1], ids))
        first = order[np.unique(ids[order], return_index=True)[1]]
        return pa.table({"dims": pa.array([dims], pa.int32()), "ids": [ids[first].tobytes()], "vectors": [matrix[first].tobytes()]})

    keyed = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    return keyed.groupBy("dims", "block").applyInArrow(pack, BLOCK)


class Quantised:
    """A matrix as int8 codes with one scale per row, and what is needed to bound the error."""

    def __init__(self, ids: bytes, vectors: bytes, dims: int):
        self.ids = np.frombuffer(ids, np.int64)
        self.exact = np.frombuffer(vectors, np.float64).reshape(-1, dims)
        self.scale = np.abs(self.exact).max(axis=1) / 127
        self.codes = np.rint(self.exact / self.scale[:, None]).astype(np.int8)
        rough = self.codes * self.scale[:, None]
        self.error = np.linalg.norm(self.exact - rough, axis=1)
        self.length = np.linalg.norm(rough, axis=1)


def tile_bounds(queries: Quantised, rows: Quantised) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of all inner products between two blocks.

    Products of int8 codes are whole numbers that the chosen float type holds exactly. With x = x' + e
    and y = y' + f, the product differs from x'y' by at most |e||y'| + |x'||f| + |e||f|.
    """
    kind = np.float32 if rows.exact.shape[1] * 127 ** 2 < 2 ** 24 else np.float64
    rough = (queries.codes.astype(kind) @ rows.codes.astype(kind).T) * queries.scale[:, None] * rows.scale
    slack = (np.outer(queries.error, rows.length + rows.error) + np.outer(queries.length, rows.error)) * (1 + 1e-9)
    slack += 1e-12 * np.outer(queries.length, rows.length)
    return rough - slack, rough + slack


def search_tile(queries: Quantised, rows: Quantised, heaps: list[list], k: int) -> None:
    """Merge the best ``k`` rows of one tile into the heap of each query; the worst entry is on top."""
    low, high = tile_bounds(queries, rows)
    own = queries.ids[:, None] == rows.ids
    low[own] = high[own] = -np.inf
    for q, heap in enumerate(heaps):
        least = np.partition(low[q], -k)[-k] if len(rows.ids) >= k else -np.inf
        if len(heap) == k:
            least = max(least, heap[0][0])
        near = np.flatnonzero((high[q] >= least) & ~own[q])
        scores = (rows.exact[near] * queries.exact[q]).sum(axis=1)
        for i in np.lexsort((rows.ids[near], -scores))[:k]:
            entry = (float(scores[i]), -int(rows.ids[near[i]]))
            if len(heap) < k:
                heapq.heappush(heap, entry)
            elif entry > heap[0]:
                heapq.heappushpop(heap, entry)
            else:
                break


def nearest_neighbours(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                       k: int = 20, query_block: int = 1024, row_block: int = 4096) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query row: ``query_id, rank, vec_id, score``.

    The search is exact. Every pair of a query block and a row block is one tile. A task reads some blocks of
    both kinds from storage and merges all their tiles, so neither side is sent to every executor or gathered
    by a key. Ties go to the smaller id; a row is never its own neighbour. Vectors that are null, zero or
    hold null or non-finite components take no part, and vectors of different lengths are not
    compared. Repeated ids count once; an empty table or query set gives an empty result.
    """
    rows = usable_vectors(vectors, id_col, vector_col)
    queries = usable_vectors(vectors.where(is_query), id_col, vector_col)
    # Stored, since each block takes part in many tiles.
    row_blocks = stored(packed(rows, row_block), "row-blocks")
    query_blocks = stored(packed(queries, query_block), "query-blocks").toDF("q_dims", "q_ids", "q_vectors")
    # Queries come first: a task then meets all tiles of one query block in a row. An equality of lengths
    # in the join would send all blocks of one length to one task, so the search checks it.
    tiles = query_blocks.crossJoin(row_blocks.hint("shuffle_replicate_nl"))

    def best(asked: Quantised, heaps: list[list]) -> pa.RecordBatch:
        found = [(int(q), -i, s) for q, heap in zip(asked.ids, heaps) for s, i in heap]
        columns = list(zip(*found)) or [[], [], []]
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                                          ["query_id", "vec_id", "score"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, asked, heaps = None, None, []
        for batch in batches:
            for t in range(batch.num_rows):
                value = lambda name: batch.column(name)[t].as_py()
                if value("q_dims") != value("dims"):
                    continue
                if current != (value("q_dims"), value("q_ids")):
                    if asked:
                        yield best(asked, heaps)
                    current = value("q_dims"), value("q_ids")
                    asked = Quantised(value("q_ids"), value("q_vectors"), value("q_dims"))
                    heaps = [[] for _ in asked.ids]
                search_tile(asked, Quantised(value("ids"), value("vectors"), value("dims")), heaps, k)
        if asked:
            yield best(asked, heaps)

    found = tiles.mapInArrow(search, "query_id long, vec_id long, score double")
    order = W.partitionBy("query_id").orderBy(F.col("score").desc(), F.col("vec_id"))
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest_neighbours(raw_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)
