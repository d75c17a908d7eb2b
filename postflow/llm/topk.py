"""The highest inner products of query vectors among all vectors, exactly.

Vectors lie in blocks of bounded size.  In a block every dimension has its
list of values in order, and the lists are read from both ends at once, as in
Fagin's threshold algorithm: each round scores the vectors that turned up in
any list and bounds what an unseen one could reach by the values at the
present depth.  A query leaves when that bound is under its k-th best score.
The queries of a block take their rounds together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.llm.staging import map_batches, read_table

BLOCK = 8192
QUERY_BLOCK = 1024
FIRST_DEPTH = 64
#: Score of an empty place; its negative is a valid number too.
NONE = -np.iinfo(np.int64).max


class Block:
    """Vectors with every dimension's values in order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        n = len(ids)
        by_value = np.argsort(vectors, axis=0, kind="stable")
        place = np.empty_like(by_value)
        np.put_along_axis(place, by_value, np.arange(n)[:, None], axis=0)
        depth = np.minimum(place, n - 1 - place).min(axis=1)  # of a vector's first sighting, from either end
        order = np.argsort(depth, kind="stable")
        self.ids, self.vectors, self.depth = ids[order], vectors[order], depth[order]
        self.sorted = np.take_along_axis(vectors, by_value, axis=0)

    def top(self, own: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, id, score) of the k best of each query, ties to the smaller id; ``own``: ids to leave out."""
        n, active = len(self.ids), np.arange(len(own))
        ids, scores = (np.full((len(own), k), x, np.int64) for x in (np.iinfo(np.int64).max, NONE))
        seen, depth = 0, FIRST_DEPTH
        while len(active) and seen < n:
            until = int(np.searchsorted(self.depth, depth))
            q = queries[active]
            found = _products(q, self.vectors[seen:until])
            named = np.broadcast_to(self.ids[seen:until], found.shape)
            usable = named != own[active][:, None]
            floor = scores[active, -1:]
            if until - seen > 4 * k:  # only what reaches the k-th best of this round can enter
                low = np.where(usable, found, NONE)
                floor = np.maximum(floor, np.partition(low, -k, axis=1)[:, -k:].min(axis=1, keepdims=True))
            row, col = np.nonzero(usable & (found >= floor))
            row = np.concatenate([row, np.repeat(np.arange(len(active)), k)])
            score = np.concatenate([found[row[: len(col)], col], scores[active].ravel()])
            name = np.concatenate([self.ids[seen:until][col], ids[active].ravel()])
            order = np.lexsort((name, -score, row))
            rank = np.arange(len(row)) - np.searchsorted(row[order], row[order])
            best = order[rank < k]
            ids[active], scores[active] = name[best].reshape(-1, k), score[best].reshape(-1, k)
            seen = until
            if seen < n:
                high, low = self.sorted[n - 1 - depth], self.sorted[depth]
                bound = _products(np.maximum(q, 0), high[None])[:, 0] + _products(np.minimum(q, 0), low[None])[:, 0]
                active = active[bound >= scores[active, -1]]
            depth *= 2
        row, col = np.nonzero(scores > NONE)
        return row, ids[row, col], scores[row, col]


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of integer rows: by floating point where that is exact."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(1, a.shape[1])
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if most < 2**53 else a @ b.T


def _matrix(items: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    ids = np.asarray(items.field("vec_id"), dtype=np.int64)
    return ids, np.asarray(items.field("vector").flatten(), dtype=np.int64).reshape(len(ids), -1)


def top_products(vectors: DataFrame, queries: DataFrame, k: int, block: int = BLOCK, query_block: int = QUERY_BLOCK) -> DataFrame:
    """For each query the k highest inner products with rows of another ``vec_id``.

    Both tables have ``vec_id`` and ``vector`` (array of long).  Vectors are
    compared with those of their own length.  NULL ids and empty vectors take
    no part, and rows that repeat a ``vec_id`` each count.  A query without
    any other vector of its length has no rows.
    """
    usable = lambda df: df.where("vec_id IS NOT NULL AND size(vector) > 0").select("vec_id", "vector", F.size("vector").alias("width"))
    blocks = -(-max(1, vectors.count()) // block)
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    items = F.collect_list(F.struct("vec_id", "vector"))
    rows = usable(vectors).groupBy("width", dealt(blocks).alias("block")).agg(items.alias("rows"))
    asked = usable(queries).groupBy("width", dealt(-(-max(1, queries.count()) // query_block)).alias("part")).agg(items.alias("asked"))
    sent = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                there, wanted = (_matrix(batch.column(c).slice(i, 1).flatten()) for c in ("rows", "asked"))
                row, ids, scores = Block(*there).top(*wanted, k)
                yield pa.RecordBatch.from_arrays([pa.array(wanted[0][row]), pa.array(ids), pa.array(scores)], ["query_id", "vec_id", "score"])

    # Spark takes the copies for as small as the queries before they were copied, and would broadcast them.
    pairs = rows.join(sent.hint("merge"), ["width", "block"]).select("rows", "asked")
    best = map_batches(pairs, run, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """Components times ``scale``, rounded down; NULL if any is NULL or not finite."""
    real = F.transform(vector, lambda x: x.cast("double"))
    bad = F.exists(real, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(real, lambda x: F.floor(x * scale).cast("long")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every vector whose id is divisible by 50, among all vectors."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", whole_numbers(F.col("embedding")).alias("vector")).where("vector IS NOT NULL")
    return top_products(vectors, vectors.where("vec_id % 50 = 0"), 5)
