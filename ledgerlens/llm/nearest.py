"""Exact top-k search by inner product through distributed histogram selection.

Every query is scored against every candidate, in blocks, several times over. Each pass counts scores in a histogram per
query, adds the tasks' histograms up and keeps the bin that holds the k-th best score; the next pass divides
that bin further until it is one score wide. A last pass returns what lies above the k-th score and, among equals,
the smallest ids. A task sends at most k bins or 2k rows per query, so no list of scores ever leaves it.

Vectors are compared as integers, floor(scale * x), so that scores are exact and ties real.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.sources.workspace import Workspace

BINS = 1024
ROWS_PER_BLOCK = 2048
#: Products and sums below this are exact in floating point, which is much faster to multiply.
EXACT = 2.0 ** 52
#: Python's integers, which have any size, for an array of whole numbers.
WHOLE = np.frompyfunc(int, 1, 1)


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """vec_id and the integer vector v; rows without id, and those whose vector is null or has a null or non-finite part, are
    left out."""
    bad = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return vectors.filter(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & ~bad).select(F.col(id_col).alias("vec_id"), whole.alias("v"))


def to_matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; missing parts of shorter vectors count as 0."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat, lengths = column.flatten().to_numpy(zero_copy_only=False), column.value_lengths().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(lengths), width))
    for row, part in zip(out, np.split(flat, np.cumsum(lengths)[:-1])):
        row[: min(width, len(part))] = part[:width]
    return out


class QueryBlock:
    """A bounded number of queries with, for each, the score range that holds its k-th best score."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, bound: np.ndarray, k: int):
        self.ids, self.vectors = ids, vectors
        self.position = {int(x): i for i, x in enumerate(ids)}
        self.exact = bool(bound.max(initial=0) < EXACT)
        self.low = -np.ceil(bound).astype(np.int64) - 1
        self.high = -self.low
        self.width = np.maximum(1, -(-(self.high - self.low) // BINS))
        self.need = np.full(len(ids), k, dtype=np.int64)

    def blocks(self, batches):
        """Candidate ids, their scores (queries x candidates) and the pairs of a query with itself."""
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_BLOCK):
                part = batch.slice(start, ROWS_PER_BLOCK)
                ids = part.column(0).to_numpy(zero_copy_only=False)
                matrix = to_matrix(part.column(1), self.vectors.shape[1])
                if self.exact:
                    scores = (self.vectors @ matrix.T).astype(np.int64)
                else:  # beyond 2^52 whole numbers of any size are multiplied; the result must fit 64 bits
                    scores = WHOLE(self.vectors) @ WHOLE(matrix).T
                    if np.abs(scores).max(initial=0) >= 2 ** 62:
                        raise OverflowError("an inner product does not fit 64 bits; choose a smaller scale")
                    scores = scores.astype(np.int64)
                own = [(self.position[int(x)], j) for j, x in enumerate(ids) if int(x) in self.position]
                yield ids, scores, tuple(np.array(own, dtype=np.int64).reshape(-1, 2).T)

    def count(self, batches):
        """Per query, the highest non-empty bins of the current range until they hold the scores still needed."""
        n = len(self.ids)
        counts = np.zeros(n * BINS, dtype=np.int64)
        rows = np.arange(n)[:, None] * BINS
        for _, scores, own in self.blocks(batches):
            bins = (scores - self.low[:, None]) // self.width[:, None]
            inside = (scores >= self.low[:, None]) & (scores < self.high[:, None])
            inside[own] = False
            counts += np.bincount((rows + bins)[inside], minlength=n * BINS)
        counts = counts.reshape(n, BINS)
        above = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
        query, found = np.nonzero((counts > 0) & (above < self.need[:, None]))
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(found), pa.array(counts[query, found])],
                                         names=["query", "bin", "n"])

    def narrow(self, chosen: list) -> None:
        """Continue with the chosen bin of each query; a query with fewer candidates than k keeps its lowest bin."""
        bins = np.zeros(len(self.ids), dtype=np.int64)
        for row in chosen:
            bins[row.query] = row.bin
            self.need[row.query] -= row.above
        self.low = self.low + bins * self.width
        self.high = np.minimum(self.high, self.low + self.width)
        self.done = bool((self.width == 1).all())
        self.width = np.maximum(1, -(-self.width // BINS))

    def collect(self, batches, k: int):
        """Rows above the k-th score, and of those equal to it the k smallest ids of the task."""
        found: list[tuple[np.ndarray, ...]] = []
        ties: list[tuple[np.ndarray, ...]] = []
        for ids, scores, own in self.blocks(batches):
            scores[own] = np.iinfo(np.int64).min
            query, j = np.nonzero(scores > self.low[:, None])
            found.append((query, ids[j], scores[query, j]))
            query, j = np.nonzero(scores == self.low[:, None])
            ties.append((query, ids[j], scores[query, j]))
            if len(ties) > 16:
                ties = [self.smallest(ties, k)]
        found += [self.smallest(ties, k)] if ties else []
        query, vec, score = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
        yield pa.RecordBatch.from_arrays([pa.array(self.ids[query]), pa.array(vec), pa.array(score)],
                                         names=["query_id", "vec_id", "score"])

    @staticmethod
    def smallest(ties: list[tuple[np.ndarray, ...]], k: int) -> tuple[np.ndarray, ...]:
        query, vec, score = (np.concatenate(x) for x in zip(*ties))
        order = np.lexsort((vec, query))
        query, vec, score = query[order], vec[order], score[order]
        first = np.searchsorted(query, query, side="left")
        keep = np.arange(len(query)) - first < k
        return query[keep], vec[keep], score[keep]


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, queries_per_block: int = 1024,
          id_col: str = "vec_id", vector_col: str = "embedding", workspace: Workspace | None = None) -> DataFrame:
    """For each row that `is_query` selects, the k other rows of highest inner product.

    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id. A query with fewer candidates gets
    them all. Rows without id and vectors that are null or hold null or non-finite parts take no part; in vectors of unequal
    length missing parts count as 0. Scores of 2^62 and more raise an error. Repeated ids: each row is a candidate, but an id is one query, with its least vector.
    `queries_per_block` bounds what the driver and each task hold of the queries.
    """
    spark = vectors.sparkSession
    workspace = workspace or Workspace(spark, purpose="nearest")
    usable = usable_vectors(vectors, id_col, vector_col, scale)
    chosen = usable_vectors(vectors.filter(is_query), id_col, vector_col, scale)
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    size = usable.agg(F.max(norm).alias("norm"), F.max(F.size("v")).alias("width")).first()
    queries = workspace.stash(chosen.groupBy("vec_id").agg(F.min("v").alias("v")), "queries")
    n_blocks = max(1, -(-queries.count() // (queries_per_block * 3 // 4)))  # hashing fills blocks unevenly
    out = workspace.path("matches")
    schema = "query_id long, vec_id long, score long"
    spark.createDataFrame([], schema).write.parquet(out)
    for b in range(n_blocks):
        rows = queries.filter(F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)) == b).orderBy("vec_id").toArrow()
        if not rows.num_rows:
            continue
        matrix = to_matrix(rows.column("v"), size.width)
        bound = np.linalg.norm(matrix, axis=1) * size.norm + 1
        block = QueryBlock(rows.column("vec_id").to_numpy(), matrix, np.minimum(bound, 2.0 ** 62), k)
        block.done = False
        while not block.done:
            counts = usable.mapInArrow(block.count, "query long, bin long, n long").groupBy("query", "bin").agg(F.sum("n").alias("n"))
            need = spark.createDataFrame([(i, int(x)) for i, x in enumerate(block.need)], "query long, need long")
            down = Window.partitionBy("query").orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, -1)
            above = counts.withColumn("above", F.coalesce(F.sum("n").over(down), F.lit(0)))
            block.narrow(above.join(F.broadcast(need), "query").filter("above < need and above + n >= need").collect())
        usable.mapInArrow(lambda batches, block=block: block.collect(batches, k), schema).write.mode("append").parquet(out)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = spark.read.schema(schema).parquet(out).withColumn("rank", F.row_number().over(best))
    return found.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
