"""Nearest neighbours through randomly rotated one-bit codes.

Each block of vectors is centred and rotated at random, and only the signs are kept:
one bit per dimension, with the vector's length and the share of it that its signs
explain. From packed bits and these two numbers follows an estimate of every distance
to a query and a bound on its error. A vector is compared exactly when its lower bound
doesn't exceed the k-th smallest upper bound, so most are never looked at again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

BLOCK_VECTORS = 8_192
BLOCK_QUERIES = 1_024
ERROR_FACTOR = 4.0  # standard deviations of the estimate that the bounds allow for
BLOCK_SCHEMA = "dim int, ids binary, vectors binary"


@lru_cache(maxsize=8)
def rotation(dim: int) -> np.ndarray:
    """A fixed random rotation of the space."""
    return np.linalg.qr(np.random.default_rng(dim).standard_normal((dim, dim)))[0]


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector that isn't null, empty or zero and has finite components only."""
    return (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v"))
            .where("""vec_id is not null and exists(v, x -> x != 0)
                      and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"""))


def as_blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Vectors of equal dimension, up to ``size`` to a row, as raw bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, column = batch["vec_id"].to_numpy(), batch["v"]
            values, ends = column.values.to_numpy(), column.offsets.to_numpy()
            dims = np.diff(ends)
            for dim in np.unique(dims):
                rows = np.flatnonzero(dims == dim)
                for at in range(0, len(rows), size):
                    some = rows[at:at + size]
                    block = values[ends[some][:, None] + np.arange(dim)]
                    yield pa.RecordBatch.from_pydict({"dim": pa.array([dim], pa.int32()), "ids": [ids[some].tobytes()],
                                                      "vectors": [block.tobytes()]})

    return vectors.mapInArrow(run, BLOCK_SCHEMA)


class BitCodes:
    """One-bit codes of a block of vectors with the numbers that correct their estimates."""

    def __init__(self, vectors: np.ndarray):
        self.centre = vectors.mean(axis=0)
        turned = (vectors - self.centre) @ rotation(vectors.shape[1])
        self.dim = vectors.shape[1]
        self.lengths = np.linalg.norm(turned, axis=1)
        self.bits = np.packbits(turned > 0, axis=1)
        # Inner product of a unit vector with its own code: 1 if the signs say all.
        self.explained = np.abs(turned).sum(axis=1) / (np.maximum(self.lengths, 1e-300) * np.sqrt(self.dim))
        self.explained[self.lengths == 0] = 1.0

    def squared_distances(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimates for each query and vector, and how far off they may be."""
        turned = (queries - self.centre) @ rotation(self.dim)
        reach = np.linalg.norm(turned, axis=1)[:, None]
        signs = np.unpackbits(self.bits, axis=1, count=self.dim).astype(np.float32) * 2 - 1
        along = (turned.astype(np.float32) @ signs.T) / np.sqrt(self.dim) / self.explained
        spread = np.sqrt(np.maximum(0, 1 - self.explained ** 2) / max(1, self.dim - 1)) / self.explained
        error = 2 * reach * self.lengths * spread * ERROR_FACTOR + 1e-5 * (reach + self.lengths) ** 2
        return reach ** 2 + self.lengths ** 2 - 2 * along * self.lengths, error


def nearest_in_block(codes: BitCodes, ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray,
                     queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per query: the k nearest vectors of the block and their exact distances."""
    estimates, errors = codes.squared_distances(queries)
    upper = estimates + errors
    upper[query_ids[:, None] == ids] = np.inf
    limits = np.partition(upper, k - 1, axis=1)[:, k - 1] if len(ids) > k else np.full(len(queries), np.inf)
    close = estimates - errors <= limits[:, None]
    for i, (query_id, query) in enumerate(zip(query_ids, queries)):
        rows = np.flatnonzero(close[i] & (ids != query_id))
        exact = np.sqrt(((vectors[rows] - query) ** 2).sum(axis=1))
        best = np.lexsort((ids[rows], exact))[:k]
        yield query_id, ids[rows[best]], exact[best]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest vectors of each query by Euclidean distance, itself excepted.

    Both tables have vec_id and embedding. Returns query_id, rank (from 1), vec_id and score,
    the exact distance; ties go to the smaller vec_id. Vectors that are null, zero or hold
    null or non-finite components take no part; only vectors of equal length are compared. A vec_id
    should occur once; without vectors or queries there are no rows.
    Queries come in blocks, each of which meets every block of vectors once.
    """
    spark = vectors.sparkSession
    lanes = int(spark.conf.get("spark.sql.shuffle.partitions"))
    stored = as_blocks(usable(vectors), BLOCK_VECTORS).withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(lanes)))
    asked = (as_blocks(usable(queries), BLOCK_QUERIES).withColumnsRenamed({"ids": "query_ids", "vectors": "queries"})
             .withColumn("lane", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lanes - 1).cast("long")))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, codes = None, None
        for batch in batches:
            for row in range(len(batch)):
                ids, raw, query_ids, questions = (batch[n][row].as_buffer() for n in ("ids", "vectors", "query_ids", "queries"))
                ids, query_ids = np.frombuffer(ids, np.int64), np.frombuffer(query_ids, np.int64)
                block = np.frombuffer(raw).reshape(len(ids), -1)
                if known is None or not np.array_equal(known, ids):
                    known, codes = ids.copy(), BitCodes(block)
                found = list(nearest_in_block(codes, ids, block, query_ids, np.frombuffer(questions).reshape(len(query_ids), -1), k))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat([q for q, _, _ in found], [len(v) for _, v, _ in found]), pa.int64()),
                     pa.array(np.concatenate([v for _, v, _ in found])), pa.array(np.concatenate([s for _, _, s in found]))],
                    names=["query_id", "vec_id", "score"])

    pairs = stored.join(asked, ["dim", "lane"]).select("ids", "vectors", "query_ids", "queries")
    ranked = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (pairs.mapInArrow(search, "query_id long, vec_id long, score double")
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
