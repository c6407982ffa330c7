"""Exact top-k inner products with a bit-sliced index.

Components become integers. A block of vectors is stored by bits: one bitmap over its
rows for every bit of every dimension. The weights of a query choose bitmaps, which are
added with bitwise operations only, three bitmaps of equal worth at a time, and give the
bits of all rows' scores at once. From the most significant bit downward these tell
which rows are ahead of the k-th; rows that tie with it are taken by id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from giftmart.llm.vector_search import as_blocks

BLOCK_VECTORS = 10_000
BLOCK_QUERIES = 256
LARGEST = 2 ** 26  # of an integer component, so that scores fit into 64 bits
INDEX_SCHEMA = "dim int, ids binary, lowest binary, widths binary, slices binary"


def quantised(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id`` and ``v``, floor(scale * component); without rows that can't take part."""
    return (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v"))
            .where("vec_id is not null and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
            .withColumn("v", F.transform("v", lambda x: F.floor(x * scale))))


def slice_block(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Smallest value and number of bits of each dimension, and a bitmap over the rows for each of these bits."""
    rows, dim = values.shape
    if rows and dim and max(-int(values.min()), int(values.max())) >= LARGEST:
        raise ValueError(f"components must stay below {LARGEST} when scaled to integers")
    lowest = values.min(axis=0) if dim else np.zeros(0, np.int64)
    above = values - lowest
    widths = np.array([int(top).bit_length() for top in above.max(axis=0)], np.int64) if dim else lowest
    of_dim = np.repeat(np.arange(dim), widths)
    bit = np.arange(len(of_dim)) - np.repeat(np.cumsum(widths) - widths, widths)
    bitmaps = np.zeros((len(of_dim), -(-rows // 64) * 8), np.uint8)
    packed = np.packbits((above.T[of_dim] >> bit[:, None]) & 1 == 1, axis=1)
    bitmaps[:, :packed.shape[1]] = packed
    return lowest, widths, bitmaps.view(np.uint64)


def build_index(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Index blocks of vectors with equal dimension, rows by ascending id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim, ids, raw in zip(*(column.to_pylist() for column in batch.columns)):
                ids = np.frombuffer(ids, np.int64)
                order = np.argsort(ids)
                lowest, widths, slices = slice_block(np.frombuffer(raw, np.int64).reshape(len(ids), dim)[order])
                parts = [ids[order], lowest, widths, slices]
                yield pa.RecordBatch.from_pydict({"dim": pa.array([dim], pa.int32())} | {
                    name: [part.tobytes()] for name, part in zip(("ids", "lowest", "widths", "slices"), parts)})

    return as_blocks(quantised(vectors, scale), BLOCK_VECTORS).mapInArrow(run, INDEX_SCHEMA)


def add_bitmaps(bitmaps: np.ndarray, worth: np.ndarray) -> list[np.ndarray]:
    """Bits of each row's sum of 2 ** worth over its set bits, least significant first.

    Three bitmaps of equal worth make one of that worth and a carry of the next.
    """
    total, carried, level = [], [], 0
    top = int(worth.max()) if len(worth) else -1
    while level <= top or carried:
        here = np.concatenate([bitmaps[worth == level], *carried])
        carried = []
        while len(here) > 2:
            thirds = len(here) // 3
            a, b, c = here[:thirds], here[thirds:2 * thirds], here[2 * thirds:3 * thirds]
            odd = a ^ b
            carried.append((a & b) | (odd & c))
            here = np.concatenate([odd ^ c, here[3 * thirds:]])
        if len(here) == 2:
            carried.append(here[:1] & here[1:])
            here = here[:1] ^ here[1:]
        total.append(here[0] if len(here) else np.zeros(bitmaps.shape[1], np.uint64))
        level += 1
    return total


def rows_of(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8)))


def top_rows(total: list[np.ndarray], among: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` rows of ``among`` with the highest sums; of those that tie for the last places, the first."""
    ahead, tied = np.zeros_like(among), among
    for bits in reversed(total):
        higher = tied & bits
        if int(np.bitwise_count(ahead | higher).sum()) > k:
            tied = higher
        else:
            ahead, tied = ahead | higher, tied & ~bits
    sure = rows_of(ahead)
    return np.concatenate([sure, rows_of(tied)[:k - len(sure)]])


class SlicedBlock:
    """An index block, ready to be asked."""

    def __init__(self, ids: bytes, lowest: bytes, widths: bytes, slices: bytes):
        self.ids, self.lowest, self.widths = (np.frombuffer(part, np.int64) for part in (ids, lowest, widths))
        words = -(-len(self.ids) // 64)
        self.slices = np.frombuffer(slices, np.uint64).reshape(-1, words)
        self.of_dim = np.repeat(np.arange(len(self.widths)), self.widths)
        self.bit = np.arange(len(self.of_dim)) - np.repeat(np.cumsum(self.widths) - self.widths, self.widths)
        every = np.zeros(words * 64, bool)
        every[:len(self.ids)] = True
        self.every = np.packbits(every).view(np.uint64)

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the query's ``k`` best rows, itself excepted."""
        among = self.every
        own = slice(*np.searchsorted(self.ids, [query_id, query_id + 1]))
        if own.start < own.stop:
            others = np.unpackbits(among.view(np.uint8))
            others[own] = 0
            among = np.packbits(others).view(np.uint64)
        # A negative weight counts how far a component is below the dimension's largest: all bits turned.
        turned = np.where(query < 0, np.uint64(2 ** 64 - 1), np.uint64(0))
        weight = np.abs(query)
        chosen, worth = [], []
        for i in range(int(weight.max()).bit_length() if len(weight) else 0):
            some = np.flatnonzero((weight >> i & 1)[self.of_dim])
            chosen.append(some)
            worth.append(self.bit[some] + i)
        chosen = np.concatenate([np.zeros(0, np.int64), *chosen])
        total = add_bitmaps(self.slices[chosen] ^ turned[self.of_dim[chosen], None], np.concatenate([np.zeros(0, np.int64), *worth]))
        rows = top_rows(total, among, k)
        start = np.where(query < 0, self.lowest + (1 << self.widths) - 1, self.lowest) @ query
        sums = np.zeros(len(rows), np.int64)
        for level, bits in enumerate(total):
            sums += (np.unpackbits(bits.view(np.uint8))[rows].astype(np.int64)) << level
        return self.ids[rows], sums + start


def best_of(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` vectors with the highest inner product with each query, rows of the query's id excepted.

    Both tables have vec_id and embedding; components count as floor(scale * component). Returns
    query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id. Rows without an id
    or vector, or with null or non-finite components take no part, other columns are ignored, and only
    vectors of equal length are compared. Rows that repeat a vec_id are candidates each for itself, but only the
    smallest vector of a repeated query id asks. Empty tables give no rows; a component of
    2 ** 26 or more, once scaled, is an error.
    """
    spark = vectors.sparkSession
    lanes = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lane = F.pmod(F.xxhash64("ids"), F.lit(lanes))
    index = build_index(vectors, scale).withColumn("lane", lane).repartition(lanes, "dim", "lane")
    once = quantised(queries, scale).groupBy("vec_id").agg(F.min("v").alias("v"))
    asked = (as_blocks(once, BLOCK_QUERIES).withColumnsRenamed({"ids": "query_ids", "vectors": "queries"})
             .withColumn("lane", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lanes - 1).cast("long"))))
             .repartition(lanes, "dim", "lane"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A block of queries meets the lane's index blocks one after the other, so its best rows so far are kept here.
        current, best = None, {}

        def found() -> pa.RecordBatch:
            counts = [len(ids) for ids, _ in best.values()]
            return pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.fromiter(best, np.int64, len(best)), counts)),
                 *(pa.array(np.concatenate([np.zeros(0, np.int64), *some])) for some in zip(*best.values()))],
                names=["query_id", "vec_id", "score"])

        for batch in batches:
            for row in range(len(batch)):
                query_ids, questions, *block = (batch[n][row].as_py() for n in
                                                ("query_ids", "queries", "ids", "lowest", "widths", "slices"))
                if query_ids != current:
                    if best:
                        yield found()
                    current, best = query_ids, {}
                block = SlicedBlock(*block)
                asking = np.frombuffer(query_ids, np.int64)
                for query_id, query in zip(asking.tolist(), np.frombuffer(questions, np.int64).reshape(len(asking), -1)):
                    ids, scores = block.best(query_id, query, k)
                    if query_id in best:
                        ids, scores = np.append(best[query_id][0], ids), np.append(best[query_id][1], scores)
                    best[query_id] = best_of(ids, scores, k)
        if best:
            yield found()

    pairs = asked.hint("merge").join(index, ["dim", "lane"]).select("query_ids", "queries", "ids", "lowest", "widths", "slices")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.mapInArrow(search, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
