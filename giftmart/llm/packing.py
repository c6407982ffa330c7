"""Packing documents into training sequences with a grouping genetic algorithm.

Pieces are dealt into blocks of bounded size. Several islands evolve packings of the
same block: a child takes over whole well-filled sequences of one parent, loses the
other parent's sequences that hold any of the same pieces, and puts the displaced ones
back by best fit. Between epochs every island's best packing migrates to the next one.
Sequences that end up loosely filled are packed once more across blocks.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.functions import arrow_udf

from giftmart.llm.batches import small_batches
from giftmart.llm.word_ids import ID_BYTES, pack_ids, word_ids
from giftmart.session import run_dir

BLOCK_PIECES = 16_384
ISLANDS = 2
EPOCHS = 3
GENERATIONS = 8
POPULATION = 4
LOOSE = 0.95


def best_fit(lengths: list[int], order: list[int], bins: list[list[int]], capacity: int) -> list[list[int]]:
    """Put pieces, in this order, each into the fullest bin with room, or into a new one."""
    rooms: list[list[int]] = [[] for _ in range(capacity + 1)]
    left = [capacity - sum(lengths[i] for i in members) for members in bins]
    open_rooms = 0  # bit r is set when some bin has exactly r tokens of room
    for b, room in enumerate(left):
        rooms[room].append(b)
        open_rooms |= 1 << room
    for i in order:
        fitting = open_rooms >> lengths[i]
        if fitting:
            room = lengths[i] + (fitting & -fitting).bit_length() - 1
            b = rooms[room].pop()
            if not rooms[room]:
                open_rooms ^= 1 << room
        else:
            b, room = len(bins), capacity
            bins.append([])
        bins[b].append(i)
        room -= lengths[i]
        rooms[room].append(b)
        open_rooms |= 1 << room
    return bins


def fitness(lengths: list[int], bins: list[list[int]], capacity: int) -> tuple[int, float]:
    """Fewer bins first; among equals, a few well-filled ones beside loose ones."""
    return -len(bins), sum((sum(lengths[i] for i in members) / capacity) ** 2 for members in bins)


def crossover(lengths: list[int], giver: list[list[int]], taker: list[list[int]], capacity: int,
              rng: random.Random) -> list[list[int]]:
    """A child with whole well-filled bins of one parent and what remains of the other."""
    by_fill = sorted(giver, key=lambda members: -sum(lengths[i] for i in members))
    well_filled = by_fill[:max(1, len(by_fill) // 2)]
    injected = rng.sample(well_filled, max(1, len(well_filled) // 2))
    placed = {i for members in injected for i in members}
    kept, displaced = [], []
    for members in taker:
        if placed.isdisjoint(members):
            kept.append(members)
        else:
            displaced += [i for i in members if i not in placed]
    displaced.sort(key=lambda i: (-lengths[i], i))
    return best_fit(lengths, displaced, [list(members) for members in injected + kept], capacity)


def evolve(lengths: list[int], population: list[list[list[int]]], capacity: int, seed: int,
           generations: int = GENERATIONS, size: int = POPULATION) -> list[list[list[int]]]:
    """Packings of one block after some generations, best first; stops at the least possible count."""
    rng = random.Random(seed)
    fewest = -(-sum(lengths) // capacity)
    rank = lambda bins: fitness(lengths, bins, capacity)
    population = list(population)
    while len(population) < size:
        if population and len(max(population, key=rank)) <= fewest:
            break
        blur = 0.2 * bool(population)  # the first is best-fit decreasing, the others vary its order
        order = sorted(range(len(lengths)), key=lambda i: -lengths[i] * (1 + blur * rng.random()))
        population.append(best_fit(lengths, order, [], capacity))
    population.sort(key=rank, reverse=True)
    for _ in range(generations):
        if len(population[0]) <= fewest:
            break
        giver, taker = rng.sample(population, 2)
        child = crossover(lengths, giver, taker, capacity, rng)
        if rank(child) > rank(population[-1]):
            population[-1] = child
            population.sort(key=rank, reverse=True)
    return population[:size]


def as_bins(numbers: list[int]) -> list[list[int]]:
    """Bins from each piece's bin number."""
    bins: list[list[int]] = [[] for _ in range(max(numbers) + 1)]
    for i, b in enumerate(numbers):
        bins[b].append(i)
    return bins


def as_numbers(bins: list[list[int]], count: int) -> list[int]:
    numbers = [0] * count
    for b, members in enumerate(bins):
        for i in members:
            numbers[i] = b
    return numbers


def epoch(lengths: Column, population: Column, seed: Column, capacity: int) -> Column:
    """One epoch of an island; a packing is an array with the bin number of each piece."""

    @arrow_udf("array<array<int>>")
    def run(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for sizes, packings, seeds in batches:
            evolved = []
            for one, known, number in zip(sizes, packings, seeds.to_pylist()):
                one = one.as_py()
                found = evolve(one, [as_bins(p) for p in known.as_py()], capacity, number)
                evolved.append([as_numbers(bins, len(one)) for bins in found])
            yield pa.array(evolved, pa.list_(pa.list_(pa.int32())))

    return run(lengths, population, seed)


def pack_blocks(pieces: DataFrame, n_blocks: int, capacity: int, first_id: int) -> DataFrame:
    """Pack each block of pieces on its islands and keep the best packing.

    ``pieces`` has ``length`` and ``piece_key`` (unique); returns them with ``sequence_id``
    and ``filled``, the tokens in that sequence.
    """
    blocks = (pieces.groupBy(F.pmod(F.xxhash64("piece_key"), F.lit(n_blocks)).alias("block"))
              .agg(F.sort_array(F.collect_list(F.struct("length", "piece_key")), asc=False).alias("items")))
    islands = (blocks.withColumn("island", F.explode(F.array(*map(F.lit, range(ISLANDS)))))
               .withColumn("packings", F.array().cast("array<array<int>>")))
    ring = Window.partitionBy("block").orderBy("island")
    around = ring.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    for number in range(EPOCHS):
        if number:
            best = F.col("packings")[0]
            migrant = F.coalesce(F.lag(best).over(ring), F.last(best).over(around))
            islands = islands.withColumn("packings", F.array_distinct(F.concat(F.array(migrant), "packings")))
        seed = F.xxhash64("block", "island", F.lit(number))
        # Migration brings a block's islands together; apart again, they evolve side by side, one epoch a task.
        islands = islands.repartition(min(10_000, n_blocks * ISLANDS), "block", "island").withColumn("packings", epoch(F.col("items.length"), F.col("packings"), seed, capacity))
    best = F.col("packings")[0]
    chosen = islands.groupBy("block").agg(F.min_by(F.struct("items", best.alias("bins")),
                                                   F.struct(F.array_max(best), "island")).alias("of"))
    return (chosen.select("block", F.explode(F.arrays_zip("of.items", "of.bins")).alias("one"))
            .select("one.items.*", (F.lit(first_id) + F.col("block") * F.lit(2 * BLOCK_PIECES) + F.col("one.bins"))
                    .alias("sequence_id"))
            .withColumn("filled", F.sum("length").over(Window.partitionBy("sequence_id"))))


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign pieces of at most ``capacity`` tokens to as few sequences as it can.

    Adds ``sequence_id`` and ``offset``, the place within the sequence, without gaps from
    0. Every row is a piece of its own, repeated rows too; an empty table stays empty.
    ``length`` must be 1 to ``capacity``.
    """
    spark = pieces.sparkSession
    folder = run_dir(spark, "packing")
    columns = pieces.columns
    # Written once: packing reads the lengths several times, and the rows once more at the end.
    pieces.select(F.struct(*map(F.col, columns)).alias("row"), "length", F.expr("uuid()").alias("piece_key")) \
        .write.parquet(f"{folder}/pieces")
    stored = spark.read.parquet(f"{folder}/pieces")
    keys = stored.select("length", "piece_key")
    n_blocks = 1 + keys.count() // BLOCK_PIECES
    pack_blocks(keys, n_blocks, capacity, 0).write.parquet(f"{folder}/first")
    first = spark.read.parquet(f"{folder}/first")
    loose = first.where(F.col("filled") < F.lit(LOOSE * capacity))
    again = pack_blocks(loose.select("length", "piece_key"), 1 + loose.count() // BLOCK_PIECES, capacity, 1 << 62)
    packed = first.where(F.col("filled") >= F.lit(LOOSE * capacity)).unionByName(again)
    before = (Window.partitionBy("sequence_id").orderBy("piece_key")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = packed.withColumn("offset", F.sum("length").over(before) - F.col("length"))
    return (stored.select("row", "piece_key").join(placed.select("piece_key", "sequence_id", "offset"), "piece_key")
            .select("row.*", "sequence_id", "offset"))


def token_bytes(text: Column, vocabulary: str, end_id: int) -> Column:
    """Token ids of a text with the end id behind, as little-endian 32-bit integers."""

    @arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, end = word_ids(vocabulary), pack_ids([end_id])
        for batch in small_batches(batches):
            yield pa.array([ids + end for ids in encoder.encode_all(batch)], pa.binary())

    return encode(F.coalesce(text, F.lit("")))


def cut_pieces(docs: DataFrame, vocabulary: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenised documents, cut where longer than ``capacity``: one row per piece.

    Returns doc_id, piece (from 0), start (ids of the document before it), length and
    ids_crc32. A null or empty text is one piece holding the end id alone.
    """
    size = capacity * ID_BYTES
    cut = F.expr(f"""transform(sequence(0, cast((octet_length(ids) - 1) div {size} as int)), i -> named_struct(
        'piece', i, 'start', cast(i as bigint) * {capacity},
        'length', octet_length(substring(ids, i * {size} + 1, {size})) div {ID_BYTES},
        'ids_crc32', crc32(substring(ids, i * {size} + 1, {size}))))""")
    return (docs.select("doc_id", token_bytes(F.col("text"), vocabulary, end_id).alias("ids"))
            .select("doc_id", F.explode(cut).alias("cut")).select("doc_id", "cut.*"))
