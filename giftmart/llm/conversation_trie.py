"""The trie of conversation prefixes, with its shared prefixes found through a count-min sketch.

A prefix is known by its digest, the exclusive-or of hashes of its turns and their places.
All digests are counted in a small sketch first. Its counters are never too low, so a prefix with a count
of one occurs in a single conversation, and so do all longer ones: that tail of the conversation is a branch
of its own and needs no grouping. Only prefixes that may be shared are shuffled and grouped exactly.

The smallest conversation of a node owns it. Deeper down a conversation's path it stays the
owner, so for each one the depth at which that begins is enough to sum over subtrees without walking them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.functions import arrow_udf

from giftmart.session import run_dir

CHUNK_BITS = 12  # turns of a conversation that one task puts in order: 2 ** 12
IDS_BITS = 8
CELLS_PER_PREFIX = 8
MOST_CELLS = 2 ** 25  # bytes of each of the sketch's two rows
SEGMENT = 2 ** 16
NODE = ["depth", "x", "y"]


def running(turns: DataFrame, place: Column, order: list[str], sums: dict[str, Column], xors: dict[str, Column]) -> DataFrame:
    """Add running totals within each conversation, in chunks of neighbouring places.

    Every chunk starts from the totals of those before it, so a conversation of any length is shared by many tasks.
    """
    turns = turns.withColumn("chunk", F.coalesce(F.shiftright(place, CHUNK_BITS), F.lit(-2 ** 63)))
    totals = {name: F.sum(value) for name, value in sums.items()} | {name: F.bit_xor(value) for name, value in xors.items()}
    within = Window.partitionBy("conv_id", "chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = turns.groupBy("conv_id", "chunk").agg(*(total.alias(name) for name, total in totals.items()))
    earlier = {**{name: F.sum(name) for name in sums}, **{name: F.bit_xor(name) for name in xors}}
    starts = chunks.select("conv_id", "chunk", *(F.coalesce(total.over(before), F.lit(0)).alias(f"{name}_before") for name, total in earlier.items()))
    both = turns.withColumns({name: total.over(within) for name, total in totals.items()}).join(starts, ["conv_id", "chunk"])
    return (both.withColumns({name: F.col(name) + F.col(f"{name}_before") for name in sums}
                             | {name: F.col(name).bitwiseXOR(F.col(f"{name}_before")) for name in xors})
            .drop("chunk", *(f"{name}_before" for name in totals)))


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """Turns as two hashes and a length, numbered from 1 within their conversation.

    Turns without a number come first. Of equal numbers, the order depends on role and text only.
    """
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit("b"), text, role).alias("b"), F.length(text).cast("long").alias("chars"))
    return running(turns, F.col("turn"), ["turn", "a", "b"], {"place": F.lit(1)}, {}).drop("turn")


def share_openings(turns: DataFrame, every: int = 100, most: int = 5) -> tuple[DataFrame, DataFrame]:
    """Conversations rebuilt on the opening turns of an earlier one, and the list of all their ids.

    Conversation c takes its first h turns from conversation c - c % ``every`` (all, if that has fewer), where h is
    the CRC-32 of its decimal id modulo ``most`` + 1, and goes on with its own turns after the first h.
    """
    h = F.crc32(F.col("conv_id").cast("string")) % (most + 1)
    opening = F.sort_array(F.collect_list(F.struct("place", "a", "b", "chars")))
    openings = (turns.where((F.col("conv_id") % every == 0) & (F.col("place") <= most))
                .groupBy(F.col("conv_id").alias("opener")).agg(opening.alias("opening")))
    plans = (turns.select("conv_id").distinct().withColumns({"h": h, "opener": F.col("conv_id") - F.col("conv_id") % every})
             .join(openings, "opener", "left")
             .withColumn("opening", F.coalesce(F.slice("opening", F.lit(1), F.col("h").cast("int")), F.array())))
    taken = plans.select("conv_id", F.inline("opening"))
    own = (turns.join(plans.select("conv_id", "h", F.size("opening").alias("taken")), "conv_id").where("place > h")
           .withColumn("place", F.col("place") - F.col("h") + F.col("taken")))
    return taken.unionByName(own.select(taken.columns)), plans.select("conv_id")


def prefixes(turns: DataFrame) -> DataFrame:
    """Every prefix of every conversation: its depth and digest (``x``, ``y``), those of the prefix before it, and lengths.

    ``before`` are the characters of all turns but the last.
    """
    hashed = turns.select("conv_id", F.col("place").alias("depth"), "chars", F.xxhash64("place", "a", "b").alias("own_x"),
                          F.xxhash64("b", "place", "a").alias("own_y"))
    found = running(hashed, F.col("depth"), ["depth"], {"until": F.col("chars")}, {"x": F.col("own_x"), "y": F.col("own_y")})
    return found.select("conv_id", *NODE, F.col("x").bitwiseXOR(F.col("own_x")).alias("parent_x"), F.col("y").bitwiseXOR(F.col("own_y")).alias("parent_y"),
                        (F.col("until") - F.col("chars")).alias("before"), "until")


def add_counts(sketch: np.ndarray, cells: np.ndarray) -> None:
    """Count cells of one of the sketch's rows; two means two or more."""
    cells, counts = np.unique(cells, return_counts=True)
    sketch[cells] = np.minimum(sketch[cells] + np.minimum(counts, 2), 2)


def build_sketch(digests: DataFrame, cells: int) -> np.ndarray:
    """Count-min sketch of digests (``x``, ``y``): two rows of ``cells`` counters, which stop at two.

    Tasks count for themselves; their sketches are added up piece by piece.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = np.zeros((2, cells), np.uint8)
        for batch in batches:
            for row, digest in zip(sketch, batch.columns):
                add_counts(row, digest.to_numpy() & (cells - 1))
        parts = sketch.reshape(-1, min(SEGMENT, cells))
        for i in np.flatnonzero(parts.any(axis=1)):
            yield pa.RecordBatch.from_pydict({"part": pa.array([i], pa.int32()), "counts": [parts[i].tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, total = None, None
        done = lambda: pa.RecordBatch.from_pydict({"part": pa.array([current], pa.int32()), "counts": [total.tobytes()]})
        for batch in batches:
            for part, counts in zip(batch["part"].to_pylist(), batch["counts"]):
                counts = np.frombuffer(counts.as_buffer(), np.uint8)
                if part == current:
                    total = np.minimum(total + counts, 2)
                else:
                    if current is not None:
                        yield done()
                    current, total = part, counts
        if current is not None:
            yield done()

    schema = "part int, counts binary"
    merged = digests.select("x", "y").mapInArrow(count, schema).repartition("part").sortWithinPartitions("part").mapInArrow(add, schema)
    sketch = np.zeros((2, cells), np.uint8)
    for row in merged.toLocalIterator():  # 2 * MOST_CELLS bytes in all
        sketch.reshape(-1, min(SEGMENT, cells))[row["part"]] = np.frombuffer(row["counts"], np.uint8)
    return sketch


def surely_alone(digests: DataFrame, count: int) -> Column:
    """Whether a digest (``x``, ``y``) of the table occurs once for certain.

    The sketch grows with ``count``, the number of digests, up to its largest size. Past that it
    proves fewer to be alone, and more are grouped exactly.
    """
    cells = min(MOST_CELLS, 1 << max(10, (CELLS_PER_PREFIX * count).bit_length()))
    known = digests.sparkSession.sparkContext.broadcast(build_sketch(digests, cells))

    @arrow_udf("boolean")
    def look_up(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch in batches:
            counts = [row[digest.to_numpy() & (cells - 1)] for row, digest in zip(known.value, batch)]
            yield pa.array(np.minimum(*counts) == 1)

    return look_up("x", "y")


def ids_digest(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ascending ids (``conv_id``, distinct) that end at each node.

    The ids of a node are put together in portions, which are then hashed one after the other without being held at once.
    """
    portions = (ends.groupBy(*NODE, F.shiftright("conv_id", IDS_BITS).alias("portion"))
                .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        done = lambda: pa.RecordBatch.from_pylist([dict(zip(NODE, current), ends_sha256=digest.hexdigest())], schema=pa.schema(
            [("depth", pa.int64()), ("x", pa.int64()), ("y", pa.int64()), ("ends_sha256", pa.string())]))
        for batch in batches:
            for *node, ids in zip(*(batch[name].to_pylist() for name in (*NODE, "ids"))):
                if node == current:
                    digest.update(b"," + ids.encode())
                else:
                    if current is not None:
                        yield done()
                    current, digest = node, hashlib.sha256(ids.encode())
        if current is not None:
            yield done()

    return (portions.repartition(*NODE).sortWithinPartitions(*NODE, "portion").select(*NODE, "ids")
            .mapInArrow(run, "depth long, x long, y long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """One row for each distinct prefix of the conversations, the empty one (depth 0) included.

    ``turns`` has conv_id, place (from 1, without gaps), a, b (hashes of the turn) and chars; ``ids`` has every conv_id once,
    those without turns too. Returns conv_id (the smallest with this prefix), depth, parent_conv_id, n_convs,
    n_children, n_leaves and saved_tokens (characters that needn't be stored again) of the subtree, and ends_sha256 of the
    conversations that are just this prefix. Without conversations there is no row.
    """
    spark, folder = turns.sparkSession, run_dir(turns.sparkSession, "conversation-trie")
    prefixes(turns).write.parquet(f"{folder}/prefixes")
    found = spark.read.parquet(f"{folder}/prefixes")
    alone = surely_alone(found, found.count())
    paths = found.withColumn("alone", alone).groupBy("conv_id").agg(
        F.max("depth").alias("length"), F.max("until").alias("total"), F.min(F.when(F.col("alone"), F.col("depth"))).alias("alone_from"))
    paths = ids.join(paths, "conv_id", "left").fillna(0, ["length", "total"]).withColumn("alone_from", F.coalesce("alone_from", F.lit(2 ** 62)))
    paths.write.parquet(f"{folder}/paths")
    paths = spark.read.parquet(f"{folder}/paths")
    found.join(paths, "conv_id").write.parquet(f"{folder}/screened")
    screened = spark.read.parquet(f"{folder}/screened")

    zero = [F.lit(0).cast("long").alias(name) for name in (*NODE, "parent_x", "parent_y", "before", "until")]
    members = screened.where("depth <= alone_from").unionByName(paths.select("*", *zero))
    ends_here = (F.col("depth") == F.col("length")).cast("long")
    nodes = members.groupBy(*NODE).agg(F.min("conv_id").alias("owner"), F.count("*").alias("n"), F.sum(ends_here).alias("n_ends"),
                                       *(F.any_value(name).alias(name) for name in ("parent_x", "parent_y", "before")))
    nodes.write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    owners = nodes.groupBy(F.col("owner").alias("conv_id")).agg(
        F.min(F.struct("depth", "before")).alias("first"), F.max(F.expr("n = n_ends")).alias("owns_leaf"))

    # Sums over a node's subtree are sums over its conversations. What a conversation shares with
    # smaller ones is saved; what it owns is counted once.
    known = (members.join(owners, "conv_id", "left")
             .withColumn("owned_from", F.coalesce("first.depth", F.lit(2 ** 62))))
    next_depth = F.col("depth") + 1
    sums = known.groupBy(*NODE).agg(
        F.sum(((F.col("owned_from") <= next_depth) & (F.col("length") >= next_depth)).cast("long")).alias("n_children"),
        F.sum((F.coalesce("owns_leaf", F.lit(False)) | (F.col("length") > F.col("alone_from"))).cast("long")).alias("n_leaves"),
        F.sum(F.when(F.col("owned_from") > F.col("depth"), F.coalesce("first.before", "total") - F.col("before")).otherwise(0)).alias("saved_tokens"))
    ends = ids_digest(members.where("depth = length").select(*NODE, "conv_id"))

    # A node's owner owns its parent too, except where its own part of the path begins.
    begins = nodes.join(owners.select(F.col("conv_id").alias("owner"), "first"), "owner").where("depth = first.depth and depth > 0")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("x").alias("parent_x"), F.col("y").alias("parent_y"), F.col("owner").alias("parent_owner"))
    parent_of = begins.join(parents, ["depth", "parent_x", "parent_y"]).select(*NODE, "parent_owner")
    nothing = hashlib.sha256(b"").hexdigest()
    grouped = (nodes.join(sums, NODE).join(ends, NODE, "left").join(parent_of, NODE, "left")
               .select(F.col("owner").alias("conv_id"), "depth", F.when(F.col("depth") > 0, F.coalesce("parent_owner", "owner")).alias("parent_conv_id"),
                       F.col("n").alias("n_convs"), "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256")))
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    is_last = F.col("depth") == F.col("length")
    tails = screened.where("depth > alone_from").select(
        "conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), one.alias("n_convs"), F.when(is_last, zero).otherwise(one).alias("n_children"),
        one.alias("n_leaves"), zero.alias("saved_tokens"), F.when(is_last, F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(nothing).alias("ends_sha256"))
    return grouped.unionByName(tails)
