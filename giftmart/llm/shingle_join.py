"""Near-duplicate documents: an exact Jaccard join of word-shingle sets.

Sets are dealt into size-banded tiles. A pair similar enough differs in at most a known
number of shingles, so of a few more segments of the hash range than that, at least one
is the same in both: sets meet in a tile only if they agree on a whole segment, and no
pair is missed. In a tile, hashed bitmaps bound the overlap from above (each bit is the
parity of the shingles that fall on it, so set bits of the exclusive-or are differences
for certain), and sorted arrays are intersected exactly for what is left.

Equal sets are one set from the start. The sets of a tile are first compared with its
smallest member only, then those left over with a few members of the tile's largest group;
whatever that links needs no further comparison among itself. Only pairs from different
groups are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.functions import arrow_udf

from giftmart.llm.components import connected_components
from giftmart.session import run_dir

BAND = 1.5
SPARE = 2
# Members of a tile's largest group that others are compared with, and earlier tiles that a set keeps in mind.
SAMPLED, REMEMBERED = 8, 12
# Longs of a bitmap, and the set size from which it is added: small ones say nothing about large sets.
BITMAPS = [(8, 0), (32, 900), (256, 3500)]
BOUNDS = np.unique(np.ceil(BAND ** np.arange(1, 100)).astype(np.float64))
ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over the whole range."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles (A-Z lower-cased, ASCII white space).

    A text with fewer words is one shingle; one without words has none.
    """
    found = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    total = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        total = scramble(total + hashes[i:len(hashes) - size + 1 + i]) * ODD[i % 3]
    return np.unique(scramble(total))


def tile_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys under which a set meets every other one at least ``percent`` % similar."""
    n = len(shingles)
    own, lowest = np.searchsorted(BOUNDS, [n, -(-n * percent // 100)], side="right")
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(scramble(shingles + ODD[0]), dtype=np.uint64)])
    keys = []
    for band in range(lowest, own + 1):
        most = int(BOUNDS[band]) - 1  # of the smaller set of a pair
        differing = (100 - percent) * (most + most * 100 // percent) // (100 + percent)
        if differing:
            spare = SPARE + differing // 3
            segments = differing + 1 + spare
            edges = (np.arange(1, segments, dtype=np.float64) * (2.0 ** 64 / segments)).astype(np.uint64)
            cuts = np.concatenate([[0], np.searchsorted(shingles, edges), [n]])
            filled = np.flatnonzero(np.diff(cuts))
            if segments - len(filled) > spare:
                filled = np.arange(segments)  # so many empty ones may be all that two sets share
            content = sums[cuts[filled + 1]] - sums[cuts[filled]]
            keys.append(scramble(content + filled.astype(np.uint64) * ODD[1] + np.array([band], np.uint64) * ODD[2]))
    return np.concatenate(keys).view(np.int64) if keys else np.empty(0, np.int64)


def bitmaps(shingles: np.ndarray) -> np.ndarray:
    """One after the other, the bitmaps that suit the set's size. Bit i is the parity of the shingles on it."""
    found = []
    for longs, from_size in BITMAPS:
        if len(shingles) >= from_size:
            at = (shingles >> np.uint64(32)) % np.uint64(64 * longs)
            found.append(np.packbits(np.bincount(at.astype(np.int64), minlength=64 * longs).astype(np.uint8) & 1).view(np.int64))
    return np.concatenate(found)


def list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)])
    values = np.concatenate(arrays) if arrays else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.astype(np.int64, copy=False)))


def sketch(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: size of its set, a digest equal for equal sets, tile keys and bitmap."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                sets = [shingle_set(text, words) for text in batch["text"].to_pylist()]
                digests = [xxhash.xxh3_128_hexdigest(s.tobytes()) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array(map(len, sets), pa.int64()), pa.array(digests, pa.string()),
                     list_array([tile_keys(s, percent) for s in sets]), list_array([bitmaps(s) for s in sets])],
                    names=["doc_id", "n_shingles", "digest", "keys", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, digest string, keys array<long>, bits array<long>")


def shingles_of(text: Column, words: int) -> Column:
    """Sorted shingle hashes of a text column, as signed integers."""

    @arrow_udf("array<long>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield list_array([np.sort(shingle_set(text, words).view(np.int64)) for text in batch.to_pylist()])

    return run(text)


def shared_shingles(left: Column, right: Column) -> Column:
    """Size of the intersection of two sorted arrays."""

    @arrow_udf("long")
    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch in batches:
            counts = []
            (a, a_ends), (b, b_ends) = ((s.values.to_numpy(), s.offsets.to_numpy()) for s in batch)
            for i in range(len(batch[0])):
                x, y = a[a_ends[i]:a_ends[i + 1]], b[b_ends[i]:b_ends[i + 1]]
                at = np.minimum(np.searchsorted(y, x), len(y) - 1)
                counts.append(int((y[at] == x).sum()))
            yield pa.array(counts, pa.int64())

    return run(left, right)


def may_link(percent: int) -> Column:
    """Whether the sizes and bitmaps of sets ``a`` and ``b`` allow the similarity."""
    allowed = (F.col("a.n_shingles") + F.col("b.n_shingles")) * (100 - percent)
    longs = BITMAPS[0][0]
    possible = sum(F.bit_count(F.col("a.bits")[i].bitwiseXOR(F.col("b.bits")[i])) for i in range(longs)) * (100 + percent) <= allowed
    for more, _ in BITMAPS[1:]:
        x, y = (F.slice(F.col(f"{side}.bits"), longs + 1, more) for side in "ab")
        # Where one set has no such bitmap, nothing is known to differ.
        differing = F.zip_with(x, y, lambda p, q: F.coalesce(F.bit_count(p.bitwiseXOR(q)), F.lit(0)))
        possible &= F.aggregate(differing, F.lit(0), lambda total, n: total + n) * (100 + percent) <= allowed
        longs += more
    return possible


def exact_links(pairs: DataFrame, docs: DataFrame, words: int, percent: int, folder: str) -> DataFrame:
    """Those pairs (``a``, ``b``) of set ids that are similar enough, by exact intersection."""
    spark = pairs.sparkSession
    pairs.write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id")
    texts.select("doc_id", shingles_of(F.col("text"), words).alias("s")).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    both = (pairs.join(sets.select(F.col("doc_id").alias("b"), F.col("s").alias("sb")), "b")
            .join(sets.select(F.col("doc_id").alias("a"), F.col("s").alias("sa")), "a"))
    shared = both.select("a", "b", (F.size("sa") + F.size("sb")).alias("sizes"),
                         shared_shingles(F.col("sa"), F.col("sb")).alias("shared"))
    shared.where(100 * F.col("shared") >= percent * (F.col("sizes") - F.col("shared"))) \
        .select("a", "b").write.parquet(f"{folder}/links")
    return spark.read.parquet(f"{folder}/links")


def sampled_pairs(labelled: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of a few members of each tile's largest group with every set outside it.

    Members are chosen by their smallest hashes, so tiles with much the same members agree.
    """
    chosen = F.array(*[F.min(F.struct(F.xxhash64("set_id", F.lit(i)), "set_id"))["set_id"] for i in range(SAMPLED)])
    sizes = labelled.groupBy("key", "group").agg(F.count("*").alias("size"), F.array_distinct(chosen).alias("members"))
    largest = (sizes.groupBy("key").agg(F.max(F.struct("size", "group", "members")).alias("of"), F.count("*").alias("groups"))
               .where("groups > 1").select("key", F.col("of.group").alias("main"), "of.members"))
    return (labelled.join(largest, "key").where(F.col("group") != F.col("main"))
            .select(F.explode("members").alias("a"), F.col("set_id").alias("b")).distinct())


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` %.

    Returns doc_id, n_shingles and component_id, the smallest doc_id that a document reaches
    through links. Null, empty and blank texts have no shingles and stay alone. ``doc_id``
    must be unique; a row without one belongs to no group (null component_id). An empty table gives no rows.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "near-duplicates")
    sketch(docs, words, percent).write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")
    (sketches.where("n_shingles > 0 and doc_id is not null").groupBy("digest")
     .agg(F.min("doc_id").alias("set_id"), *(F.any_value(n).alias(n) for n in ("n_shingles", "bits")))
     .write.parquet(f"{folder}/sets"))
    sets = spark.read.parquet(f"{folder}/sets")
    sizes = sets.select("set_id", "n_shingles", "bits")

    in_tile = Window.partitionBy("key").orderBy("set_id")
    keys = sketches.join(sets.select("set_id"), F.col("doc_id") == F.col("set_id"), "left_semi")
    tiles = (keys.select(F.col("doc_id").alias("set_id"), F.explode("keys").alias("key"))
             .select("key", "set_id", F.first("set_id").over(in_tile.rowsBetween(Window.unboundedPreceding, 0)).alias("first"),
                     F.lead("set_id").over(in_tile).alias("next")))
    tiles.where("first < set_id or next is not null").drop("next").write.parquet(f"{folder}/tiles")
    tiles = spark.read.parquet(f"{folder}/tiles")

    def candidates(pairs: DataFrame) -> DataFrame:
        a, b = (sizes.select(F.col("set_id").alias(n), F.struct("n_shingles", "bits").alias(f"of_{n}")) for n in "ab")
        known = pairs.join(b, "b").join(a, "a")
        return known.select("a", "b", F.struct("of_a.*").alias("x"), F.struct("of_b.*").alias("y"))

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        near = candidates(pairs).select(F.struct(F.col("a").alias("id"), "x.*").alias("a"), F.struct(F.col("b").alias("id"), "y.*").alias("b"))
        possible = near.where(may_link(percent)).select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))
        return exact_links(possible, docs, words, percent, f"{folder}/{name}")

    def grouped(links: DataFrame) -> DataFrame:
        """The sets of all tiles with the group that these links put them in."""
        groups = connected_components(links).withColumnRenamed("id", "set_id")
        return tiles.join(groups, "set_id", "left").select("key", "set_id", F.coalesce("component", "set_id").alias("group"))

    # Each set against the smallest one it meets anywhere.
    links = linked(tiles.where("first < set_id").groupBy(F.col("set_id").alias("b")).agg(F.min("first").alias("a")), "star")
    # Sets still outside a tile's largest group against a few of that group's members.
    links = links.union(linked(sampled_pairs(grouped(links)), "sampled"))

    # What is still apart meets pair by pair, in the tiles that hold more than one group.
    labelled = grouped(links)
    mixed = (labelled.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high"))
             .where("low < high").select("key"))
    # Similar sets share many tiles. Two that have met in one of the last few need no comparison again.
    lately = Window.partitionBy("set_id").orderBy("key").rowsBetween(-REMEMBERED, -1)
    members = (labelled.join(mixed, "key").withColumn("met_in", F.collect_list("key").over(lately))
               .join(sizes, "set_id"))
    across = (members.alias("a").join(members.alias("b"), (F.col("a.key") == F.col("b.key"))
                                      & (F.col("a.group") < F.col("b.group")) & may_link(percent)
                                      & ~F.arrays_overlap("a.met_in", "b.met_in"))
              .select(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b")).distinct())
    links = links.union(exact_links(across, docs, words, percent, f"{folder}/across"))

    groups = connected_components(links)
    found = (sets.select("digest", "set_id").join(groups.withColumnRenamed("id", "set_id"), "set_id", "left")
             .select("digest", F.coalesce("component", "set_id").alias("component")))
    return (sketches.select("doc_id", "n_shingles", "digest").join(found, "digest", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component"))
                    .otherwise(F.col("doc_id")).alias("component_id")))
