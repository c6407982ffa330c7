"""Removing lines that repeat across documents, through sharded minimal perfect hashes.

Lines are reduced to 128-bit hashes. Those found in several documents go into shards; a
minimal perfect hash gives each of a shard's lines a slot in compact arrays: a
fingerprint, the number of documents and the first document. The hashes of the
documents' lines are then streamed past the arrays of their shard, so line texts are
never joined or grouped. A shard with very frequent lines is copied, and its documents
are dealt over the copies.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

from giftmart.llm.columns import beside_own_columns, with_computed
from giftmart.session import run_dir

WHITE_SPACE = b" \t\n\x0b\x0c\r"
SHARD_LINES = 65_536
PROBES_PER_COPY = 2_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)


def line_hashes(text: str, min_chars: int) -> list[int]:
    """128-bit hash of each line's key (trimmed, A-Z lower-cased); 0 for keys that are too short."""
    hashes = []
    for line in text.encode().split(b"\n"):
        key = line.strip(WHITE_SPACE).lower()
        long_enough = len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars)
        hashes.append(xxhash.xxh3_128_intdigest(key) if long_enough else 0)
    return hashes


def hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row for each document and distinct line in it: doc_id, and the hash in two halves."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, halves = [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                found = set(line_hashes(text, min_chars)) - {0}
                ids += [doc_id] * len(found)
                halves += [h.to_bytes(16, "little") for h in found]
            pairs = np.frombuffer(b"".join(halves), "<i8").reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *map(pa.array, pairs.T.copy())],
                                             names=["doc_id", "hash", "fingerprint"])

    known = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    return known.mapInArrow(run, "doc_id long, hash long, fingerprint long")


def places(hashes: np.ndarray, fingerprints: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where a level of the perfect hash puts each line."""
    mixed = (hashes.view(np.uint64) ^ (fingerprints.view(np.uint64) * np.uint64(2 * level + 1))) * MIX
    mixed = (mixed ^ (mixed >> np.uint64(29))) * MIX
    return ((mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)


def build_shard(hashes: np.ndarray, fingerprints: np.ndarray, counts: np.ndarray, first: np.ndarray) -> bytes:
    """Perfect hash and arrays of one shard.

    On each level a line takes a place that no other wants; the rest go to the next level.
    A line's slot is the number of places taken before its own.
    """
    left = np.arange(len(hashes))
    slots, sizes, taken, used = np.zeros(len(hashes), np.int64), [], [], 0
    while len(left):
        size = 2 * len(left) + 1
        at = places(hashes[left], fingerprints[left], len(sizes), size)
        alone = np.bincount(at, minlength=size) == 1
        placed = alone[at]
        slots[left[placed]] = used + (np.cumsum(alone) - 1)[at[placed]]
        used += int(alone.sum())
        sizes.append(size)
        taken.append(alone)
        left = left[~placed]
    order = np.argsort(slots)
    buffer = io.BytesIO()
    np.savez(buffer, sizes=sizes, taken=np.packbits(np.concatenate(taken)), fingerprints=fingerprints[order],
             counts=counts[order], first=first[order])
    return buffer.getvalue()


class LineShard:
    """The arrays of one shard, ready to be probed."""

    def __init__(self, blob: bytes):
        with np.load(io.BytesIO(blob)) as arrays:
            self.sizes = arrays["sizes"]
            self.fingerprints, self.counts, self.first = (arrays[n] for n in ("fingerprints", "counts", "first"))
            taken = np.unpackbits(arrays["taken"], count=int(self.sizes.sum())).astype(bool)
        self.slot_at = np.where(taken, np.cumsum(taken) - 1, -1)

    def repeated_elsewhere(self, doc_ids: np.ndarray, hashes: np.ndarray, fingerprints: np.ndarray,
                           min_docs: int) -> np.ndarray:
        """Whether each line is held by enough documents, of which this one isn't the first."""
        slots, begin = np.full(len(hashes), -1), 0
        for level, size in enumerate(self.sizes):
            open_lines = np.flatnonzero(slots < 0)
            slots[open_lines] = self.slot_at[begin + places(hashes[open_lines], fingerprints[open_lines], level, size)]
            begin += size
        return ((slots >= 0) & (self.fingerprints[slots] == fingerprints) & (self.counts[slots] >= min_docs)
                & (self.first[slots] != doc_ids))


def shard_arrays(lines: Column) -> Column:
    """Arrays of a shard from its lines: array of (hash, fingerprint, n_docs, first_doc)."""

    @arrow_udf("binary")
    def build(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([build_shard(*(np.array(column) for column in zip(*(line.values() for line in shard))))
                            for shard in batch.to_pylist()], pa.binary())

    return build(lines)


def probe(lines: DataFrame, shards: DataFrame, min_docs: int) -> DataFrame:
    """Lines (doc_id, hash) to drop: each shard's arrays meet the lines that belong to it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, shard = None, None
        for batch in batches:
            numbers = batch["shard"].to_numpy()
            blobs = batch["arrays"]
            doc_ids, hashes, fingerprints = (batch[n].fill_null(0).to_numpy() for n in ("doc_id", "hash", "fingerprint"))
            is_arrays = np.asarray(blobs.is_valid())
            cuts = np.flatnonzero(is_arrays | np.append(True, numbers[1:] != numbers[:-1]))
            for a, b in zip(cuts, [*cuts[1:], len(numbers)]):
                if is_arrays[a]:
                    current, shard = numbers[a], LineShard(blobs[int(a)].as_py())
                    a += 1
                if a < b and current == numbers[a]:
                    drop = shard.repeated_elsewhere(doc_ids[a:b], hashes[a:b], fingerprints[a:b], min_docs)
                    yield pa.RecordBatch.from_arrays([pa.array(doc_ids[a:b][drop]), pa.array(hashes[a:b][drop])],
                                                     names=["doc_id", "hash"])

    copies = F.broadcast(shards.select("shard", "copies")) if shards.count() <= 1_000_000 else shards.select("shard", "copies")
    dealt = (lines.join(copies, "shard")
             .select("shard", F.pmod(F.xxhash64("doc_id"), F.col("copies")).alias("copy"), "doc_id", "hash",
                     "fingerprint", F.lit(None).cast("binary").alias("arrays")))
    arrays = shards.select("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)).alias("copy"),
                           *(F.lit(None).cast("long").alias(n) for n in ("doc_id", "hash", "fingerprint")), "arrays")
    return (arrays.unionByName(dealt).repartition("shard", "copy")
            .sortWithinPartitions("shard", "copy", F.col("arrays").isNull())
            .select("shard", "doc_id", "hash", "fingerprint", "arrays")
            .mapInArrow(run, "doc_id long, hash long"))


def without_lines(text: Column, dropped: Column, min_chars: int) -> Column:
    """Text without the lines of these hashes, and how many lines went."""

    @arrow_udf("struct<text string, n_dropped long>")
    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, hashes in batches:
            kept, counts = texts.to_pylist(), [0] * len(texts)
            for i, found in enumerate(hashes.to_pylist()):
                if found:
                    drop, lines = {h & (1 << 64) - 1 for h in found}, kept[i].split("\n")
                    stay = [line for line, h in zip(lines, line_hashes(kept[i], min_chars))
                            if not h or h & (1 << 64) - 1 not in drop]
                    kept[i], counts[i] = "\n".join(stay), len(lines) - len(stay)
            yield pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(counts, pa.int64())],
                                             names=["text", "n_dropped"])

    return run(text, dropped)


@beside_own_columns
def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """Keep a line that several documents hold only in the one with the smallest doc_id.

    Lines are compared trimmed and with A-Z lower-cased; shorter keys than ``min_chars``
    characters always stay. ``text`` becomes the remaining lines, and ``n_lines`` (before)
    and ``n_dropped`` are added. A null text counts as one empty line and becomes an empty
    text. Lines repeated within one document only stay, rows that share a doc_id count as
    one document, and rows without doc_id are left as they are. An empty table stays empty. Columns named
    as the added ones are replaced, all others kept.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "line-dedup")
    hash_lines(docs, min_chars).write.parquet(f"{folder}/lines")
    lines = spark.read.parquet(f"{folder}/lines")
    (lines.groupBy("hash", "fingerprint")
     .agg(F.count("*").alias("n_docs"), F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
     .where("first_doc < last_doc").drop("last_doc").write.parquet(f"{folder}/repeated"))
    repeated = spark.read.parquet(f"{folder}/repeated")
    n_shards = 1 + repeated.count() // SHARD_LINES
    shard = F.pmod("hash", F.lit(n_shards)).alias("shard")
    # All lines are looked up, not only the repeated ones.
    probes = lines.groupBy(shard).agg((1 + F.floor(F.count("*") / PROBES_PER_COPY)).cast("long").alias("copies"))
    (repeated.groupBy(shard).agg(F.collect_list(F.struct("hash", "fingerprint", "n_docs", "first_doc")).alias("lines")).join(probes, "shard")
     .select("shard", "copies", shard_arrays(F.col("lines")).alias("arrays")).write.parquet(f"{folder}/shards"))
    found = probe(lines.select("*", shard), spark.read.parquet(f"{folder}/shards"), min_docs)
    drops = found.groupBy("doc_id").agg(F.collect_list("hash").alias("_dropped"))
    whole = docs.withColumn("text", F.coalesce("text", F.lit("")))
    cut = (whole.join(drops.withColumnRenamed("doc_id", "_doc_id"), F.col("doc_id") == F.col("_doc_id"), "left")
           .withColumn("_cut", without_lines(F.col("text"), F.col("_dropped"), min_chars)))
    n_breaks = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit("")))
    return with_computed(cut, {"n_lines": (1 + n_breaks).cast("long"), "n_dropped": F.col("_cut.n_dropped"),
                               "text": F.col("_cut.text")}).drop("_cut", "_dropped", "_doc_id")
