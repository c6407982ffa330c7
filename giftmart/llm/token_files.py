"""Token-id files: patched frame-of-reference blocks with an index of block starts.

Documents are tokenised and written in id order, one file per range of ids. A file
holds blocks of 1,024 token ids. Each block keeps its smallest id, the distance of
every id from it at a width that fits most of them (a percentile decides), and the
few larger distances in an exception list. The footer lists where every block starts
and how many tokens each document has, so a reader can go to any document.

Layout, little-endian: magic, blocks (packed distances, exception positions as 16-bit,
exception distances as 32-bit integers), document table and block table as Arrow
streams, then the two tables' offsets and the magic again.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

from giftmart.llm.word_ids import ID_BYTES, pack_ids, word_ids

MAGIC = b"PFORIDS1"
BLOCK = 1024
WRITE_BLOCKS = 256
PERCENTILE = 0.95
BLOCK_FIELDS = ("start", "minimum", "width", "exceptions")


def pack_blocks(ids: np.ndarray, percentile: float = PERCENTILE) -> tuple[list[bytes], dict[str, np.ndarray]]:
    """Pack ids, padded with the last one to whole blocks; bytes and header fields of each block."""
    count = -(-len(ids) // BLOCK)
    padded = np.full(count * BLOCK, ids[-1], np.uint32)
    padded[:len(ids)] = ids
    blocks = padded.reshape(count, BLOCK)
    minimum = blocks.min(axis=1)
    distances = np.ascontiguousarray(blocks - minimum[:, None], "<u4")
    at = min(BLOCK - 1, int(BLOCK * percentile))
    usual = np.partition(distances, at, axis=1)[:, at].astype(np.float64)
    width = np.ceil(np.log2(usual + 1)).astype(np.uint8)
    bits = np.unpackbits(distances.view(np.uint8).reshape(count, BLOCK, 4), axis=2, bitorder="little")
    patched = distances.astype(np.uint64) >> width[:, None].astype(np.uint64) != 0
    exceptions = patched.sum(axis=1)
    parts = [b""] * count
    for w in np.unique(width):
        rows = np.flatnonzero(width == w)
        bodies = np.packbits(bits[rows, :, :w].reshape(len(rows), -1), axis=1, bitorder="little")
        for row, body in zip(rows, bodies):
            places = np.flatnonzero(patched[row]) if exceptions[row] else np.empty(0, int)
            parts[row] = body.tobytes() + places.astype("<u2").tobytes() + distances[row, places].tobytes()
    return parts, {"minimum": minimum, "width": width, "exceptions": exceptions}


def unpack_blocks(raw: bytes, blocks: dict[str, np.ndarray]) -> np.ndarray:
    """Ids of consecutive blocks, whose bytes begin at the first one's start."""
    width, exceptions = blocks["width"].astype(np.int64), blocks["exceptions"]
    begins = (blocks["start"] - blocks["start"][0]).astype(np.int64)
    body_ends = begins + width * (BLOCK // 8)
    distances = np.zeros((len(width), BLOCK), "<u4")
    data = np.frombuffer(raw, np.uint8)
    for w in np.unique(width[width > 0]):
        rows = np.flatnonzero(width == w)
        bodies = np.stack([data[begins[r]:body_ends[r]] for r in rows])
        lanes = np.zeros((len(rows), BLOCK, 32), np.uint8)
        lanes[:, :, :w] = np.unpackbits(bodies, axis=1, bitorder="little").reshape(len(rows), BLOCK, w)
        distances[rows] = np.packbits(lanes, axis=2, bitorder="little").reshape(len(rows), -1).view("<u4")
    for row in np.flatnonzero(exceptions):
        n, end = int(exceptions[row]), int(body_ends[row])
        distances[row, np.frombuffer(raw, "<u2", n, end)] = np.frombuffer(raw, "<u4", n, end + 2 * n)
    return (distances + blocks["minimum"].astype("<u4")[:, None]).ravel()


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and inner path of a folder or file, local or remote."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


def as_stream(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


class TokenFileWriter:
    """Writes documents' ids block by block; only the index and one run of blocks stay in memory."""

    def __init__(self, stream):
        self.stream = stream
        self.stream.write(MAGIC)
        self.position = len(MAGIC)
        self.waiting: list[bytes] = []
        self.waiting_bytes = 0
        self.documents: list[tuple[int | None, int]] = []
        self.blocks: list[dict[str, np.ndarray]] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.documents.append((doc_id, len(ids) // ID_BYTES))
        self.waiting.append(ids)
        self.waiting_bytes += len(ids)
        if self.waiting_bytes >= WRITE_BLOCKS * BLOCK * ID_BYTES:
            self.flush()

    def flush(self, last: bool = False) -> None:
        ids = np.frombuffer(b"".join(self.waiting), "<u4")
        whole = len(ids) if last else len(ids) // BLOCK * BLOCK
        for at in range(0, whole, WRITE_BLOCKS * BLOCK):
            parts, fields = pack_blocks(ids[at:min(whole, at + WRITE_BLOCKS * BLOCK)])
            fields["start"] = self.position + np.cumsum([0, *map(len, parts)])[:-1]
            self.position += self.stream.write(b"".join(parts))
            self.blocks.append(fields)
        self.waiting = [ids[whole:].tobytes()]
        self.waiting_bytes = len(self.waiting[0])

    def close(self) -> None:
        self.flush(last=True)
        doc_ids, lengths = zip(*self.documents)
        documents = as_stream(pa.table({"doc_id": pa.array(doc_ids, pa.int64()),
                                        "n_tokens": pa.array(lengths, pa.int64())}))
        index = as_stream(pa.table({name: np.concatenate([b[name] for b in self.blocks]).astype(np.int64)
                                    for name in BLOCK_FIELDS}))
        offsets = np.array([self.position, self.position + len(documents)], "<u8")
        self.stream.write(documents + index + offsets.tobytes() + MAGIC)
        self.stream.close()


def read_token_file(path: str) -> Iterator[tuple[int | None, bytes]]:
    """Documents of a file in order: id, and token ids as little-endian 32-bit integers."""
    store, inner = open_store(path)
    with store.open_input_file(inner) as file:
        trailer = file.read_at(16 + len(MAGIC), file.size() - 16 - len(MAGIC))
        if trailer[16:] != MAGIC:
            raise ValueError(f"not a token-id file, or cut short: {path}")
        at_documents, at_index = map(int, np.frombuffer(trailer, "<u8", 2))
        documents = pa.ipc.open_stream(file.read_at(at_index - at_documents, at_documents)).read_all()
        index = pa.ipc.open_stream(file.read_at(file.size() - len(trailer) - at_index, at_index)).read_all()
        blocks = {name: index[name].to_numpy() for name in BLOCK_FIELDS}
        starts = np.append(blocks["start"], at_documents)
        buffer, used, block = b"", 0, 0
        for doc_id, n_tokens in zip(documents["doc_id"].to_pylist(), documents["n_tokens"].to_pylist()):
            parts, missing = [], n_tokens * ID_BYTES
            while missing > len(buffer) - used:
                parts.append(buffer[used:])
                missing -= len(parts[-1])
                last = min(block + WRITE_BLOCKS, len(starts) - 1)
                raw = file.read_at(int(starts[last] - starts[block]), int(starts[block]))
                buffer = unpack_blocks(raw, {name: values[block:last] for name, values in blocks.items()}).tobytes()
                used, block = 0, last
            parts.append(buffer[used:used + missing])
            used += missing
            yield doc_id, b"".join(parts)


def write_token_files(docs: DataFrame, vocabulary: str, folder: str, end_id: int = 1) -> list[tuple[str, int]]:
    """Tokenise documents and write them in ascending ``doc_id`` order.

    Returns each file's path and number of ids, in order. Every document ends with
    ``end_id``; a null or empty text is that id alone. Null document ids come first;
    rows that share an id stay together. A task that is run again writes a new file, and
    only the files of tasks that succeeded are listed.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, writer = word_ids(vocabulary), pack_ids([end_id]), None
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode_all(batch["text"])):
                if writer is None:
                    store, inner = open_store(folder)
                    store.create_dir(inner, recursive=True)
                    name, first = f"{uuid.uuid4().hex}.ids", doc_id
                    writer = TokenFileWriter(store.open_output_stream(f"{inner}/{name}"))
                writer.add(doc_id, ids + end)
        if writer is not None:
            writer.close()
            total = sum(n for _, n in writer.documents)
            yield pa.RecordBatch.from_pydict({"name": [name], "first": pa.array([first], pa.int64()), "n_ids": [total]})

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    written = ordered.mapInArrow(write, "name string, first long, n_ids long").collect()  # a row for each file
    written.sort(key=lambda row: (row["first"] is not None, row["first"]))
    return [(f"{folder}/{row['name']}", row["n_ids"]) for row in written]


def read_token_files(spark: SparkSession, files: list[tuple[str, int]]) -> DataFrame:
    """Documents of token-id files: doc_id, start (ids before it in all files), n_tokens, ids (binary)."""
    starts = np.cumsum([0, *(n for _, n in files)]).tolist()
    rows = [(path, start) for (path, _), start in zip(files, starts)]
    columns = {"doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64(), "ids": pa.binary()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def as_batch(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*found), columns.values())],
                                              names=list(columns))

        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                found, held = [], 0
                for doc_id, ids in read_token_file(path):
                    found.append((doc_id, start, len(ids) // ID_BYTES, ids))
                    start, held = start + len(ids) // ID_BYTES, held + len(ids)
                    if held > 8_000_000:
                        yield as_batch(found)
                        found, held = [], 0
                if found:
                    yield as_batch(found)

    paths = spark.createDataFrame(rows, "path string, start long").repartition(max(1, len(rows)))
    return paths.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
