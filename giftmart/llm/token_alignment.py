"""Alignment of two tokenizers' tokens over the same texts.

Both cut a text's bytes into tokens, at places of their own. Tokens that overlap belong
together, and so do those that overlap them in turn. Every token points to the token of the other
side that overlaps it and reaches farthest right. Following pointers twice as far in each round,
all tokens of a group arrive at its last one within few rounds, whatever the groups' sizes,
and one pass of array operations serves many texts.

Two tokens that end together are linked. The bytes of the shorter one are then the end of the
longer one's, so the possible links follow from the two vocabularies alone. Their corpus-wide
counts fit into one array of bounded size, which every worker gets.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

from giftmart.llm.batches import small_batches
from giftmart.llm.byte_words import byte_word_ids
from giftmart.llm.piece_vocabulary import PieceVocabulary, piece_vocabulary

LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
PORTION_CHARS = 100_000
CHARS_AT_ONCE = 200_000
ALIGNED = "struct<n_a long, n_b long, n_groups long, groups string, links array<int>>"


class LinkTable:
    """All pairs of ids that can be linked, numbered by ascending (a, b)."""

    def __init__(self, a_bytes: list[bytes], b_bytes: list[bytes]):
        self.width = len(b_bytes)
        keys = set(self.endings(a_bytes, b_bytes, self.width, 1)) | set(self.endings(b_bytes, a_bytes, 1, self.width))
        self.keys = np.array(sorted(keys), np.int64)

    @staticmethod
    def endings(longer: list[bytes], shorter: list[bytes], longer_step: int, shorter_step: int) -> Iterator[int]:
        """Keys of the pairs in which a token of ``shorter`` is the end of one of ``longer``."""
        ids: dict[bytes, list[int]] = {}
        for i, surface in enumerate(shorter):
            ids.setdefault(surface, []).append(i)
        for i, surface in enumerate(longer):
            for at in range(len(surface)):
                for other in ids.get(surface[at:], ()):
                    yield i * longer_step + other * shorter_step

    def numbers(self, a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.keys, a_ids.astype(np.int64) * self.width + b_ids).astype(np.int32)


@lru_cache(maxsize=1)
def link_table(byte_vocabulary: str, piece_model: str) -> LinkTable:
    """The worker's table for two vocabulary files, kept between tasks."""
    return LinkTable(byte_word_ids(byte_vocabulary).surfaces, piece_vocabulary(piece_model).surfaces)


def last_of_group(a_lengths: np.ndarray, b_lengths: np.ndarray) -> np.ndarray:
    """For each token, first those of side a, then those of b: the last b token of its group.

    Both sides cover the same bytes without gaps.
    """
    a_ends, b_ends, n = np.cumsum(a_lengths), np.cumsum(b_lengths), len(a_lengths)
    farthest_b = np.searchsorted(b_ends - b_lengths, a_ends) - 1
    farthest_a = np.searchsorted(a_ends - a_lengths, b_ends) - 1
    goes_on = a_ends[farthest_a] > b_ends
    pointer = np.concatenate([n + farthest_b, np.where(goes_on, farthest_a, n + np.arange(len(b_ends)))])
    while True:
        farther = pointer[pointer]
        if np.array_equal(farther, pointer):
            return pointer - n
        pointer = farther


def portions(text: str, pieces: PieceVocabulary, size: int = PORTION_CHARS) -> Iterator[str]:
    """A text cut at single spaces where both tokenizers cut as well; such a space is left out."""
    begin = 0
    while len(text) - begin > size:
        cut = next((m.start() for m in LONE_SPACE.finditer(text, begin + size) if pieces.is_stable(text, m.start())), None)
        if cut is None:
            break
        yield text[begin:cut]
        begin = cut + 1
    yield text[begin:]


class Aligner:
    """Aligns texts for a byte-level vocabulary (side a) and a SentencePiece model (side b)."""

    def __init__(self, byte_vocabulary: str, piece_model: str):
        self.a, self.b = byte_word_ids(byte_vocabulary), piece_vocabulary(piece_model)
        self.links = link_table(byte_vocabulary, piece_model)
        self.lengths = [np.array([len(s) for s in side.surfaces]) for side in (self.a, self.b)]
        self.ids = max(map(len, self.lengths))
        self.printed = [f"{i}{mark}" for mark in ",|;" for i in range(self.ids)]

    def encoded(self, parts: list[str]) -> tuple[list, list]:
        """Ids of both sides for each portion, None where side b changes its bytes."""
        sides = [self.a.encode(" " + part) for part in parts], self.b.library.encode(parts, num_threads=1)
        for i, part in enumerate(parts):
            # Side a has an entry for every byte, so only side b can lose some.
            if b"".join(map(self.b.surfaces.__getitem__, sides[1][i])) != (" " + part).encode():
                sides[0][i] = sides[1][i] = None
        return sides

    def align(self, parts: list[str]) -> list[tuple[int, int, int, str, np.ndarray] | None]:
        """Tokens of both sides, groups, these as text, and links of each portion."""
        a_parts, b_parts = self.encoded(parts)
        known = [i for i, ids in enumerate(a_parts) if ids is not None]
        if not known:
            return [None] * len(parts)
        a, b = (np.concatenate([np.asarray(side[i], np.int64) for i in known]) for side in (a_parts, b_parts))
        last = last_of_group(self.lengths[0][a], self.lengths[1][b])
        ends_group = last[len(a):] == np.arange(len(b))
        number = np.cumsum(ends_group) - 1
        group_a, group_b = number[last[:len(a)]], number[last[len(a):]]
        last_a = np.cumsum(np.bincount(group_a)) - 1
        links = self.links.numbers(a[last_a], b[ends_group])
        # A group's tokens of side a, then those of side b, each with the mark that follows it.
        ends_a = np.zeros(len(a), bool)
        ends_a[last_a] = True
        line = np.empty(len(a) + len(b), np.int64)
        until_b = np.cumsum(np.bincount(group_b))
        line[np.arange(len(a)) + np.append(0, until_b)[group_a]] = a + self.ids * ends_a
        line[np.arange(len(b)) + last_a[group_b] + 1] = b + 2 * self.ids * ends_group
        found, at_a, at_b, at_group = [None] * len(parts), 0, 0, 0
        for i in known:
            n_a, n_b = len(a_parts[i]), len(b_parts[i])
            n_groups = int(ends_group[at_b:at_b + n_b].sum())
            printed = "".join(map(self.printed.__getitem__, line[at_a + at_b:at_a + at_b + n_a + n_b].tolist()))
            found[i] = n_a, n_b, n_groups, printed, links[at_group:at_group + n_groups]
            at_a, at_b, at_group = at_a + n_a, at_b + n_b, at_group + n_groups
        return found

    def texts(self, texts: list[str]) -> list[tuple[int, int, int, str, np.ndarray]]:
        """Alignment of each text; all zero and empty where a tokenizer changes its bytes."""
        parts = [(i, part) for i, text in enumerate(texts) if text for part in portions(text, self.b)]
        found: list[list] = [[] for _ in texts]
        begin = 0
        while begin < len(parts):
            end, chars = begin, 0
            while end < len(parts) and (end == begin or chars + len(parts[end][1]) <= CHARS_AT_ONCE):
                chars += len(parts[end][1])
                end += 1
            for (i, _), one in zip(parts[begin:end], self.align([part for _, part in parts[begin:end]])):
                found[i].append(one)
            begin = end
        nothing = 0, 0, 0, "", np.zeros(0, np.int32)
        whole = []
        for some in found:
            if not some or None in some:
                whole.append(nothing)
            else:
                n_a, n_b, n_groups, printed, links = zip(*some)
                whole.append((sum(n_a), sum(n_b), sum(n_groups), "".join(printed)[:-1], np.concatenate(links)))
        return whole


@lru_cache(maxsize=1)
def aligner(byte_vocabulary: str, piece_model: str) -> Aligner:
    return Aligner(byte_vocabulary, piece_model)


def aligned(text: Column, byte_vocabulary: str, piece_model: str) -> Column:
    """Alignment of a text's tokens by a byte-level vocabulary (a) and a SentencePiece model (b).

    A struct with ``n_a``, ``n_b`` and ``n_groups``, the groups as text, such as ``5,17|9;3|4,8``
    (ids of side a, then those of b), and ``links``, the number of each linked pair in
    ``link_table``. Null and empty texts, and those whose bytes a tokenizer doesn't keep, have zeros,
    an empty text and no links.
    """

    @arrow_udf(ALIGNED)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        worker = aligner(byte_vocabulary, piece_model)
        for batch in small_batches(batches, 500):
            n_a, n_b, n_groups, printed, links = zip(*worker.texts(batch.to_pylist()))
            ends = pa.array(np.cumsum([0, *map(len, links)]), pa.int32())
            yield pa.StructArray.from_arrays(
                [pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(n_groups, pa.int64()),
                 pa.array(printed, pa.string()), pa.ListArray.from_arrays(ends, pa.array(np.concatenate(links)))],
                names=["n_a", "n_b", "n_groups", "groups", "links"])

    return run(text)


def count_links(links: DataFrame) -> DataFrame:
    """How often each number occurs in a column of arrays: ``link`` and ``n``, each task's counts summed first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            more = np.bincount(batch[0].flatten().to_numpy(), minlength=len(counts))
            more[:len(counts)] += counts
            counts = more
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(counts[seen])], names=["link", "n"])

    return links.mapInArrow(run, "link int, n long").groupBy("link").agg(F.sum("n").alias("n"))


def with_link_counts(stored: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """Replace ``links`` by ``n_links``, ``n_best`` and ``count_sum``.

    A link's count is that of its pair of ids in all rows. ``n_best`` are the links whose pair is the most
    frequent one of its b id, ties included. ``links`` is read twice, so it should come from a written table.
    """
    table = link_table(byte_vocabulary, piece_model)
    found = count_links(stored.select("links")).toArrow()  # one row for each possible pair at most
    counts = np.zeros(len(table.keys), np.int64)
    counts[found["link"].to_numpy()] = found["n"].to_numpy()
    of_b, highest = table.keys % table.width, np.zeros(table.width, np.int64)
    np.maximum.at(highest, of_b, counts)
    known = stored.sparkSession.sparkContext.broadcast((counts, counts == highest[of_b]))

    @arrow_udf("struct<n_links long, n_best long, count_sum long>")
    def look_up(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count, is_best = known.value
        for batch in batches:
            numbers, ends = batch.flatten().to_numpy(), np.cumsum(np.append(0, batch.value_lengths().to_numpy()))
            sums = [np.append(0, np.cumsum(values[numbers]))[ends] for values in (is_best.astype(np.int64), count)]
            yield pa.StructArray.from_arrays([pa.array(np.diff(s)) for s in (ends, *sums)], names=["n_links", "n_best", "count_sum"])

    others = [F.col(f"`{name}`") for name in stored.columns if name != "links"]
    return stored.select(*others, look_up("links").alias("links")).select(*others, "links.*")
