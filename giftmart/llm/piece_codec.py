"""SentencePiece encoding and decoding for merge-type vocabularies.

Merging works through an agenda of adjacent symbol pairs, best score first and
leftmost among equals, until no pair forms a piece. Texts fall apart at stable
positions (see ``piece_vocabulary``), so each worker merges a stretch of characters
once and looks it up from then on. What is new in a batch is encoded by the
sentencepiece library too, and a difference raises an error.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

from giftmart.llm.batches import small_batches
from giftmart.llm.caches import ByteCache
from giftmart.llm.columns import beside_own_columns
from giftmart.llm.piece_vocabulary import SPACE, PieceVocabulary, piece_vocabulary

SPACED_WORD = re.compile(" *[^ ]+| +")
MARKS = ".,;:!?*$%&#"


def merge(symbols: str, scores: dict[str, float]) -> list[str]:
    """Join adjacent symbols by descending score, leftmost first, while they form a piece."""
    n = len(symbols)
    if symbols in scores and n <= 2:
        return [symbols]
    parts = list(symbols)
    following, before = list(range(1, n + 1)), list(range(-1, n - 1))
    agenda = [(-scores[pair], i, pair) for i in range(n - 1) if (pair := symbols[i:i + 2]) in scores]
    heapify(agenda)
    while agenda:
        _, left, piece = heappop(agenda)
        right = following[left]
        if not parts[left] or right >= n or parts[left] + parts[right] != piece:
            continue  # one of the two has been merged otherwise since
        parts[left], parts[right] = piece, ""
        following[left] = after = following[right]
        if after < n:
            before[after] = left
            if (pair := piece + parts[after]) in scores:
                heappush(agenda, (-scores[pair], left, pair))
        if (previous := before[left]) >= 0 and (pair := parts[previous] + piece) in scores:
            heappush(agenda, (-scores[pair], previous, pair))
    return [part for part in parts if part]


class PieceEncoder(ByteCache):
    """Spaced word without its first space -> ids as little-endian 32-bit integers."""

    def __init__(self, vocabulary: PieceVocabulary, max_bytes: int = 80_000_000):
        super().__init__(max_bytes)
        self.vocabulary = vocabulary
        self.stretches = ByteCache(max_bytes // 4)
        self.unchecked: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        joined, stem = self.vocabulary.joined, word.rstrip(MARKS)
        if stem and stem != word and word[len(stem) - 1:len(stem) + 1].replace(" ", SPACE) not in joined:
            return self.assembled(word, stem, [word[len(stem):]])  # quickly put together again, so not kept
        known = self.recall(word)
        if known is not None:
            return known
        symbols = SPACE + word.replace(" ", SPACE)
        cuts = [i for i in range(1, len(symbols)) if symbols[i - 1:i + 1] not in joined]
        if cuts:
            ids = self.assembled(word, symbols[1:cuts[0]].replace(SPACE, " "),
                                 [symbols[a:b] for a, b in zip(cuts, [*cuts[1:], len(symbols)])])
        else:
            ids = self.unchecked[word] = self.merged(symbols)
        self.keep(word, ids)
        return ids

    def assembled(self, word: str, first: str, others: list[str]) -> bytes:
        """Ids of a word from its first part and the stretches of characters between its other stable positions."""
        parts, is_new = [self[first]], False
        for symbols in others:
            ids = self.stretches.get(symbols) or self.stretches.recall(symbols)
            if ids is None:
                ids, is_new = self.merged(symbols), True
                self.stretches.keep(symbols, ids)
            parts.append(ids)
        whole = b"".join(parts)
        if is_new:
            self.unchecked[word] = whole
        return whole

    def merged(self, symbols: str) -> bytes:
        ids: list[int] = []
        for piece in merge(symbols, self.vocabulary.scores):
            known = self.vocabulary.ids.get(piece)
            ids += self.fallback(piece) if known is None else [known]
        return np.asarray(ids, "<i4").tobytes()

    def fallback(self, character: str) -> list[int]:
        """A character outside the vocabulary: its UTF-8 bytes where the model has byte pieces."""
        byte_ids = self.vocabulary.byte_ids
        return [byte_ids[b] for b in character.encode()] if byte_ids else [self.vocabulary.unknown_id]

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        if SPACE in text:
            text = text.replace(SPACE, " ")  # the library writes spaces as this character
        if "  " in text or text[0] == " " or text[-1] == " ":
            return b"".join([self[word[1:]] for word in SPACED_WORD.findall(" " + text)])
        return b"".join(map(self.__getitem__, text.split(" ")))

    def check(self) -> None:
        """Compare what was merged since the last call with the library's own ids and text."""
        words = [word for word in self.unchecked if word]
        if words:
            library = self.vocabulary.library
            ids = library.encode(words, num_threads=1)
            for word, theirs, text in zip(words, ids, library.decode(ids, num_threads=1)):
                if self.unchecked[word] != np.asarray(theirs, "<i4").tobytes() or decode(self.vocabulary, theirs) != text:
                    raise ValueError(f"{word!r} has other pieces or another text than with the library")
        self.unchecked.clear()


def decode(vocabulary: PieceVocabulary, ids: list[int]) -> str:
    """Text of a document's ids; the space that encoding puts before a text is taken off."""
    text = b"".join(map(vocabulary.surfaces.__getitem__, ids)).decode("utf-8", "replace")
    return text[1:] if text.startswith(" ") and ids[0] != vocabulary.unknown_id else text


@lru_cache(maxsize=2)
def piece_encoder(model: str) -> PieceEncoder:
    """The worker's encoder for a model file, kept between tasks."""
    return PieceEncoder(piece_vocabulary(model))


def encode_texts(encoder: PieceEncoder, texts: pa.Array) -> pa.ListArray:
    """Ids of each text; what is new to the encoder is checked against the library."""
    encoded = [encoder.encode(text) for text in texts.to_pylist()]
    encoder.check()
    ends = np.cumsum([0, *map(len, encoded)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), "<i4")))


def decode_ids(vocabulary: PieceVocabulary, ids: pa.ListArray) -> pa.Array:
    """Text of each list of ids."""
    values, ends = ids.values.to_numpy(), ids.offsets.to_numpy()
    return pa.array([decode(vocabulary, values[a:b].tolist()) for a, b in zip(ends[:-1], ends[1:])], pa.string())


@beside_own_columns
def with_pieces(docs: DataFrame, model: str) -> DataFrame:
    """Add ``ids`` (array<int>) and ``decoded``, the text that these ids give back.

    Null and empty texts have no ids and decode to an empty text. Columns that already
    bear these names are replaced; all others are kept. Repeated rows are encoded each for itself, and an empty table stays empty. One worker does both, so ids
    don't travel back to be decoded.
    """

    @arrow_udf("struct<ids array<int>, decoded string>")
    def code_batch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = piece_encoder(model)
        for batch in small_batches(batches):
            ids = encode_texts(encoder, batch)
            yield pa.StructArray.from_arrays([ids, decode_ids(encoder.vocabulary, ids)], names=["ids", "decoded"])

    return (docs.withColumn("_coded", code_batch(F.coalesce("text", F.lit(""))))
            .withColumns({name: F.col(f"_coded.{name}") for name in ("ids", "decoded")}).drop("_coded"))
