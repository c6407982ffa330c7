"""Token counts of documents, huge ones encoded in overlapping chunks.

A text longer than a chunk is encoded piecewise: each chunk overlaps the next one,
and the two encodings are spliced at a token boundary that both have and that no
vocabulary piece can span. If the overlap has none, it is widened until one is
found or the text ends. The counts equal those of the whole text, while the encoder
never holds more than a chunk and its overlap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

from giftmart.llm.piece_vocabulary import PieceVocabulary, piece_vocabulary

CHUNK_CHARS = 50_000
OVERLAP_CHARS = 500
TEXTS_AT_ONCE = 256


def token_starts(vocabulary: PieceVocabulary, text: str, begin: int, end: int) -> list[int]:
    """Positions in ``text`` at which the tokens of ``text[begin:end]`` start."""
    part = text[begin:end]
    starts = [piece.begin for piece in vocabulary.library.encode(part, return_type="proto", num_threads=1).pieces]
    if not part.isascii():
        # The library counts bytes: number each byte by the character it belongs to.
        lead = (np.frombuffer(part.encode(), np.uint8) & 0xC0) != 0x80
        starts = np.append(np.cumsum(lead) - 1, len(part))[starts].tolist()
    return [begin + at for at in starts]


def common_boundary(vocabulary: PieceVocabulary, text: str, left: list[int], right: list[int]) -> int | None:
    """The last stable position at which tokens of both encodings start, if any."""
    shared = set(left).intersection(right[1:]) - {right[0]} if right else ()
    return next((at for at in sorted(shared, reverse=True) if vocabulary.is_stable(text, at)), None)


def count_long_text(vocabulary: PieceVocabulary, text: str, chunk: int = CHUNK_CHARS,
                    overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of a text of any length, encoded chunk by chunk."""
    total, counted_to, begin, width = 0, 0, 0, overlap
    end = chunk + width
    left = token_starts(vocabulary, text, begin, end)
    while end < len(text):
        right_begin = end - width
        right_end = right_begin + chunk + overlap
        right = token_starts(vocabulary, text, right_begin, right_end)
        cut = common_boundary(vocabulary, text, left, right)
        if cut is None:
            # No safe splice: let the left chunk reach further into the text.
            end += width
            width *= 2
            left = token_starts(vocabulary, text, begin, end)
            continue
        total += sum(counted_to <= at < cut for at in left)
        counted_to, begin, end, width, left = cut, right_begin, right_end, overlap, right
    return total + sum(at >= counted_to for at in left)


def count_texts(vocabulary: PieceVocabulary, texts: list[str], chunk: int = CHUNK_CHARS,
                overlap: int = OVERLAP_CHARS) -> list[int]:
    """Tokens of each text; texts up to a chunk's length are encoded whole."""
    counts = [0] * len(texts)
    short = [i for i, text in enumerate(texts) if len(text) <= chunk]
    for k in range(0, len(short), TEXTS_AT_ONCE):
        some = short[k:k + TEXTS_AT_ONCE]
        for i, ids in zip(some, vocabulary.library.encode([texts[i] for i in some], num_threads=1)):
            counts[i] = len(ids)
    for i, text in enumerate(texts):
        if len(text) > chunk:
            counts[i] = count_long_text(vocabulary, text, chunk, overlap)
    return counts


def token_count(text: Column, model: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> Column:
    """Number of tokens of a text column for a SentencePiece model file (0 for a null text)."""

    @arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = piece_vocabulary(model)
        for batch in batches:
            yield pa.array(count_texts(vocabulary, batch.to_pylist(), chunk, overlap), pa.int64())

    return count(F.coalesce(text, F.lit("")))


def with_token_counts(docs: DataFrame, model: str, limit: int = 4096) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    A null or empty text has 0 bytes and 0 tokens. Repeated rows are counted each for
    itself, and an empty table stays empty; columns that already bear these names are replaced.
    """
    return (docs.withColumn("n_bytes", F.octet_length(F.coalesce("text", F.lit(""))).cast("long"))
            .withColumn("n_tokens", token_count(F.col("text"), model))
            .withColumn("over_limit", F.col("n_tokens") > limit))
