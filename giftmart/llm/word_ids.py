"""Token ids of texts for a word-level vocabulary file of the ``tokenizers`` library.

A vocabulary that splits at white space gives a word the same ids wherever it
stands. Texts are encoded in portions: each distinct word is looked up once, and only
words that were not used lately go to the library. The ids are exactly those of
``Tokenizer.encode(text, add_special_tokens=False)``.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID_BYTES = 4
PORTION_BYTES = 1_000_000
# What the tokenizer's \s stands for; Arrow's own \s is ASCII only.
WHITE_SPACE = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
# Letters that stay whole when they are lower-cased ("İ" doesn't) and are the same in every version of Unicode.
LATIN = "A-Za-zªµºÀ-ÖØ-öø-įı-ɏ"
LATIN_WORD = re.compile(f"[{LATIN}]+")
# The tokenizer splits between a letter and these marks.
MARKED_LETTER = f"([{LATIN}])([.,;:!?*$%&#])"


def byte_symbols() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves, the others follow from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class WordIds:
    """Encodes texts; the words used last and their ids are kept as two columns of at most ``max_bytes``."""

    def __init__(self, path: str, max_bytes: int = 6_000_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.symbols = str.maketrans({chr(byte): symbol for symbol, byte in byte_symbols().items()})
        self.max_bytes = max_bytes
        self.words = pa.array([], pa.large_string())
        self.ids = pa.array([], pa.large_binary())

    def whole(self, text: str) -> bytes:
        return pack_ids(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def encode_word(self, word: str) -> bytes:
        if not LATIN_WORD.fullmatch(word):
            return self.whole(word)
        # A plain word is one unit to the splitter: only lower-casing and writing its bytes as symbols apply.
        unit = word.lower()
        if not unit.isascii():
            unit = unit.encode().decode("latin-1").translate(self.symbols)
        return pack_ids([t.id for t in self.model.tokenize(unit)])

    def look_up(self, words: pa.Array) -> pa.Array:
        """Ids of distinct words as little-endian unsigned 32-bit integers."""
        places = pc.index_in(words, value_set=self.words)
        new = places.is_null().to_numpy(zero_copy_only=False)
        encoded = [self.encode_word(word) for word in words.filter(pa.array(new)).to_numpy(zero_copy_only=False)]
        places = places.fill_null(0).to_numpy().copy()
        unused = np.ones(len(self.words), bool)
        unused[places[~new]] = False
        places[new] = len(self.ids) + np.arange(len(encoded))
        ids = pa.concat_arrays([self.ids, pa.array(encoded, pa.large_binary())]).take(pa.array(places))
        self.keep(pa.concat_arrays([words, self.words.filter(pa.array(unused))]),
                  pa.concat_arrays([ids, self.ids.filter(pa.array(unused))]))
        return ids

    def keep(self, words: pa.Array, ids: pa.Array) -> None:
        """Keep as many as fit, from the ones used last on."""
        offsets = 16  # what the two columns take for an entry besides its characters and ids
        taken = np.cumsum(pc.add(pc.binary_length(words), pc.binary_length(ids)).to_numpy() + offsets)
        fitting = int(np.searchsorted(taken, self.max_bytes, side="right"))
        self.words, self.ids = words[:fitting], ids[:fitting]

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """Ids of each whole text, in order (none for a null text)."""
        texts = texts.cast(pa.large_string()).fill_null("")
        ends = np.cumsum(pc.binary_length(texts).to_numpy())
        at = 0
        while at < len(texts):
            done = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, done + PORTION_BYTES, side="right")))
            yield from self.encode_portion(texts[at:stop])
            at = stop

    def encode_portion(self, texts: pa.Array) -> list[bytes]:
        split = pc.split_pattern_regex(pc.replace_substring_regex(texts, MARKED_LETTER, r"\1 \2"), WHITE_SPACE)
        coded = split.flatten().dictionary_encode()
        ids = self.look_up(coded.dictionary).take(coded.indices)
        lengths = np.cumsum(np.append(0, pc.binary_length(ids).to_numpy()))
        ends = lengths[split.offsets.to_numpy()].tolist()
        joined = memoryview(ids.buffers()[2] or b"")
        return [bytes(joined[start:end]) for start, end in zip(ends, ends[1:])]

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text (none for a null text)."""
        return next(self.encode_all(pa.array([text], pa.large_string())))


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """The worker's encoder for a vocabulary file, kept between tasks."""
    return WordIds(path)
