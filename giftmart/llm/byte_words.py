"""Token ids and token bytes of a byte-level BPE vocabulary file of the ``tokenizers`` library."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from giftmart.llm.caches import ByteCache
from giftmart.llm.word_ids import byte_symbols, pack_ids

# Letters, digits and white space among the characters whose class is the same in every version of Unicode. A text
# with any other character is left to the library whole.
LETTERS, DIGITS, SPACES = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼½¾", "\t\n\r "
NOT_PLAIN = re.compile("[^\t\n\r\x20-\x7e\xa1-ɏ‐-‧€]")
# The words into which the vocabulary's splitter cuts such a text.
WORD = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTERS}]+| ?[{DIGITS}]+| ?[^{SPACES}{LETTERS}{DIGITS}]+"
                  f"|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")


class ByteWordIds(ByteCache):
    """word, with the space before it -> its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str, max_bytes: int = 36_000_000):
        super().__init__(max_bytes)
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings within a text are plain text
        symbols, special = byte_symbols(), self.tokenizer.get_added_tokens_decoder()
        self.symbols = str.maketrans({chr(byte): symbol for symbol, byte in symbols.items()})
        entries = sorted((i, entry) for entry, i in self.tokenizer.get_vocab().items())
        self.surfaces = [b""] * (entries[-1][0] + 1)
        for i, entry in entries:
            self.surfaces[i] = entry.encode() if i in special else bytes(map(symbols.__getitem__, entry))

    def __missing__(self, word: str) -> bytes:
        ids = self.recall(word)
        if ids is None:
            tokens = self.tokenizer.model.tokenize(word.encode().decode("latin-1").translate(self.symbols))
            ids = pack_ids([token.id for token in tokens])
            self.keep(word, ids)
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text."""
        if NOT_PLAIN.search(text):
            return np.asarray(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        return np.frombuffer(b"".join(map(self.__getitem__, WORD.findall(text))), "<u4")


@lru_cache(maxsize=2)
def byte_word_ids(path: str) -> ByteWordIds:
    """The worker's encoder for a vocabulary file, kept between tasks."""
    return ByteWordIds(path)
