"""Token counts, codecs, files and packing against the tokenizer libraries."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from giftmart.llm import packing, piece_codec, token_counts, token_files, word_ids as word_ids_module
from giftmart.llm.caches import ByteCache
from giftmart.llm.jobs import PIECE_MODEL, WORD_VOCABULARY, tokenizer
from giftmart.llm.piece_vocabulary import piece_vocabulary
from giftmart.llm.word_ids import WordIds, pack_ids
from tests.llm.samples import documents, texts


@pytest.fixture(scope="module")
def pieces():
    return sentencepiece.SentencePieceProcessor(model_file=tokenizer(PIECE_MODEL))


@pytest.fixture(scope="module")
def word_ids():
    library = Tokenizer.from_file(tokenizer(WORD_VOCABULARY))
    return {i: np.array(library.encode(t or "", add_special_tokens=False).ids + [1], "<u4") for i, t in enumerate(texts())}


def test_counts_equal_the_library(spark, pieces):
    counted = token_counts.with_token_counts(documents(spark), tokenizer(PIECE_MODEL), limit=100).collect()
    for row in counted:
        text = row["text"] or ""
        assert (row["n_bytes"], row["n_tokens"]) == (len(text.encode()), len(pieces.encode(text)))
        assert row["over_limit"] == (row["n_tokens"] > 100)


@pytest.mark.parametrize("text", ["a" * 900 + "the" * 700, " ".join(t or "" for t in texts()), "中文😀" * 300])
def test_chunked_count_widens_its_overlap(pieces, text):
    # Runs without any stable boundary force the overlap to grow.
    assert token_counts.count_long_text(piece_vocabulary(tokenizer(PIECE_MODEL)), text, chunk=60, overlap=4) == len(pieces.encode(text))


def test_pieces_round_trip_as_the_library_does(spark, pieces):
    for row in piece_codec.with_pieces(documents(spark), tokenizer(PIECE_MODEL)).collect():
        expected = pieces.encode(row["text"] or "")
        assert (row["ids"], row["decoded"]) == (expected, pieces.decode(expected) if expected else "")


def test_files_give_back_all_ids_in_order(spark, word_ids, tmp_path):
    files = token_files.write_token_files(documents(spark), tokenizer(WORD_VOCABULARY), str(tmp_path / "ids"))
    rows = sorted(token_files.read_token_files(spark, files).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == sorted(word_ids)
    assert b"".join(bytes(r["ids"]) for r in rows) == b"".join(word_ids[i].tobytes() for i in sorted(word_ids))
    assert [r["start"] for r in rows] == np.cumsum([0, *(len(word_ids[i]) for i in sorted(word_ids))])[:-1].tolist()


def test_blocks_keep_outliers_as_exceptions():
    ids = np.random.default_rng(3).integers(100, 200, 5000).astype(np.uint32)
    ids[::97] = 2 ** 32 - 1
    parts, blocks = token_files.pack_blocks(ids)
    blocks["start"] = np.cumsum([0, *map(len, parts)])[:-1]
    assert blocks["exceptions"].min() > 0 and blocks["width"].max() <= 7
    assert (token_files.unpack_blocks(b"".join(parts), blocks)[:5000] == ids).all()


def test_a_cut_file_is_refused(tmp_path):
    path = tmp_path / "short.ids"
    path.write_bytes(b"PFORIDS1" + b"0" * 40)
    with pytest.raises(ValueError):
        next(token_files.read_token_file(str(path)))


def test_packing_places_every_piece_once(spark, word_ids):
    cut = packing.cut_pieces(documents(spark), tokenizer(WORD_VOCABULARY), capacity=128)
    sequences, found = defaultdict(list), defaultdict(int)
    for row in packing.pack_pieces(cut, capacity=128).collect():
        ids = word_ids[row["doc_id"]][row["start"]:row["start"] + 128]
        assert (row["length"], row["ids_crc32"], row["start"]) == (len(ids), zlib.crc32(ids.tobytes()), row["piece"] * 128)
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
        found[row["doc_id"]] += 1
    assert found == {i: -(-len(ids) // 128) for i, ids in word_ids.items()}
    for places in sequences.values():
        ends = np.cumsum([0, *(length for _, length in sorted(places))])
        assert [at for at, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 128


def test_packing_an_empty_table(spark):
    cut = packing.cut_pieces(documents(spark, []), tokenizer(WORD_VOCABULARY))
    assert packing.pack_pieces(cut, capacity=4096).count() == 0


def test_evolution_beats_its_first_packing():
    # Triples that fill a bin exactly: best-fit decreasing alone doesn't find them.
    rng = np.random.default_rng(5)
    lengths = []
    for _ in range(20):
        a, b = rng.integers(260, 380, 2)
        lengths += [int(a), int(b), int(1000 - a - b)]
    first = packing.best_fit(lengths, sorted(range(60), key=lambda i: -lengths[i]), [], 1000)
    evolved = packing.evolve(lengths, [], 1000, seed=1, generations=400, size=12)[0]
    assert sorted(i for members in evolved for i in members) == list(range(60))
    assert max(sum(lengths[i] for i in members) for members in evolved) <= 1000
    assert packing.fitness(lengths, evolved, 1000) > packing.fitness(lengths, first, 1000)


def test_tokenizer_folder_is_a_parameter():
    assert tokenizer("x.json", "/vocabularies") == os.path.join("/vocabularies", "x.json")


def test_spaces_marks_and_code_encode_as_the_library_does(pieces):
    vocabulary = piece_vocabulary(tokenizer(PIECE_MODEL))
    encoder = piece_codec.PieceEncoder(vocabulary)
    fixed = ["x = 1  # comment", "def f():\n    # note\n    return  $x", "  * item", "cost:  $5", "a  & b", " ", "   ", "中文,,  。#"]
    rng = random.Random(11)
    parts = [" ", "  ", "   ", "#", "*", "$", "%", "&", ".", ",,", "!?", "a", "x1", "the", "\n", "\t", "for", "中", "é", "😀", "_", "==", "/", "▁"]
    for text in fixed + ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(20_000)]:
        ids = pieces.encode(text)
        assert np.frombuffer(encoder.encode(text), "<i4").tolist() == ids, text
        assert piece_codec.decode(vocabulary, ids) == pieces.decode(ids), text
    encoder.check()


def test_kept_words_stay_within_their_memory():
    cache = ByteCache(max_bytes=20_000)
    for i in range(1000):
        cache.keep(f"word {i}", b"1234")
        assert cache[f"word {i}"] == b"1234" and len(cache) + len(cache.older) < 130
        assert (cache.get("word 0") or cache.recall("word 0")) == b"1234"  # in use, so it stays
    assert cache.recall("word 1") is None
    cache.keep("x" * 20_000, b"")
    assert "x" * 20_000 not in cache


def test_latin_words_encode_as_the_library_does_without_its_splitter(monkeypatch):
    library, encoder = Tokenizer.from_file(tokenizer(WORD_VOCABULARY)), WordIds(tokenizer(WORD_VOCABULARY))
    words = [w for c in map(chr, range(0x41, 0x250)) if c.isalpha() and c != "İ" for w in (c, f"Éb{c}Cd")]
    monkeypatch.setattr(encoder, "whole", lambda text: pytest.fail(f"{text} took the long way"))
    for word in words:
        assert encoder.encode(word) == pack_ids(library.encode(word, add_special_tokens=False).ids)


def test_words_used_lately_are_not_encoded_again(monkeypatch):
    encoder = WordIds(tokenizer(WORD_VOCABULARY), max_bytes=100_000)
    letters = "abcdefghijklm"
    words = pa.array([f"{a}{b}{c}." for a in letters for b in letters for c in letters])
    first = list(encoder.encode_all(words))
    assert encoder.words.nbytes + encoder.ids.nbytes < 110_000
    monkeypatch.setattr(encoder, "encode_word", lambda word: pytest.fail(f"{word} was encoded twice"))
    assert list(encoder.encode_all(words)) == first


@pytest.mark.parametrize("max_bytes, portion", [(6_000_000, 1_000_000), (500, 300)])
def test_texts_encode_as_the_library_does_in_portions(monkeypatch, max_bytes, portion):
    monkeypatch.setattr(word_ids_module, "PORTION_BYTES", portion)
    library, encoder = Tokenizer.from_file(tokenizer(WORD_VOCABULARY)), WordIds(tokenizer(WORD_VOCABULARY), max_bytes)
    rng = random.Random(7)
    # Made-up texts of white space, control characters, marks and letters that change when lower-cased.
    parts = ["the", "Éa", "İ", "Σ", "é", "́", "'s", "1", "中", "😀", "<|endoftext|>", *".,;:!?*$%&#_", *"\t\n\r\v\f ",
             *map(chr, [0x301, 0, 0x1C, 0x1F, 0x85, 0xA0, 0x1680, 0x180E, 0x2003, 0x200B, 0x2028, 0x202F, 0x205F, 0x3000, 0xFEFF])]
    made = [None, "", *("".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(3000))]
    for text, ids in zip(made, encoder.encode_all(pa.array(made)), strict=True):
        assert ids == pack_ids(library.encode(text or "", add_special_tokens=False).ids), text
