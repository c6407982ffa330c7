"""Token alignment against a plain walk over both tokenizers' byte offsets."""

import hashlib
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from giftmart.llm import token_alignment
from giftmart.llm.byte_words import byte_word_ids
from giftmart.llm.jobs import BYTE_VOCABULARY, PIECE_MODEL, align_tokens, tokenizer
from giftmart.llm.piece_vocabulary import piece_vocabulary
from tests.llm.samples import documents, texts

ODD = ["<|endoftext|> a<s> b", "don't  we'll   stop\n\n 12½ ²x", "a▁b", "\x1c\x85  x", "x = 1  # note", "é\U0001f600 中文", " lead", "trail "]


@pytest.fixture(scope="module")
def files():
    return tokenizer(BYTE_VOCABULARY), tokenizer(PIECE_MODEL)


@pytest.fixture(scope="module")
def libraries(files):
    a = Tokenizer.from_file(files[0])
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=files[1])


def walk(libraries, files, text):
    """Groups as pairs of id lists, and linked pairs, found token by token."""
    a = libraries[0].encode(" " + text, add_special_tokens=False).ids
    b = libraries[1].encode(text)
    a_bytes, b_bytes = byte_word_ids(files[0]).surfaces, piece_vocabulary(files[1]).surfaces
    whole = (" " + text).encode()
    if b"".join(a_bytes[i] for i in a) != whole or b"".join(b_bytes[i] for i in b) != whole:
        return [], []
    groups, links, here, reached = [], [], ([], []), [0, 0]
    a, b = list(a), list(b)
    while a or b:
        side = 0 if reached[0] <= reached[1] and a else 1
        i = (a, b)[side].pop(0)
        here[side].append(i)
        reached[side] += len((a_bytes, b_bytes)[side][i])
        if reached[0] == reached[1]:
            groups.append(here)
            links.append((here[0][-1], here[1][-1]))
            here = ([], [])
    return groups, links


def test_aligned_documents_equal_a_plain_walk(spark, files, libraries, tmp_path):
    rows = [*texts()[:-1], *ODD]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [walk(libraries, files, text) if text else ([], []) for text in rows]
    counts = Counter(link for _, links in expected for link in links)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    found = {r["doc_id"]: r for r in align_tokens(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows)
    for i, (groups, links) in enumerate(expected):
        printed = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        assert found[i].asDict() == {
            "doc_id": i, "n_a": sum(len(a) for a, _ in groups), "n_b": sum(len(b) for _, b in groups), "n_groups": len(groups),
            "groups_sha256": hashlib.sha256(printed.encode()).hexdigest() if groups else "", "n_links": len(links),
            "n_best": sum(counts[link] == highest[link[1]] for link in links), "count_sum": sum(counts[link] for link in links)}, rows[i]
    assert found[rows.index("a▁b")]["n_a"] == 0  # side b writes this character as a space


def test_long_texts_are_cut_where_both_sides_cut(files, monkeypatch):
    worker = token_alignment.aligner(*files)
    rows = [" ".join(t or "" for t in texts()[:-1]) * 3, "don't stop,  we won't. " * 50, "x" * 900]
    whole = worker.texts(rows)
    monkeypatch.setattr(token_alignment.portions, "__defaults__", (40,))
    assert sum(1 for _ in token_alignment.portions(rows[1], worker.b)) > 10
    for one, other in zip(worker.texts(rows), whole):
        assert one[:4] == other[:4] and one[4].tolist() == other[4].tolist()


def test_words_of_plain_texts_encode_as_the_library_does(libraries, files):
    encoder = byte_word_ids(files[0])
    for text in [t for t in texts() if t] + ODD + [chr(c) + "a " + chr(c) for c in range(0x250)]:
        assert encoder.encode(" " + text).tolist() == libraries[0].encode(" " + text, add_special_tokens=False).ids, text


def test_no_rows(spark, files):
    aligned = documents(spark, []).select("doc_id", token_alignment.aligned(F.col("text"), *files).alias("of")).select("doc_id", "of.*")
    assert token_alignment.with_link_counts(aligned, *files).count() == 0
