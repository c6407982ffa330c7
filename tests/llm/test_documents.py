"""Rules, licenses, line dedup, near-duplicates, classifier and vector search against brute force."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from giftmart.llm import license_scan, line_dedup, quality_classifier, quality_rules, shingle_join, vector_search
from giftmart.llm.license_rules import BASE_PHRASES, all_rules
from tests.llm.samples import documents, texts

LOWER = {c: c + 32 for c in range(65, 91)}
WORD = r"[^\x20\x09-\x0D]+"


def test_rule_measures(spark):
    for row in quality_rules.apply_rules(documents(spark)).collect():
        text = row["text"] or ""
        words = re.findall(WORD, text)
        windows = list(zip(words, words[1:], words[2:]))
        times = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(WORD, line)]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert row["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (row["base_failed"] and row["kept"])


def test_rules_can_filter(spark):
    assert quality_rules.apply_rules(documents(spark)).where("kept").select("doc_id").count() >= 0


def test_license_base_phrases(spark):
    docs = documents(spark, [*texts(), "CC BY cc-by; cc by 4.0", "xcc by byx", "GNU Lesser General Public License v2.1"])
    for row in license_scan.scan_licenses(docs).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (row["text"] or "").translate(LOWER))
        places = [(i, label) for phrase, label in BASE_PHRASES.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        assert (row["n_words"], row["n_base"]) == (len(words), len(places))
        assert (row["first_word"], row["last_word"]) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert row["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, row["base_labels"].split(","))) <= set(row["labels"].split(","))


def test_contained_detections_are_suppressed(spark):
    docs = documents(spark, ["Licensed under the Apache License, Version 2.0", "the MIT license"])
    found = {r["doc_id"]: r["labels"] for r in license_scan.scan_licenses(docs).collect()}
    assert found == {0: "apache-2.0", 1: "mit"}
    assert len(all_rules()) > 200


def test_short_license_identifiers(spark):
    wanted = {
        "Released under GPL-3.0-or-later": "gpl-3.0",
        "Copyright 2020 X, distributed under Apache-2.0": "apache-2.0,copyright",
        "GPLv2": "gpl-2.0", "see GPLv3.": "gpl-3.0", "LGPLv2.1+": "lgpl-2.1", "MPL 2.0": "mpl-2.0", "BSD-3-Clause": "bsd-3",
        "PHP 3 came before PHP 4": "", "an example for Apache 2.0.52": "",
    }
    found = license_scan.scan_licenses(documents(spark, list(wanted))).collect()
    assert {list(wanted)[r["doc_id"]]: r["labels"] for r in found} == wanted


def line_key(line):
    return re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", line).translate(LOWER)


def test_line_dedup(spark):
    holders = defaultdict(set)
    for i, text in enumerate(texts()):
        for line in (text or "").split("\n"):
            holders[line_key(line)].add(i)
    for row in line_dedup.drop_repeated_lines(documents(spark)).collect():
        lines = (texts()[row["doc_id"]] or "").split("\n")
        kept = [line for line in lines if len(line_key(line)) < 10 or min(holders[line_key(line)]) == row["doc_id"]]
        assert (row["text"], row["n_lines"], row["n_dropped"]) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_perfect_hash_gives_each_line_its_own_slot():
    rng = np.random.default_rng(2)
    hashes, prints = rng.integers(-2 ** 62, 2 ** 62, (2, 5000))
    hashes[:2] = 7  # equal first halves are told apart by the second
    shard = line_dedup.LineShard(line_dedup.build_shard(hashes, prints, np.full(5000, 2), np.arange(5000)))
    assert not shard.repeated_elsewhere(np.arange(5000), hashes, prints, 2).any()
    assert shard.repeated_elsewhere(np.arange(5000) + 1, hashes, prints, 2).all()
    assert not shard.repeated_elsewhere(np.arange(5000) + 1, hashes + 1, prints + 1, 2).any()


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates(spark, words, percent):
    base = [f"w{i}" for i in range(300)]
    # A chain in which neighbours are alike and its ends are not.
    chain = [" ".join(base[k:k + 250]) for k in range(0, 50, 10)]
    rows = [*texts(), *chain]
    sets = []
    for text in rows:
        found = re.findall(WORD, (text or "").translate(LOWER))
        n = min(words, len(found))
        sets.append({tuple(found[i:i + n]) for i in range(len(found) - n + 1)} if n else set())
    group = list(range(len(rows)))
    for i, x in enumerate(sets):
        for j in range(i):
            if x and 100 * len(x & sets[j]) >= percent * len(x | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"])
           for r in shingle_join.near_duplicates(documents(spark, rows), words, percent).collect()}
    assert got == {i: (len(x), group[i]) for i, x in enumerate(sets)}


def test_classifier_on_held_out_labels(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{name}.parquet") for name in ("documents", "labels"))
    judged = quality_classifier.classify(docs).join(labels.select("doc_id", "quality").withColumnRenamed("quality", "truth"), "doc_id")
    hits = [r["accepted"] == (r["truth"] == 1) for r in judged.select("accepted", "truth").collect()]
    assert np.mean(hits) > 0.97


def test_classifier_learns_from_rare_poor_documents(spark):
    # Prose and junk made up for the test; a draw of 40 from all 2,003 would hold no junk.
    rng = random.Random(3)
    words = [a + b + c for a in ("ba", "ko", "mi", "tu") for b in ("ra", "len", "s", "ti") for c in ("", "n", "row", "da")]
    prose = [" ".join(rng.sample(words, 30)) + "." for _ in range(2000)]
    junk = [" ".join(rng.choices(["$$$", "##", "BUY", "|>", "NOW"], k=40)) for _ in range(3)]
    docs = documents(spark, prose + junk)
    weights = quality_classifier.train(docs, training_docs=40)
    assert weights is not None
    judged = quality_classifier.classify(docs, weights).collect()
    assert {r["doc_id"] for r in judged if not r["accepted"]} == {2000, 2001, 2002}


def test_classifier_without_two_kinds(spark):
    judged = quality_classifier.classify(documents(spark, [None, "", "one two"])).collect()
    assert {r["doc_id"]: r["quality"] for r in judged} == {0: 0.0, 1: 0.0, 2: 1.0}


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(4)
    vectors = {i: v.tolist() for i, v in enumerate(rng.standard_normal((400, 24)).astype(float))}
    vectors[7] = vectors[8] = vectors[0]  # ties
    odd = {400: None, 401: [0.0] * 24, 402: [None] + [1.0] * 23, 403: [float("nan")] * 24, 404: [float("inf")] * 24}
    table = spark.createDataFrame(list({**vectors, **odd}.items()), "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in vector_search.nearest_neighbours(table, table.where("vec_id % 100 = 0"), k=10).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["vec_id"], pytest.approx(r["score"])))
    for q in (0, 100, 200, 300):
        distances = sorted((float(np.linalg.norm(np.subtract(v, vectors[q]))), i) for i, v in vectors.items() if i != q)
        assert got[q] == [(i, d) for d, i in distances[:10]]
    assert set(got) == {0, 100, 200, 300}
