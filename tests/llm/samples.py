"""Small documents made up for the tests, odd ones included."""

import random

SENTENCES = ["the quick brown fox jumps over the lazy dog", "a line that many documents share", "Über die Brücke und zurück",
             "all rights reserved", "licensed under the Apache License, Version 2.0", "don't stop; it's <b>bold</b> & $5 #tag"]


def texts() -> list[str | None]:
    """Null, empty and blank texts, copies, odd characters, one very long text, and random prose."""
    rng = random.Random(7)
    words = [rng.choice("abcdefgh") * rng.randint(1, 3) + rng.choice(["ing", "ed", "ou", ""]) for _ in range(60)]
    prose = [" ".join(rng.choices(words, k=n)) for n in (3, 60, 200, 400)]
    odd = [None, "", " ", "\n\n", "...", "x", "\t a\x1cb\x85c  ▁d 中文😀 <|endoftext|> İ!", "A B a b A B a b"]
    near = [prose[3] + " end", prose[3].replace(words[0], words[1], 1)]
    lines = ["\n".join(rng.choices(SENTENCES, k=4)) for _ in range(12)]
    return [*odd, *prose, *near, prose[1], prose[1].upper(), *lines, prose[2] * 40]


def documents(spark, rows=None):
    """The texts with ids in no order and a column that clashes with those that operators add."""
    rows = list(enumerate(texts() if rows is None else rows))
    random.Random(1).shuffle(rows)
    return spark.createDataFrame([(i, text, "old") for i, text in rows], "doc_id long, text string, n_words string")
