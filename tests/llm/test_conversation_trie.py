"""The prefix trie of conversations against one that is built turn by turn."""

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from giftmart.llm import conversation_trie
from giftmart.llm.jobs import share_conversation_prefixes

SCHEMA = "conv_id long, turn int, role string, text string, depth string, Place int"


def conversations():
    """Turns made up for the test: shared openings, exact copies, nulls, odd ids and one long conversation."""
    rng = random.Random(9)
    rows = []
    for c in [*range(0, 12), *range(98, 130), 205, 206, -3, -100, 2 ** 40]:
        rows += [(c, t, rng.choice(["user", "bot", None]), rng.choice(["hi", "😀 yes", "", None, f"own {c}"])) for t in range(rng.randint(1, 9))]
    for c in range(300, 330):
        rows += [(c, t, "user", f"copy {t}") for t in range(7)]
    rows += [(400, t, "user", f"long {t}") for t in range(60)]
    rows += [(401, None, "user", "first"), (401, 2, "bot", "third"), (401, 1, "user", "second"), (None, 0, "user", "lost")]
    return rows


def brute_force(rows):
    original = defaultdict(list)
    for c, turn, role, text in rows:
        if c is not None:
            original[c].append((turn is not None, turn or 0, role or "", text or ""))
    original = {c: [(role, text) for *_, role, text in sorted(turns)] for c, turns in original.items()}
    members, children = defaultdict(list), defaultdict(set)
    rebuilt = {}
    for c, turns in original.items():
        h = zlib.crc32(str(c).encode()) % 6
        opener = c - (abs(c) % 100 if c >= 0 else -(abs(c) % 100))
        rebuilt[c] = tuple(original.get(opener, [])[:h] + turns[h:])
        for d in range(len(rebuilt[c]) + 1):
            members[rebuilt[c][:d]].append(c)
            if d:
                children[rebuilt[c][:d - 1]].add(rebuilt[c][:d])
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        if node:
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return sorted((min(cs), len(node), min(members[node[:-1]]) if node else -1, len(cs), len(children[node]), leaves[node], saved[node],
                   hashlib.sha256(",".join(str(c) for c in sorted(cs) if rebuilt[c] == node).encode()).hexdigest())
                  for node, cs in members.items())


def found(spark, rows, folder):
    table = spark.createDataFrame([(*row, "old", 1) for row in rows], SCHEMA).repartition(3)
    table.write.parquet(f"{folder}/conversations.parquet")
    return sorted(tuple(-1 if v is None else v for v in row) for row in share_conversation_prefixes(spark, str(folder)).collect())


@pytest.mark.parametrize("cells, chunk", [(2 ** 25, 12), (64, 2)])
def test_trie_equals_one_built_turn_by_turn(spark, tmp_path, monkeypatch, cells, chunk):
    # With few cells nearly every prefix counts as possibly shared; small chunks cut conversations into several.
    monkeypatch.setattr(conversation_trie, "MOST_CELLS", cells)
    monkeypatch.setattr(conversation_trie, "CHUNK_BITS", chunk)
    monkeypatch.setattr(conversation_trie, "IDS_BITS", 3)
    rows = conversations()
    assert found(spark, rows, tmp_path) == brute_force(rows)


def test_no_conversations(spark, tmp_path):
    assert found(spark, [], tmp_path) == []
