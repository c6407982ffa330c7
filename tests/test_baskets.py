"""Basket analysis checked against a brute-force count over the same baskets."""

import itertools
import math
from collections import Counter

from giftmart.operators import baskets
from giftmart.sources.tables import read_invoice_lines


def _brute_baskets(rows):
    sets = {}
    for inv, code in rows:
        if inv is None or inv.startswith("C") or code is None or code == "":
            continue
        sets.setdefault(inv, set()).add(code)
    return list(sets.values())


def _raw(spark, data_dir):
    return read_invoice_lines(spark, data_dir)


def test_pairs_match_brute_force(spark, odd_dir):
    raw = _raw(spark, odd_dir)
    sets = _brute_baskets([(r.InvoiceNo, r.StockCode) for r in raw.select("InvoiceNo", "StockCode").collect()])
    need = math.ceil(0.01 * len(sets))
    counts = Counter(p for s in sets for p in itertools.combinations(sorted(s), 2))
    want = {p: n for p, n in counts.items() if n >= need}
    got = {(r.code_a, r.code_b): r.n_baskets for r in baskets.product_affinity_pairs(raw).collect()}
    assert got == want


def test_itemsets_match_brute_force_and_are_closed(spark, odd_dir):
    raw = _raw(spark, odd_dir)
    sets = _brute_baskets([(r.InvoiceNo, r.StockCode) for r in raw.select("InvoiceNo", "StockCode").collect()])
    need = math.ceil(0.05 * len(sets))
    items = Counter(c for s in sets for c in s)
    frequent = sorted(c for c, n in items.items() if n >= need)
    want = {}
    for size in range(1, len(frequent) + 1):
        level = {}
        for combo in itertools.combinations(frequent, size):
            if size > 1 and any(sub not in want for sub in itertools.combinations(combo, size - 1)):
                continue
            n = sum(1 for s in sets if set(combo) <= s)
            if n >= need:
                level[combo] = n
        if not level:
            break
        want.update(level)
    got = {tuple(r.items): r.n_baskets for r in baskets.frequent_itemsets(raw).collect()}
    assert got == want
    for items, n in got.items():
        for sub in itertools.combinations(items, len(items) - 1):
            if sub:
                assert got[sub] >= n
