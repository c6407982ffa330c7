"""Top inner products from the bit-sliced index against all products."""

import math

import numpy as np
import pytest

from giftmart.llm import bit_slices

SCHEMA = "vec_id long, embedding array<float>, score string, Vec_Rank int"


def vectors():
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(0, 0.2, 12).astype(np.float32).tolist()) for i in range(300)]
    rows += [(i, rows[i % 7][1]) for i in range(300, 400)]  # ties
    rows += [(400, [0.0] * 12), (401, [-0.5] * 12), (402, [900.0] * 12), (403, [0.25, -0.25]), (404, [1.0, 1.0]), (405, [3.0]), (406, []), (407, [])]
    rows += [(408, None), (None, rows[0][1]), (409, [None] * 12), (410, [math.nan] * 12), (450, [math.inf] * 12), (300, rows[5][1])]
    return rows


def brute_force(rows, k, scale=256):
    usable = [(i, [math.floor(x * scale) for x in v]) for i, v in rows
              if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    asking = {}
    for i, v in usable:
        if i % 50 == 0:
            asking[i] = min(asking.get(i, v), v)
    found = set()
    for q, weights in asking.items():
        others = sorted((-sum(map(int.__mul__, weights, v)), i) for i, v in usable if i != q and len(v) == len(weights))
        found |= {(q, rank, i, -score) for rank, (score, i) in enumerate(others[:k], 1)}
    return found


@pytest.mark.parametrize("k", [1, 5, 500])
def test_best_products_equal_brute_force(spark, k):
    rows = vectors()
    table = spark.createDataFrame([(i, v, "old", 1) for i, v in rows], SCHEMA).repartition(3)
    found = bit_slices.top_products(table, table.where("vec_id % 50 = 0"), k=k)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    # Copies that tie with equal ids give equal rows, so sets would hide a missing one: lengths are compared as well.
    result = [tuple(r) for r in found.collect()]
    assert set(result) == brute_force(rows, k) and len(result) == len(set(result))


def test_added_bitmaps_are_sums():
    rng = np.random.default_rng(2)
    bits, worth = rng.integers(0, 2, (37, 128)), rng.integers(0, 6, 37)
    total = bit_slices.add_bitmaps(np.packbits(bits.astype(np.uint8), axis=1).view(np.uint64), worth)
    sums = sum(np.unpackbits(level.view(np.uint8)).astype(int) << i for i, level in enumerate(total))
    assert (sums == (bits * 2 ** worth[:, None]).sum(axis=0)).all()


def test_no_rows_and_too_large_components(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert bit_slices.top_products(none, none).count() == 0
    with pytest.raises(ValueError):
        bit_slices.slice_block(np.array([[2 ** 26]]))
