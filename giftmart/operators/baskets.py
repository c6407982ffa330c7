"""Basket analysis: stock codes bought together on the same invoice.

A basket is the set of distinct, non-empty stock codes of one invoice that is not
a cancellation. Support counts are exact. Both operators first keep only
frequent single codes: by downward closure no set with an infrequent member can
be frequent, and at most (mean basket size) / ``min_support`` codes can be frequent.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def basket_items(raw: DataFrame) -> DataFrame:
    """Distinct (InvoiceNo, StockCode) pairs of non-cancelled invoices."""
    return (raw.select("InvoiceNo", "StockCode")
            .where(F.col("InvoiceNo").isNotNull() & ~F.col("InvoiceNo").startswith("C")
                   & F.col("StockCode").isNotNull() & (F.col("StockCode") != ""))
            .distinct())


def _min_count(n_baskets: int, min_support: float) -> int:
    return max(1, math.ceil(min_support * n_baskets - 1e-9))


def frequent_codes(items: DataFrame, n_baskets: int, min_support: float) -> DataFrame:
    """Codes in at least ``min_support`` of the baskets."""
    return (items.groupBy("StockCode").agg(F.count(F.lit(1)).alias("n_baskets"))
            .where(F.col("n_baskets") >= _min_count(n_baskets, min_support)))


def product_affinity_pairs(raw: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Unordered code pairs bought together in at least ``min_support`` of the baskets.

    Pairs are formed only among a basket's frequent codes.
    """
    items = basket_items(raw)
    n_baskets = items.select("InvoiceNo").distinct().count()
    if n_baskets == 0:
        return items.sparkSession.createDataFrame(
            [], "code_a string, code_b string, n_baskets bigint, support double")
    frequent = frequent_codes(items, n_baskets, min_support).select("StockCode")
    kept = items.join(frequent, "StockCode")
    a, b = kept.alias("a"), kept.alias("b")
    pairs = (a.join(b, (F.col("a.InvoiceNo") == F.col("b.InvoiceNo"))
                    & (F.col("a.StockCode") < F.col("b.StockCode")))
             .select(F.col("a.StockCode").alias("code_a"), F.col("b.StockCode").alias("code_b")))
    return (pairs.groupBy("code_a", "code_b").agg(F.count(F.lit(1)).alias("n_baskets"))
            .where(F.col("n_baskets") >= _min_count(n_baskets, min_support))
            .withColumn("support", F.col("n_baskets") / F.lit(n_baskets)))


def frequent_itemsets(raw: DataFrame, min_support: float = 0.05,
                      partitions: int | None = None) -> DataFrame:
    """Every code set in at least ``min_support`` of the baskets, any size (FP-Growth).

    Baskets are reduced to their frequent codes and built with one shuffle;
    FP-Growth then mines conditional trees in parallel, one group of codes per task.
    """
    items = basket_items(raw)
    n_baskets = items.select("InvoiceNo").distinct().count()
    empty = items.sparkSession.createDataFrame([], "items array<string>, n_baskets bigint, support double")
    if n_baskets == 0:
        return empty
    min_count = _min_count(n_baskets, min_support)
    frequent = frequent_codes(items, n_baskets, min_support).select("StockCode")
    baskets = (items.join(frequent, "StockCode")
               .groupBy("InvoiceNo").agg(F.collect_list("StockCode").alias("items")))
    n_input = baskets.count()
    if n_input == 0:
        return empty
    # FP-Growth keeps sets with freq >= ceil(minSupport * n_input); aim that at min_count.
    fp = FPGrowth(itemsCol="items", minSupport=min(1.0, (min_count - 0.5) / n_input),
                  minConfidence=1.0)
    if partitions:
        fp = fp.setNumPartitions(partitions)
    found = fp.fit(baskets).freqItemsets
    return (found.where(F.col("freq") >= min_count)
            .select(F.array_sort("items").alias("items"),
                    F.col("freq").cast("bigint").alias("n_baskets"),
                    (F.col("freq") / F.lit(n_baskets)).alias("support")))
