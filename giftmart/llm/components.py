"""Connected components of links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from giftmart.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id it reaches, for every id of links (``a``, ``b``).

    Each step takes the smallest label among neighbours and then the label of that label,
    so a chain shortens by more than half and few steps are needed.
    """
    shared_dir(links.sparkSession)
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component")).checkpoint()
    while True:
        near = (both.join(labels, F.col("b") == F.col("id")).groupBy(F.col("a").alias("id"))
                .agg(F.min("component").alias("near")))
        lower = labels.join(near, "id").select("id", "component", F.least("component", "near").alias("lower"))
        roots = labels.select(F.col("id").alias("lower"), F.col("component").alias("root"))
        stepped = (lower.join(roots, "lower", "left")
                   .select("id", F.least("lower", "root").alias("component"), F.col("component").alias("before"))
                   .checkpoint())
        labels = stepped.select("id", "component")
        if stepped.where("component < before").isEmpty():
            return labels
