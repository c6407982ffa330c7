"""Incremental refresh of the five marts: fold a batch of new joined rows into them.

Instead of rebuilding from the whole joined table, the batch is aggregated to
per-group deltas (one pass, the same grain as a full refresh) and merged into
each mart with a full outer join on the mart's key; groups are updated or
inserted, never removed. The rating mart is finished from a per-description
state (rating sum and count, all descriptions), so a description enters the
mart when it reaches the minimum number of ratings.

Each merge writes a new version of every table to its own folder (``_version=n``),
and records the batch id with its version last. A replayed batch id is found in
that ledger and changes nothing; a crash before the ledger write is repaired by
re-running the batch, which rewrites the same version.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from giftmart import DEFAULT_END, DEFAULT_START
from giftmart.operators import marts as M
from giftmart.plans.common import joined_rows, target
from giftmart.plans.enrichment import mart_order, mart_summary
from giftmart.session import cut_lineage
from giftmart.sources.tables import read_if_any

VERSION = "_version"
STATE = "rating_state"
LEDGER = "applied_batches"
APPLIED = StructType([StructField("batch_id", StringType()), StructField("version", IntegerType())])


def _write_version(df: DataFrame, path: str, version: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/{VERSION}={version}")


def _read_version(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{path}/{VERSION}={version}")


def _ledger(spark: SparkSession, base: str) -> DataFrame | None:
    ledger = read_if_any(spark, f"{base}/{LEDGER}", APPLIED)
    return None if ledger.isEmpty() else ledger


def current_version(spark: SparkSession, base: str) -> int | None:
    """Latest recorded version of the marts at ``base`` (NULL before the first build)."""
    ledger = _ledger(spark, base)
    return None if ledger is None else ledger.agg(F.max("version")).first()[0]


def read_mart(spark: SparkSession, base: str, name: str, version: int | None = None) -> DataFrame:
    """A mart as of ``version`` (default: the latest recorded one), in its order."""
    v = current_version(spark, base) if version is None else version
    return _read_version(spark, f"{base}/{name}", v).orderBy(*mart_order(name))


def _merge(current: DataFrame, delta: DataFrame, key: str, measures: list[str]) -> DataFrame:
    """Full outer join on a NULL-safe key; measures add, missing sides count as 0."""
    a, b = current.alias("a"), delta.alias("b")
    cond: Column = F.col(f"a.{key}").eqNullSafe(F.col(f"b.{key}"))
    return a.join(b, cond, "full").select(
        F.coalesce(F.col(f"a.{key}"), F.col(f"b.{key}")).alias(key),
        *[(F.coalesce(F.col(f"a.{m}"), F.lit(0)) + F.coalesce(F.col(f"b.{m}"), F.lit(0))).alias(m)
          for m in measures])


def _record(spark: SparkSession, base: str, batch_id: str, version: int) -> None:
    (spark.createDataFrame([(batch_id, version)], APPLIED)
     .write.mode("append").parquet(f"{base}/{LEDGER}"))


def summary(spark: SparkSession, base: str, version: int | None = None) -> DataFrame:
    """(mart, n_rows, total_quantity) per mart at ``version``."""
    parts = [mart_summary(name, read_mart(spark, base, name, version)) for name in M.MART_NAMES]
    return reduce(DataFrame.unionByName, parts)


def build_marts(spark: SparkSession, joined: DataFrame, base: str, batch_id: str = "initial",
                start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Create version 0 of the marts and the rating state from ``joined``."""
    days, state = M.mart_grain(joined, start, end, keep=cut_lineage)
    for name in M.QUANTITY_MARTS:
        _write_version(M.quantity_mart(days, name, ordered=False), f"{base}/{name}", 0)
    _write_version(state, f"{base}/{STATE}", 0)
    _write_version(M.finish_rating_mart(state, ordered=False), f"{base}/rating_by_product", 0)
    _record(spark, base, batch_id, 0)
    return summary(spark, base, 0)


def apply_joined_batch(spark: SparkSession, new_rows: DataFrame, base: str, batch_id: str,
                       start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Merge a batch of newly appended joined rows into the marts; a replay is a no-op."""
    ledger = _ledger(spark, base)
    if ledger is None:
        raise ValueError(f"no marts at {base}; build them first")
    if ledger.where(F.col("batch_id") == batch_id).limit(1).count():
        return summary(spark, base)
    prev = ledger.agg(F.max("version")).first()[0]
    version = prev + 1
    days, delta_state = M.mart_grain(new_rows, start, end, keep=cut_lineage)
    for name, (key, _, _) in M.QUANTITY_MARTS.items():
        path = f"{base}/{name}"
        merged = _merge(_read_version(spark, path, prev),
                        M.quantity_mart(days, name, ordered=False), key, ["total_quantity"])
        _write_version(merged.withColumn("total_quantity", F.col("total_quantity").cast("bigint")),
                       path, version)
    state = _merge(_read_version(spark, f"{base}/{STATE}", prev), delta_state, "Description",
                   ["rating_sum", "review_count"])
    state = state.withColumn("review_count", F.col("review_count").cast("bigint"))
    _write_version(state, f"{base}/{STATE}", version)
    rating = M.finish_rating_mart(_read_version(spark, f"{base}/{STATE}", version), ordered=False)
    _write_version(rating, f"{base}/rating_by_product", version)
    _record(spark, base, batch_id, version)
    return summary(spark, base, version)


def run_incremental_mart_refresh(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Build the marts from the backfilled joined rows, then fold in what the enrich stream appended."""
    from giftmart.streaming.enrich import run_enrich_transactions
    base = target(spark, "incremental_marts", out)
    if current_version(spark, base) is None:
        build_marts(spark, joined_rows(spark, data_dir), base)
    return apply_joined_batch(spark, run_enrich_transactions(spark, data_dir), base, batch_id="streamed")
