"""Batch jobs of the join-and-mart flow: clean, join, build and refresh the marts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftmart import DEFAULT_END, DEFAULT_START
from giftmart.operators import marts as M
from giftmart.operators.enrich import join_customer_reviews
from giftmart.plans.common import (
    clean_lines, joined_rows, static_reviews, target, write_and_reload,
)
from giftmart.session import cut_lineage
from giftmart.sinks.writers import save_catalog_table

# Sort column of each mart and whether it sorts descending.
MART_SORT = {
    "quantity_by_country": ("total_quantity", True),
    "quantity_by_date": ("date", False),
    "quantity_by_weekday": ("total_quantity", True),
    "quantity_by_month": ("month", False),
    "rating_by_product": ("avg_rating", True),
}


def mart_order(name: str):
    """Sort order in which a mart is returned."""
    column, descending = MART_SORT[name]
    return [F.desc(column) if descending else F.asc(column)]


def run_clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed invoice lines, one per exported line."""
    return clean_lines(spark, data_dir)


def run_enrich_transactions_batch(spark: SparkSession, data_dir: str, out: str | None = None,
                                  fmt: str = "parquet") -> DataFrame:
    """Backfill the joined table: clean every exported line and pair it with its customer's reviews."""
    joined = join_customer_reviews(clean_lines(spark, data_dir), static_reviews(spark, data_dir))
    return write_and_reload(spark, joined, target(spark, "joined", out), fmt=fmt)


def run_join_customer_reviews_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines with their customer's reviews, keeping lines of customers without one."""
    return join_customer_reviews(clean_lines(spark, data_dir), static_reviews(spark, data_dir),
                                 how="left")


def mart_parts(spark: SparkSession, data_dir: str, joined_path: str | None, start: str,
               end: str) -> tuple[DataFrame, DataFrame]:
    """The (days, products) parts of the marts, each input read once.

    From a stored joined table: one grouping-sets pass over its in-range rows.
    From the sources: one grouping-sets pass over the lines, weighted by the
    per-customer review totals (equal to the joined rows' sums). The small part
    table is checkpointed so the five marts reuse it.
    """
    if joined_path:
        return M.mart_grain(joined_rows(spark, data_dir, joined_path), start, end, keep=cut_lineage)
    parts = M.fanout_parts(clean_lines(spark, data_dir), static_reviews(spark, data_dir),
                           start, end).transform(cut_lineage)
    return M.split_parts(parts)


def _mart_job(name: str, spark: SparkSession, data_dir: str, joined_path: str | None,
              out: str | None, start: str, end: str) -> DataFrame:
    """Write one mart (unordered: a table keeps no order) and return it read back, sorted."""
    if joined_path:
        days, products = M.mart_grain(joined_rows(spark, data_dir, joined_path), start, end)
        mart = (M.finish_rating_mart(products, ordered=False) if name == "rating_by_product"
                else M.quantity_mart(days, name, ordered=False))
    elif name == "rating_by_product":
        mart = M.finish_rating_mart(
            M.fanout_products(clean_lines(spark, data_dir), static_reviews(spark, data_dir),
                              start, end), ordered=False)
    else:
        mart = M.quantity_mart_from_sources(clean_lines(spark, data_dir),
                                            static_reviews(spark, data_dir), name, start, end)
    return write_and_reload(spark, mart, target(spark, name, out), mart_order(name))


def run_quantity_by_country(spark: SparkSession, data_dir: str, joined_path: str | None = None,
                            out: str | None = None, start: str = DEFAULT_START,
                            end: str = DEFAULT_END) -> DataFrame:
    """Overwrite the country mart and return it, largest first."""
    return _mart_job("quantity_by_country", spark, data_dir, joined_path, out, start, end)


def run_quantity_by_date(spark: SparkSession, data_dir: str, joined_path: str | None = None,
                         out: str | None = None, start: str = DEFAULT_START,
                         end: str = DEFAULT_END) -> DataFrame:
    """Overwrite the daily mart and return it, oldest first."""
    return _mart_job("quantity_by_date", spark, data_dir, joined_path, out, start, end)


def run_quantity_by_weekday(spark: SparkSession, data_dir: str, joined_path: str | None = None,
                            out: str | None = None, start: str = DEFAULT_START,
                            end: str = DEFAULT_END, show: bool = True) -> DataFrame:
    """Overwrite the weekday mart, print it, and return it, largest first."""
    mart = _mart_job("quantity_by_weekday", spark, data_dir, joined_path, out, start, end)
    if show:
        mart.show(7, truncate=False)
    return mart


def run_quantity_by_month(spark: SparkSession, data_dir: str, joined_path: str | None = None,
                          out: str | None = None, start: str = DEFAULT_START,
                          end: str = DEFAULT_END) -> DataFrame:
    """Overwrite the monthly mart and return it, oldest first."""
    return _mart_job("quantity_by_month", spark, data_dir, joined_path, out, start, end)


def run_rating_by_product(spark: SparkSession, data_dir: str, joined_path: str | None = None,
                          out: str | None = None, start: str = DEFAULT_START,
                          end: str = DEFAULT_END) -> DataFrame:
    """Overwrite the rating mart and return it, best first."""
    return _mart_job("rating_by_product", spark, data_dir, joined_path, out, start, end)


def mart_summary(name: str, mart: DataFrame) -> DataFrame:
    """(mart, n_rows, total_quantity) of one written mart; total is NULL for the rating mart."""
    total = (F.sum("total_quantity").cast("bigint") if "total_quantity" in mart.columns
             else F.lit(None).cast("bigint"))
    return mart.agg(F.lit(name).alias("mart"), F.count(F.lit(1)).alias("n_rows"),
                    total.alias("total_quantity"))


def refresh_marts(spark: SparkSession, days: DataFrame, products: DataFrame, out_dir: str) -> DataFrame:
    """Write all five marts under ``out_dir`` from their two (small, materialised) parts."""
    summaries = []
    for name, mart in M.marts_from_parts(days, products, ordered=False).items():
        written = write_and_reload(spark, mart, f"{out_dir}/{name}", mart_order(name))
        summaries.append(mart_summary(name, written))
    result = summaries[0]
    for s in summaries[1:]:
        result = result.unionByName(s)
    return result


def run_refresh_marts(spark: SparkSession, data_dir: str, joined_path: str | None = None,
                      out: str | None = None, start: str = DEFAULT_START,
                      end: str = DEFAULT_END) -> DataFrame:
    """Rebuild the five marts in one run and report rows and totals per mart."""
    days, products = mart_parts(spark, data_dir, joined_path, start, end)
    return refresh_marts(spark, days, products, target(spark, "marts", out))


def mart_rows(name: str, mart: DataFrame) -> DataFrame:
    """Rows of any mart in one layout: its name, the group as text, and its values (NULL where it has none)."""
    values = {"total_quantity": "bigint", "avg_rating": "double", "review_count": "bigint", "rating_category": "string"}
    label = next(c for c in mart.columns if c not in values)
    return mart.select(F.lit(name).alias("mart"), F.col(label).cast("string").alias("label"),
                       *[(F.col(v) if v in mart.columns else F.lit(None)).cast(kind).alias(v) for v, kind in values.items()])


def run_load_mart_tables(spark: SparkSession, data_dir: str, database: str = "default", joined_path: str | None = None,
                         out: str | None = None, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Save the five marts as catalogue tables of their names, for dashboards, and return all their rows."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    folder, loaded = target(spark, "mart_tables", out), []
    for name, mart in M.marts_from_parts(*mart_parts(spark, data_dir, joined_path, start, end), ordered=False).items():
        save_catalog_table(mart, f"`{database}`.{name}", f"{folder}/{name}")
        loaded.append(mart_rows(name, spark.table(f"`{database}`.{name}")))
    return reduce(DataFrame.unionByName, loaded)
