"""Source files on their topics, and marts as catalogue tables."""

import json

import pytest
from pyspark.sql import functions as F

from giftmart.plans import enrichment

# Made-up export lines with quoted commas, quotes, line breaks and white space.
SALES = ('InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n'
         '1,A,"MUG, ""BLUE""\nLARGE", 6 ,1/2/2011 8:00,2.10,,France\n'
         '1,A,"MUG, ""BLUE""\nLARGE", 6 ,1/2/2011 8:00,2.10,,France\n'
         '2,B,Tasse é,,,,46021, UK\n')


def test_marts_are_tables_of_the_catalogue(spark, sf001, tmp_path):
    for run in ("first", "second"):  # the second replaces the first
        rows = enrichment.run_load_mart_tables(spark, sf001, database="dashboards", out=str(tmp_path / run))
    totals = {r["mart"]: (r["n"], r["q"]) for r in rows.groupBy("mart").agg(F.count("*").alias("n"), F.sum("total_quantity").alias("q")).collect()}
    assert totals == {r[0]: tuple(r)[1:] for r in enrichment.run_refresh_marts(spark, sf001).collect()}
    best = spark.sql("SELECT Country, total_quantity FROM dashboards.quantity_by_country ORDER BY total_quantity DESC LIMIT 1").first()
    assert tuple(best) == tuple(enrichment.run_quantity_by_country(spark, sf001).first())
