"""Physical plans: filters reach the scan, only needed columns are read, no Python runs per row."""

import contextlib
import io

from giftmart.operators import marts
from giftmart.plans import enrichment


def formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mart_over_stored_joined_table_pushes_the_date_range(spark, sf001, tmp_path):
    stored = str(tmp_path / "joined")
    enrichment.run_enrich_transactions_batch(spark, sf001, out=stored)
    mart = marts.quantity_by_country(spark.read.parquet(stored))
    text = formatted(mart)
    assert "PushedFilters: [IsNotNull(InvoiceDate), GreaterThanOrEqual(InvoiceDate" in text
    schema = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schema == ["ReadSchema: struct<Quantity:int,InvoiceDate:date,Country:string>"]


def test_weighted_marts_never_read_review_text(spark, sf001):
    lines, reviews = enrichment.clean_lines(spark, sf001), enrichment.static_reviews(spark, sf001)
    text = plan_text(marts.finish_rating_mart(marts.fanout_products(lines, reviews)))
    assert "text:string" not in text and "title:string" not in text
    assert "rating:float" in text


def test_cleaning_runs_without_python(spark, sf001):
    text = plan_text(enrichment.run_clean_transactions(spark, sf001))
    assert "EvalPython" not in text and "PythonUDF" not in text
