"""Small guarantees: jobs need no checkpoint setting, extreme and missing values are counted."""

import os
import subprocess
import sys

from giftmart.operators.insights import churn_risk_products
from giftmart.operators.sales import cancellation_rate_by_product

SCRIPT = """
import sys
from pyspark.sql import SparkSession
from giftmart.plans.enrichment import run_refresh_marts
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
assert run_refresh_marts(spark, sys.argv[1]).count() > 0
"""


def test_marts_refresh_on_a_plain_session(sf001):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": root}
    subprocess.run([sys.executable, "-c", SCRIPT, sf001], env=env, check=True, timeout=300)


def test_smallest_quantity_can_be_cancelled(spark):
    lines = spark.sql("""SELECT 'C1' InvoiceNo, '85123A' StockCode, -2147483648 Quantity,
                                timestamp '2011-01-05 10:00' InvoiceDate, date '2011-01-05' InvoiceDay""")
    assert cancellation_rate_by_product(lines).collect()[0]["cancelled_units"] == 2147483648


def test_product_without_description_gets_its_sales(spark):
    alerts = spark.sql("SELECT cast(null AS string) Description, 2.0D avg_rating")
    sales = spark.sql("SELECT cast(null AS string) Description, 7.5D total_sales")
    assert churn_risk_products(alerts, sales).collect()[0]["total_sales"] == 7.5


def test_a_cluster_without_a_shared_folder_is_an_error():
    from types import SimpleNamespace

    import pytest

    from giftmart.session import shared_dir
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None, getConf=dict)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(SimpleNamespace(sparkContext=context))
