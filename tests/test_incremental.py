"""The marts can start empty and grow batch by batch."""

from giftmart.operators.marts import MART_NAMES
from giftmart.plans import incremental

JOINED = "Country string, InvoiceDate date, Description string, Quantity int, rating float"


def test_product_enters_the_rating_mart_with_its_fifth_rating(spark, tmp_path):
    base = str(tmp_path)

    def batch(n):  # made-up joined rows of one product
        rows = spark.createDataFrame([("France", "2011-03-01", "MUG", 2, 4.0)] * n,
                                     "Country string, day string, Description string, Quantity int, rating double")
        return rows.selectExpr("Country", "to_date(day) AS InvoiceDate", "Description", "Quantity",
                               "CAST(rating AS float) AS rating")

    incremental.build_marts(spark, spark.createDataFrame([], JOINED), base)
    assert all(incremental.read_mart(spark, base, name).count() == 0 for name in MART_NAMES)
    incremental.apply_joined_batch(spark, batch(4), base, "first")
    assert incremental.read_mart(spark, base, "rating_by_product").count() == 0
    incremental.apply_joined_batch(spark, batch(1), base, "second")
    assert [r["Description"] for r in incremental.read_mart(spark, base, "rating_by_product").collect()] == ["MUG"]
    assert incremental.read_mart(spark, base, "quantity_by_country").first()["total_quantity"] == 10
