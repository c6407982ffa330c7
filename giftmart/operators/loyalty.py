"""What customers do next: returns of what they bought, and purchases after a purchase or a review.

Each figure looks along a customer's own days. Lines are first reduced to one row per day (or
day and quantity), so that a wholesale customer with a large share of all lines is a few
thousand rows, and repeated lines change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from giftmart import DEFAULT_END, DEFAULT_START
from giftmart.operators.enrich import review_key
from giftmart.operators.marts import in_date_range
from giftmart.operators.reviews import review_millis, utc_date_of_millis
from giftmart.operators.sales import KNOWN_CUSTOMER_SQL, is_cancellation, known_customer

WITHIN_DAYS = 90
_QUANTITY_BITS = 31


def _ranges_holding(quantity: Column) -> Column:
    """The quantity ranges that a sale belongs to, each named by its lower end.

    A range fixes the leading bits down to a set bit and leaves the rest open, so a
    quantity is in as many ranges as it has set bits.
    """
    bits = F.sequence(F.lit(0), F.lit(_QUANTITY_BITS - 1))
    set_bits = F.filter(bits, lambda k: F.getbit(quantity, k) == 1)
    return F.transform(set_bits, lambda k: quantity - F.pmod(quantity, F.pow(F.lit(2), k).cast("bigint")))


def _ranges_from(quantity: Column) -> Column:
    """Ranges that together hold every quantity from this one up.

    A larger number agrees with this one down to a bit that is set there and clear here.
    """
    bits = F.sequence(F.lit(0), F.lit(_QUANTITY_BITS - 1))
    clear_bits = F.filter(bits, lambda k: F.getbit(quantity, k) == 0)
    larger = F.transform(clear_bits, lambda k: quantity - F.pmod(quantity, F.pow(F.lit(2), k).cast("bigint"))
                         + F.pow(F.lit(2), k).cast("bigint"))
    return F.array_distinct(F.concat(F.array(quantity), larger))


def match_cancellations(lines: DataFrame) -> DataFrame:
    """Each cancelled line with the latest earlier sale of at least its units to the same customer.

    Of several sales on that day, the greatest InvoiceNo counts. The sale's columns are null
    where none fits, which includes cancellations without a date, code or customer. One
    sale may serve several cancellations, and repeated lines stay.

    "At least so many units" becomes equality on a few quantity ranges, so that one ordered pass
    per customer, product and range finds the sale; cancellations and sales are never paired off.
    """
    product = ["StockCode", "CustomerID"]
    units = (-F.col("Quantity").cast("bigint")).alias("units")
    cancelled = (lines.where(is_cancellation() & (F.col("Quantity") < 0))
                 .select("InvoiceNo", *product, "InvoiceDate", "Quantity", units))
    wanted = (cancelled.where(F.col("StockCode").isNotNull() & known_customer() & F.col("InvoiceDate").isNotNull())
              .select(*product, "InvoiceDate", "units").distinct())
    sold = (lines.where(~is_cancellation() & (F.col("Quantity") > 0) & F.col("InvoiceDate").isNotNull())
            .groupBy(*product, "InvoiceDate", F.col("Quantity").cast("bigint").alias("sold"))
            .agg(F.max("InvoiceNo").alias("sale_invoice"))
            .join(wanted.select(*product).distinct(), product, "left_semi"))
    sale = F.struct(F.col("InvoiceDate").alias("sale_date"), "sale_invoice")
    events = (sold.select(*product, "InvoiceDate", F.explode(_ranges_holding(F.col("sold"))).alias("range"),
                          sale.alias("sale"))
              .unionByName(wanted.select(*product, "InvoiceDate", "units",
                                         F.explode(_ranges_from(F.col("units"))).alias("range")),
                           allowMissingColumns=True))
    until_that_day = (Window.partitionBy(*product, "range").orderBy("InvoiceDate")
                      .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    found = (events.withColumn("sale", F.max("sale").over(until_that_day)).where(F.col("units").isNotNull())
             .groupBy(*product, "InvoiceDate", "units").agg(F.max("sale").alias("sale")))
    return (cancelled.join(found, [*product, "InvoiceDate", "units"], "left")
            .select("InvoiceNo", *product, "InvoiceDate", "Quantity", "sale.sale_invoice", "sale.sale_date",
                    F.datediff("InvoiceDate", "sale.sale_date").alias("days_to_cancel")))


def repeat_purchase_rate(lines: DataFrame, within_days: int = WITHIN_DAYS, start: str = DEFAULT_START,
                         end: str = DEFAULT_END) -> DataFrame:
    """Per stock code: buyers, and the share who bought it again on a later day within ``within_days``."""
    days = (in_date_range(lines, start, end)
            .where(~is_cancellation() & known_customer() & F.col("StockCode").isNotNull())
            .select("StockCode", "CustomerID", "InvoiceDate").distinct())
    # If any two days lie close enough, so do two neighbouring ones.
    before = F.lag("InvoiceDate").over(Window.partitionBy("StockCode", "CustomerID").orderBy("InvoiceDate"))
    buyers = (days.withColumn("again", F.coalesce(F.datediff("InvoiceDate", before) <= within_days, F.lit(False)))
              .groupBy("StockCode", "CustomerID").agg(F.max("again").alias("again")))
    return (buyers.groupBy("StockCode")
            .agg(F.count(F.lit(1)).alias("n_buyers"), F.count_if("again").alias("n_repeat_buyers"))
            .withColumn("repeat_rate", F.col("n_repeat_buyers") / F.col("n_buyers")))


def repurchase_after_review(lines: DataFrame, reviews: DataFrame, within_days: int = WITHIN_DAYS,
                            start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Per star rating: reviews by earlier buyers, and the share whose writer bought again soon after.

    Reviews whose following ``within_days`` reach beyond ``end`` are left out, as are those without a
    rating or a time. Repeated reviews count each.
    """
    day = F.unix_date("day").alias("day")
    bought = (in_date_range(lines, start, end).where(~is_cancellation() & F.col("CustomerID").isNotNull())
              .select("CustomerID", F.col("InvoiceDate").alias("day")).distinct()
              .select("CustomerID", day, F.lit(True).alias("bought")))
    written = (reviews.where(F.col("rating").isNotNull() & F.col("timestamp").isNotNull())
               .select(review_key(reviews).alias("CustomerID"), "rating",
                       utc_date_of_millis(review_millis()).alias("day"))
               .where(F.col("CustomerID").isNotNull()
                      & (F.col("day") <= F.date_sub(F.lit(end).cast("date"), within_days)))
               .groupBy("CustomerID", "rating", day).agg(F.count(F.lit(1)).alias("n")))
    by_day = Window.partitionBy("CustomerID").orderBy("day")
    seen = (bought.unionByName(written, allowMissingColumns=True)
            .withColumn("earlier", F.max("bought").over(by_day.rangeBetween(Window.unboundedPreceding, 0)))
            .withColumn("later", F.max("bought").over(by_day.rangeBetween(1, within_days)))
            .where(F.col("n").isNotNull() & F.col("earlier")))
    return (seen.groupBy("rating")
            .agg(F.sum("n").alias("n_reviews"),
                 F.sum(F.when(F.col("later"), F.col("n")).otherwise(0)).alias("n_returned"))
            .withColumn("return_share", F.col("n_returned") / F.col("n_reviews")))


# Reference SQL (DuckDB) for the three figures.
def _loyalty_sql(select: str) -> str:
    from giftmart.functions.cleaning import CLEAN_CTE, with_ctes
    return with_ctes(CLEAN_CTE) + select


_IN_RANGE_SQL = "InvoiceDate BETWEEN DATE '2010-01-01' AND DATE '2011-12-31' AND NOT starts_with(InvoiceNo, 'C')"

MATCH_CANCELLATIONS_SQL = _loyalty_sql(f"""
SELECT InvoiceNo, StockCode, CustomerID, InvoiceDate, Quantity, sale.n AS sale_invoice, sale.d AS sale_date,
       CAST(date_diff('day', sale.d, InvoiceDate) AS INTEGER) AS days_to_cancel
FROM (
  SELECT c.*, (SELECT max({{'d': s.InvoiceDate, 'n': s.InvoiceNo}}) FROM clean s
               WHERE NOT starts_with(s.InvoiceNo, 'C') AND s.StockCode = c.StockCode
                 AND s.CustomerID = c.CustomerID AND {KNOWN_CUSTOMER_SQL}
                 AND s.InvoiceDate <= c.InvoiceDate AND s.Quantity >= -CAST(c.Quantity AS BIGINT)) AS sale
  FROM clean c WHERE starts_with(c.InvoiceNo, 'C') AND c.Quantity < 0
) AS matched
""")

REPEAT_PURCHASE_RATE_SQL = _loyalty_sql(f"""
, bought AS (
  SELECT DISTINCT StockCode, CustomerID, InvoiceDate AS day FROM clean
  WHERE {_IN_RANGE_SQL} AND StockCode IS NOT NULL AND {KNOWN_CUSTOMER_SQL}
), again AS (
  SELECT DISTINCT a.StockCode, a.CustomerID FROM bought a JOIN bought b
    ON a.StockCode = b.StockCode AND a.CustomerID = b.CustomerID AND b.day > a.day AND b.day <= a.day + 90
)
SELECT b.StockCode, count(DISTINCT b.CustomerID) AS n_buyers, count(DISTINCT a.CustomerID) AS n_repeat_buyers,
       count(DISTINCT a.CustomerID) / count(DISTINCT b.CustomerID) AS repeat_rate
FROM bought b LEFT JOIN again a ON a.StockCode = b.StockCode AND a.CustomerID = b.CustomerID
GROUP BY b.StockCode
""")

REPURCHASE_AFTER_REVIEW_SQL = _loyalty_sql(f"""
, bought AS (SELECT DISTINCT CustomerID, InvoiceDate AS day FROM clean WHERE {_IN_RANGE_SQL}
), written AS (
  SELECT rating, CAST(user_id AS VARCHAR) AS writer,
         CAST(epoch_ms(CASE WHEN timestamp < 100000000000 THEN timestamp * 1000 ELSE timestamp END) AS DATE) AS day
  FROM product_reviews WHERE rating IS NOT NULL AND timestamp IS NOT NULL
), judged AS (
  SELECT rating, EXISTS (SELECT 1 FROM bought b WHERE b.CustomerID = writer AND b.day > w.day
                         AND b.day <= w.day + 90) AS returned
  FROM written w WHERE w.day <= DATE '2011-10-02'
    AND EXISTS (SELECT 1 FROM bought b WHERE b.CustomerID = writer AND b.day <= w.day)
)
SELECT rating, count(*) AS n_reviews, count(*) FILTER (returned) AS n_returned,
       count(*) FILTER (returned) / count(*) AS return_share
FROM judged GROUP BY rating
""")
