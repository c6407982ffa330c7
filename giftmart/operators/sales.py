"""Sales analytics over clean invoice lines (no review fan-out).

A line's value is Quantity x UnitPrice with the price rounded half-up to four
decimals (``giftmart.functions.money``). Cancellations carry negative
quantities and subtract. All groupings use exact text; NULL is its own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from giftmart import DEFAULT_END, DEFAULT_START
from giftmart.functions.money import line_value, sales_sum
from giftmart.operators.marts import in_date_range, month_text

CANCELLATION = r"^C"


def is_cancellation(invoice_no="InvoiceNo"):
    """True for invoice numbers starting with 'C'."""
    c = F.col(invoice_no) if isinstance(invoice_no, str) else invoice_no
    return c.startswith("C")


def known_customer(customer="CustomerID"):
    """CustomerID neither NULL nor blank after trimming white space."""
    c = F.col(customer) if isinstance(customer, str) else customer
    return c.isNotNull() & (F.regexp_replace(c, r"^\s+|\s+$", "") != "")


def sales_by_description(lines: DataFrame, start: str = DEFAULT_START,
                         end: str = DEFAULT_END) -> DataFrame:
    """Total sales per Description over in-range lines (NULL when no usable price)."""
    rows = in_date_range(lines, start, end)
    return rows.groupBy("Description").agg(sales_sum().alias("total_sales"))


def top_products_by_sales(lines: DataFrame, k: int = 10, start: str = DEFAULT_START,
                          end: str = DEFAULT_END) -> DataFrame:
    """The ``k`` descriptions with the largest total sales; ties by Description, NULL first."""
    return (sales_by_description(lines, start, end)
            .orderBy(F.desc_nulls_last("total_sales"), F.asc_nulls_first("Description"))
            .limit(k))


def sales_by_country(lines: DataFrame, start: str = DEFAULT_START,
                     end: str = DEFAULT_END) -> DataFrame:
    """Lines, invoices, units and sales per country, without any fan-out."""
    rows = in_date_range(lines, start, end)
    return rows.groupBy("Country").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.countDistinct("InvoiceNo").alias("n_invoices"),
        F.sum("Quantity").cast("bigint").alias("total_quantity"),
        sales_sum().alias("total_sales"),
    )


def revenue_by_month(lines: DataFrame, start: str = DEFAULT_START,
                     end: str = DEFAULT_END) -> DataFrame:
    """Sales, units, invoices and distinct buying customers per month, oldest first."""
    rows = in_date_range(lines, start, end).withColumn("month", month_text(F.col("InvoiceDate")))
    return (rows.groupBy("month").agg(
        sales_sum().alias("total_sales"),
        F.sum("Quantity").cast("bigint").alias("total_quantity"),
        F.countDistinct("InvoiceNo").alias("n_invoices"),
        F.countDistinct(F.when(known_customer(), F.col("CustomerID"))).alias("n_customers"),
    ).orderBy("month"))


def top_products_per_country(lines: DataFrame, k: int = 5, start: str = DEFAULT_START,
                             end: str = DEFAULT_END) -> DataFrame:
    """Per country, the ``k`` stock codes with the most net units; ties by StockCode.

    The window runs over (Country, StockCode) totals, so its input per country is
    bounded by the product catalogue, not by the number of lines.
    """
    rows = in_date_range(lines, start, end).where(F.col("StockCode").isNotNull())
    totals = rows.groupBy("Country", "StockCode").agg(
        F.sum("Quantity").cast("bigint").alias("total_quantity"))
    w = Window.partitionBy("Country").orderBy(F.desc("total_quantity"), F.asc("StockCode"))
    return (totals.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("Country", F.col("rank").cast("int"), "StockCode", "total_quantity"))


def invoice_summary(lines: DataFrame) -> DataFrame:
    """One row per invoice: lines, units, value, earliest date, cancellation flag."""
    return (lines.where(F.col("InvoiceNo").isNotNull())
            .groupBy("InvoiceNo").agg(
                F.count(F.lit(1)).alias("n_lines"),
                F.sum("Quantity").cast("bigint").alias("total_quantity"),
                sales_sum().alias("total_sales"),
                F.min("InvoiceDate").alias("invoice_date"))
            .withColumn("is_cancellation", is_cancellation()))


def purchases(lines: DataFrame, start: str, end: str) -> DataFrame:
    """In-range, non-cancelled lines of known customers."""
    return in_date_range(lines, start, end).where(~is_cancellation() & known_customer())


def customer_rfm(lines: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END,
                 reference_date: str | None = None) -> DataFrame:
    """Recency (days to the reference date), frequency (invoices) and monetary value."""
    ref = F.lit(reference_date).cast("date") if reference_date else F.date_add(F.lit(end).cast("date"), 1)
    return (purchases(lines, start, end).groupBy("CustomerID").agg(
        F.max("InvoiceDate").alias("last_date"),
        F.countDistinct("InvoiceNo").alias("frequency"),
        sales_sum().alias("monetary"))
        .select("CustomerID", F.datediff(ref, F.col("last_date")).cast("int").alias("recency_days"),
                "frequency", "monetary"))


def top_customers_by_sales(lines: DataFrame, k: int = 20, start: str = DEFAULT_START,
                           end: str = DEFAULT_END) -> DataFrame:
    """The ``k`` customers with the largest total sales (cancellations subtract), ranked."""
    rows = in_date_range(lines, start, end).where(known_customer())
    totals = rows.groupBy("CustomerID").agg(
        sales_sum().alias("total_sales"),
        F.countDistinct("InvoiceNo").alias("n_invoices"))
    top = totals.orderBy(F.desc_nulls_last("total_sales"), F.asc("CustomerID")).limit(k)
    # The ranking runs over at most k rows that a top-k sort already produced.
    w = Window.orderBy(F.desc_nulls_last("total_sales"), F.asc("CustomerID"))
    return (top.withColumn("rank", F.row_number().over(w).cast("int"))
            .select("rank", "CustomerID", "total_sales", "n_invoices").orderBy("rank"))


def cancellation_rate_by_product(lines: DataFrame, start: str = DEFAULT_START,
                                 end: str = DEFAULT_END) -> DataFrame:
    """Units sold, units cancelled and their ratio per stock code."""
    rows = in_date_range(lines, start, end).where(F.col("StockCode").isNotNull())
    sold = F.when(~is_cancellation() & (F.col("Quantity") > 0), F.col("Quantity"))
    cancelled = F.when(is_cancellation() & (F.col("Quantity") < 0), -F.col("Quantity").cast("bigint"))
    per_code = rows.groupBy("StockCode").agg(
        F.sum(sold).cast("bigint").alias("sold_units"),
        F.sum(cancelled).cast("bigint").alias("cancelled_units"))
    return (per_code.where(F.col("sold_units").isNotNull() | F.col("cancelled_units").isNotNull())
            .select("StockCode",
                    F.coalesce("sold_units", F.lit(0)).cast("bigint").alias("sold_units"),
                    F.coalesce("cancelled_units", F.lit(0)).cast("bigint").alias("cancelled_units"))
            .withColumn("cancel_rate",
                        F.when(F.col("sold_units") != 0,
                               F.col("cancelled_units") / F.col("sold_units"))))


def quantity_rollup_country_month(lines: DataFrame, start: str = DEFAULT_START,
                                  end: str = DEFAULT_END) -> DataFrame:
    """Units and sales by (Country, month), per Country, and overall, in one rollup.

    The overall row is there even if the range holds no line.
    """
    rows = in_date_range(lines, start, end).withColumn("month", month_text(F.col("InvoiceDate")))
    overall = lines.sparkSession.range(1).select(F.lit(2).alias("level"))
    return (rows.rollup("Country", "month").agg(
        F.sum("Quantity").cast("bigint").alias("total_quantity"),
        sales_sum().alias("total_sales"),
        F.grouping_id().alias("gid"))
        .select(F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2)
                .cast("int").alias("level"),
                "Country", "month", "total_quantity", "total_sales")
        .join(overall, "level", "full"))


def daily_sales_rolling(lines: DataFrame, start: str = DEFAULT_START,
                        end: str = DEFAULT_END, days: int = 7) -> DataFrame:
    """Daily sales with a trailing ``days``-day total; every calendar day is present.

    Days are aggregated first, so the calendar and the window run over at most one
    row per day of the range.
    """
    rows = in_date_range(lines, start, end)
    daily = rows.groupBy(F.col("InvoiceDate").alias("day")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        sales_sum().alias("daily_sales"))
    bounds = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    filled = (calendar.join(daily, "day", "left")
              .select("day",
                      F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
                      F.coalesce("daily_sales", F.lit(0.0)).alias("daily_sales")))
    # Days are whole dates; a range frame over the day number covers the trailing window.
    w = (Window.orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0))
    return (filled.withColumn("rolling_7d_sales", F.sum("daily_sales").over(w))
            .orderBy("day"))


def cohort_retention(lines: DataFrame, start: str = DEFAULT_START,
                     end: str = DEFAULT_END) -> DataFrame:
    """Active customers per (first-purchase month, months since), with cohort sizes."""
    buys = (purchases(lines, start, end)
            .select("CustomerID", F.trunc("InvoiceDate", "month").alias("m"))
            .distinct())
    first = buys.groupBy("CustomerID").agg(F.min("m").alias("cohort_m"))
    active = (buys.join(first, "CustomerID")
              .select("CustomerID", "cohort_m",
                      F.months_between("m", "cohort_m").cast("int").alias("month_offset")))
    sizes = first.groupBy("cohort_m").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = active.groupBy("cohort_m", "month_offset").agg(
        F.count(F.lit(1)).alias("active_customers"))
    return (counts.join(sizes, "cohort_m")
            .select(month_text(F.col("cohort_m")).alias("cohort"), "month_offset",
                    "active_customers", "cohort_size"))


def approx_distinct_customers_by_country(lines: DataFrame, start: str = DEFAULT_START,
                                         end: str = DEFAULT_END, rsd: float = 0.02) -> DataFrame:
    """Exact line counts and HyperLogLog++ distinct-customer estimates per country."""
    rows = in_date_range(lines, start, end).where(known_customer())
    return rows.groupBy("Country").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.approx_count_distinct("CustomerID", rsd).alias("n_customers_approx"))


def approx_quantity_quantiles_by_country(lines: DataFrame, start: str = DEFAULT_START,
                                         end: str = DEFAULT_END,
                                         accuracy: int = 10000) -> DataFrame:
    """Exact line counts and sketch-based median and 90th percentile of quantity per country."""
    rows = in_date_range(lines, start, end)
    q = F.percentile_approx("Quantity", [0.5, 0.9], accuracy)
    return (rows.groupBy("Country").agg(F.count(F.lit(1)).alias("n_lines"), q.alias("q"))
            .select("Country", "n_lines", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90")))


def line_values(lines: DataFrame) -> DataFrame:
    """Lines with their exact value column ``line_value`` (decimal)."""
    return lines.withColumn("line_value", line_value())



# Reference SQL (DuckDB) for the sales analytics, over the raw ``invoice_lines`` view.
VALUED_CTE = """valued AS (
  SELECT *, Quantity * TRY_CAST(UnitPrice AS DECIMAL(18, 4)) AS line_value FROM clean
)"""
LINES_IN_RANGE_CTE = f"""lines_in_range AS (
  SELECT * FROM valued WHERE InvoiceDate BETWEEN DATE '{DEFAULT_START}' AND DATE '{DEFAULT_END}'
)"""
PRODUCT_SALES_CTE = """product_sales AS (
  SELECT Description, CAST(sum(line_value) AS DOUBLE) AS total_sales
  FROM lines_in_range GROUP BY Description
)"""
KNOWN_CUSTOMER_SQL = (
    "CustomerID IS NOT NULL AND regexp_replace(CustomerID, '^\\s+|\\s+$', '', 'g') <> ''")


def _sales_sql(select: str) -> str:
    from giftmart.functions.cleaning import CLEAN_CTE, with_ctes
    return with_ctes(CLEAN_CTE, VALUED_CTE, LINES_IN_RANGE_CTE, PRODUCT_SALES_CTE) + select


TOP_PRODUCTS_BY_SALES_SQL = _sales_sql("""
SELECT Description, total_sales FROM product_sales
ORDER BY total_sales DESC NULLS LAST, Description ASC NULLS FIRST LIMIT 10
""")

SALES_BY_COUNTRY_SQL = _sales_sql("""
SELECT Country, count(*) AS n_lines, count(DISTINCT InvoiceNo) AS n_invoices,
       CAST(sum(Quantity) AS BIGINT) AS total_quantity, CAST(sum(line_value) AS DOUBLE) AS total_sales
FROM lines_in_range GROUP BY Country
""")

REVENUE_BY_MONTH_SQL = _sales_sql(f"""
SELECT strftime(InvoiceDate, '%Y-%m') AS month, CAST(sum(line_value) AS DOUBLE) AS total_sales,
       CAST(sum(Quantity) AS BIGINT) AS total_quantity, count(DISTINCT InvoiceNo) AS n_invoices,
       count(DISTINCT CASE WHEN {KNOWN_CUSTOMER_SQL} THEN CustomerID END) AS n_customers
FROM lines_in_range GROUP BY 1 ORDER BY month
""")

TOP_PRODUCTS_PER_COUNTRY_SQL = _sales_sql("""
SELECT Country, CAST(rank AS INTEGER) AS rank, StockCode, total_quantity FROM (
  SELECT *, row_number() OVER (PARTITION BY Country ORDER BY total_quantity DESC, StockCode) AS rank
  FROM (SELECT Country, StockCode, CAST(sum(Quantity) AS BIGINT) AS total_quantity
        FROM lines_in_range WHERE StockCode IS NOT NULL GROUP BY Country, StockCode) AS totals
) AS ranked WHERE rank <= 5
""")

INVOICE_SUMMARY_SQL = _sales_sql("""
SELECT InvoiceNo, count(*) AS n_lines, CAST(sum(Quantity) AS BIGINT) AS total_quantity,
       CAST(sum(line_value) AS DOUBLE) AS total_sales, min(InvoiceDate) AS invoice_date,
       starts_with(InvoiceNo, 'C') AS is_cancellation
FROM valued WHERE InvoiceNo IS NOT NULL GROUP BY InvoiceNo
""")

CUSTOMER_RFM_SQL = _sales_sql(f"""
SELECT CustomerID,
       CAST(date_diff('day', max(InvoiceDate), DATE '2012-01-01') AS INTEGER) AS recency_days,
       count(DISTINCT InvoiceNo) AS frequency, CAST(sum(line_value) AS DOUBLE) AS monetary
FROM lines_in_range WHERE NOT starts_with(InvoiceNo, 'C') AND {KNOWN_CUSTOMER_SQL}
GROUP BY CustomerID
""")

TOP_CUSTOMERS_BY_SALES_SQL = _sales_sql(f"""
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC NULLS LAST, CustomerID) AS INTEGER) AS rank,
       CustomerID, total_sales, n_invoices
FROM (SELECT CustomerID, CAST(sum(line_value) AS DOUBLE) AS total_sales,
             count(DISTINCT InvoiceNo) AS n_invoices
      FROM lines_in_range WHERE {KNOWN_CUSTOMER_SQL} GROUP BY CustomerID) AS totals
ORDER BY rank LIMIT 20
""")

CANCELLATION_RATE_BY_PRODUCT_SQL = _sales_sql("""
SELECT StockCode, CAST(coalesce(sold, 0) AS BIGINT) AS sold_units,
       CAST(coalesce(cancelled, 0) AS BIGINT) AS cancelled_units,
       CASE WHEN coalesce(sold, 0) <> 0 THEN coalesce(cancelled, 0) / sold END AS cancel_rate
FROM (SELECT StockCode,
             sum(CASE WHEN NOT starts_with(InvoiceNo, 'C') AND Quantity > 0 THEN Quantity END) AS sold,
             sum(CASE WHEN starts_with(InvoiceNo, 'C') AND Quantity < 0 THEN -Quantity END) AS cancelled
      FROM lines_in_range WHERE StockCode IS NOT NULL GROUP BY StockCode) AS per_code
WHERE sold IS NOT NULL OR cancelled IS NOT NULL
""")

QUANTITY_ROLLUP_COUNTRY_MONTH_SQL = _sales_sql("""
SELECT CAST(CASE grouping(Country, month) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       Country, month, CAST(sum(Quantity) AS BIGINT) AS total_quantity,
       CAST(sum(line_value) AS DOUBLE) AS total_sales
FROM (SELECT *, strftime(InvoiceDate, '%Y-%m') AS month FROM lines_in_range) AS m
GROUP BY ROLLUP (Country, month)
""")

DAILY_SALES_ROLLING_SQL = _sales_sql("""
, daily AS (
  SELECT InvoiceDate AS day, count(*) AS n_lines, CAST(sum(line_value) AS DOUBLE) AS daily_sales
  FROM lines_in_range GROUP BY InvoiceDate
), calendar AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM daily
), filled AS (
  SELECT c.day, coalesce(d.n_lines, 0) AS n_lines, coalesce(d.daily_sales, 0.0) AS daily_sales
  FROM calendar c LEFT JOIN daily d USING (day)
)
SELECT day, n_lines, daily_sales,
       sum(daily_sales) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_7d_sales
FROM filled ORDER BY day
""")

COHORT_RETENTION_SQL = _sales_sql(f"""
SELECT strftime(f.c, '%Y-%m') AS cohort,
       CAST((year(b.m) - year(f.c)) * 12 + month(b.m) - month(f.c) AS INTEGER) AS month_offset,
       count(*) AS active_customers, any_value(s.cohort_size) AS cohort_size
FROM (SELECT DISTINCT CustomerID, date_trunc('month', InvoiceDate) AS m
      FROM lines_in_range WHERE NOT starts_with(InvoiceNo, 'C') AND {KNOWN_CUSTOMER_SQL}) AS b
JOIN (SELECT CustomerID, min(date_trunc('month', InvoiceDate)) AS c
      FROM lines_in_range WHERE NOT starts_with(InvoiceNo, 'C') AND {KNOWN_CUSTOMER_SQL}
      GROUP BY CustomerID) AS f USING (CustomerID)
JOIN (SELECT c, count(*) AS cohort_size FROM (
        SELECT CustomerID, min(date_trunc('month', InvoiceDate)) AS c
        FROM lines_in_range WHERE NOT starts_with(InvoiceNo, 'C') AND {KNOWN_CUSTOMER_SQL}
        GROUP BY CustomerID) AS f2 GROUP BY c) AS s ON s.c = f.c
GROUP BY 1, 2
""")
