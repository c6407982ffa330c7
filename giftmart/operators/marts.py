"""The five dashboard marts over joined invoice-review rows.

Each mart keeps rows whose invoice date lies in ``[start, end]`` (both ends
included; NULL dates drop out), groups on exact text (NULL is its own group)
and sums quantity as bigint. Because they read the joined rows, a line counts
once per review its customer wrote. Marts are returned sorted; a table written
from them need not keep that order when read back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftmart import DEFAULT_END, DEFAULT_START

MIN_RATINGS = 5
GOOD_RATING = 4.5

MART_NAMES = (
    "quantity_by_country", "quantity_by_date", "quantity_by_weekday",
    "quantity_by_month", "rating_by_product",
)


def in_date_range(df: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END,
                  column: str = "InvoiceDate") -> DataFrame:
    """Rows whose date lies in ``[start, end]``; on a stored table this reaches the scan.

    On a table partitioned by ``invoice_month`` (the warehouse layout) the matching
    month range is added too, so whole months outside the range are never listed.
    """
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    rows = df.where(F.col(column).between(lo, hi))
    if column == "InvoiceDate" and "invoice_month" in df.columns:
        rows = rows.where(F.col("invoice_month").between(month_text(lo), month_text(hi)))
    return rows


def day_text(d: Column) -> Column:
    """Date as 'yyyy-MM-dd'."""
    return F.date_format(d, "yyyy-MM-dd")


def weekday_name(d: Column) -> Column:
    """Full English weekday name, 'Monday' to 'Sunday'."""
    return F.date_format(d, "EEEE")


def month_text(d: Column) -> Column:
    """Date as 'yyyy-MM'."""
    return F.date_format(d, "yyyy-MM")


def _quantity(df: DataFrame, label: Column, name: str) -> DataFrame:
    return df.groupBy(label.alias(name)).agg(F.sum("Quantity").cast("bigint").alias("total_quantity"))


def quantity_by_country(joined: DataFrame, start: str = DEFAULT_START,
                        end: str = DEFAULT_END) -> DataFrame:
    """Net quantity per country, largest first."""
    rows = in_date_range(joined, start, end)
    return _quantity(rows, F.col("Country"), "Country").orderBy(F.desc("total_quantity"))


def quantity_by_date(joined: DataFrame, start: str = DEFAULT_START,
                     end: str = DEFAULT_END) -> DataFrame:
    """Net quantity per invoice day ('yyyy-MM-dd'), oldest first; empty days are absent."""
    rows = in_date_range(joined, start, end)
    return _quantity(rows, day_text(F.col("InvoiceDate")), "date").orderBy("date")


def quantity_by_weekday(joined: DataFrame, start: str = DEFAULT_START,
                        end: str = DEFAULT_END) -> DataFrame:
    """Net quantity per day of the week, largest first (at most seven rows)."""
    rows = in_date_range(joined, start, end)
    return (_quantity(rows, weekday_name(F.col("InvoiceDate")), "day_of_week")
            .orderBy(F.desc("total_quantity")))


def quantity_by_month(joined: DataFrame, start: str = DEFAULT_START,
                      end: str = DEFAULT_END) -> DataFrame:
    """Net quantity per calendar month ('yyyy-MM'), oldest first."""
    rows = in_date_range(joined, start, end)
    return _quantity(rows, month_text(F.col("InvoiceDate")), "month").orderBy("month")


def rating_label(avg_rating: Column, good: float = GOOD_RATING) -> Column:
    """'Good' for a rounded mean rating of at least ``good``, else 'Bad'."""
    return F.when(avg_rating >= F.lit(good), F.lit("Good")).otherwise(F.lit("Bad"))


def finish_rating_mart(per_description: DataFrame, min_ratings: int = MIN_RATINGS,
                       good: float = GOOD_RATING, ordered: bool = True) -> DataFrame:
    """From (Description, rating_sum, review_count) to the labelled, thresholded mart."""
    avg = F.round(F.col("rating_sum") / F.col("review_count"), 2)
    out = (per_description
           .where(F.col("review_count") >= min_ratings)
           .select("Description", avg.alias("avg_rating"), F.col("review_count").cast("bigint"))
           .withColumn("rating_category", rating_label(F.col("avg_rating"), good)))
    return out.orderBy(F.desc("avg_rating")) if ordered else out


def rating_by_product(joined: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END,
                      min_ratings: int = MIN_RATINGS, good: float = GOOD_RATING) -> DataFrame:
    """Mean rating (rounded half-up to 2 places), rating count and Good/Bad label per description.

    Keeps descriptions with at least ``min_ratings`` non-null ratings, best first.
    The label is applied to the rounded mean, so 4.495 is 'Good'.
    """
    rows = in_date_range(joined, start, end)
    per_description = rows.groupBy("Description").agg(
        F.sum(F.col("rating").cast("double")).alias("rating_sum"),
        F.count("rating").alias("review_count"),
    )
    return finish_rating_mart(per_description, min_ratings, good)


def mart_grain(joined: DataFrame, start: str = DEFAULT_START,
               end: str = DEFAULT_END,
               keep: Callable[[DataFrame], DataFrame] = lambda grain: grain) -> tuple[DataFrame, DataFrame]:
    """One pass over in-range joined rows giving the two parts every mart is finished from.

    A single aggregate with two grouping sets: (Country, InvoiceDate) with summed
    quantity, and (Description) with rating sum and count. Its size is bounded by
    countries x days plus descriptions, whatever the size of the joined table.
    ``keep`` may store the aggregate before it is split. Returns (days, products).
    """
    rows = in_date_range(joined, start, end).select(
        "Country", "InvoiceDate", "Description", "Quantity",
        F.col("rating").cast("double").alias("rating"))
    grain = (rows.groupingSets([["Country", "InvoiceDate"], ["Description"]],
                               "Country", "InvoiceDate", "Description")
             .agg(F.sum("Quantity").cast("bigint").alias("total_quantity"),
                  F.sum("rating").alias("rating_sum"),
                  F.count("rating").alias("review_count"),
                  F.grouping_id().alias("grouping"))).transform(keep)
    days = grain.where(F.col("grouping") == 1).select("Country", "InvoiceDate", "total_quantity")
    products = grain.where(F.col("grouping") == 6).select("Description", "rating_sum", "review_count")
    return days, products


def customer_review_totals(reviews: DataFrame) -> DataFrame:
    """Per matchable reviewer id: reviews, rating sum and rated reviews (one row per customer)."""
    from giftmart.operators.enrich import review_key
    return (reviews.select(review_key(reviews).alias("CustomerID"),
                           F.col("rating").cast("double").alias("rating"))
            .where(F.col("CustomerID").isNotNull())
            .groupBy("CustomerID").agg(
                F.count(F.lit(1)).alias("n_reviews"),
                F.sum("rating").alias("customer_rating_sum"),
                F.count("rating").alias("customer_rating_count")))


def fanout_quantity(lines: DataFrame, reviews: DataFrame, keys: dict[str, Column],
                    start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Summed quantity per ``keys`` as the joined rows would give it, without joining rows.

    A line joined to its customer's ``n`` reviews adds ``n`` times its quantity, so
    lines are summed per (customer, keys) first and weighted by ``n``. Both join
    inputs hold at most one row per customer and group, so a hot customer is a
    handful of rows, and no review text is read.
    """
    grouped = [expr.alias(name) for name, expr in keys.items()]
    per_group = (in_date_range(lines, start, end).where(F.col("CustomerID").isNotNull())
                 .groupBy(F.col("CustomerID"), *grouped)
                 .agg(F.sum("Quantity").alias("q")))
    weighted = per_group.join(customer_review_totals(reviews), "CustomerID")
    return weighted.groupBy(*keys).agg(
        F.sum(F.col("q") * F.col("n_reviews")).cast("bigint").alias("total_quantity"))


def fanout_days(lines: DataFrame, reviews: DataFrame, start: str = DEFAULT_START,
                end: str = DEFAULT_END) -> DataFrame:
    """(Country, InvoiceDate, total_quantity) as the joined rows would give: every quantity mart's part."""
    return fanout_quantity(lines, reviews, {"Country": F.col("Country"),
                                            "InvoiceDate": F.col("InvoiceDate")}, start, end)


def fanout_products(lines: DataFrame, reviews: DataFrame, start: str = DEFAULT_START,
                    end: str = DEFAULT_END, by: str = "Description") -> DataFrame:
    """(``by``, rating_sum, review_count) as the joined rows would give, without joining rows.

    Each line adds its customer's rating sum and rated-review count once.
    """
    per_group = (in_date_range(lines, start, end).where(F.col("CustomerID").isNotNull())
                 .groupBy("CustomerID", by).agg(F.count(F.lit(1)).alias("n_lines")))
    weighted = per_group.join(customer_review_totals(reviews), "CustomerID")
    return weighted.groupBy(by).agg(
        F.sum(F.col("n_lines") * F.col("customer_rating_sum")).alias("rating_sum"),
        F.sum(F.col("n_lines") * F.col("customer_rating_count")).cast("bigint").alias("review_count"))


def fanout_parts(lines: DataFrame, reviews: DataFrame, start: str = DEFAULT_START,
                 end: str = DEFAULT_END) -> DataFrame:
    """Both mart parts from one pass over the lines and one over the reviews.

    Lines are grouped per customer under two grouping sets, (Country, InvoiceDate)
    and (Description), joined once to the per-customer review totals, and summed
    per part. Rows with ``part`` 1 are the days part, rows with ``part`` 6 the
    products part (``split_parts`` separates them).
    """
    rows = in_date_range(lines, start, end).where(F.col("CustomerID").isNotNull())
    per_customer = (rows.groupingSets([["CustomerID", "Country", "InvoiceDate"],
                                       ["CustomerID", "Description"]],
                                      "CustomerID", "Country", "InvoiceDate", "Description")
                    .agg(F.sum("Quantity").alias("q"), F.count(F.lit(1)).alias("n_lines"),
                         F.grouping_id().alias("part")))
    weighted = per_customer.join(customer_review_totals(reviews), "CustomerID")
    is_day, is_product = F.col("part") == 1, F.col("part") == 6
    return weighted.groupBy("part", "Country", "InvoiceDate", "Description").agg(
        F.sum(F.when(is_day, F.col("q") * F.col("n_reviews"))).cast("bigint").alias("total_quantity"),
        F.sum(F.when(is_product, F.col("n_lines") * F.col("customer_rating_sum"))).alias("rating_sum"),
        F.sum(F.when(is_product, F.col("n_lines") * F.col("customer_rating_count")))
        .cast("bigint").alias("review_count"))


def split_parts(parts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(days, products) from ``fanout_parts``."""
    days = parts.where(F.col("part") == 1).select("Country", "InvoiceDate", "total_quantity")
    products = parts.where(F.col("part") == 6).select("Description", "rating_sum", "review_count")
    return days, products


QUANTITY_MARTS = {
    # name: (key column, how it derives from a line, sorted descending by quantity)
    "quantity_by_country": ("Country", lambda: F.col("Country"), True),
    "quantity_by_date": ("date", lambda: day_text(F.col("InvoiceDate")), False),
    "quantity_by_weekday": ("day_of_week", lambda: weekday_name(F.col("InvoiceDate")), True),
    "quantity_by_month": ("month", lambda: month_text(F.col("InvoiceDate")), False),
}


def order_quantity_mart(mart: DataFrame, name: str) -> DataFrame:
    """A quantity mart in its order."""
    key, _, descending = QUANTITY_MARTS[name]
    return mart.orderBy(F.desc("total_quantity") if descending else F.asc(key))


def quantity_mart(days: DataFrame, name: str, ordered: bool = True) -> DataFrame:
    """One of the four quantity marts, rolled up from (Country, InvoiceDate, total_quantity)."""
    key, derive, _ = QUANTITY_MARTS[name]
    out = days.groupBy(derive().alias(key)).agg(
        F.sum("total_quantity").cast("bigint").alias("total_quantity"))
    return order_quantity_mart(out, name) if ordered else out


def quantity_mart_from_sources(lines: DataFrame, reviews: DataFrame, name: str,
                               start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """One quantity mart straight from lines and reviews, grouped by its own key (unordered)."""
    key, derive, _ = QUANTITY_MARTS[name]
    return fanout_quantity(lines, reviews, {key: derive()}, start, end)


def marts_from_parts(days: DataFrame, products: DataFrame, min_ratings: int = MIN_RATINGS,
                     good: float = GOOD_RATING, ordered: bool = True) -> dict[str, DataFrame]:
    """The five marts finished from the (days, products) parts."""
    out = {name: quantity_mart(days, name, ordered) for name in QUANTITY_MARTS}
    out["rating_by_product"] = finish_rating_mart(products, min_ratings, good, ordered)
    return out


# Reference SQL (DuckDB) for the marts, over views ``invoice_lines`` and ``product_reviews``.
JOINED_CTE = """joined AS (
  SELECT c.*, r.* FROM clean c JOIN product_reviews r ON c.CustomerID = CAST(r.user_id AS VARCHAR)
)"""
JOINED_IN_RANGE_CTE = f"""joined_in_range AS (
  SELECT * FROM joined WHERE InvoiceDate BETWEEN DATE '{DEFAULT_START}' AND DATE '{DEFAULT_END}'
)"""
# Half-up rounding of the mean to two places, exact for ratings in steps of 0.5.
RATING_MART_CTE = """rating_mart AS (
  SELECT Description, avg_rating, review_count,
         CASE WHEN avg_rating >= 4.5 THEN 'Good' ELSE 'Bad' END AS rating_category
  FROM (
    SELECT Description,
           CAST(floor((200 * sum(rating) + count(rating)) / (2 * count(rating))) AS DOUBLE) / 100.0
             AS avg_rating,
           CAST(count(rating) AS BIGINT) AS review_count
    FROM joined_in_range GROUP BY Description HAVING count(rating) >= 5
  ) AS rated
)"""


def _marts_sql(select: str) -> str:
    from giftmart.functions.cleaning import CLEAN_CTE, with_ctes
    return with_ctes(CLEAN_CTE, JOINED_CTE, JOINED_IN_RANGE_CTE, RATING_MART_CTE) + select


QUANTITY_BY_COUNTRY_SQL = _marts_sql("""
SELECT Country, CAST(sum(Quantity) AS BIGINT) AS total_quantity
FROM joined_in_range GROUP BY Country ORDER BY total_quantity DESC
""")

QUANTITY_BY_DATE_SQL = _marts_sql("""
SELECT strftime(InvoiceDate, '%Y-%m-%d') AS date, CAST(sum(Quantity) AS BIGINT) AS total_quantity
FROM joined_in_range GROUP BY 1 ORDER BY date
""")

QUANTITY_BY_WEEKDAY_SQL = _marts_sql("""
SELECT dayname(InvoiceDate) AS day_of_week, CAST(sum(Quantity) AS BIGINT) AS total_quantity
FROM joined_in_range GROUP BY 1 ORDER BY total_quantity DESC
""")

QUANTITY_BY_MONTH_SQL = _marts_sql("""
SELECT strftime(InvoiceDate, '%Y-%m') AS month, CAST(sum(Quantity) AS BIGINT) AS total_quantity
FROM joined_in_range GROUP BY 1 ORDER BY month
""")

RATING_BY_PRODUCT_SQL = _marts_sql("""
SELECT * FROM rating_mart ORDER BY avg_rating DESC
""")

REFRESH_MARTS_SQL = _marts_sql("""
SELECT 'quantity_by_country' AS mart,
       count(DISTINCT Country) + max(CASE WHEN Country IS NULL THEN 1 ELSE 0 END) AS n_rows,
       CAST(sum(Quantity) AS BIGINT) AS total_quantity FROM joined_in_range
UNION ALL
SELECT 'quantity_by_date', count(DISTINCT InvoiceDate), CAST(sum(Quantity) AS BIGINT) FROM joined_in_range
UNION ALL
SELECT 'quantity_by_weekday', count(DISTINCT dayname(InvoiceDate)), CAST(sum(Quantity) AS BIGINT)
FROM joined_in_range
UNION ALL
SELECT 'quantity_by_month', count(DISTINCT strftime(InvoiceDate, '%Y-%m')), CAST(sum(Quantity) AS BIGINT)
FROM joined_in_range
UNION ALL
SELECT 'rating_by_product', (SELECT count(*) FROM rating_mart), CAST(NULL AS BIGINT)
""")
