"""Sales, review and quality analytics compared with their reference SQL."""

import pytest

from giftmart.operators import  quality, sales
from giftmart.plans import analytics as A
from tests.helpers import duck, duck_rows


def test_approximate_distinct_customers_within_bounds(spark, sf01):
    got = {r.Country: r for r in A.run_approx_distinct_customers_by_country(spark, sf01).collect()}
    exact = duck_rows(duck(sf01), sales_exact_distinct_sql())
    assert set(got) == {r[0] for r in exact}
    for country, n_lines, n_exact in exact:
        est = got[country].n_customers_approx
        assert got[country].n_lines == n_lines
        assert abs(est - n_exact) <= (2 if n_exact < 20 else 0.1 * n_exact)


def sales_exact_distinct_sql():
    from giftmart.functions.cleaning import CLEAN_CTE, with_ctes
    return with_ctes(CLEAN_CTE, sales.VALUED_CTE, sales.LINES_IN_RANGE_CTE) + f"""
SELECT Country, count(*), count(DISTINCT CustomerID) FROM lines_in_range
WHERE {sales.KNOWN_CUSTOMER_SQL} GROUP BY Country
"""


def test_approximate_quantiles_within_rank_bounds(spark, odd_dir):
    from pyspark.sql import functions as F
    got = A.run_approx_quantity_quantiles_by_country(spark, odd_dir).collect()
    lines = A.clean_lines(spark, odd_dir).where(
        F.col("InvoiceDate").between("2010-01-01", "2011-12-31"))
    by_country = {}
    for r in lines.select("Country", "Quantity").collect():
        by_country.setdefault(r.Country, []).append(r.Quantity)
    for row in got:
        values = by_country[row.Country]
        assert row.n_lines == len(values)
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            below = sum(1 for x in values if x < v) / len(values)
            at_or_below = sum(1 for x in values if x <= v) / len(values)
            assert v in values
            assert below <= q + 0.01 and at_or_below >= q - 0.01
