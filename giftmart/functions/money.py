"""Sales values of invoice lines.

A line's value is its quantity times its unit price, with the price first rounded
half-up to four decimals. Summing in decimal keeps totals exact and independent of
partitioning; a NaN, infinite or oversized price adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_DECIMAL = "decimal(18,4)"


def line_value(quantity="Quantity", price="UnitPrice") -> Column:
    """Exact value of one line as a decimal, NULL when the price is unusable."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    return q.cast("decimal(10,0)") * p.try_cast(PRICE_DECIMAL)


def sales_sum(quantity="Quantity", price="UnitPrice") -> Column:
    """Aggregate: total sales of the group's lines as a double (NULL if none is usable)."""
    return F.sum(line_value(quantity, price)).cast("double")
