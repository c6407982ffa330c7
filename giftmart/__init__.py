"""giftmart: Spark jobs for a gift-ware web shop's sales and customer reviews.

The library ingests exported invoice lines and review feeds (batch files or a
message log), cleans them with native Spark expressions, joins purchases to
reviews by customer, and builds dashboard marts: quantities by country, day,
weekday and month, product ratings, sales rankings, data-quality reports and
a few models. Every job is a DataFrame plan; I/O sits at the edges.
"""

__version__ = "0.1.0"

DEFAULT_START = "2010-01-01"
DEFAULT_END = "2011-12-31"
