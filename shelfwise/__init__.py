"""shelfwise: product-catalog and sales analytics on Spark DataFrames.

The package loads raw catalog and sales feeds, checks them against declarative
data-quality rules, cleans ingredient lists and prices, resolves brands and
categories through lookup tables, publishes unified product and sales marts,
and answers analytical questions over them. Every step is a function over
Spark DataFrames, so Catalyst plans the whole flow.
"""

__all__ = ["session", "catalog"]
