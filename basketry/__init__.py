"""basketry: batch and streaming data jobs for a retail order marketplace, on Spark.

The library lands raw marketplace exports (customers, categories, products,
sellers, orders, order lines, payments) as bronze tables, derives silver
tables with a few computed columns, checks data quality, reports revenue and
rankings, publishes gold tables and merges an order change feed by key.

Every operator is a function from DataFrames to a lazy DataFrame, so Spark's
optimizer sees the whole plan. Only the table-writing jobs in
:mod:`basketry.plans` and :mod:`basketry.streaming` have side effects.
"""

__version__ = "0.1.0"
