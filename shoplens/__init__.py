"""shoplens: real-time e-commerce analytics on Spark.

Turns app logs and a shop database's change feed into daily active device
tables, cleaned orders with hourly totals, coupon-abuse alerts and a
searchable sale-detail table, with dashboard reports on top.  Every job is
a DataFrame -> DataFrame function so the same logic serves batch backfills
and Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
