"""Sales analytics for a retail star schema, written as Spark DataFrame jobs.

The package reads three warehouse tables (sales lines, customers, products)
plus a landing table of raw CSV deliveries, and computes business totals,
rankings, trends, segments, reports, data-quality checks, loads and streaming
refreshes over them.

Layout:

* ``sources``   reading the tables, parsing CSV deliveries, maintaining the warehouse
* ``functions`` column expressions: calendar arithmetic, segments, KPIs, formats
* ``operators`` reusable DataFrame building blocks (dimension joins, top-k, period comparison)
* ``plans``     the analyses and reports, each a function of DataFrames
* ``streaming`` Structured Streaming jobs that keep results current as data arrives
* ``jobs``      one function per job taking ``(spark, data_dir)``
"""

__all__ = ["jobs"]
