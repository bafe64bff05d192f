"""cartwheel: order analytics for a small online shop, written as Spark jobs.

The shop keeps three tables (customers, products, orders). The library reads
them, checks and loads them, and computes the reports a sales dashboard needs:
revenue figures, churn status, top spenders, monthly growth, a denormalised
customer-by-order mart with regional, product and churn roll-ups, and a set of
further analyses. It also generates reproducible synthetic shop data of any
size and runs the order feed as Structured Streaming jobs.

Layout:

- ``schema``: declared table schemas and column limits.
- ``functions``: column expressions (exact rounding, churn status, email keys,
  seeded random draws, calendar helpers).
- ``sources``: reading extracts, catalog tables, seed rows, JDBC, table layout.
- ``operators``: reusable distributed operators (global ranks, consecutive
  ids, current versions, sampling, sketches, k-means).
- ``plans``: the reports, checks, loads and analyses, DataFrame in, DataFrame out.
- ``streaming``: the order and signup feeds as streaming queries.
- ``jobs``: one runnable job per report, taking a folder of Parquet tables.
"""

__all__ = ["functions", "operators", "plans", "schema", "sources", "streaming"]
