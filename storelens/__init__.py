"""storelens: a retail analytics engine on Apache Spark.

Raw point-of-sale files, a product catalog, stock levels and CRM change feeds
are landed (bronze), cleaned (silver) and shaped into a star schema of sales and
inventory facts with customer, product and calendar dimensions (gold). Metrics
and ready-made analyses run over that star as ordinary DataFrame plans.

Subpackages:
    functions  -- column expressions (cleaning rules, parsers, business flags)
    operators  -- DataFrame -> DataFrame building blocks (joins, metrics, ranking)
    sources    -- readers and landers (tables, CSV file streams, key-range copies)
    streaming  -- incremental sinks and stateful stream jobs
    plans      -- datasets and analyses composed from the pieces above
"""

__version__ = "0.1.0"
