"""Price tracking on Spark.

Turns stored page snapshots and extractor batches into validated price
observations, keeps an append-only price history, compares every product's
current price with its first and its lowest, and writes ready-to-send alerts.

Layout:

* ``sources``   - table readers with declared schemas, history writers, outbox sink
* ``functions`` - column expressions: price parsing, time parsing, HTML selection
* ``operators`` - DataFrame -> DataFrame building blocks
* ``plans``     - jobs over a tables directory: ingest, report, analytics
* ``streaming`` - Structured Streaming versions of the ingest and summaries
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
