"""Spark-native star-schema builder for traffic-fine and epidemic-count data.

The package turns three raw sources -- exported fine documents, daily COVID-19
reports per city and a nested municipality list -- into calendar, geography and
category dimensions, two fact tables and a monthly rollup, and derives the
dashboard views, audits and streaming jobs that feed on them.

Layout:

* ``sources``   -- declared-schema readers and writers (parquet, JSON, CSV, JDBC).
* ``functions`` -- column expressions (text clean-up, month names, date labels).
* ``operators`` -- reusable DataFrame -> DataFrame building blocks (lookups,
  global sequence numbers, ranks, period deltas, running totals).
* ``plans``     -- the dimension, fact, view and audit builders.
* ``streaming`` -- Structured Streaming jobs that keep tables current.
* ``jobs``      -- one ``(spark, tables_dir) -> DataFrame`` entry point per query.
"""

__all__ = ["jobs"]
