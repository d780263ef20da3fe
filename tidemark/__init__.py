"""tidemark: clickstream analytics on Spark.

Events posted by browsers and apps are validated, landed in a log partitioned
by event day, and aggregated into daily, hourly and per-page traffic,
retention, funnels, sessions and user profiles. Every job is a DataFrame or
Structured Streaming plan built from Spark's own functions.

Layout:

- ``functions``: column expressions (time buckets, text tests, funnel steps,
  JSON decoding, rates).
- ``sources``: readers and writers (tables, raw log lines, request bodies,
  the day-partitioned log, result tables).
- ``operators``: ``DataFrame -> DataFrame`` transformations.
- ``plans``: end-to-end jobs taking ``(spark, tables_dir)``.
- ``streaming``: continuous ingest and refresh.
"""

__version__ = "0.1.0"
