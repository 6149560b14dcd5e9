"""relkit: Spark jobs for a service that organises master classes.

The service keeps people, classes, visits, likes, star ratings, comments and
messages in related tables.  relkit reads those tables as Parquet and runs the
service's reports, data-quality checks, validated loads, change propagation
along foreign keys, maintained counters (batch and streaming), bulk test-table
generation and XML/CSV export as Spark DataFrame jobs.

Layout:
  relkit.domain      declared tables, columns, rules and foreign keys
  relkit.sources     table readers and the XML / CSV sinks
  relkit.functions   column expressions (JSON, timestamps, labels, hashing)
  relkit.operators   DataFrame -> DataFrame operators
  relkit.streaming   Structured Streaming forms of the counters and merges
  relkit.plans       ready-made jobs taking (spark, tables_dir)
"""

__version__ = "0.1.0"
