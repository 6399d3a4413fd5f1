"""Product analytics and warehouse loading on Spark.

The package computes session analytics (active users, revenue rankings,
channel conversion, cohort retention), payment-feed reports, and the
repeatable load jobs that feed a warehouse (CSV and TSV ingest,
all-or-nothing refreshes, key de-duplication, table diffs, incremental
loads, backfills and stream ingest).

Layout:

* ``functions``  column expressions where Spark's obvious form differs from
  the warehouse semantics we want (null ordering, weekday numbering,
  calendar month offsets, half-up percentages, JSON paths).
* ``sources``    readers and writers: raw Parquet tables, delivered CSV
  lines, lossless TSV staging, JDBC.
* ``operators``  reusable DataFrame operators: latest version per key,
  table diff, table validation.
* ``plans``      the analytical reports, each a function of DataFrames.
* ``warehouse``  catalog work: publishing a table all or nothing, table
  maintenance, incremental and backfill loads, upserts.
* ``streaming``  Structured Streaming jobs with durable progress.
* ``jobs``       one entry point per report or load, taking a SparkSession
  and the folder that holds the raw tables.
"""

__all__ = ["functions", "sources", "operators", "plans", "warehouse", "streaming", "jobs"]
