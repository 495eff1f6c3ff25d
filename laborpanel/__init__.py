"""laborpanel: turn periodic labour-statistics workbooks into clean, queryable Spark tables.

The library is a set of ``DataFrame -> DataFrame`` and ``Column -> Column`` functions plus a few
jobs that read and write datasets. The caller owns the ``SparkSession``; every path is an argument.

Subpackages:

* ``functions`` - column expressions (title splitting, code keys, tolerant number parsing, periods).
* ``operators`` - relational building blocks (grid trimming, current-row selection, rollups,
  series analytics, quantiles, quality checks, load bookkeeping, dashboard filters).
* ``sources`` / ``sinks`` - readers and writers (workbooks, CSV, Parquet, catalog tables).
* ``plans`` - the end-to-end jobs: ingest, enrich, publish, backfill, merge, refresh.
* ``streaming`` - Structured Streaming versions of the ingest and the state totals.
"""

__version__ = "0.1.0"
