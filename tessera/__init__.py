"""tessera: a PySpark warehouse for a credit cooperative's card business.

The library turns raw member, branch and card-transaction feeds into typed
staging tables, a per-member activity table and a star schema with reports.
Every job is a composition of DataFrame operations, so Catalyst plans it and
the work spreads over the cluster.

Layout:

* ``functions``  column expressions that clean text, codes, numbers and dates
* ``operators``  reusable DataFrame operators: dedup, merge, keys, quality checks
* ``sources``    readers and writers: parquet feeds, delimited files, tables, JDBC
* ``plans``      the jobs: cleaning, staging, activity, star schema, reports
* ``streaming``  Structured Streaming versions of the staging and volume jobs
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
