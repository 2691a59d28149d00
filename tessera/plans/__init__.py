"""The warehouse jobs: cleaning, staging, activity, star schema and reports.

Each module holds DataFrame-level builders (pure functions of DataFrames) and
job functions taking ``(spark, data_dir)`` that read the feeds from
``data_dir`` and return the result as a DataFrame.
"""
