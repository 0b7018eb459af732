"""Ready-to-run jobs over a directory of input tables.

Every job takes ``(spark, data_dir)`` and returns its result as a DataFrame. Jobs that write topics or tables also take
a ``workspace``. Rerunning a job in the same workspace resumes it; without a workspace, it uses a new scratch directory.

Each ``*_sql`` module holds DuckDB reference queries for the corresponding jobs. The tests compare their results.
"""
