"""Runnable jobs: each reads its tables from a directory, runs the operators and returns a report.

Every job takes ``(spark, data_dir)``. Jobs that write tables also take ``out_dir``, the root of
their ``Store``, which defaults to a new directory under ``spark.checkpoint.dir``. The ``.sql``
files next to the jobs are DuckDB reference queries that the tests compare results against.
"""

from datetime import datetime, timezone

# Default as-of timestamp of the tables, for jobs that depend on the current time.
DEFAULT_AS_OF = datetime(2025, 4, 1, tzinfo=timezone.utc)
