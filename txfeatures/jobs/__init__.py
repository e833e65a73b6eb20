"""Configured jobs over a folder of input tables.

Each job takes ``(spark, base_dir)``, reads the tables it needs from
``base_dir/<table>.parquet`` (``trx``, ``trx_text``, ``partition_runs``,
``client_targets``), runs one plan with the parameters of its scheduled run,
and returns the result as a DataFrame. Where a job stores a table, it
writes below the session's checkpoint folder and returns what it stored.

Where a job's result can be stated in SQL, the module defines that statement
next to the job as a ``*_SQL`` constant (DuckDB dialect, tables as views),
used by the test suite to check the job.
"""
