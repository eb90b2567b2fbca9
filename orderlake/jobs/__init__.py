"""Runnable jobs: each takes a SparkSession and the folder of raw extracts.

A job reads the raw extract tables ``<data_dir>/<table>.parquet``, builds its
inputs with the operators and returns the result DataFrame. Reports and audits
are lazy plans; jobs over stored tables first run the replay or writes they
need. Where a job's result can be stated in SQL, the module holds that SQL
beside the job as a constant; the tests run it in DuckDB over the same tables
and compare.
"""
