"""Intermediate tables in the shared checkpoint folder.

Writing a step's rows there cuts its lineage: a lost executor costs the tasks it
ran, never a recomputation of everything before them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlake.session import new_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    path = f"{new_work_dir(df.sparkSession, purpose)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
