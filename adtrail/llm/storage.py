"""Intermediate tables that are read more than once or end a long lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from adtrail.session import new_run_dir, shared_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the folder named by ``spark.checkpoint.dir``.

    All executors share that folder, so losing some of them loses no rows.
    """
    shared_dir(df.sparkSession)  # names a folder for local sessions that set none
    return df.checkpoint()


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table to a new folder of the shared storage, and read from there.

    Unlike ``stored``, readers load only the columns and the parts of the table
    that they need, and the planner knows its size, so it broadcasts small ones only.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
