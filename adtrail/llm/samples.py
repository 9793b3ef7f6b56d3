"""Bounded samples of labelled documents, which classifiers are fitted on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, rows_per_label: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(text, label)`` of at most ``rows_per_label`` documents for each of the labels 0 and 1.

    The rows are those with the smallest hash of their id, so the sample is the
    same on every run and spreads over the whole table.  Null ids and labels
    are left out.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("id is not null").distinct()
    chosen = reduce(DataFrame.union, (known.where(F.col("label") == value).orderBy(F.xxhash64("id"), "id").limit(rows_per_label)
                                      for value in (0, 1)))
    # At most twice rows_per_label rows of two numbers, so every task can hold them.
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .join(F.broadcast(chosen), "id").select("text", "label"))
