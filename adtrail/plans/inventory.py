"""What event documents hold, and when it was delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.functions.document_paths import PATH_COUNTS, count_paths


def document_key_inventory(bronze: DataFrame, listing: DataFrame) -> DataFrame:
    """Event rows for every path and value type in the context and payload documents, per event name.

    ``listing`` (``file_name``, ``arrived_at``) dates the files that hold them;
    without a file listed, both times are NULL.  Documents are counted where
    they are read, so only one row for each file and path is shuffled.
    """
    counts = (bronze.select("event_name", "source_file_name", "context", "event_data_json").mapInPandas(count_paths, PATH_COUNTS)
              .groupBy("document", "event_name", "source_file_name", "path", "value_type").agg(F.sum("event_rows").alias("event_rows")))
    arrivals = (listing.groupBy(F.col("file_name").alias("source_file_name"))
                .agg(*(of(F.col("arrived_at").cast("timestamp_ntz")).alias(name) for of, name in ((F.min, "first"), (F.max, "last")))))
    return (counts.join(arrivals, "source_file_name", "left").groupBy("document", "event_name", "path", "value_type")
            .agg(F.sum("event_rows").alias("event_rows"), F.min("first").alias("first_arrived_at"), F.max("last").alias("last_arrived_at")))
