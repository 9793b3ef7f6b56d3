"""adtrail: a Spark-native warehouse for on-page advertising events.

Landing files of raw events are loaded (batch or stream), their JSON or
Python-literal payloads are normalised, and bronze, silver and gold relations
are derived with Spark DataFrames: tag loads, image mounts, product
impressions and clicks, catalog and campaign matching, data-quality checks
and reports.
"""

__version__ = "0.1.0"
