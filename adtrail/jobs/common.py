"""Shared state of one job run: the inputs, memoised layers and the output folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from adtrail.functions.documents import READER_VERSION
from adtrail.plans.bronze import accepted_events, judged_events, rejected_files
from adtrail.plans.silver import (campaign_windows, mount_rows, product_clicks, product_impressions,
                                  tag_loads, typed_campaigns, typed_products)
from adtrail.session import new_run_dir, warehouse_dir
from adtrail.sources.sinks import materialize_once, materialize_table
from adtrail.sources.tables import LANDING_EVENTS, PRODUCT_CATALOG, Inputs, tables_version

#: Raise it when the stored layers are computed or written in another way, so that older copies are not read.
LAYER_VERSION = 3


class Run:
    """One run of a warehouse job over a folder of input tables.

    Layers are built lazily and memoised.  The bronze events and the
    impressions, which most jobs read, are stored once for each version of the
    inputs; the others are planned on top of them.  ``publish`` writes a relation as Parquet under the run's
    folder in the shared checkpoint location and returns the stored table.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, out_dir: str | None = None):
        self.spark = spark
        self.inputs = Inputs(spark, tables_dir)
        self._out_dir = out_dir
        self._memo: dict[str, DataFrame] = {}

    @property
    def out_dir(self) -> str:
        if self._out_dir is None:
            self._out_dir = new_run_dir(self.spark, "warehouse")
        return self._out_dir

    def _get(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    def path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    def publish(self, name: str, df: DataFrame, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the table ``name`` and return the stored table."""
        if not partition_by and mode == "overwrite":
            return materialize_table(df, self.path(name))
        writer = df.write.mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return self.spark.read.parquet(self.path(name)).select(*df.columns)

    # --- layers -------------------------------------------------------------
    def _stored_once(self, name: str, build: Callable[[], DataFrame], *tables: str) -> DataFrame:
        """A layer kept in the warehouse folder for all jobs to read.

        It is stored under a fingerprint of the input tables it comes from, so
        new input gives a new copy and a job never reads an outdated one.
        """
        def stored() -> DataFrame:
            version = tables_version(self.spark, self.inputs.tables_dir, *tables)
            path = f"{warehouse_dir(self.spark)}/{name}/v{LAYER_VERSION}.{READER_VERSION}-{version}"
            return materialize_once(self.spark, build, path)
        return self._get(name, stored)

    def bronze(self) -> DataFrame:
        """The bronze event table; documents are read only when it is first stored, once each.

        The stored rows include those of rejected files, whose names are stored beside them.
        """
        def accepted() -> DataFrame:
            judged = self._stored_once("events", lambda: judged_events(self.inputs.landing_events), LANDING_EVENTS)
            rejected = self._stored_once("rejected_files", lambda: rejected_files(judged), LANDING_EVENTS)
            return accepted_events(judged, rejected)
        return self._get("bronze", accepted)

    def tag_loads(self) -> DataFrame:
        return self._get("tag_loads", lambda: tag_loads(self.bronze()))

    def mount_rows(self) -> DataFrame:
        return self._get("mount_rows", lambda: mount_rows(self.bronze()))

    def product_clicks(self) -> DataFrame:
        return self._get("product_clicks",
                         lambda: product_clicks(self.bronze(), self.inputs.product_catalog))

    def product_impressions(self) -> DataFrame:
        """The impression table, deduplicated and flagged once for all its readers."""
        return self._stored_once("product_impressions",
                                 lambda: product_impressions(self.bronze(), self.inputs.product_catalog),
                                 LANDING_EVENTS, PRODUCT_CATALOG)

    def typed_products(self) -> DataFrame:
        return self._get("typed_products", lambda: typed_products(self.inputs.product_catalog))

    def typed_campaigns(self) -> DataFrame:
        return self._get("typed_campaigns", lambda: typed_campaigns(self.inputs.campaign_versions))

    def campaign_windows(self) -> DataFrame:
        return self._get("campaign_windows", lambda: campaign_windows(self.inputs.campaign_versions))
