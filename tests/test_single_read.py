"""Documents are read once, both by the loader and for the stored bronze events."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from adtrail.functions.documents import normalize_documents
from adtrail.jobs import models
from adtrail.plans import bronze
from adtrail.session import WAREHOUSE_SETTING
from adtrail.sources import loader


@pytest.fixture
def read_payloads(spark, monkeypatch):
    """Counts the payloads that tasks normalise."""
    count = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        count.add(1)
        return text

    def counting(df, columns):
        return normalize_documents(df.withColumn("event_data", counted.asNondeterministic()("event_data")), columns)
    monkeypatch.setattr(bronze, "normalize_documents", counting)
    monkeypatch.setattr(loader, "normalize_documents", counting)
    return count


def test_each_document_is_read_once(spark, data_dir, tmp_path, read_payloads):
    source = data_dir / "odd" / "landing_events.parquet"
    rows = spark.read.parquet(str(source)).count()
    spark.conf.set(WAREHOUSE_SETTING, str(tmp_path / "warehouse"))
    try:
        models.events_full_refresh(spark, str(data_dir / "odd")).collect()
        models.tag_loads(spark, str(data_dir / "odd")).collect()
    finally:
        spark.conf.unset(WAREHOUSE_SETTING)
    assert read_payloads.value == rows

    landing = tmp_path / "landing"
    landing.mkdir()
    spark.read.parquet(str(source)).drop("landing_file").coalesce(1).write.parquet(str(tmp_path / "rows"))
    shutil.copyfile(next((tmp_path / "rows").glob("part-*.parquet")), landing / "events.parquet")
    tables = loader.LoaderTables(*(str(tmp_path / name) for name in ("raw", "ledger", "rejects")))
    loader.ingest_landing(spark, str(landing), tables)
    assert read_payloads.value == 2 * rows
