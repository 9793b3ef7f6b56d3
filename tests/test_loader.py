"""The batch loader isolates bad files and loads the others whole."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from adtrail.sources import loader
from adtrail.sources.loader import LoaderTables, LoadInterrupted, ingest_landing, raw_folder

SCHEMA = pa.schema([("event_created_at", pa.timestamp("us")), ("event_name", pa.string()),
                    ("event_context", pa.string()), ("event_data", pa.string())])


def write(path, docs):
    pq.write_table(pa.table({"event_created_at": [dt.datetime(2024, 3, 1)] * len(docs),
                             "event_name": ["TagLoaded"] * len(docs),
                             "event_context": [c for c, _ in docs], "event_data": [d for _, d in docs]},
                            schema=SCHEMA), path)


def test_good_truncated_and_corrupt_files(spark, tmp_path):
    # Made-up landing files: one good, one with a document cut short, one that
    # is not Parquet at all.
    landing = tmp_path / "landing"
    landing.mkdir()
    write(landing / "good.parquet", [('{"eid": "e1"}', "{}"), ("{'eid': 'e2', 'x': None}", None)])
    write(landing / "cut.parquet", [('{"eid": "e3"}', '{"mounts": [{"image_id": "i'), ('{"eid": "e4"}', "{}")])
    (landing / "corrupt.parquet").write_bytes(b"PAR1 this is not a parquet file")
    tables = LoaderTables(raw=str(tmp_path / "raw"), ledger=str(tmp_path / "ledger"),
                          rejects=str(tmp_path / "rejects"), archive_dir=str(tmp_path / "archive"))
    result = ingest_landing(spark, str(landing), tables)
    assert result.accepted_names == ["good.parquet"]
    raw = result.raw_rows.collect()
    assert sorted(json.loads(r["event_context"])["eid"] for r in raw) == ["e1", "e2"]
    rejects = {r["file_name"]: r["error"] for r in spark.read.parquet(tables.rejects).collect()}
    assert set(rejects) == {"cut.parquet", "corrupt.parquet"} and all(rejects.values())
    ledger = [r["file_name"] for r in spark.read.parquet(tables.ledger).collect()]
    assert ledger == ["good.parquet"]
    assert sorted(p.name for p in landing.iterdir()) == ["corrupt.parquet", "cut.parquet"]
    assert [p.name for p in (tmp_path / "archive").iterdir()] == ["good.parquet"]


def test_files_of_other_forms_load_or_are_refused_alone(spark, tmp_path):
    # Made-up landing files: numeric times, nested payloads with NaN, an unknown column, a bad time, trailing text.
    landing = tmp_path / "landing"
    landing.mkdir()
    base = {"event_name": ["TagLoaded"], "event_context": ['{"eid": "e1"}'], "event_data": ["{}"]}
    moment = dt.datetime(2024, 3, 1, 12, 30, 15, 250000)
    files = {
        "plain": base | {"event_created_at": [moment]},
        "numbers": base | {"event_created_at": [int(moment.replace(tzinfo=dt.timezone.utc).timestamp() * 1000) * 1_000_000]},
        "nested": base | {"event_created_at": [moment], "event_data": [{"a": float("nan"), "b": [1.5, float("nan")]}]},
        "extra": base | {"event_created_at": [moment], "surprise": [1]},
        "badtime": base | {"event_created_at": ["not a time"]},
        "trailing": base | {"event_created_at": [moment], "event_data": ['{"a": 1} trailing']},
    }
    for name, columns in files.items():
        pq.write_table(pa.table(columns), landing / f"{name}.parquet")
    tables = LoaderTables(raw=str(tmp_path / "raw"), ledger=str(tmp_path / "ledger"), rejects=str(tmp_path / "rejects"))
    rows = {r["source_file_name"]: r for r in ingest_landing(spark, str(landing), tables).raw_rows.collect()}
    assert set(rows) == {"plain.parquet", "numbers.parquet", "nested.parquet"}
    assert {r["event_created_at"] for r in rows.values()} == {moment}
    assert json.loads(rows["nested.parquet"]["event_data"]) == {"a": None, "b": [1.5, None]}
    rejects = {r["file_name"]: r["error"] for r in spark.read.parquet(tables.rejects).collect()}
    assert set(rejects) == {"extra.parquet", "badtime.parquet", "trailing.parquet"} and "surprise" in rejects["extra.parquet"]


def test_files_left_by_a_stop_before_archiving_are_archived_later(spark, tmp_path):
    # Made-up landing files; the second is sent again under its name after it was loaded.
    landing, archive = tmp_path / "landing", tmp_path / "archive"
    landing.mkdir()
    places = {"raw": str(tmp_path / "raw"), "ledger": str(tmp_path / "ledger"), "rejects": str(tmp_path / "rejects")}
    for name in ("left", "resent"):
        write(landing / f"{name}.parquet", [(f'{{"eid": "{name}"}}', "{}")])
    ingest_landing(spark, str(landing), LoaderTables(**places))  # loads both and archives none
    later = (landing / "resent.parquet").stat().st_mtime + 3600
    os.utime(landing / "resent.parquet", (later, later))
    again = ingest_landing(spark, str(landing), LoaderTables(**places, archive_dir=str(archive)))
    assert again.accepted_names == []
    assert [p.name for p in archive.iterdir() if p.suffix == ".parquet"] == ["left.parquet"]
    assert [p.name for p in landing.iterdir() if p.suffix == ".parquet"] == ["resent.parquet"]


def test_a_load_reads_and_adds_only_what_is_its_own(spark, tmp_path):
    # Made-up landing files, two of them with names that folders hold in another spelling.
    landing = tmp_path / "landing"
    landing.mkdir()
    tables = LoaderTables(raw=str(tmp_path / "raw"), ledger=str(tmp_path / "ledger"), rejects=str(tmp_path / "rejects"))
    write(landing / "first.parquet", [('{"eid": "e0"}', "{}")])
    ingest_landing(spark, str(landing), tables)
    names = ["a b+c=1%.parquet", "it's #2.parquet"]
    for name in names:
        write(landing / name, [('{"eid": "e1"}', "{}")])
    result = ingest_landing(spark, str(landing), tables)
    assert sorted(r["source_file_name"] for r in result.raw_rows.collect()) == names
    assert all((tmp_path / "raw" / raw_folder(name)).is_dir() for name in names)
    assert len(result.raw_rows.inputFiles()) == 2
    assert len(list((tmp_path / "ledger").glob("*.parquet"))) == 2


def test_rows_are_written_once(spark, tmp_path, monkeypatch):
    # Made-up landing files, one of them with a document cut short.
    landing = tmp_path / "landing"
    landing.mkdir()
    write(landing / "good.parquet", [('{"eid": "e1"}', "{}")] * 3)
    write(landing / "cut.parquet", [('{"eid": "e2"}', "{}"), ('{"eid": "e3', "{}")])
    tables = LoaderTables(raw=str(tmp_path / "raw"), ledger=str(tmp_path / "ledger"), rejects=str(tmp_path / "rejects"))
    with monkeypatch.context() as patched:
        patched.setattr(loader, "write_raw", None)
        with pytest.raises(LoadInterrupted):
            ingest_landing(spark, str(landing), tables, stop_before_ledger=True)
    again = ingest_landing(spark, str(landing), tables)
    assert again.accepted_names == ["good.parquet"] and spark.read.parquet(tables.raw).count() == 3
    assert {p.name for p in tmp_path.iterdir()} == {"landing", "raw", "ledger", "rejects"}


def test_many_files_are_listed_in_few_tasks(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for number in range(80):  # made-up events, one to a file
        pq.write_table(pa.table({"event_name": ["TagLoaded"], "event_context": ["{}"]}), landing / f"events_{number}.parquet")
    (landing / "events_damaged.parquet").write_bytes(b"made-up damage")
    tables = LoaderTables(*(str(tmp_path / name) for name in ("raw", "ledger", "rejects", "archive")))
    context = spark.sparkContext
    context.setJobGroup("load of many files", "")
    try:
        assert ingest_landing(spark, str(landing), tables).raw_rows.count() == 80
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    jobs = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup("load of many files")]
    stages = [tracker.getStageInfo(stage) for job in jobs for stage in job.stageIds]
    assert 0 < max(stage.numTasks for stage in stages if stage) < 40
