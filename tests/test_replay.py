"""Replaying the incremental load takes one append for each accepted file."""

from __future__ import annotations

from adtrail.jobs import incremental, models


def test_every_accepted_file_is_appended(spark, data_dir, monkeypatch):
    steps = []
    append = incremental.append_load
    monkeypatch.setattr(incremental, "append_load", lambda df, path, step: (steps.append(step), append(df, path, step)))
    tables = str(data_dir / "odd")
    incremental.incremental_load_by_batches(spark, tables)
    files = models.events_full_refresh(spark, tables).select("source_file_name").distinct().count()
    assert len(steps) == len(set(steps)) == files > 0
