"""Latest-row and top-k operators against brute force on made-up rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from adtrail.operators.windows import keep_latest, top_k_per_group


def made_up_rows(n=400, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = rng.choice([None, None, None, "e1", "e2", "e3"])  # a hot NULL key
        ts = rng.choice([None, dt.datetime(2024, 1, 1 + rng.randrange(5))])
        rows.append((key, rng.choice(["p1", "p2", None]), ts, f"v{rng.randrange(4)}"))
    return rows


def test_keep_latest_matches_brute_force(spark):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, "k string, p string, ts timestamp_ntz, v string")
    got = {(r.k, r.p): (r.ts, r.v) for r in keep_latest(df, ["k", "p"], "ts").collect()}
    groups = {}
    for k, p, ts, v in rows:
        groups.setdefault((k, p), []).append((ts, v))
    want = {}
    for key, cands in groups.items():
        undated = [c for c in cands if c[0] is None]  # later than any time
        latest = None if undated else max(c[0] for c in cands)
        want[key] = max((c for c in cands if c[0] == latest), key=lambda c: c[1])
    assert got == want


def test_top_k_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["d1", "d2", None]), f"u{i}", rng.randrange(6)) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, u string, n int")
    got = [tuple(r) for r in top_k_per_group(df, ["g"], [F.col("n").desc(), F.col("u").asc()], 5).collect()]
    want = []
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))
        want.extend(members[:5])
    assert sorted(got, key=str) == sorted(want, key=str)
