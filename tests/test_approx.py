"""Approximate statistics stay within their stated error bounds."""

from __future__ import annotations

import math

import duckdb

from adtrail.jobs import analytics
from adtrail.plans.reference import reference_sql

TABLES = ("landing_events", "landing_files", "ingest_ledger", "product_catalog", "campaign_versions")


def exact(folder, select):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    layers = reference_sql("users_advertised").split("SELECT count(DISTINCT device_id)")[0]
    return con.execute(layers + select).fetchall()


def test_distinct_device_estimates(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    want = exact(folder, "SELECT count(DISTINCT device_id) FROM product_impressions")[0][0]
    got = analytics.approx_users_advertised(spark, folder).first()["devices_estimate"]
    assert abs(got - want) <= 0.05 * want
    per_domain = dict(exact(folder, "SELECT domain, count(DISTINCT device_id) FROM bronze WHERE event_name IN "
                                    "('TagLoaded','Mounts','ProductImpressions','ProductClick') GROUP BY 1"))
    rows = analytics.approx_devices_per_domain(spark, folder).collect()
    assert {r["domain"] for r in rows} == set(per_domain)
    for r in rows:
        n = per_domain[r["domain"]]
        assert abs(r["devices_estimate"] - n) <= (1 if n < 20 else 0.05 * n)


def test_price_quantiles_rank_bounds(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    prices = {}
    for brand, price in exact(folder, "SELECT brand_id, product_price FROM product_impressions "
                                      "WHERE brand_id IS NOT NULL AND product_price IS NOT NULL"):
        prices.setdefault(brand, []).append(price)
    for r in analytics.approx_price_quantiles_per_brand(spark, folder).collect():
        values = sorted(prices[r["brand_id"]])
        n = len(values)
        assert r["prices"] == n
        slack = max(1, 0.01 * n)
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_top_urls_cover_heavy_hitters(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    counts = {}
    for domain, url, n in exact(folder, "SELECT domain, url, count(*) FROM tag_loads GROUP BY 1, 2"):
        counts.setdefault(domain, {})[url] = n
    got = {}
    for r in analytics.approx_top_urls(spark, folder).collect():
        got.setdefault(r["domain"], {})[r["url"]] = r["estimate"]
    for domain, urls in counts.items():
        returned = got.get(domain, {})
        assert len(returned) <= 5
        fifth = sorted(urls.values(), reverse=True)[min(4, len(urls) - 1)]
        for url, n in urls.items():
            if len(urls) <= 5 or n >= 1.05 * fifth:
                assert url in returned
        for url, est in returned.items():
            assert abs(est - urls[url]) <= 0.05 * urls[url]


def test_sampled_mix_within_bounds(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    totals = dict(exact(folder, "SELECT event_name, count(*) FROM bronze GROUP BY 1"))
    for r in analytics.sampled_event_mix(spark, folder).collect():
        n = totals[r["event_name"]]
        assert r["estimated_events"] == r["sampled"] / 0.01
        assert abs(r["estimated_events"] - n) <= 4 * math.sqrt(99 * n)
