"""A small hand-checked warehouse: the six reports on rows built here.

All rows are made up for the test.  Dates are in 2024; a product's name is
its id in capitals.  Some documents are written as Python literals.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from adtrail.jobs import models


def ts(month, day, h=0, m=0, s=0):
    return dt.datetime(2024, month, day, h, m, s)


def event(file, eid, name, when, payload, domain="a", device="d0", url="/x", literal=False):
    ctx = {"eid": eid, "publisher_id": "pub", "domain": domain, "url": url, "did": device,
           "ua": "ua", "pvid": f"pv-{eid}"}
    if literal:
        return (file, when, name, repr(ctx), repr(payload), None)
    return (file, when, name, json.dumps(ctx), json.dumps(payload), None)


def product(pid, brand):
    return {"product_id": pid, "brand_id": brand, "product_url": f"/p/{pid}", "product_name": pid.upper(),
            "product_price": 10.0, "product_image_url": f"/i/{pid}"}


def click(pid, brand, cid):
    return {"brand_id": brand, "click_id": cid, "image_id": "img", "product_id": pid, "product_url": f"/p/{pid}",
            "product_name": pid.upper(), "product_price": "10.0", "product_image_url": f"/i/{pid}"}


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("golden")
    d0 = ts(1, 1)
    rows = []
    for i, u in enumerate(["/6", "/6", "/1", "/2", "/3", "/4", "/5"], start=1):
        rows.append(event("f1", f"t{i}", "TagLoaded", d0, {}, domain=" a " if i == 1 else "a", url=u,
                          literal=i % 2 == 0))
    rows.append(event("f1", "t8", "TagLoaded", d0, {}, domain="b", url="/1"))
    rows.append(event("f1", "t9", "TagLoaded", d0, {}, domain=None, url="/1"))
    rows.append(event("f1", "m1", "Mounts", d0, {"mounts": [{"image_id": "i0", "mount_index": 0},
                                                            {"image_id": "i1", "mount_index": "1"}]}))
    rows.append(event("f1", "m2", "Mounts", d0, {"mounts": []}))
    rows.append(event("f1", "m3", "Mounts", d0, {"mounts": [{"image_id": "i0", "mount_index": 0}]}, domain="c"))
    rows.append(event("f1", "m4", "Mounts", d0, {"mounts": [{"image_id": "i0", "mount_index": 0}]}, domain=None,
                      literal=True))
    rows.append(event("f2", "i1", "ProductImpressions", ts(1, 1),
                      {"image_id": "img", "products": [product("p1", "b1"), product("p1", "b1"), product("p2", "b1")]},
                      device="d1"))
    rows.append(event("f2", "i2", "ProductImpressions", ts(1, 10),
                      {"image_id": "img", "products": [product("p2", "b1"), product("p9", "b1")]}, device="d1",
                      literal=True))
    rows.append(event("f2", "i3", "ProductImpressions", ts(1, 11),
                      {"image_id": "img", "products": [product("p9", "b1"), product("p3", "b2")]}, device="d2"))
    rows.append(event("f2", "i4", "ProductImpressions", ts(1, 5), {"image_id": "img", "products": [product("p3", "b1")]},
                      device=None))
    rows.append(event("f2", "i5", "ProductImpressions", ts(1, 5), {"image_id": "img", "products": []}, device="d3"))
    rows.append(event("f3", "k1", "ProductClick", ts(1, 20), click("p2", "b1", "c1")))
    rows.append(event("f3", "k2", "ProductClick", ts(1, 13), click("p2", "b1", "c2"), literal=True))
    rows.append(event("f3", "k3", "ProductClick", ts(1, 12, 23, 59, 59), click("p1", "b1", "c3")))
    rows.append(event("f3", "k4", "ProductClick", ts(1, 15), click("p1", "b1", "c4")))
    rows.append(event("f3", "k5", "ProductClick", ts(1, 15), click("p3", "b1", "c5")))
    rows.append(event("f3", "k6", "ProductClick", ts(1, 15), click("p9", "b1", "c6")))
    rows.append(event("f3", "k7", "ProductClick", ts(1, 5), click("p3", "b2", "c7")))
    # A file with one document cut short: rejected whole, none of its rows count.
    rows.append(("f4", d0, "TagLoaded", '{"eid": "bad1", "domain": "a", "url": "/6"}', '{"x": ', None))
    rows.append(("f4", d0, "TagLoaded", '{"eid": "bad2", "domain": "a", "url": "/6"}', "{}", None))
    spark.createDataFrame(rows, "landing_file string, event_created_at timestamp_ntz, event_name string, "
                                "event_context string, event_data string, sdk_version string") \
        .write.parquet(str(root / "landing_events.parquet"))
    catalog = [(p, b, f"sku-{p}", p.upper(), f"/p/{p}", None, "10.00", None, ts(1, 1))
               for p, b in [("p1", "b1"), ("p2", "b1"), ("p3", "b2")]]
    spark.createDataFrame(catalog, "id string, brand_id string, sku string, name string, product_url string, "
                                   "image_url string, price string, sale_price string, created_at timestamp_ntz") \
        .write.parquet(str(root / "product_catalog.parquet"))
    camp = [("c1", "C1", "b1", ts(1, 1), ts(1, 10), True), ("c1", "C1 old", "b1", dt.datetime(2023, 12, 1),
                                                              dt.datetime(2023, 12, 31), False),
            ("c2", "C2", "b1", ts(1, 10), ts(1, 31), True), ("c3", "C3", "b2", ts(1, 1), None, True),
            ("c4", "C4", "b1", ts(1, 1), ts(1, 31), None)]
    spark.createDataFrame([(c, n, b, "t", "0.1", "1.0", "0.01", "co", "co.example", ts(1, 1), f, t, cur)
                           for c, n, b, f, t, cur in camp],
                          "id string, name string, brand_id string, product_type string, cpc_rate string, "
                          "cpm_rate string, cpa_percentage string, company_name string, company_domain string, "
                          "created_at timestamp_ntz, valid_from timestamp_ntz, valid_to timestamp_ntz, "
                          "current_record boolean").write.parquet(str(root / "campaign_versions.parquet"))
    return str(root)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_top_articles(spark, golden):
    got = rows(models.top_articles_per_domain(spark, golden), "domain", "url", "cnt_tagloads")
    assert got == sorted([("a", "/6", 2), ("a", "/1", 1), ("a", "/2", 1), ("a", "/3", 1), ("a", "/4", 1),
                          ("b", "/1", 1), (None, "/1", 1)], key=repr)


def test_mount_rate(spark, golden):
    got = rows(models.mount_rate_per_domain(spark, golden), "domain", "total_tagloads", "total_mounts",
               "mount_rate_percent")
    assert got == sorted([("a", 7, 1, Decimal("14.29")), ("b", 1, 0, Decimal("0.00")),
                          (None, 1, 0, Decimal("0.00"))], key=repr)


def test_top_clicked_products(spark, golden):
    got = rows(models.top_clicked_products_final_week(spark, golden), "brand_id", "product_id",
               "is_product_in_dim", "click_count")
    assert got == sorted([("b1", "p2", True, 2), ("b1", "p1", True, 1), ("b1", "p3", False, 1)], key=repr)


def test_top_product_per_campaign(spark, golden):
    got = rows(models.top_product_per_campaign(spark, golden), "campaign_id", "product_id",
               "is_product_brand_in_dim", "total_impression_count")
    assert got == sorted([("c1", "p2", 1, 2), ("c2", "p9", 0, 2), ("c3", None, None, 0)], key=repr)


def test_users_advertised(spark, golden):
    assert rows(models.users_advertised(spark, golden), "unique_users_advertised_too") == [(2,)]


def test_missing_products(spark, golden):
    got = rows(models.missing_products(spark, golden), "product_id", "product_name", "brand_id")
    assert got == [("p3", "P3", "b1"), ("p9", "P9", "b1")]


def test_staging_sizes(spark, golden):
    assert models.tag_loads(spark, golden).count() == 9
    assert models.mount_rows(spark, golden).count() == 4
    assert models.product_impressions(spark, golden).count() == 7
    assert models.product_clicks(spark, golden).count() == 7
