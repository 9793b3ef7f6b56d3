"""Operational and product analytics over the bronze and silver relations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtrail.functions.documents import json_fields
from adtrail.functions.scalar import hour_start, percent
from adtrail.operators.checks import check_relationship
from adtrail.operators.joins import catalog_pairs, join_counts, lookup_key, probe_key
from adtrail.plans.silver import click_fields
from adtrail.schemas import EVENT_NAMES, MOUNTS, PRODUCT_CLICK, PRODUCT_IMPRESSIONS, TAG_LOADED

KNOWN = list(EVENT_NAMES)


def known_events(bronze: DataFrame) -> DataFrame:
    return bronze.where(F.col("event_name").isin(KNOWN))


def publisher_daily_activity(bronze: DataFrame) -> DataFrame:
    """Per (publisher, day): event rows of each known type and distinct devices."""
    ev = known_events(bronze).where(F.col("publisher_id").isNotNull() & F.col("event_created_at").isNotNull())
    return ev.groupBy("publisher_id", F.to_date("event_created_at").alias("day")).agg(
        F.count_if(F.col("event_name") == TAG_LOADED).alias("tag_loads"),
        F.count_if(F.col("event_name") == MOUNTS).alias("mount_events"),
        F.count_if(F.col("event_name") == PRODUCT_IMPRESSIONS).alias("impression_events"),
        F.count_if(F.col("event_name") == PRODUCT_CLICK).alias("click_events"),
        F.count_distinct("device_id").alias("devices"))


def hourly_event_volume(bronze: DataFrame) -> DataFrame:
    """Per (hour, event name), every name value included: rows and distinct ids."""
    ev = bronze.where(F.col("event_created_at").isNotNull())
    return ev.groupBy(hour_start(F.col("event_created_at")).alias("hour"),
                      "event_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("event_id").alias("distinct_events"))


def _array_size(doc: F.Column, key: str) -> F.Column:
    """Number of elements of a top-level array member; NULL when the member is
    absent, null or not an array."""
    return F.size(json_fields(doc, f"`{key}` array<string>")[key])


def page_view_funnel(bronze: DataFrame, impressions: DataFrame, keys: tuple[str, ...] = ("domain",)) -> DataFrame:
    """Per domain (or other ``keys``): distinct page views of known events, and
    those with a tag load, a mount row, an impression row and a click row.

    A page view's stages are flags aggregated per (keys, page view), then
    summed per key.  A mount event yields rows only when its array has
    elements; ``impressions`` is the deduplicated impression table.
    """
    ev = known_events(bronze).where(F.col("page_view_id").isNotNull())
    name = F.col("event_name")
    doc = F.col("event_data_json")
    staged = ev.select(
        *keys, "page_view_id",
        (name == TAG_LOADED).alias("t"),
        ((name == MOUNTS) & (F.coalesce(_array_size(doc, "mounts"), F.lit(0)) > 0)).alias("m"),
        F.lit(False).alias("s"),
        (name == PRODUCT_CLICK).alias("c"))
    shown = impressions.where(F.col("page_view_id").isNotNull()).select(
        *keys, "page_view_id", *[F.lit(k == "s").alias(k) for k in "tmsc"])
    per_view = staged.union(shown).groupBy(*keys, "page_view_id").agg(
        *[F.max(F.col(k).cast("int")).alias(k) for k in "tmsc"])
    return per_view.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("page_views"),
        F.sum("t").cast("bigint").alias("tagged"),
        F.sum("m").cast("bigint").alias("mounted"),
        F.sum("s").cast("bigint").alias("shown"),
        F.sum("c").cast("bigint").alias("clicked"))


def page_view_funnel_per_day(bronze: DataFrame, impressions: DataFrame) -> DataFrame:
    """The page-view funnel per (domain, day of the event) with mount and click
    percentages; rows without a time are left out."""
    dated = [rows.where(F.col("event_created_at").isNotNull()).withColumn("day", F.to_date("event_created_at"))
             for rows in (bronze, impressions)]
    return page_view_funnel(*dated, keys=("domain", "day")).withColumns({
        "mount_percent": percent(F.col("mounted"), F.col("tagged")),
        "click_percent": percent(F.col("clicked"), F.col("shown"))})


def empty_array_events(bronze: DataFrame) -> DataFrame:
    """Per domain: Mounts and ProductImpressions events whose array is empty,
    absent, null or not an array (they vanish from the flattened tables)."""
    ev = bronze.where(F.col("event_name").isin(MOUNTS, PRODUCT_IMPRESSIONS))
    doc = F.col("event_data_json")
    empty_m = (F.col("event_name") == MOUNTS) & (F.coalesce(_array_size(doc, "mounts"), F.lit(0)) == 0)
    empty_p = (F.col("event_name") == PRODUCT_IMPRESSIONS) & (
        F.coalesce(_array_size(doc, "products"), F.lit(0)) == 0)
    counts = ev.groupBy("domain").agg(F.count_if(empty_m).alias("empty_mount_events"),
                                      F.count_if(empty_p).alias("empty_impression_events"))
    return counts.where((F.col("empty_mount_events") > 0) | (F.col("empty_impression_events") > 0))


def daily_mount_rate_per_domain(tag_loads: DataFrame, mounts: DataFrame) -> DataFrame:
    """Mount rate per (domain, day) of tag loads; NULL times left out."""
    tl = (tag_loads.where(F.col("event_created_at").isNotNull())
          .groupBy("domain", F.to_date("event_created_at").alias("day"))
          .agg(F.count_distinct("event_id").alias("total_tagloads")))
    mt = (mounts.where(F.col("event_created_at").isNotNull() & F.col("domain").isNotNull())
          .groupBy("domain", F.to_date("event_created_at").alias("day"))
          .agg(F.count_distinct("event_id").alias("total_mounts")))
    joined = join_counts(tl, mt, ["domain", "day"], ["total_mounts"])
    return joined.select("domain", "day", "total_tagloads", "total_mounts",
                         percent(F.col("total_mounts"), F.col("total_tagloads")).alias("mount_rate_percent"))


def click_events(bronze: DataFrame) -> DataFrame:
    """ProductClick rows with payload fields, one per event row (not
    multiplied by catalog rows)."""
    return click_fields(bronze)


def click_through_per_product(impressions: DataFrame, clicks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Impressions, clicks and click-through per (product, brand), with the
    catalog flag.  Both facts are pre-aggregated before they meet."""
    facts = (impressions.select("product_id", "brand_id", F.lit(1).alias("i"), F.lit(0).alias("c"))
             .unionByName(clicks.select("product_id", "brand_id", F.lit(0).alias("i"), F.lit(1).alias("c")))
             .where(F.col("product_id").isNotNull() & F.col("brand_id").isNotNull()))
    counts = facts.groupBy("product_id", "brand_id").agg(
        F.sum("i").cast("bigint").alias("impressions"), F.sum("c").cast("bigint").alias("clicks"))
    pairs = catalog_pairs(catalog)
    flagged = counts.join(pairs, (counts["product_id"] == pairs["__cat_product_id"])
                          & (counts["brand_id"] == pairs["__cat_brand_id"]), "left")
    return flagged.select("product_id", "brand_id", "impressions", "clicks",
                          percent(F.col("clicks"), F.col("impressions")).alias("ctr_percent"),
                          F.col("__cat_product_id").isNotNull().alias("in_catalog"))


def brand_impression_share(impressions: DataFrame) -> DataFrame:
    """Each brand's share of all impression rows with a brand, and the
    fraction of its rows matched by the catalog."""
    branded = impressions.where(F.col("brand_id").isNotNull())
    per_brand = (branded.groupBy("brand_id")
                 .agg(F.count(F.lit(1)).alias("impressions"),
                      F.sum("is_product_brand_in_dim").alias("__matched")))
    total = branded.agg(F.count(F.lit(1))).scalar()  # one number, so no task has to hold all brands
    return per_brand.select(
        "brand_id", "impressions",
        (F.col("impressions") / total).cast("double").alias("share"),
        (F.col("__matched") / F.col("impressions")).cast("double").alias("matched_share"))


#: Lengths, in days, of the periods that reach is counted over.
REACH_DAYS = (1, 7, 28)


def rolling_brand_reach(candidates: DataFrame) -> DataFrame:
    """Distinct devices that each brand reached on a day and over the 7 and 28 days ending with it.

    A device that saw a brand on some day counts from that day on, until the
    period has passed or it sees the brand again, whichever comes first.  So
    every showing day is one step up and one step down, and the reach of a day
    is the sum of the steps up to it: no device is looked at once per period.
    """
    days = (candidates.select("brand_id", "device_id", F.to_date("event_created_at").alias("day"))
            .where("brand_id is not null and device_id is not null and day is not null").distinct())
    following = F.lead("day").over(Window.partitionBy("brand_id", "device_id").orderBy("day"))
    until = days.select("brand_id", "day", following.alias("next_day"))
    columns = [f"steps_{n}" for n in REACH_DAYS]
    step = lambda day, sizes: F.struct(day.alias("day"), *(F.lit(size).alias(c) for c, size in zip(columns, sizes)))
    steps = [step(F.col("day"), [1] * len(REACH_DAYS))]
    for n in REACH_DAYS:
        steps.append(step(F.least("next_day", F.date_add("day", n)), [-1 if n == own else 0 for own in REACH_DAYS]))
    changes = (until.select("brand_id", F.explode(F.array(*steps)).alias("step")).select("brand_id", "step.*")
               .groupBy("brand_id", "day").agg(*(F.sum(c).alias(c) for c in columns)))
    calendar = (days.groupBy("brand_id").agg(F.min("day").alias("first_day"))
                .select("brand_id", F.explode(F.sequence(F.col("first_day"), days.agg(F.max("day")).scalar())).alias("day")))
    so_far = Window.partitionBy("brand_id").orderBy("day")  # one row for each day
    reach = [F.sum(F.coalesce(c, F.lit(0))).over(so_far).alias(f"devices_{n}_day{'s' if n > 1 else ''}") for c, n in zip(columns, REACH_DAYS)]
    return calendar.join(changes, ["brand_id", "day"], "left").select("brand_id", "day", *reach).where(f"devices_{REACH_DAYS[-1]}_days > 0")


def clicks_with_prior_impression(clicks: DataFrame, impressions: DataFrame) -> DataFrame:
    """For each click row: did the same page view show the clicked product at
    or before the click?

    Impressions are reduced to the earliest time per (page view, product)
    before the join, so the join is an equi-join with one row per key on the
    impression side and no click is multiplied.
    """
    first_shown = (impressions.where(F.col("page_view_id").isNotNull() & F.col("product_id").isNotNull()
                                     & F.col("event_created_at").isNotNull())
                   .groupBy("page_view_id", "product_id")
                   .agg(F.min("event_created_at").alias("__first_shown")))
    c = clicks.select("event_id", "page_view_id", "product_id", "event_created_at")
    shown = first_shown.select(F.col("page_view_id").alias("__pv"), F.col("product_id").alias("__pid"),
                               "__first_shown")
    joined = c.join(shown, probe_key(c, ["page_view_id", "product_id"]) == lookup_key(shown, ["__pv", "__pid"]),
                    "left")
    return joined.select(
        "event_id", "page_view_id", "product_id", "event_created_at",
        F.coalesce(F.col("__first_shown") <= F.col("event_created_at"), F.lit(False)).alias("has_prior_impression"))


def price_mismatches(impressions: DataFrame, typed_catalog: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """(product, brand, shown price) groups whose price differs by more than
    ``tolerance`` from every listed price and sale price of the matching
    catalog rows.

    Impressions are pre-aggregated to distinct shown prices per pair, and the
    catalog to the list of its prices per pair, so the join is between two
    small aggregates.
    """
    shown = (impressions.where(F.col("product_price").isNotNull())
             .groupBy("product_id", "brand_id", F.col("product_price").alias("shown_price"))
             .agg(F.count(F.lit(1)).alias("impressions")))
    listed = (typed_catalog.where(F.col("product_id").isNotNull() & F.col("product_brand_id").isNotNull())
              .groupBy(F.col("product_id").alias("__pid"), F.col("product_brand_id").alias("__bid"))
              .agg(F.min("product_price").alias("catalog_price"),
                   F.array_distinct(F.filter(
                       F.flatten(F.collect_list(F.array("product_price", "product_sale_price"))),
                       lambda x: x.isNotNull())).alias("__prices")))
    joined = shown.join(listed, (shown["product_id"] == listed["__pid"]) & (shown["brand_id"] == listed["__bid"]))
    far = F.forall(F.col("__prices"), lambda p: F.abs(F.col("shown_price") - p) > F.lit(tolerance))
    return joined.where(far).select("product_id", "brand_id", "shown_price", "catalog_price", "impressions")


def stale_catalog_products(catalog: DataFrame, impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Catalog (id, brand) pairs never shown and never clicked under that brand."""
    pairs = (catalog.where(F.col("id").isNotNull())
             .groupBy("id", "brand_id").agg(F.min("name").alias("name")))
    seen = (impressions.select("product_id", "brand_id")
            .unionByName(clicks.select("product_id", "brand_id"))
            .where(F.col("product_id").isNotNull() & F.col("brand_id").isNotNull())
            .distinct())
    return pairs.join(seen, (pairs["id"] == seen["product_id"]) & (pairs["brand_id"] == seen["brand_id"]),
                      "left_anti").select("id", "brand_id", "name")


def orphan_clicks(clicks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Clicks whose non-null product id is in no catalog row, brand ignored."""
    return check_relationship(clicks, "product_id", catalog, "id").select(
        "event_id", "product_id", "brand_id", "event_created_at")
