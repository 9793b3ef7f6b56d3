"""The versioned campaign dimension, kept up to date from a feed of campaign changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtrail.sources.snapshots import PART, Snapshots

CHANGES, DIMENSION, REJECTS, BATCHES = "campaign_changes", "campaign_versions", "campaign_rejects", "applied_batches"
KEY = ["id", "valid_from"]
#: What a change says about a campaign; if none of it changes, there is no new version.
STATE = ["name", "brand_id", "product_type", "cpc_rate", "cpm_rate", "cpa_percentage", "company_name", "company_domain"]
#: End of a version that no other follows.  An open end would match no event.
LAST_VALID_TO = "2199-12-31 00:00:00"
#: Parts that the dimension is stored in; a batch rewrites those that hold its campaigns.
DIMENSION_PARTS = 32


def latest_statements(changes: DataFrame) -> DataFrame:
    """One change for each campaign and time: the one made last, of those the one with the greatest state, NULL lowest."""
    return (changes.groupBy(*KEY).agg(F.max(F.struct("created_at", *STATE)).alias("change"))
            .select("id", *(f"change.{c}" for c in STATE), "change.created_at", "valid_from"))


def campaign_versions(changes: DataFrame) -> DataFrame:
    """The versions that follow from all changes of some campaigns, one change for each campaign and time."""
    in_order = Window.partitionBy("id").orderBy("valid_from")
    state, following = F.struct(*STATE), F.col("_following")
    return (changes.withColumn("_previous", F.lag(state).over(in_order)).where(~state.eqNullSafe(F.col("_previous")))
            .withColumn("_following", F.lead("valid_from").over(in_order))
            .select(*changes.columns,
                    F.coalesce(following - F.expr("INTERVAL '0.000001' SECOND"), F.lit(LAST_VALID_TO).cast("timestamp_ntz")).alias("valid_to"),
                    following.isNull().alias("current_record")))


def _batch_name(batch: DataFrame) -> str:
    """A fingerprint of the batch's rows in any order."""
    row = F.to_json(F.struct(*batch.columns), {"ignoreNullFields": "false"})
    sums = [F.coalesce(F.sum(F.xxhash64(row, F.lit(i)).cast("decimal(20,0)")), F.lit(0)).cast("string") for i in range(2)]
    return batch.agg(F.concat_ws(":", F.count("*"), *sums)).first()[0]


def apply_campaign_changes(spark: SparkSession, place: str, changes: DataFrame) -> Snapshots:
    """Bring the campaign dimension at ``place`` up to date with a batch of changes; builds it if there is none.

    A change has the columns of the dimension without ``valid_to`` and
    ``current_record``; ``valid_from`` is when it takes effect.  Changes may come
    late, repeatedly and in any order: all are kept, as one that said nothing
    new can become a version once an earlier change turns up.  Changes without
    id or ``valid_from`` go to the rejects, copies included.  Only the parts that
    hold campaigns of the batch are rewritten.  All tables change together, and
    a batch that was applied before changes nothing.
    """
    store = Snapshots(spark, place)
    store.clear_replaced()
    changes = changes.select("id", *STATE, *(F.col(c).cast("timestamp_ntz").alias(c) for c in ("created_at", "valid_from")))
    name = _batch_name(changes)
    if store.number and not store.read(BATCHES).where(F.col("batch") == name).isEmpty():
        return store
    usable = F.col("id").isNotNull() & F.col("valid_from").isNotNull()
    store.append(REJECTS, changes.where(~usable))
    store.append(BATCHES, spark.createDataFrame([(name,)], "batch string"))

    part = F.pmod(F.xxhash64("id"), F.lit(DIMENSION_PARTS)).cast("int")
    accepted = changes.where(usable)
    touched = {str(r[0]) for r in accepted.select(part).distinct().collect()}  # at most DIMENSION_PARTS numbers
    if touched or not store.number:
        held = {table: _touched_folders(store, table, touched) for table in (CHANGES, DIMENSION)}
        if held[CHANGES]:
            accepted = accepted.unionByName(store.read_folders(CHANGES, held[CHANGES]))
        store.rewrite(CHANGES, latest_statements(accepted), part, held[CHANGES])
        stated = store.read_folders(CHANGES, _touched_folders(store, CHANGES, touched))
        store.rewrite(DIMENSION, campaign_versions(stated), part, held[DIMENSION])
    store.publish()
    store.clear_replaced()
    return store


def _touched_folders(store: Snapshots, table: str, parts: set[str]) -> list[str]:
    return [folder for folder in store.tables.get(table, []) if folder.partition(f"{PART}=")[2] in parts]
