"""The catalog's history: when each entry was listed, and with what content."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from breachwatch.functions.columns import nonblank
from breachwatch.plans.ingest import KEV_FEED_FIELDS
from breachwatch.sources.tables import load


def snapshot_sequence(entries: DataFrame) -> DataFrame:
    """One row per snapshot with its place ``seq`` in time and the time of the next one.

    The window runs over the list of snapshots, which has one row a delivery.
    """
    order = Window.orderBy("fetched_at", "snapshot_id")
    return (entries.groupBy("snapshot_id").agg(F.min("fetched_at").alias("fetched_at"))
            .select("snapshot_id", "fetched_at", F.row_number().over(order).alias("seq"),
                    F.lead("fetched_at").over(order).alias("next_fetched_at")))


def catalog_versions(entries: DataFrame) -> DataFrame:
    """One row per entry and unbroken run of snapshots that list it with equal content.

    An absence or a change ends a run, also when the old content returns later.
    All feed fields and the weakness list count as content, NULLs equal; of
    several entries of one id in a snapshot the last counts, and entries without
    an id are ignored.  The catalog as of a snapshot is the set of rows whose run
    covers it.  Only a digest of the content is shuffled.  The window over an
    entry's snapshots holds at most one row per snapshot.
    """
    content = F.sha2(F.to_json(F.struct(*KEV_FEED_FIELDS, "cwes")), 256)
    listed = (entries.where(nonblank("cveID"))
              .select("cveID", "snapshot_id", "entry_no", F.struct(
                  content.alias("content"), "dateAdded", "dueDate", "knownRansomwareCampaignUse").alias("entry"))
              .groupBy("cveID", "snapshot_id").agg(F.max_by("entry", "entry_no").alias("entry"))
              .join(snapshot_sequence(entries), "snapshot_id"))
    by_time = Window.partitionBy("cveID").orderBy("seq")
    unbroken = (F.lag("seq").over(by_time) == F.col("seq") - 1) & (
        F.lag("entry.content").over(by_time) == F.col("entry.content"))
    starts = listed.withColumn("starts", F.when(F.coalesce(unbroken, F.lit(False)), 0).otherwise(1))
    return (starts.withColumn("version", F.sum("starts").over(by_time).cast("int"))
            .groupBy("cveID", "version")
            .agg(F.min_by(F.struct("snapshot_id", "fetched_at", "entry"), "seq").alias("first"),
                 F.max_by(F.struct("snapshot_id", "next_fetched_at"), "seq").alias("last"))
            .select("cveID", "version", F.col("first.snapshot_id").alias("first_snapshot"),
                    F.col("last.snapshot_id").alias("last_snapshot"), F.col("first.fetched_at").alias("valid_from"),
                    F.col("last.next_fetched_at").alias("valid_to"), "first.entry.dateAdded", "first.entry.dueDate",
                    "first.entry.knownRansomwareCampaignUse"))


def catalog_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated history of every catalog entry across the landed snapshots."""
    return catalog_versions(load(spark, tables_dir, "kev_entries"))
