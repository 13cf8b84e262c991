"""Merging landed batches and catalog snapshots into the stored tables.

The stored tables are merge targets: a landed row either inserts a new key or
replaces every data column of the stored row with that key (NULLs included),
while the stored audit time is kept.  Within the landed input the row with the
greatest landing order wins per key.  Both steps are keyed hash
aggregations/joins, so the merge scales with the number of keys and never
sorts a hot key inside one task.

Besides the merges this module holds the load reports that go with them:
per-batch profiles, conflicting ids inside a batch, quarantined catalog
entries, change capture between snapshots, re-dated CVEs and the key and
not-null checks that gate every write.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from breachwatch.functions.columns import is_plain_decimal, nonblank, parse_count, parse_date
from breachwatch.operators.merge import latest_per_key, merge_into
from breachwatch.session import concurrently, job_workspace
from breachwatch.sources.tables import TableStore, load

log = logging.getLogger(__name__)

#: Address of the public exploited-vulnerability catalog feed, stored as each
#: catalog row's ``source_url``.
KEV_FEED_URL = "https://www.cisa.gov/sites/default/files/feeds/known_exploited_vulnerabilities.json"

BREACH_COLUMNS = ("event_id", "event_date", "organization", "industry", "breach_type", "records_affected",
                  "location", "description", "source_url", "ingested_at")
KEV_COLUMNS = ("cve_id", "date_added", "vendor_project", "product", "vulnerability_name",
               "short_description", "required_action", "due_date", "known_ransomware_campaign_use",
               "notes", "source_url", "ingested_at")
KEV_FEED_FIELDS = ("cveID", "vendorProject", "product", "vulnerabilityName", "dateAdded",
                   "shortDescription", "requiredAction", "dueDate", "knownRansomwareCampaignUse", "notes")


@dataclass
class MergeResult:
    """A merged table plus the counts a load report needs."""

    table: DataFrame
    report: dict = field(default_factory=dict)


# --- breach batches ------------------------------------------------------------------------


def coerce_breach_rows(batches: DataFrame) -> DataFrame:
    """Landed text rows to typed breach rows, keeping the landing order columns."""
    return batches.select(
        "event_id", "batch_id", "line_no", "loaded_at",
        parse_date("event_date").alias("event_date"),
        "organization", "industry", "breach_type",
        parse_count("records_affected").alias("records_affected"),
        "location", "description", "source_url")


def keyed_batch_rows(batches: DataFrame) -> DataFrame:
    """Batch rows that carry a usable event id."""
    return batches.where(nonblank("event_id"))


def breach_winners(batches: DataFrame, order=("batch_id", "line_no")) -> DataFrame:
    """The landed row with the greatest landing order of every event id."""
    return latest_per_key(coerce_breach_rows(keyed_batch_rows(batches)), ["event_id"], list(order))


def merge_breaches(stored: DataFrame, batches: DataFrame, order=("batch_id", "line_no")) -> DataFrame:
    """The stored breach table after merging landed batches by event id."""
    return merge_breach_winners(stored, breach_winners(batches, order))


def merge_breach_winners(stored: DataFrame, winners: DataFrame) -> DataFrame:
    """The stored breach table after merging one landed row per event id.

    The landed row replaces every data column of the stored row, and a new id
    takes its ``loaded_at`` as ``ingested_at``.
    """
    return merge_into(stored.select(*BREACH_COLUMNS), winners.drop("batch_id", "line_no"), ["event_id"],
                      keep_from_target=["ingested_at"],
                      insert_values={"ingested_at": F.col("loaded_at")}).select(*BREACH_COLUMNS)


def _landed_counts(rows: DataFrame):
    """Rows set aside and merged; a row that landed twice counts once."""
    return rows.distinct().agg(F.count_if(~F.col("usable")).alias("set_aside"),
                               F.count_if("usable").alias("merged")).first()


def run_breach_ingest(store: TableStore, stored: DataFrame, batches: DataFrame) -> MergeResult:
    """Merge batches into the breach table and publish it as a new version."""
    counts, winners, _ = concurrently(
        lambda: _landed_counts(batches.select("batch_id", "line_no", nonblank("event_id").alias("usable"))),
        lambda: store.publish(breach_winners(batches), "breach_updates"),
        lambda: gate_stored_tables(stored_table_rules(stored, "breach_store")))
    table = store.publish(merge_breach_winners(stored, winners), "breach_store")
    report = {"set_aside": int(counts["set_aside"]), "merged": int(counts["merged"])}
    log.info("breach ingest: %s", report)
    return MergeResult(table, report)


def update_breach_store(store: TableStore, batches: DataFrame) -> DataFrame:
    """Merge batches into the breach table that ``store`` keeps, for regular loads into a large table.

    Only the parts of the table that hold landed event ids are checked, read and written.
    """
    def combine(stored: DataFrame, winners: DataFrame) -> DataFrame:
        gate_stored_tables(stored_table_rules(stored, "breach_store"))
        return merge_breach_winners(stored, winners)

    return store.merge("breach_store", store.publish(breach_winners(batches), "breach_updates"), ["event_id"], combine)


def breach_ingest(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Merge landed breach batches into the stored breach table."""
    store = TableStore(spark, workspace or job_workspace(spark, "breach_ingest"))
    return run_breach_ingest(store, load(spark, tables_dir, "breach_store"),
                             load(spark, tables_dir, "breach_batches")).table


# --- catalog snapshots ---------------------------------------------------------------------


def catalog_rows(entries: DataFrame, feed_url: str = KEV_FEED_URL) -> DataFrame:
    """Feed entries as catalog rows, with the snapshot order columns kept."""
    return entries.select(
        F.col("cveID").alias("cve_id"),
        parse_date("dateAdded").alias("date_added"),
        F.col("vendorProject").alias("vendor_project"),
        "product",
        F.col("vulnerabilityName").alias("vulnerability_name"),
        F.col("shortDescription").alias("short_description"),
        F.col("requiredAction").alias("required_action"),
        parse_date("dueDate").alias("due_date"),
        F.col("knownRansomwareCampaignUse").alias("known_ransomware_campaign_use"),
        "notes",
        F.lit(feed_url).alias("source_url"),
        "fetched_at", "snapshot_id", "entry_no")


def keyed_catalog_rows(rows: DataFrame) -> DataFrame:
    return rows.where(nonblank("cve_id") & F.col("date_added").isNotNull())


def catalog_winners(entries: DataFrame, feed_url: str = KEV_FEED_URL) -> DataFrame:
    """The newest entry of every (cve_id, date_added)."""
    rows = keyed_catalog_rows(catalog_rows(entries, feed_url))
    return latest_per_key(rows, ["cve_id", "date_added"], ["fetched_at", "snapshot_id", "entry_no"])


def merge_catalog(stored: DataFrame, entries: DataFrame, feed_url: str = KEV_FEED_URL) -> DataFrame:
    """The stored catalog after merging snapshot entries by (cve_id, date_added)."""
    return merge_catalog_winners(stored, catalog_winners(entries, feed_url))


def merge_catalog_winners(stored: DataFrame, winners: DataFrame) -> DataFrame:
    """The stored catalog after merging one entry per (cve_id, date_added)."""
    return merge_into(stored.select(*KEV_COLUMNS), winners.drop("snapshot_id", "entry_no"),
                      ["cve_id", "date_added"], keep_from_target=["ingested_at"],
                      insert_values={"ingested_at": F.col("fetched_at")}).select(*KEV_COLUMNS)


def quarantine_entries(entries: DataFrame) -> DataFrame:
    """Entries that cannot be keyed: no CVE id (wins) or an unreadable date added."""
    distinct = entries.dropDuplicates(["snapshot_id", "entry_no"])
    reason = (F.when(~nonblank("cveID"), F.lit("no_id"))
              .when(parse_date("dateAdded").isNull(), F.lit("bad_date")))
    return (distinct.select("snapshot_id", "entry_no", "cveID", "dateAdded", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def run_kev_ingest(store: TableStore, stored: DataFrame, entries: DataFrame,
                   feed_url: str = KEV_FEED_URL) -> MergeResult:
    """Merge snapshot entries into the catalog and publish it as a new version."""
    rows = catalog_rows(entries, feed_url)
    usable = nonblank("cve_id") & F.col("date_added").isNotNull()
    counts, winners, _ = concurrently(
        lambda: _landed_counts(rows.select("snapshot_id", "entry_no", usable.alias("usable"))),
        lambda: store.publish(catalog_winners(entries, feed_url), "kev_updates"),
        lambda: gate_stored_tables(stored_table_rules(stored, "kev_store")))
    table = store.publish(merge_catalog_winners(stored, winners), "kev_store")
    report = {"set_aside": int(counts["set_aside"]), "merged": int(counts["merged"])}
    log.info("catalog ingest: %s", report)
    return MergeResult(table, report)


def update_catalog_store(store: TableStore, entries: DataFrame, feed_url: str = KEV_FEED_URL) -> DataFrame:
    """Merge snapshot entries into the catalog that ``store`` keeps, see :func:`update_breach_store`."""
    def combine(stored: DataFrame, winners: DataFrame) -> DataFrame:
        gate_stored_tables(stored_table_rules(stored, "kev_store"))
        return merge_catalog_winners(stored, winners)

    return store.merge("kev_store", store.publish(catalog_winners(entries, feed_url), "kev_updates"),
                       ["cve_id", "date_added"], combine)


def kev_ingest(spark: SparkSession, tables_dir: str, feed_url: str = KEV_FEED_URL,
               workspace: str | None = None) -> DataFrame:
    """Merge landed catalog snapshots into the stored catalog."""
    store = TableStore(spark, workspace or job_workspace(spark, "kev_ingest"))
    return run_kev_ingest(store, load(spark, tables_dir, "kev_store"),
                          load(spark, tables_dir, "kev_entries"), feed_url).table


def kev_undated_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog entries set aside for a missing id or an unreadable date added."""
    return quarantine_entries(load(spark, tables_dir, "kev_entries"))


def redated_cves(catalog: DataFrame) -> DataFrame:
    """CVEs with two or more dates added in the merged catalog."""
    return (catalog.groupBy("cve_id")
            .agg(F.count_distinct("date_added").alias("dates"),
                 F.min("date_added").alias("first_date"),
                 F.max("date_added").alias("latest_date"),
                 F.max_by("known_ransomware_campaign_use", "date_added").alias("latest_ransomware_text"))
            .where(F.col("dates") >= 2)
            .withColumn("days_moved", F.datediff("latest_date", "first_date"))
            .select("cve_id", "dates", "first_date", "latest_date", "days_moved", "latest_ransomware_text"))


def kev_redated_cves(spark: SparkSession, tables_dir: str, feed_url: str = KEV_FEED_URL) -> DataFrame:
    """Re-dated CVEs after merging the landed snapshots."""
    return redated_cves(merge_catalog(load(spark, tables_dir, "kev_store"),
                                      load(spark, tables_dir, "kev_entries"), feed_url))


def snapshot_changes(entries: DataFrame) -> DataFrame:
    """Added, removed, changed and unchanged CVEs between consecutive snapshots.

    A CVE's content in a snapshot is the sorted set of its distinct feed-field
    tuples, compared by SHA-256 digest.  The snapshot order is a window over the snapshot list only (one
    row per snapshot); the comparison is a keyed full outer join of each
    snapshot with its predecessor re-keyed onto it.
    """
    fields = [*KEV_FEED_FIELDS, "cwes"]
    rows = entries.where(F.col("cveID").isNotNull()).dropDuplicates(["snapshot_id", "entry_no"])
    # Each CVE's sorted content set is reduced to its SHA-256 digest before the
    # comparison join, so the shuffle carries 64 characters per CVE and
    # snapshot instead of every description.
    content = (rows.groupBy("snapshot_id", "cveID")
               .agg(F.sha2(F.to_json(F.array_sort(F.collect_set(F.struct(*[F.col(c) for c in fields])))),
                           256).alias("content")))
    snaps = entries.groupBy("snapshot_id").agg(F.min("fetched_at").alias("fetched_at"))
    order = Window.orderBy("fetched_at", "snapshot_id")
    links = (snaps.withColumn("prev_id", F.lag("snapshot_id").over(order))
             .where(F.col("prev_id").isNotNull()).select("snapshot_id", "prev_id"))
    previous = (content.withColumnRenamed("snapshot_id", "prev_id")
                .join(links, "prev_id")
                .select("snapshot_id", "cveID", F.col("content").alias("prev_content")))
    current = content.join(links, "snapshot_id", "left_semi")
    both = current.join(previous, ["snapshot_id", "cveID"], "full")
    now_ = F.col("content").isNotNull()
    before = F.col("prev_content").isNotNull()
    same = F.col("content").eqNullSafe(F.col("prev_content"))
    counts = (both.groupBy("snapshot_id")
              .agg(F.count_if(now_).alias("entries"),
                   F.count_if(now_ & ~before).alias("added"),
                   F.count_if(before & ~now_).alias("removed"),
                   F.count_if(now_ & before & ~same).alias("changed"),
                   F.count_if(now_ & before & same).alias("unchanged")))
    return (links.join(counts, "snapshot_id", "left")
            .select("snapshot_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                     for c in ("entries", "added", "removed", "changed", "unchanged")]))


def kev_snapshot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change capture between consecutive catalog snapshots."""
    return snapshot_changes(load(spark, tables_dir, "kev_entries"))


# --- batch reports -------------------------------------------------------------------------


def batch_profile(batches: DataFrame, stored: DataFrame) -> DataFrame:
    """Load report per landed batch (exact repeated rows counted once)."""
    rows = batches.dropDuplicates(["batch_id", "line_no"])
    per_batch = rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~nonblank("event_id")).alias("null_ids"),
        F.count_if(parse_date("event_date").isNull()).alias("bad_dates"),
        F.count_if(~is_plain_decimal("records_affected")).alias("bad_counts"))
    ids = rows.where(F.col("event_id").isNotNull()).select("batch_id", "event_id").distinct()
    first_seen = ids.groupBy("event_id").agg(F.min("batch_id").alias("_first"))
    in_store = stored.select("event_id", F.lit(True).alias("_stored")).distinct()
    flagged = ids.join(first_seen, "event_id").join(in_store, "event_id", "left")
    stored_flag = F.coalesce(F.col("_stored"), F.lit(False))
    per_id = flagged.groupBy("batch_id").agg(
        F.count_if(stored_flag).alias("corrections"),
        F.count_if(~stored_flag & (F.col("batch_id") == F.col("_first"))).alias("new_events"))
    return (per_batch.join(per_id, "batch_id", "left")
            .select("batch_id", "rows", "null_ids", "bad_dates", "bad_counts",
                    F.coalesce(F.col("corrections"), F.lit(0)).cast("long").alias("corrections"),
                    F.coalesce(F.col("new_events"), F.lit(0)).cast("long").alias("new_events")))


def breach_batch_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-batch load report of the landed breach batches."""
    return batch_profile(load(spark, tables_dir, "breach_batches"), load(spark, tables_dir, "breach_store"))


def batch_conflicts(batches: DataFrame) -> DataFrame:
    """Event ids found in two or more distinct rows of one batch; the last line wins."""
    rows = batches.where(F.col("event_id").isNotNull()).dropDuplicates(["batch_id", "line_no"])
    return (rows.groupBy("batch_id", "event_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("line_no").alias("first_line"),
                 F.max("line_no").alias("winning_line"))
            .where(F.col("rows") >= 2))


def breach_batch_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conflicting event ids inside single landed batches."""
    return batch_conflicts(load(spark, tables_dir, "breach_batches"))


# --- write gates ---------------------------------------------------------------------------


def _rules(table: str, grouped: DataFrame, key_label: str, null_cols: list[str]) -> DataFrame:
    """One row per rule from a per-key aggregate with ``_c`` and ``_null_<col>`` columns."""
    totals = grouped.agg(F.count_if(F.col("_c") > 1).alias("_dup"),
                         *[F.sum(f"_null_{c}").alias(f"_null_{c}") for c in null_cols])
    pairs = [F.struct(F.lit("duplicate_key").alias("rule"), F.lit(key_label).alias("column_name"),
                      F.col("_dup").cast("long").alias("violations"))]
    pairs += [F.struct(F.lit("null_column").alias("rule"), F.lit(c).alias("column_name"),
                       F.coalesce(F.col(f"_null_{c}"), F.lit(0)).cast("long").alias("violations"))
              for c in null_cols]
    return totals.select(F.lit(table).alias("table_name"), F.inline(F.array(*pairs)))


#: Key and not-null rules of the stored tables.
STORED_RULES = {
    "breach_store": (["event_id"], ["event_id", "ingested_at"]),
    "kev_store": (["cve_id", "date_added"], ["cve_id", "date_added", "ingested_at"]),
    "cve_store": (["cve_id"], ["cve_id", "updated_at"]),
}


def _nulls(cols):
    return [F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in cols]


def stored_table_rules(df: DataFrame, table: str) -> DataFrame:
    """Violation counts of one stored table's rules, in one aggregation pass."""
    keys, not_null = STORED_RULES[table]
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_c"), *_nulls(not_null))
    return _rules(table, grouped, ",".join(keys), not_null)


def constraint_report(breaches: DataFrame, kev: DataFrame, cves: DataFrame, batches: DataFrame) -> DataFrame:
    """Violation counts of the key and not-null rules, one aggregation pass per table."""
    lines = batches.dropDuplicates(["batch_id", "line_no"])
    bb = lines.groupBy("batch_id", "event_id").agg(
        F.count(F.lit(1)).alias("_c"),
        F.count_if(~nonblank("event_id")).alias("_null_event_id"),
        F.count_if(parse_date("event_date").isNull()).alias("_null_event_date"))
    return (stored_table_rules(breaches, "breach_store")
            .unionByName(stored_table_rules(kev, "kev_store"))
            .unionByName(stored_table_rules(cves, "cve_store"))
            .unionByName(_rules("breach_batches", bb, "batch_id,event_id", ["event_id", "event_date"])))


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and not-null rule violations of the stored tables and incoming batches."""
    return constraint_report(load(spark, tables_dir, "breach_store"), load(spark, tables_dir, "kev_store"),
                             load(spark, tables_dir, "cve_store"), load(spark, tables_dir, "breach_batches"))


def gate_stored_tables(report: DataFrame) -> None:
    """Raise before a dependent write when a stored table breaks a rule (batch rules only report)."""
    bad = (report.where((F.col("table_name") != "breach_batches") & (F.col("violations") > 0))
           .collect())
    if bad:
        detail = ", ".join(f"{r.table_name}.{r.rule}({r.column_name})={r.violations}" for r in bad)
        raise ValueError(f"stored tables violate constraints: {detail}")
