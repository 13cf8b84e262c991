"""Streaming merges of landed files into the stored tables, and marts kept current.

Landed batches, catalog snapshots and response-log chunks arrive as Parquet
files in a landing folder.  Each job reads the folder with Structured
Streaming's file source and handles every micro-batch in ``foreachBatch``:

* the micro-batch is reduced to one winning row per key (partial
  aggregation, as in the batch merges) and those rows are published as a small
  table of changes - no micro-batch rewrites the stored table;
* when everything that has landed is read, all changes that the stored table
  does not hold yet are merged into it at once with :func:`merge_newer`, which
  keeps each stored row's landing order and only lets a newer landing replace
  it.  A replayed micro-batch, a file landed twice, files arriving out of order
  or a progress folder started afresh therefore all end in the same table;
* the merge writes only the parts of the table that hold changed keys, as a
  new version, so a crash mid-write leaves the previous version readable, and
  the changes are merged by the next run.

There is no watermark: rows about old events and late corrections must be
applied whatever their event date, and a watermark would drop them.  State is
the merged table itself (a versioned Parquet table keyed like the stored one),
not an in-memory state store, so it grows with the data without limit on
executor memory.

A mart kept current from a stream records the version of the stored table it
was made from.  If that is not the version before the merge, because an earlier
run stopped in between, the mart is rebuilt from the merged table.
``trigger(availableNow=True)`` processes what has landed and stops.  When the
stream is done the published state equals the batch job over all landed input.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from breachwatch.functions.columns import month_start, nonblank
from breachwatch.operators.joins import join_keys
from breachwatch.operators.merge import latest_per_key, merge_newer
from breachwatch.plans.enrich import CVE_COLUMNS, last_attempts, malformed_bodies, parse_bodies
from breachwatch.plans.ingest import (BREACH_COLUMNS, KEV_COLUMNS, KEV_FEED_URL, catalog_rows,
                                      coerce_breach_rows, keyed_catalog_rows)
from breachwatch.plans.marts import kev_monthly_counts, metrics_of_counts, record_counts
from breachwatch.plans.staging import stage_breaches, stage_kev
from breachwatch.session import DEFAULT_NOW
from breachwatch.sources.tables import TableStore, materialize

log = logging.getLogger(__name__)

BREACH_ORDER = ("_batch_id", "_line_no")
KEV_ORDER = ("_fetched_at", "_snapshot_id", "_entry_no")


def run_file_stream(spark: SparkSession, landing: str, schema: T.StructType, checkpoint: str,
                    handle: Callable[[DataFrame, int], None], files_per_batch: int = 1) -> None:
    """Stream the Parquet files of ``landing`` through ``handle`` until all are processed."""
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing))
    query = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def merge_landed(store: TableStore, table: str, keys: list[str], order: tuple[str, ...],
                 on_merged: Callable[[int, DataFrame], None] | None = None, **merge: object) -> None:
    """Merge the changes that micro-batches published and ``table`` does not hold yet, all at once.

    ``on_merged(version, changes)`` gets the table's version before the merge
    and the winning changes, and runs before they count as merged; if it fails,
    the next run merges them again, which changes nothing, and calls it again.
    """
    marker = f"{table}_merged"
    merged_up_to = store.read(marker).first()[0] if store.exists(marker) else 0
    landed = [v for v in store.versions(f"{table}_changes") if v > merged_up_to]
    if not landed:
        return
    changes = materialize(latest_per_key(store.read_versions(f"{table}_changes", landed), keys, list(order)), "changes")
    before = store.versions(table)[-1]
    store.merge(table, changes, keys, lambda stored, new: merge_newer(stored, new, keys, list(order), **merge))
    if on_merged is not None:
        on_merged(before, changes)
    store.publish(store.spark.createDataFrame([(landed[-1],)], "version long"), marker)


def keep_current(store: TableStore, mart: str, state: str, before: int, update: Callable[[DataFrame, DataFrame], DataFrame],
                 rebuild: Callable[[DataFrame], DataFrame]) -> None:
    """Publish ``mart`` for the newest version of ``state``.

    ``update(old, new)`` makes it from the published mart if that belongs to the
    version ``before`` the merge; else ``rebuild(new)`` makes it from scratch.
    """
    marker, new = f"{mart}_state", store.read(state)
    known = store.exists(mart) and store.exists(marker) and store.read(marker).first()[0] == before
    store.publish(update(store.read_versions(state, [before]), new) if known else rebuild(new), mart)
    _mark_mart(store, mart, state)


def _mark_mart(store: TableStore, mart: str, state: str) -> None:
    store.publish(store.spark.createDataFrame([(store.versions(state)[-1],)], "version long"), f"{mart}_state")


# --- breach batches ----------------------------------------------------------------------------


def _breach_state(store: TableStore, base: DataFrame) -> DataFrame:
    if not store.exists("breach_state"):
        store.publish(base.select(*BREACH_COLUMNS, *[F.lit(None).cast("long").alias(c) for c in BREACH_ORDER],
                                  F.lit(True).alias("_base")), "breach_state")
    return store.read("breach_state")


def breach_batch_updates(batch: DataFrame) -> DataFrame:
    """One winning row per event id of a micro-batch, with its landing order."""
    keyed = batch.where(nonblank("event_id"))
    rows = coerce_breach_rows(keyed).withColumnRenamed("batch_id", "_batch_id").withColumnRenamed("line_no", "_line_no")
    return latest_per_key(rows, ["event_id"], list(BREACH_ORDER))


def stream_breach_batches(spark: SparkSession, landing: str, schema: T.StructType, base: DataFrame,
                          store: TableStore, checkpoint: str,
                          on_merged: Callable[[int, DataFrame], None] | None = None) -> DataFrame:
    """Merge landed breach batches into the stored table as they arrive; returns the final table.

    ``on_merged`` is for marts kept current from the same stream, see :func:`merge_landed`.
    """
    _breach_state(store, base)

    def handle(batch: DataFrame, epoch: int) -> None:
        log.info("breach stream epoch %d: %d rows set aside", epoch, batch.where(~nonblank("event_id")).count())
        store.publish(breach_batch_updates(batch), "breach_state_changes")

    run_file_stream(spark, landing, schema, checkpoint, handle)
    merge_landed(store, "breach_state", ["event_id"], BREACH_ORDER, on_merged, keep_from_target=["ingested_at"],
                 insert_values={"ingested_at": F.col("loaded_at")})
    return store.read("breach_state").select(*BREACH_COLUMNS)


def merge_record_counts(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Record counts after adding ``changes``, which may be negative; rows without any count left go."""
    keys, counts = ["period_start", "industry", "records_affected"], ["breaches", "ransomware", "mega"]
    return (stored.unionByName(changes).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in counts])
            .where("breaches <> 0 or ransomware <> 0 or mega <> 0").select(*stored.columns))


def stream_breach_metrics(spark: SparkSession, landing: str, schema: T.StructType, base: DataFrame,
                          store: TableStore, checkpoint: str) -> DataFrame:
    """Keep the industry metrics current while breach batches stream in.

    The metrics come from stored counts of breaches per month, industry and
    number of records.  A merge takes the changed events out of these counts as
    they were and adds them as they are, and recomputes the groups this touches.
    No other breach is read again, though every median stays exact.
    """
    mart, counts, group = "industry_time_metrics", "industry_record_counts", ["period_start", "industry"]

    def counted(state: DataFrame) -> DataFrame:
        return record_counts(stage_breaches(state, DEFAULT_NOW))

    def rebuild(state: DataFrame) -> DataFrame:
        return metrics_of_counts(store.publish(counted(state), counts))

    def on_merged(before: int, changes: DataFrame) -> None:
        ids = changes.select("event_id")

        def update(old: DataFrame, new: DataFrame) -> DataFrame:
            # The changed events as they were.  Merging the changes into them alone gives them as they are now,
            # without looking for them in the merged table.  No count depends on the columns left empty.
            were = materialize(store.read_near("breach_state", before, ids, ["event_id"]).join(ids, "event_id", "left_semi")
                               .select("event_id", "event_date", "industry", "breach_type", "records_affected", *BREACH_ORDER,
                                       *[F.lit(None).cast("string").alias(c) for c in ("location", "source_url")]),
                               "changed-breaches")
            then, now = counted(were), counted(merge_newer(were, changes, ["event_id"], BREACH_ORDER))
            taken = then.select(*group, "records_affected", *[(-F.col(c)).alias(c) for c in ("breaches", "ransomware", "mega")])
            moved = materialize(merge_record_counts(taken, now), "moved-counts")
            return refresh_industry_metrics(store.read(mart), store.merge(counts, moved, [*group, "records_affected"],
                                                                            merge_record_counts), moved)

        keep_current(store, mart, "breach_state", before, update, rebuild)

    if not (store.exists(mart) and store.exists(counts)):
        store.publish(rebuild(_breach_state(store, base)), mart)
        _mark_mart(store, mart, "breach_state")
    stream_breach_batches(spark, landing, schema, base, store, checkpoint, on_merged=on_merged)
    return store.read(mart)


def refresh_industry_metrics(metrics: DataFrame, counts: DataFrame, moved: DataFrame) -> DataFrame:
    """The industry metrics after their record counts changed by ``moved``; other groups keep their published metrics."""
    keys = ["period_start", "industry"]
    touched = moved.select(*keys).distinct()
    return (join_keys(metrics, touched, keys, "left_anti")
            .unionByName(metrics_of_counts(join_keys(counts, touched, keys, "left_semi"))))


# --- catalog snapshots ---------------------------------------------------------------------------


def catalog_updates(entries: DataFrame, feed_url: str = KEV_FEED_URL) -> DataFrame:
    """One winning entry per (cve_id, date_added) of a micro-batch, with its landing order."""
    rows = keyed_catalog_rows(catalog_rows(entries, feed_url))
    rows = (rows.withColumn("_fetched_at", F.col("fetched_at"))
            .withColumnRenamed("snapshot_id", "_snapshot_id").withColumnRenamed("entry_no", "_entry_no"))
    return latest_per_key(rows, ["cve_id", "date_added"], list(KEV_ORDER))


def stream_catalog(spark: SparkSession, landing: str, schema: T.StructType, base: DataFrame, store: TableStore,
                   checkpoint: str, feed_url: str = KEV_FEED_URL,
                   on_merged: Callable[[int, DataFrame], None] | None = None) -> DataFrame:
    """Merge landed catalog snapshots into the stored catalog as they arrive."""
    _catalog_state(store, base)
    run_file_stream(spark, landing, schema, checkpoint,
                    lambda batch, epoch: store.publish(catalog_updates(batch, feed_url), "kev_state_changes"))
    merge_landed(store, "kev_state", ["cve_id", "date_added"], KEV_ORDER, on_merged, keep_from_target=["ingested_at"],
                 insert_values={"ingested_at": F.col("fetched_at")})
    return store.read("kev_state").select(*KEV_COLUMNS)


def _catalog_state(store: TableStore, base: DataFrame) -> DataFrame:
    if not store.exists("kev_state"):
        store.publish(base.select(*KEV_COLUMNS, F.lit(None).cast("timestamp").alias("_fetched_at"),
                                  F.lit(None).cast("long").alias("_snapshot_id"),
                                  F.lit(None).cast("long").alias("_entry_no"), F.lit(True).alias("_base")),
                      "kev_state")
    return store.read("kev_state")


def refresh_monthly_additions(counts: DataFrame, before: DataFrame, after: DataFrame, ids: DataFrame) -> DataFrame:
    """The monthly additions after a merge that changed the CVEs ``ids``.

    The change per CVE is -1 at its old current month and +1 at its new one
    (nothing when unchanged); the deltas are summed per month and added to the
    published counts, and months that reach zero are dropped.
    """
    def current_month(rows: DataFrame, name: str) -> DataFrame:
        latest = stage_kev(rows.join(ids, "cve_id", "left_semi"), DEFAULT_NOW)
        return latest.select("cve_id", month_start("date_added").alias(name))

    moves = current_month(before, "_old").join(current_month(after, "_new"), "cve_id", "full")
    deltas = (moves.where(~F.col("_old").eqNullSafe(F.col("_new")))
              .select(F.explode(F.array(
                  F.struct(F.col("_old").alias("period_start"), F.lit(-1).alias("d")),
                  F.struct(F.col("_new").alias("period_start"), F.lit(1).alias("d")))).alias("x"))
              .select("x.*").where(F.col("period_start").isNotNull())
              .groupBy("period_start").agg(F.sum("d").alias("d")))
    return (counts.join(deltas, "period_start", "full")
            .select("period_start", (F.coalesce(F.col("kev_added_count"), F.lit(0)) +
                                     F.coalesce(F.col("d"), F.lit(0))).cast("long").alias("kev_added_count"))
            .where(F.col("kev_added_count") != 0))


def stream_kev_additions(spark: SparkSession, landing: str, schema: T.StructType, base: DataFrame,
                         store: TableStore, checkpoint: str, feed_url: str = KEV_FEED_URL) -> DataFrame:
    """Keep monthly catalog additions current as snapshots land."""
    whole = lambda state: kev_monthly_counts(stage_kev(state.select(*KEV_COLUMNS), DEFAULT_NOW))
    mart = "kev_monthly_additions"
    if not store.exists(mart):
        store.publish(whole(_catalog_state(store, base)), mart)
        _mark_mart(store, mart, "kev_state")

    def on_merged(before: int, changes: DataFrame) -> None:
        keep_current(store, mart, "kev_state", before, lambda old, new: refresh_monthly_additions(
            store.read(mart), old, new, changes.select("cve_id").distinct()), whole)

    stream_catalog(spark, landing, schema, base, store, checkpoint, feed_url, on_merged=on_merged)
    return store.read(mart)


# --- response log ---------------------------------------------------------------------------------


def stream_enrichment(spark: SparkSession, landing: str, schema: T.StructType, catalog: DataFrame,
                      base: DataFrame, store: TableStore, checkpoint: str, now=DEFAULT_NOW) -> DataFrame:
    """Apply lookup responses to the enrichment table as the log grows.

    The state is each CVE's greatest attempt seen so far.  After a merge, every
    touched CVE's enrichment row is rebuilt from its base row and the parse of
    its current last attempt, so a later attempt can turn a retry into ok, and
    an ok that is superseded by a skip restores the base row.  Every staged
    catalog id is on the worklist (no limit).
    """
    if not store.exists("attempt_state"):
        store.publish(base.select(*CVE_COLUMNS), "cve_store")
        store.publish(spark.createDataFrame([], "cve_id string, attempt int, status int, body string"),
                      "attempt_state")
    ids_in_catalog = catalog.select("cve_id").distinct()

    def handle(batch: DataFrame, epoch: int) -> None:
        unusable = malformed_bodies(batch).agg(F.sum("responses")).first()[0] or 0
        newest = latest_per_key(batch.select("cve_id", "attempt", "status", "body"), ["cve_id"], ["attempt"])
        store.publish(newest, "attempt_state_changes")
        log.info("enrichment stream epoch %d: %d ok responses with unusable bodies", epoch, unusable)

    def on_merged(before: int, changes: DataFrame) -> None:
        touched = changes.select("cve_id").join(ids_in_catalog, "cve_id", "left_semi")
        parsed = parse_bodies(last_attempts(store.read("attempt_state").join(touched, "cve_id", "left_semi")))
        restored = base.select(*CVE_COLUMNS).join(touched, "cve_id", "left_semi").join(parsed, "cve_id", "left_anti")
        rebuilt = (parsed.join(base.select("cve_id", "updated_at"), "cve_id", "left")
                   .withColumn("updated_at", F.coalesce(F.col("updated_at"), F.lit(now).cast("timestamp")))
                   .select(*CVE_COLUMNS))
        kept = store.read("cve_store").join(touched, "cve_id", "left_anti")
        store.publish(kept.unionByName(rebuilt).unionByName(restored), "cve_store")

    run_file_stream(spark, landing, schema, checkpoint, handle)
    merge_landed(store, "attempt_state", ["cve_id"], ("attempt",), on_merged)
    return store.read("cve_store")
