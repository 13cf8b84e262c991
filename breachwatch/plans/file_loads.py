"""Loading downloaded files into the stored tables.

The jobs start from the files alone: portal exports and breach CSVs for the
breach table, feed documents for the catalog.  Files count in path order, so of
two rows with one key the one in the later file wins, and within a file the
lower one.  A missing file stops the load before anything is written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breachwatch.plans.ingest import MergeResult, run_breach_ingest, run_kev_ingest
from breachwatch.plans.portal import PORTAL_URL, run_portal_conversion
from breachwatch.session import DEFAULT_NOW, job_workspace
from breachwatch.sources.files import read_breach_csv, read_export_lines, read_kev_feed
from breachwatch.sources.schemas import conform
from breachwatch.sources.tables import TableStore, load


def _landed(rows: DataFrame, kind: int, file: F.Column, now: dt.datetime) -> DataFrame:
    """Breach rows as a merge takes them: text cells, and a ``batch_id`` that sorts by kind of file, then file."""
    text = [F.col(c).cast("string").alias(c) if c in rows.columns else F.lit(None).cast("string").alias(c)
            for c in ("event_id", "event_date", "organization", "industry", "breach_type", "records_affected",
                      "location", "description", "source_url")]
    return rows.select(F.struct(F.lit(kind).alias("kind"), file.alias("file")).alias("batch_id"), "line_no",
                       F.lit(now).cast("timestamp").alias("loaded_at"), *text)


def load_breach_files(store: TableStore, stored: DataFrame, exports: Sequence[str] = (), breach_csvs: Sequence[str] = (),
                      now: dt.datetime = DEFAULT_NOW, portal_url: str = PORTAL_URL) -> MergeResult:
    """Merge portal exports, then breach CSVs, into the breach table and publish it.

    Exports without a required column are named in the log and in the report,
    and add no rows.  Rows without an event id are set aside and counted.
    """
    spark, report, landed = stored.sparkSession, {}, []
    csv_rows = read_breach_csv(spark, list(breach_csvs)) if breach_csvs else None
    if exports:
        converted = run_portal_conversion(store, read_export_lines(spark, list(exports)), portal_url)
        report = {"failed_exports": converted.report["failed_exports"]}
        landed.append(_landed(converted.table, 0, F.array("export_id"), now))
    if csv_rows is not None:
        landed.append(_landed(csv_rows, 1, F.col("file"), now))
    if not landed:
        raise ValueError("no breach files given: name portal exports, breach CSVs or both")
    rows = landed[0] if len(landed) == 1 else landed[0].unionByName(landed[1])
    merged = run_breach_ingest(store, conform(stored, "breach_store", now), rows)
    return MergeResult(merged.table, report | merged.report)


def load_catalog_files(store: TableStore, stored: DataFrame, feeds: Sequence[str],
                       now: dt.datetime = DEFAULT_NOW) -> MergeResult:
    """Merge feed documents into the catalog table and publish it."""
    entries = read_kev_feed(stored.sparkSession, list(feeds), fetched_at=now).withColumn("snapshot_id", F.col("file"))
    return run_kev_ingest(store, conform(stored, "kev_store", now), entries)


def breach_file_load(spark: SparkSession, tables_dir: str, exports: Sequence[str] = (), breach_csvs: Sequence[str] = (),
                     now: dt.datetime = DEFAULT_NOW, workspace: str | None = None) -> DataFrame:
    """The stored breach table after loading portal exports and breach CSVs."""
    store = TableStore(spark, workspace or job_workspace(spark, "breach_file_load"))
    return load_breach_files(store, load(spark, tables_dir, "breach_store"), exports, breach_csvs, now).table


def catalog_feed_load(spark: SparkSession, tables_dir: str, feeds: Sequence[str], now: dt.datetime = DEFAULT_NOW,
                      workspace: str | None = None) -> DataFrame:
    """The stored catalog after loading feed documents."""
    store = TableStore(spark, workspace or job_workspace(spark, "catalog_feed_load"))
    return load_catalog_files(store, load(spark, tables_dir, "kev_store"), feeds, now).table
