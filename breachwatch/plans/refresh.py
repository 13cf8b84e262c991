"""End-to-end refreshes: landed files through merges, staging and marts.

Each step publishes its table as a new version before the next step reads
it, so the steps read files rather than re-running each other's lineage, and
a failure leaves every published table readable.  Order matters where one
step reads another's output: enrichment builds its worklist from the freshly
staged catalog, and the marts read the merged tables.
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breachwatch.operators.windows import global_rank, month_spine
from breachwatch.plans.enrich import WORKLIST_LIMIT, run_cve_enrichment
from breachwatch.plans.ingest import KEV_FEED_URL, run_breach_ingest, run_kev_ingest
from breachwatch.plans.marts import build_marts, pressure_table
from breachwatch.plans.model import rank_risks, score_saved, train_high_impact
from breachwatch.plans.reports import newest_rows
from breachwatch.plans.staging import stage_kev
from breachwatch.session import DEFAULT_AS_OF, DEFAULT_NOW, job_workspace
from breachwatch.sources.tables import TableStore, load

log = logging.getLogger(__name__)


def refresh_catalog(store: TableStore, kev_store: DataFrame, entries: DataFrame, responses: DataFrame,
                    cve_store: DataFrame, now: dt.datetime, limit: int | None = None,
                    feed_url: str = KEV_FEED_URL) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Merge snapshots, stage the catalog and enrich what is staged; the three tables in this order."""
    catalog = run_kev_ingest(store, kev_store, entries, feed_url).table
    staged = store.publish(stage_kev(catalog, now), "kev_staging")
    return catalog, staged, run_cve_enrichment(store, staged, responses, cve_store, now, limit).table


def refresh_pressure(store: TableStore, kev_store: DataFrame, entries: DataFrame, responses: DataFrame,
                     cve_store: DataFrame, as_of: dt.date, now: dt.datetime,
                     limit: int | None = None, feed_url: str = KEV_FEED_URL) -> dict[str, DataFrame]:
    """Merge snapshots, stage, enrich from the staged catalog and rebuild the pressure mart."""
    spark = kev_store.sparkSession
    catalog, staged, enriched = refresh_catalog(store, kev_store, entries, responses, cve_store, now, limit, feed_url)
    pressure = store.publish(pressure_table(staged, enriched, month_spine(spark, as_of)), "kev_pressure")
    return {"kev_store": catalog, "kev_staging": staged, "cve_store": enriched, "kev_pressure": pressure}


def kev_to_pressure(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                    now: dt.datetime | None = None, limit: int | None = WORKLIST_LIMIT,
                    workspace: str | None = None) -> DataFrame:
    """Pressure mart refreshed from landed snapshots and lookup responses."""
    store = TableStore(spark, workspace or job_workspace(spark, "kev_to_pressure"))
    tables = refresh_pressure(store, load(spark, tables_dir, "kev_store"), load(spark, tables_dir, "kev_entries"),
                              load(spark, tables_dir, "nvd_responses"), load(spark, tables_dir, "cve_store"),
                              as_of, now or DEFAULT_NOW, limit)
    return tables["kev_pressure"]


def patch_order(catalog: DataFrame, staged: DataFrame, enriched: DataFrame, entries: DataFrame,
                as_of: dt.date) -> DataFrame:
    """Every staged CVE that the latest snapshot lists, the earliest deadline first.

    CVEs without a deadline come last; the more severe of one day's come first.
    """
    snapshot = F.struct("fetched_at", "snapshot_id")
    latest = entries.agg(F.max(snapshot).alias("latest"))
    listed = entries.join(F.broadcast(latest), snapshot == F.col("latest")).select(F.col("cveID").alias("cve_id"))
    texts = catalog.select("cve_id", "date_added", F.col("known_ransomware_campaign_use").alias("ransomware_text"))
    severity = enriched.select("cve_id", "cvss_base_score", "cvss_severity", "attack_vector", "cwe_id")
    rows = (staged.select("cve_id", "vendor_project", "product", "date_added", "due_date")
            .join(listed, "cve_id", "left_semi").join(texts, ["cve_id", "date_added"]).join(severity, "cve_id", "left"))
    ranked = global_rank(rows, [F.asc_nulls_last("due_date"), F.desc_nulls_last("cvss_base_score"), F.asc("cve_id")],
                         "position")
    return ranked.select(
        F.col("position").cast("int").alias("position"), "cve_id", "vendor_project", "product", "date_added", "due_date",
        F.datediff("due_date", F.lit(as_of)).alias("days_left"), "ransomware_text", "cvss_base_score", "cvss_severity",
        "attack_vector", "cwe_id")


def patch_list(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF, now: dt.datetime | None = None,
               workspace: str | None = None) -> DataFrame:
    """What to patch first, from the landed snapshots and lookup responses."""
    store = TableStore(spark, workspace or job_workspace(spark, "patch_list"))
    entries = load(spark, tables_dir, "kev_entries")
    tables = refresh_catalog(store, load(spark, tables_dir, "kev_store"), entries, load(spark, tables_dir, "nvd_responses"),
                             load(spark, tables_dir, "cve_store"), now or DEFAULT_NOW)
    return store.publish(patch_order(*tables, entries, as_of), "patch_list")


def refresh_all(spark: SparkSession, store: TableStore, tables_dir: str, as_of: dt.date, now: dt.datetime,
                limit: int | None = None, n: int = 2000, k: int = 25) -> tuple[DataFrame, dict]:
    """The whole refresh; returns the top risks and the training metrics."""
    def breach_side() -> DataFrame:
        return run_breach_ingest(store, load(spark, tables_dir, "breach_store"),
                                 load(spark, tables_dir, "breach_batches")).table

    def catalog_side() -> tuple[DataFrame, DataFrame, DataFrame]:
        tables = [load(spark, tables_dir, name) for name in ("kev_store", "kev_entries", "nvd_responses", "cve_store")]
        return refresh_catalog(store, *tables, now, limit)

    # The breach merge and the catalog chain share no table: run them as concurrent jobs.
    with ThreadPoolExecutor(max_workers=2) as pool:
        breach_job, catalog_job = pool.submit(breach_side), pool.submit(catalog_side)
        breaches, (catalog, _, enriched) = breach_job.result(), catalog_job.result()
    marts = build_marts(spark, store, breaches, catalog, enriched, as_of, now)
    model_path = f"{store.root}/model/high_impact"
    run = train_high_impact(marts["training_set"], model_path)
    recent = newest_rows(marts["training_set"], n)
    risks = store.publish(rank_risks(score_saved(spark, model_path, recent), k), "top_risks")
    return risks, run.metrics


def landed_to_top_risks(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                        now: dt.datetime | None = None, limit: int | None = WORKLIST_LIMIT, n: int = 2000,
                        k: int = 25, workspace: str | None = None) -> DataFrame:
    """Landed batches, snapshots and responses to the ranked recent risks in one pass."""
    store = TableStore(spark, workspace or job_workspace(spark, "landed_to_top_risks"))
    risks, metrics = refresh_all(spark, store, tables_dir, as_of, now or DEFAULT_NOW, limit, n, k)
    log.info("training metrics: n_train=%s n_test=%s auc=%.4f accuracy=%.4f", metrics["n_train"],
             metrics["n_test"], metrics["auc"] or float("nan"), metrics["accuracy"])
    return risks
