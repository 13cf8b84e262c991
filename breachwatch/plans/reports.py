"""Report queries over the marts and staged tables.

These are the series and rankings an analyst reads: latest-month leaders,
industry selections, monthly trends and breakdowns by vendor, severity,
breach type, location and organization.  Rankings break ties on the text key
in binary (UTF-8 byte) order, which is Spark's native string order.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breachwatch.functions.columns import month_start, ransomware_flag, safe_share
from breachwatch.operators.windows import global_rank, month_spine, top_k
from breachwatch.plans.marts import (industry_metrics, monthly_breach_counts, pressure_table,
                                     training_rows)
from breachwatch.plans.staging import stage_breaches, stage_kev
from breachwatch.session import DEFAULT_AS_OF, DEFAULT_NOW
from breachwatch.sources.tables import load


def _staged_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_breaches(load(spark, tables_dir, "breach_store"), DEFAULT_NOW)


def _staged_kev(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_kev(load(spark, tables_dir, "kev_store"), DEFAULT_NOW)


# --- latest-month leaders ------------------------------------------------------------------


def latest_month_rows(staged: DataFrame) -> DataFrame:
    """Staged rows of the latest month present (a scalar subquery, evaluated once)."""
    latest = staged.select(F.max(month_start("event_date"))).scalar()
    return staged.where(month_start("event_date") == latest)


def rank_ransomware_leaders(metrics: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` industries by ransomware share in the metrics' latest month."""
    latest = metrics.select(F.max("period_start")).scalar()
    month = metrics.where(F.col("period_start") == latest)
    return top_k(month.select("industry", "breach_count", "ransomware_count", "ransomware_share"),
                 k, [F.desc("ransomware_share"), F.asc("industry")])


def rank_mega_breach_leaders(metrics: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` industries by mega-breach rate in the metrics' latest month."""
    latest = metrics.select(F.max("period_start")).scalar()
    month = metrics.where(F.col("period_start") == latest)
    return top_k(month.select("industry", "breach_count", "mega_breach_rate", "median_records"),
                 k, [F.desc("mega_breach_rate"), F.asc("industry")])


def ransomware_leaders(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Industries with the highest ransomware share in the latest month.

    Only the counts are needed, and only for the latest month, so the
    filter runs before the aggregation.
    """
    month = latest_month_rows(_staged_breaches(spark, tables_dir))
    return rank_ransomware_leaders(
        monthly_breach_counts(month, "industry").withColumn(
            "ransomware_share", safe_share("ransomware_count", "breach_count")), k)


def mega_breach_leaders(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Industries with the highest mega-breach rate in the latest month."""
    month = latest_month_rows(_staged_breaches(spark, tables_dir))
    return rank_mega_breach_leaders(industry_metrics(month), k)


# --- industry selection and series ---------------------------------------------------------


def list_industries(metrics: DataFrame, n: int = 5) -> DataFrame:
    """Distinct industries in binary order with the first ``n`` marked as default.

    Positions come from a distributed ranking (range partitioning plus
    per-partition offsets), not a one-partition window.
    """
    distinct = metrics.select("industry").distinct()
    ranked = global_rank(distinct, [F.asc("industry")], "position")
    return ranked.select("industry", "position", (F.col("position") <= n).alias("default_selected"))


def select_industries(metrics: DataFrame, selected: Sequence[str] | None, n: int = 5) -> DataFrame:
    """Rows of the selected industries; ``None`` means the default selection, ``[]`` all rows."""
    if selected is None:
        first = (metrics.select("industry").distinct().orderBy("industry").limit(n))
        return metrics.join(F.broadcast(first), "industry", "left_semi")
    if len(selected) == 0:
        return metrics
    return metrics.where(F.col("industry").isin(list(selected)))


def industry_list(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Sorted distinct industries of the industry metrics."""
    return list_industries(_staged_breaches(spark, tables_dir), n)


def industry_trends(spark: SparkSession, tables_dir: str, selected: Sequence[str] | None = None,
                    n: int = 5) -> DataFrame:
    """Monthly breach counts and median records for the selected industries."""
    staged = _staged_breaches(spark, tables_dir)
    chosen = select_industries(staged, selected, n)
    return industry_metrics(chosen).select("period_start", "industry", "breach_count", "median_records")


def ransomware_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ransomware share by month for every industry."""
    counts = monthly_breach_counts(_staged_breaches(spark, tables_dir), "industry")
    return counts.select("period_start", "industry",
                         safe_share("ransomware_count", "breach_count").alias("ransomware_share"))


def pressure_trend(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Catalog additions and mean CVSS by month over the pressure spine."""
    pressure = pressure_table(_staged_kev(spark, tables_dir), load(spark, tables_dir, "cve_store"),
                              month_spine(spark, as_of))
    return pressure.select("period_start", "kev_added_count", "avg_cvss_recent")


def newest_rows(training: DataFrame, n: int | None = 2000) -> DataFrame:
    """The ``n`` newest training rows, ties by event id."""
    return top_k(training, n, [F.desc("event_date"), F.asc("event_id")], rank_col=None)


def recent_events(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                  n: int = 2000) -> DataFrame:
    """The newest training rows by event date (the batch the risk page scores)."""
    now = DEFAULT_NOW
    training = training_rows(stage_breaches(load(spark, tables_dir, "breach_store"), now),
                             stage_kev(load(spark, tables_dir, "kev_store"), now),
                             load(spark, tables_dir, "cve_store"), month_spine(spark, as_of))
    return newest_rows(training, n)


# --- breakdowns ------------------------------------------------------------------------------


def breach_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly breach counts per industry and breach type."""
    staged = _staged_breaches(spark, tables_dir)
    return (staged.groupBy(month_start("event_date").alias("period_start"), "industry", "breach_type")
            .agg(F.count(F.lit(1)).alias("breaches"),
                 F.sum(F.coalesce(F.col("records_affected"), F.lit(0))).cast("long").alias("records_total")))


def organization_breach_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breach history per organization, undated rows included."""
    rows = load(spark, tables_dir, "breach_store").where(F.col("organization").isNotNull())
    return (rows.groupBy("organization")
            .agg(F.count(F.lit(1)).alias("breaches"),
                 F.count("event_date").alias("dated_breaches"),
                 F.min("event_date").alias("first_event"),
                 F.max("event_date").alias("last_event"),
                 F.sum(F.coalesce(F.col("records_affected"), F.lit(0))).cast("long").alias("records_total"),
                 F.max("records_affected").alias("max_records"),
                 F.count_if(ransomware_flag("breach_type")).alias("ransomware_breaches")))


def kev_vendor_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog additions per vendor and month, with known ransomware use."""
    staged = _staged_kev(spark, tables_dir)
    return (staged.groupBy(month_start("date_added").alias("period_start"), "vendor_project")
            .agg(F.count(F.lit(1)).alias("cves"),
                 F.count_if(F.col("known_ransomware_campaign_use")).alias("ransomware_cves")))


def kev_ransomware_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged share of staged CVEs per month of addition."""
    staged = _staged_kev(spark, tables_dir)
    counts = (staged.groupBy(month_start("date_added").alias("period_start"))
              .agg(F.count(F.lit(1)).alias("cves"),
                   F.count_if(F.col("known_ransomware_campaign_use")).alias("ransomware_cves")))
    return counts.withColumn("ransomware_share", safe_share("ransomware_cves", "cves"))


def _staged_with_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    enriched = load(spark, tables_dir, "cve_store").select(
        "cve_id", F.lit(True).alias("_enriched"), "cvss_base_score", "cvss_severity")
    return _staged_kev(spark, tables_dir).select("cve_id", "date_added").join(enriched, "cve_id", "left")


def kev_severity_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog additions per month and CVSS severity, with the mean score."""
    rows = _staged_with_enrichment(spark, tables_dir)
    return (rows.groupBy(month_start("date_added").alias("period_start"),
                         F.coalesce(F.col("cvss_severity"), F.lit("unscored")).alias("severity"))
            .agg(F.count(F.lit(1)).alias("cves"), F.avg("cvss_base_score").alias("avg_score")))


def enrichment_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of staged CVEs per month of addition that carry a CVSS score."""
    rows = _staged_with_enrichment(spark, tables_dir)
    counts = (rows.groupBy(month_start("date_added").alias("period_start"))
              .agg(F.count(F.lit(1)).alias("cves"),
                   F.count("_enriched").alias("enriched"),
                   F.count("cvss_base_score").alias("scored")))
    return counts.withColumn("coverage", safe_share("scored", "cves"))

