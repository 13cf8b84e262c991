"""Approximate summaries with stated error bounds.

Each uses a mergeable sketch that Spark aggregates partially inside every
input task, so memory per group is fixed by the accuracy, not by the group's
size:

* quantiles: ``percentile_approx`` (Greenwald-Khanna summaries) with a rank
  error of ``1 / accuracy`` of the group size;
* distinct counts: ``approx_count_distinct`` (HyperLogLog++) with relative
  standard deviation ``rsd``.

Heavy hitters need a count per organization only for the few above the
threshold; the grouped count is a partial aggregate, so even an organization
holding a third of all rows is reduced inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breachwatch.functions.columns import month_start
from breachwatch.plans.staging import stage_breaches
from breachwatch.session import DEFAULT_NOW
from breachwatch.sources.tables import load

#: Rank accuracy of the quantile sketches: rank error at most 1/10,000 of the group.
QUANTILE_ACCURACY = 10_000
#: Relative standard deviation of the distinct-count sketches; 1% keeps the
#: estimate well within a 5% error bound.
DISTINCT_RSD = 0.01
DECILES = tuple(i / 10 for i in range(1, 10))


def monthly_median_sketch(staged: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median records per (month, industry), with the exact row count."""
    return (staged.groupBy(month_start("event_date").alias("period_start"), "industry")
            .agg(F.count(F.lit(1)).alias("breach_count"),
                 F.percentile_approx("records_affected", 0.5, accuracy).cast("long").alias("approx_median_records")))


def industry_deciles(staged: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate deciles of records affected per industry over all history."""
    sketch = (staged.where(F.col("records_affected").isNotNull()).groupBy("industry")
              .agg(F.percentile_approx("records_affected", list(DECILES), accuracy).alias("_q")))
    qs = F.array(*[F.lit(q) for q in DECILES])
    return sketch.select("industry", F.inline(F.arrays_zip(qs.alias("quantile"), F.col("_q").alias("records"))))


def distinct_organizations(breaches: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct organizations per staged industry, with exact breach counts."""
    rows = breaches.where(F.col("event_date").isNotNull() & F.col("organization").isNotNull())
    return (rows.groupBy(F.coalesce(F.col("industry"), F.lit("unknown")).alias("industry"))
            .agg(F.count(F.lit(1)).alias("breaches"),
                 F.approx_count_distinct("organization", rsd).cast("double").alias("approx_organizations")))


def distinct_cves_by_vendor(entries: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct CVEs per vendor across all landed snapshots."""
    return (entries.where(F.col("cveID").isNotNull()).groupBy("vendorProject")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.approx_count_distinct("cveID", rsd).cast("double").alias("approx_cves")))


def heavy_hitters(breaches: DataFrame, share: float = 0.01) -> DataFrame:
    """Organizations holding at least ``share`` of all breach rows.

    The total is a scalar subquery evaluated once; counts come from a
    partially aggregated group-by, so they are exact (well inside the
    allowed error).
    """
    total = breaches.select(F.count(F.lit(1))).scalar()
    counts = (breaches.where(F.col("organization").isNotNull()).groupBy("organization")
              .agg(F.count(F.lit(1)).alias("approx_breaches")))
    return (counts.where(F.col("approx_breaches") >= F.lit(share) * total)
            .select("organization", "approx_breaches",
                    (F.col("approx_breaches") / total).cast("double").alias("share")))


# --- queries over the stored tables ----------------------------------------------------------


def approx_median_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate monthly median records affected per industry."""
    return monthly_median_sketch(stage_breaches(load(spark, tables_dir, "breach_store"), DEFAULT_NOW))


def approx_records_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate deciles of records affected per industry."""
    return industry_deciles(stage_breaches(load(spark, tables_dir, "breach_store"), DEFAULT_NOW))


def approx_distinct_organizations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct breached organizations per industry."""
    return distinct_organizations(load(spark, tables_dir, "breach_store"))


def approx_distinct_cves_by_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct CVEs per vendor across the landed snapshots."""
    return distinct_cves_by_vendor(load(spark, tables_dir, "kev_entries"))


def heavy_hitter_organizations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Organizations with at least one percent of all stored breach rows."""
    return heavy_hitters(load(spark, tables_dir, "breach_store"))
