"""The three marts and the monthly series they are built from.

* industry (and location) metrics: monthly breach counts, ransomware share,
  exact median records affected and mega-breach rate per group;
* exploitation pressure: catalog additions per month, forward 30/90-day
  addition counts and the mean CVSS score by publication month, over a
  37-month spine ending at ``as_of``;
* the training set: one row per staged breach with its month's pressure.

The pressure features look *forward* from the first day of the breach month
and the CVSS mean spans the whole month, so a feature can include catalog
activity from after the breach.  That is the intended definition.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breachwatch.functions.columns import month_start, safe_share
from breachwatch.operators.joins import join_keys
from breachwatch.operators.median import grouped_median, grouped_sums_and_median, round_half_away
from breachwatch.operators.windows import forward_window_counts, month_spine
from breachwatch.plans.staging import stage_breaches, stage_kev
from breachwatch.session import DEFAULT_AS_OF, DEFAULT_NOW, job_workspace
from breachwatch.sources.tables import TableStore, load, published


def monthly_breach_metrics(staged: DataFrame, group_col: str) -> DataFrame:
    """Metrics per (month, group) over staged breaches; empty groups are absent.

    ``group_col`` is compared exactly and a NULL group is its own group.  The
    counts ride along the median's first histogram pass, so the staged rows
    are scanned twice in all.
    """
    keys = ["period_start", group_col]
    base = staged.select(month_start("event_date").alias("period_start"), group_col,
                         "ransomware_flag", "mega_breach", "records_affected")
    sums = {"ransomware_count": F.col("ransomware_flag").cast("long"),
            "_mega": F.col("mega_breach").cast("long")}
    table = grouped_sums_and_median(base, keys, "records_affected", sums, "_median")
    return table.select(*keys, F.col("_rows").alias("breach_count"),
                        F.col("ransomware_count").cast("long").alias("ransomware_count"),
                        safe_share("ransomware_count", "_rows").alias("ransomware_share"),
                        round_half_away(F.col("_median")).alias("median_records"),
                        (F.col("_mega") / F.col("_rows")).cast("double").alias("mega_breach_rate"))


def monthly_breach_counts(staged: DataFrame, group_col: str) -> DataFrame:
    """The count-based metrics only (no median): one partial-aggregated pass."""
    return (staged.groupBy(month_start("event_date").alias("period_start"), group_col)
            .agg(F.count(F.lit(1)).alias("breach_count"),
                 F.count_if(F.col("ransomware_flag")).alias("ransomware_count"),
                 F.avg(F.col("mega_breach").cast("double")).alias("mega_breach_rate")))


def industry_metrics(staged: DataFrame) -> DataFrame:
    return monthly_breach_metrics(staged, "industry")


def record_counts(staged: DataFrame) -> DataFrame:
    """Breaches per month, industry and number of records: all that the industry metrics depend on."""
    return staged.groupBy(month_start("event_date").alias("period_start"), "industry", "records_affected").agg(
        F.count(F.lit(1)).alias("breaches"), F.count_if("ransomware_flag").alias("ransomware"),
        F.count_if("mega_breach").alias("mega"))


def metrics_of_counts(counts: DataFrame) -> DataFrame:
    """The industry metrics, from :func:`record_counts` instead of the breaches."""
    keys = ["period_start", "industry"]
    totals = counts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("breaches", "ransomware", "mega")])
    medians = grouped_median(counts, keys, "records_affected", weight="breaches")
    return join_keys(totals, medians, keys, "left").select(
        *keys, F.col("breaches").alias("breach_count"), F.col("ransomware").alias("ransomware_count"),
        safe_share("ransomware", "breaches").alias("ransomware_share"),
        round_half_away(F.col("median")).alias("median_records"),
        (F.col("mega") / F.col("breaches")).cast("double").alias("mega_breach_rate"))


def kev_monthly_counts(staged_kev: DataFrame) -> DataFrame:
    """Staged CVEs per month of their current ``date_added`` (no spine)."""
    return (staged_kev.groupBy(month_start("date_added").alias("period_start"))
            .agg(F.count(F.lit(1)).alias("kev_added_count")))


def kev_window_table(staged_kev: DataFrame, spine: DataFrame,
                     horizons: dict[str, int] | None = None) -> DataFrame:
    """Forward half-open window counts of staged CVEs for each spine month."""
    horizons = horizons or {"kev_added_30d": 30, "kev_added_90d": 90}
    daily = staged_kev.groupBy(F.col("date_added").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    return forward_window_counts(daily, spine, horizons)


def cvss_monthly(cve_store: DataFrame) -> DataFrame:
    """Mean CVSS base score per month of NVD publication (UTC), all versions mixed."""
    scored = cve_store.where(F.col("cvss_base_score").isNotNull() & F.col("published_date").isNotNull())
    return (scored.groupBy(month_start(F.to_date("published_date")).alias("period_start"))
            .agg(F.avg("cvss_base_score").alias("avg_cvss")))


def pressure_table(staged_kev: DataFrame, cve_store: DataFrame, spine: DataFrame) -> DataFrame:
    """37 rows: additions, forward 30-day additions and mean CVSS per spine month."""
    windows = kev_window_table(staged_kev, spine, {"kev_added_30d": 30})
    return (spine.join(kev_monthly_counts(staged_kev), "period_start", "left")
            .join(windows, "period_start", "left")
            .join(cvss_monthly(cve_store), "period_start", "left")
            .select("period_start",
                    F.coalesce(F.col("kev_added_count"), F.lit(0)).cast("long").alias("kev_added_count"),
                    F.coalesce(F.col("kev_added_30d"), F.lit(0)).cast("long").alias("kev_added_30d"),
                    F.col("avg_cvss").alias("avg_cvss_recent")))


def training_rows(staged_breaches: DataFrame, staged_kev: DataFrame, cve_store: DataFrame,
                  spine: DataFrame) -> DataFrame:
    """One row per staged breach with its month's pressure and the label.

    The feature table has one row per spine month (a fixed 37), so it is
    broadcast: the breach side is never shuffled.
    """
    features = (kev_window_table(staged_kev, spine)
                .join(cvss_monthly(cve_store), "period_start", "left")
                .select("period_start", "kev_added_30d", "kev_added_90d",
                        F.col("avg_cvss").alias("avg_cvss_recent")))
    rows = staged_breaches.withColumn("period_start", month_start("event_date"))
    return (rows.join(F.broadcast(features), "period_start", "left")
            .select("event_id", "event_date", "industry", "breach_type", "ransomware_flag",
                    F.coalesce(F.col("kev_added_30d"), F.lit(0)).cast("long").alias("kev_added_30d"),
                    F.coalesce(F.col("kev_added_90d"), F.lit(0)).cast("long").alias("kev_added_90d"),
                    "avg_cvss_recent",
                    F.col("mega_breach").alias("target_high_impact")))


# --- queries over the stored tables -------------------------------------------------------


def industry_time_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly breach metrics per industry over all history."""
    return published(industry_metrics(stage_breaches(load(spark, tables_dir, "breach_store"), DEFAULT_NOW)),
                     "industry_time_metrics")


def location_time_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly breach metrics per reported location (NULL locations form one group)."""
    return monthly_breach_metrics(
        stage_breaches(load(spark, tables_dir, "breach_store"), DEFAULT_NOW), "location")


def kev_monthly_additions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged catalog CVEs per month of their current date added."""
    return kev_monthly_counts(stage_kev(load(spark, tables_dir, "kev_store"), DEFAULT_NOW))


def kev_window_counts(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Forward 30- and 90-day addition counts for each month of the spine."""
    staged = stage_kev(load(spark, tables_dir, "kev_store"), DEFAULT_NOW)
    return kev_window_table(staged, month_spine(spark, as_of))


def cvss_monthly_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean CVSS base score per month of publication."""
    return cvss_monthly(load(spark, tables_dir, "cve_store"))


def kev_pressure(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The exploitation-pressure mart over the 37-month spine."""
    staged = stage_kev(load(spark, tables_dir, "kev_store"), DEFAULT_NOW)
    return published(pressure_table(staged, load(spark, tables_dir, "cve_store"), month_spine(spark, as_of)), "kev_pressure")


def training_set(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The classifier's training table."""
    now = DEFAULT_NOW
    return published(training_rows(stage_breaches(load(spark, tables_dir, "breach_store"), now),
                                   stage_kev(load(spark, tables_dir, "kev_store"), now),
                                   load(spark, tables_dir, "cve_store"), month_spine(spark, as_of)), "training_set")


# --- the mart refresh job -------------------------------------------------------------------


def build_marts(spark: SparkSession, store: TableStore, breaches: DataFrame, kev: DataFrame,
                enriched: DataFrame, as_of: dt.date, now: dt.datetime) -> dict[str, DataFrame]:
    """Rebuild the staged tables and the three marts, publishing each when complete.

    Each table is written as a new version and read back, so later steps read
    files instead of recomputing the lineage, and a failure part-way leaves
    every earlier version readable.  Independent tables are written by
    concurrent Spark jobs: the two staged tables together, then the three
    marts, which each read only the staged tables.
    """
    spine = month_spine(spark, as_of)
    out: dict[str, DataFrame] = {}
    with ThreadPoolExecutor(max_workers=3) as pool:
        staged = {"kev_staging": pool.submit(store.publish, stage_kev(kev, now), "kev_staging"),
                  "breach_staging": pool.submit(store.publish, stage_breaches(breaches, now), "breach_staging")}
        out.update({name: job.result() for name, job in staged.items()})
        marts = {
            "industry_time_metrics": pool.submit(
                lambda: store.publish(industry_metrics(out["breach_staging"]), "industry_time_metrics")),
            "kev_pressure": pool.submit(
                lambda: store.publish(pressure_table(out["kev_staging"], enriched, spine), "kev_pressure")),
            "training_set": pool.submit(
                lambda: store.publish(training_rows(out["breach_staging"], out["kev_staging"], enriched, spine),
                                      "training_set")),
        }
        out.update({name: job.result() for name, job in marts.items()})
    return out


def written_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Report of (table_name, row_count) for published tables."""
    rows = [(name, int(df.count())) for name, df in tables.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def mart_build(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF,
               now: dt.datetime | None = None, workspace: str | None = None) -> DataFrame:
    """Rebuild staging and marts from the stored tables; returns written row counts."""
    store = TableStore(spark, workspace or job_workspace(spark, "mart_build"))
    tables = build_marts(spark, store, load(spark, tables_dir, "breach_store"),
                         load(spark, tables_dir, "kev_store"), load(spark, tables_dir, "cve_store"),
                         as_of, now or DEFAULT_NOW)
    return written_counts(spark, tables)
