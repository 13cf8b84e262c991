"""Longer views of breaches and the catalog: rolling years, conditions, lags and times to exploitation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from breachwatch.functions.columns import month_start, safe_share
from breachwatch.operators.median import (
    grouped_sums_and_median, middle_digits, middle_values, round_half_away, split_values)
from breachwatch.operators.merge import latest_per_key
from breachwatch.operators.windows import month_spine
from breachwatch.plans.marts import pressure_table
from breachwatch.plans.staging import stage_breaches, stage_kev
from breachwatch.session import DEFAULT_AS_OF, DEFAULT_NOW
from breachwatch.sources.tables import load, materialize

MONTH = "interval 1 month"
CONDITIONS = ("industry", "breach_type", "location")


# --- rolling years -------------------------------------------------------------------------


def windows_of(month: Column, latest: Column, months: int) -> Column:
    """The months whose window of ``months`` months, ending with them, holds ``month``; none after ``latest``."""
    return F.explode(F.sequence(month, F.least(F.add_months(month, months - 1), latest), F.expr(MONTH)))


def rolling_metrics(staged: DataFrame, months: int = 12) -> DataFrame:
    """Breaches of each industry in the ``months`` months up to every month, and the change from a year earlier.

    There is one row per month from an industry's first breach to the latest
    breach of all industries, months without breaches included.  The median is
    that of the single breaches in the window.  Breaches are first counted per
    industry, month and number of records.  Only totals and counts per leading
    digit are copied into the windows that hold them; a single number of records
    only into those whose median has its leading digit.
    """
    counts = materialize(staged.groupBy("industry", month_start("event_date").alias("month"), "records_affected").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("ransomware_flag").alias("ransomware"),
        F.count_if("mega_breach").alias("mega")), "breach-counts")
    latest = F.lit(counts.agg(F.max("month")).first()[0]).cast("date")
    spine = counts.groupBy("industry").agg(F.min("month").alias("first")).select(
        "industry", F.explode(F.sequence("first", latest, F.expr(MONTH))).alias("period_start"))
    keys = ["industry", "period_start"]
    monthly = counts.groupBy("industry", "month").agg(*[F.sum(c).alias(c) for c in ("rows", "ransomware", "mega")])
    totals = (monthly.select("industry", windows_of(F.col("month"), latest, months).alias("period_start"),
                             "rows", "ransomware", "mega")
              .groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("rows", "ransomware", "mega")]))
    values = split_values(counts, ["industry", "month"], "records_affected", "rows")
    digits = (values.groupBy("industry", "month", "_hi").agg(F.sum("_w").alias("_c"))
              .select("industry", windows_of(F.col("month"), latest, months).alias("period_start"), "_hi", "_c")
              .groupBy(*keys, "_hi").agg(F.sum("_c").alias("_c")))
    held = F.explode(F.sequence(F.add_months("period_start", 1 - months), F.col("period_start"), F.expr(MONTH)))
    middles = middle_digits(digits, keys).select("*", held.alias("month"))
    # Both sides are far larger than the files they are read from suggest, so neither may be sent whole to every task.
    medians = middle_values(values.hint("merge").join(middles, ["industry", "month", "_hi"]), keys, "median")
    breaches = F.coalesce("rows", F.lit(0))
    # An industry's months follow each other without a gap, so a year earlier is twelve rows up.
    year_before = F.lag(breaches, 12).over(Window.partitionBy("industry").orderBy("period_start"))
    return (spine.join(totals, keys, "left").join(medians, keys, "left")
            .select("period_start", "industry", breaches.alias("breaches_12m"),
                    safe_share("ransomware", "rows").alias("ransomware_share_12m"),
                    F.coalesce("mega", F.lit(0)).alias("mega_breaches_12m"),
                    round_half_away(F.col("median")).alias("median_records_12m"),
                    (breaches - year_before).alias("change_12m")))


def industry_rolling_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breach frequency and severity per industry over rolling twelve months."""
    return rolling_metrics(stage_breaches(load(spark, tables_dir, "breach_store"), DEFAULT_NOW))


# --- conditions of mega-breaches -----------------------------------------------------------


def condition_rates(staged: DataFrame) -> DataFrame:
    """Mega-breach rate for every combination of values of every subset of the conditions.

    ``conditions`` names the columns a row is about, which tells a NULL location
    from a row about all locations.  ``lift`` compares the rate with that of all
    breaches.  Breaches are counted per full combination before the counts are
    added up for the subsets.
    """
    cells = materialize(staged.groupBy(*CONDITIONS).agg(
        F.count(F.lit(1)).alias("breaches"), F.count_if("mega_breach").alias("mega_breaches")), "condition-cells")
    overall = cells.agg((F.sum("mega_breaches") / F.sum("breaches")).alias("rate")).first()["rate"]
    names = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in CONDITIONS])
    rate = (F.col("mega_breaches") / F.col("breaches")).cast("double")
    return (cells.cube(*CONDITIONS)
            .agg(names.alias("conditions"), F.sum("breaches").alias("breaches"), F.sum("mega_breaches").alias("mega_breaches"))
            .select("conditions", *CONDITIONS, "breaches", "mega_breaches", rate.alias("mega_rate"),
                    F.try_divide(rate, F.lit(overall).cast("double")).alias("lift")))


def mega_breach_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which industries, breach types and locations go with mega-breaches."""
    return condition_rates(stage_breaches(load(spark, tables_dir, "breach_store"), DEFAULT_NOW))


# --- pressure and later impact --------------------------------------------------------------


def lagged_correlations(pressure: DataFrame, staged: DataFrame, max_lag: int = 12) -> DataFrame:
    """Correlation of monthly pressure with breach measures of the same and later months.

    ``pressure`` has one row for each month that counts.  A month without
    breaches has a breach count of 0 and no shares.  Pairs with a NULL side are
    left out; a side that never varies gives NULL.  Once the breaches are counted
    per month, everything has as many rows as there are months.
    """
    monthly = staged.groupBy(month_start("event_date").alias("period_start")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.col("ransomware_flag").cast("double")).alias("ransomware_share"),
        F.avg(F.col("mega_breach").cast("double")).alias("mega_breach_rate"))
    months = materialize(pressure.join(monthly, "period_start", "left"), "pressure-months")
    named = lambda names: F.inline(F.array(*[
        F.struct(F.lit(name).alias("name"), value.cast("double").alias("value")) for name, value in names.items()]))
    causes = months.select("period_start", named({
        "kev_added_count": F.col("kev_added_count"), "avg_cvss_recent": F.col("avg_cvss_recent")}))
    causes = causes.select("period_start", F.col("name").alias("pressure"), F.col("value").alias("x"))
    effects = months.select(F.col("period_start").alias("later"), named({
        "breach_count": F.coalesce("rows", F.lit(0)), "ransomware_share": F.col("ransomware_share"),
        "mega_breach_rate": F.col("mega_breach_rate")})).withColumnsRenamed({"name": "impact", "value": "y"})
    lagged = causes.select("*", F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag"))
    pairs = lagged.join(effects, F.add_months("period_start", F.col("lag")) == F.col("later")).where(
        "x is not null and y is not null")
    found = pairs.groupBy("pressure", "impact", "lag").agg(
        F.count(F.lit(1)).alias("months"), ((F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))).alias("varies"),
        F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")).alias("r"))
    grid = months.sparkSession.range(1).select(
        F.explode(F.array(F.lit("kev_added_count"), F.lit("avg_cvss_recent"))).alias("pressure")).select(
        "pressure", F.explode(F.array(*map(F.lit, ("breach_count", "ransomware_share", "mega_breach_rate")))).alias("impact")
    ).select("pressure", "impact", F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag"))
    bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("r")))
    return grid.join(found, ["pressure", "impact", "lag"], "left").select(
        "pressure", "impact", "lag", F.coalesce("months", F.lit(0)).alias("months"),
        F.when(F.col("varies"), bounded).alias("correlation"))


def pressure_impact_lags(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                         max_lag: int = 12) -> DataFrame:
    """Correlation of vulnerability pressure with breach impact up to ``max_lag`` months later.

    The month of ``as_of`` is incomplete and left out.
    """
    pressure = pressure_table(stage_kev(load(spark, tables_dir, "kev_store"), DEFAULT_NOW),
                              load(spark, tables_dir, "cve_store"), month_spine(spark, as_of))
    complete = pressure.where(F.col("period_start") < F.trunc(F.lit(as_of).cast("date"), "MM"))
    return lagged_correlations(complete, stage_breaches(load(spark, tables_dir, "breach_store"), DEFAULT_NOW), max_lag)


# --- time to exploitation -------------------------------------------------------------------


def exploitation_times(kev_store: DataFrame, cve_store: DataFrame) -> DataFrame:
    """Per vendor, the days from a vulnerability's publication to its first listing as exploited.

    The first date added counts, so a later re-dating doesn't matter; a listing
    before publication gives negative days.  The vendor is that of the current
    catalog row, and NULL is a vendor of its own.
    """
    first = kev_store.groupBy("cve_id").agg(F.min("date_added").alias("first_added"))
    vendor = latest_per_key(kev_store.select("cve_id", "date_added", "vendor_project"), ["cve_id"], ["date_added"])
    published = cve_store.where("published_date is not null").select("cve_id", F.to_date("published_date").alias("published"))
    days = (published.join(first, "cve_id").join(vendor, "cve_id")
            .select("vendor_project", F.datediff("first_added", "published").alias("days")))
    within = lambda most: (F.col("days") <= most).cast("long")
    table = grouped_sums_and_median(days, ["vendor_project"], "days", {
        "listed_early": within(-1), "within_30d": within(30), "within_90d": within(90)}, "median_days")
    return table.select("vendor_project", F.col("_rows").alias("cves"), F.col("median_days").cast("double").alias("median_days"),
                        "listed_early", "within_30d", "within_90d")


def exploitation_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long after publication each vendor's vulnerabilities are listed as exploited."""
    return exploitation_times(load(spark, tables_dir, "kev_store"), load(spark, tables_dir, "cve_store"))
