"""Data-quality reports over the stored and landed breach tables.

* ``label_variants`` finds industry and breach-type texts that are the same
  label written differently - case, padding, inner spacing, look-alike letters
  from other scripts, invisible characters.  The marts group labels by exact
  text, so each extra variant splits a group; this report lists them so the
  labels can be cleaned at the source.
* ``batch_lag`` measures, per landed breach batch, how old the events are when
  they arrive: late rows decide how far back the monthly marts must be rebuilt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breachwatch.functions.columns import parse_date
from breachwatch.operators.joins import join_keys
from breachwatch.operators.median import grouped_median, round_half_away
from breachwatch.sources.tables import load

#: Cyrillic and Greek letters that look like Latin ones, and the Latin letters they imitate (same order).
LOOKALIKE_FROM = "аеорсухіѕјԁӏАВЕКМНОРСТХІЅЈαονΑΒΕΗΙΚΜΝΟΡΤΧΥΖ"
LOOKALIKE_TO = "aeopcyxisjdlABEKMHOPCTXISJaovABEHIKMNOPTXYZ"
#: Invisible characters removed before comparing: soft hyphen, zero-width space,
#: zero-width non-joiner, zero-width joiner, word joiner, byte-order mark.
INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
#: Days after which a batch row counts as late.
LATE_DAYS = 365


def label_key(c: F.Column) -> F.Column:
    """Comparison key of a label: look-alikes mapped, invisibles dropped, spacing and case folded."""
    mapped = F.translate(c, LOOKALIKE_FROM + INVISIBLE, LOOKALIKE_TO)
    return F.lower(F.regexp_replace(F.regexp_replace(mapped, r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " "))


def label_variants(breaches: DataFrame) -> DataFrame:
    """Labels written in two or more ways: one row per (label, key, variant) with its row count."""
    labels = breaches.select(F.explode(F.array(
        F.struct(F.lit("industry").alias("label"), F.col("industry").alias("variant")),
        F.struct(F.lit("breach_type").alias("label"), F.col("breach_type").alias("variant")))).alias("x"))
    per_variant = (labels.where(F.col("x.variant").isNotNull())
                   .groupBy(F.col("x.label").alias("label"), F.col("x.variant").alias("variant"))
                   .agg(F.count(F.lit(1)).alias("rows"))
                   .withColumn("canonical", label_key(F.col("variant"))))
    families = (per_variant.groupBy("label", "canonical")
                .agg(F.count(F.lit(1)).alias("variants"), F.sum("rows").alias("family_rows"))
                .where(F.col("variants") >= 2))
    return (per_variant.join(families, ["label", "canonical"])
            .select("label", "canonical", "variant", "rows", "variants", "family_rows"))


def batch_lag(batches: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """Per batch: dated rows, exact median and greatest lag in days, late and future-dated rows.

    Lag is the load date minus the event date (UTC).  Exact repeated rows
    count once.
    """
    rows = (batches.dropDuplicates(["batch_id", "line_no"])
            .select("batch_id", F.datediff(F.to_date("loaded_at"), parse_date("event_date")).alias("lag")))
    stats = rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count("lag").alias("dated_rows"),
        F.max("lag").cast("long").alias("max_lag_days"),
        F.count_if(F.col("lag") > late_days).alias("late_rows"),
        F.count_if(F.col("lag") < 0).alias("future_rows"))
    medians = grouped_median(rows, ["batch_id"], "lag", "_median")
    return (join_keys(stats, medians, ["batch_id"], "left")
            .select("batch_id", "rows", "dated_rows", round_half_away(F.col("_median")).alias("median_lag_days"),
                    "max_lag_days", "late_rows", "future_rows"))


def industry_label_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Industry and breach-type labels stored in more than one spelling."""
    return label_variants(load(spark, tables_dir, "breach_store"))


def breach_batch_lag(spark: SparkSession, tables_dir: str, late_days: int = LATE_DAYS) -> DataFrame:
    """How old the events of each landed breach batch are when they arrive."""
    return batch_lag(load(spark, tables_dir, "breach_batches"), late_days)


def industry_family_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly breach metrics per industry family: labels that differ only in spelling are one group.

    The same measures as the industry metrics, grouped by the comparison key
    of :func:`label_key` (``unknown`` for missing industries), so spelling
    variants no longer split a month's counts and medians.
    """
    from breachwatch.plans.marts import monthly_breach_metrics
    from breachwatch.plans.staging import stage_breaches
    from breachwatch.session import DEFAULT_NOW

    staged = stage_breaches(load(spark, tables_dir, "breach_store"), DEFAULT_NOW)
    families = staged.withColumn("industry_family", label_key(F.col("industry")))
    return monthly_breach_metrics(families, "industry_family")
