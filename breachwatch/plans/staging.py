"""Staging: stored raw tables to cleaned, flagged tables.

* ``stage_breaches`` keeps dated breach events, fills missing labels with
  ``unknown`` and adds the ransomware and mega-breach flags.
* ``stage_kev`` collapses the stored catalog (one row per CVE and date added)
  to the current row of each CVE with a boolean ransomware-use flag.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breachwatch.functions.columns import (MEGA_BREACH_THRESHOLD, TRUTHY_TOKENS, mega_breach,
                                           ransomware_flag, truthy_flag)
from breachwatch.operators.merge import latest_per_key
from breachwatch.session import DEFAULT_NOW
from breachwatch.sources.tables import load, published


def stage_breaches(breaches: DataFrame, now: dt.datetime, threshold: int = MEGA_BREACH_THRESHOLD) -> DataFrame:
    """Dated breach rows with defaults and flags; organization and description are dropped."""
    return (breaches.where(F.col("event_date").isNotNull())
            .select(
                "event_id", "event_date",
                F.coalesce(F.col("industry"), F.lit("unknown")).alias("industry"),
                F.coalesce(F.col("breach_type"), F.lit("unknown")).alias("breach_type"),
                F.col("records_affected").cast("long").alias("records_affected"),
                "location",
                ransomware_flag("breach_type").alias("ransomware_flag"),
                mega_breach("records_affected", threshold).alias("mega_breach"),
                "source_url",
                F.lit(now).cast("timestamp").alias("updated_at")))


def stage_kev(kev_store: DataFrame, now: dt.datetime, tokens=TRUTHY_TOKENS) -> DataFrame:
    """The newest row (greatest ``date_added``) of every CVE, with a boolean flag."""
    latest = latest_per_key(kev_store.select(
        "cve_id", "date_added", "vendor_project", "product", "vulnerability_name", "due_date",
        "known_ransomware_campaign_use", "notes", "source_url"), ["cve_id"], ["date_added"])
    return latest.select(
        "cve_id", "vendor_project", "product", "vulnerability_name", "date_added", "due_date",
        truthy_flag("known_ransomware_campaign_use", tokens).alias("known_ransomware_campaign_use"),
        "notes", "source_url", F.lit(now).cast("timestamp").alias("updated_at"))


def breach_staging(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Staged breach events from the stored breach table."""
    return published(stage_breaches(load(spark, tables_dir, "breach_store"), now or DEFAULT_NOW), "staged_breaches")


def kev_staging(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Current catalog row per CVE from the stored catalog."""
    return published(stage_kev(load(spark, tables_dir, "kev_store"), now or DEFAULT_NOW), "staged_catalog")
