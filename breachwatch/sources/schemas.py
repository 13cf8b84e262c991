"""Declared schemas of the stored and derived tables, and conforming a frame to one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, D, TS, L, DB, B = T.StringType(), T.DateType(), T.TimestampType(), T.LongType(), T.DoubleType(), T.BooleanType()


def _schema(*fields):
    return T.StructType([T.StructField(n, t) for n, t in fields])


TABLES = {
    "breach_store": _schema(("event_id", S), ("event_date", D), ("organization", S), ("industry", S),
                            ("breach_type", S), ("records_affected", L), ("location", S), ("description", S),
                            ("source_url", S), ("ingested_at", TS)),
    "kev_store": _schema(("cve_id", S), ("date_added", D), ("vendor_project", S), ("product", S),
                         ("vulnerability_name", S), ("short_description", S), ("required_action", S),
                         ("due_date", D), ("known_ransomware_campaign_use", S), ("notes", S), ("source_url", S),
                         ("ingested_at", TS)),
    "cve_store": _schema(("cve_id", S), ("published_date", TS), ("last_modified", TS), ("cvss_base_score", DB),
                         ("cvss_severity", S), ("attack_vector", S), ("cwe_id", S), ("updated_at", TS)),
    "kev_staging": _schema(("cve_id", S), ("vendor_project", S), ("product", S), ("vulnerability_name", S),
                           ("date_added", D), ("due_date", D), ("known_ransomware_campaign_use", B), ("notes", S),
                           ("source_url", S), ("updated_at", TS)),
    "breach_staging": _schema(("event_id", S), ("event_date", D), ("industry", S), ("breach_type", S),
                              ("records_affected", L), ("location", S), ("ransomware_flag", B), ("mega_breach", B),
                              ("source_url", S), ("updated_at", TS)),
    "industry_time_metrics": _schema(("period_start", D), ("industry", S), ("breach_count", L),
                                     ("ransomware_count", L), ("ransomware_share", DB), ("median_records", L),
                                     ("mega_breach_rate", DB)),
    "kev_pressure": _schema(("period_start", D), ("kev_added_count", L), ("kev_added_30d", L),
                            ("avg_cvss_recent", DB)),
    "training_set": _schema(("event_id", S), ("event_date", D), ("industry", S), ("breach_type", S),
                            ("ransomware_flag", B), ("kev_added_30d", L), ("kev_added_90d", L),
                            ("avg_cvss_recent", DB), ("target_high_impact", B)),
}

#: Column defaults applied when a frame lacks the column: flags default to false,
#: audit columns to the job's ``now``.
FLAG_DEFAULTS = ("ransomware_flag", "mega_breach")
AUDIT_COLUMNS = ("ingested_at", "updated_at")


def conform(df: DataFrame, table: str, now: dt.datetime) -> DataFrame:
    """``df`` cast to ``table``'s declared schema, in its column order.

    Absent columns take their default (false flags, ``now`` for audit
    columns, NULL otherwise); extra columns are dropped.
    """
    out = []
    for field in TABLES[table].fields:
        if field.name in df.columns:
            out.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in FLAG_DEFAULTS:
            out.append(F.lit(False).alias(field.name))
        elif field.name in AUDIT_COLUMNS:
            out.append(F.lit(now).cast(field.dataType).alias(field.name))
        else:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*out)
