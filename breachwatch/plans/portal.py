"""Converting landed portal exports into canonical breach rows.

A portal export is a CSV file whose header drifts between downloads: names,
order, case and padding change, and columns come and go.  Each export lands
as one row per line (``export_id``, ``line_no``, ``line``).  The conversion

1. resolves which header column plays each canonical role, by needles
   matched as case-insensitive substrings in priority order;
2. gives every record a slug id from the entity name and submission date,
   suffixing every copy of an id that repeats inside the export;
3. drops undated records and emits canonical rows, written as headered CSV;
4. optionally merges them into the stored breach table and refreshes the
   industry metrics.

Header resolution is one aggregation over header lines only; records are
split with a JVM regular expression and joined to their export's column
positions, so no step collects an export into one task.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breachwatch.functions.columns import event_slug, nonblank, parse_count, parse_date
from breachwatch.functions.csvtext import csv_cells
from breachwatch.operators.windows import suffix_duplicates
from breachwatch.plans.ingest import BREACH_COLUMNS, MergeResult, gate_stored_tables, stored_table_rules
from breachwatch.plans.marts import industry_metrics
from breachwatch.plans.staging import stage_breaches
from breachwatch.operators.merge import latest_per_key, merge_into
from breachwatch.session import DEFAULT_NOW, concurrently, job_workspace
from breachwatch.sources.tables import TableStore, load

log = logging.getLogger(__name__)

#: Canonical roles of a portal export: (role, needles in priority order, required).
ROLE_NEEDLES = (
    ("date", ("breach submission date", "submission date", "date"), True),
    ("name", ("name of covered entity", "covered entity"), True),
    ("state", ("state",), False),
    ("affected", ("individuals affected", "affected"), True),
    ("breach_type", ("type of breach", "breach type"), True),
    ("location", ("location of breached information", "location"), False),
)

#: Address of the public breach portal, stored as each converted row's ``source_url``.
PORTAL_URL = "https://ocrportal.hhs.gov/ocr/breach/breach_report.jsf"

#: Every converted portal row belongs to this industry.
PORTAL_INDUSTRY = "healthcare"

#: Failed exports that a report names; the table ``failed_exports`` holds them all.
NAMED_FAILURES = 100

CANONICAL_COLUMNS = ("export_id", "line_no", "event_id", "event_date", "industry", "breach_type",
                     "records_affected", "location", "source_url")


def _needle_rank(header: F.Column, needles) -> F.Column:
    lowered = F.lower(header)
    return F.coalesce(*[F.when(lowered.contains(n), F.lit(i)) for i, n in enumerate(needles)])


def export_roles(lines: DataFrame) -> DataFrame:
    """One row per export: for each role a struct (header, position) or NULL, and ``usable``."""
    headers = (lines.where(F.col("line_no") == 0)
               .select("export_id", F.posexplode(csv_cells("line")).alias("pos", "header")))
    picks = []
    for role, needles, _ in ROLE_NEEDLES:
        rank = _needle_rank(F.col("header"), needles)
        picks.append(F.min(F.when(rank.isNotNull(), F.struct(rank.alias("rank"), F.col("pos").alias("position"),
                                                               F.col("header").alias("header")))).alias(role))
    per_export = headers.groupBy("export_id").agg(*picks)
    required = [F.col(role).isNotNull() for role, _, req in ROLE_NEEDLES if req]
    usable = required[0]
    for cond in required[1:]:
        usable = usable & cond
    return per_export.withColumn("usable", usable)


def header_roles(lines: DataFrame) -> DataFrame:
    """Six rows per export: the header chosen for each role and whether the export is usable."""
    roles = export_roles(lines)
    entries = [F.struct(F.lit(role).alias("role"), F.col(role)["header"].alias("header"),
                        F.col(role)["position"].cast("int").alias("position"),
                        F.lit(req).alias("required"))
               for role, _, req in ROLE_NEEDLES]
    return roles.select("export_id", F.inline(F.array(*entries)), "usable").select(
        "export_id", "role", "header", "position", "required", "usable")


def missing_roles(lines: DataFrame) -> DataFrame:
    """Exports lacking required roles, with the missing role names."""
    roles = export_roles(lines)
    missing = F.array_compact(F.array(*[F.when(F.col(role).isNull(), F.lit(role))
                                        for role, _, req in ROLE_NEEDLES if req]))
    return roles.where(~F.col("usable")).select("export_id", missing.alias("missing_roles"))


def _cell(role: str) -> F.Column:
    return F.get(F.col("_cells"), F.col(role)["position"])


def export_records(lines: DataFrame) -> DataFrame:
    """Records of usable exports with their role cells and slug ids (suffixed when repeated)."""
    roles = export_roles(lines).where(F.col("usable"))
    records = (lines.where((F.col("line_no") > 0) & (F.length("line") > 0))
               .join(roles, "export_id")
               .select("export_id", "line_no",
                       F.col("state").isNotNull().alias("_has_state"),
                       F.col("location").isNotNull().alias("_has_location"),
                       csv_cells("line").alias("_cells"), *[F.col(r) for r, _, _ in ROLE_NEEDLES]))
    cells = records.select("export_id", "line_no", "_has_state", "_has_location",
                           *[_cell(role).alias(f"cell_{role}") for role, _, _ in ROLE_NEEDLES])
    with_ids = cells.withColumn("event_date", parse_date("cell_date")).withColumn(
        "event_id", event_slug("cell_name", "event_date"))
    return suffix_duplicates(with_ids, "event_id", ["export_id"], ["line_no"])


def event_ids(lines: DataFrame) -> DataFrame:
    return export_records(lines).select("export_id", "line_no", "event_id")


def convert_exports(lines: DataFrame, portal_url: str = PORTAL_URL) -> DataFrame:
    """Canonical breach rows of every dated record of the usable exports."""
    recs = export_records(lines).where(F.col("event_date").isNotNull())

    def blank_to_null(c):
        return F.when(nonblank(c), F.col(c))

    location = (F.when(F.col("_has_state"), blank_to_null("cell_state"))
                .when(F.col("_has_location"), blank_to_null("cell_location"))
                .otherwise(F.lit("unknown")))
    return recs.select(
        "export_id", F.col("line_no").cast("long").alias("line_no"), "event_id", "event_date",
        F.lit(PORTAL_INDUSTRY).alias("industry"),
        blank_to_null("cell_breach_type").alias("breach_type"),
        parse_count("cell_affected").alias("records_affected"),
        location.alias("location"),
        F.lit(portal_url).alias("source_url"))


def report_unusable(lines: DataFrame) -> list[tuple[str, list[str]]]:
    """Log and return the first exports that fail for missing required header roles, by id."""
    return name_failures(missing_roles(lines))


def name_failures(failed: DataFrame) -> list[tuple[str, list[str]]]:
    rows = failed.orderBy("export_id").limit(NAMED_FAILURES + 1).collect()
    first = [(r.export_id, list(r.missing_roles)) for r in rows[:NAMED_FAILURES]]
    for export_id, roles in first:
        log.warning("portal export %s lacks required roles: %s", export_id, ", ".join(roles))
    if len(rows) > NAMED_FAILURES:
        log.warning("more than %d portal exports lack required roles", NAMED_FAILURES)
    return first


def run_portal_conversion(store: TableStore, lines: DataFrame, portal_url: str = PORTAL_URL) -> MergeResult:
    """Convert the exports and publish them as a headered CSV folder, and the failed exports as a table."""
    failed, written = concurrently(
        lambda: store.publish(missing_roles(lines), "failed_exports"),
        lambda: store.publish(convert_exports(lines, portal_url), "portal_canonical", fmt="csv"))
    report = {"failed_exports": name_failures(failed), "failed": int(failed.count()), "written": int(written.count())}
    log.info("portal conversion wrote %d rows; %d exports failed", report["written"], report["failed"])
    return MergeResult(written, report)


def merge_converted(stored: DataFrame, converted: DataFrame, now: dt.datetime) -> DataFrame:
    """Merge canonical rows into the breach table; the greatest (export_id, line_no) wins."""
    rows = converted.select("event_id", "export_id", "line_no", "event_date",
                            F.lit(None).cast("string").alias("organization"), "industry", "breach_type",
                            "records_affected", "location",
                            F.lit(None).cast("string").alias("description"), "source_url")
    winners = latest_per_key(rows, ["event_id"], ["export_id", "line_no"]).drop("export_id", "line_no")
    return merge_into(stored.select(*BREACH_COLUMNS), winners, ["event_id"], keep_from_target=["ingested_at"],
                      insert_values={"ingested_at": F.lit(now).cast("timestamp")}).select(*BREACH_COLUMNS)


def run_portal_to_metrics(store: TableStore, lines: DataFrame, stored: DataFrame, now: dt.datetime,
                          portal_url: str = PORTAL_URL) -> DataFrame:
    """Convert, merge, stage and aggregate; each step is published before the next."""
    converted = run_portal_conversion(store, lines, portal_url).table
    gate_stored_tables(stored_table_rules(stored, "breach_store"))
    merged = store.publish(merge_converted(stored, converted, now), "breach_store")
    staged = store.publish(stage_breaches(merged, now), "breach_staging")
    return store.publish(industry_metrics(staged), "industry_time_metrics")


# --- queries over the landed tables ----------------------------------------------------------


def portal_header_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which header column plays each canonical role, per export."""
    return header_roles(load(spark, tables_dir, "portal_lines"))


def portal_event_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slug event ids of the records of usable exports."""
    return event_ids(load(spark, tables_dir, "portal_lines"))


def portal_conversion(spark: SparkSession, tables_dir: str, portal_url: str = PORTAL_URL,
                      workspace: str | None = None) -> DataFrame:
    """Canonical breach rows of the landed exports, written as headered CSV."""
    store = TableStore(spark, workspace or job_workspace(spark, "portal_conversion"))
    return run_portal_conversion(store, load(spark, tables_dir, "portal_lines"), portal_url).table


def portal_to_metrics(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None,
                      portal_url: str = PORTAL_URL, workspace: str | None = None) -> DataFrame:
    """Industry metrics refreshed from the landed exports merged into the breach table."""
    store = TableStore(spark, workspace or job_workspace(spark, "portal_to_metrics"))
    return run_portal_to_metrics(store, load(spark, tables_dir, "portal_lines"),
                                 load(spark, tables_dir, "breach_store"), now or DEFAULT_NOW, portal_url)
