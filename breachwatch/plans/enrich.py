"""Severity enrichment of catalog CVEs from a log of lookup responses.

The lookups themselves happen outside Spark; what lands is a log with one
row per attempt (CVE, attempt number, HTTP status, body).  The jobs here
triage that log, parse the usable responses, pair them with the worklist of
catalog CVEs and merge the parsed rows into the stored enrichment table.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from breachwatch.functions.columns import month_start
from breachwatch.functions.nvd import (
    is_json, object_member_count, parse_response, primary_cwe, scored_by_v2, select_cvss)
from breachwatch.operators.merge import latest_per_key, merge_into
from breachwatch.operators.windows import top_k
from breachwatch.plans.ingest import MergeResult, gate_stored_tables, stored_table_rules
from breachwatch.session import DEFAULT_NOW, concurrently, job_workspace
from breachwatch.sources.tables import TableStore, load

log = logging.getLogger(__name__)

#: Statuses worth another attempt (rate limiting and transient server errors).
RETRY_STATUSES = (429, 500, 502, 503, 504)
#: Attempt number at which a retryable lookup counts as failed.
MAX_ATTEMPTS = 5
#: Catalog ids that the scheduled lookup run takes at a time; the transforms themselves have no limit.
WORKLIST_LIMIT = 2000

CVE_COLUMNS = ("cve_id", "published_date", "last_modified", "cvss_base_score", "cvss_severity",
               "attack_vector", "cwe_id", "updated_at")


def worklist(kev_store: DataFrame, limit: int | None = None) -> DataFrame:
    """The ``limit`` smallest staged CVE ids in binary order, ranked from 1.

    Ids are taken whether or not they are already enriched.  Without a
    ``limit`` all are listed.
    """
    ids = kev_store.select("cve_id").distinct()
    return top_k(ids, limit, [F.asc("cve_id")]).select("cve_id", "rank")


def response_label(status: F.Column, attempt: F.Column, body: F.Column) -> F.Column:
    """ok / retry / failed / skip for one logged attempt."""
    retryable = status.isNull() | status.isin(list(RETRY_STATUSES))
    return (F.when(retryable, F.when(attempt >= MAX_ATTEMPTS, F.lit("failed")).otherwise(F.lit("retry")))
            .when(status >= 400, F.lit("skip"))
            .when(is_json(body) & F.coalesce(object_member_count(body) >= 1, F.lit(False)), F.lit("ok"))
            .otherwise(F.lit("skip")))


def last_attempts(responses: DataFrame) -> DataFrame:
    """Per requested CVE: its last logged attempt (whole row), labelled, with the attempt count."""
    distinct = responses.dropDuplicates(["cve_id", "attempt"])
    last = latest_per_key(distinct.select("cve_id", "attempt", "status", "body"), ["cve_id"], ["attempt"])
    attempts = distinct.groupBy("cve_id").agg(F.count(F.lit(1)).alias("attempts"))
    return (last.join(attempts, "cve_id")
            .withColumn("outcome", response_label(F.col("status"), F.col("attempt"), F.col("body"))))


def triage(responses: DataFrame) -> DataFrame:
    """Outcome of every requested CVE's last attempt."""
    return last_attempts(responses).select(
        "cve_id", "attempts", F.col("attempt").cast("int").alias("last_attempt"),
        F.col("status").cast("int").alias("last_status"), "outcome")


def _dated_time(text: F.Column) -> F.Column:
    """A time that names its day; a bare time of day is unreadable, not today's."""
    return F.when(text.rlike(r"^\s*\d{4}-\d{2}-\d{2}"), F.try_to_timestamp(text))


def parse_bodies(last: DataFrame, with_family: bool = False) -> DataFrame:
    """Parsed severity rows from the ok last attempts with a non-empty ``vulnerabilities``.

    ``with_family`` adds ``cvss_family``, the scale of the chosen score: ``v2`` or ``v3``.
    """
    doc = parse_response("body")
    ok = last.where(F.col("outcome") == "ok").select("cve_id", doc["vulnerabilities"].alias("_v"))
    cve = F.get(F.col("_v"), 0)["cve"]
    score, severity, vector = select_cvss(cve["metrics"])
    return (ok.where(F.size("_v") > 0)
            .select("cve_id",
                    _dated_time(cve["published"]).alias("published_date"),
                    _dated_time(cve["lastModified"]).alias("last_modified"),
                    score.cast("double").alias("cvss_base_score"),
                    severity.alias("cvss_severity"),
                    vector.alias("attack_vector"),
                    primary_cwe(cve["weaknesses"]).alias("cwe_id"),
                    F.when(scored_by_v2(cve["metrics"]), "v2").otherwise("v3").alias("cvss_family"))
            .select(*CVE_COLUMNS[:-1], *["cvss_family"] * with_family))


def severity_scales(responses: DataFrame) -> DataFrame:
    """Scored CVEs per publication month and scale of their score, with the share and mean of each."""
    scored = parse_bodies(last_attempts(responses), with_family=True).where(
        F.col("published_date").isNotNull() & F.col("cvss_base_score").isNotNull())
    groups = (scored.groupBy(month_start("published_date").alias("period_start"), F.col("cvss_family").alias("family"))
              .agg(F.count(F.lit(1)).alias("cves"), F.avg("cvss_base_score").alias("avg_score")))
    share = F.col("cves") / F.sum("cves").over(Window.partitionBy("period_start"))
    return groups.select("period_start", "family", "cves", share.alias("share"), "avg_score")


def malformed_bodies(responses: DataFrame) -> DataFrame:
    """Successful-status responses whose body gives no usable document, per reason."""
    rows = responses.dropDuplicates(["cve_id", "attempt"]).where(F.col("status") < 400)
    body = F.col("body")
    vulns = parse_response(body)["vulnerabilities"]
    reason = (F.when(body.isNull(), F.lit("null_body"))
              .when(F.regexp_replace(body, r"(?U)\s", "") == "", F.lit("empty_body"))
              .when(~is_json(body), F.lit("malformed"))
              .when(F.coalesce(object_member_count(body), F.lit(0)) == 0, F.lit("empty_object"))
              .when(F.coalesce(F.size(vulns), F.lit(-1)) <= 0, F.lit("no_vulnerabilities")))
    return (rows.select(reason.alias("reason")).where(F.col("reason").isNotNull())
            .groupBy("reason").agg(F.count(F.lit(1)).alias("responses")))


def merge_enrichment(stored: DataFrame, parsed: DataFrame, now: dt.datetime) -> DataFrame:
    """Parsed rows replace all six data columns; ``updated_at`` is kept, ``now`` for new ids."""
    return merge_into(stored.select(*CVE_COLUMNS), parsed, ["cve_id"], keep_from_target=["updated_at"],
                      insert_values={"updated_at": F.lit(now).cast("timestamp")}).select(*CVE_COLUMNS)


def enrichment_updates(kev_store: DataFrame, responses: DataFrame, limit: int | None) -> DataFrame:
    """Parsed rows of worklist CVEs only."""
    parsed = parse_bodies(last_attempts(responses))
    return parsed.join(worklist(kev_store, limit).select("cve_id"), "cve_id", "left_semi")


def run_cve_enrichment(store: TableStore, kev_store: DataFrame, responses: DataFrame, stored: DataFrame,
                       now: dt.datetime, limit: int | None = None) -> MergeResult:
    """Triage, parse and merge the response log; publish the enrichment table."""
    _, unusable = concurrently(
        lambda: gate_stored_tables(stored_table_rules(stored, "cve_store")),
        lambda: malformed_bodies(responses).agg(F.sum("responses")).first()[0] or 0)
    updates = store.publish(enrichment_updates(kev_store, responses, limit), "cve_updates")
    table = store.publish(merge_enrichment(stored, updates, now), "cve_store")
    report = {"merged": int(updates.count()), "unusable_ok_bodies": int(unusable)}
    log.info("enrichment: %s", report)
    return MergeResult(table, report)


# --- queries over the stored tables ----------------------------------------------------------


def enrichment_worklist(spark: SparkSession, tables_dir: str, limit: int | None = WORKLIST_LIMIT) -> DataFrame:
    """CVE ids due for a severity lookup."""
    return worklist(load(spark, tables_dir, "kev_store"), limit)


def nvd_response_triage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of the last logged lookup of every requested CVE."""
    return triage(load(spark, tables_dir, "nvd_responses"))


def nvd_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed severity rows of the usable lookup responses."""
    return parse_bodies(last_attempts(load(spark, tables_dir, "nvd_responses")))


def nvd_malformed_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of successful-status responses with unusable bodies."""
    return malformed_bodies(load(spark, tables_dir, "nvd_responses"))


def cve_enrichment(spark: SparkSession, tables_dir: str, limit: int | None = WORKLIST_LIMIT,
                   now: dt.datetime | None = None, workspace: str | None = None) -> DataFrame:
    """The stored enrichment table after merging the parsed worklist responses."""
    store = TableStore(spark, workspace or job_workspace(spark, "cve_enrichment"))
    return run_cve_enrichment(store, load(spark, tables_dir, "kev_store"),
                              load(spark, tables_dir, "nvd_responses"), load(spark, tables_dir, "cve_store"),
                              now or DEFAULT_NOW, limit).table


def retry_list(kev_store: DataFrame, responses: DataFrame, limit: int | None = None) -> DataFrame:
    """Worklist ids still needing a lookup: retry, failed or never logged."""
    outcomes = triage(responses).select("cve_id", "outcome", "last_attempt")
    rows = worklist(kev_store, limit).select("cve_id").join(outcomes, "cve_id", "left")
    return (rows.where(F.col("outcome").isNull() | F.col("outcome").isin("retry", "failed"))
            .select("cve_id", F.coalesce(F.col("outcome"), F.lit("missing")).alias("reason"),
                    "last_attempt"))


def enrichment_retry_list(spark: SparkSession, tables_dir: str, limit: int | None = WORKLIST_LIMIT) -> DataFrame:
    """Worklist CVEs that still need a lookup, and why."""
    return retry_list(load(spark, tables_dir, "kev_store"), load(spark, tables_dir, "nvd_responses"), limit)


def severity_scale_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each month's mean severity mixes the v2 and v3 scales."""
    return severity_scales(load(spark, tables_dir, "nvd_responses"))
