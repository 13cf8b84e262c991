"""Checks before a load: which published metrics it would change, and which disclosures are known already."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from breachwatch.functions.columns import month_start, name_key
from breachwatch.plans.ingest import keyed_batch_rows, merge_breaches
from breachwatch.plans.marts import industry_metrics
from breachwatch.plans.portal import export_records
from breachwatch.plans.staging import stage_breaches
from breachwatch.session import DEFAULT_NOW
from breachwatch.sources.tables import load, materialize

# --- restated metrics -----------------------------------------------------------------------

MEASURES = ("breach_count", "ransomware_share", "median_records", "mega_breach_rate")


def restated_metrics(stored: DataFrame, batches: DataFrame) -> DataFrame:
    """The monthly industry metrics that differ once ``batches`` are merged into ``stored``.

    Only months of industries that hold a landed event before or after the merge
    can change, so the metrics are computed for those alone.  Nothing is
    published: the stored breaches and the metrics stay as they are.
    """
    keys = ["period_start", "industry"]
    landed = keyed_batch_rows(batches).select("event_id").distinct()
    sides = [materialize(stage_breaches(rows, DEFAULT_NOW).withColumn("period_start", month_start("event_date")), name)
             for rows, name in ((stored, "breaches-before"), (merge_breaches(stored, batches), "breaches-after"))]
    touched = materialize(sides[0].unionByName(sides[1]).join(landed, "event_id", "left_semi").select(*keys).distinct(),
                          "touched-months")
    before, after = [industry_metrics(rows.join(touched, keys, "left_semi")).select(
        *keys, *[F.col(m).alias(f"{m}_{name}") for m in MEASURES]) for rows, name in zip(sides, ("before", "after"))]
    differs = F.lit(False)
    for m in MEASURES:
        differs = differs | ~F.col(f"{m}_before").eqNullSafe(F.col(f"{m}_after"))
    change = (F.when(F.col("breach_count_before").isNull(), "new")
              .when(F.col("breach_count_after").isNull(), "gone").otherwise("revised"))
    return before.join(after, keys, "full").where(differs).select(
        *keys, change.alias("change"), *[f"{m}_{side}" for m in MEASURES for side in ("before", "after")])


def metrics_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the landed breach batches would change in the published industry metrics."""
    return restated_metrics(load(spark, tables_dir, "breach_store"), load(spark, tables_dir, "breach_batches"))


# --- disclosures that are stored already ----------------------------------------------------


def stored_days(stored: DataFrame) -> DataFrame:
    """Per ``name`` and ``day``, the stored breaches and the two smallest of their event ids."""
    rows = stored.select(name_key("organization").alias("name"), F.col("event_date").alias("day"), "event_id").where(
        "name is not null and day is not null")
    days = rows.groupBy("name", "day").agg(F.count(F.lit(1)).alias("rows"), F.min("event_id").alias("first_id"))
    second = (rows.join(days.select("name", "day", "first_id"), ["name", "day"]).where("event_id > first_id")
              .groupBy("name", "day").agg(F.min("event_id").alias("second_id")))
    return days.join(second, ["name", "day"], "left")


def stored_candidates(records: DataFrame, stored: DataFrame) -> DataFrame:
    """``records`` with the number of stored breaches of the same name and the nearest of them in time.

    ``records`` has ``event_id``, ``event_date`` and ``name`` (a name key).  A stored
    breach with the record's own event id is no candidate.  As event ids are
    unique in ``stored``, one of the two nearest days on either side always holds
    the nearest candidate.  Both sides are reduced to days first: a window
    holds the days of one name, however many breaches or records it has.
    """
    day = F.struct("day", "first_id", "second_id")
    order = Window.partitionBy("name").orderBy("day")
    stored_dates = stored_days(stored).select("name", "day", "rows", F.array(
        day, F.lag(day).over(order)).alias("upto"), F.array(day, F.lead(day).over(order)).alias("after"))
    asked = records.where("name is not null").select("name", F.col("event_date").alias("day")).distinct()
    nearest = stored_dates.join(asked.withColumn("asked", F.lit(True)), ["name", "day"], "full").select(
        "name", "day", "asked", F.sum("rows").over(Window.partitionBy("name")).alias("rows"),
        F.last("upto", True).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("upto"),
        F.first("after", True).over(order.rowsBetween(1, Window.unboundedFollowing)).alias("after"),
    ).where("asked").select("name", F.col("day").alias("event_date"), "rows", F.array_compact(F.concat(
        F.coalesce("upto", F.array()), F.coalesce("after", F.array()))).alias("days"))
    own = stored.where("event_date is not null").select("event_id", name_key("organization").alias("name"),
                                                        F.lit(1).alias("own")).where("name is not null")
    found = records.join(nearest, ["name", "event_date"], "left").join(own, ["event_id", "name"], "left")
    # The smallest id other than the record's own; a day that holds no other drops out.
    other = lambda d: F.when(d["first_id"] != F.col("event_id"), d["first_id"]).otherwise(d["second_id"])
    options = F.filter(F.transform("days", lambda d: F.struct(
        F.abs(F.datediff("event_date", d["day"])).alias("apart"), d["day"].alias("day"), other(d).alias("id"))),
        lambda o: o["id"].isNotNull())
    best = F.array_min(options)
    return found.select(
        *records.columns, (F.coalesce("rows", F.lit(0)) - F.coalesce("own", F.lit(0))).cast("long").alias("candidates"),
        best["id"].alias("nearest_event_id"), F.datediff("event_date", best["day"]).alias("days_apart"))


def portal_store_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Portal disclosures that the breach table may already hold under another id."""
    records = export_records(load(spark, tables_dir, "portal_lines")).where("event_date is not null").select(
        "export_id", F.col("line_no").cast("long").alias("line_no"), "event_id", "event_date",
        name_key("cell_name").alias("name"))
    return stored_candidates(records, load(spark, tables_dir, "breach_store")).drop("name")
