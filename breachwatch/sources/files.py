"""Reading landed files: portal CSV exports, canonical breach CSV and catalog feed JSON.

The jobs take their landed input as tables: one row per export line, one row
per breach CSV record, one row per catalog entry.  These readers turn files
as they are downloaded into those tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from breachwatch.functions.columns import parse_count, parse_date
from breachwatch.sources.json_arrays import read_array_elements
from breachwatch.sources.tables import materialize

#: Entry of a catalog feed document: every leaf is text, as published.
KEV_ENTRY_SCHEMA = T.StructType([
    T.StructField(name, T.StringType()) for name in (
        "cveID", "vendorProject", "product", "vulnerabilityName", "dateAdded", "shortDescription",
        "requiredAction", "dueDate", "knownRansomwareCampaignUse", "notes")
] + [T.StructField("cwes", T.ArrayType(T.StringType()))])

CANONICAL_REQUIRED = ("event_id", "event_date", "records_affected")
CANONICAL_OPTIONAL = ("organization", "industry", "breach_type", "location", "description", "source_url")


def read_export_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Portal export files as (export_id, line_no, line) rows.

    Files are read in blocks, so several tasks share a large one.  The lines are
    written once when this function is called, each with its place in its block;
    the number of lines in the blocks before it then gives its line number.  The
    export id is the file name without its folder and extension, or what a
    folder named ``export_id=...`` says.  A last newline ends the last line and
    starts no other; an empty file has no rows.
    """
    path = F.col("_metadata.file_path").alias("file")
    placed = materialize(spark.read.text(paths, lineSep="\n").select(
        path, F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place"),
        F.regexp_replace("value", r"\r$", "").alias("line")), "export-lines")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (placed.groupBy("file", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))
              .select("file", "block", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first")).alias("shift")))
    numbered = placed.join(blocks, ["file", "block"]).select("file", (F.col("place") + F.col("shift")).alias("line_no"), "line")
    export_id = F.coalesce(F.nullif(F.regexp_extract("file", r"/export_id=([^/]+)/[^/]+$", 1), F.lit("")),
                           F.regexp_extract("file", r"([^/]+?)(\.[^./]*)?$", 1))
    return numbered.select(export_id.alias("export_id"), "line_no", "line")


def read_breach_csv(spark: SparkSession, paths: str | Sequence[str], loaded_at=None, batch_id: int = 0) -> DataFrame:
    """A canonical breach CSV as typed breach rows.

    All cells are read as text (no type inference); ``event_id``, ``event_date``
    and ``records_affected`` must be present, the optional columns become NULL
    when absent.  Dates and counts follow the lenient rules; blank cells are
    NULL.  ``multiLine`` keeps quoted cells with line breaks whole.  Files read
    together need the same header.  ``file`` is the path of a row's file, split
    at its slashes, which sorts like the files.
    """
    raw = spark.read.csv(paths, header=True, escape='"', multiLine=True, inferSchema=False, enforceSchema=False)
    missing = [c for c in CANONICAL_REQUIRED if c not in raw.columns]
    if missing:
        raise ValueError(f"breach CSV lacks required columns: {', '.join(missing)}")
    optional = [F.col(c) if c in raw.columns else F.lit(None).cast("string").alias(c) for c in CANONICAL_OPTIONAL]
    return raw.select(
        F.col("event_id").cast("string").alias("event_id"), parse_date("event_date").alias("event_date"),
        *optional[:3], parse_count("records_affected").alias("records_affected"), *optional[3:],
        F.lit(loaded_at).cast("timestamp").alias("loaded_at"), F.lit(batch_id).cast("long").alias("batch_id"),
        F.monotonically_increasing_id().alias("line_no"), F.split("_metadata.file_path", "/").alias("file"))


def read_kev_feed(spark: SparkSession, paths: str | Sequence[str], fetched_at=None) -> DataFrame:
    """Catalog feed documents as one row per ``vulnerabilities`` element.

    Each file is one snapshot: ``snapshot_id`` is a hash of its path, ``file``
    the path split at its slashes, and ``entry_no`` the element's position.  A feed without a ``dueDate`` field
    or with an empty array reads as NULL due dates or no rows, never an error.
    Documents are read in blocks, so several tasks share a large one and none holds it whole.
    """
    fetched = F.lit(fetched_at).cast("timestamp")
    entries = read_array_elements(spark, paths, "vulnerabilities", "catalogVersion")
    if fetched_at is None:
        times = spark.read.format("binaryFile").load(paths).select(
            F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_modification_time").alias("modified"))
        entries, fetched = entries.join(times, "file"), F.col("modified")
    return entries.select(
        F.xxhash64("file").alias("snapshot_id"), fetched.alias("fetched_at"), F.col("catalogVersion").alias("catalog_version"),
        F.split("file", "/").alias("file"), F.col("position").alias("entry_no"),
        F.from_json("element", KEV_ENTRY_SCHEMA).alias("v")).select(
        "snapshot_id", "fetched_at", "catalog_version", "file", "entry_no", "v.*")
