"""Converting portal exports as their files land.

Duplicate suffixes depend on the whole export, so an export is converted only
when its file has landed whole: the landing folder receives one file per
export (or several whole exports per file), and each micro-batch converts the
exports it contains.  Each attempt at a micro-batch appends its rows as CSV
under its own ``landing=`` partition, never rewrites earlier ones, and then
records which exports it delivered.  Readers keep, per export, only the rows of
its newest recorded delivery.  So an export delivered again replaces its
earlier rows, even when the new file has no usable ones, and rows of an attempt
that was cut short are never read.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from breachwatch.plans.portal import CANONICAL_COLUMNS, PORTAL_URL, convert_exports, report_unusable
from breachwatch.streaming.merges import run_file_stream

log = logging.getLogger(__name__)

CANONICAL_SCHEMA = T.StructType([
    T.StructField("export_id", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("event_id", T.StringType()), T.StructField("event_date", T.DateType()),
    T.StructField("industry", T.StringType()), T.StructField("breach_type", T.StringType()),
    T.StructField("records_affected", T.LongType()), T.StructField("location", T.StringType()),
    T.StructField("source_url", T.StringType()), T.StructField("landing", T.StringType()),
])


def read_canonical(spark: SparkSession, folder: str) -> DataFrame:
    """The canonical rows of :func:`stream_portal_exports`: those of each export's newest delivery."""
    rows = spark.read.csv(f"{folder}/rows", schema=CANONICAL_SCHEMA, header=True, escape='"', multiLine=True)
    newest = (spark.read.schema("export_id string, landing string").parquet(f"{folder}/deliveries")
              .groupBy("export_id").agg(F.max("landing").alias("landing")))
    return rows.join(newest, ["export_id", "landing"], "left_semi").select(*CANONICAL_COLUMNS)


def stream_portal_exports(spark: SparkSession, landing: str, schema: T.StructType, folder: str,
                          checkpoint: str, portal_url: str = PORTAL_URL) -> DataFrame:
    """Convert every landed export into canonical CSV rows below ``folder``; returns the current rows."""

    def handle(batch: DataFrame, epoch: int) -> None:
        report_unusable(batch)
        # Micro-batches run one after another, so their start times order the deliveries of all runs.
        attempt = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S.%f}-{epoch}"
        rows = convert_exports(batch, portal_url).withColumn("landing", F.lit(attempt))
        rows.write.mode("append").partitionBy("landing").csv(
            f"{folder}/rows", header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        (batch.select("export_id").distinct().withColumn("landing", F.lit(attempt))
         .write.mode("append").parquet(f"{folder}/deliveries"))
        log.info("portal stream epoch %d is converted", epoch)

    run_file_stream(spark, landing, schema, checkpoint, handle)
    return read_canonical(spark, folder)
