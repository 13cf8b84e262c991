"""Session settings and the shared working folder."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession

#: Reporting date the marts use when a caller does not pass ``as_of``.
DEFAULT_AS_OF = dt.date(2026, 12, 15)

#: Audit time stamped on rebuilt tables when a caller does not pass ``now``:
#: midnight UTC of the default reporting date, so reruns are reproducible.
DEFAULT_NOW = dt.datetime(2026, 12, 15, tzinfo=dt.timezone.utc)

#: Settings every job relies on: UTC timestamps, ANSI SQL, adaptive execution
#: (runtime broadcast choice, partition coalescing and skew-join splitting).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "breachwatch",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    The master and the number of shuffle partitions are those of
    ``spark-submit`` and the cluster's defaults unless given here.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their versioned tables, model artifacts and streaming progress
    below it, so a lost executor or a restarted driver finds them again.  The
    setting must come from the cluster; this function never invents a local
    folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(or call sparkContext.setCheckpointDir) before running jobs")
    return root.rstrip("/")


def job_workspace(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one job's published tables under the checkpoint root."""
    run = run_id or uuid.uuid4().hex[:12]
    return f"{checkpoint_root(spark)}/breachwatch/{job}/{run}"


def concurrently(*jobs):
    """Run independent Spark actions from threads and return their results in order.

    Spark schedules jobs submitted from different threads side by side, so
    small independent actions (checks, counts, writes of unrelated tables)
    overlap instead of queueing behind one another.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, len(jobs))) as pool:
        futures = [pool.submit(job) for job in jobs]
        return [f.result() for f in futures]
