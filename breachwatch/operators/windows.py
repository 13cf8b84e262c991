"""Month spines, forward window counts and duplicate suffixes."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def month_spine(spark: SparkSession, as_of: dt.date, months: int = 36) -> DataFrame:
    """First days of the ``months + 1`` months ending with ``as_of``'s month.

    Built by ``sequence`` from two literals, so it is a one-partition local
    relation of fixed size (37 rows by default) whatever the data size.
    """
    end = F.trunc(F.lit(as_of).cast("date"), "MM")
    start = F.add_months(end, -months)
    return spark.range(1).select(
        F.explode(F.sequence(start, end, F.expr("interval 1 month"))).alias("period_start"))


def forward_window_counts(daily: DataFrame, spine: DataFrame, horizons: dict[str, int],
                          date_col: str = "day", count_col: str = "n") -> DataFrame:
    """For each spine month ``m``: sum of ``count_col`` with ``m <= day < m + h``.

    ``daily`` is a per-day count table (at most one row per calendar day, so it
    is bounded by the date range, not by the data), and the spine has a fixed
    number of months.  Each day is matched to the spine months whose longest
    window can reach it by an equi-join on month: the candidate months for a day
    are the months from ``day - max(h) + 1`` back, enumerated with
    ``sequence``, so no range or cross join is needed.  Empty windows give 0.
    """
    longest = max(horizons.values())
    months_back = longest // 28 + 1
    day = F.col(date_col)
    cand = daily.select(
        day, F.col(count_col),
        F.explode(F.sequence(F.add_months(F.trunc(day, "MM"), -months_back), F.trunc(day, "MM"),
                             F.expr("interval 1 month"))).alias("period_start"))
    sums = [F.sum(F.when((day >= F.col("period_start")) &
                         (day < F.date_add(F.col("period_start"), h)), F.col(count_col))
                  .otherwise(F.lit(0))).alias(name)
            for name, h in horizons.items()]
    per_month = cand.groupBy("period_start").agg(*sums)
    return (spine.join(per_month, "period_start", "left")
            .select("period_start", *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n)
                                      for n in horizons]))


def suffix_duplicates(df: DataFrame, id_col: str, scope: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Suffix every copy of an id that repeats within ``scope``.

    Copies get ``-dup1``, ``-dup2``, ... in ``order``; unique ids stay as
    they are and no row is dropped.  The rows are numbered by
    :func:`grouped_rank`, which spreads an id with many copies over many tasks.
    """
    numbered = grouped_rank(df, [*scope, id_col], [F.col(c) for c in order], "_dup", "_copies")
    suffixed = F.concat(F.col(id_col), F.lit("-dup"), F.col("_dup").cast("string"))
    return numbered.withColumn(id_col, F.when(F.col("_copies") > 1, suffixed).otherwise(F.col(id_col))).select(*df.columns)


def grouped_rank(df: DataFrame, groups: Sequence[str], order: Sequence[Column], rank_col: str = "rank",
                 size_col: str | None = None) -> DataFrame:
    """1-based position of each row within its group, in ``order``, without a per-group window.

    ``size_col`` names a further column for the number of rows in the group.

    The rows are range-partitioned on (group, order), so a large group spans
    many partitions and is sorted by many tasks.  A row's position inside its
    partition comes from ``monotonically_increasing_id``; its group's rows in
    earlier partitions are counted from a table with one row per
    (group, partition) - bounded by the partitions a group spans, not by its
    size.  The sorted rows are written once so both passes see the same
    partitions.
    """
    from breachwatch.sources.tables import materialize

    groups = list(groups)
    sorted_df = materialize(df.repartitionByRange(*[F.col(g) for g in groups], *order)
                            .sortWithinPartitions(*[F.col(g) for g in groups], *order)
                            .withColumn("_pid", F.spark_partition_id())
                            .withColumn("_mid", F.monotonically_increasing_id()), "grouped-rank")
    pieces = sorted_df.groupBy(*groups, "_pid").agg(F.count(F.lit(1)).alias("_size"), F.min("_mid").alias("_first"))
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    total = [F.sum("_size").over(Window.partitionBy(*groups)).alias(size_col)] if size_col else []
    offsets = pieces.select(*groups, "_pid", "_first",
                            F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"), *total)
    from breachwatch.operators.joins import join_keys

    ranked = join_keys(sorted_df, offsets, [*groups, "_pid"])
    return (ranked.withColumn(rank_col, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("long"))
            .drop("_pid", "_mid", "_first", "_offset"))


def top_k(df: DataFrame, k: int | None, order: Sequence[Column], rank_col: str | None = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (``None`` keeps all), with a 1-based rank.

    ``orderBy().limit()`` plans as ``TakeOrderedAndProject``: every task keeps
    only its own best ``k`` rows, so a small ``k`` never moves the data
    through one task.  The rank is numbered over those ``k`` rows only.
    """
    head = df.orderBy(*order)
    if k is None:
        return head if rank_col is None else global_rank(df, order, rank_col)
    head = head.limit(int(k))
    if rank_col is None:
        return head
    w = Window.orderBy(*order)
    return head.withColumn(rank_col, F.row_number().over(w).cast("int"))


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """1-based position of every row in ``order`` without a one-partition window.

    The frame is range-partitioned and sorted, so partition ``p`` holds a
    contiguous slice of the order.  Each row's position inside its partition
    comes from ``monotonically_increasing_id`` (partition id in the upper
    bits, row index in the lower 33), and the partition's offset is the
    running total of the smaller partitions' sizes - a table with one row per
    partition.  The sorted frame is written once first so both passes see the
    same partitions.
    """
    from breachwatch.sources.tables import materialize

    sorted_df = materialize(df.orderBy(*order)
                            .withColumn("_pid", F.spark_partition_id())
                            .withColumn("_mid", F.monotonically_increasing_id()), "ranked")
    sizes = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_size").over(w), F.lit(0)).alias("_offset"))
    position = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (sorted_df.join(F.broadcast(offsets), "_pid")
            .withColumn(rank_col, (F.col("_offset") + position + 1).cast("int"))
            .drop("_pid", "_mid", "_offset")
            .orderBy(*order))
