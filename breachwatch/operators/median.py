"""Exact grouped medians and order statistics of whole-number columns.

Spark's exact ``median``/``percentile`` keep every distinct value of a group
in one task's memory during the final merge, which fails when one group (an
industry, a month) holds a large share of the rows.  Here the middle values
are found by a two-digit radix selection instead: counts per (group, digit)
are partial aggregates, so a hot group is reduced inside every input task
before the shuffle and spread over many tasks by its digits, and the only
ordered walks run over digit histograms.  The result is exact and the whole
computation is one lazy plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from breachwatch.operators.joins import join_keys
from breachwatch.sources.tables import materialize

_LOW_BITS = 16
_LOW_MASK = (1 << _LOW_BITS) - 1


def grouped_median(df: DataFrame, keys: Sequence[str], value: str, out: str = "median",
                   weight: str | None = None) -> DataFrame:
    """Exact median of a whole-number column per group, as a decimal.

    ``weight`` names a whole-number column that says how often a row counts.

    NULLs are skipped; an even count averages the two middle values.  Groups
    whose values are all NULL are absent from the result (left-join it onto
    the group table to get NULL there).

    Pass 1 counts values per (group, ``value >> 16``) and walks the running
    count over those high digits to find the digit holding each middle rank;
    the same window yields the group size.  Pass 2 counts, for the chosen high
    digits only, the low 16 bits and walks at most 65,536 of them; values that
    hold both middle ranks are counted once.  Windows
    thus hold one row per distinct high digit (about 150,000 for values up to
    ten billion) or per low digit, never one row per input row.
    """
    keys = list(keys)
    rows = split_values(df, keys, value, weight)
    targets = middle_digits(rows.groupBy(*keys, "_hi").agg(F.sum("_w").alias("_c")), keys)
    return middle_values(join_keys(rows, targets, [*keys, "_hi"]), keys, out)


def split_values(df: DataFrame, keys: Sequence[str], value: str, weight: str | None = None) -> DataFrame:
    """The non-NULL values of ``df`` as a high digit ``_hi`` and a low digit ``_lo``, counting ``_w`` times."""
    v = F.col(value).cast("long")
    return df.where(F.col(value).isNotNull()).select(
        *keys, F.shiftright(v, _LOW_BITS).alias("_hi"), v.bitwiseAND(F.lit(_LOW_MASK).cast("long")).alias("_lo"),
        (F.col(weight) if weight else F.lit(1)).cast("long").alias("_w"))


def middle_digits(high: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The high digits that hold a group's middle values, from the count ``_c`` of every (group, ``_hi``).

    ``_lower`` and ``_upper`` are the ranks of the two middle values among the
    values with that digit; one that lies outside 1 to ``_c`` belongs to another digit.
    """
    by_group = Window.partitionBy(*keys)
    running = by_group.orderBy("_hi").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    walked = (high.withColumn("_before", F.sum("_c").over(running) - F.col("_c"))
              .withColumn("_n", F.sum("_c").over(by_group)))
    ranks = walked.select(*keys, "_hi", "_c", (F.floor((F.col("_n") + 1) / 2).cast("long") - F.col("_before")).alias("_lower"),
                          (F.floor(F.col("_n") / 2).cast("long") + 1 - F.col("_before")).alias("_upper"))
    return ranks.where(F.col("_lower").between(1, F.col("_c")) | F.col("_upper").between(1, F.col("_c"))).drop("_c")


def middle_values(rows: DataFrame, keys: Sequence[str], out: str) -> DataFrame:
    """The median of every group, from its values with the digits and ranks that :func:`middle_digits` found."""
    low = rows.groupBy(*keys, "_hi", "_lower", "_upper", "_lo").agg(F.sum("_w").alias("_c"))
    running = Window.partitionBy(*keys, "_hi").orderBy("_lo").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    v = F.shiftleft(F.col("_hi"), _LOW_BITS).bitwiseOR(F.col("_lo"))
    lo, hi = [F.min(F.when((F.col("_cum") >= F.col(rank)) & (F.col("_cum") - F.col("_c") < F.col(rank)) & (F.col(rank) >= 1), v))
              for rank in ("_lower", "_upper")]
    return (low.withColumn("_cum", F.sum("_c").over(running)).groupBy(*keys)
            .agg(((lo.cast("decimal(20,0)") + hi.cast("decimal(20,0)")) / F.lit(2)).alias(out)))


def round_half_away(c: Column) -> Column:
    """Round a decimal to a whole number, halves away from zero, as a long."""
    return F.round(c, 0).cast("long")


def grouped_sums_and_median(df: DataFrame, keys: Sequence[str], value: str, sums: dict[str, Column],
                            out: str = "median") -> DataFrame:
    """Per-group sums and the exact median of ``value``, with two scans of ``df``.

    The (group, high digit) histogram is written to the checkpoint folder
    when the plan is built, so this function runs one Spark job eagerly.

    ``sums`` maps output names to expressions whose per-group total is wanted
    (counts are sums of 0/1).  The totals ride along the first radix pass -
    its histogram is keyed by (group, high digit) with NULL values in a NULL
    digit - so the group table, the sums and the rank targets all come from
    one aggregation.  Every group appears, with ``_rows`` (its row count) and
    a NULL median when all its values are NULL.
    """
    keys = list(keys)
    v = F.col(value).cast("long")
    rows = df.select(*keys, F.shiftright(v, _LOW_BITS).alias("_hi"),
                     v.bitwiseAND(F.lit(_LOW_MASK).cast("long")).alias("_lo"),
                     *[expr.alias(f"_s_{name}") for name, expr in sums.items()])
    # The histogram feeds both the group table and the rank targets; writing it
    # once keeps the raw rows to two scans (this one and the low-digit pass).
    hist = materialize(rows.groupBy(*keys, "_hi").agg(
        F.count(F.lit(1)).alias("_all"), F.count("_lo").alias("_c"),
        *[F.sum(f"_s_{name}").alias(f"_s_{name}") for name in sums]), "median-histogram")
    groups = hist.groupBy(*keys).agg(F.sum("_all").alias("_rows"), *[F.sum(f"_s_{name}").alias(name) for name in sums])
    targets = middle_digits(hist.where("_c > 0").select(*keys, "_hi", "_c"), keys)
    medians = middle_values(join_keys(split_values(df, keys, value), targets, [*keys, "_hi"]), keys, out)
    return join_keys(groups, medians, keys, "left")
