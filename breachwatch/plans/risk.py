"""Breach risk in figures: records at risk in a year, repeat breaches, and what makes a risk score."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from breachwatch.plans.model import (
    CATEGORICAL, NUMERIC, load_classifier, saved_coefficients, stratified_split, trained_model, training_table)
from breachwatch.plans.staging import stage_breaches
from breachwatch.session import DEFAULT_AS_OF, DEFAULT_NOW
from breachwatch.sources.tables import load, materialize

# --- records at risk ------------------------------------------------------------------------

#: Simulated years.  The share of years up to a quantile is then known to 0.0035 at the median
#: and to 0.0007 at the 99th percentile (one standard deviation).
SIMULATED_YEARS = 20_000


def simulated_totals(amounts: DataFrame, draws: int) -> DataFrame:
    """Total per ``industry`` and simulated year from ``amounts``: industry, ``records``, ``yearly`` breaches.

    A year with a Poisson number of breaches, each of a randomly chosen size, has
    independent Poisson numbers of breaches of every single size.  So every task
    draws the years of its own sizes and only the sums per year are combined.
    Each size seeds its own draws, so a repeated task gives the same numbers.
    """
    def simulate(batches: Iterator) -> Iterator:
        import numpy as np
        import pandas as pd

        current, totals = None, None
        for batch in batches:
            for industry, records, yearly, seed in batch.itertuples(index=False):
                if totals is None or industry != current:
                    if totals is not None:
                        yield pd.DataFrame({"industry": [current], "totals": [totals]})
                    current, totals = industry, np.zeros(draws)
                totals += float(records) * np.random.default_rng(seed & (2**64 - 1)).poisson(yearly, draws)
        if totals is not None:
            yield pd.DataFrame({"industry": [current], "totals": [totals]})

    # A few bytes a size, but much work: the number of tasks follows the cores, not the volume.
    tasks = amounts.sparkSession.sparkContext.defaultParallelism
    spread = (amounts.select("industry", "records", "yearly", F.xxhash64("industry", "records").alias("seed"))
              .repartition(tasks, "industry", "records").sortWithinPartitions("industry", "records"))
    return (spread.mapInPandas(simulate, "industry string, totals array<double>")
            .select("industry", F.posexplode("totals").alias("year", "total"))
            .groupBy("industry", "year").agg(F.sum("total").alias("total")))


def records_at_risk(staged: DataFrame, as_of: dt.date, years: int = 5, draws: int = SIMULATED_YEARS) -> DataFrame:
    """Expected, median, bad and extreme yearly records affected per industry.

    The calendar years before that of ``as_of`` count.  A breach without a
    number of records affects none.  The quantiles are totals of simulated years.
    """
    year = F.year("event_date")
    amounts = materialize(
        staged.where((year >= as_of.year - years) & (year < as_of.year))
        .groupBy("industry", F.coalesce("records_affected", F.lit(0)).alias("records"))
        .agg((F.count(F.lit(1)) / years).alias("yearly")), "breach-sizes")
    means = amounts.groupBy("industry").agg(
        F.sum("yearly").alias("breaches_per_year"),
        F.sum(F.col("records").cast("double") * F.col("yearly")).alias("expected_records"))
    quantiles = {"records_p50": 0.5, "records_p95": 0.95, "records_p99": 0.99}
    totals = simulated_totals(amounts.where("records <> 0"), draws).groupBy("industry").agg(*[
        F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY total)").alias(name) for name, q in quantiles.items()])
    return means.join(totals, "industry", "left").select(
        "industry", "breaches_per_year", "expected_records",
        *[F.coalesce(name, F.lit(0.0)).alias(name) for name in quantiles])


def annual_records_at_risk(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                           years: int = 5) -> DataFrame:
    """How many records each industry may lose in a year."""
    return records_at_risk(stage_breaches(load(spark, tables_dir, "breach_store"), DEFAULT_NOW), as_of, years)


# --- repeat breaches ------------------------------------------------------------------------


def repeat_chances(breaches: DataFrame, as_of: dt.date) -> DataFrame:
    """Kaplan-Meier estimate of the time from one breach of an organization to its next.

    Breaches of one organization on one day count once.  An organization without
    a later breach was only watched until ``as_of``.  First breaches and later
    ones are estimated apart.  Windows hold the days of one organization, or one
    row per length in days.
    """
    dates = breaches.where(F.col("organization").isNotNull() & (F.col("event_date") <= F.lit(as_of))).select(
        "organization", "event_date").distinct()
    history = Window.partitionBy("organization").orderBy("event_date")
    spells = dates.select(
        F.when(F.lag("event_date").over(history).isNull(), "first").otherwise("repeat").alias("victim"),
        F.lead("event_date").over(history).alias("next"), "event_date")
    lengths = spells.groupBy("victim", F.datediff(F.coalesce("next", F.lit(as_of)), "event_date").alias("days")).agg(
        F.count(F.lit(1)).alias("spells"), F.count("next").alias("repeats"))
    by_length = Window.partitionBy("victim").orderBy("days")
    at_risk = F.sum("spells").over(by_length.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    unbroken = F.product(1 - F.col("repeats") / F.col("at_risk")).over(
        by_length.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (lengths.select("victim", "days", at_risk.alias("at_risk"), "repeats").where("repeats > 0")
            .select("*", (1 - unbroken).alias("repeat_chance")))


def repeat_breach_risk(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """How likely an organization is to be breached again, by days since its last breach."""
    return repeat_chances(load(spark, tables_dir, "breach_store"), as_of)


# --- explanations of scores -----------------------------------------------------------------


def explained_scores(spark: SparkSession, model_path: str, training: DataFrame) -> DataFrame:
    """The saved classifier's score of every row, split into what each feature adds.

    Contributions are log-odds compared with the mean of the training part, so
    ``base`` and the contributions of a row add up to the log-odds of its score.
    A feature that the model dropped contributes 0.
    """
    encoder = load_classifier(spark, model_path).stages[0]
    (_, intercept), *slots = saved_coefficients(spark, model_path)
    features = [*CATEGORICAL, *NUMERIC]
    terms: dict[str, list] = {name: [] for name in features}
    for i, (slot, weight) in enumerate(slots):
        terms[slot.split("=")[0]].append(F.lit(weight) * F.col(f"slot_{i:05d}"))
    parts = [(F.aggregate(F.array(*terms[name]), F.lit(0.0), lambda total, x: total + x) if terms[name]
              else F.lit(0.0)).alias(name) for name in features]
    scored = materialize(encoder.transform(stratified_split(training)).select("event_id", "in_test", *parts), "score-parts")
    means = scored.where(~F.col("in_test")).agg(*[F.avg(name).alias(name) for name in features]).first()
    log_odds = F.lit(intercept) + sum((F.col(name) for name in features), F.lit(0.0))
    return scored.select("event_id", (1 / (1 + F.exp(-log_odds))).alias("p_high_impact"),
                         F.lit(intercept + sum(means)).alias("base"),
                         *[(F.col(name) - F.lit(means[name])).alias(name) for name in features])


def risk_explanations(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                      model_path: str | None = None) -> DataFrame:
    """Why each breach gets its risk score; an error when ``model_path`` holds no saved model."""
    path = model_path or trained_model(spark, tables_dir, as_of)
    return explained_scores(spark, path, training_table(spark, tables_dir, as_of))
