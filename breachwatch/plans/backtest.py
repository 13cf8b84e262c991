"""The high-impact classifier tested on the past: each year is scored by a model that saw only earlier years."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breachwatch.operators.windows import month_spine
from breachwatch.plans.marts import training_rows
from breachwatch.plans.model import CATEGORICAL, LABEL, NUMERIC, exact_auc, fit_classifier, score
from breachwatch.plans.staging import stage_breaches, stage_kev
from breachwatch.session import DEFAULT_AS_OF, DEFAULT_NOW, concurrently
from breachwatch.sources.tables import load, materialize

RESULT = "year int, n_train bigint, n_test bigint, positives bigint, expected_positives double, auc double"


def backtest(training: DataFrame, years: list[int]) -> DataFrame:
    """How a model trained on all breaches before each of ``years`` scores the breaches of that year.

    The training set is reduced once to a weighted row per year and combination
    of features; every model reads the part of it that is older than its year.
    ``expected_positives`` adds up the probabilities of the year's breaches.
    Measures that are not defined, for want of a class, are NULL.
    """
    cells = materialize(training.groupBy(F.year("event_date").alias("year"), *CATEGORICAL, *NUMERIC, LABEL)
                        .agg(F.count(F.lit(1)).alias("rows")), "yearly-rows")
    sizes = {r["year"]: (r["rows"], r["positives"]) for r in cells.groupBy("year").agg(
        F.sum("rows").alias("rows"), F.sum(F.when(F.col(LABEL), F.col("rows")).otherwise(0)).alias("positives")).collect()}

    def test(year: int) -> tuple:
        n_train, seen = (sum(size[i] for y, size in sizes.items() if y < year) for i in (0, 1))
        n_test, positives = sizes.get(year, (0, 0))
        expected = auc = None
        if 0 < seen < n_train:
            model = fit_classifier(cells.where(F.col("year") < year), weight="rows").model
            scored = materialize(score(model, cells.where(F.col("year") == year)), "backtest-scores")
            expected = scored.agg(F.sum(F.col("p_high_impact") * F.col("rows"))).first()[0] or 0.0
            auc = exact_auc(scored, weight="rows").first()["auc"]
        return year, n_train, n_test, positives, expected, auc

    return training.sparkSession.createDataFrame(concurrently(*[lambda y=y: test(y) for y in years]), RESULT)


def model_backtest(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One test a year, for the years whose January has pressure features."""
    spine = month_spine(spark, as_of)
    training = training_rows(stage_breaches(load(spark, tables_dir, "breach_store"), DEFAULT_NOW),
                             stage_kev(load(spark, tables_dir, "kev_store"), DEFAULT_NOW),
                             load(spark, tables_dir, "cve_store"), spine)
    years = [r[0] for r in spine.where(F.month("period_start") == 1).select(F.year("period_start")).collect()]
    return backtest(training, sorted(years))
