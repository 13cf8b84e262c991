"""The yearly backtest against models fitted on plain rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from breachwatch.plans.backtest import backtest
from breachwatch.plans.model import exact_auc, fit_classifier, score

SCHEMA = ("event_id string, event_date date, industry string, breach_type string, ransomware_flag boolean, "
          "kev_added_30d long, kev_added_90d long, avg_cvss_recent double, target_high_impact boolean")


def training(spark, flipped_year=None):
    pick, rows = random.Random(1), []
    for i in range(600):
        year, industry = pick.choice([2021, 2022, 2023, 2024]), pick.choice(["a", "b", None])
        high = pick.random() < (.5 if industry == "a" else .2)
        rows.append((f"e{i}", dt.date(year, pick.randrange(1, 13), 3), industry, pick.choice(["x", "y"]), pick.random() < .3,
                     pick.randrange(3), 5, pick.choice([None, 6.5, 7.0]), high != (year == flipped_year)))
    return spark.createDataFrame(rows, SCHEMA)


def test_each_year_is_scored_by_a_model_of_the_years_before(spark):
    rows = training(spark)
    got = {r.year: r for r in backtest(rows, [2021, 2023, 2024, 2025]).collect()}
    before, year = rows.where("event_date < '2023-01-01'"), rows.where("year(event_date) = 2023")
    scored = score(fit_classifier(before).model, year)
    assert (got[2023].n_train, got[2023].n_test) == (before.count(), year.count())
    assert got[2023].expected_positives == pytest.approx(scored.agg(F.sum("p_high_impact")).first()[0], rel=1e-6)
    assert got[2023].auc == pytest.approx(exact_auc(scored).first().auc, rel=1e-6)
    assert got[2021][1] == 0 and got[2021].auc is None and got[2021].expected_positives is None
    assert got[2025].n_test == 0 and got[2025].auc is None and got[2025].expected_positives == 0
    # Other outcomes in 2024 change nothing that is expected of 2023 or 2024.
    other = {r.year: r for r in backtest(training(spark, flipped_year=2024), [2023, 2024]).collect()}
    assert other[2023] == got[2023]
    assert other[2024].expected_positives == pytest.approx(got[2024].expected_positives)
    assert other[2024].positives == got[2024].n_test - got[2024].positives
