"""Risk figures against exact distributions and the scores that they explain; hand-worked overlaps."""

import datetime as dt
import math

import numpy as np
import pytest

from breachwatch.plans.model import batch_risk_scoring
from breachwatch.plans.review import restated_metrics, stored_candidates
from breachwatch.plans.ingest import merge_breaches
from breachwatch.plans.risk import records_at_risk, repeat_chances, risk_explanations
from breachwatch.sources.tables import load, materialize
from tests_support import data_dir

AS_OF = dt.date(2026, 12, 15)


def yearly_totals(sizes, years, most=4000):
    """Chance of every total up to ``most``: a Poisson number of breaches with sizes drawn from ``sizes``."""
    mean = len(sizes) / years
    one = np.bincount(sizes, minlength=most) / len(sizes)
    chances, term = np.zeros(most), np.zeros(most)
    term[0] = 1.0
    for n in range(60):
        chances += math.exp(-mean) * mean**n / math.factorial(n) * term
        term = np.convolve(term, one)[:most]
    return chances


def test_records_at_risk_are_quantiles_of_the_yearly_total(spark):
    sizes = {"few": [0, 7], "some": [1, 1, 5, 40, 200], "many": list(range(0, 60, 2)), "none": [0, 0, 0]}
    rows = [(name, dt.date(2021 + i % 5, 3, 1), None if size == 0 and i % 2 else size)
            for name, values in sizes.items() for i, size in enumerate(values)]
    rows += [("some", dt.date(2026, 1, 1), 9999), ("some", dt.date(2020, 12, 31), 9999), ("old", dt.date(2020, 1, 1), 5)]
    staged = spark.createDataFrame(rows, "industry string, event_date date, records_affected long")
    got = {r.industry: r for r in records_at_risk(staged, AS_OF).collect()}
    assert set(got) == set(sizes)
    for name, values in sizes.items():
        upto = np.cumsum(yearly_totals(values, 5))
        row = got[name]
        assert row.breaches_per_year == pytest.approx(len(values) / 5)
        assert row.expected_records == pytest.approx(sum(values) / 5)
        for total, q, error in ((row.records_p50, .5, .02), (row.records_p95, .95, .01), (row.records_p99, .99, .005)):
            below = upto[int(total) - 1] if total else 0.0
            assert below <= q + error and upto[int(total)] >= q - error, (name, q, total)
    assert records_at_risk(staged.limit(0), AS_OF).count() == 0


def test_repeat_chance_counts_open_spells_until_the_reporting_date(spark):
    day = lambda n: AS_OF - dt.timedelta(days=n)
    rows = [("a", day(100)), ("a", day(100)), ("a", day(90)), ("a", day(60)), ("b", day(50)), ("c", day(5)),
            ("d", day(40)), ("d", day(10)), (None, day(3)), ("a", None), ("c", day(-4))]
    got = {(r.victim, r.days): r[2:] for r in repeat_chances(
        spark.createDataFrame(rows, "organization string, event_date date"), AS_OF).collect()}
    # First spells last 10 (a, repeat), 50 (b, open), 5 (c, open) and 30 (d, repeat) days.
    assert got == {("first", 10): (3, 1, pytest.approx(1 / 3)), ("first", 30): (2, 1, pytest.approx(2 / 3)),
                   ("repeat", 30): (2, 1, pytest.approx(1 / 2))}


def test_explanations_add_up_to_the_scores_of_the_saved_model(spark, workspace):
    tables = data_dir("sf0.001")
    rows = risk_explanations(spark, tables).collect()
    scores = {r.event_id: r.p_high_impact for r in batch_risk_scoring(spark, tables).collect()}
    assert len(rows) == len(scores) and len({r.base for r in rows}) == 1
    for r in rows:
        assert r.p_high_impact == pytest.approx(scores[r.event_id], rel=1e-6)
        assert sum(r[2:]) == pytest.approx(math.log(r.p_high_impact / (1 - r.p_high_impact)), abs=1e-6)
    with pytest.raises(FileNotFoundError):
        risk_explanations(spark, tables, model_path=workspace)


def test_metrics_are_not_restated_once_the_batches_are_merged(spark):
    tables = data_dir("odd")
    stored, batches = load(spark, tables, "breach_store"), load(spark, tables, "breach_batches")
    merged = materialize(merge_breaches(stored, batches), "merged")
    changes = restated_metrics(stored, batches).selectExpr(
        "sum(coalesce(breach_count_after, 0) - coalesce(breach_count_before, 0))").first()[0]
    assert changes == merged.where("event_date is not null").count() - stored.where("event_date is not null").count()
    assert restated_metrics(merged, batches).count() == 0


def test_a_record_is_no_candidate_for_itself(spark):
    day = lambda n: dt.date(2024, 1, n)
    stored = spark.createDataFrame(
        [("own", day(10), "Acme  Inc"), ("late", day(13), "acme inc"), ("b", day(7), "ACME INC "), ("a", day(7), "acme inc"),
         ("far", day(1), "acme inc"), ("undated", None, "acme inc"), ("other", day(10), "acme, inc"), ("blank", day(10), " ")],
        "event_id string, event_date date, organization string")
    records = spark.createDataFrame(
        [("own", day(10), "acme-inc"), ("a", day(7), "acme-inc"), ("x", day(20), "acme-inc"), ("y", day(10), None),
         ("z", day(10), "nobody")], "event_id string, event_date date, name string")
    got = {r.event_id: r[3:] for r in stored_candidates(records, stored).collect()}
    # Both neighbours of "own" are three days away: the earlier day wins, then the smaller id.
    assert got == {"own": (4, "a", 3), "a": (4, "b", 0), "x": (5, "late", 7), "y": (0, None, None), "z": (0, None, None)}
