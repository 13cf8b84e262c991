"""Approximate queries stay inside their stated error bounds (checked against exact DuckDB answers)."""

import math

import pytest

from breachwatch.plans import sketches
from compare import duckdb_rows
from tests_support import data_dir

STAGED = """WITH sb AS (SELECT event_date, coalesce(industry, 'unknown') AS industry, organization, records_affected
                  FROM breach_store WHERE event_date IS NOT NULL)"""


def ranks_ok(value, values, target_rank):
    """True when ``value`` sits at a 1-based rank within 1% of ``target_rank`` among sorted ``values``."""
    m = len(values)
    slack = math.ceil(0.01 * m)
    positions = [i + 1 for i, v in enumerate(values) if v == value]
    return any(abs(p - target_rank) <= slack for p in positions)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_approx_median_rank_error(spark, scale):
    d = data_dir(scale)
    _, groups = duckdb_rows(d, STAGED + """
        SELECT date_trunc('month', event_date)::DATE, industry, count(*), list(records_affected ORDER BY records_affected)
        FROM sb GROUP BY ALL""")
    exact = {(g[0], g[1]): (g[2], [v for v in g[3] if v is not None]) for g in groups}
    got = {(r.period_start, r.industry): r for r in sketches.approx_median_records(spark, d).collect()}
    assert set(got) == set(exact)
    for key, (count, values) in exact.items():
        assert got[key].breach_count == count
        if not values:
            assert got[key].approx_median_records is None
        else:
            assert ranks_ok(got[key].approx_median_records, values, math.ceil(len(values) / 2))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_approx_deciles_rank_error(spark, scale):
    d = data_dir(scale)
    _, groups = duckdb_rows(d, STAGED + """
        SELECT industry, list(records_affected ORDER BY records_affected) FROM sb
        WHERE records_affected IS NOT NULL GROUP BY industry""")
    exact = {g[0]: g[1] for g in groups}
    rows = sketches.approx_records_quantiles(spark, d).collect()
    assert {r.industry for r in rows} == set(exact)
    for r in rows:
        assert ranks_ok(r.records, exact[r.industry], math.ceil(r.quantile * len(exact[r.industry])))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_approx_distinct_counts(spark, scale):
    d = data_dir(scale)
    _, orgs = duckdb_rows(d, STAGED + """
        SELECT industry, count(*), count(DISTINCT organization) FROM sb WHERE organization IS NOT NULL GROUP BY industry""")
    got = {r.industry: r for r in sketches.approx_distinct_organizations(spark, d).collect()}
    for industry, n, distinct in orgs:
        assert got[industry].breaches == n
        assert abs(got[industry].approx_organizations - distinct) <= 0.05 * distinct
    _, vendors = duckdb_rows(d, """SELECT vendorProject, count(*), count(DISTINCT cveID) FROM kev_entries
                                   WHERE cveID IS NOT NULL GROUP BY vendorProject""")
    got = {r.vendorProject: r for r in sketches.approx_distinct_cves_by_vendor(spark, d).collect()}
    for vendor, n, distinct in vendors:
        assert got[vendor].entries == n
        assert abs(got[vendor].approx_cves - distinct) <= 0.05 * distinct


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_heavy_hitters(spark, scale):
    d = data_dir(scale)
    _, total = duckdb_rows(d, "SELECT count(*) FROM breach_store")
    n = total[0][0]
    _, counts = duckdb_rows(d, "SELECT organization, count(*) FROM breach_store WHERE organization IS NOT NULL GROUP BY 1")
    got = {r.organization: r for r in sketches.heavy_hitter_organizations(spark, d).collect()}
    for org, c in counts:
        if c >= 0.01 * n:
            assert org in got and abs(got[org].approx_breaches - c) <= 0.001 * n
        if c < 0.009 * n:
            assert org not in got
