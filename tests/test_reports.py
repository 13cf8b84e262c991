"""Report queries against rows worked out by hand."""

import datetime as dt

import pytest

from breachwatch.plans import enrich, reports

D = dt.date
JAN, FEB = D(2024, 1, 1), D(2024, 2, 1)

# Invented breaches: an unknown industry, look-alike names, ties in the latest month and an undated event.
BREACHES = [
    ("a1", D(2024, 2, 3), "energy", "Ransomware", 10), ("a2", D(2024, 2, 29), "energy", "Theft", 20),
    ("b1", D(2024, 2, 1), "Energy", "ransom note", 4), ("b2", D(2024, 2, 2), "Energy", None, 9),
    ("c1", D(2024, 2, 9), None, "Ransomware", 1), ("d1", D(2024, 2, 9), "retail", "Loss", None),
    ("a3", D(2024, 1, 31), "energy", "Loss", 7), ("e1", D(2024, 1, 1), "zoo", "Ransomware", 8),
    ("f1", D(2023, 12, 31), "farming", "Ransomware", 3), ("g1", None, "gone", "Ransomware", 3)]


@pytest.fixture()
def tables(spark, workspace):
    breaches = spark.createDataFrame(
        [(i, day, None, industry, kind, n, None, None, "u", None) for i, day, industry, kind, n in BREACHES],
        "event_id string, event_date date, organization string, industry string, breach_type string, "
        "records_affected long, location string, description string, source_url string, ingested_at timestamp")
    # C2 was listed twice and counts in its newer month only; "c0" sorts after capitals.
    catalog = spark.createDataFrame(
        [(cve, day, "v", "p", "n", "s", "r", None, "Known", None, "u", None) for cve, day in
         [("C2", D(2024, 1, 5)), ("C2", D(2024, 2, 5)), ("C1", D(2024, 1, 31)), ("c0", D(2024, 2, 29)), ("C10", D(2019, 1, 1))]],
        "cve_id string, date_added date, vendor_project string, product string, vulnerability_name string, "
        "short_description string, required_action string, due_date date, known_ransomware_campaign_use string, "
        "notes string, source_url string, ingested_at timestamp")
    severities = spark.createDataFrame(
        [("C1", dt.datetime(2024, 1, 31, 23, 59), 4.0), ("X", dt.datetime(2024, 1, 1), 9.0), ("Y", dt.datetime(2024, 1, 2), None),
         ("Z", None, 1.0)], "cve_id string, published_date timestamp, cvss_base_score double")
    for name, table in (("breach_store", breaches), ("kev_store", catalog), ("cve_store", severities)):
        table.write.parquet(f"{workspace}/{name}.parquet")
    return workspace


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_latest_month_leaders_break_ties_by_name(spark, tables):
    expected = [("unknown", 1, 1, 1.0, 1), ("Energy", 2, 1, 0.5, 2), ("energy", 2, 1, 0.5, 3), ("retail", 1, 0, 0.0, 4)]
    assert sorted(rows(reports.ransomware_leaders(spark, tables)), key=lambda r: r[-1]) == expected
    assert sorted(rows(reports.ransomware_leaders(spark, tables, k=2)), key=lambda r: r[-1]) == expected[:2]


def test_industries_and_their_selection(spark, tables):
    names = ["Energy", "energy", "farming", "retail", "unknown", "zoo"]
    assert sorted(rows(reports.industry_list(spark, tables)), key=lambda r: r[1]) == [
        (name, i, i <= 5) for i, name in enumerate(names, 1)]
    energy = {(JAN, "energy", 1, 7), (FEB, "energy", 2, 15)}
    capital = {(FEB, "Energy", 2, 7)}  # 6.5 rounds away from zero
    others = {(D(2023, 12, 1), "farming", 1, 3), (FEB, "retail", 1, None), (FEB, "unknown", 1, 1)}
    trends = lambda **chosen: set(rows(reports.industry_trends(spark, tables, **chosen)))
    assert trends() == energy | capital | others
    assert trends(n=1) == capital
    assert trends(selected=["energy", "no such industry"]) == energy
    assert trends(selected=[]) == energy | capital | others | {(JAN, "zoo", 1, 8)}


def test_monthly_series(spark, tables):
    assert set(rows(reports.ransomware_trend(spark, tables))) == {
        (D(2023, 12, 1), "farming", 1.0), (JAN, "energy", 0.0), (JAN, "zoo", 1.0), (FEB, "energy", 0.5),
        (FEB, "Energy", 0.5), (FEB, "unknown", 1.0), (FEB, "retail", 0.0)}
    pressure = {r[0]: r[1:] for r in rows(reports.pressure_trend(spark, tables, as_of=D(2024, 3, 15)))}
    assert len(pressure) == 37 and min(pressure) == D(2021, 3, 1)
    assert {month: values for month, values in pressure.items() if values != (0, None)} == {JAN: (1, 6.5), FEB: (2, None)}


def test_worklist_takes_the_smallest_ids(spark, tables):
    assert sorted(rows(enrich.enrichment_worklist(spark, tables))) == [("C1", 1), ("C10", 2), ("C2", 3), ("c0", 4)]
    assert sorted(rows(enrich.enrichment_worklist(spark, tables, limit=2))) == [("C1", 1), ("C10", 2)]
    assert enrich.enrichment_worklist(spark, tables, limit=None).count() == 4
