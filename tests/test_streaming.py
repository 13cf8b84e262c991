"""Streaming merges end where the batch merges end, whatever the arrival order or replays."""

import datetime as dt

from breachwatch.plans.ingest import merge_breaches
from breachwatch.sources.tables import TableStore
from breachwatch.streaming.merges import stream_breach_batches
from tests_support import sorted_rows

T0 = dt.datetime(2024, 1, 1)
BATCH_SCHEMA = ("batch_id long, line_no long, loaded_at timestamp, event_id string, event_date string, "
                "organization string, industry string, breach_type string, records_affected string, "
                "location string, description string, source_url string")
STORE_SCHEMA = ("event_id string, event_date date, organization string, industry string, breach_type string, "
                "records_affected long, location string, description string, source_url string, ingested_at timestamp")


def batch(b, rows):
    return [(b, i + 1, T0 + dt.timedelta(days=b), e, d, "org", ind, "Theft", n, "CA", "", "u")
            for i, (e, d, ind, n) in enumerate(rows)]


def test_stream_equals_batch_merge_with_replays(spark, workspace):
    base = spark.createDataFrame([("E1", dt.date(2020, 1, 1), "o", "x", "t", 5, "l", "d", "u", T0)], STORE_SCHEMA)
    landed = [batch(1, [("E1", "2021-01-01", "energy", "10"), ("E2", "1/2/2021", None, "n/a"), (None, "2021-01-01", "x", "1")]),
              batch(2, [("E2", "2022-02-02", "finance", "7"), ("E3", "bad", "retail", "1,200")]),
              batch(3, [("E1", "2023-03-03", "energy", " 12.7 "), ("E1", "2023-03-04", "energy", "3")])]
    landing = f"{workspace}/landing"
    # Land the newest batch first and batch 2 twice: arrival order and repeats must not matter.
    for i, rows in enumerate([landed[2], landed[1], landed[0], landed[1]]):
        spark.createDataFrame(rows, BATCH_SCHEMA).coalesce(1).write.parquet(f"{landing}/part-{i}")
    all_rows = spark.createDataFrame([r for rows in landed for r in rows], BATCH_SCHEMA)
    expected = merge_breaches(base, all_rows)
    store = TableStore(spark, f"{workspace}/tables")
    schema = spark.createDataFrame([], BATCH_SCHEMA).schema
    got = stream_breach_batches(spark, f"{landing}/*", schema, base, store, f"{workspace}/progress")
    assert sorted_rows(got) == sorted_rows(expected)
    # A restart with the same progress folder reapplies nothing.
    again = stream_breach_batches(spark, f"{landing}/*", schema, base, store, f"{workspace}/progress")
    assert sorted_rows(again) == sorted_rows(expected)
    # A new progress folder numbers its micro-batches afresh; rows that landed since must not be missed.
    late = batch(4, [("E9", "2024-04-04", "energy", "4")])
    spark.createDataFrame(late, BATCH_SCHEMA).coalesce(1).write.parquet(f"{landing}/part-9")
    renewed = stream_breach_batches(spark, f"{landing}/*", schema, base, store, f"{workspace}/new-progress")
    assert sorted_rows(renewed) == sorted_rows(merge_breaches(base, all_rows.union(spark.createDataFrame(late, BATCH_SCHEMA))))


def test_metrics_stream_survives_a_stop_between_state_and_mart(spark, workspace, monkeypatch):
    import pytest
    from pyspark.errors import StreamingQueryException

    from breachwatch.plans.marts import industry_metrics
    from breachwatch.plans.staging import stage_breaches
    from breachwatch.session import DEFAULT_NOW
    from breachwatch.streaming import merges

    base = spark.createDataFrame([("E1", dt.date(2020, 1, 1), "o", "energy", "t", 5, "l", "d", "u", T0)], STORE_SCHEMA)
    # Batch 2 moves E1 to another month and industry: its old group must empty out.
    landed = [batch(1, [("E2", "2021-01-01", "energy", "10")]),
              batch(2, [("E1", "2022-02-02", "finance", "7")]),
              batch(3, [("E3", "2023-03-03", "retail", "1")])]
    landing = f"{workspace}/landing"
    for i, rows in enumerate(landed):
        spark.createDataFrame(rows, BATCH_SCHEMA).coalesce(1).write.parquet(f"{landing}/part-{i}")
    store = TableStore(spark, f"{workspace}/tables")
    schema = spark.createDataFrame([], BATCH_SCHEMA).schema
    real = merges.refresh_industry_metrics

    def stop(*args):
        raise RuntimeError("stopped after the state was published")  # simulated stop for the test

    monkeypatch.setattr(merges, "refresh_industry_metrics", stop)
    with pytest.raises((StreamingQueryException, RuntimeError)):
        merges.stream_breach_metrics(spark, f"{landing}/*", schema, base, store, f"{workspace}/progress")
    monkeypatch.setattr(merges, "refresh_industry_metrics", real)
    got = merges.stream_breach_metrics(spark, f"{landing}/*", schema, base, store, f"{workspace}/progress")
    all_rows = spark.createDataFrame([r for rows in landed for r in rows], BATCH_SCHEMA)
    expected = industry_metrics(stage_breaches(merge_breaches(base, all_rows), DEFAULT_NOW))
    assert sorted_rows(got) == sorted_rows(expected)


def test_metrics_follow_corrections_through_stored_counts(spark, workspace):
    """Every kind of correction: records, breach type alone, month, industry, an event without a date."""
    from breachwatch.plans.marts import industry_metrics
    from breachwatch.plans.staging import stage_breaches
    from breachwatch.session import DEFAULT_NOW
    from breachwatch.streaming.merges import stream_breach_metrics

    base = spark.createDataFrame([(f"E{i}", dt.date(2021, 1 + i % 2, 1), "o", "energy", "Theft", n, "l", "d", "u", T0)
                                  for i, n in enumerate([5, 7, 7, None, 2_000_000, 9])], STORE_SCHEMA)
    store, landed = TableStore(spark, f"{workspace}/tables"), []
    schema = spark.createDataFrame([], BATCH_SCHEMA).schema
    for number, rows in enumerate([[("E0", "2021-01-01", "energy", "6"), ("E1", "2021-02-01", "energy", "7")],
                                   [("E2", "2021-05-01", "energy", "7"), ("E4", None, "energy", "1"), ("E5", "2021-02-03", None, "9")],
                                   [("E4", "2021-01-09", "energy", "3000000"), ("N", "2021-01-09", "energy", "8")]], 1):
        new = batch(number, rows)
        if number == 1:  # E1 only becomes a ransomware case
            new[1] = new[1][:8] + ("Ransomware",) + new[1][9:]
        spark.createDataFrame(new, BATCH_SCHEMA).coalesce(1).write.parquet(f"{workspace}/landing/part-{number}")
        landed += new
        got = stream_breach_metrics(spark, f"{workspace}/landing/*", schema, base, store, f"{workspace}/progress")
        merged = merge_breaches(base, spark.createDataFrame(landed, BATCH_SCHEMA))
        assert sorted_rows(got) == sorted_rows(industry_metrics(stage_breaches(merged, DEFAULT_NOW)))
    # Counts were published whole once, and only merged since.
    assert [bool(store.written_parts("industry_record_counts", v)) for v in store.versions("industry_record_counts")] == [
        False, True, True, True]


def test_reused_progress_folder_misses_no_rows(spark, workspace):
    """A progress folder that was emptied numbers its micro-batches from 0 again."""
    base = spark.createDataFrame([], STORE_SCHEMA)
    store, landed = TableStore(spark, f"{workspace}/tables"), []
    schema = spark.createDataFrame([], BATCH_SCHEMA).schema
    for run in range(2):
        landing = f"{workspace}/landing-{run}"
        for i in (1, 2):
            rows = batch(10 * run + i, [(f"E{run}{i}", "2021-01-01", "energy", "10"), ("E", "2021-01-01", f"{run}{i}", "1")])
            spark.createDataFrame(rows, BATCH_SCHEMA).coalesce(1).write.parquet(f"{landing}/part-{i}")
            landed += rows
        progress = f"{workspace}/progress"
        if run:  # empty the folder that this test made
            path = store._Path(progress)
            assert store._fs.delete(path, True)
        versions = len(store.versions("breach_state"))
        got = stream_breach_batches(spark, f"{landing}/*", schema, base, store, progress)
        assert sorted_rows(got) == sorted_rows(merge_breaches(base, spark.createDataFrame(landed, BATCH_SCHEMA)))
        assert len(store.versions("breach_state")) == versions + (1 if run else 2)  # one rewrite for both micro-batches


KEV_SCHEMA = ("snapshot_id long, fetched_at timestamp, catalog_version string, entry_no long, cveID string, "
              "vendorProject string, product string, vulnerabilityName string, dateAdded string, "
              "shortDescription string, requiredAction string, dueDate string, knownRansomwareCampaignUse string, "
              "notes string, cwes array<string>")
KEV_STORE_SCHEMA = ("cve_id string, date_added date, vendor_project string, product string, vulnerability_name string, "
                    "short_description string, required_action string, due_date date, "
                    "known_ransomware_campaign_use string, notes string, source_url string, ingested_at timestamp")


def snapshot(sid, rows):
    return [(sid, T0 + dt.timedelta(days=sid), f"v{sid}", i, cve, "vendor", "p", "n", added, "s", "r", None, use,
             None, ["CWE-1"]) for i, (cve, added, use) in enumerate(rows)]


def test_catalog_stream_equals_batch_merge(spark, workspace):
    from breachwatch.plans.ingest import merge_catalog
    from breachwatch.plans.marts import kev_monthly_counts
    from breachwatch.plans.staging import stage_kev
    from breachwatch.session import DEFAULT_NOW
    from breachwatch.streaming.merges import stream_kev_additions

    base = spark.createDataFrame([("C1", dt.date(2020, 1, 5), "v", "p", "n", "s", "r", None, "No", None, "u", T0)],
                                 KEV_STORE_SCHEMA)
    snaps = [snapshot(1, [("C1", "2020-01-05", "Known"), ("C2", "2021-02-01", "Yes")]),
             snapshot(2, [("C1", "2020-01-05", "Yes"), ("C2", "2021-03-09", "Yes"), (None, "2021-01-01", None)]),
             snapshot(3, [("C2", "3/9/2021", "TRUE"), ("C3", "TBD", "Yes"), ("C4", "2022-07-07", None)])]
    landing = f"{workspace}/landing"
    # Newest snapshot lands first and snapshot 2 lands twice.
    for i, rows in enumerate([snaps[2], snaps[0], snaps[1], snaps[1]]):
        spark.createDataFrame(rows, KEV_SCHEMA).coalesce(1).write.parquet(f"{landing}/part-{i}")
    schema = spark.createDataFrame([], KEV_SCHEMA).schema
    store = TableStore(spark, f"{workspace}/tables")
    got = stream_kev_additions(spark, f"{landing}/*", schema, base, store, f"{workspace}/progress")
    entries = spark.createDataFrame([r for rows in snaps for r in rows], KEV_SCHEMA)
    merged = merge_catalog(base, entries)
    assert sorted_rows(got) == sorted_rows(kev_monthly_counts(stage_kev(merged, DEFAULT_NOW)))
    assert sorted_rows(store.read("kev_state").select(*base.columns)) == sorted_rows(merged)


def test_enrichment_stream_equals_batch_merge(spark, workspace):
    from breachwatch.plans.enrich import enrichment_updates, merge_enrichment
    from breachwatch.session import DEFAULT_NOW
    from breachwatch.streaming.merges import stream_enrichment
    from test_jobs import kev_store, nvd_body

    catalog = kev_store(spark)
    base = spark.createDataFrame([("A", None, None, 1.0, "LOW", "LOCAL", None, T0),
                                  ("Z", None, None, 2.0, "LOW", "LOCAL", None, T0)],
                                 "cve_id string, published_date timestamp, last_modified timestamp, cvss_base_score double, "
                                 "cvss_severity string, attack_vector string, cwe_id string, updated_at timestamp")
    schema = "cve_id string, attempt int, status int, body string, fetched_at timestamp"
    ok_a = nvd_body("2024-01-10T00:00:00.000", [(9.8, "CRITICAL", "NETWORK")])
    ok_b = nvd_body("2024-01-20T00:00:00.000", [(7.0, "HIGH", "LOCAL")])
    # Invented lookup log: B's retry is answered later; A's ok is superseded by a skip; Q is outside the catalog.
    chunks = [[("B", 2, 200, ok_b, T0), ("A", 2, 404, "{}", T0)],
              [("B", 1, 503, None, T0), ("A", 1, 200, ok_a, T0), ("Q", 1, 200, ok_a, T0)],
              [("C", 1, 429, None, T0)]]
    landing = f"{workspace}/landing"
    for i, rows in enumerate(chunks):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{landing}/part-{i}")
    log = spark.createDataFrame([r for rows in chunks for r in rows], schema)
    got = stream_enrichment(spark, f"{landing}/*", spark.createDataFrame([], schema).schema, catalog, base,
                            TableStore(spark, f"{workspace}/tables"), f"{workspace}/progress")
    expected = merge_enrichment(base, enrichment_updates(catalog, log, None), DEFAULT_NOW)
    assert sorted_rows(got) == sorted_rows(expected)
    rows = {r.cve_id: r for r in got.collect()}
    assert rows["A"].cvss_base_score == 1.0 and rows["B"].cvss_base_score == 7.0 and "Q" not in rows


def test_portal_stream_replaces_a_redelivered_export(spark, workspace):
    from breachwatch.plans.portal import convert_exports
    from breachwatch.streaming.portal import stream_portal_exports

    header = "Name of Covered Entity,State,Individuals Affected,Breach Submission Date,Type of Breach"
    first = [(0, header), (1, "Acme,CA,5,01/15/2024,Loss"), (2, "Acme,CA,6,01/15/2024,Theft")]
    second = [(0, header), (1, "Bay,NY,7,02/01/2024,Loss")]
    other = [(0, header), (1, "Cedar,TX,8,03/01/2024,Loss")]
    schema = "export_id string, line_no long, line string"
    landing = f"{workspace}/landing"
    for i, rows in enumerate([[("e1", n, t) for n, t in first] + [("e2", n, t) for n, t in other],
                              [("e1", n, t) for n, t in second]]):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{landing}/part-{i}")
    got = stream_portal_exports(spark, f"{landing}/*", spark.createDataFrame([], schema).schema,
                                f"{workspace}/canonical", f"{workspace}/progress")
    latest = spark.createDataFrame([("e1", n, t) for n, t in second] + [("e2", n, t) for n, t in other], schema)
    assert sorted_rows(got) == sorted_rows(convert_exports(latest))
    # Delivered once more without usable rows, and read by a run with new progress: nothing of e1 is left.
    spark.createDataFrame([("e1", 0, "no such columns"), ("e1", 1, "x")], schema).coalesce(1).write.parquet(f"{landing}/part-9")
    got = stream_portal_exports(spark, f"{landing}/part-9", spark.createDataFrame([], schema).schema,
                                f"{workspace}/canonical", f"{workspace}/new-progress")
    assert [r.export_id for r in got.collect()] == ["e2"]
