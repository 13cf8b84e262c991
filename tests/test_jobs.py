"""Hand-worked cases for conversion, staging, marts and enrichment."""

import datetime as dt
import json

from pyspark.sql import functions as F

from breachwatch.operators.windows import month_spine
from breachwatch.plans.enrich import parse_bodies, last_attempts, malformed_bodies, triage
from breachwatch.plans.marts import industry_metrics, pressure_table, training_rows
from breachwatch.plans.portal import convert_exports, header_roles, merge_converted
from breachwatch.plans.staging import stage_breaches, stage_kev

NOW = dt.datetime(2024, 3, 15, tzinfo=dt.timezone.utc)

# An invented portal export: duplicate names after normalising, a quoted comma,
# a count with a thousands separator, a blank type and state, an undated row.
PORTAL = [
    "Name of Covered Entity,State,Covered Entity Type,Individuals Affected,Breach Submission Date,"
    "Type of Breach,Location of Breached Information",
    '"  Acme   Health ",CA,Provider,1000000,01/15/2024,Ransomware,Network Server',
    "acme health,CA,Provider,999999,01/15/2024,Theft,Laptop",
    '"Bay Clinic, Inc.",NY,Provider,"1,200",01/31/2024,Hacking/IT Incident,Email',
    "Cedar Care,,Plan,502,01/02/2024,,Paper",
    "Delta Labs,TX,Provider,12.7,02/29/2024,RANSOM note,Email",
    "Elm Group,WA,Plan,700,not a date,Loss,Paper",
    "Fir Hospital,OR,Provider,2000000,06/01/2019,Theft,Laptop",
]


def portal_lines(spark, lines=PORTAL, export_id="exp-1"):
    return spark.createDataFrame([(export_id, i, line) for i, line in enumerate(lines)],
                                 "export_id string, line_no long, line string")


def empty_store(spark):
    return spark.createDataFrame([], "event_id string, event_date date, organization string, industry string, "
                                     "breach_type string, records_affected long, location string, "
                                     "description string, source_url string, ingested_at timestamp")


def staged_portal(spark):
    converted = convert_exports(portal_lines(spark))
    return stage_breaches(merge_converted(empty_store(spark), converted, NOW), NOW)


def test_portal_conversion_rows(spark):
    rows = {r.event_id: r for r in convert_exports(portal_lines(spark)).collect()}
    assert set(rows) == {"acme-health-20240115-dup1", "acme-health-20240115-dup2", "bay-clinic,-inc.-20240131",
                         "cedar-care-20240102", "delta-labs-20240229", "fir-hospital-20190601"}
    assert rows["bay-clinic,-inc.-20240131"].records_affected == 0
    assert rows["delta-labs-20240229"].records_affected == 12
    assert rows["cedar-care-20240102"].breach_type is None and rows["cedar-care-20240102"].location is None
    assert all(r.industry == "healthcare" for r in rows.values())


def test_portal_flags_and_metrics(spark):
    staged = {r.event_id: r for r in staged_portal(spark).collect()}
    assert staged["acme-health-20240115-dup1"].mega_breach and staged["acme-health-20240115-dup1"].ransomware_flag
    assert not staged["acme-health-20240115-dup2"].mega_breach
    assert staged["cedar-care-20240102"].breach_type == "unknown"
    assert staged["delta-labs-20240229"].ransomware_flag
    metrics = {r.period_start: r for r in industry_metrics(staged_portal(spark)).collect()}
    jan = metrics[dt.date(2024, 1, 1)]
    assert (jan.breach_count, jan.ransomware_count, jan.ransomware_share, jan.median_records,
            jan.mega_breach_rate) == (4, 1, 0.25, 500251, 0.25)
    assert metrics[dt.date(2019, 6, 1)].median_records == 2000000
    assert metrics[dt.date(2024, 2, 1)].median_records == 12


def test_header_roles_with_drift(spark):
    # Invented headers: padded, reordered, one export lacking the breach type role.
    lines = spark.createDataFrame([
        ("e1", 0, "Breach Submission Date, Name of Covered Entity ,State,Individuals Affected,Type of Breach,Last Updated Date"),
        ("e2", 0, "Covered Entity,Affected,Submission Date,Location"),
    ], "export_id string, line_no long, line string")
    roles = {(r.export_id, r.role): r for r in header_roles(lines).collect()}
    assert roles[("e1", "date")].position == 0
    assert roles[("e1", "name")].header == " Name of Covered Entity "
    assert roles[("e1", "location")].header is None
    assert roles[("e1", "date")].usable and not roles[("e2", "date")].usable
    assert roles[("e2", "breach_type")].header is None and roles[("e2", "breach_type")].required


def kev_store(spark):
    rows = [("A", dt.date(2023, 12, 5), "no"), ("A", dt.date(2024, 1, 1), "Yes"), ("B", dt.date(2024, 1, 30), "Known"),
            ("C", dt.date(2024, 1, 31), "TRUE"), ("D", dt.date(2024, 3, 1), "1"), ("E", dt.date(2024, 3, 31), None)]
    return spark.createDataFrame(
        [(c, d, "v", "p", "n", "s", "r", None, k, None, "u", NOW) for c, d, k in rows],
        "cve_id string, date_added date, vendor_project string, product string, vulnerability_name string, "
        "short_description string, required_action string, due_date date, known_ransomware_campaign_use string, "
        "notes string, source_url string, ingested_at timestamp")


def test_kev_staging_flags(spark):
    staged = {r.cve_id: r for r in stage_kev(kev_store(spark), NOW).collect()}
    assert staged["A"].date_added == dt.date(2024, 1, 1)
    assert {c: r.known_ransomware_campaign_use for c, r in staged.items()} == \
        {"A": True, "B": False, "C": True, "D": True, "E": False}


def nvd_body(published, v31=None, v30=None, v2=None, cwe=None, empty=False):
    def metric(score, sev, vec, outer=None, v2_style=False):
        data = {"baseScore": score, "baseSeverity": sev}
        data["accessVector" if v2_style else "attackVector"] = vec
        m = {"cvssData": data}
        if outer is not None:
            m["baseSeverity"] = outer
        return m
    cve = {"id": "X", "metrics": {
        "cvssMetricV31": [metric(*m) for m in (v31 or [])],
        "cvssMetricV30": [metric(*m) for m in (v30 or [])],
        "cvssMetricV2": [metric(s, inner, vec, outer, True) for s, inner, vec, outer in (v2 or [])]}}
    if published:
        cve["published"] = published
    cve["weaknesses"] = [{"description": [{"value": cwe}]}] if cwe else []
    return json.dumps({"vulnerabilities": [] if empty else [{"cve": cve}]})


def responses(spark):
    # Invented lookup log covering the CVSS selection rules.
    rows = [
        ("A", 1, 200, nvd_body("2024-01-10T00:00:00.000", [(9.8, "CRITICAL", "NETWORK")], [(5.0, "MEDIUM", "LOCAL")], cwe="CWE-79")),
        ("B", 1, 200, nvd_body("2024-01-20T00:00:00.000", [], [(7.0, "HIGH", "LOCAL")])),
        ("C", 1, 200, nvd_body("2024-03-02T00:00:00.000", [(None, "HIGH", "LOCAL")], [(6.0, "MEDIUM", "LOCAL")],
                               [(4.3, "LOW", "NETWORK", "MEDIUM")])),
        ("D", 1, 200, nvd_body("2024-03-05T00:00:00.000", [(None, "LOW", "PHYSICAL")])),
        ("E", 1, 404, '{"message":"not found"}'),
        ("F", 1, 200, nvd_body(None, [(0.0, "NONE", "LOCAL")], None, [(5.0, "MEDIUM", "NETWORK", "MEDIUM")])),
        ("G", 1, 200, nvd_body(None, None, None, [(2.1, "LOW", "LOCAL", "")])),
        ("H", 1, 200, nvd_body(None, empty=True)),
        ("R", 1, 429, None), ("R", 2, 200, nvd_body("2024-01-01T00:00:00.000", [(1.0, "LOW", "LOCAL")])),
        ("S", 1, 503, None), ("T", 5, 503, None), ("U", 1, 200, '{"vulnerabilities": [{"cve": '),
        ("V", 1, 200, "{}"), ("W", 1, 200, "   "),
    ]
    return spark.createDataFrame(rows, "cve_id string, attempt int, status int, body string")


def test_nvd_parse_cvss_rules(spark):
    parsed = {r.cve_id: r for r in parse_bodies(last_attempts(responses(spark))).collect()}
    assert set(parsed) == {"A", "B", "C", "D", "F", "G", "R"}
    assert (parsed["A"].cvss_base_score, parsed["A"].cvss_severity, parsed["A"].attack_vector, parsed["A"].cwe_id) == \
        (9.8, "CRITICAL", "NETWORK", "CWE-79")
    assert (parsed["B"].cvss_base_score, parsed["B"].cvss_severity, parsed["B"].attack_vector) == (7.0, "HIGH", "LOCAL")
    assert (parsed["C"].cvss_base_score, parsed["C"].cvss_severity, parsed["C"].attack_vector) == (4.3, "MEDIUM", "NETWORK")
    assert (parsed["D"].cvss_base_score, parsed["D"].cvss_severity, parsed["D"].attack_vector) == (None, "LOW", "PHYSICAL")
    assert (parsed["F"].cvss_base_score, parsed["F"].cvss_severity, parsed["F"].attack_vector) == (0.0, "NONE", "LOCAL")
    assert (parsed["G"].cvss_base_score, parsed["G"].cvss_severity, parsed["G"].attack_vector) == (2.1, "LOW", "LOCAL")
    assert parsed["F"].published_date is None and parsed["B"].cwe_id is None


def test_triage_outcomes(spark):
    out = {r.cve_id: r.outcome for r in triage(responses(spark)).collect()}
    assert out["R"] == "ok" and out["E"] == "skip" and out["S"] == "retry" and out["T"] == "failed"
    assert out["U"] == "skip" and out["V"] == "skip" and out["W"] == "skip" and out["H"] == "ok"
    reasons = {r.reason: r.responses for r in malformed_bodies(responses(spark)).collect()}
    assert reasons == {"malformed": 1, "empty_object": 1, "empty_body": 1, "no_vulnerabilities": 1}


def test_pressure_and_training_features(spark):
    staged_kev = stage_kev(kev_store(spark), NOW)
    enriched = parse_bodies(last_attempts(responses(spark))).where(F.col("cve_id").isin("A", "B", "C", "D"))
    spine = month_spine(spark, dt.date(2024, 3, 15))
    pressure = {r.period_start: r for r in pressure_table(staged_kev, enriched, spine).collect()}
    assert len(pressure) == 37
    jan, feb, mar = (pressure[dt.date(2024, m, 1)] for m in (1, 2, 3))
    assert (jan.kev_added_count, jan.kev_added_30d, round(jan.avg_cvss_recent, 9)) == (3, 2, 8.4)
    assert (feb.kev_added_count, feb.kev_added_30d, feb.avg_cvss_recent) == (0, 1, None)
    assert (mar.kev_added_count, mar.kev_added_30d, mar.avg_cvss_recent) == (2, 1, 4.3)
    training = {r.event_id: r for r in training_rows(staged_portal(spark), staged_kev, enriched, spine).collect()}
    assert len(training) == 6
    assert (training["cedar-care-20240102"].kev_added_30d, training["cedar-care-20240102"].kev_added_90d) == (2, 4)
    assert (training["delta-labs-20240229"].kev_added_30d, training["delta-labs-20240229"].kev_added_90d,
            training["delta-labs-20240229"].avg_cvss_recent) == (1, 2, None)
    fir = training["fir-hospital-20190601"]
    assert (fir.kev_added_30d, fir.kev_added_90d, fir.avg_cvss_recent, fir.target_high_impact) == (0, 0, None, True)


def test_pressure_with_an_empty_catalog(spark):
    empty_kev = kev_store(spark).limit(0)
    empty_cves = parse_bodies(last_attempts(responses(spark))).limit(0)
    pressure = pressure_table(stage_kev(empty_kev, NOW), empty_cves, month_spine(spark, dt.date(2024, 3, 15))).collect()
    assert len(pressure) == 37
    assert all((r.kev_added_count, r.kev_added_30d, r.avg_cvss_recent) == (0, 0, None) for r in pressure)


def test_export_without_required_roles_is_reported_and_skipped(spark):
    from breachwatch.plans.portal import report_unusable

    # Invented export whose header has no breach type or affected-count column.
    bad = portal_lines(spark, ["Name of Covered Entity,State,Breach Submission Date", "Acme,CA,01/15/2024"], "bad")
    lines = bad.unionByName(portal_lines(spark))
    assert report_unusable(lines) == [("bad", ["affected", "breach_type"])]
    assert {r.export_id for r in convert_exports(lines).collect()} == {"exp-1"}


def test_failed_exports_are_published(spark, workspace):
    from breachwatch.plans import portal
    from breachwatch.sources.tables import TableStore

    bad = [(f"bad-{i}", 0, "State,Date") for i in range(portal.NAMED_FAILURES + 2)]
    lines = portal_lines(spark).unionByName(spark.createDataFrame(bad, "export_id string, line_no long, line string"))
    store = TableStore(spark, workspace)
    report = portal.run_portal_conversion(store, lines).report
    assert report["failed"] == len(bad) == store.read("failed_exports").count() and report["written"] == 6
    assert len(report["failed_exports"]) == portal.NAMED_FAILURES
