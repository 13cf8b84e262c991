"""Rules that tell usable input from input that only looks usable."""

import datetime as dt
import json

from pyspark.sql import functions as F

from breachwatch.plans.enrich import parse_bodies, response_label, severity_scales
from breachwatch.plans.ingest import run_breach_ingest
from breachwatch.session import job_workspace
from breachwatch.sources.tables import TableStore


def test_only_one_whole_json_object_is_ok(spark):
    # Made-up response bodies; all but the first are deliberately corrupted.
    bodies = ['{"a": 1}', '{"a":1} junk', '{"a":1}{"b":2}', "{'a':1}", '{"a":', "", None, "[1]"]
    rows = spark.createDataFrame(list(enumerate(bodies)), "i int, body string")
    got = rows.select("i", response_label(F.lit(200), F.lit(1), F.col("body")).alias("label")).orderBy("i").collect()
    assert [r.label for r in got] == ["ok"] + ["skip"] * 7


def test_a_time_without_a_day_is_unreadable(spark):
    body = '{"vulnerabilities": [{"cve": {"published": "%s"}}]}'
    rows = spark.createDataFrame([("a", "ok", body % "12:30"), ("b", "ok", body % "2024-05-06T07:08:09.000")],
                                 "cve_id string, outcome string, body string")
    got = {r.cve_id: r.published_date for r in parse_bodies(rows).collect()}
    assert got["a"] is None and got["b"].date() == dt.date(2024, 5, 6)


def test_a_row_that_landed_twice_counts_once(spark):
    time = dt.datetime(2026, 1, 2)
    row = (1, 1, time, "e1", "2025-01-01", "o", "i", "t", "5", "l", "d", "u")
    batches = spark.createDataFrame([row, row, (1, 2, time, None, *row[4:])],
                                    "batch_id long, line_no long, loaded_at timestamp, event_id string, event_date string, "
                                    "organization string, industry string, breach_type string, records_affected string, "
                                    "location string, description string, source_url string")
    stored = spark.createDataFrame([], "event_id string, event_date date, organization string, industry string, "
                                       "breach_type string, records_affected long, location string, description string, "
                                       "source_url string, ingested_at timestamp")
    result = run_breach_ingest(TableStore(spark, job_workspace(spark, "tests")), stored, batches)
    assert result.report == {"set_aside": 1, "merged": 1} and result.table.count() == 1


def test_csv_cells_keep_their_outer_spaces(spark, workspace):
    df = spark.createDataFrame([("  Hacking/IT Incident ",)], "cell string")
    assert TableStore(spark, workspace).publish(df, "cells", fmt="csv").first().cell == "  Hacking/IT Incident "


def test_severity_scales_follow_the_chosen_score(spark):
    # Made-up responses: b has an unscored v3 entry, so its v2 score is taken; c has no date.
    def body(published, **metrics):
        return json.dumps({"vulnerabilities": [{"cve": {"published": published, "metrics": {
            name: [{"cvssData": {} if x is None else {"baseScore": x}}] for name, x in metrics.items()}}}]})

    rows = [("a", 1, 200, body("2024-05-06T00:00:00", cvssMetricV31=8.0, cvssMetricV2=5.0)),
            ("b", 1, 200, body("2024-05-31T23:59:59", cvssMetricV30=None, cvssMetricV2=0.0)),
            ("c", 1, 200, body(None, cvssMetricV2=4.0)), ("d", 1, 200, body("2024-05-07T00:00:00", cvssMetricV30=6.0))]
    got = severity_scales(spark.createDataFrame(rows, "cve_id string, attempt int, status int, body string")).collect()
    may = dt.date(2024, 5, 1)
    assert sorted(map(tuple, got)) == [(may, "v2", 1, 1 / 3, 0.0), (may, "v3", 2, 2 / 3, 7.0)]


def test_only_whole_strict_documents_count_as_json(spark):
    from breachwatch.functions.nvd import is_json

    bodies = {'{"a":1}': True, ' [1, {"b": null}] ': True, '"x"': True, "0.5": True, "null": True, '{"a":1}],[{"b":2}': False,
              '{"a":1},"w":{"b":2}': False, '{"a": NaN}': False, "{'a': 1}": False, '{"a":1} x': False, '{"a":1': False, "": False,
              '{"a":-Infinity}': False, '{"a":1},{"b":2}': False}
    rows = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert {r.body: r.ok for r in rows.select("body", is_json("body").alias("ok")).collect()} == bodies
