"""Loading files into the stored tables.  All files and rows here are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.errors import AnalysisException

from breachwatch.plans.file_loads import load_breach_files, load_catalog_files
from breachwatch.sources.tables import TableStore
from test_files import local_dir, write
from test_streaming import KEV_STORE_SCHEMA, STORE_SCHEMA

T0, NOW = dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1)
HEADER = "event_id,event_date,organization,industry,breach_type,records_affected,location,description,source_url\n"
EXPORT = "Name of Covered Entity,State,Individuals Affected,Breach Submission Date,Type of Breach\n"


def test_breach_files_load_in_order_and_twice_alike(spark, workspace):
    root = local_dir(workspace)
    write(f"{root}/in/a.csv", EXPORT + "Acme,CA,5,01/15/2024,Loss\nBay,NY,6,02/15/2024,Theft\n")
    write(f"{root}/in/b.csv", "State,Type of Breach\nCA,Loss\n")
    write(f"{root}/csv/1.csv", HEADER + 'E1,2024-02-01,,energy," Loss, ""big"" ",7,,,u\n,2024-02-01,,x,y,1,,,u\n')
    write(f"{root}/csv/2.csv", HEADER + "E1,2024-02-02,org,,Theft,8,TX,,u\nbay-20240215,bad,,retail,,n/a,,,u\n")
    base = spark.createDataFrame([("E1", dt.date(2020, 1, 1), "o", "x", "t", 5, "l", "d", "u", T0)], STORE_SCHEMA)
    store = TableStore(spark, f"{workspace}/tables")
    done = load_breach_files(store, base, [f"{root}/in"], [f"{root}/csv"], NOW)
    rows = {r.event_id: r for r in done.table.collect()}
    assert set(rows) == {"E1", "acme-20240115", "bay-20240215"}
    assert tuple(rows["E1"]) == ("E1", dt.date(2024, 2, 2), "org", None, "Theft", 8, "TX", None, "u", T0)
    assert rows["acme-20240115"].industry == "healthcare" and rows["acme-20240115"].ingested_at == NOW
    assert (rows["bay-20240215"].event_date, rows["bay-20240215"].industry) == (None, "retail")
    assert done.report["set_aside"] == 1 and done.report["failed_exports"] == [("b", ["date", "name", "affected"])]
    again = load_breach_files(store, done.table, [f"{root}/in"], [f"{root}/csv"], dt.datetime(2026, 1, 1)).table
    assert {r.event_id: r for r in again.collect()} == rows
    first = load_breach_files(store, base, breach_csvs=[f"{root}/csv/1.csv"], now=NOW).table.collect()
    assert [r.breach_type for r in first] == [' Loss, "big" ']
    with pytest.raises(AnalysisException):
        load_breach_files(store, base, breach_csvs=[f"{root}/csv/absent.csv"])


def test_catalog_feeds_load_in_order(spark, workspace):
    root = local_dir(workspace)
    entry = lambda cve, added, **more: {"cveID": cve, "dateAdded": added, **more}
    write(f"{root}/feed/1.json", json.dumps({"vulnerabilities": [
        entry("C1", "2024-01-01", dueDate="2024-02-01"), entry("C2", "2024-01-02", product="p"), entry("C3", "soon")]}))
    write(f"{root}/feed/2.json", json.dumps({"vulnerabilities": [
        entry("C1", "2024-01-01", product="old"), entry("C1", "2024-01-01", product="new")]}))
    write(f"{root}/feed/3.json", json.dumps({"catalogVersion": "x"}))
    base = spark.createDataFrame([("C2", dt.date(2024, 1, 2), "v", "q", "n", "s", "r", None, "No", None, "u", T0)],
                                 KEV_STORE_SCHEMA)
    done = load_catalog_files(TableStore(spark, f"{workspace}/tables"), base, [f"{root}/feed"], NOW)
    rows = {r.cve_id: r for r in done.table.collect()}
    assert {c: (r.product, r.due_date, r.ingested_at) for c, r in rows.items()} == {
        "C1": ("new", None, NOW), "C2": ("p", None, T0)}
    assert done.report == {"set_aside": 1, "merged": 4}
