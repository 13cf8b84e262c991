"""Readers of landed files."""

import datetime as dt
import json
import os

from breachwatch.plans.portal import convert_exports
from breachwatch.sources.files import read_breach_csv, read_export_lines, read_kev_feed


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def local_dir(workspace):
    return workspace.replace("file:", "")


def test_export_lines_feed_the_conversion(spark, workspace):
    root = local_dir(workspace)
    # Invented export with a quoted comma, a repeated name and a trailing newline.
    write(f"{root}/exports/exp-a.csv",
          "Name of Covered Entity,State,Individuals Affected,Breach Submission Date,Type of Breach\n"
          '"Bay Clinic, Inc.",NY,100,01/31/2024,Theft\n'
          "Acme,CA,5,01/15/2024,Loss\nacme,CA,6,01/15/2024,Loss\n")
    lines = read_export_lines(spark, f"{root}/exports")
    assert sorted((r.export_id, r.line_no) for r in lines.collect()) == [("exp-a", i) for i in range(4)]
    ids = sorted(r.event_id for r in convert_exports(lines).collect())
    assert ids == ["acme-20240115-dup1", "acme-20240115-dup2", "bay-clinic,-inc.-20240131"]


def test_lines_of_a_file_read_by_several_tasks_keep_their_numbers(spark, workspace):
    root, setting = local_dir(workspace), "spark.sql.files.maxPartitionBytes"
    # Invented lines of very different lengths, blank ones and both kinds of line ends included.
    texts = {"long": ["x" * (i * 37 % 211) + f" {i}" if i % 9 else "" for i in range(500)], "short": ["only"], "none": []}
    for name, lines in texts.items():
        ends = ["\r\n" if i % 4 == 0 else "\n" for i in range(len(lines))]
        write(f"{root}/exports/{name}.csv", "".join(map("".join, zip(lines, ends))))
    before = spark.conf.get(setting)
    spark.conf.set(setting, "1000")
    try:
        assert spark.read.text(f"{root}/exports").rdd.getNumPartitions() > 20
        rows = read_export_lines(spark, f"{root}/exports").collect()
    finally:
        spark.conf.set(setting, before)
    assert sorted(map(tuple, rows)) == sorted((name, i, line) for name, lines in texts.items() for i, line in enumerate(lines))


def test_breach_csv_reader(spark, workspace):
    root = local_dir(workspace)
    # Invented canonical batch: a multi-line description and messy counts and dates.
    write(f"{root}/batch.csv", 'event_id,event_date,records_affected,description\n'
                               'E1,2024-01-02,"1,200","two\nlines"\nE2,3/4/2024, 12.7 ,\n')
    rows = {r.event_id: r for r in read_breach_csv(spark, f"{root}/batch.csv").collect()}
    assert rows["E1"].records_affected == 0 and rows["E1"].description == "two\nlines"
    assert rows["E2"].event_date == dt.date(2024, 3, 4) and rows["E2"].records_affected == 12
    assert rows["E2"].industry is None


def test_kev_feed_reader(spark, workspace):
    root = local_dir(workspace)
    # Invented feed snapshot; the second entry has no dueDate field.
    doc = {"catalogVersion": "2024.01.01", "vulnerabilities": [
        {"cveID": "CVE-1", "dateAdded": "2024-01-01", "dueDate": "2024-01-22", "knownRansomwareCampaignUse": "Known"},
        {"cveID": "CVE-2", "dateAdded": "2024-01-03"}]}
    write(f"{root}/feed/snap1.json", json.dumps(doc, indent=2))
    write(f"{root}/feed/snap2.json", json.dumps({"catalogVersion": "x", "vulnerabilities": []}))
    rows = read_kev_feed(spark, f"{root}/feed").orderBy("entry_no").collect()
    assert [(r.entry_no, r.cveID, r.dueDate) for r in rows] == [(0, "CVE-1", "2024-01-22"), (1, "CVE-2", None)]
    assert rows[0].catalog_version == "2024.01.01"


def test_feed_entries_of_a_document_read_by_several_tasks(spark, workspace):
    root, setting = local_dir(workspace), "spark.sql.files.maxPartitionBytes"
    # Invented feed with braces, brackets and quotes in texts, nested fields, other lists and a version behind the entries.
    notes = ['{"cveID": "x"}, [', 'a \\" } ] {', "plain", "{" * 40, '"catalogVersion": "no", "vulnerabilities": [{', "ü\n\\"]
    entries = [{"cveID": f"CVE-{i}", "notes": notes[i % 6] * (i % 4 + 1), "more": {"catalogVersion": "no", "list": [{"a": [{}]}]}}
               for i in range(150)]
    for name, layout in (("flat", None), ("indented", 2)):
        write(f"{root}/feed/{name}.json", json.dumps({
            "title": "{[", "others": [{"cveID": "no"}, {}], "vulnerabilities": entries, "later": [{"cveID": "no"}],
            "catalogVersion": 'v"1'}, indent=layout))
    write(f"{root}/feed/short.json", json.dumps({"vulnerabilities": entries})[:-1])
    before = spark.conf.get(setting)
    spark.conf.set(setting, "1000")
    try:
        assert spark.read.text(f"{root}/feed").rdd.getNumPartitions() > 20
        rows = read_kev_feed(spark, f"{root}/feed").collect()
    finally:
        spark.conf.set(setting, before)
    assert {r.catalog_version for r in rows} == {'v"1'}
    assert sorted((r.file[-1], r.entry_no, r.cveID, r.notes) for r in rows) == [
        (f"{name}.json", i, e["cveID"], e["notes"]) for name in ("flat", "indented") for i, e in enumerate(entries)]
