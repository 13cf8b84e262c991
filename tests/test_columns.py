import datetime as dt

from pyspark.sql import functions as F

from breachwatch.functions.columns import (event_slug, is_plain_decimal, mega_breach, parse_count,
                                           parse_date, ransomware_flag, truthy_flag)
from breachwatch.functions.csvtext import csv_cells


def one_col(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_parse_date_forms(spark):
    values = ["01/15/2024", "1/5/2024", "2024-02-29", " 2024-03-01 ", "2024-03-01T10:11:12",
              "2024-03-01 08:00", "2023-02-29", "02/30/2024", "13/01/2024", "unknown", "", None,
              "2024-3-1", "24-03-01", "2024/03/01", " 2024-01-02 "]
    got = one_col(spark, values, parse_date)
    assert got == [dt.date(2024, 1, 15), dt.date(2024, 1, 5), dt.date(2024, 2, 29), dt.date(2024, 3, 1),
                   dt.date(2024, 3, 1), dt.date(2024, 3, 1), None, None, None, None, None, None,
                   None, None, None, dt.date(2024, 1, 2)]


def test_parse_count_rules(spark):
    values = ["1000000", " 1200 ", "1,200", "12.7", "-12.7", "~500", "n/a", "", None, "0", ".5", "12.",
              "99999999999999999999"]
    assert one_col(spark, values, parse_count) == [1000000, 1200, 0, 12, -12, 0, 0, 0, 0, 0, 0, 12, 0]
    assert one_col(spark, values, is_plain_decimal) == [True, True, False, True, True, False, False, False,
                                                       False, True, True, True, True]


def test_flags(spark):
    assert one_col(spark, ["Yes", "TRUE", "1", "true ", "Known", None, "no"], truthy_flag) == \
        [True, True, True, False, False, False, False]
    assert one_col(spark, ["Ransomware", "RANSOM note", "Theft", None, "ran​som"], ransomware_flag) == \
        [True, True, False, False, False]
    assert one_col(spark, [1000000, 999999, None], mega_breach, "long") == [True, False, False]


def test_event_slug(spark):
    df = spark.createDataFrame(
        [("  Acme   Health ", dt.date(2024, 1, 15)), ("Bay Clinic, Inc.", dt.date(2024, 1, 31)),
         (None, dt.date(2024, 1, 2)), ("Elm Group", None), ("   ", dt.date(2020, 5, 6))],
        "name string, d date")
    got = [r[0] for r in df.select(event_slug("name", "d")).collect()]
    assert got == ["acme-health-20240115", "bay-clinic,-inc.-20240131", "unknown-20240102",
                   "elm-group-unknown", "unknown-20200506"]


def test_csv_cells(spark):
    lines = ['a,b,c', '"Bay Clinic, Inc.",NY,"1,200"', ',x,', '"say ""hi""",2', '', 'only']
    got = one_col(spark, lines, csv_cells)
    assert got == [["a", "b", "c"], ["Bay Clinic, Inc.", "NY", "1,200"], ["", "x", ""],
                   ['say "hi"', "2"], [""], ["only"]]
