import pytest
from pyspark.sql import functions as F

from breachwatch.sources.tables import TableStore


def test_publish_versions_and_failed_write_keeps_old(spark, workspace):
    store = TableStore(spark, workspace)
    store.publish(spark.createDataFrame([(1,)], "x int"), "t")
    store.publish(spark.createDataFrame([(2,)], "x int"), "t")
    assert [r.x for r in store.read("t").collect()] == [2]
    failing = spark.range(3).select(F.assert_true(F.col("id") < 0).alias("x"))
    with pytest.raises(Exception):
        store.publish(failing, "t")
    assert [r.x for r in store.read("t").collect()] == [2]


def test_csv_round_trip(spark, workspace):
    store = TableStore(spark, workspace)
    # Invented rows with commas, quotes and an embedded newline.
    df = spark.createDataFrame([("a,b", 'say "hi"', 1), ("line\nbreak", None, 2)], "s string, t string, n long")
    back = store.publish(df, "canon", fmt="csv")
    assert sorted(map(tuple, back.collect()), key=lambda r: r[2]) == sorted(map(tuple, df.collect()), key=lambda r: r[2])


def test_conform_casts_and_defaults(spark):
    import datetime as dt

    from breachwatch.sources.schemas import conform

    now = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([("E1", "5", "extra")], "event_id string, records_affected string, junk string")
    row = conform(df, "breach_staging", now).first()
    assert row.records_affected == 5 and row.ransomware_flag is False and row.mega_breach is False
    assert row.updated_at == now and row.industry is None and "junk" not in row.asDict()


def test_gate_refuses_duplicate_keys(spark):
    import datetime as dt

    from breachwatch.plans.ingest import gate_stored_tables, stored_table_rules

    t = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([("a", t), ("a", t), ("b", None)], "cve_id string, updated_at timestamp")
    counts = {(r.rule, r.column_name): r.violations for r in stored_table_rules(df, "cve_store").collect()}
    assert counts == {("duplicate_key", "cve_id"): 1, ("null_column", "cve_id"): 0, ("null_column", "updated_at"): 1}
    with pytest.raises(ValueError):
        gate_stored_tables(stored_table_rules(df, "cve_store"))


def test_merge_job_refuses_a_store_with_duplicate_keys(spark, workspace):
    import datetime as dt

    from breachwatch.plans.ingest import run_breach_ingest

    t = dt.datetime(2024, 1, 1)
    cols = ("event_id string, event_date date, organization string, industry string, breach_type string, "
            "records_affected long, location string, description string, source_url string, ingested_at timestamp")
    stored = spark.createDataFrame([("E1", None, None, None, None, 1, None, None, None, t)] * 2, cols)
    batches = spark.createDataFrame(
        [(1, 1, t, "E2", "2024-01-01", None, None, None, "5", None, None, None)],
        "batch_id long, line_no long, loaded_at timestamp, event_id string, event_date string, organization string, "
        "industry string, breach_type string, records_affected string, location string, description string, "
        "source_url string")
    store = TableStore(spark, workspace)
    with pytest.raises(ValueError):
        run_breach_ingest(store, stored, batches)
    assert not store.exists("breach_store")


def keyed_rows(spark, rows):
    return spark.createDataFrame(rows, "k string, v long")


def test_merge_writes_only_the_parts_of_changed_keys(spark, workspace):
    from breachwatch.operators.merge import merge_into

    store = TableStore(spark, workspace)
    combine = lambda stored, updates: merge_into(stored, updates, ["k"])
    rows = {f"k{i}": i for i in range(100)}
    store.publish(keyed_rows(spark, list(rows.items())[:-1]), "t")
    store.merge("t", keyed_rows(spark, [("k99", 99)]), ["k"], combine, rows_per_part=10)
    assert store.written_parts("t", 2) == list(range(10))
    for key, value in [("k5", -5), ("new", 1), (None, 0)]:
        rows[key] = value
        merged = store.merge("t", keyed_rows(spark, [(key, value)]), ["k"], combine, rows_per_part=10)
        assert len(store.written_parts("t", store.versions("t")[-1])) == 1
        assert dict(map(tuple, merged.collect())) == rows and merged.count() == len(rows)
    assert store.merge("t", keyed_rows(spark, []), ["k"], combine).count() == len(rows)
    assert store.versions("t") == [1, 2, 3, 4, 5]
    assert dict(map(tuple, store.read_versions("t", [2]).collect()))["k5"] == 5


def test_failed_merge_leaves_the_table_and_growth_adds_parts(spark, workspace):
    from breachwatch.operators.merge import merge_into

    store = TableStore(spark, workspace)
    combine = lambda stored, updates: merge_into(stored, updates, ["k"])
    store.publish(keyed_rows(spark, []), "t")
    store.merge("t", keyed_rows(spark, [("a", 1), ("b", 2)]), ["k"], combine, rows_per_part=10)
    with pytest.raises(Exception):
        store.merge("t", keyed_rows(spark, [("a", 7)]), ["k"], lambda stored, updates: combine(stored, updates).select(
            "k", F.when(F.col("v") == 7, F.raise_error(F.lit("stopped"))).otherwise(F.col("v")).cast("long").alias("v")))
    assert sorted(map(tuple, store.read("t").collect())) == [("a", 1), ("b", 2)]
    store.merge("t", keyed_rows(spark, [(f"k{i}", i) for i in range(58)]), ["k"], combine, rows_per_part=10)
    assert store.written_parts("t", store.versions("t")[-1]) == list(range(6))
    # A table written whole again is read as such, and split by the next merge.
    store.publish(store.read("t").where("k < 'c'"), "t")
    assert store.read("t").count() == 2
    assert store.merge("t", keyed_rows(spark, [("c", 3)]), ["k"], combine, rows_per_part=10).count() == 3


def test_merge_shuffles_every_table_once(spark, workspace, capsys, monkeypatch):
    from breachwatch.operators.merge import merge_newer
    from breachwatch.sources import tables

    store = TableStore(spark, workspace)
    rows = {f"k{i}": i for i in range(100)}
    store.publish(keyed_rows(spark, list(rows.items())), "t")

    def combine(stored, updates):
        merged = merge_newer(stored, updates, ["k"], ["v"])
        merged.explain()
        return merged

    monkeypatch.setattr(tables, "ROWS_PER_TASK", 5, raising=False)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to broadcast
    try:
        merged = store.merge("t", keyed_rows(spark, [("k5", 500), ("new", 1)]), ["k"], combine, rows_per_part=20)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2
    assert dict(map(tuple, merged.collect())) == rows | {"k5": 500, "new": 1}
    # 6 parts, each written by 4 tasks of its own.
    assert store.written_parts("t", 2) == list(range(6)) and len(merged.inputFiles()) <= 24


def test_merge_into_a_table_that_was_split_by_another_hash(spark, workspace):
    from breachwatch.operators.merge import merge_into

    store = TableStore(spark, workspace)
    rows = {f"k{i}": i for i in range(40)}
    label = F.format_string("1-4-%d", F.pmod(F.xxhash64("k"), F.lit(4)))
    (keyed_rows(spark, list(rows.items())).withColumn("_part", label)
     .write.partitionBy("_part").parquet(f"{workspace}/t/v00000001"))
    for key, value in [("k5", -5), ("k6", -6), ("new", 1)]:
        rows[key] = value
        merged = store.merge("t", keyed_rows(spark, [(key, value)]), ["k"],
                             lambda stored, updates: merge_into(stored, updates, ["k"]), rows_per_part=10)
        assert dict(map(tuple, merged.collect())) == rows and merged.count() == len(rows)
    assert [len(store.written_parts("t", v)) for v in store.versions("t")] == [4, 5, 1, 1]


def test_regular_loads_equal_one_merge(spark, workspace):
    from breachwatch.plans.ingest import merge_breaches, merge_catalog, update_breach_store, update_catalog_store
    from breachwatch.sources.tables import load
    from tests_support import data_dir, sorted_rows

    store, tables = TableStore(spark, workspace), data_dir("sf0.001")
    for name, landed, order, update, merge in (
            ("breach_store", "breach_batches", "batch_id", update_breach_store, merge_breaches),
            ("kev_store", "kev_entries", "snapshot_id", update_catalog_store, merge_catalog)):
        base, landed = load(spark, tables, name), load(spark, tables, landed)
        middle = landed.agg(F.median(order)).first()[0]
        store.publish(base, name)
        update(store, landed.where(F.col(order) <= middle))
        got = update(store, landed.where(F.col(order) > middle))
        once = merge(base, landed)
        # A key that both loads insert keeps the time of its first one.
        assert sorted_rows(got.drop("ingested_at")) == sorted_rows(once.drop("ingested_at"))


def test_only_the_result_of_a_block_stays(spark):
    import os

    from breachwatch.sources.tables import materialize, only_result_kept

    def there(df):
        return os.path.exists(df.inputFiles()[0].replace("file://", ""))

    before = materialize(spark.range(1))
    with only_result_kept(spark):
        first = materialize(spark.range(2))
        with only_result_kept(spark):
            inner = materialize(first.union(first))
            middle = materialize(inner.union(inner))
        assert there(first) and not there(inner) and middle.count() == 8
        result = materialize(middle.union(first))
    assert result.count() == 10 and before.count() == 1 and not there(first) and not there(middle)
    with pytest.raises(KeyError), only_result_kept(spark):
        lost = materialize(spark.range(2))
        raise KeyError("stopped")
    assert not there(lost)
