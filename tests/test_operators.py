import datetime as dt
import random
import statistics

from pyspark.sql import functions as F

from breachwatch.operators.median import grouped_median
from breachwatch.operators.merge import latest_per_key, merge_into, merge_newer
from breachwatch.operators.windows import (forward_window_counts, global_rank, month_spine,
                                           suffix_duplicates, top_k)


def test_grouped_median_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for g in range(6):
        n = [1, 2, 3, 50, 401, 2000][g]
        for _ in range(n):
            v = rng.choice([rng.randint(-5, 5), rng.randint(0, 10**6), rng.randint(0, 10**11), None])
            rows.append((g, "hot" if g == 5 else "x", v))
    rows.append((9, "x", None))  # a group with only NULLs has no median
    df = spark.createDataFrame(rows, "g int, k string, v long")
    got = {(r.g, r.k): r.median for r in grouped_median(df, ["g", "k"], "v").collect()}
    for g in range(6):
        vals = [v for gg, _, v in rows if gg == g and v is not None]
        key = (g, "hot" if g == 5 else "x")
        if vals:
            assert float(got[key]) == statistics.median(vals)
    assert (9, "x") not in got


def test_grouped_median_null_key_group(spark):
    df = spark.createDataFrame([(None, 1), (None, 4), ("a", 3)], "k string, v long")
    got = {r.k: float(r.median) for r in grouped_median(df, ["k"], "v").collect()}
    assert got == {None: 2.5, "a": 3.0}


def test_upsert_example_and_idempotence(spark):
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    target = spark.createDataFrame([("a", 1, t0), ("b", 2, t0)], "k string, v long, at timestamp")
    updates = spark.createDataFrame([("b", None, t1), ("c", 3, t1)], "k string, v long, loaded timestamp")
    once = merge_into(target, updates, ["k"], keep_from_target=["at"], insert_values={"at": F.col("loaded")})
    assert sorted(map(tuple, once.collect())) == [("a", 1, t0), ("b", None, t0), ("c", 3, t1)]
    twice = merge_into(once, updates, ["k"], keep_from_target=["at"], insert_values={"at": F.col("loaded")})
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_latest_per_key_keeps_whole_row(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 3, None), ("a", 2, "y"), ("b", 1, "z")],
                               "k string, o int, v string")
    got = sorted(map(tuple, latest_per_key(df, ["k"], ["o"]).collect()))
    assert got == [("a", 3, None), ("b", 1, "z")]


def test_merge_newer_is_order_free(spark):
    base = spark.createDataFrame([("a", "base", None, True)], "k string, v string, o long, _base boolean")
    u1 = spark.createDataFrame([("a", "one", 1), ("b", "one", 1)], "k string, v string, o long")
    u2 = spark.createDataFrame([("a", "two", 2)], "k string, v string, o long")
    forward = merge_newer(merge_newer(base, u1, ["k"], ["o"]), u2, ["k"], ["o"])
    backward = merge_newer(merge_newer(base, u2, ["k"], ["o"]), u1, ["k"], ["o"])
    replay = merge_newer(forward, u2, ["k"], ["o"])
    rows = sorted(map(tuple, forward.collect()))
    assert rows == sorted(map(tuple, backward.collect())) == sorted(map(tuple, replay.collect()))
    assert rows == [("a", "two", 2, True), ("b", "one", 1, False)]


def test_month_spine_has_37_months(spark):
    months = [r[0] for r in month_spine(spark, dt.date(2024, 3, 15)).collect()]
    assert len(months) == 37 and months[0] == dt.date(2021, 3, 1) and months[-1] == dt.date(2024, 3, 1)


def test_forward_window_counts_brute_force(spark):
    rng = random.Random(3)
    days = [dt.date(2021, 1, 1) + dt.timedelta(days=rng.randint(0, 1300)) for _ in range(400)]
    daily = spark.createDataFrame([(d,) for d in days], "day date").groupBy("day").agg(F.count("*").alias("n"))
    spine = month_spine(spark, dt.date(2024, 3, 15))
    got = {r.period_start: (r.w30, r.w90) for r in
           forward_window_counts(daily, spine, {"w30": 30, "w90": 90}).collect()}
    assert len(got) == 37
    for m, (w30, w90) in got.items():
        assert w30 == sum(1 for d in days if m <= d < m + dt.timedelta(days=30))
        assert w90 == sum(1 for d in days if m <= d < m + dt.timedelta(days=90))
        assert w30 <= w90


def test_suffix_duplicates(spark):
    df = spark.createDataFrame([("e1", 1, "x"), ("e1", 2, "x"), ("e1", 3, "y"), ("e1", 5, "x"), ("e2", 1, "x")],
                               "scope string, line int, id string")
    got = sorted(map(tuple, suffix_duplicates(df, "id", ["scope"], ["line"]).collect()))
    assert got == [("e1", 1, "x-dup1"), ("e1", 2, "x-dup2"), ("e1", 3, "y"), ("e1", 5, "x-dup3"), ("e2", 1, "x")]


def test_top_k_and_global_rank(spark):
    df = spark.createDataFrame([(f"id{i:03d}", i % 7) for i in range(200)], "id string, s int")
    order = [F.desc("s"), F.asc("id")]
    expected = sorted(((r.id, r.s) for r in df.collect()), key=lambda t: (-t[1], t[0]))
    top = [(r.id, r.rank) for r in top_k(df, 5, order).collect()]
    assert top == [(expected[i][0], i + 1) for i in range(5)]
    ranks = {r.id: r.rank for r in global_rank(df.repartition(5), order).collect()}
    assert ranks == {idv: i + 1 for i, (idv, _) in enumerate(expected)}


def test_grouped_rank_with_a_hot_group(spark):
    from breachwatch.operators.windows import grouped_rank

    rows = [("hot", i) for i in range(3000)] + [("cold", i) for i in range(5)] + [(None, 7), (None, 3)]
    df = spark.createDataFrame(rows, "g string, o long").repartition(6)
    got = {(r.g, r.o): r.rank for r in grouped_rank(df, ["g"], [F.col("o")]).collect()}
    assert got[("hot", 0)] == 1 and got[("hot", 2999)] == 3000 and got[("cold", 4)] == 5
    assert got[(None, 3)] == 1 and got[(None, 7)] == 2
    assert len(got) == len(rows)


def test_suffix_duplicates_numbers_many_copies_in_order(spark):
    rows = [("e1", i, "x" if i % 3 else "y") for i in range(40)]
    df = spark.createDataFrame(rows, "scope string, line int, id string")
    got = sorted(map(tuple, suffix_duplicates(df, "id", ["scope"], ["line"]).collect()))
    assert len(got) == 40 and ("e1", 38, "x-dup26") in got and ("e1", 39, "y-dup14") in got
