"""Rolling metrics of breaches.  All breaches here are made up for the tests."""

import datetime as dt
import random
import statistics

from breachwatch.plans.trends import rolling_metrics


def test_rolling_medians_equal_brute_force_without_sending_the_values_to_every_task(spark):
    rng = random.Random(5)
    rows = [(rng.choice("ab"), dt.date(2020 + m // 12, m % 12 + 1, 9), rng.choice([None, rng.randint(0, 9), rng.randint(0, 10**6)]))
            for m in (rng.choice([*range(5), *range(20, 30)]) for _ in range(300))]
    staged = spark.createDataFrame([(*r, False, False) for r in rows],
                                   "industry string, event_date date, records_affected long, ransomware_flag boolean, mega_breach boolean")
    metrics = rolling_metrics(staged)
    for r in metrics.collect():
        months = [(r.period_start.year - d.year) * 12 + r.period_start.month - d.month for _, d, _ in rows]
        window = [row for row, ago in zip(rows, months) if row[0] == r.industry and 0 <= ago < 12]
        values = [v for _, _, v in window if v is not None]
        assert r.breaches_12m == len(window)
        assert r.median_records_12m == (int(statistics.median(values) + 0.5) if values else None)
    plan = metrics._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "BroadcastHashJoin" in line and "_hi#" in line]
