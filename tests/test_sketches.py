"""Approximate answers stay inside their stated error bounds."""

from __future__ import annotations

import random



from rows import landed, row
from starmart.operators.sketches import heavy_hitters
from starmart.plans.atm.approx import approx_amount_quantiles, approx_distinct_atms_by_city


def test_heavy_hitters_bounds(spark):
    rnd = random.Random(5)
    # One hot machine with a third of the rows, a few busy ones and a long tail.
    ids = [7] * 20000 + [rnd.choice([1, 2, 3]) for _ in range(15000)] + [rnd.randint(100, 5000) for _ in range(25000)]
    rnd.shuffle(ids)
    df = spark.createDataFrame([(i,) for i in ids], "atm_id int").repartition(6)
    n = len(ids)
    m = 50
    got = {r.atm_id: r.estimated_count for r in heavy_hitters(df, "atm_id", 10, m).collect()}
    true = {r.atm_id: r["count"] for r in df.groupBy("atm_id").count().collect()}
    for k, est in got.items():
        assert true[k] <= est <= true[k] + n / (m + 1)
    for k, c in true.items():
        if c > n / 10:
            assert k in got


def test_quantile_rank_error(spark):
    rnd = random.Random(3)
    amounts = [float(rnd.choice([100, 200, 300, 500, 1000]) + rnd.random()) for _ in range(5000)]
    feed = landed(spark, [row(transaction_amount=a, day=1 + i % 28, hour=i % 24) for i, a in enumerate(amounts)])
    r = approx_amount_quantiles(feed).collect()[0]
    s = sorted(amounts)
    n = len(s)
    for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75), (0.99, r.q99)):
        lo = sum(1 for x in s if x < v)
        hi = sum(1 for x in s if x <= v)
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
    assert r.n == n


def test_distinct_estimates(spark):
    feed = landed(spark, [row(atm_id=i % 300, weather_city_id=1, day=1 + i % 20) for i in range(3000)])
    r = approx_distinct_atms_by_city(feed).collect()[0]
    assert abs(r.machines - 300) <= 0.05 * 300
    exact_days = feed.select("atm_id", "day").distinct().count()
    assert abs(r.machine_days - exact_days) <= 0.05 * exact_days

