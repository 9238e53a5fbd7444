"""Reports without a closed-form statement: checked against exact counts, brute force and their stated laws."""

import math
import os

import pytest
from pyspark.sql import functions as F

from eyeledger import jobs
from eyeledger.plans import statistics
from tests.oracle import duck


def _betacf(a, b, x):
    # Continued fraction of the incomplete beta function (Lentz's method).
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / d
    h = d
    for m in range(1, 300):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 / (1.0 + aa * d)
        c = 1.0 + aa / c
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 / (1.0 + aa * d)
        c = 1.0 + aa / c
        h *= d * c
    return h


def regularized_beta(x, a, b):
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log(1 - x))
    if x < (a + 1) / (a + b + 2):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1 - x) / b


@pytest.mark.parametrize("r,n", [(0.3, 12), (-0.8, 5), (0.0, 20), (0.99, 4)])
def test_t_test_p_value_matches_incomplete_beta(spark, r, n):
    got = spark.range(1).select(statistics.t_two_sided_p(F.lit(r), F.lit(n))).first()[0]
    df = n - 2
    t2 = r * r * df / (1 - r * r)
    assert got == pytest.approx(regularized_beta(df / (df + t2), df / 2, 0.5), rel=1e-9, abs=1e-12)


def test_differenced_correlation_threshold_and_flags(spark, sf001):
    rows = jobs.differenced_correlation(spark, sf001).collect()
    tests = [r for r in rows if r["p"] is not None]
    for r in rows:
        assert r["n"] >= 3
        assert r["threshold"] == pytest.approx(0.05 / len(tests))
        if r["r"] is not None and abs(r["r"]) < 1:
            assert r["t"] == pytest.approx(r["r"] * math.sqrt(r["n"] - 2) / math.sqrt(1 - r["r"] ** 2))
        assert r["significant"] == (r["p"] is not None and r["p"] < r["threshold"])


def test_client_reach_is_within_five_percent_of_exact(spark, sf001):
    got = {(r["pos"], r["month"]): r["clients"] for r in jobs.client_reach_approx(spark, sf001).collect()}
    sql = """
    WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY exported_at DESC) rn
                 FROM exam_bookings) WHERE rn = 1),
    v AS (SELECT pos, CAST(date_trunc('month', ts) AS DATE) AS month, client_id AS id FROM (
            SELECT *, CASE WHEN regexp_full_match(exam_datetime, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
                      THEN TRY_CAST(exam_datetime AS TIMESTAMP) END AS ts FROM cur WHERE slot_type IS NULL OR slot_type = '')
          WHERE ts >= TIMESTAMP '2023-01-01 00:00:00' AND pos IS NOT NULL AND pos <> 'KVX'),
    l AS (SELECT sale_team AS pos, CAST(date_trunc('month', order_date) AS DATE) AS month, client_unique_id AS id
          FROM order_lines WHERE sale_team IS NOT NULL),
    u AS (SELECT * FROM v UNION ALL SELECT * FROM l)
    SELECT pos, month, count(DISTINCT id) FROM u
    WHERE id IS NOT NULL AND id <> '' AND id <> 'd41d8cd98f00b204e9800998ecf8427e' GROUP BY 1, 2
    """
    exact = {(p, m): n for p, m, n in duck(sf001).execute(sql).fetchall()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n + 1e-9, key


def test_order_value_quantiles_are_within_one_percent_of_rank(spark, sf001):
    got = {(r["sale_team"], r["quarter"]): r for r in jobs.order_value_quantiles_approx(spark, sf001).collect()}
    sql = """
    SELECT sale_team, CAST(date_trunc('quarter', order_date) AS DATE) AS quarter, order_number,
      CAST(coalesce(sum(product_price_gross_in_pln), 0) AS DOUBLE) AS value
    FROM (SELECT DISTINCT * FROM order_lines) GROUP BY 1, 2, 3
    """
    groups = {}
    for team, quarter, _, value in duck(sf001).execute(sql).fetchall():
        groups.setdefault((team, quarter), []).append(value)
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key]["orders"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            ranks = [i for i, v in enumerate(values, start=1) if v == got[key][col]]
            assert ranks, (key, col)
            assert min(abs(rank - q * n) for rank in ranks) <= 0.01 * n + 1, (key, col)


def test_action_items_give_three_to_five_per_city(spark, sf001):
    rows = jobs.action_items(spark, sf001).collect()
    per_city = {}
    for r in rows:
        per_city.setdefault(r["city"], []).append(r)
    assert per_city
    for items in per_city.values():
        assert 3 <= len(items) <= 5
        assert [r["rank"] for r in items] == sorted(r["rank"] for r in items)
        assert all(r["revenue_impact"] >= 0 for r in items)


def test_impact_comes_from_the_metric_itself(spark):
    from eyeledger.plans.strategy import action_items

    # Made up for the test: "P" is behind in everything, "Q" in nothing and has no sales yet.
    metrics = {"bookings": (100.0, 90.0, 95.0), "growth_pct": (-20.0, 5.0, -7.5), "aov": (400.0, 600.0, 500.0), "premium_pct": (30.0, 50.0, 40.0), "cpa": (12.0, 8.0, 10.0)}
    rows = [(city, m, v[i], v[2], v[i] / v[2]) for m, v in metrics.items() for i, city in enumerate("PQ")]
    scorecard = spark.createDataFrame(rows, "city string, metric string, value double, network_mean double, index double")
    sales = spark.createDataFrame([("P", 80_000.0, 60_000.0, 50, 200.0)], "city string, revenue double, glasses_revenue double, shaped_lines long, premium_gap double")
    got = action_items(scorecard, sales).orderBy("city", "rank").collect()
    assert [(r["metric"], round(r["revenue_impact"], 6)) for r in got if r["city"] == "P"] == [
        ("growth_pct", 20_000), ("aov", 15_000), ("bookings", 4_000), ("premium_pct", 1_000), ("cpa", 200)
    ]
    assert [(r["metric"], r["revenue_impact"]) for r in got if r["city"] == "Q"] == [("aov", 0), ("bookings", 0), ("premium_pct", 0)]


def test_shares_sum_to_one_hundred(spark, sf001):
    for job, keys, col in (
        (jobs.source_mix, ["pos", "month"], "share_pct"),
        (jobs.order_frequency, ["city"], "share_pct"),
        (jobs.product_mix, ["kind", "attribute"], "share_pct"),
        (jobs.time_profile, [], "share_pct"),
    ):
        df = job(spark, sf001)
        sums = df.groupBy(*keys).agg(F.sum(col).alias("s")).collect() if keys else [df.agg(F.sum(col).alias("s")).first()]
        assert all(abs(r["s"] - 100.0) < 1e-6 for r in sums), job.__name__


def test_spread_spend_preserves_totals(spark, sf001):
    spread = jobs.spread_spend(spark, sf001).groupBy("campaign_id", "region").agg(F.sum("spend").alias("s"))
    raw = (
        spark.read.parquet(os.path.join(sf001, "ad_region_spend.parquet"))
        .filter("month IS NULL")
        .distinct()
        .groupBy("campaign_id", "region")
        .agg(F.sum("spend").cast("double").alias("t"))
    )
    for r in spread.join(raw, ["campaign_id", "region"], "full").collect():
        assert r["s"] == pytest.approx(r["t"])


def test_normalized_spend_sums_to_account_cost(spark, sf001):
    n = jobs.normalize_regional_spend(spark, sf001).filter("factor IS NOT NULL")
    per_pm = n.groupBy("platform", "month").agg(F.sum("normalized_spend").alias("s"), F.first("factor").alias("f"), F.sum("regional_spend").alias("r"))
    for row in per_pm.collect():
        assert row["s"] == pytest.approx(row["f"] * row["r"], rel=1e-9)


def test_rollup_levels_add_up(spark, sf001):
    df = jobs.booking_rollup(spark, sf001)
    stores = df.filter("level = 'store'").groupBy("area", "month").agg(F.sum("bookings").alias("b"))
    areas = df.filter("level = 'area'").select("area", "month", F.col("bookings").alias("a"))
    assert stores.join(areas, ["area", "month"], "full").filter("a IS NULL OR b IS NULL OR a <> b").count() == 0
    network = df.filter("level = 'network'").select("month", F.col("bookings").alias("n"))
    per_month = df.filter("level = 'area'").groupBy("month").agg(F.sum("bookings").alias("s"))
    assert network.join(per_month, "month", "full").filter("n IS NULL OR s IS NULL OR n <> s").count() == 0


def test_drilldown_years_equal_their_months(spark, sf001):
    df = jobs.time_drilldown(spark, sf001)
    years = df.filter("grain = 'year'").select(F.year("period_start").alias("y"), "bookings", "done")
    months = df.filter("grain = 'month'").groupBy(F.year("period_start").alias("y")).agg(
        F.sum("bookings").alias("mb"), F.sum("done").alias("md")
    )
    bad = years.join(months, "y", "full").filter("bookings <> mb OR done <> md OR mb IS NULL OR bookings IS NULL")
    assert bad.count() == 0


@pytest.mark.parametrize("seed,n,q", [(1, 1, 0.9), (2, 10, 0.9), (3, 57, 0.99), (4, 400, 0.9), (5, 400, 0.5)])
def test_exact_nearest_rank_matches_sorting(spark, seed, n, q):
    import random
    from decimal import Decimal

    from eyeledger.operators.measures import exact_nearest_rank

    rng = random.Random(seed)
    # Made-up amounts with repeats, spread over many whole units and within a unit.
    values = [Decimal(rng.choice([rng.randint(0, 300000), rng.randint(100, 130)])) / 100 for _ in range(n)]
    df = spark.createDataFrame([(v,) for v in values], "ltv decimal(18,2)")
    got = exact_nearest_rank(df, "ltv", q).first()["ltv"]
    ordered = sorted(values)
    assert got == ordered[math.ceil(q * n - 1e-9) - 1]


def test_city_figures_equal_network_figures_on_that_citys_facts(spark, sf001):
    from eyeledger.plans import bookings
    from eyeledger.sources.tables import Landed

    t = Landed(spark, sf001)
    by_city = {(r["city"], r["metric"]): r for r in jobs.kpi_by_city(spark, sf001).collect()}
    for city in ("Brzozowiec", "Grabin"):
        codes = t.stores.filter(F.col("city") == city).select("pos_code")
        scoped_bookings = t.bookings.join(codes.withColumnRenamed("pos_code", "pos"), "pos", "left_semi")
        scoped_lines = t.lines.join(codes.withColumnRenamed("pos_code", "sale_team"), "sale_team", "left_semi")
        network = bookings.kpi_summary(scoped_bookings, scoped_lines, t.customers).collect()
        assert network
        for r in network:
            got = by_city[(city, r["metric"])]
            for col in ("current", "prior", "change_pct"):
                if r[col] is None:
                    assert got[col] is None, (city, r["metric"], col)
                else:
                    assert got[col] == pytest.approx(r[col], rel=1e-9), (city, r["metric"], col)
