"""Reference SQL (DuckDB) for the strategy views."""

from eyeledger.plans.customers_sql import PHONE_BOOKING_LINKS
from eyeledger.plans.marketing_sql import AD_SPEND_MONTHLY_CITY, BRAND_CLICKS
from eyeledger.plans.sqlparts import LINES, VISITS, money_sum

CUR = "BETWEEN DATE '2025-04-01' AND DATE '2026-03-31'"
PRIOR = "BETWEEN DATE '2024-04-01' AND DATE '2025-03-31'"

SCALING_LEVER = f"""
WITH {VISITS}, links AS ({PHONE_BOOKING_LINKS}),
rev AS (SELECT year AS yr, CAST(sum(revenue) AS DOUBLE) AS r FROM (SELECT DISTINCT * FROM phone_orders)
        WHERE order_number IN (SELECT order_number FROM links) AND year IN (2024, 2025) GROUP BY 1),
vy AS (SELECT CAST(year(exam_ts) AS INTEGER) AS yr, count(*) AS n FROM vis
       WHERE (pos IS NULL OR pos <> 'KVX') AND year(exam_ts) IN (2024, 2025) GROUP BY 1),
cost AS (SELECT CAST(year(day) AS INTEGER) AS yr, sum(cost_micros) / CAST(1000000 AS DOUBLE) AS c
         FROM (SELECT DISTINCT * FROM ad_campaign_days) WHERE year(day) IN (2024, 2025) GROUP BY 1),
py AS (SELECT vy.yr, rev.r / vy.n AS rpb, cost.c / vy.n AS cpa FROM vy LEFT JOIN rev ON rev.yr = vy.yr
       LEFT JOIN cost ON cost.yr = vy.yr),
g AS (SELECT CASE WHEN f > 0 THEN pow(l / f, 1.0) - 1 END AS cagr, l
      FROM (SELECT (SELECT rpb FROM py WHERE yr = 2024) AS f, (SELECT rpb FROM py WHERE yr = 2025) AS l))
SELECT yr AS year, false AS projected, rpb AS revenue_per_booking, cpa, rpb - cpa AS margin, (SELECT cagr FROM g) AS cagr FROM py
UNION ALL SELECT 2026, true, l * (1 + cagr), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), cagr FROM g
"""

CPA_HEADROOM = f"""
WITH sl AS ({SCALING_LEVER}), {VISITS},
d AS (SELECT CAST(count(*) FILTER (WHERE status_post = 'done') AS DOUBLE) / NULLIF(count(*), 0) AS done_rate FROM vis
      WHERE (pos IS NULL OR pos <> 'KVX') AND year(exam_ts) = 2025),
x AS (SELECT (SELECT revenue_per_booking FROM sl WHERE projected) AS projected, d.done_rate,
        (SELECT cpa FROM sl WHERE NOT projected AND year = 2025) AS current_cpa FROM d)
SELECT projected, done_rate, current_cpa, projected * done_rate AS break_even_cpa,
  projected * done_rate - current_cpa AS headroom FROM x
"""

GROWTH_POTENTIAL = f"""
WITH {VISITS}, {LINES},
dim AS (SELECT pos_code AS pos, city, opened_date, closed_date FROM store_directory WHERE pos_code <> 'KVX'),
months AS (SELECT CAST(unnest(generate_series(DATE '2025-04-01', DATE '2026-03-01', INTERVAL 1 MONTH)) AS DATE) AS month),
cap AS (SELECT d.city, 520 * count(*) AS capacity FROM dim d, months m
        WHERE d.opened_date <= m.month AND (d.closed_date IS NULL OR d.closed_date >= CAST(m.month + INTERVAL 1 MONTH AS DATE))
        GROUP BY 1),
v AS (SELECT d.city, count(*) AS n FROM vis JOIN dim d ON vis.pos = d.pos WHERE vis.exam_date {CUR} GROUP BY 1),
a AS (SELECT d.city, CAST(sum(product_price_gross_in_pln) AS DOUBLE) / count(*) AS aov
      FROM lines JOIN dim d ON lines.sale_team = d.pos WHERE lines.order_date {CUR} AND lines.is_glasses = 1 GROUP BY 1),
pc AS (SELECT cap.city, coalesce(v.n, 0) / cap.capacity AS utilization, a.aov FROM cap
       LEFT JOIN v ON v.city = cap.city LEFT JOIN a ON a.city = cap.city WHERE cap.capacity > 0),
b AS (SELECT max(aov) AS best FROM pc),
g AS (SELECT pc.city, pc.utilization, greatest(0.0, 1.0 - pc.utilization) AS unused, pc.aov,
        CASE WHEN b.best <> 0 THEN (b.best - pc.aov) / b.best END AS aov_gap FROM pc, b)
SELECT city, utilization, unused, aov, aov_gap, 0.5 * unused + 0.5 * aov_gap AS score, unused * aov_gap AS score_product FROM g
"""

CITY_SCORECARD = f"""
WITH {VISITS}, {LINES}, sp AS ({AD_SPEND_MONTHLY_CITY}), {BRAND_CLICKS},
dim AS (SELECT pos_code AS pos, city FROM store_directory
        WHERE pos_code <> 'KVX' AND city NOT IN (SELECT city FROM store_directory WHERE pos_code = 'KVX')),
cities AS (SELECT DISTINCT city FROM dim),
v AS (SELECT d.city, count(*) FILTER (WHERE vis.exam_date {CUR}) AS cur, count(*) FILTER (WHERE vis.exam_date {PRIOR}) AS pri
      FROM vis JOIN dim d ON vis.pos = d.pos GROUP BY 1),
l AS (SELECT d.city, CAST(sum(product_price_gross_in_pln) AS DOUBLE) / count(*) AS aov,
        count(*) FILTER (WHERE product_construction = 'Asfera') AS asf, count(*) FILTER (WHERE product_construction = 'Sfera') AS sf
      FROM lines JOIN dim d ON lines.sale_team = d.pos WHERE lines.is_glasses = 1 AND lines.order_date {CUR} GROUP BY 1),
s AS (SELECT city, {money_sum('total_spend')} AS spend FROM sp WHERE month BETWEEN DATE '2025-04-01' AND DATE '2026-03-01'
      GROUP BY 1),
c AS (SELECT city, sum(brand_clicks) AS clicks FROM bc WHERE month BETWEEN DATE '2025-04-01' AND DATE '2026-03-01' GROUP BY 1),
w AS (SELECT cities.city, CAST(coalesce(v.cur, 0) AS DOUBLE) AS bookings,
        CASE WHEN coalesce(v.pri, 0) <> 0 THEN 100.0 * (coalesce(v.cur, 0) - v.pri) / v.pri END AS growth_pct, l.aov,
        CASE WHEN l.asf + l.sf > 0 THEN 100.0 * l.asf / (l.asf + l.sf) END AS premium_pct,
        CASE WHEN coalesce(v.cur, 0) <> 0 THEN coalesce(s.spend, 0.0) / v.cur END AS cpa,
        CAST(coalesce(c.clicks, 0) AS DOUBLE) AS brand_clicks
      FROM cities LEFT JOIN v ON v.city = cities.city LEFT JOIN l ON l.city = cities.city
      LEFT JOIN s ON s.city = cities.city LEFT JOIN c ON c.city = cities.city),
long AS (SELECT city, 'bookings' AS metric, bookings AS value FROM w UNION ALL SELECT city, 'growth_pct', growth_pct FROM w
         UNION ALL SELECT city, 'aov', aov FROM w UNION ALL SELECT city, 'premium_pct', premium_pct FROM w
         UNION ALL SELECT city, 'cpa', cpa FROM w UNION ALL SELECT city, 'brand_clicks', brand_clicks FROM w)
SELECT city, metric, value, avg(value) OVER (PARTITION BY metric) AS network_mean,
  CASE WHEN avg(value) OVER (PARTITION BY metric) <> 0 THEN value / avg(value) OVER (PARTITION BY metric) END AS index
FROM long
"""

COMPARE_CITIES = f"""
WITH sc AS ({CITY_SCORECARD})
SELECT m.metric, a.value AS value_a, b.value AS value_b, a.value - b.value AS delta,
  CASE WHEN b.value <> 0 THEN 100.0 * (a.value - b.value) / b.value END AS delta_pct
FROM (SELECT DISTINCT metric FROM sc) m
LEFT JOIN sc a ON a.metric = m.metric AND a.city = 'Brzozowiec'
LEFT JOIN sc b ON b.metric = m.metric AND b.city = 'Czarnolesie'
"""

DIP_DIAGNOSIS = f"""
WITH {VISITS},
v AS (SELECT * FROM vis WHERE (pos IS NULL OR pos <> 'KVX')
        AND month IN (DATE '2025-07-01', DATE '2025-08-01', DATE '2025-09-01', DATE '2024-08-01')),
long AS (SELECT 'pos' AS dimension, coalesce(pos, 'unknown') AS segment, month FROM v
         UNION ALL SELECT 'source', coalesce(source, 'unknown'), month FROM v
         UNION ALL SELECT 'status_post', coalesce(status_post, 'unknown'), month FROM v),
a AS (SELECT dimension, segment, count(*) FILTER (WHERE month = DATE '2025-07-01') AS "before",
        count(*) FILTER (WHERE month = DATE '2025-08-01') AS during, count(*) FILTER (WHERE month = DATE '2025-09-01') AS "after",
        count(*) FILTER (WHERE month = DATE '2024-08-01') AS year_ago FROM long GROUP BY 1, 2)
SELECT dimension, segment, "before", during, "after", year_ago, during - "before" AS change,
  CASE WHEN sum(during - "before") OVER (PARTITION BY dimension) <> 0
       THEN 100.0 * (during - "before") / sum(during - "before") OVER (PARTITION BY dimension) END AS share_of_change_pct
FROM a
"""
