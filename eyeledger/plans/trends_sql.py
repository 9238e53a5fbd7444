"""Reference SQL (DuckDB) of the reports on developments over time."""

from eyeledger.plans.marketing_sql import AD_SPEND_MONTHLY_CITY
from eyeledger.plans.marts_sql import ELIGIBLE
from eyeledger.plans.sqlparts import LINES, VISITS

AGE_CITY_TREND = f"""WITH {LINES}, {ELIGIBLE},
j AS (SELECT s.area, e.age_group, l.* FROM lines l JOIN elig e ON l.client_unique_id = e.unique_id JOIN store_directory s ON s.pos_code = l.sale_team
  WHERE l.is_glasses = 1 AND l.order_date >= DATE '2023-01-01' AND l.sale_team NOT IN ('eKV', 'KVX') AND l.client_unique_id <> '' AND e.age_group IS NOT NULL),
p AS (SELECT DISTINCT month, month AS lo, month + INTERVAL 1 MONTH AS hi FROM j UNION ALL SELECT NULL, DATE '2025-04-01', DATE '2026-04-01'),
now AS (SELECT area, age_group, p.month, p.lo, p.hi, coalesce(sum(product_price_gross_in_pln), 0) AS revenue, count(DISTINCT order_number) AS orders,
  count(DISTINCT client_unique_id) AS clients FROM p JOIN j ON order_date >= lo AND order_date < hi GROUP BY ALL)
SELECT area, age_group, month, CAST(revenue AS DECIMAL(28,2)) AS revenue, orders, clients, CAST(revenue AS DOUBLE) / nullif(orders, 0) AS aov,
  100.0 * CAST(revenue AS DOUBLE) / nullif(CAST(sum(revenue) OVER (PARTITION BY area, lo, hi) AS DOUBLE), 0) AS share_pct,
  100.0 * CAST(revenue - earlier AS DOUBLE) / nullif(CAST(earlier AS DOUBLE), 0) AS yoy_pct
FROM (SELECT *, (SELECT sum(product_price_gross_in_pln) FROM j WHERE j.area = now.area AND j.age_group = now.age_group
  AND order_date >= lo - INTERVAL 1 YEAR AND order_date < hi - INTERVAL 1 YEAR) AS earlier FROM now)"""

SPEND_FILL_CORRELATION = f"""WITH {VISITS}, sp AS ({AD_SPEND_MONTHLY_CITY}),
f AS (SELECT s.city, v.month, 100.0 * count(*) / (520 * count(DISTINCT v.pos)) AS fill FROM vis v JOIN store_directory s ON s.pos_code = v.pos
  WHERE v.pos <> 'KVX' AND v.month BETWEEN DATE '2023-01-01' AND DATE '2026-03-01' GROUP BY 1, 2),
u AS (SELECT city, month, 'meta' AS platform, meta_spend AS spend FROM sp UNION ALL SELECT city, month, 'google', google_spend FROM sp),
g AS (SELECT u.city, platform, count(*) AS n, count(*) >= 3 AND min(spend) < max(spend) AND min(fill) < max(fill) AS varied,
  corr(spend, fill) AS r, 5000 * regr_slope(fill, spend) AS slope
  FROM u JOIN f ON f.city = u.city AND f.month = u.month + INTERVAL 1 MONTH GROUP BY 1, 2)
SELECT city, platform, n, CASE WHEN varied THEN r END AS r, CASE WHEN varied THEN slope END AS effect_5k_pts FROM g"""

REPURCHASE_CURVE = """WITH d AS (SELECT DISTINCT client_unique_id AS c, order_date AS d FROM order_lines
  WHERE is_glasses = 1 AND order_date <= DATE '2026-04-12' AND client_unique_id NOT IN ('', 'd41d8cd98f00b204e9800998ecf8427e')),
f AS (SELECT c, min(d) AS a FROM d GROUP BY 1),
n AS (SELECT f.c, a, min(d) AS b FROM f LEFT JOIN d ON d.c = f.c AND d > a GROUP BY 1, 2),
s AS (SELECT year(a) AS y, b IS NOT NULL AS back, coalesce(b, DATE '2026-04-12') AS e, datediff('month', a, e) - CAST(day(e) < day(a) AS INT) AS span FROM n),
g AS (SELECT y AS first_year, * FROM s UNION ALL SELECT NULL, * FROM s),
m AS (SELECT first_year, unnest(range(max(span) + 1)) AS months FROM g GROUP BY 1),
r AS (SELECT m.first_year, m.months, count(*) FILTER (span >= months) AS at_risk, count(*) FILTER (span = months AND back) AS returned
  FROM m JOIN g ON g.first_year IS NOT DISTINCT FROM m.first_year GROUP BY 1, 2)
SELECT CAST(first_year AS INT) AS first_year, CAST(months AS INT) AS months, at_risk, returned,
  100 * (1 - product(1 - returned / at_risk) OVER (PARTITION BY first_year ORDER BY months)) AS returned_pct FROM r"""

STATE = """registration_date, registration_datetime, exam_datetime, source, status_post, source_cancellation, cancellation_datetime, pos,
  client_id, client_name, prescription_id, remote_examination, slot_type"""

BOOKING_HISTORY = f"""WITH d AS (SELECT DISTINCT * FROM exam_bookings),
n AS (SELECT *, row({STATE}) AS state, row_number() OVER (PARTITION BY event_id ORDER BY exported_at) AS i FROM d),
c AS (SELECT n.* FROM n LEFT JOIN n p ON p.event_id = n.event_id AND p.i = n.i - 1 WHERE n.i = 1 OR n.state IS DISTINCT FROM p.state)
SELECT event_id, exported_at AS valid_from, lead(exported_at) OVER (PARTITION BY event_id ORDER BY exported_at) AS valid_to, {STATE} FROM c"""
