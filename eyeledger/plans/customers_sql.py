"""Reference SQL (DuckDB) for the customer analyses."""

from eyeledger.plans.marts_sql import ELIGIBLE, SALES_DEMOGRAPHICS
from eyeledger.plans.sqlparts import CURRENT_BOOKINGS, LINES, VISITS, cents, half_even

# Three spellings of each order phone hashed and matched to the booking client hashes.
PHONE_BOOKING_LINKS = f"""
WITH {CURRENT_BOOKINGS},
clients AS (SELECT DISTINCT client_id FROM cur WHERE client_id IS NOT NULL AND client_id <> ''),
p AS (SELECT order_number, regexp_replace(phone, '[ -]', '', 'g') AS p FROM phone_orders WHERE phone IS NOT NULL),
k AS (SELECT order_number, CASE WHEN regexp_full_match(p, '\\+?48\\d{{9}}') THEN right(p, 9) ELSE p END AS phone_key FROM p),
s AS (SELECT order_number, phone_key, md5(phone_key) AS h FROM k
      UNION ALL SELECT order_number, phone_key, md5('48' || phone_key) FROM k
      UNION ALL SELECT order_number, phone_key, md5('+48' || phone_key) FROM k)
SELECT DISTINCT s.order_number, s.h AS client_id, s.phone_key FROM s JOIN clients c ON c.client_id = s.h
"""

KINDS = """kinds AS (
  SELECT unique_id, CASE WHEN max(CASE WHEN customer_type = 'NOWY' THEN 1 ELSE 0 END) = 1 THEN 'new' ELSE 'returning' END AS kind
  FROM customer_profiles GROUP BY unique_id
)"""


def kind_of(client: str) -> str:
    return f"CASE WHEN {client} IS NULL OR {client} = '' OR k.kind IS NULL THEN 'unknown' ELSE k.kind END"


MATCH_RATE = f"""
WITH {VISITS}, links AS ({PHONE_BOOKING_LINKS}),
ids AS (SELECT DISTINCT client_id FROM links),
v AS (SELECT client_id FROM vis WHERE pos IS NULL OR pos <> 'KVX'),
c AS (SELECT count(*) FILTER (WHERE client_id IN (SELECT client_id FROM ids)) AS matched_bookings, count(*) AS total_bookings FROM v)
SELECT (SELECT count(*) FROM ids) AS matched_hashes, matched_bookings, total_bookings,
  100.0 * matched_bookings / NULLIF(total_bookings, 0) AS match_pct
FROM c
"""

EXAM_AOV_UPLIFT = f"""
WITH links AS ({PHONE_BOOKING_LINKS}),
o AS (SELECT DISTINCT * FROM phone_orders),
w AS (SELECT revenue, order_number IN (SELECT order_number FROM links) AS ex FROM o WHERE revenue IS NOT NULL),
a AS (SELECT CAST(sum(revenue) FILTER (WHERE ex) AS DOUBLE) / NULLIF(count(*) FILTER (WHERE ex), 0) AS aov_with_exam,
        CAST(sum(revenue) FILTER (WHERE NOT ex) AS DOUBLE) / NULLIF(count(*) FILTER (WHERE NOT ex), 0) AS aov_without_exam,
        count(*) FILTER (WHERE ex) AS orders_with_exam, count(*) FILTER (WHERE NOT ex) AS orders_without_exam FROM w)
SELECT aov_with_exam, aov_without_exam,
  CASE WHEN aov_without_exam <> 0 THEN 100.0 * (aov_with_exam - aov_without_exam) / aov_without_exam END AS uplift_pct,
  orders_with_exam, orders_without_exam
FROM a
"""

CUSTOMER_LTV = f"""
WITH {VISITS}, links AS ({PHONE_BOOKING_LINKS}),
o AS (SELECT DISTINCT * FROM phone_orders),
lk AS (SELECT DISTINCT phone_key, order_number FROM links),
ltv AS (SELECT lk.phone_key, coalesce(sum(o.revenue), 0) AS ltv FROM lk JOIN o ON o.order_number = lk.order_number GROUP BY 1),
ranked AS (SELECT ltv, row_number() OVER (ORDER BY ltv) AS rn, count(*) OVER () AS n FROM ltv),
done AS (SELECT count(*) AS d FROM vis WHERE (pos IS NULL OR pos <> 'KVX') AND exam_date >= DATE '2023-01-01' AND status_post = 'done'
           AND client_id IN (SELECT client_id FROM links))
SELECT (SELECT count(*) FROM ltv) AS clients,
  (SELECT CAST(sum(ltv) AS DOUBLE) / count(*) FROM ltv) AS mean_ltv,
  (SELECT CAST(min(ltv) AS DOUBLE) FROM ranked WHERE rn >= ceil(0.9 * n - 1e-9)) AS p90_ltv,
  (SELECT CAST(min(ltv) AS DOUBLE) FROM ranked WHERE rn >= ceil(0.99 * n - 1e-9)) AS p99_ltv,
  (SELECT CAST(sum(ltv) AS DOUBLE) FROM ltv) / NULLIF((SELECT d FROM done), 0) AS revenue_per_done
"""

BOOKING_CONVERSION = f"""
WITH {VISITS}, links AS ({PHONE_BOOKING_LINKS}),
done AS (SELECT DISTINCT client_id, CAST(year(exam_ts) AS INTEGER) AS yr FROM vis
         WHERE (pos IS NULL OR pos <> 'KVX') AND exam_date >= DATE '2023-01-01' AND status_post = 'done'),
examined AS (SELECT DISTINCT l.phone_key, d.yr FROM done d JOIN links l ON l.client_id = d.client_id),
buyers AS (SELECT DISTINCT l.phone_key, o.year AS yr FROM links l JOIN (SELECT DISTINCT * FROM phone_orders) o
           ON o.order_number = l.order_number)
SELECT e.yr AS year, count(*) AS examined, count(b.phone_key) AS bought, 100.0 * count(b.phone_key) / count(*) AS conversion_pct
FROM examined e LEFT JOIN buyers b ON b.phone_key = e.phone_key AND b.yr = e.yr
GROUP BY e.yr
"""

WINBACK_AUDIENCES = f"""
WITH {VISITS}, links AS ({PHONE_BOOKING_LINKS}),
o AS (SELECT DISTINCT * FROM phone_orders),
unlinked AS (SELECT regexp_replace(phone, '[ -]', '', 'g') AS p FROM o
             WHERE phone IS NOT NULL AND order_number NOT IN (SELECT order_number FROM links)),
keys AS (SELECT CASE WHEN regexp_full_match(p, '\\+?48\\d{{9}}') THEN right(p, 9) ELSE p END AS phone_key FROM unlinked),
v AS (SELECT * FROM vis WHERE (pos IS NULL OR pos <> 'KVX') AND exam_date >= DATE '2023-01-01' AND client_id IS NOT NULL AND client_id <> ''
        AND exam_date <= DATE '2026-04-12'),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY exam_ts DESC, event_id DESC) AS r FROM v)
         WHERE r = 1),
rpb AS (SELECT CAST((SELECT sum(revenue) FROM o WHERE order_number IN (SELECT order_number FROM links)) AS DOUBLE)
               / NULLIF((SELECT count(*) FROM v), 0) AS x),
sizes AS (
  SELECT 'buyers_no_exam' AS audience, (SELECT count(DISTINCT phone_key) FROM keys) AS size, CAST(0.05 AS DOUBLE) AS rate
  UNION ALL SELECT 'lapsed', (SELECT count(*) FROM last WHERE status_post = 'done' AND exam_date < DATE '2025-04-12'),
    CAST(0.10 AS DOUBLE)
  UNION ALL SELECT 'cancelled', (SELECT count(*) FROM last WHERE status_post = 'canceled'), CAST(0.15 AS DOUBLE))
SELECT audience, size, rate, size * rate * (SELECT x FROM rpb) AS value FROM sizes
"""

NEW_VS_RETURNING = f"""
WITH {VISITS}, {LINES}, {KINDS},
v AS (SELECT vis.month, {kind_of('vis.client_id')} AS kind FROM vis LEFT JOIN kinds k ON vis.client_id = k.unique_id
      WHERE vis.exam_ts >= TIMESTAMP '2023-01-01 00:00:00' AND (vis.pos IS NULL OR vis.pos <> 'KVX')),
l AS (SELECT lines.month, {kind_of('lines.client_unique_id')} AS kind, product_price_gross_in_pln AS price, is_glasses
      FROM lines LEFT JOIN kinds k ON lines.client_unique_id = k.unique_id
      WHERE order_date >= DATE '2023-01-01' AND (sale_team IS NULL OR sale_team NOT IN ('eKV', 'KVX'))),
u AS (SELECT month, kind, 1 AS b, CAST(NULL AS DECIMAL(18,2)) AS price, CAST(NULL AS INTEGER) AS is_glasses FROM v
      UNION ALL SELECT month, kind, 0, price, is_glasses FROM l),
a AS (SELECT month, kind, CAST(sum(b) AS BIGINT) AS bookings, CAST(coalesce(sum(price), 0) AS DECIMAL(28,2)) AS revenue,
        CAST(sum(price) FILTER (WHERE is_glasses = 1) AS DOUBLE) / NULLIF(count(*) FILTER (WHERE is_glasses = 1), 0) AS aov
      FROM u GROUP BY 1, 2)
SELECT month, kind, bookings, revenue, aov,
  100.0 * bookings / NULLIF(sum(bookings) OVER (PARTITION BY month), 0) AS bookings_share_pct,
  100.0 * CAST(revenue AS DOUBLE) / NULLIF(CAST(sum(revenue) OVER (PARTITION BY month) AS DOUBLE), 0) AS revenue_share_pct
FROM a
"""

DEMOGRAPHIC_SHIFT = f"""
WITH {LINES}, {ELIGIBLE},
j AS (SELECT l.order_number, CAST(year(l.order_date) AS INTEGER) AS yr, e.age_group, e.sex, e.age,
        l.product_price_gross_in_pln AS price
      FROM lines l JOIN elig e ON l.client_unique_id = e.unique_id
      WHERE l.is_glasses = 1 AND l.order_date >= DATE '2023-01-01' AND l.sale_team IS NOT NULL
        AND l.sale_team NOT IN ('eKV', 'KVX') AND l.client_unique_id IS NOT NULL AND l.client_unique_id <> ''
        AND e.age_group IS NOT NULL),
g AS (SELECT yr, age_group, sex, count(DISTINCT order_number) AS orders, sum(price) AS revenue FROM j GROUP BY 1, 2, 3),
y AS (SELECT yr, count(DISTINCT order_number) AS yo,
        count(DISTINCT order_number) FILTER (WHERE sex = 'female' AND age BETWEEN 25 AND 44) AS w FROM j GROUP BY 1),
s AS (SELECT g.*, 100.0 * g.orders / y.yo AS share_pct, 100.0 * y.w / y.yo AS women FROM g JOIN y ON y.yr = g.yr)
SELECT s.yr AS year, s.age_group, s.sex, s.orders, s.share_pct, s.share_pct - p.share_pct AS shift_pts,
  CAST(s.revenue AS DOUBLE) / s.orders AS aov, s.women AS women_25_44_pct
FROM s LEFT JOIN s p ON p.yr = s.yr - 1 AND p.age_group = s.age_group AND p.sex = s.sex
"""

CUSTOMER_RETENTION = """
WITH c AS (SELECT client_unique_id, min(order_date) AS f, max(order_date) AS l FROM order_lines
           WHERE client_unique_id IS NOT NULL AND client_unique_id <> ''
             AND client_unique_id <> 'd41d8cd98f00b204e9800998ecf8427e'
           GROUP BY 1)
SELECT CAST(year(f) AS INTEGER) AS first_year, count(*) AS new_clients, count(*) FILTER (WHERE l > f) AS returned_clients,
  100.0 * count(*) FILTER (WHERE l > f) / count(*) AS retention_pct
FROM c GROUP BY 1
"""

ORDER_FREQUENCY = """
WITH c AS (SELECT city, CASE WHEN regexp_full_match(orders, '[0-9]+') THEN TRY_CAST(orders AS BIGINT) END AS n
           FROM customer_profiles WHERE city IS NOT NULL AND city <> ''),
b AS (SELECT city, CASE WHEN n = 1 THEN '1' WHEN n = 2 THEN '2' WHEN n = 3 THEN '3' WHEN n BETWEEN 4 AND 5 THEN '4-5'
                        WHEN n >= 6 THEN '6+' END AS bucket FROM c),
a AS (SELECT city, bucket, count(*) AS customers FROM b WHERE bucket IS NOT NULL GROUP BY 1, 2)
SELECT city, bucket, customers, 100.0 * customers / sum(customers) OVER (PARTITION BY city) AS share_pct FROM a
"""

DAILY_EVENTS = f"""
WITH {VISITS}, {KINDS},
v AS (SELECT vis.exam_date, vis.pos, vis.status_post, s.area, {kind_of('vis.client_id')} AS kind
      FROM vis JOIN store_directory s ON vis.pos = s.pos_code LEFT JOIN kinds k ON vis.client_id = k.unique_id
      WHERE vis.pos <> 'KVX' AND vis.exam_date >= DATE '2026-01-12')
SELECT exam_date AS day, pos, area, count(*) AS bookings,
  count(*) FILTER (WHERE status_post = 'done') AS done, count(*) FILTER (WHERE status_post = 'canceled') AS canceled,
  count(*) FILTER (WHERE kind = 'new') AS new_bookings, count(*) FILTER (WHERE kind = 'returning') AS returning_bookings,
  count(*) FILTER (WHERE kind = 'unknown') AS unknown_bookings
FROM v GROUP BY 1, 2, 3
"""

DAILY_SALES = f"""
WITH {LINES}
SELECT l.order_date AS day, l.sale_team, s.area,
  CAST(coalesce(sum(l.product_price_gross_in_pln), 0) AS DECIMAL(28,2)) AS revenue,
  count(DISTINCT l.order_number) AS orders, count(*) FILTER (WHERE l.is_glasses = 1) AS glasses_lines
FROM lines l JOIN store_directory s ON l.sale_team = s.pos_code
WHERE l.sale_team <> 'KVX' AND l.order_date >= DATE '2026-01-12'
GROUP BY 1, 2, 3
"""

AGE_CITY_MATRIX = f"""
WITH sd AS ({SALES_DEMOGRAPHICS}),
c AS (SELECT s.area, sd.age_group, sum(sd.total_revenue) AS revenue, sum(sd.orders) AS orders
      FROM sd JOIN store_directory s ON sd.pos = s.pos_code GROUP BY 1, 2),
t AS (SELECT area, sum(revenue) AS tot FROM c GROUP BY 1)
SELECT c.area, c.age_group, CAST(c.revenue AS DECIMAL(28,2)) AS revenue,
  coalesce({half_even(cents('c.revenue') + ' * 100', cents('t.tot'), 1)}, 0.0) AS pct_of_area,
  CAST(c.orders AS BIGINT) AS orders,
  {half_even(cents('c.revenue'), 'c.orders', 2, 2)} AS aov
FROM c JOIN t ON t.area = c.area
"""
