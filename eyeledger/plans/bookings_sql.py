"""Reference SQL (DuckDB) for the booking, capacity and store-performance analyses."""

from eyeledger.plans.sqlparts import CURRENT_BOOKINGS, LINES, REG_DATE, VISITS, half_even

AS_OF = "DATE '2026-04-12'"
CUR = "BETWEEN DATE '2025-04-01' AND DATE '2026-03-31'"
PRIOR = "BETWEEN DATE '2024-04-01' AND DATE '2025-03-31'"
EXAM_TS_TEXT = "'\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}'"

KPI_SUMMARY = f"""
WITH {VISITS}, {LINES},
kinds AS (SELECT unique_id, max(CASE WHEN customer_type = 'NOWY' THEN 1 ELSE 0 END) AS is_new
          FROM customer_profiles GROUP BY unique_id),
v AS (SELECT vis.exam_date, vis.client_id,
             coalesce(vis.client_id IS NOT NULL AND vis.client_id <> '' AND k.is_new = 1, false) AS new_client
      FROM vis LEFT JOIN kinds k ON vis.client_id = k.unique_id
      WHERE vis.pos IS NOT NULL AND vis.pos <> 'KVX'),
l AS (SELECT * FROM lines WHERE sale_team IS NOT NULL AND sale_team NOT IN ('eKV', 'KVX')),
lm AS (SELECT
    CAST(sum(product_price_gross_in_pln) FILTER (WHERE order_date {CUR}) AS DOUBLE) AS revenue_c,
    CAST(sum(product_price_gross_in_pln) FILTER (WHERE order_date {PRIOR}) AS DOUBLE) AS revenue_p,
    CAST(sum(product_price_gross_in_pln) FILTER (WHERE order_date {CUR} AND is_glasses = 1) AS DOUBLE)
      / NULLIF(count(*) FILTER (WHERE order_date {CUR} AND is_glasses = 1), 0) AS aov_c,
    CAST(sum(product_price_gross_in_pln) FILTER (WHERE order_date {PRIOR} AND is_glasses = 1) AS DOUBLE)
      / NULLIF(count(*) FILTER (WHERE order_date {PRIOR} AND is_glasses = 1), 0) AS aov_p,
    100.0 * count(*) FILTER (WHERE order_date {CUR} AND is_glasses = 1 AND product_construction = 'Asfera')
      / NULLIF(count(*) FILTER (WHERE order_date {CUR} AND is_glasses = 1 AND product_construction IN ('Asfera', 'Sfera')), 0)
      AS premium_c,
    100.0 * count(*) FILTER (WHERE order_date {PRIOR} AND is_glasses = 1 AND product_construction = 'Asfera')
      / NULLIF(count(*) FILTER (WHERE order_date {PRIOR} AND is_glasses = 1 AND product_construction IN ('Asfera', 'Sfera')), 0)
      AS premium_p
  FROM l),
vm AS (SELECT
    CAST(count(*) FILTER (WHERE exam_date {CUR}) AS DOUBLE) AS bookings_c,
    CAST(count(*) FILTER (WHERE exam_date {PRIOR}) AS DOUBLE) AS bookings_p,
    CAST(count(DISTINCT client_id) FILTER (WHERE exam_date {CUR} AND new_client) AS DOUBLE) AS new_clients_c,
    CAST(count(DISTINCT client_id) FILTER (WHERE exam_date {PRIOR} AND new_client) AS DOUBLE) AS new_clients_p,
    100.0 * count(*) FILTER (WHERE exam_date {CUR} AND new_client) / NULLIF(count(*) FILTER (WHERE exam_date {CUR}), 0)
      AS new_share_c,
    100.0 * count(*) FILTER (WHERE exam_date {PRIOR} AND new_client) / NULLIF(count(*) FILTER (WHERE exam_date {PRIOR}), 0)
      AS new_share_p
  FROM v),
r AS (
  SELECT 'revenue' AS metric, revenue_c AS cur, revenue_p AS pri FROM lm
  UNION ALL SELECT 'aov', aov_c, aov_p FROM lm
  UNION ALL SELECT 'premium_share', premium_c, premium_p FROM lm
  UNION ALL SELECT 'bookings', bookings_c, bookings_p FROM vm
  UNION ALL SELECT 'new_clients', new_clients_c, new_clients_p FROM vm
  UNION ALL SELECT 'new_share', new_share_c, new_share_p FROM vm)
SELECT metric, cur AS "current", pri AS prior,
  CASE WHEN pri IS NOT NULL AND pri <> 0 THEN 100.0 * (cur - pri) / pri END AS change_pct
FROM r
"""

BOOKING_TRENDS = f"""
WITH {VISITS},
v AS (SELECT vis.pos, vis.month, s.city FROM vis JOIN store_directory s ON vis.pos = s.pos_code WHERE vis.pos <> 'KVX'),
lv AS (
  SELECT 'store' AS level, pos AS name, month, count(*) AS bookings FROM v GROUP BY pos, month
  UNION ALL SELECT 'city', city, month, count(*) FROM v GROUP BY city, month
  UNION ALL SELECT 'network', 'all', month, count(*) FROM v GROUP BY month)
SELECT a.level, a.name, a.month, a.bookings, coalesce(p.bookings, 0) AS prior_year,
  CASE WHEN coalesce(p.bookings, 0) <> 0 THEN 100.0 * (a.bookings - p.bookings) / p.bookings END AS yoy_pct
FROM lv a LEFT JOIN lv p
  ON p.level = a.level AND p.name = a.name AND CAST(p.month + INTERVAL 12 MONTH AS DATE) = a.month
"""

STORE_SUMMARY = f"""
WITH {VISITS}, {LINES},
dim AS (SELECT pos_code AS pos, city FROM store_directory WHERE pos_code <> 'KVX'),
r AS (SELECT sale_team AS pos,
        sum(product_price_gross_in_pln) FILTER (WHERE order_date {CUR}) AS r12,
        sum(product_price_gross_in_pln) FILTER (WHERE order_date {PRIOR}) AS rp
      FROM lines GROUP BY sale_team),
b AS (SELECT pos, count(*) FILTER (WHERE exam_date {CUR}) AS b12, count(*) FILTER (WHERE exam_date {PRIOR}) AS bp
      FROM vis GROUP BY pos),
c AS (SELECT d.pos, d.city, CAST(coalesce(r.r12, 0) AS DECIMAL(28,2)) AS revenue_12m,
        CAST(coalesce(r.rp, 0) AS DECIMAL(28,2)) AS revenue_prior,
        coalesce(b.b12, 0) AS bookings_12m, coalesce(b.bp, 0) AS bookings_prior
      FROM dim d LEFT JOIN r ON r.pos = d.pos LEFT JOIN b ON b.pos = d.pos)
SELECT pos, city, revenue_12m, revenue_prior, bookings_12m, bookings_prior,
  CASE WHEN row_number() OVER (ORDER BY revenue_12m DESC, pos ASC) = 1 THEN 'top'
       WHEN bookings_12m > bookings_prior THEN 'growing'
       WHEN bookings_12m < bookings_prior THEN 'declining' ELSE 'flat' END AS label
FROM c
"""

SOURCE_MIX = f"""
WITH {VISITS},
a AS (SELECT pos, month, coalesce(lower(trim(source)), 'unknown') AS channel, count(*) AS visits
      FROM vis WHERE pos IS NOT NULL AND pos <> 'KVX' GROUP BY 1, 2, 3)
SELECT pos, month, channel, visits, 100.0 * visits / sum(visits) OVER (PARTITION BY pos, month) AS share_pct FROM a
"""

LEAD_TIME_DISTRIBUTION = f"""
WITH {VISITS},
v AS (SELECT pos, exam_date - reg AS lead FROM (SELECT *, {REG_DATE} AS reg FROM vis)
      WHERE pos IS NOT NULL AND pos <> 'KVX' AND reg IS NOT NULL),
k AS (SELECT * FROM v WHERE lead >= 0),
m AS (SELECT pos, median(lead) AS median_days FROM k GROUP BY pos),
c AS (SELECT pos,
        CASE WHEN lead = 0 THEN '0' WHEN lead = 1 THEN '1' WHEN lead <= 3 THEN '2-3' WHEN lead <= 7 THEN '4-7'
             WHEN lead <= 14 THEN '8-14' ELSE '15+' END AS bucket, count(*) AS visits
      FROM k GROUP BY 1, 2)
SELECT c.pos, c.bucket, c.visits, 100.0 * c.visits / sum(c.visits) OVER (PARTITION BY c.pos) AS share_pct,
  CAST(m.median_days AS DOUBLE) AS median_days
FROM c JOIN m ON c.pos = m.pos
"""

CANCELLATION_CHAINS = f"""
WITH {VISITS},
s AS (SELECT client_id, event_id, exam_ts, exam_date, status_post, source_cancellation,
        CAST(CASE WHEN regexp_full_match(cancellation_datetime, {EXAM_TS_TEXT})
             THEN TRY_CAST(cancellation_datetime AS TIMESTAMP) END AS DATE) AS cancel_date,
        {REG_DATE} AS reg_date, coalesce(status_post = 'canceled', false) AS is_cancel
      FROM vis WHERE (pos IS NULL OR pos <> 'KVX') AND client_id IS NOT NULL AND client_id <> ''),
o AS (SELECT *, lead(status_post) OVER w AS next_status, lead(reg_date) OVER w AS next_reg,
        lead(event_id) OVER w IS NOT NULL AS has_next, coalesce(lag(is_cancel) OVER w, false) AS prev_cancel
      FROM s WINDOW w AS (PARTITION BY client_id ORDER BY exam_ts, event_id)),
g AS (SELECT *, sum(CASE WHEN is_cancel AND NOT prev_cancel THEN 1 ELSE 0 END)
        OVER (PARTITION BY client_id ORDER BY exam_ts, event_id ROWS UNBOUNDED PRECEDING) AS chain FROM o),
runs AS (SELECT client_id, chain, min(exam_ts) AS chain_start, count(*) AS length FROM g WHERE is_cancel GROUP BY 1, 2),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY client_id, chain ORDER BY exam_ts DESC, event_id DESC) AS r
                        FROM g WHERE is_cancel) WHERE r = 1)
SELECT runs.client_id, runs.chain_start, runs.length, last.source_cancellation AS cancelled_by,
  CASE WHEN last.has_next THEN last.next_status END AS next_status,
  CAST(CASE WHEN last.has_next THEN last.next_reg - coalesce(last.cancel_date, last.exam_date) END AS INTEGER) AS days_to_rebook
FROM runs JOIN last ON runs.client_id = last.client_id AND runs.chain = last.chain
"""

RETURNING_CLIENTS = f"""
WITH {VISITS},
d AS (SELECT * FROM vis WHERE (pos IS NULL OR pos <> 'KVX') AND status_post = 'done' AND client_id IS NOT NULL AND client_id <> '')
SELECT client_id, count(*) AS visits, min(exam_date) AS first_exam, max(exam_date) AS last_exam,
  CASE WHEN count(*) > 1 THEN CAST(max(exam_date) - min(exam_date) AS DOUBLE) / (count(*) - 1) END AS mean_gap_days
FROM d GROUP BY client_id
"""

STORE_MOVEMENT = f"""
WITH {VISITS},
d AS (SELECT client_id, pos, lag(pos) OVER (PARTITION BY client_id ORDER BY exam_ts, event_id) AS from_pos
      FROM vis WHERE (pos IS NULL OR pos <> 'KVX') AND status_post = 'done' AND client_id IS NOT NULL AND client_id <> '' AND pos IS NOT NULL)
SELECT from_pos, pos AS to_pos, count(*) AS moves, count(DISTINCT client_id) AS clients
FROM d WHERE from_pos IS NOT NULL GROUP BY 1, 2
"""

NEW_STORE_IMPACT = f"""
WITH {VISITS},
dim AS (SELECT pos_code AS pos, city, opened_date, closed_date FROM store_directory WHERE pos_code <> 'KVX'),
monthly AS (SELECT v.pos, v.month, count(*) AS bookings FROM vis v JOIN dim d ON v.pos = d.pos GROUP BY 1, 2),
op AS (SELECT o.*, CAST(date_trunc('month', o.opened_date) AS DATE) AS m FROM dim o
       WHERE o.opened_date >= DATE '2020-02-01'
         AND NOT EXISTS (SELECT 1 FROM dim c WHERE c.city = o.city
                           AND c.closed_date >= o.opened_date - 92 AND c.closed_date <= o.opened_date)),
peers AS (SELECT o.pos, o.m, p.pos AS peer, p.city = o.city AS same FROM op o JOIN dim p
          ON p.pos <> o.pos AND p.opened_date <= CAST(o.m - INTERVAL 6 MONTH AS DATE)
         AND (p.closed_date IS NULL OR p.closed_date >= CAST(o.m + INTERVAL 6 MONTH AS DATE))),
sums AS (SELECT pr.pos, pr.same, count(DISTINCT pr.peer) AS n,
           coalesce(sum(mo.bookings) FILTER (WHERE mo.month >= CAST(pr.m - INTERVAL 6 MONTH AS DATE) AND mo.month < pr.m), 0) AS b,
           coalesce(sum(mo.bookings) FILTER (WHERE mo.month >= pr.m AND mo.month < CAST(pr.m + INTERVAL 6 MONTH AS DATE)), 0) AS a
         FROM peers pr LEFT JOIN monthly mo ON mo.pos = pr.peer GROUP BY 1, 2),
w AS (SELECT o.pos, o.city, o.opened_date,
        CAST(s.b AS DOUBLE) / NULLIF(6 * s.n, 0) AS same_before, CAST(s.a AS DOUBLE) / NULLIF(6 * s.n, 0) AS same_after,
        CAST(x.b AS DOUBLE) / NULLIF(6 * x.n, 0) AS other_before, CAST(x.a AS DOUBLE) / NULLIF(6 * x.n, 0) AS other_after
      FROM op o LEFT JOIN sums s ON s.pos = o.pos AND s.same LEFT JOIN sums x ON x.pos = o.pos AND NOT x.same)
SELECT pos, city, opened_date,
  same_before, same_after, CASE WHEN same_before <> 0 THEN 100.0 * (same_after - same_before) / same_before END AS same_change_pct,
  other_before, other_after, CASE WHEN other_before <> 0 THEN 100.0 * (other_after - other_before) / other_before END AS other_change_pct
FROM w
"""

STORE_RAMP = f"""
WITH {VISITS},
dim AS (SELECT pos_code AS pos, CAST(date_trunc('month', opened_date) AS DATE) AS m_open,
          least(coalesce(CAST(date_trunc('month', closed_date) AS DATE), DATE '2026-03-01'), DATE '2026-03-01') AS m_end,
          closed_date
        FROM store_directory WHERE pos_code <> 'KVX'),
monthly AS (SELECT v.pos, v.month, count(*) AS bookings FROM vis v JOIN dim d ON v.pos = d.pos GROUP BY 1, 2),
sm AS (SELECT pos, m_open, closed_date, CAST(unnest(generate_series(m_open, m_end, INTERVAL 1 MONTH)) AS DATE) AS month
       FROM dim WHERE m_open <= m_end),
filled AS (SELECT sm.*, coalesce(mo.bookings, 0) AS bookings, date_diff('month', sm.m_open, sm.month) AS months_open
           FROM sm LEFT JOIN monthly mo ON mo.pos = sm.pos AND mo.month = sm.month),
mature AS (SELECT month, avg(bookings) AS mature_mean FROM filled
           WHERE months_open >= 24 AND (closed_date IS NULL OR closed_date >= CAST(month + INTERVAL 1 MONTH AS DATE))
           GROUP BY month)
SELECT f.pos, f.month, CAST(f.months_open AS INTEGER) AS months_open, CAST(f.bookings AS BIGINT) AS bookings, m.mature_mean,
  CASE WHEN m.mature_mean <> 0 THEN f.bookings / m.mature_mean END AS ratio
FROM filled f LEFT JOIN mature m ON m.month = f.month
WHERE f.m_open >= DATE '2020-02-01'
"""

FORMAT_COMPARISON = f"""
WITH {VISITS}, {LINES},
dim AS (SELECT pos_code, location_type FROM store_directory WHERE pos_code <> 'KVX'),
u AS (
  SELECT d.location_type, vis.month, vis.pos, 1 AS is_visit, CASE WHEN vis.status_post = 'done' THEN 1 ELSE 0 END AS is_done,
         CAST(NULL AS DECIMAL(18,2)) AS price, CAST(NULL AS INTEGER) AS is_glasses
  FROM vis JOIN dim d ON vis.pos = d.pos_code WHERE vis.exam_ts >= TIMESTAMP '2023-01-01 00:00:00'
  UNION ALL
  SELECT d.location_type, lines.month, lines.sale_team, 0, 0, lines.product_price_gross_in_pln, lines.is_glasses
  FROM lines JOIN dim d ON lines.sale_team = d.pos_code WHERE lines.order_date >= DATE '2023-01-01')
SELECT location_type, month, CAST(sum(is_visit) AS BIGINT) AS bookings,
  CAST(sum(is_done) AS DOUBLE) / NULLIF(sum(is_visit), 0) AS done_rate,
  CAST(coalesce(sum(price), 0) AS DECIMAL(28,2)) AS revenue,
  CAST(sum(price) FILTER (WHERE is_glasses = 1) AS DOUBLE) / NULLIF(count(*) FILTER (WHERE is_glasses = 1), 0) AS aov,
  count(DISTINCT pos) AS stores
FROM u GROUP BY GROUPING SETS ((location_type, month), (location_type))
"""

TIME_PROFILE = f"""
WITH {VISITS},
v AS (SELECT * FROM vis WHERE pos IS NULL OR pos <> 'KVX'),
a AS (SELECT CAST(isodow(exam_date) AS INTEGER) AS weekday, CAST(hour(exam_ts) AS INTEGER) AS hour, count(*) AS visits,
        count(*) FILTER (WHERE status_post = 'done') AS done FROM v GROUP BY 1, 2)
SELECT weekday, hour, visits, done, 100.0 * visits / (SELECT count(*) FROM v) AS share_pct FROM a
"""

CAPACITY_UTILIZATION = f"""
WITH {VISITS},
v AS (SELECT vis.pos, vis.month FROM vis JOIN store_directory s ON vis.pos = s.pos_code
      WHERE vis.pos <> 'KVX' AND vis.exam_ts >= TIMESTAMP '2023-01-01 00:00:00'),
ps AS (SELECT pos, month, count(*) AS bookings, 1 AS stores FROM v GROUP BY 1, 2),
u AS (SELECT pos, month, bookings, stores FROM ps
      UNION ALL SELECT 'ALL', month, sum(bookings), count(*) FROM ps GROUP BY month)
SELECT pos, month, CAST(bookings AS BIGINT) AS bookings, CAST(520 * stores AS BIGINT) AS capacity,
  CAST(312 * stores AS BIGINT) AS target, 100.0 * bookings / (520 * stores) AS utilization_pct,
  100.0 * bookings / (312 * stores) AS target_pct
FROM u
"""

FILL_RATE = f"""
WITH {VISITS},
cap AS (SELECT 20 * count(*) AS capacity FROM range(DATE '2026-04-13', DATE '2026-05-11', INTERVAL 1 DAY) t(d)
        WHERE isodow(d) <= 6),
p AS (SELECT pos, count(*) AS planned FROM vis
      WHERE pos IS NOT NULL AND pos <> 'KVX' AND exam_date > {AS_OF} AND exam_date <= DATE '2026-05-10' GROUP BY pos),
s AS (SELECT pos_code AS pos FROM store_directory
      WHERE pos_code <> 'KVX' AND (closed_date IS NULL OR closed_date > {AS_OF})),
f AS (SELECT s.pos, coalesce(p.planned, 0) AS planned, CAST(cap.capacity AS BIGINT) AS capacity,
        100.0 * coalesce(p.planned, 0) / cap.capacity AS fill_pct
      FROM s LEFT JOIN p ON p.pos = s.pos, cap)
SELECT pos, planned, capacity, fill_pct,
  CASE WHEN fill_pct < 40 THEN 'red' WHEN fill_pct <= 60 THEN 'yellow' ELSE 'green' END AS band
FROM f
"""

BOOKING_VELOCITY = f"""
WITH {CURRENT_BOOKINGS},
b AS (SELECT pos, {REG_DATE} AS reg FROM cur WHERE slot_type IS NULL OR slot_type = ''),
c AS (SELECT pos,
        count(*) FILTER (WHERE reg BETWEEN DATE '2026-04-06' AND {AS_OF}) AS l7,
        count(*) FILTER (WHERE reg BETWEEN DATE '2026-03-30' AND {AS_OF}) AS l14,
        count(*) FILTER (WHERE reg BETWEEN DATE '2026-03-14' AND {AS_OF}) AS l30,
        count(*) FILTER (WHERE reg BETWEEN DATE '2026-03-30' AND DATE '2026-04-05') AS p7
      FROM b GROUP BY pos),
s AS (SELECT pos_code AS pos FROM store_directory
      WHERE pos_code <> 'KVX' AND opened_date <= {AS_OF} AND (closed_date IS NULL OR closed_date > {AS_OF})),
j AS (SELECT s.pos, coalesce(c.l7, 0) AS last_7, coalesce(c.l14, 0) AS last_14, coalesce(c.l30, 0) AS last_30,
        coalesce(c.p7, 0) AS prev_7 FROM s LEFT JOIN c ON c.pos = s.pos)
SELECT pos, last_7, last_14, last_30, prev_7,
  CASE WHEN prev_7 <> 0 THEN 100.0 * (last_7 - prev_7) / prev_7 END AS wow_pct,
  CASE WHEN last_7 > prev_7 THEN 'speeding up' WHEN last_7 < prev_7 THEN 'slowing down' ELSE 'steady' END AS trend
FROM j
"""

SLOT_OUTLOOK = f"""
WITH {CURRENT_BOOKINGS},
b AS (SELECT pos, slot_type, source,
        CAST(CASE WHEN regexp_full_match(exam_datetime, {EXAM_TS_TEXT}) THEN TRY_CAST(exam_datetime AS TIMESTAMP) END AS DATE) AS day
      FROM cur),
f AS (SELECT b.* FROM b JOIN store_directory s ON b.pos = s.pos_code
      WHERE b.pos <> 'KVX' AND b.day > {AS_OF} AND b.day <= DATE '2026-05-10'
        AND (b.slot_type IS NULL OR b.slot_type = '' OR b.slot_type = 'empty')),
a AS (SELECT pos, day, count(*) FILTER (WHERE slot_type IS NULL OR slot_type = '') AS booked,
        count(*) FILTER (WHERE slot_type = 'empty') AS empty_slots,
        count(*) FILTER (WHERE (slot_type IS NULL OR slot_type = '') AND source = 'website') AS booked_website
      FROM f GROUP BY 1, 2)
SELECT pos, day, booked, empty_slots, booked_website,
  CASE WHEN booked + empty_slots > 0 THEN 100.0 * booked / (booked + empty_slots) END AS fill_pct
FROM a
"""

CAPACITY_ALERTS = f"""
SELECT pos, 'low_fill' AS alert, fill_pct AS value FROM ({FILL_RATE}) WHERE fill_pct < 40
UNION ALL SELECT pos, 'high_fill', fill_pct FROM ({FILL_RATE}) WHERE fill_pct > 80
UNION ALL SELECT pos, 'velocity_drop', wow_pct FROM ({BOOKING_VELOCITY}) WHERE wow_pct < -20
"""

CITY_VS_NETWORK = f"""
WITH {VISITS}, {LINES},
dim AS (SELECT pos_code AS pos, city FROM store_directory
        WHERE pos_code <> 'KVX' AND city NOT IN (SELECT city FROM store_directory WHERE pos_code = 'KVX')),
vb AS (SELECT d.city, count(*) AS b FROM vis JOIN dim d ON vis.pos = d.pos WHERE vis.exam_date {CUR} GROUP BY 1),
ls AS (SELECT d.city, CAST(sum(product_price_gross_in_pln) AS DOUBLE) AS revenue,
         CAST(sum(product_price_gross_in_pln) FILTER (WHERE is_glasses = 1) AS DOUBLE)
           / NULLIF(count(*) FILTER (WHERE is_glasses = 1), 0) AS aov
       FROM lines JOIN dim d ON lines.sale_team = d.pos WHERE lines.order_date {CUR} GROUP BY 1),
c AS (SELECT DISTINCT city FROM dim),
long AS (
  SELECT c.city, 'bookings' AS metric, CAST(coalesce(vb.b, 0) AS DOUBLE) AS value FROM c LEFT JOIN vb ON vb.city = c.city
  UNION ALL SELECT c.city, 'revenue', coalesce(ls.revenue, 0.0) FROM c LEFT JOIN ls ON ls.city = c.city
  UNION ALL SELECT c.city, 'aov', ls.aov FROM c LEFT JOIN ls ON ls.city = c.city)
SELECT city, metric, value, avg(value) OVER (PARTITION BY metric) AS network_mean,
  max(value) OVER (PARTITION BY metric) AS network_max,
  CASE WHEN avg(value) OVER (PARTITION BY metric) <> 0 THEN value / avg(value) OVER (PARTITION BY metric) END AS index
FROM long
"""

BOOKING_ROLLUP = f"""
WITH {VISITS},
v AS (SELECT vis.pos, vis.month, vis.status_post, s.area FROM vis JOIN store_directory s ON vis.pos = s.pos_code
      WHERE vis.pos <> 'KVX' AND vis.exam_ts >= TIMESTAMP '2023-01-01 00:00:00'),
u AS (
  SELECT 'store' AS level, area, pos, month, count(*) AS bookings, count(*) FILTER (WHERE status_post = 'done') AS done
  FROM v GROUP BY area, pos, month
  UNION ALL SELECT 'area', area, NULL, month, count(*), count(*) FILTER (WHERE status_post = 'done') FROM v GROUP BY area, month
  UNION ALL SELECT 'network', NULL, NULL, month, count(*), count(*) FILTER (WHERE status_post = 'done') FROM v GROUP BY month)
SELECT level, area, pos, month, bookings, done, {half_even('done', 'bookings', 4)} AS done_rate FROM u
"""

TIME_DRILLDOWN = f"""
WITH {VISITS},
v AS (SELECT * FROM vis WHERE pos IS NULL OR pos <> 'KVX'),
g AS (
  SELECT 'year' AS grain, CAST(date_trunc('year', exam_date) AS DATE) AS period_start, status_post, client_id FROM v
  UNION ALL SELECT 'quarter', CAST(date_trunc('quarter', exam_date) AS DATE), status_post, client_id FROM v
  UNION ALL SELECT 'month', CAST(date_trunc('month', exam_date) AS DATE), status_post, client_id FROM v
  UNION ALL SELECT 'day', exam_date, status_post, client_id FROM v)
SELECT grain, period_start, count(*) AS bookings, count(*) FILTER (WHERE status_post = 'done') AS done,
  count(DISTINCT CASE WHEN client_id IS NOT NULL AND client_id <> '' THEN client_id END) AS clients
FROM g GROUP BY 1, 2
"""

TRAILING_BOOKING_TOTALS = f"""
WITH {CURRENT_BOOKINGS},
b AS (SELECT cur.pos, {REG_DATE} AS day FROM cur JOIN store_directory s ON cur.pos = s.pos_code
      WHERE cur.pos <> 'KVX' AND (cur.slot_type IS NULL OR cur.slot_type = '')),
d AS (SELECT pos, day, count(*) AS n FROM b WHERE day IS NOT NULL GROUP BY 1, 2),
sp AS (SELECT pos, min(day) AS f, max(day) AS l FROM d GROUP BY pos),
spine AS (SELECT pos, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS day FROM sp),
dense AS (SELECT spine.pos, spine.day, coalesce(d.n, 0) AS n FROM spine LEFT JOIN d ON d.pos = spine.pos AND d.day = spine.day)
SELECT pos, day,
  CAST(sum(n) OVER (PARTITION BY pos ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS reg_7d,
  CAST(sum(n) OVER (PARTITION BY pos ORDER BY day RANGE BETWEEN INTERVAL 13 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS reg_14d,
  CAST(sum(n) OVER (PARTITION BY pos ORDER BY day RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS reg_30d
FROM dense
"""

KPI_BY_CITY = f"""
WITH {VISITS}, {LINES},
kinds AS (SELECT unique_id, max(CASE WHEN customer_type = 'NOWY' THEN 1 ELSE 0 END) AS is_new
          FROM customer_profiles GROUP BY unique_id),
dim AS (SELECT pos_code, city FROM store_directory WHERE pos_code <> 'KVX'),
v AS (SELECT d.city, vis.exam_date, vis.client_id,
             coalesce(vis.client_id IS NOT NULL AND vis.client_id <> '' AND k.is_new = 1, false) AS new_client
      FROM vis JOIN dim d ON vis.pos = d.pos_code LEFT JOIN kinds k ON vis.client_id = k.unique_id
      WHERE vis.exam_date BETWEEN DATE '2024-04-01' AND DATE '2026-03-31'),
l AS (SELECT d.city, lines.* FROM lines JOIN dim d ON lines.sale_team = d.pos_code
      WHERE lines.order_date BETWEEN DATE '2024-04-01' AND DATE '2026-03-31'),
lm AS (SELECT city,
    CAST(sum(product_price_gross_in_pln) FILTER (WHERE order_date {CUR}) AS DOUBLE) AS revenue_c,
    CAST(sum(product_price_gross_in_pln) FILTER (WHERE order_date {PRIOR}) AS DOUBLE) AS revenue_p,
    CAST(sum(product_price_gross_in_pln) FILTER (WHERE order_date {CUR} AND is_glasses = 1) AS DOUBLE)
      / NULLIF(count(*) FILTER (WHERE order_date {CUR} AND is_glasses = 1), 0) AS aov_c,
    CAST(sum(product_price_gross_in_pln) FILTER (WHERE order_date {PRIOR} AND is_glasses = 1) AS DOUBLE)
      / NULLIF(count(*) FILTER (WHERE order_date {PRIOR} AND is_glasses = 1), 0) AS aov_p,
    100.0 * count(*) FILTER (WHERE order_date {CUR} AND is_glasses = 1 AND product_construction = 'Asfera')
      / NULLIF(count(*) FILTER (WHERE order_date {CUR} AND is_glasses = 1 AND product_construction IN ('Asfera', 'Sfera')), 0)
      AS premium_c,
    100.0 * count(*) FILTER (WHERE order_date {PRIOR} AND is_glasses = 1 AND product_construction = 'Asfera')
      / NULLIF(count(*) FILTER (WHERE order_date {PRIOR} AND is_glasses = 1 AND product_construction IN ('Asfera', 'Sfera')), 0)
      AS premium_p
  FROM l GROUP BY city),
vm AS (SELECT city,
    CAST(count(*) FILTER (WHERE exam_date {CUR}) AS DOUBLE) AS bookings_c,
    CAST(count(*) FILTER (WHERE exam_date {PRIOR}) AS DOUBLE) AS bookings_p,
    CAST(count(DISTINCT client_id) FILTER (WHERE exam_date {CUR} AND new_client) AS DOUBLE) AS new_clients_c,
    CAST(count(DISTINCT client_id) FILTER (WHERE exam_date {PRIOR} AND new_client) AS DOUBLE) AS new_clients_p,
    100.0 * count(*) FILTER (WHERE exam_date {CUR} AND new_client) / NULLIF(count(*) FILTER (WHERE exam_date {CUR}), 0)
      AS new_share_c,
    100.0 * count(*) FILTER (WHERE exam_date {PRIOR} AND new_client) / NULLIF(count(*) FILTER (WHERE exam_date {PRIOR}), 0)
      AS new_share_p
  FROM v GROUP BY city),
r AS (
  SELECT city, 'revenue' AS metric, revenue_c AS cur, revenue_p AS pri FROM lm
  UNION ALL SELECT city, 'aov', aov_c, aov_p FROM lm
  UNION ALL SELECT city, 'premium_share', premium_c, premium_p FROM lm
  UNION ALL SELECT city, 'bookings', bookings_c, bookings_p FROM vm
  UNION ALL SELECT city, 'new_clients', new_clients_c, new_clients_p FROM vm
  UNION ALL SELECT city, 'new_share', new_share_c, new_share_p FROM vm)
SELECT city, metric, cur AS "current", pri AS prior,
  CASE WHEN pri IS NOT NULL AND pri <> 0 THEN 100.0 * (cur - pri) / pri END AS change_pct
FROM r
"""
