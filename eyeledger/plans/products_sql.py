"""Reference SQL (DuckDB) for the product analyses."""

from eyeledger.plans.customers_sql import KINDS, kind_of
from eyeledger.plans.marts_sql import EVENTS_MONTHLY, SALES_MONTHLY
from eyeledger.plans.sqlparts import LINES

CUR = "BETWEEN DATE '2025-04-01' AND DATE '2026-03-31'"

PRODUCT_RANKING = f"""
WITH {LINES},
g AS (SELECT * FROM lines WHERE is_glasses = 1 AND product_name IS NOT NULL AND product_name <> ''
        AND (sale_team IS NULL OR sale_team NOT IN ('eKV', 'KVX')) AND order_date {CUR}),
p AS (SELECT product_name, count(*) AS qty, sum(product_price_gross_in_pln) AS revenue,
        CAST(sum(product_price_gross_in_pln) AS DOUBLE) / NULLIF(count(product_price_gross_in_pln), 0) AS avg_price
      FROM g GROUP BY 1),
t AS (SELECT count(*) AS tq, sum(product_price_gross_in_pln) AS tr FROM g),
r AS (SELECT p.*, 100.0 * p.qty / t.tq AS qty_pct,
        100.0 * CAST(p.revenue AS DOUBLE) / NULLIF(CAST(t.tr AS DOUBLE), 0) AS revenue_pct,
        row_number() OVER (ORDER BY p.qty DESC, p.revenue DESC NULLS LAST, p.product_name ASC) AS rk
      FROM p, t)
SELECT CAST(rk AS INTEGER) AS rank, product_name, qty, qty_pct, CAST(revenue AS DECIMAL(28,2)) AS revenue, revenue_pct, avg_price
FROM r WHERE rk <= 10
"""

PRODUCT_VELOCITY = f"""
WITH {LINES},
g AS (SELECT * FROM lines WHERE is_glasses = 1 AND product_name IS NOT NULL AND product_name <> ''
        AND sale_team IS NOT NULL AND sale_team NOT IN ('eKV', 'KVX') AND order_date >= DATE '2023-01-01'),
q AS (SELECT CAST(date_trunc('quarter', order_date) AS DATE) AS quarter, product_name, count(*) AS qty FROM g GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY quarter ORDER BY qty DESC, product_name) AS INTEGER) AS rk FROM q),
tops AS (SELECT quarter, product_name,
           year(quarter) * 4 + (month(quarter) - 1) // 3
             - row_number() OVER (PARTITION BY product_name ORDER BY quarter) AS isl
         FROM r WHERE rk = 1),
runs AS (SELECT quarter, product_name, row_number() OVER (PARTITION BY product_name, isl ORDER BY quarter) AS top_run FROM tops)
SELECT r.quarter, r.product_name, r.qty, r.rk AS rank, p.rk AS prev_rank,
  CASE WHEN p.rk IS NULL THEN 'new' WHEN r.rk < p.rk THEN 'rising' WHEN r.rk > p.rk THEN 'falling' ELSE 'steady' END AS movement,
  CAST(coalesce(runs.top_run, 0) AS INTEGER) AS top_run
FROM r
LEFT JOIN r p ON p.product_name = r.product_name AND CAST(p.quarter + INTERVAL 3 MONTH AS DATE) = r.quarter
LEFT JOIN runs ON runs.product_name = r.product_name AND runs.quarter = r.quarter
WHERE r.rk <= 10
"""

PREMIUM_SHARE = f"""
WITH {LINES},
g AS (SELECT l.*, s.city FROM lines l JOIN store_directory s ON l.sale_team = s.pos_code
      WHERE l.sale_team <> 'KVX' AND l.is_glasses = 1 AND l.order_date >= DATE '2023-01-01'),
a AS (SELECT city, month, count(*) FILTER (WHERE product_construction = 'Asfera') AS asfera,
        count(*) FILTER (WHERE product_construction = 'Sfera') AS sfera, count(*) AS glasses_lines FROM g GROUP BY 1, 2)
SELECT city, month, asfera, sfera, glasses_lines,
  CASE WHEN asfera + sfera > 0 THEN 100.0 * asfera / (asfera + sfera) END AS premium_pct,
  100.0 * asfera / glasses_lines AS premium_pct_all
FROM a
"""

PRODUCT_MIX = f"""
WITH {LINES}, {KINDS},
g AS (SELECT l.product_offer, l.product_index, l.product_coat, l.product_price_gross_in_pln AS price,
        {kind_of('l.client_unique_id')} AS kind
      FROM lines l LEFT JOIN kinds k ON l.client_unique_id = k.unique_id
      WHERE l.is_glasses = 1 AND l.order_date >= DATE '2023-01-01' AND (l.sale_team IS NULL OR l.sale_team NOT IN ('eKV', 'KVX'))),
k2 AS (SELECT kind, product_offer, product_index, product_coat, price FROM g
       UNION ALL SELECT 'all', product_offer, product_index, product_coat, price FROM g),
long AS (SELECT kind, 'product_offer' AS attribute, coalesce(product_offer, 'unknown') AS value, price FROM k2
         UNION ALL SELECT kind, 'product_index', coalesce(product_index, 'unknown'), price FROM k2
         UNION ALL SELECT kind, 'product_coat', coalesce(product_coat, 'unknown'), price FROM k2),
a AS (SELECT kind, attribute, value, count(*) AS lines, CAST(sum(price) AS DOUBLE) / NULLIF(count(price), 0) AS avg_price
      FROM long GROUP BY 1, 2, 3)
SELECT kind, attribute, value, lines, 100.0 * lines / sum(lines) OVER (PARTITION BY kind, attribute) AS share_pct, avg_price
FROM a
"""

TICKET_WATERFALL = f"""
WITH {LINES},
s AS (SELECT * FROM lines WHERE order_date >= DATE '2023-01-01' AND (sale_team IS NULL OR sale_team NOT IN ('eKV', 'KVX'))
        AND product_price_gross_in_pln IS NOT NULL),
t AS (SELECT count(DISTINCT order_number) AS o,
        coalesce(CAST(sum(product_price_gross_in_pln) FILTER (WHERE is_glasses = 1) AS DOUBLE), 0.0) AS g,
        coalesce(CAST(sum(product_price_gross_in_pln) FILTER (WHERE is_glasses = 0) AS DOUBLE), 0.0) AS x,
        coalesce(CAST(sum(product_price_gross_in_pln) AS DOUBLE), 0.0) AS tt FROM s)
SELECT 1 AS step, 'glasses' AS component, g / o AS value, g / o AS running FROM t WHERE o > 0
UNION ALL SELECT 2, 'other', x / o, g / o + x / o FROM t WHERE o > 0
UNION ALL SELECT 3, 'ticket', tt / o, tt / o FROM t WHERE o > 0
"""

SPACE_PRODUCTIVITY = f"""
WITH sm AS ({SALES_MONTHLY}), em AS ({EVENTS_MONTHLY}),
dim AS (SELECT pos_code AS pos, m2_sala FROM store_directory WHERE m2_sala IS NOT NULL AND pos_code <> 'KVX'),
j AS (SELECT coalesce(sm.sale_team, em.pos) AS pos, coalesce(sm.month, em.month) AS month,
        CAST(coalesce(sm.glasses_revenue, 0) AS DECIMAL(28,2)) AS glasses_revenue, CAST(coalesce(em.total, 0) AS BIGINT) AS bookings
      FROM sm FULL OUTER JOIN em ON sm.sale_team = em.pos AND sm.month = em.month)
SELECT j.pos, j.month, j.glasses_revenue, j.bookings, d.m2_sala,
  CAST(j.glasses_revenue AS DOUBLE) / d.m2_sala AS revenue_per_m2, j.bookings / d.m2_sala AS bookings_per_m2
FROM j JOIN dim d ON j.pos = d.pos
WHERE j.glasses_revenue <> 0 OR j.bookings <> 0
"""
