"""Reference SQL (DuckDB) for the statistics over city x month series."""

from eyeledger.plans.marketing_sql import AD_SPEND_MONTHLY_CITY, CITY_VISITS, MAPS, corr_of
from eyeledger.plans.marts_sql import TRAFFIC_MONTHLY
from eyeledger.plans.sqlparts import VISITS

ENTRIES = f"""e AS (SELECT city, month, sum(total_entries) AS entries FROM ({TRAFFIC_MONTHLY}) WHERE city IS NOT NULL GROUP BY 1, 2)"""

PEARSON_BY_CITY = f"""
WITH {VISITS}, {ENTRIES}, {CITY_VISITS},
p AS (SELECT e.city, CAST(e.entries AS DOUBLE) AS x, CAST(vb.bookings AS DOUBLE) AS y FROM e
      JOIN vb ON vb.city = e.city AND vb.month = e.month)
SELECT city, count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n, {corr_of('x', 'y')} AS r FROM p GROUP BY city
"""

LAGGED_CORRELATION = f"""
WITH {ENTRIES}, {MAPS},
imp AS (SELECT s.city, r.month, sum(r.impressions * s.share) AS imp
        FROM (SELECT DISTINCT * FROM ad_region_spend WHERE month IS NOT NULL) r
        JOIN shares s ON s.platform = r.platform AND s.region = r.region GROUP BY 1, 2),
lags AS (SELECT unnest([0, 1, 2]) AS lag),
p AS (SELECT imp.city, lags.lag, imp.imp AS x, CAST(e.entries AS DOUBLE) AS y FROM imp CROSS JOIN lags
      JOIN e ON e.city = imp.city AND e.month = CAST(imp.month + to_months(lags.lag) AS DATE))
SELECT city, CAST(lag AS INTEGER) AS lag, count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n,
  {corr_of('x', 'y')} AS r
FROM p GROUP BY 1, 2
"""

DIFFERENCED_PAIRS = f"""sp AS ({AD_SPEND_MONTHLY_CITY}), {CITY_VISITS},
dx AS (SELECT a.city, a.month, a.total_spend - b.total_spend AS dx FROM sp a
       JOIN sp b ON b.city = a.city AND CAST(b.month + INTERVAL 1 MONTH AS DATE) = a.month),
dy AS (SELECT a.city, a.month, CAST(a.bookings - b.bookings AS DOUBLE) AS dy FROM vb a
       JOIN vb b ON b.city = a.city AND CAST(b.month + INTERVAL 1 MONTH AS DATE) = a.month),
p AS (SELECT dx.city, dx.month, dx.dx, dy.dy FROM dx JOIN dy ON dy.city = dx.city AND dy.month = dx.month)"""

DURBIN_WATSON = f"""
WITH {VISITS}, {DIFFERENCED_PAIRS},
f0 AS (SELECT city, count(*) AS n, avg(dx) AS mx, avg(dy) AS my,
         sum(dx * dx) - sum(dx) * sum(dx) / count(*) AS sxx, sum(dx * dy) - sum(dx) * sum(dy) / count(*) AS sxy
       FROM p GROUP BY city HAVING count(*) >= 3),
f AS (SELECT city, n, b, my - b * mx AS a FROM (SELECT *, CASE WHEN sxx > 0 THEN sxy / sxx END AS b FROM f0)),
e AS (SELECT p.city, p.month, p.dy - f.a - f.b * p.dx AS e FROM p JOIN f ON f.city = p.city),
s AS (SELECT city, sum(de * de) AS num, sum(e * e) AS den
      FROM (SELECT *, e - lag(e) OVER (PARTITION BY city ORDER BY month) AS de FROM e) GROUP BY city)
SELECT f.city, f.n, f.b AS slope, f.a AS intercept,
  CASE WHEN f.b IS NOT NULL AND s.den <> 0 THEN s.num / s.den END AS dw
FROM f LEFT JOIN s ON s.city = f.city
"""

ZSCORE_ANOMALIES = f"""
WITH {VISITS}, {CITY_VISITS},
w AS (SELECT *, count(*) OVER (PARTITION BY city) AS n,
        sum(CAST(bookings AS DOUBLE)) OVER (PARTITION BY city) AS sx,
        sum(CAST(bookings AS DOUBLE) * CAST(bookings AS DOUBLE)) OVER (PARTITION BY city) AS sxx FROM vb),
s AS (SELECT *, sx / n AS mean, CASE WHEN n > 1 THEN sqrt((sxx - sx * sx / n) / (n - 1)) END AS sd FROM w)
SELECT city, month, bookings AS visits, mean, sd, (bookings - mean) / sd AS z FROM s
WHERE sd > 0 AND abs((bookings - mean) / sd) > 2
"""

SEASONAL_FORECAST = f"""
WITH {VISITS}, {CITY_VISITS},
cities AS (SELECT DISTINCT city FROM store_directory WHERE pos_code <> 'KVX'),
spine AS (SELECT c.city, CAST(unnest(generate_series(DATE '2023-01-01', DATE '2026-03-01', INTERVAL 1 MONTH)) AS DATE) AS month
          FROM cities c),
ser AS (SELECT s.city, s.month, date_diff('month', DATE '2023-01-01', s.month) AS t, CAST(coalesce(vb.bookings, 0) AS DOUBLE) AS y
        FROM spine s LEFT JOIN vb ON vb.city = s.city AND vb.month = s.month),
sums AS (SELECT city, count(*) AS n, sum(CAST(t AS DOUBLE) * y) AS sty, sum(CAST(t AS DOUBLE)) AS st, sum(y) AS sy,
         sum(CAST(t AS DOUBLE) * CAST(t AS DOUBLE)) AS stt FROM ser GROUP BY city),
fit AS (SELECT city, b, (sy - b * st) / n AS a FROM (SELECT *, (n * sty - st * sy) / (n * stt - st * st) AS b FROM sums)),
tr AS (SELECT ser.*, fit.a + fit.b * ser.t AS trend FROM ser JOIN fit ON fit.city = ser.city),
fac AS (SELECT city, month(month) AS cm, avg(y / trend) AS factor FROM tr WHERE trend > 0 GROUP BY 1, 2),
fut AS (SELECT f.city, f.a, f.b, CAST(unnest(generate_series(DATE '2026-04-01', DATE '2026-09-01', INTERVAL 1 MONTH)) AS DATE) AS month
        FROM fit f),
o AS (SELECT fut.city, fut.month, fut.a + fut.b * date_diff('month', DATE '2023-01-01', fut.month) AS trend,
        coalesce(fac.factor, 1.0) AS factor
      FROM fut LEFT JOIN fac ON fac.city = fut.city AND fac.cm = month(fut.month))
SELECT city, month, trend, factor, trend * factor AS forecast FROM o
"""
