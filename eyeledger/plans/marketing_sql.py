"""Reference SQL (DuckDB) for the advertising and search analyses."""

from eyeledger.plans.customers_sql import KINDS, kind_of
from eyeledger.plans.sqlparts import LINES, VISITS, money_sum

CUR = "BETWEEN DATE '2025-04-01' AND DATE '2026-03-31'"
SPREAD_MONTHS = "(VALUES (DATE '2026-01-01'), (DATE '2026-02-01'), (DATE '2026-03-01')) m(month)"
POLISH = "'ąćęłńóśźżĄĆĘŁŃÓŚŹŻ', 'acelnoszzACELNOSZZ'"


def fold(x: str) -> str:
    return f"translate(lower(trim({x})), {POLISH})"


# Region-to-city mapping with each city's share of a region.
MAPS = """maps AS (SELECT DISTINCT platform, region, city FROM region_cities WHERE city IS NOT NULL),
shares AS (SELECT platform, region, city, CAST(1.0 AS DOUBLE) / count(*) OVER (PARTITION BY platform, region) AS share FROM maps)"""

NESTED_REGION_FILTER = """
WITH r AS (SELECT DISTINCT * FROM ad_region_spend WHERE spend > 0),
par AS (SELECT DISTINCT platform, region, parent_region FROM region_cities WHERE parent_region IS NOT NULL)
SELECT r.* FROM r WHERE NOT EXISTS (
  SELECT 1 FROM par JOIN r p ON p.platform = par.platform AND p.region = par.parent_region
  WHERE par.platform = r.platform AND par.region = r.region AND p.campaign_id = r.campaign_id
    AND p.month IS NOT DISTINCT FROM r.month)
"""

SPREAD_SPEND = f"""
WITH t AS (SELECT DISTINCT * FROM ad_region_spend WHERE month IS NULL)
SELECT t.platform, t.campaign_id, t.region, m.month, CAST(t.spend AS DOUBLE) / 3.0 AS spend FROM t, {SPREAD_MONTHS}
"""

AD_SPEND_MONTHLY_CITY = f"""
WITH rows AS (SELECT DISTINCT * FROM ad_region_spend),
dated AS (SELECT platform, region, month, CAST(spend AS DOUBLE) AS spend FROM rows WHERE month IS NOT NULL
          UNION ALL SELECT rows.platform, rows.region, m.month, CAST(rows.spend AS DOUBLE) / 3.0 FROM rows, {SPREAD_MONTHS}
          WHERE rows.month IS NULL),
{MAPS},
c AS (SELECT s.city, d.month, d.platform, CAST(d.spend * s.share AS DECIMAL(28,10)) AS spend FROM dated d
      JOIN shares s ON s.platform = d.platform AND s.region = d.region),
a AS (SELECT city, month, round(coalesce(sum(spend) FILTER (WHERE platform = 'meta'), 0), 7) AS meta,
        round(coalesce(sum(spend) FILTER (WHERE platform = 'google'), 0), 7) AS google FROM c GROUP BY 1, 2)
SELECT city, month, round_even(CAST(meta * 100 AS DOUBLE), 0) / 100.0 AS meta_spend, round_even(CAST(google * 100 AS DOUBLE), 0) / 100.0 AS google_spend,
  round_even(CAST((meta + google) * 100 AS DOUBLE), 0) / 100.0 AS total_spend
FROM a
"""

ACCOUNT_COST = """acc AS (SELECT platform, CAST(date_trunc('month', day) AS DATE) AS month,
  sum(cost_micros) / CAST(1000000 AS DOUBLE) AS account_cost FROM (SELECT DISTINCT * FROM ad_campaign_days) GROUP BY 1, 2)"""

AD_EFFICIENCY = """
WITH a AS (SELECT platform, campaign_id, CAST(date_trunc('month', day) AS DATE) AS month,
             sum(cost_micros) / CAST(1000000 AS DOUBLE) AS spend, CAST(sum(impressions) AS BIGINT) AS impressions,
             CAST(sum(clicks) AS BIGINT) AS clicks, sum(conversions) AS conversions
           FROM (SELECT DISTINCT * FROM ad_campaign_days) GROUP BY 1, 2, 3)
SELECT a.platform, a.campaign_id, a.month, a.spend, a.impressions, a.clicks, a.conversions,
  CASE WHEN a.impressions <> 0 THEN a.spend * 1000 / a.impressions END AS cpm,
  CASE WHEN a.clicks <> 0 THEN a.spend / a.clicks END AS cpc,
  CASE WHEN a.impressions <> 0 THEN 100.0 * a.clicks / a.impressions END AS ctr_pct,
  CASE WHEN a.conversions <> 0 THEN a.spend / a.conversions END AS cost_per_conversion,
  CASE WHEN p.spend <> 0 THEN 100.0 * (a.spend - p.spend) / p.spend END AS spend_mom_pct
FROM a LEFT JOIN a p ON p.platform = a.platform AND p.campaign_id = a.campaign_id
  AND CAST(p.month + INTERVAL 1 MONTH AS DATE) = a.month
"""

NORMALIZE_REGIONAL_SPEND = f"""
WITH nr AS ({NESTED_REGION_FILTER}),
reg AS (SELECT platform, region, month, sum(spend) AS dec, CAST(sum(spend) AS DOUBLE) AS regional_spend FROM nr
        WHERE month IS NOT NULL GROUP BY 1, 2, 3),
{ACCOUNT_COST},
tot AS (SELECT platform, month, CAST(sum(dec) AS DOUBLE) AS t FROM reg GROUP BY 1, 2),
f AS (SELECT reg.platform, reg.region, reg.month, reg.regional_spend,
        CASE WHEN tot.t <> 0 THEN acc.account_cost / tot.t END AS factor
      FROM reg JOIN tot ON tot.platform = reg.platform AND tot.month = reg.month
      LEFT JOIN acc ON acc.platform = reg.platform AND acc.month = reg.month)
SELECT platform, region, month, regional_spend, factor, regional_spend * factor AS normalized_spend FROM f
"""

SPEND_COVERAGE = f"""
WITH n AS (SELECT * FROM ({NORMALIZE_REGIONAL_SPEND}) WHERE factor IS NOT NULL),
mr AS (SELECT DISTINCT platform, region FROM region_cities WHERE city IS NOT NULL),
mapped AS (SELECT n.platform, coalesce(sum(n.normalized_spend) FILTER (WHERE mr.region IS NOT NULL), 0.0) AS mapped
           FROM n LEFT JOIN mr ON mr.platform = n.platform AND mr.region = n.region GROUP BY 1),
{ACCOUNT_COST},
months AS (SELECT DISTINCT platform, month FROM n),
account AS (SELECT m.platform, sum(acc.account_cost) AS account_spend FROM months m
            JOIN acc ON acc.platform = m.platform AND acc.month = m.month GROUP BY 1)
SELECT a.platform, a.account_spend, coalesce(mp.mapped, 0.0) AS mapped_spend,
  a.account_spend - coalesce(mp.mapped, 0.0) AS unmapped_spend,
  CASE WHEN a.account_spend <> 0 THEN 100.0 * coalesce(mp.mapped, 0.0) / a.account_spend END AS mapped_pct
FROM account a LEFT JOIN mapped mp ON mp.platform = a.platform
"""

CITY_VISITS = """vb AS (SELECT s.city, vis.month, count(*) AS bookings FROM vis JOIN store_directory s ON vis.pos = s.pos_code
  WHERE vis.pos <> 'KVX' AND vis.exam_ts >= TIMESTAMP '2023-01-01 00:00:00' GROUP BY 1, 2)"""

CPA = f"""
WITH {VISITS}, sp AS ({AD_SPEND_MONTHLY_CITY}), {CITY_VISITS},
m AS (SELECT vb.city, vb.month, vb.bookings, coalesce(sp.total_spend, 0.0) AS spend FROM vb
      LEFT JOIN sp ON sp.city = vb.city AND sp.month = vb.month),
u AS (SELECT city, month, bookings, spend FROM m UNION ALL SELECT city, NULL, sum(bookings), {money_sum('spend')} FROM m GROUP BY city)
SELECT city, month, CAST(bookings AS BIGINT) AS bookings, spend, CASE WHEN bookings <> 0 THEN spend / bookings END AS cpa FROM u
"""

CPA_NEW_CUSTOMERS = f"""
WITH {VISITS}, {LINES}, {KINDS}, sp AS ({AD_SPEND_MONTHLY_CITY}),
dim AS (SELECT pos_code AS pos, city FROM store_directory WHERE pos_code <> 'KVX'),
s AS (SELECT city, {money_sum('total_spend')} AS spend FROM sp WHERE month BETWEEN DATE '2025-04-01' AND DATE '2026-03-01'
      GROUP BY 1),
v AS (SELECT d.city, count(*) FILTER (WHERE {kind_of('vis.client_id')} = 'new') AS nb FROM vis JOIN dim d ON vis.pos = d.pos
      LEFT JOIN kinds k ON vis.client_id = k.unique_id WHERE vis.exam_date {CUR} GROUP BY 1),
a AS (SELECT d.city, CAST(sum(l.product_price_gross_in_pln) AS DOUBLE) / count(*) AS new_aov
      FROM lines l JOIN dim d ON l.sale_team = d.pos LEFT JOIN kinds k ON l.client_unique_id = k.unique_id
      WHERE l.order_date {CUR} AND l.is_glasses = 1 AND {kind_of('l.client_unique_id')} = 'new' GROUP BY 1),
j AS (SELECT coalesce(s.city, v.city) AS city, coalesce(s.spend, 0.0) AS spend, coalesce(v.nb, 0) AS new_bookings
      FROM s FULL OUTER JOIN v ON s.city = v.city),
r AS (SELECT j.city, j.spend, j.new_bookings, CASE WHEN j.new_bookings <> 0 THEN j.spend / j.new_bookings END AS new_cpa,
        CAST(0.0 AS DOUBLE) AS returning_cpa, a.new_aov
      FROM j LEFT JOIN a ON a.city = j.city WHERE j.spend > 0 OR j.new_bookings > 0)
SELECT *, CASE WHEN new_cpa <> 0 THEN new_aov / new_cpa END AS roas FROM r
"""

FUNNEL = f"""
WITH {VISITS}, {LINES}, {MAPS},
dim AS (SELECT pos_code AS pos, city FROM store_directory
        WHERE pos_code <> 'KVX' AND city NOT IN (SELECT city FROM store_directory WHERE pos_code = 'KVX')),
ads AS (SELECT s.city, sum(r.impressions * s.share) AS impressions, sum(r.clicks * s.share) AS clicks
        FROM (SELECT DISTINCT * FROM ad_region_spend WHERE month {CUR}) r
        JOIN shares s ON s.platform = r.platform AND s.region = r.region GROUP BY 1),
vv AS (SELECT d.city, count(*) AS bookings, count(*) FILTER (WHERE status_post = 'done') AS done
       FROM vis JOIN dim d ON vis.pos = d.pos WHERE vis.exam_date {CUR} GROUP BY 1),
ll AS (SELECT d.city, count(DISTINCT order_number) AS orders, sum(product_price_gross_in_pln) AS revenue
       FROM lines JOIN dim d ON lines.sale_team = d.pos WHERE lines.order_date {CUR} GROUP BY 1),
c AS (SELECT DISTINCT city FROM dim),
w AS (SELECT c.city, coalesce(ads.impressions, 0.0) AS impressions, coalesce(ads.clicks, 0.0) AS clicks,
        CAST(coalesce(vv.bookings, 0) AS DOUBLE) AS bookings, CAST(coalesce(vv.done, 0) AS DOUBLE) AS done,
        CAST(coalesce(ll.orders, 0) AS DOUBLE) AS orders, coalesce(CAST(ll.revenue AS DOUBLE), 0.0) AS revenue
      FROM c LEFT JOIN ads ON ads.city = c.city LEFT JOIN vv ON vv.city = c.city LEFT JOIN ll ON ll.city = c.city),
long AS (SELECT city, 1 AS step, 'impressions' AS stage, impressions AS value FROM w
         UNION ALL SELECT city, 2, 'clicks', clicks FROM w UNION ALL SELECT city, 3, 'bookings', bookings FROM w
         UNION ALL SELECT city, 4, 'done', done FROM w UNION ALL SELECT city, 5, 'orders', orders FROM w
         UNION ALL SELECT city, 6, 'revenue', revenue FROM w)
SELECT city, step, stage, value,
  CASE WHEN lag(value) OVER (PARTITION BY city ORDER BY step) <> 0 THEN value / lag(value) OVER (PARTITION BY city ORDER BY step) END
    AS rate
FROM long
"""

BRAND_CLICKS = f"""bc AS (
  SELECT sc.city, q.month, sum(q.clicks) AS brand_clicks
  FROM (SELECT {fold('query')} AS q, month, clicks FROM search_terms WHERE month IS NOT NULL) q
  JOIN (SELECT DISTINCT city, {fold('city')} AS key FROM store_directory) sc ON contains(q.q, sc.key)
  WHERE contains(q.q, 'lunetta')
  GROUP BY 1, 2)"""


def corr_of(x: str, y: str) -> str:
    """Sample Pearson r of complete pairs from sums; NULL under 3 pairs or for a constant series."""
    both = f"{x} IS NOT NULL AND {y} IS NOT NULL"
    xs, ys = f"(CASE WHEN {both} THEN {x} END)", f"(CASE WHEN {both} THEN {y} END)"
    n = f"count({xs})"
    sxx = f"(sum({xs} * {xs}) - sum({xs}) * sum({xs}) / {n})"
    syy = f"(sum({ys} * {ys}) - sum({ys}) * sum({ys}) / {n})"
    sxy = f"(sum({xs} * {ys}) - sum({xs}) * sum({ys}) / {n})"
    return (
        f"CASE WHEN {n} >= 3 AND {sxx} > 0 AND {syy} > 0 "
        f"THEN least(greatest({sxy} / sqrt({sxx} * {syy}), -1.0), 1.0) END"
    )


BRAND_BAROMETER = f"""
WITH {VISITS}, {BRAND_CLICKS}, {CITY_VISITS},
pairs AS (SELECT bc.city, CAST(bc.brand_clicks AS DOUBLE) AS x, CAST(vb.bookings AS DOUBLE) AS y FROM bc
          JOIN vb ON vb.city = bc.city AND vb.month = CAST(bc.month + INTERVAL 1 MONTH AS DATE)),
cr AS (SELECT city, {corr_of('x', 'y')} AS r FROM pairs GROUP BY city)
SELECT m.city, m.month, CAST(m.brand_clicks AS BIGINT) AS brand_clicks,
  CASE WHEN p.brand_clicks <> 0 THEN 100.0 * (m.brand_clicks - p.brand_clicks) / p.brand_clicks END AS mom_pct, cr.r AS corr_next
FROM bc m LEFT JOIN bc p ON p.city = m.city AND CAST(p.month + INTERVAL 1 MONTH AS DATE) = m.month
LEFT JOIN cr ON cr.city = m.city
"""

BRAND_GAP = f"""
WITH {VISITS}, {BRAND_CLICKS},
dim AS (SELECT pos_code AS pos, city FROM store_directory
        WHERE pos_code <> 'KVX' AND city NOT IN (SELECT city FROM store_directory WHERE pos_code = 'KVX')),
cities AS (SELECT DISTINCT city FROM dim),
c AS (SELECT city, sum(brand_clicks) AS clicks FROM bc GROUP BY 1),
v AS (SELECT d.city, count(*) AS visits FROM vis JOIN dim d ON vis.pos = d.pos
      WHERE vis.exam_ts >= TIMESTAMP '2023-01-01 00:00:00' GROUP BY 1),
pc AS (SELECT cities.city, coalesce(c.clicks, 0) AS clicks, coalesce(v.visits, 0) AS visits FROM cities
       LEFT JOIN c ON c.city = cities.city LEFT JOIN v ON v.city = cities.city),
t AS (SELECT sum(clicks) AS tc, sum(visits) AS tv FROM pc),
s AS (SELECT city, CASE WHEN tc <> 0 THEN 100.0 * clicks / tc ELSE 0.0 END AS search_share,
        CASE WHEN tv <> 0 THEN 100.0 * visits / tv ELSE 0.0 END AS booking_share FROM pc, t)
SELECT city, search_share, booking_share, booking_share - search_share AS gap_pts FROM s
"""

TARGETING_ACCURACY = f"""
WITH {VISITS}, sp AS ({AD_SPEND_MONTHLY_CITY}), {CITY_VISITS},
s AS (SELECT city, {money_sum('total_spend')} AS spend FROM sp GROUP BY 1),
v AS (SELECT city, sum(bookings) AS visits FROM vb GROUP BY 1),
j AS (SELECT coalesce(s.city, v.city) AS city, coalesce(s.spend, 0.0) AS spend, coalesce(v.visits, 0) AS visits
      FROM s FULL OUTER JOIN v ON s.city = v.city),
t AS (SELECT {money_sum('spend')} AS ts, sum(visits) AS tv FROM j),
r AS (SELECT city, CASE WHEN ts <> 0 THEN 100.0 * spend / ts ELSE 0.0 END AS spend_share,
        CASE WHEN tv <> 0 THEN 100.0 * visits / tv ELSE 0.0 END AS booking_share FROM j, t)
SELECT city, spend_share, booking_share, spend_share - booking_share AS diff_pts FROM r
"""

ORGANIC_HEALTH = """
WITH m AS (SELECT month, CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(impressions) AS BIGINT) AS impressions,
             CAST(sum(clicks) FILTER (WHERE contains(lower(query), 'lunetta')) AS BIGINT) AS brand
           FROM search_terms WHERE month IS NOT NULL GROUP BY 1),
p AS (SELECT *, max(clicks) OVER (ORDER BY month ROWS UNBOUNDED PRECEDING) AS pk FROM m)
SELECT month, clicks, impressions, CASE WHEN impressions <> 0 THEN 100.0 * clicks / impressions END AS ctr_pct,
  CASE WHEN clicks <> 0 THEN 100.0 * coalesce(brand, 0) / clicks END AS brand_share_pct,
  CASE WHEN pk <> 0 THEN 100.0 * (pk - clicks) / pk END AS fall_from_peak_pct
FROM p
"""

TOP_NONBRAND_QUERIES = """
WITH q AS (SELECT query, CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(impressions) AS BIGINT) AS impressions,
             sum(position * impressions) AS pw
           FROM search_terms WHERE NOT contains(lower(query), 'lunetta') GROUP BY 1)
SELECT CAST(rk AS INTEGER) AS rank, query, clicks, impressions, position
FROM (SELECT query, clicks, impressions, CASE WHEN impressions <> 0 THEN pw / impressions END AS position,
        row_number() OVER (ORDER BY clicks DESC, query ASC) AS rk FROM q)
WHERE rk <= 10
"""
