"""Reference SQL (DuckDB) for the geographic analyses."""

from eyeledger.plans.marts_sql import GEO_COVERAGE
from eyeledger.plans.sqlparts import VISITS, half_up

ZIP_POINTS = f"""
SELECT g.zip_prefix, g.city, g.customers, g.returning_customers, g.avg_order_value, z.lat, z.lng
FROM ({GEO_COVERAGE}) g JOIN zip_centroids z ON z.zip_prefix = g.zip_prefix
WHERE g.customers > 10
"""

TOP_ZIPS = f"""
SELECT CAST(rk AS INTEGER) AS rank, zip_prefix, city, customers, returning_customers,
  CAST({half_up('(customers - returning_customers) * 100', 'customers', 0)} AS INTEGER) AS new_pct
FROM (SELECT *, row_number() OVER (ORDER BY customers DESC, zip_prefix, city) AS rk FROM ({ZIP_POINTS}))
WHERE rk <= 20
"""

NEW_ZIP_AREAS = f"""
WITH {VISITS},
h AS (SELECT DISTINCT unique_id, substr(zip, 1, 2) AS zip_prefix FROM customer_profiles WHERE length(zip) >= 2)
SELECT v.pos, h.zip_prefix, count(DISTINCT v.client_id) AS clients, min(v.month) AS first_month
FROM vis v JOIN h ON v.client_id = h.unique_id
WHERE v.pos IS NOT NULL AND v.pos <> 'KVX' AND v.client_id IS NOT NULL AND v.client_id <> ''
GROUP BY 1, 2
"""

CROSS_CITY_FLOW = f"""
WITH {VISITS},
sc AS (SELECT DISTINCT lower(trim(city)) AS c FROM store_directory),
h AS (SELECT unique_id, lower(trim(city)) AS home_city FROM customer_profiles
      WHERE trim(city) <> '' AND lower(trim(city)) NOT IN (SELECT c FROM sc)),
v AS (SELECT vis.client_id, vis.event_id, s.city AS store_city FROM vis JOIN store_directory s ON vis.pos = s.pos_code
      WHERE vis.pos <> 'KVX')
SELECT h.home_city, v.store_city, count(DISTINCT v.client_id) AS clients, count(DISTINCT v.event_id) AS visits
FROM v JOIN h ON v.client_id = h.unique_id
GROUP BY 1, 2
"""

WHITESPACE_ZIPS = f"""
WITH t AS (SELECT DISTINCT rc.city FROM region_cities rc
           JOIN (SELECT DISTINCT platform, region FROM ad_region_spend WHERE spend > 0) a
             ON a.platform = rc.platform AND a.region = rc.region
           WHERE rc.city IS NOT NULL),
c AS (SELECT * FROM ({GEO_COVERAGE}) WHERE city NOT IN (SELECT city FROM t))
SELECT CAST(rk AS INTEGER) AS rank, zip_prefix, city, customers, returning_customers
FROM (SELECT *, row_number() OVER (ORDER BY customers DESC, zip_prefix, city) AS rk FROM c)
WHERE rk <= 20
"""

STORE_CATCHMENT = f"""
WITH p AS (SELECT g.customers, g.returning_customers, z.lat, z.lng FROM ({GEO_COVERAGE}) g
           JOIN zip_centroids z ON z.zip_prefix = g.zip_prefix),
s AS (SELECT pos_code AS pos, lat AS s_lat, lng AS s_lng FROM store_directory),
r AS (SELECT unnest([5, 10, 20]) AS radius_km),
d AS (SELECT s.pos, p.customers, p.returning_customers,
        2 * 6371.0 * asin(sqrt(pow(sin((radians(s.s_lat) - radians(p.lat)) / 2), 2)
          + cos(radians(p.lat)) * cos(radians(s.s_lat)) * pow(sin((radians(s.s_lng) - radians(p.lng)) / 2), 2))) AS km
      FROM p CROSS JOIN s)
SELECT s.pos, CAST(r.radius_km AS INTEGER) AS radius_km,
  CAST(coalesce(sum(d.customers), 0) AS BIGINT) AS customers,
  CAST(coalesce(sum(d.returning_customers), 0) AS BIGINT) AS returning,
  CAST(coalesce(sum(d.customers), 0) - coalesce(sum(d.returning_customers), 0) AS BIGINT) AS new
FROM s CROSS JOIN r LEFT JOIN d ON d.pos = s.pos AND d.km <= r.radius_km
GROUP BY s.pos, r.radius_km
"""
