"""Reference SQL (DuckDB) for the reporting marts, one statement per mart."""

from eyeledger.plans.sqlparts import LINES, VISITS, cents, double_half_up, exact_mean, half_even, half_up

EVENTS_MONTHLY = f"""
WITH {VISITS},
agg AS (
  SELECT pos, month, count(*) AS total,
    count(*) FILTER (WHERE status_post = 'done') AS done,
    count(*) FILTER (WHERE status_post = 'canceled') AS canceled,
    count(*) FILTER (WHERE status_post = 'absent') AS absent,
    count(*) FILTER (WHERE source = 'website') AS source_website,
    count(*) FILTER (WHERE source = 'showroom') AS source_showroom,
    count(*) FILTER (WHERE source = 'helpline') AS source_helpline,
    count(*) FILTER (WHERE source = 'docplanner') AS source_docplanner
  FROM vis
  WHERE exam_ts >= TIMESTAMP '2023-01-01 00:00:00' AND (pos IS NULL OR pos <> 'KVX')
  GROUP BY pos, month
)
SELECT a.pos, s.city, a.month, a.total, a.done, a.canceled, a.absent,
  a.source_website, a.source_showroom, a.source_helpline, a.source_docplanner,
  {half_even('a.done', 'a.total', 4)} AS done_rate,
  {half_even('a.canceled', 'a.total', 4)} AS cancel_rate
FROM agg a LEFT JOIN store_directory s ON a.pos = s.pos_code
"""

SALES_MONTHLY = f"""
WITH {LINES},
agg AS (
  SELECT sale_team, month, count(*) AS order_lines, count(DISTINCT order_number) AS unique_orders,
    sum(product_price_gross_in_pln) AS revenue_gross,
    count(*) FILTER (WHERE is_glasses = 1) AS glasses_lines,
    sum(product_price_gross_in_pln) FILTER (WHERE is_glasses = 1) AS glasses_revenue,
    sum(product_price_gross_in_pln) FILTER (WHERE is_glasses = 1 AND product_offer = 'Blue Block') AS blue_block_revenue,
    sum(product_price_gross_in_pln) FILTER (WHERE is_glasses = 1 AND product_offer = 'Relax') AS relax_revenue,
    sum(product_price_gross_in_pln) FILTER (WHERE is_glasses = 1 AND product_offer = 'Classic') AS classic_revenue,
    sum(product_price_gross_in_pln) FILTER (WHERE is_glasses = 1 AND product_offer = 'Sun') AS sun_revenue,
    sum(product_price_gross_in_pln) FILTER (WHERE product_category = 'Zerówki') AS zerowki_revenue,
    sum(product_price_gross_in_pln) FILTER (WHERE product_category = 'Korekcja') AS korekcja_revenue,
    sum(product_price_gross_in_pln) FILTER (WHERE product_category = 'Progresywne') AS progresywne_revenue,
    count(*) FILTER (WHERE is_glasses = 1 AND product_construction = 'Asfera') AS asfera_count,
    count(*) FILTER (WHERE is_glasses = 1 AND product_construction = 'Sfera') AS sfera_count,
    sum(product_price_gross_in_pln) FILTER (WHERE is_glasses = 1 AND product_construction = 'Asfera') AS asfera_revenue,
    count(*) FILTER (WHERE is_glasses = 1 AND product_index = '1.5') AS index_15_count,
    count(*) FILTER (WHERE is_glasses = 1 AND product_index = '1.6') AS index_16_count,
    count(*) FILTER (WHERE is_glasses = 1 AND product_index IN ('1.67', '1.74')) AS index_premium_count
  FROM lines
  WHERE order_date >= DATE '2023-01-01' AND (sale_team IS NULL OR sale_team NOT IN ('eKV', 'KVX'))
  GROUP BY sale_team, month
)
SELECT a.sale_team, s.city, a.month, a.order_lines, a.unique_orders,
  CAST(a.revenue_gross AS DECIMAL(28,2)) AS revenue_gross, a.glasses_lines,
  CAST(a.glasses_revenue AS DECIMAL(28,2)) AS glasses_revenue,
  CASE WHEN a.glasses_lines > 0 THEN {half_even(cents('a.glasses_revenue'), 'a.glasses_lines', 2, 2)} ELSE 0.0 END
    AS avg_order_value,
  CAST(a.blue_block_revenue AS DECIMAL(28,2)) AS blue_block_revenue,
  CAST(a.relax_revenue AS DECIMAL(28,2)) AS relax_revenue,
  CAST(a.classic_revenue AS DECIMAL(28,2)) AS classic_revenue,
  CAST(a.sun_revenue AS DECIMAL(28,2)) AS sun_revenue,
  CAST(a.zerowki_revenue AS DECIMAL(28,2)) AS zerowki_revenue,
  CAST(a.korekcja_revenue AS DECIMAL(28,2)) AS korekcja_revenue,
  CAST(a.progresywne_revenue AS DECIMAL(28,2)) AS progresywne_revenue,
  a.asfera_count, a.sfera_count, CAST(a.asfera_revenue AS DECIMAL(28,2)) AS asfera_revenue,
  a.index_15_count, a.index_16_count, a.index_premium_count
FROM agg a LEFT JOIN store_directory s ON a.sale_team = s.pos_code
"""

TRAFFIC_MONTHLY = f"""
WITH agg AS (
  SELECT team_name, CAST(date_trunc('month', visit_date) AS DATE) AS month,
    sum(entries) AS total_entries, sum(passing) AS total_passing, count(entries) AS readings
  FROM (SELECT DISTINCT * FROM footfall)
  GROUP BY 1, 2
)
SELECT a.team_name, s.city, a.month, CAST(a.total_entries AS BIGINT) AS total_entries,
  CAST(a.total_passing AS BIGINT) AS total_passing,
  {half_up('a.total_entries', 'a.readings', 2)} AS avg_hourly_entries
FROM agg a LEFT JOIN store_directory s ON a.team_name = s.pos_code
"""

CUSTOMERS_CITY = f"""
WITH agg AS (
  SELECT city, count(*) AS total_customers,
    count(*) FILTER (WHERE customer_type = 'NOWY') AS new_customers,
    count(*) FILTER (WHERE customer_type = 'STARY') AS returning_customers,
    {exact_mean('CASE WHEN orders_amount > 0 THEN orders_amount END')} AS avg_order_value,
    count(*) FILTER (WHERE sex = 'female') AS female,
    count(*) FILTER (WHERE sex = 'male') AS male,
    count(*) FILTER (WHERE sex IN ('female', 'male')) AS known_sex,
    avg(CASE WHEN age BETWEEN 10 AND 100 THEN age END) AS avg_age,
    count(*) FILTER (WHERE consent_marketing_email) AS email,
    count(*) FILTER (WHERE consent_marketing_sms) AS sms
  FROM customer_profiles WHERE city IS NOT NULL AND city <> ''
  GROUP BY city
)
SELECT city, total_customers, new_customers, returning_customers, avg_order_value,
  {half_up('female * 100', 'known_sex', 1)} AS female_pct,
  {half_up('male * 100', 'known_sex', 1)} AS male_pct,
  {double_half_up('avg_age', 1)} AS avg_age,
  {half_up('email * 100', 'total_customers', 1)} AS consent_email_pct,
  {half_up('sms * 100', 'total_customers', 1)} AS consent_sms_pct
FROM agg
"""

ELIGIBLE = """elig AS (
  SELECT unique_id, age, sex,
    CASE WHEN age >= 18 AND age <= 25 THEN '18-25' WHEN age >= 26 AND age <= 35 THEN '26-35'
         WHEN age >= 36 AND age <= 45 THEN '36-45' WHEN age >= 46 AND age <= 55 THEN '46-55'
         WHEN age > 55 THEN '55+' END AS age_group
  FROM customer_profiles WHERE age BETWEEN 18 AND 80 AND sex IN ('female', 'male')
)"""

DEMOGRAPHICS_TEMPORAL = f"""
WITH {VISITS}, {ELIGIBLE},
agg AS (
  SELECT v.pos, CAST(year(v.exam_ts) AS INTEGER) AS year, e.age_group, e.sex,
    count(DISTINCT v.event_id) AS bookings, count(*) FILTER (WHERE v.status_post = 'done') AS done
  FROM vis v JOIN elig e ON v.client_id = e.unique_id
  WHERE v.exam_ts >= TIMESTAMP '2023-01-01 00:00:00' AND v.pos IS NOT NULL AND v.pos <> 'KVX'
    AND v.client_id IS NOT NULL AND v.client_id <> '' AND e.age_group IS NOT NULL
  GROUP BY 1, 2, 3, 4
)
SELECT a.pos, s.city, a.year, a.age_group, a.sex, a.bookings, a.done
FROM agg a LEFT JOIN store_directory s ON a.pos = s.pos_code
"""

SALES_DEMOGRAPHICS = f"""
WITH {LINES}, {ELIGIBLE},
agg AS (
  SELECT l.sale_team AS pos, CAST(year(l.order_date) AS INTEGER) AS year, e.age_group, e.sex,
    count(DISTINCT l.order_number) AS orders, count(l.product_price_gross_in_pln) AS priced,
    sum(l.product_price_gross_in_pln) AS revenue
  FROM lines l JOIN elig e ON l.client_unique_id = e.unique_id
  WHERE l.is_glasses = 1 AND l.order_date >= DATE '2023-01-01' AND l.sale_team IS NOT NULL
    AND l.sale_team NOT IN ('eKV', 'KVX') AND l.client_unique_id IS NOT NULL AND l.client_unique_id <> ''
    AND e.age_group IS NOT NULL
  GROUP BY 1, 2, 3, 4
)
SELECT a.pos, s.city, a.year, a.age_group, a.sex, a.orders,
  {half_even(cents('a.revenue'), 'a.priced', 2, 2)} AS avg_price,
  CAST(coalesce(a.revenue, 0) AS DECIMAL(28,2)) AS total_revenue
FROM agg a LEFT JOIN store_directory s ON a.pos = s.pos_code
"""

PRODUCT_TRENDS = f"""
WITH {LINES},
agg AS (
  SELECT sale_team AS pos, CAST(date_trunc('quarter', order_date) AS DATE) AS quarter, product_name,
    count(*) AS qty, sum(product_price_gross_in_pln) AS revenue, count(product_price_gross_in_pln) AS priced
  FROM lines
  WHERE is_glasses = 1 AND order_date >= DATE '2023-01-01' AND product_name IS NOT NULL AND product_name <> ''
    AND sale_team IS NOT NULL AND sale_team NOT IN ('eKV', 'KVX')
  GROUP BY 1, 2, 3 HAVING count(*) >= 3
)
SELECT a.pos, s.city, a.quarter, a.product_name, a.qty, CAST(a.revenue AS DECIMAL(28,2)) AS revenue,
  CAST({half_up(cents('a.revenue'), 'a.priced', 2, 2)} AS DECIMAL(28,2)) AS avg_price
FROM agg a LEFT JOIN store_directory s ON a.pos = s.pos_code
"""

GEO_COVERAGE = f"""
SELECT substr(zip, 1, 2) AS zip_prefix, city, count(*) AS customers,
  count(*) FILTER (WHERE customer_type = 'STARY') AS returning_customers,
  {exact_mean('CASE WHEN orders_amount > 0 THEN orders_amount END')} AS avg_order_value
FROM customer_profiles
WHERE zip IS NOT NULL AND zip <> '' AND city IS NOT NULL AND city <> ''
GROUP BY 1, 2 HAVING count(*) >= 5
"""

BOOKINGS_RAW_LOAD = f"""
WITH {VISITS}
SELECT event_id,
  CASE WHEN regexp_full_match(registration_date, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN TRY_CAST(registration_date AS DATE) END
    AS registration_date,
  CASE WHEN regexp_full_match(registration_datetime, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
    THEN TRY_CAST(registration_datetime AS TIMESTAMP) END AS registration_datetime,
  exam_ts AS exam_datetime, source, status_post, source_cancellation,
  CASE WHEN regexp_full_match(cancellation_datetime, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
    THEN TRY_CAST(cancellation_datetime AS TIMESTAMP) END AS cancellation_datetime,
  pos, client_id, client_name, prescription_id, remote_examination
FROM vis
WHERE exam_ts >= TIMESTAMP '2020-01-01 00:00:00' AND exam_ts < TIMESTAMP '2027-01-01 00:00:00'
  AND pos IS NOT NULL AND pos <> 'KVX'
"""

SALES_RAW_LOAD = """
SELECT DISTINCT * FROM order_lines
WHERE order_date >= DATE '2023-01-01' AND order_date < DATE '2027-01-01'
  AND sale_team IS NOT NULL AND sale_team NOT IN ('eKV', 'KVX')
"""

CUSTOMERS_RAW_LOAD = """
SELECT * FROM customer_profiles WHERE customer_type IN ('NOWY', 'STARY')
"""

STORE_MAPPING_LOAD = """
SELECT pos_code, city, salon_name, location_type, opened_date, closed_date FROM store_directory
"""
