"""Reference SQL (DuckDB) for store label resolution and the review analyses."""

from eyeledger.plans.marketing_sql import fold

STORE_LABEL_RESOLUTION = f"""
WITH labels AS (SELECT DISTINCT 'phone_orders' AS source, sale_team AS label FROM phone_orders WHERE sale_team IS NOT NULL
                UNION SELECT DISTINCT 'store_reviews', store FROM store_reviews WHERE store IS NOT NULL),
st AS (SELECT pos_code, {fold('salon_name')} AS salon,
         'lunetta ' || {fold('city')} || ' ' || {fold('salon_name')} AS branded FROM store_directory),
m AS (SELECT l.source, l.label, min(st.pos_code) AS pos_code FROM labels l JOIN st
        ON {fold('l.label')} = st.salon OR {fold("string_split(l.label, ' - ')[-1]")} = st.salon
        OR {fold('l.label')} = st.branded
      GROUP BY 1, 2)
SELECT l.source, l.label, m.pos_code FROM labels l LEFT JOIN m ON m.source = l.source AND m.label = l.label
"""

RESOLVED_REVIEWS = f"""res AS (SELECT label, pos_code FROM ({STORE_LABEL_RESOLUTION})
                    WHERE source = 'store_reviews' AND pos_code IS NOT NULL),
r AS (SELECT DISTINCT * FROM store_reviews),
rv AS (SELECT r.*, res.pos_code AS pos FROM r JOIN res ON res.label = r.store)"""

REVIEW_SUMMARY = f"""
WITH {RESOLVED_REVIEWS},
x AS (SELECT pos, stars, scraped_at,
        coalesce(TRY_CAST(NULLIF(regexp_extract(relative_date, '^(Edytowano: )?((\\d+) )?(\\S+) temu$', 3), '') AS INTEGER), 1) AS n,
        regexp_extract(relative_date, '^(Edytowano: )?((\\d+) )?(\\S+) temu$', 4) AS unit FROM rv),
d AS (SELECT pos, stars,
        CASE WHEN starts_with(unit, 'godzin') THEN scraped_at
             WHEN starts_with(unit, 'dzie') OR unit = 'dni' THEN CAST(scraped_at - n AS DATE)
             WHEN starts_with(unit, 'tydzie') OR starts_with(unit, 'tygodni') THEN CAST(scraped_at - 7 * n AS DATE)
             WHEN starts_with(unit, 'miesi') THEN CAST(scraped_at - to_months(n) AS DATE)
             WHEN unit = 'rok' OR starts_with(unit, 'lat') THEN CAST(scraped_at - to_months(12 * n) AS DATE) END AS approx
      FROM x)
SELECT pos, CAST(date_trunc('month', approx) AS DATE) AS month, count(*) AS reviews, count(stars) AS rated,
  avg(stars) AS avg_stars,
  CASE WHEN count(stars) > 0 THEN 100.0 * count(*) FILTER (WHERE stars IN (1, 2)) / count(stars) END AS negative_pct
FROM d WHERE approx IS NOT NULL GROUP BY 1, 2
"""

COMPLAINT_TOPICS = f"""
WITH {RESOLVED_REVIEWS},
neg AS (SELECT pos, lower(text) AS t, row_number() OVER () AS rid FROM rv WHERE stars IN (1, 2) AND text IS NOT NULL),
tot AS (SELECT pos, count(*) AS n FROM neg GROUP BY 1),
topics AS (SELECT * FROM (VALUES ('waiting', 'oczekiwani'), ('waiting', 'tygodniami'), ('staff', 'niemił'),
             ('price', 'drogo'), ('price', 'cena'), ('fit', 'źle dobran'), ('cancellation', 'odwołan'),
             ('cancellation', 'oddzwoni'), ('complaint', 'reklamacj')) t(topic, word)),
hits AS (SELECT DISTINCT neg.pos, neg.rid, topics.topic FROM neg JOIN topics ON contains(neg.t, topics.word)),
c AS (SELECT pos, topic, count(*) AS reviews FROM hits GROUP BY 1, 2)
SELECT c.pos, c.topic, c.reviews, 100.0 * c.reviews / tot.n AS share_pct FROM c JOIN tot ON tot.pos = c.pos
"""
