"""Reference SQL (DuckDB) of the landing checks, the table of real bookings and the matrix history."""

from eyeledger.plans.sqlparts import REG_DATE, VISITS

WALK_IN = "d41d8cd98f00b204e9800998ecf8427e"
STORES = "(SELECT pos_code FROM store_directory)"
TIME = "regexp_full_match(exam_datetime, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}') AND TRY_CAST(exam_datetime AS TIMESTAMP) IS NOT NULL"


def issue(table: str, name: str, test: str) -> str:
    return f"SELECT '{table}' AS table_name, '{name}' AS issue, count(*) AS checked, count(*) FILTER ({test}) AS failing FROM {table}"


def repeated(table: str) -> str:
    return f"SELECT '{table}', 'repeated', (SELECT count(*) FROM {table}), (SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))"


def nobody(client: str) -> str:
    return f"coalesce({client}, '') IN ('', '{WALK_IN}')"


LANDING_QUALITY = "SELECT *, 100.0 * failing / nullif(checked, 0) AS failing_pct FROM (" + " UNION ALL ".join(
    [
        issue("exam_bookings", "exam_time", f"(exam_datetime IS NOT NULL AND {TIME}) IS NOT TRUE"),
        issue("exam_bookings", "store", f"(pos IN {STORES}) IS NOT TRUE"),
        issue("exam_bookings", "client", f"coalesce(slot_type, '') = '' AND {nobody('client_id')}"),
        "SELECT 'exam_bookings', 'superseded', (SELECT count(*) FROM exam_bookings), count(*) FROM exam_bookings b "
        "WHERE EXISTS (SELECT 1 FROM exam_bookings l WHERE l.event_id = b.event_id AND l.exported_at > b.exported_at)",
        issue("order_lines", "store", f"(sale_team IN {STORES} OR sale_team IN ('eSH', 'eKV')) IS NOT TRUE"),
        issue("order_lines", "client", nobody("client_unique_id")),
        issue("order_lines", "price", "product_price_gross_in_pln IS NULL"),
        issue("customer_profiles", "age", "age IS NULL OR isnan(age) OR age NOT BETWEEN 10 AND 100"),
        issue("footfall", "store", f"(team_name IN {STORES}) IS NOT TRUE"),
        issue("footfall", "entries", "entries IS NULL OR entries < 0"),
        *map(repeated, ("exam_bookings", "order_lines", "customer_profiles", "footfall")),
    ]
) + ")"

ENRICH_BOOKINGS = f"""WITH {VISITS},
kinds AS (SELECT unique_id, CASE WHEN count(*) FILTER (customer_type = 'NOWY') > 0 THEN 'new' ELSE 'returning' END AS kind
  FROM customer_profiles WHERE unique_id <> '' GROUP BY 1),
typed AS (SELECT * REPLACE ({REG_DATE} AS registration_date) FROM vis)
SELECT event_id, client_id, coalesce(kind, 'unknown') AS kind, pos, city, area, location_type, source, status_post, registration_date,
  exam_ts AS exam_datetime, exam_date - registration_date AS lead_time_days, year(exam_date) AS year, month
FROM typed LEFT JOIN kinds ON client_id = unique_id LEFT JOIN store_directory ON pos_code = pos WHERE pos IS NULL OR pos <> 'KVX'"""

FOLDED = "translate(lower(trim({})), 'ąćęłńóśźż', 'acelnoszz')"

MATRIX_HISTORY = f"""WITH cells AS (SELECT DISTINCT * FROM sheet_cells),
heads AS (SELECT workbook_id, col_no, CASE WHEN regexp_full_match(cell, '\\d{{4}}') THEN make_date(CAST(cell AS INT), 1, 1)
  WHEN kind = 'lens' AND regexp_full_match(cell, '\\d{{4}}\\.([1-9]|10|11)') THEN make_date(CAST(cell[:4] AS INT), CAST(cell[6:] AS INT) + 1, 1) END AS period
  FROM cells WHERE row_no = 0 AND col_no > 0),
labels AS (SELECT workbook_id, row_no, (SELECT min(pos_code) FROM store_directory WHERE {FOLDED.format('salon_name')} IN
    ({FOLDED.format('cell')}, {FOLDED.format("split_part(cell, ' - ', -1)")}) OR 'lunetta ' || {FOLDED.format('city')} || ' ' || {FOLDED.format('salon_name')} = {FOLDED.format('cell')}) AS pos
  FROM cells WHERE row_no > 0 AND col_no = 0),
vals AS (SELECT * EXCLUDE (cell), CASE WHEN regexp_full_match(t, '[+-]?\\d+(\\.\\d+)?') THEN CAST(t AS DOUBLE) END AS value
  FROM (SELECT *, replace(regexp_replace(cell, '[\\s\\x{{00A0}}\\x{{202F}}\\x{{2007}}]', '', 'g'), ',', '.') AS t FROM cells WHERE row_no > 0 AND col_no > 0)),
placed AS (SELECT * FROM vals JOIN heads USING (workbook_id, col_no) JOIN labels USING (workbook_id, row_no)
  WHERE value IS NOT NULL AND period IS NOT NULL AND pos IS NOT NULL AND pos <> 'KVX'),
ranked AS (SELECT *, row_number() OVER (PARTITION BY kind, pos, period ORDER BY exported_on DESC, workbook_id DESC, row_no DESC, col_no DESC) AS r FROM placed)
SELECT kind, pos, period, any_value(value) FILTER (r = 1) AS value, any_value(exported_on) FILTER (r = 1) AS exported_on, count(DISTINCT workbook_id) AS workbooks
FROM ranked GROUP BY 1, 2, 3"""

LENS_MIX = """WITH g AS (SELECT s.city, CAST(date_trunc('month', order_date) AS DATE) AS month, product_price_gross_in_pln AS price,
    product_construction AS construction, product_index AS index, product_offer AS offer
  FROM (SELECT DISTINCT * FROM order_lines) JOIN store_directory s ON pos_code = sale_team
  WHERE is_glasses = 1 AND order_date >= DATE '2023-01-01' AND pos_code <> 'KVX'),
names(attribute, code, shown) AS (VALUES ('construction', 'Sfera', 'Standard'), ('construction', 'Asfera', 'Premium'),
  ('index', '1.5', 'Basic'), ('index', '1.6', 'Slim'), ('index', '1.67', 'Ultra-Slim'), ('index', '1.74', 'Invisible'),
  ('offer', 'Blue Block', 'Digital Protection'), ('offer', 'Relax', 'Comfort Vision'), ('offer', 'Classic', 'Essential')),
lens AS (SELECT city, month, price, 'construction' AS attribute, construction AS code, construction AS own FROM g
  UNION ALL SELECT city, month, price, 'index', replace(index, ',', '.'), index FROM g UNION ALL SELECT city, month, price, 'offer', offer, offer FROM g),
named AS (SELECT city, month, price, attribute, coalesce(shown, nullif(own, ''), 'unknown') AS name FROM lens LEFT JOIN names USING (attribute, code))
SELECT city, month, attribute, name, count(*) AS lines, 100.0 * count(*) / sum(count(*)) OVER (PARTITION BY city, month, attribute) AS share_pct,
  CAST(coalesce(sum(price), 0) AS DECIMAL(28,2)) AS revenue, CAST(sum(price) AS DOUBLE) / count(price) AS avg_price FROM named GROUP BY 1, 2, 3, 4"""
