"""Reference SQL (DuckDB) of the analyses per person."""

from eyeledger.plans.sqlparts import LINES, VISITS

WALK_IN = "d41d8cd98f00b204e9800998ecf8427e"

# Every client id of a person whose number is among the phone orders.
ALIASES = """digits AS (SELECT DISTINCT CASE WHEN regexp_full_match(p, '(\\+?48)?[0-9]{9}') THEN right(p, 9) END AS phone
  FROM (SELECT replace(replace(phone, ' ', ''), '-', '') AS p FROM phone_orders)),
aliases AS (SELECT md5(pre || phone) AS alias, md5(phone) AS person FROM digits, (VALUES (''), ('48'), ('+48')) v(pre) WHERE phone IS NOT NULL)"""


def of_persons(source: str, client: str) -> str:
    return (
        f"(SELECT coalesce(a.person, f.{client}) AS person_id, f.* FROM {source} f LEFT JOIN aliases a ON a.alias = f.{client} "
        f"WHERE f.{client} IS NOT NULL AND f.{client} NOT IN ('', '{WALK_IN}'))"
    )


BASE = f"""WITH {VISITS}, {LINES}, {ALIASES},
v AS (SELECT * FROM {of_persons("vis", "client_id")} WHERE pos IS NULL OR pos <> 'KVX'),
l AS (SELECT * FROM {of_persons("lines", "client_unique_id")} WHERE sale_team NOT IN ('eKV', 'KVX')),
c AS (SELECT * FROM {of_persons("customer_profiles", "unique_id")})"""

CLIENT_360 = f"""{BASE},
ids AS (SELECT person_id FROM v UNION SELECT person_id FROM l UNION SELECT person_id FROM c),
latest AS (SELECT * FROM v WHERE exam_date <= DATE '2026-04-12'
  QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY exam_ts DESC, event_id DESC) = 1),
vs AS (SELECT person_id, count(*) AS visits, count(*) FILTER (status_post = 'done') AS done,
  min(exam_date) FILTER (exam_date > DATE '2026-04-12') AS next_exam FROM v GROUP BY 1),
ls AS (SELECT person_id, count(DISTINCT order_number) AS orders, sum(product_price_gross_in_pln) AS revenue, max(order_date) AS last_order FROM l GROUP BY 1),
cs AS (SELECT person_id, CASE WHEN count(*) FILTER (customer_type = 'NOWY') > 0 THEN 'new' ELSE 'returning' END AS kind,
  count(*) = count(*) FILTER (consent_marketing_sms) AS sms_ok, count(*) = count(*) FILTER (consent_marketing_email) AS email_ok FROM c GROUP BY 1)
SELECT person_id, coalesce(visits, 0) AS visits, coalesce(vs.done, 0) AS done, exam_date AS last_exam, status_post AS last_status, next_exam,
  coalesce(orders, 0) AS orders, CAST(coalesce(revenue, 0) AS DECIMAL(28,2)) AS revenue, last_order, coalesce(kind, 'unknown') AS kind,
  coalesce(sms_ok, false) AS sms_ok, coalesce(email_ok, false) AS email_ok
FROM ids LEFT JOIN latest USING (person_id) LEFT JOIN vs USING (person_id) LEFT JOIN ls USING (person_id) LEFT JOIN cs USING (person_id)"""

WINBACK_CONTACTS = f"""WITH p AS ({CLIENT_360}),
{BASE.removeprefix("WITH ")},
chosen AS (SELECT *, CASE WHEN last_status = 'canceled' THEN 'cancelled' WHEN last_status = 'done' AND last_exam < DATE '2025-04-12' THEN 'lapsed'
  WHEN visits = 0 AND orders > 0 THEN 'buyers_no_exam' END AS audience FROM p WHERE sms_ok AND next_exam IS NULL)
SELECT person_id, audience, CASE WHEN audience = 'buyers_no_exam' THEN last_order ELSE last_exam END AS since,
  CASE WHEN audience = 'buyers_no_exam' THEN (SELECT min(sale_team) FROM l WHERE l.person_id = chosen.person_id AND l.order_date = chosen.last_order)
  ELSE (SELECT arg_max(struct_pack(x := pos), struct_pack(t := exam_ts, e := event_id)) FROM v WHERE v.person_id = chosen.person_id AND exam_date <= DATE '2026-04-12').x END AS pos,
  (SELECT any_value(phone) FROM digits WHERE md5(phone) = person_id) AS phone, orders, revenue
FROM chosen WHERE audience IS NOT NULL"""

EXAM_TO_ORDER = f"""{BASE},
e AS (SELECT * FROM v WHERE status_post = 'done' AND exam_date >= DATE '2023-01-01'),
o AS (SELECT person_id, order_number, min(order_date) AS day, coalesce(sum(product_price_gross_in_pln), 0) AS value FROM l WHERE is_glasses = 1 GROUP BY 1, 2),
linked AS (SELECT o.*, e.event_id, e.exam_date FROM o JOIN e ON e.person_id = o.person_id AND e.exam_date <= o.day
  QUALIFY row_number() OVER (PARTITION BY o.person_id, o.order_number ORDER BY e.exam_ts DESC, e.event_id DESC) = 1),
x AS (SELECT event_id, count(*) AS orders, sum(value) AS revenue, min(day - exam_date) AS days FROM linked WHERE year(day) = year(exam_date) GROUP BY 1)
SELECT pos, month, count(*) AS done, count(x.event_id) AS bought, 100.0 * count(x.event_id) / count(*) AS conversion_pct,
  CAST(coalesce(sum(orders), 0) AS BIGINT) AS orders, CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,2)) AS revenue,
  CAST(coalesce(sum(revenue), 0) AS DOUBLE) / count(*) AS revenue_per_done, avg(days) AS mean_days
FROM e LEFT JOIN x USING (event_id) GROUP BY 1, 2"""
