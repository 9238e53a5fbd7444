"""Reference SQL (DuckDB) for the client graph edges and the co-occurrence pairs."""

from eyeledger.plans.sqlparts import LINES, VISITS

WALK_IN = "'d41d8cd98f00b204e9800998ecf8427e'"


def known(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} <> '' AND {c} <> {WALK_IN})"


INTERACTION_EDGES = f"""
WITH {VISITS}, {LINES},
e AS (
  SELECT 'client:' || client_id AS src, 'booked_at' AS relation, 'store:' || pos AS dst FROM vis
  WHERE pos IS NOT NULL AND pos <> 'KVX' AND exam_ts >= TIMESTAMP '2023-01-01 00:00:00' AND {known('client_id')}
  UNION ALL SELECT 'client:' || client_unique_id, 'bought_at', 'store:' || sale_team FROM lines
  WHERE {known('client_unique_id')} AND sale_team IS NOT NULL
  UNION ALL SELECT 'client:' || client_unique_id, 'bought', 'product:' || product_name FROM lines
  WHERE {known('client_unique_id')} AND is_glasses = 1 AND product_name IS NOT NULL AND product_name <> ''
  UNION ALL SELECT 'client:' || unique_id, 'lives_in', 'city:' || lower(trim(city)) FROM customer_profiles
  WHERE {known('unique_id')} AND city IS NOT NULL AND trim(city) <> '')
SELECT src, relation, dst, count(*) AS weight FROM e GROUP BY 1, 2, 3
"""

STORE_SIMILARITY = f"""
WITH {VISITS},
cs AS (SELECT DISTINCT client_id, pos FROM vis WHERE pos IS NOT NULL AND pos <> 'KVX'
         AND exam_ts >= TIMESTAMP '2023-01-01 00:00:00' AND client_id IS NOT NULL AND client_id <> ''),
n AS (SELECT pos, count(*) AS n FROM cs GROUP BY 1),
pr AS (SELECT a.pos AS pos_a, b.pos AS pos_b, count(*) AS shared FROM cs a JOIN cs b ON a.client_id = b.client_id AND a.pos < b.pos
       GROUP BY 1, 2)
SELECT pr.pos_a, pr.pos_b, pr.shared, pr.shared / (na.n + nb.n - pr.shared) AS jaccard
FROM pr JOIN n na ON na.pos = pr.pos_a JOIN n nb ON nb.pos = pr.pos_b
"""

PRODUCT_AFFINITY = f"""
WITH cp AS (SELECT DISTINCT client_unique_id AS client, product_name FROM order_lines
            WHERE is_glasses = 1 AND product_name IS NOT NULL AND product_name <> '' AND {known('client_unique_id')}),
np AS (SELECT product_name, count(*) AS n FROM cp GROUP BY 1),
nn AS (SELECT count(DISTINCT client) AS n FROM cp),
pr AS (SELECT a.product_name AS pa, b.product_name AS pb, count(*) AS c FROM cp a
       JOIN cp b ON a.client = b.client AND a.product_name < b.product_name GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT pr.pa AS product_a, pr.pb AS product_b, pr.c AS clients, CAST(pr.c * nn.n AS DOUBLE) / (na.n * nb.n) AS lift
FROM pr JOIN np na ON na.product_name = pr.pa JOIN np nb ON nb.product_name = pr.pb, nn
"""
