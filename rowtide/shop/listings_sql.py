"""DuckDB equivalents of the ``listings`` queries that can be expressed in SQL."""

from rowtide.shop.dataset_sql import DOCS, NEWEST_RECORD_FIRST

_EVENTS = f"""{DOCS.replace("topic_records", "catalog_records")},
changes AS MATERIALIZED (
  SELECT topic[length('shop.catalog.') + 1:] AS table_name,
         msg_timestamp, msg_offset, msg_partition,
         v->>'$.payload.op' AS op, if(op <> 't', (k->>'$.payload.id')::BIGINT, NULL) AS id,
         (v->>'$.payload.source.lsn')::BIGINT AS lsn,
         (v->>'$.payload.transaction.commit_lsn')::BIGINT AS commit_lsn,
         (v->>'$.payload.transaction.total_order')::BIGINT AS total_order,
         v->'$.payload.after' AS new_row, (new_row->>'product_id')::BIGINT AS product_id,
         new_row->>'title' AS title, (new_row->>'quantity')::BIGINT AS quantity
  FROM docs WHERE starts_with(topic, 'shop.catalog.') AND (op = 't' OR id IS NOT NULL))"""

_TRANSACTIONS = f"""{_EVENTS},
placed AS (SELECT * FROM changes WHERE commit_lsn IS NOT NULL AND total_order IS NOT NULL),
markers AS (
  SELECT (v->>'$.payload.commit_lsn')::BIGINT AS commit_lsn, v->>'$.payload.status' AS status,
         (v->>'$.payload.event_count')::BIGINT AS n
  FROM docs WHERE topic = 'shop.transaction' AND commit_lsn IS NOT NULL),
whole AS (
  SELECT commit_lsn, min(n) AS n FROM markers m
  WHERE status = 'END' AND m.n <= (
    SELECT count(DISTINCT total_order) FROM placed p
    WHERE p.commit_lsn = m.commit_lsn AND total_order BETWEEN 1 AND m.n)
  GROUP BY commit_lsn)"""

LIVE_AFTER_TRUNCATES = f"""
WITH {_EVENTS}
SELECT table_name, id, lsn, product_id, title, quantity FROM changes c
WHERE lsn IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM changes t WHERE t.op = 't' AND t.table_name = c.table_name AND t.lsn >= c.lsn)
QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY lsn DESC, {NEWEST_RECORD_FIRST}) = 1
        AND op <> 'd'
"""

WHOLE_TRANSACTIONS = f"""
WITH {_TRANSACTIONS}
SELECT DISTINCT commit_lsn, total_order, table_name, op, id, product_id, title, quantity
FROM placed JOIN whole USING (commit_lsn) WHERE total_order BETWEEN 1 AND n
"""

CONSISTENT_STATE = f"""
WITH {_TRANSACTIONS},
broken AS (
  (SELECT commit_lsn FROM placed UNION SELECT commit_lsn FROM markers)
  EXCEPT SELECT commit_lsn FROM whole),
applied AS (SELECT commit_lsn FROM whole WHERE commit_lsn < ALL (SELECT * FROM broken)),
steps AS (
  SELECT *, row_number() OVER (ORDER BY commit_lsn NULLS FIRST, total_order NULLS FIRST,
                               msg_timestamp, msg_offset, msg_partition) AS step
  FROM (SELECT * FROM placed SEMI JOIN applied USING (commit_lsn)
        UNION ALL
        SELECT * REPLACE (NULL AS commit_lsn) FROM changes
        WHERE op = 'r' AND (commit_lsn IS NULL OR total_order IS NULL)))
SELECT table_name, id, product_id, title, quantity,
       (SELECT max(commit_lsn) FROM applied) AS as_of_lsn
FROM steps s WHERE NOT EXISTS (
  SELECT 1 FROM steps t WHERE t.op = 't' AND t.table_name = s.table_name AND t.step >= s.step)
QUALIFY step = max(step) OVER (PARTITION BY table_name, id) AND op <> 'd'
"""


def _last_sent(column: str) -> str:
    expr = f"if({column} = '__unavailable_value', NULL, {{'text': {column}, 'known': op <> 'd'}})"
    return f"last_value({expr} IGNORE NULLS) OVER (PARTITION BY id ORDER BY lsn)"


FILLED_PRODUCTS = f"""
WITH {_EVENTS},
versions AS (
  SELECT id, lsn, op, if(op <> 'd', new_row, NULL) AS live_row,
         live_row->>'description' AS description, live_row->>'specs' AS specs
  FROM changes WHERE table_name = 'products' AND id IS NOT NULL AND lsn IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, lsn ORDER BY {NEWEST_RECORD_FIRST}) = 1),
filled AS (SELECT *, {_last_sent("description")} AS d, {_last_sent("specs")} AS s FROM versions)
SELECT id, lsn, op, live_row->>'title' AS title, (live_row->>'quantity')::BIGINT AS quantity,
       d.text AS description, s.text AS specs, coalesce(d.known AND s.known, false) AS is_complete
FROM filled
"""
