"""DuckDB SQL equivalents of the queries in ``replica``."""

from rowtide.shop.dataset_sql import (
    CHANGES,
    HISTORY,
    IS_NEWEST,
    NEWEST_FIRST,
    NEWEST_RECORD_FIRST,
    REPLICAS,
)

LATEST_PER_KEY = f"SELECT * FROM customer_log QUALIFY {IS_NEWEST}"

CURRENT_STATE = f"{LATEST_PER_KEY} AND op <> 'd'"

RANKED_VERSIONS = f"""
SELECT *, row_number() OVER (PARTITION BY id ORDER BY {NEWEST_FIRST}) AS version_rank
FROM customer_log
"""

LOG_WITHOUT_DELETES = "SELECT * FROM customer_log WHERE op <> 'd'"

STATE_AT_MONTH_END = f"""
SELECT id, first_name, last_name, email, created_at
FROM customer_log WHERE id IS NOT NULL AND created_at <= TIMESTAMPTZ '2024-02-01 00:00:00+00'
QUALIFY {IS_NEWEST} AND op <> 'd'
"""

WEEKLY_STATES = f"""
WITH dated AS (
  SELECT *, date_trunc('week', created_at AT TIME ZONE 'UTC')::DATE AS monday FROM customer_log)
SELECT week_start, id, first_name, last_name, email
FROM (SELECT DISTINCT monday AS week_start FROM dated) JOIN dated ON monday <= week_start
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY week_start, id ORDER BY {NEWEST_FIRST}) = 1 AND op <> 'd'
"""

NET_CHANGES = f"""
WITH {HISTORY},
earlier AS (
  SELECT * FROM readable WHERE created_at <= TIMESTAMPTZ '2024-01-15 00:00:00+00'
  QUALIFY {IS_NEWEST} AND op <> 'd'),
later AS (
  SELECT * FROM readable WHERE created_at <= TIMESTAMPTZ '2024-02-15 00:00:00+00'
  QUALIFY {IS_NEWEST} AND op <> 'd')
SELECT id, CASE WHEN o.id IS NULL THEN 'c' WHEN n.id IS NULL THEN 'd' ELSE 'u' END AS op,
       o.first_name AS old_first_name, o.last_name AS old_last_name, o.email AS old_email,
       n.first_name AS new_first_name, n.last_name AS new_last_name, n.email AS new_email
FROM earlier o FULL JOIN later n USING (id)
WHERE (o.id, o.first_name, o.last_name, o.email)
      IS DISTINCT FROM (n.id, n.first_name, n.last_name, n.email)
"""

LIVE_ORDER_LINES = f"""
WITH {REPLICAS}
SELECT order_id, line_no, customer_id, new_row->>'sku' AS sku, quantity,
       (new_row->>'unit_price')::DOUBLE AS unit_price, (new_row->>'shipped')::BOOLEAN AS shipped,
       (new_row->'tags')::VARCHAR[] AS tags
FROM live_lines
"""

STATE_IN_SOURCE_ORDER = f"""
WITH {CHANGES}
SELECT id, lsn, first_name, last_name, email,
       lsn IS DISTINCT FROM first_value(lsn) OVER (PARTITION BY id ORDER BY {NEWEST_RECORD_FIRST})
         AS time_order_differs
FROM changes
QUALIFY row_number() OVER (PARTITION BY id ORDER BY lsn DESC NULLS LAST, {NEWEST_RECORD_FIRST}) = 1
        AND op <> 'd'
"""

MERGED_STATE = f"""
WITH {REPLICAS}, {HISTORY},
kept AS (SELECT * FROM readable QUALIFY {IS_NEWEST}),
winners AS (
  SELECT c.id, c.first_name, c.last_name, c.email, c.msg_timestamp AS changed_at, c.op,
         if(s.op <> 'd', 'updated', 'inserted') AS merge_action
  FROM last_changes c LEFT JOIN kept s ON s.id = c.id
  WHERE s.id IS NULL OR (c.msg_timestamp, c.msg_offset) >= (s.created_at, s.kafka_offset))
SELECT * EXCLUDE (op) FROM winners WHERE op <> 'd'
UNION ALL
SELECT id, first_name, last_name, email, created_at, 'kept'
FROM kept ANTI JOIN winners USING (id) WHERE op <> 'd'
"""

REPAIRS = f"""
WITH {REPLICAS},
compared AS (
  SELECT id, CASE WHEN r.id IS NULL THEN 'c' WHEN s.id IS NULL THEN 'd' ELSE 'u' END AS repair_op,
         s.first_name, s.last_name, s.email,
         [if(r.first_name IS DISTINCT FROM s.first_name, 'first_name', NULL),
          if(r.last_name IS DISTINCT FROM s.last_name, 'last_name', NULL),
          if(r.email IS DISTINCT FROM s.email, 'email', NULL)] AS marks
  FROM live_customers r FULL JOIN source_customers s USING (id))
SELECT * EXCLUDE (marks), [m FOR m IN marks IF m IS NOT NULL AND repair_op = 'u'] AS differing
FROM compared WHERE repair_op <> 'u' OR list_count(marks) > 0
"""

LINES_WITH_CUSTOMER_AS_OF = f"""
WITH {CHANGES},
lines AS (
  SELECT msg_partition, msg_offset, msg_timestamp,
         (v->>'$.payload.after.order_id')::BIGINT AS order_id,
         (v->>'$.payload.after.line_no')::BIGINT AS line_no,
         (v->>'$.payload.after.customer_id')::BIGINT AS customer_id
  FROM docs WHERE topic = 'shop.inventory.order_lines' AND (v->>'$.payload.op') = 'c'),
moments AS (
  SELECT * FROM changes
  QUALIFY row_number() OVER (PARTITION BY id, msg_timestamp ORDER BY {NEWEST_RECORD_FIRST}) = 1)
SELECT l.msg_partition, l.msg_offset, order_id, line_no, customer_id,
       CASE WHEN op IS NULL THEN 'unknown' WHEN op = 'd' THEN 'deleted' ELSE 'live' END
         AS customer_status,
       CASE WHEN op <> 'd' THEN email END AS email
FROM lines l ASOF LEFT JOIN moments m ON m.id = l.customer_id AND m.msg_timestamp <= l.msg_timestamp
"""
