"""DuckDB SQL equivalents of the queries in ``upkeep`` that can be expressed in SQL."""

from rowtide.shop.dataset_sql import DOCS, HISTORY, IS_NEWEST, OLDEST_FIRST

FULL_LOG = "SELECT * FROM customer_log"

OLDEST_ROWS = f"SELECT * FROM customer_log ORDER BY {OLDEST_FIRST} LIMIT 20"

REWRITTEN_LOG = """
SELECT DISTINCT *, (created_at AT TIME ZONE 'UTC')::DATE AS log_date FROM customer_log
"""

RETAINED_LOG = f"""
SELECT * FROM customer_log WHERE created_at >= TIMESTAMPTZ '2024-02-01 00:00:00+00'
UNION ALL
SELECT * FROM customer_log WHERE created_at < TIMESTAMPTZ '2024-02-01 00:00:00+00'
QUALIFY {IS_NEWEST} AND op <> 'd'
"""

ERASED_LOG = f"""
WITH {HISTORY}, erased AS (SELECT id FROM readable QUALIFY {IS_NEWEST} AND op = 'd')
SELECT * FROM customer_log ANTI JOIN erased USING (id)
UNION ALL BY NAME
SELECT * EXCLUDE (first_name, last_name, email) FROM customer_log SEMI JOIN erased USING (id)
"""

MISSED_DELETES = f"""
WITH {DOCS}, {HISTORY},
fresh AS (
  SELECT (k->>'$.payload.id')::BIGINT AS id, v->>'$.payload.op' AS op, msg_timestamp
  FROM docs WHERE topic = 'shop.inventory.customers'),
live AS (
  SELECT id, created_at AS last_seen_at,
         (SELECT min(msg_timestamp) FROM fresh WHERE fresh.op = 'r') AS deleted_at
  FROM readable QUALIFY {IS_NEWEST} AND op <> 'd')
SELECT * FROM live ANTI JOIN fresh USING (id) WHERE deleted_at IS NOT NULL
"""
