"""Common table expressions shared by the DuckDB versions of the shop queries."""

# All records. `k` and `v` hold the key and value, or null where that is not a valid JSON object.
DOCS = """
texts AS (
  SELECT *, decode(msg_key) AS key_text, decode(msg_value) AS value_text,
         octet_length(msg_value) AS value_bytes
  FROM topic_records),
docs AS MATERIALIZED (
  SELECT *,
         CASE WHEN json_type(try_cast(key_text AS JSON)) = 'OBJECT' THEN key_text END AS k,
         CASE WHEN json_type(try_cast(value_text AS JSON)) = 'OBJECT' THEN value_text END AS v
  FROM texts)"""

# Non-tombstone customer records, and the subset that are valid change events.
CHANGES = f"""{DOCS},
customer_events AS MATERIALIZED (
  SELECT *, v->>'$.payload.op' AS op, (k->>'$.payload.id')::BIGINT AS id,
         v->>'$.payload.after.first_name' AS first_name,
         v->>'$.payload.after.last_name' AS last_name,
         v->>'$.payload.after.email' AS email,
         (v->>'$.payload.source.lsn')::BIGINT AS lsn
  FROM docs WHERE topic = 'shop.inventory.customers' AND msg_value IS NOT NULL),
changes AS (SELECT * FROM customer_events WHERE id IS NOT NULL AND op IS NOT NULL)"""

RECORD_ORDER = "msg_timestamp, msg_offset, msg_partition"
NEWEST_RECORD_FIRST = "msg_timestamp DESC, msg_offset DESC, msg_partition DESC"

# Current state of customers and order lines, reconstructed from the topics.
REPLICAS = f"""{CHANGES},
last_changes AS (
  SELECT * FROM changes
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY {NEWEST_RECORD_FIRST}) = 1),
live_customers AS (SELECT * FROM last_changes WHERE op <> 'd'),
line_events AS (
  SELECT {RECORD_ORDER}, v->>'$.payload.op' AS op, v->'$.payload.after' AS new_row,
         (k->>'$.payload.order_id')::BIGINT AS order_id,
         (k->>'$.payload.line_no')::BIGINT AS line_no
  FROM docs WHERE topic = 'shop.inventory.order_lines'),
live_lines AS (
  SELECT *, (new_row->>'customer_id')::BIGINT AS customer_id,
         (new_row->>'quantity')::BIGINT AS quantity
  FROM line_events WHERE op IS NOT NULL AND order_id IS NOT NULL AND line_no IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY {NEWEST_RECORD_FIRST}) = 1
          AND op <> 'd')"""

_LOG_ORDER = "created_at kafka_offset kafka_key op id first_name last_name email updated_at".split()
OLDEST_FIRST = ", ".join(f"{name} NULLS FIRST" for name in _LOG_ORDER)
NEWEST_FIRST = ", ".join(f"{name} DESC NULLS LAST" for name in _LOG_ORDER)
IS_NEWEST = f"row_number() OVER (PARTITION BY id ORDER BY {NEWEST_FIRST}) = 1"

# Deduplicated log rows with a non-null id and op, plus the previous row's values for the same id.
HISTORY = f"""
readable AS (SELECT DISTINCT * FROM customer_log WHERE id IS NOT NULL AND op IS NOT NULL),
history AS (
  SELECT *, row_number() OVER w AS place, lag(op) OVER w AS previous_op,
         lag(first_name) OVER w AS old_first_name, lag(last_name) OVER w AS old_last_name,
         lag(email) OVER w AS old_email
  FROM readable WINDOW w AS (PARTITION BY id ORDER BY {OLDEST_FIRST}))"""
