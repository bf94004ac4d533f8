"""DuckDB equivalents of the ``loading`` queries."""

from rowtide.shop.dataset_sql import CHANGES, DOCS, IS_NEWEST

_LOG_ROWS = """
SELECT key_text AS kafka_key, msg_offset AS kafka_offset, op, id, first_name, last_name, email,
       msg_timestamp AS created_at, NULL::TIMESTAMPTZ AS updated_at
FROM customer_events e WHERE v IS NOT NULL"""

STORED_LOG = f"WITH {CHANGES} {_LOG_ROWS}"

STATE_OF_STORED_LOG = f"""
WITH {CHANGES} SELECT * EXCLUDE (updated_at) FROM ({_LOG_ROWS}) QUALIFY {IS_NEWEST} AND op <> 'd'
"""

LOG_FROM_LOADER_OFFSETS = f"""
WITH {CHANGES} {_LOG_ROWS} AND NOT EXISTS (
  SELECT 1 FROM offset_ranges r
  WHERE reader = 'loader' AND r.topic = e.topic AND r.msg_partition = e.msg_partition
        AND e.msg_offset < r.start_offset)
"""

EXTENDED_LOG = f"WITH {CHANGES} SELECT * FROM customer_log UNION ALL {_LOG_ROWS}"

WIDENED_LOG = f"""
WITH {CHANGES}
SELECT msg_partition, msg_offset, op, id, first_name, last_name, email,
       v->>'$.payload.after.phone' AS phone
FROM changes
"""

RECOVERED_CHANGES = f"""
WITH {CHANGES},
bodies AS (
  SELECT msg_partition, msg_offset,
         if(json_type(k, '$.payload') = 'OBJECT', k->'payload', k::JSON) AS key_body,
         if(json_type(v, '$.payload') = 'OBJECT', v->'payload', v::JSON) AS body
  FROM customer_events WHERE id IS NULL OR op IS NULL),
tried AS (
  SELECT *, coalesce(key_body->>'id', body->>'$.after.id', body->>'$.before.id')::BIGINT AS id,
         id IS NOT NULL AND (body->>'op') IS NOT NULL AS is_recovered,
         CASE WHEN is_recovered THEN body END AS kept
  FROM bodies)
SELECT msg_partition, msg_offset, is_recovered, kept->>'op' AS op, if(is_recovered, id, NULL) AS id,
       kept->>'$.after.first_name' AS first_name, kept->>'$.after.last_name' AS last_name,
       kept->>'$.after.email' AS email
FROM tried
"""

ALL_TOPIC_LOGS = f"""
WITH {DOCS}
SELECT topic[length('shop.inventory.') + 1:] AS table_name, msg_partition, msg_offset,
       v->>'$.payload.op' AS op, (k->>'$.payload.id')::BIGINT AS id,
       (k->>'$.payload.order_id')::BIGINT AS order_id, (k->>'$.payload.line_no')::BIGINT AS line_no,
       v->>'$.payload.after.email' AS email, (v->>'$.payload.after.quantity')::BIGINT AS quantity
FROM docs WHERE starts_with(topic, 'shop.inventory.') AND v IS NOT NULL
"""

DISTINCT_SOURCE_CHANGES = f"""
WITH {CHANGES}
SELECT DISTINCT ON (id, op, lsn) id, op, lsn, first_name, last_name, email
FROM changes WHERE lsn IS NOT NULL
"""


def _field_if_in_saved_schema(field_name: str, cast_suffix: str) -> str:
    """Return SQL for an after-image field, yielding null if no record before March 10 had it."""
    path = f"'$.payload.after.{field_name}'"
    in_saved_schema = (
        f"bool_or(json_exists(v, {path}) AND msg_timestamp < '2024-03-10') OVER ()"
    )
    return f"if({in_saved_schema}, (v->>{path}){cast_suffix}, NULL) AS {field_name}"


LINES_UNDER_SAVED_SCHEMAS = f"""
WITH {DOCS}
SELECT msg_partition, msg_offset, v->>'$.payload.op' AS op,
       (k->>'$.payload.order_id')::BIGINT AS order_id, (k->>'$.payload.line_no')::BIGINT AS line_no,
       {_field_if_in_saved_schema("customer_id", "::BIGINT")}, {_field_if_in_saved_schema("sku", "")},
       {_field_if_in_saved_schema("quantity", "::BIGINT")}, {_field_if_in_saved_schema("unit_price", "::DOUBLE")},
       {_field_if_in_saved_schema("shipped", "::BOOLEAN")}, {_field_if_in_saved_schema("tags", "::JSON::VARCHAR[]")}
FROM docs WHERE topic = 'shop.inventory.order_lines' AND v IS NOT NULL
"""
