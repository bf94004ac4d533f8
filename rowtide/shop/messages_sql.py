"""DuckDB equivalents of the ``messages`` queries."""

from rowtide.shop.dataset_sql import CHANGES, DOCS

_CUSTOMER_ROW = (
    '{"id":"BIGINT","first_name":"VARCHAR","last_name":"VARCHAR","email":"VARCHAR"}'
)

# Non-tombstone records with the after-image field descriptors from their embedded schemas.
_DESCRIBED = f"""{DOCS},
found AS (
  SELECT *, [d FOR d IN json_extract(v, '$.schema.fields[*]') IF (d->>'field') = 'after'][1] AS item
  FROM docs WHERE msg_value IS NOT NULL),
described AS (
  SELECT *, CASE WHEN json_type(item, '$.fields') = 'ARRAY'
                 THEN json_extract(item, '$.fields[*]') END AS nested
  FROM found)"""

FLATTENED_CHANGES = f"""
WITH {CHANGES}
SELECT key_text AS kafka_key, msg_offset AS kafka_offset, op, id, first_name, last_name, email,
       msg_timestamp AS created_at
FROM customer_events
"""

CHANGE_ROWS = f"""
WITH {CHANGES}
SELECT msg_partition, msg_offset, op, id, if(op = 'd', NULL, first_name) AS first_name,
       if(op = 'd', NULL, last_name) AS last_name, if(op = 'd', NULL, email) AS email
FROM customer_events
"""

LINEAGE = f"""
WITH {CHANGES}
SELECT key_text AS kafka_key, msg_offset AS kafka_offset, msg_timestamp AS created_at
FROM customer_events
"""

PARSED_KEYS = f"""
WITH {DOCS}
SELECT msg_partition, msg_offset, (k->>'$.payload.order_id')::BIGINT AS order_id,
       (k->>'$.payload.line_no')::BIGINT AS line_no
FROM docs WHERE topic = 'shop.inventory.order_lines'
"""

PARSED_VALUES = f"""
WITH {CHANGES}
SELECT msg_partition, msg_offset, op, (v->>'$.payload.ts_ms')::BIGINT AS ts_ms,
       from_json(v->'$.payload.before', '{_CUSTOMER_ROW}') AS before_row,
       if(json_type(v, '$.payload.after') = 'OBJECT',
          from_json(v->'$.payload.after', '{_CUSTOMER_ROW}'), NULL) AS after_row
FROM customer_events
"""

CORRUPT_MARKS = f"""
WITH {DOCS}
SELECT topic, msg_partition, msg_offset, v IS NULL AS is_corrupt,
       CASE WHEN v IS NULL THEN value_text END AS raw_text
FROM docs WHERE msg_value IS NOT NULL
"""

SOURCE_METADATA = f"""
WITH {DOCS}, sourced AS (SELECT *, v->'$.payload.source' AS s FROM docs)
SELECT topic, msg_partition, msg_offset, s->>'db' AS source_db, s->>'schema' AS source_schema,
       s->>'table' AS source_table, s->>'snapshot' AS snapshot_flag,
       (s->>'txId')::BIGINT AS tx_id, (s->>'lsn')::BIGINT AS lsn,
       epoch_ms((s->>'ts_ms')::BIGINT) AT TIME ZONE 'UTC' AS commit_ts
FROM sourced WHERE json_type(s) = 'OBJECT'
"""

PAYLOAD_KEYS = f"""
WITH {DOCS}
SELECT topic, msg_partition, msg_offset,
       if(json_type(v, '$.payload') = 'OBJECT', json_keys(v, '$.payload'), NULL) AS member_names
FROM docs WHERE msg_value IS NOT NULL
"""

SCHEMA_FIELD_NAMES = f"""
WITH {DOCS}
SELECT topic, msg_partition, msg_offset,
       CASE WHEN json_type(v, '$.schema.fields') = 'ARRAY'
            THEN [d->>'field' FOR d IN json_extract(v, '$.schema.fields[*]')] END AS field_names
FROM docs WHERE msg_value IS NOT NULL
"""

NEW_ROW_DESCRIPTORS = f"""
WITH {_DESCRIBED}
SELECT topic, msg_partition, msg_offset, item->>'type' AS descriptor_type,
       (item->>'optional')::BOOLEAN AS is_optional,
       [d->>'field' FOR d IN nested] AS field_names, [d->>'type' FOR d IN nested] AS field_types
FROM described
"""

SCHEMA_DRIFT = f"""
WITH {_DESCRIBED},
declared AS (
  SELECT DISTINCT topic, msg_partition, msg_offset, msg_timestamp,
         d->>'field' AS column_name, d->>'type' AS column_type
  FROM (SELECT *, unnest(nested) AS d FROM described))
SELECT topic, column_name, column_type, count(*) AS record_count,
       min(msg_timestamp) AS first_seen, max(msg_timestamp) AS last_seen,
       min(msg_timestamp) > min(min(msg_timestamp)) OVER (PARTITION BY topic) AS is_new
FROM declared WHERE column_name IS NOT NULL AND column_type IS NOT NULL
GROUP BY topic, column_name, column_type
"""

EMBEDDED_SCHEMA_VIOLATIONS = f"""
WITH {_DESCRIBED},
checked AS (
  SELECT topic, msg_partition, msg_offset, nested, v->'$.payload.after' AS new_row
  FROM described WHERE nested IS NOT NULL AND json_type(v, '$.payload.after') = 'OBJECT')
SELECT topic, msg_partition, msg_offset, field_name, 'undeclared' AS violation
FROM (SELECT *, unnest(json_keys(new_row)) AS field_name FROM checked)
WHERE NOT list_contains([d->>'field' FOR d IN nested], field_name)
UNION
SELECT topic, msg_partition, msg_offset, d->>'field', 'required_missing'
FROM (SELECT *, unnest(nested) AS d FROM checked)
WHERE (d->>'optional') = 'false' AND (d->>'field') IS NOT NULL
      AND (new_row->>('/' || (d->>'field'))) IS NULL
"""
