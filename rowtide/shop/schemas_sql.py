"""DuckDB SQL equivalents of the queries in ``schemas`` that can be expressed in SQL."""

from rowtide.shop.dataset_sql import DOCS

GREATEST_VALUE_PER_KEY = """
SELECT decode(msg_key) AS key_text, decode(max(msg_value)) AS value_text
FROM topic_records WHERE topic = 'shop.inventory.customers' AND msg_value IS NOT NULL
GROUP BY msg_key
"""

TYPED_ORDER_LINES = f"""
WITH {DOCS},
lines AS (SELECT *, v->'$.payload.after' AS a FROM docs WHERE topic = 'shop.inventory.order_lines')
SELECT msg_partition, msg_offset, (a->>'order_id')::BIGINT AS order_id,
       (a->>'line_no')::BIGINT AS line_no, (a->>'customer_id')::BIGINT AS customer_id,
       a->>'sku' AS sku, (a->>'quantity')::BIGINT AS quantity,
       (a->>'unit_price')::DOUBLE AS unit_price, (a->>'shipped')::BOOLEAN AS shipped,
       a->>'note' AS note, (a->'tags')::VARCHAR[] AS tags
FROM lines WHERE json_type(a) = 'OBJECT'
"""
