"""DuckDB SQL equivalents of the queries in ``records``."""

from rowtide.shop.dataset_sql import DOCS

_IN_RANGE = """d.topic = r.topic AND d.msg_partition = r.msg_partition
  AND (start_offset IS NULL OR msg_offset >= start_offset)
  AND (end_offset IS NULL OR msg_offset < end_offset)"""

CUSTOMER_RECORDS = f"""
WITH {DOCS}
SELECT msg_partition, msg_offset, msg_timestamp, key_text, value_text
FROM texts WHERE topic = 'shop.inventory.customers'
"""

DECODED_RECORDS = f"""
WITH {DOCS} SELECT topic, msg_partition, msg_offset, key_text, value_text FROM texts
"""

RECORDS_WITH_VALUES = f"""
WITH {DOCS}
SELECT topic, msg_partition, msg_offset, msg_timestamp, key_text, value_bytes
FROM texts WHERE msg_value IS NOT NULL
"""

RECORDS_IN_RANGES = f"""
WITH {DOCS}
SELECT reader, d.topic, d.msg_partition, msg_offset, msg_timestamp, key_text, value_bytes
FROM offset_ranges r JOIN texts d ON {_IN_RANGE}
"""

RECORD_METADATA = """
SELECT topic, msg_partition, msg_offset, msg_timestamp, timestamp_type FROM topic_records
"""

NEXT_RECORDS = f"""
WITH {DOCS}
SELECT reader, r.topic, r.msg_partition, start_offset AS msg_offset,
       d.topic IS NOT NULL AS is_found, msg_timestamp, key_text, value_text
FROM offset_ranges r LEFT JOIN texts d
  ON d.topic = r.topic AND d.msg_partition = r.msg_partition AND d.msg_offset = start_offset
WHERE start_offset IS NOT NULL
"""

ROW_COUNTS = """
SELECT 'topic' AS dataset_kind, topic AS dataset_name, count(*) AS row_count,
       count(*) - count(msg_value) AS tombstones
FROM topic_records GROUP BY topic
UNION ALL
SELECT 'log', 'customer_log', count(*), 0 FROM customer_log
"""

READER_BACKLOG = f"""
WITH {DOCS}
SELECT reader, r.topic, r.msg_partition, count(msg_offset) AS record_count,
       coalesce(sum(d.value_bytes), 0)::BIGINT AS value_bytes,
       min(msg_timestamp) AS oldest_at, max(msg_timestamp) AS newest_at
FROM offset_ranges r LEFT JOIN texts d ON {_IN_RANGE}
GROUP BY ALL
"""

OFFSET_GAPS = """
WITH steps AS (
  SELECT *, lag(msg_offset) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) AS earlier
  FROM topic_records)
SELECT topic, msg_partition, earlier + 1 AS first_missing, msg_offset - 1 AS last_missing,
       msg_offset - earlier - 1 AS missing_count
FROM steps WHERE msg_offset > earlier + 1
"""

LATE_RECORDS = """
SELECT topic, msg_partition, msg_offset, msg_timestamp,
       max(msg_timestamp) OVER (PARTITION BY topic, msg_partition, msg_key ORDER BY msg_offset
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
FROM topic_records WHERE msg_key IS NOT NULL
QUALIFY msg_timestamp < newest_before
"""

HOT_KEYS = """
WITH counts AS (
  SELECT topic, msg_key, count(*) AS record_count,
         count(*) / sum(count(*)) OVER (PARTITION BY topic) AS topic_share
  FROM topic_records GROUP BY topic, msg_key)
SELECT topic,
       row_number() OVER (PARTITION BY topic ORDER BY record_count DESC, msg_key)::INT AS key_rank,
       decode(msg_key) AS key_text, record_count, topic_share
FROM counts WHERE msg_key IS NOT NULL QUALIFY key_rank <= 20
"""

TRANSACTIONS = f"""
WITH {DOCS},
changes AS (
  SELECT topic, msg_key, v->>'$.payload.op' AS op, (v->>'$.payload.source.txId')::BIGINT AS tx_id,
         (v->>'$.payload.source.lsn')::BIGINT AS lsn,
         max((v->>'$.payload.source.ts_ms')::BIGINT) AS ts_ms
  FROM docs WHERE msg_key IS NOT NULL GROUP BY ALL)
SELECT tx_id, count(*) FILTER (op = 'c') AS inserts, count(*) FILTER (op = 'u') AS updates,
       count(*) FILTER (op = 'd') AS deletes, count(DISTINCT topic) AS topic_count,
       min(lsn) AS first_lsn, max(lsn) AS last_lsn,
       epoch_ms(max(ts_ms)) AT TIME ZONE 'UTC' AS commit_ts
FROM changes WHERE op IN ('c', 'u', 'd') AND tx_id IS NOT NULL AND lsn IS NOT NULL GROUP BY tx_id
"""

COMPACTED_TOPICS = f"""
WITH {DOCS}
SELECT topic, msg_partition, msg_offset, msg_timestamp, key_text, value_bytes
FROM texts WHERE msg_key IS NOT NULL
QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY topic, msg_partition, msg_key)
        AND msg_value IS NOT NULL
"""
