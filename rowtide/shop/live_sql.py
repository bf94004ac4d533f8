"""DuckDB equivalents of the ``live`` queries that can be expressed in SQL."""

from rowtide.shop.dataset_sql import CHANGES, DOCS, RECORD_ORDER, REPLICAS

LIVE_CUSTOMERS = f"""
WITH {REPLICAS}
SELECT id, first_name, last_name, email, msg_timestamp AS changed_at FROM live_customers
"""

CUSTOMER_VERSIONS = f"""
WITH {CHANGES}
SELECT msg_partition, msg_offset, id, first_name, last_name, email, msg_timestamp AS valid_from,
       lead(msg_timestamp) OVER (PARTITION BY id ORDER BY {RECORD_ORDER}) AS valid_to
FROM changes QUALIFY op <> 'd'
"""

DOMAIN_COUNTS = f"""
WITH {REPLICAS}
SELECT if(contains(email, '@'), lower(trim(string_split(email, '@')[-1], ' ')), '') AS email_domain,
       count(*) AS customer_count
FROM live_customers GROUP BY email_domain
"""

LINES_WITH_CUSTOMERS = f"""
WITH {REPLICAS}
SELECT order_id, line_no, customer_id, quantity, email,
       customer_id IS NOT NULL AND id IS NULL AS is_orphan
FROM live_lines LEFT JOIN live_customers ON id = customer_id
"""

HOURLY_COUNTS = f"""
WITH {DOCS}
SELECT topic, date_trunc('hour', msg_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       if(msg_value IS NULL, 'tombstone', coalesce(v->>'$.payload.op', 'unreadable')) AS kind,
       count(*) AS record_count
FROM docs GROUP BY ALL
"""

EDIT_SESSIONS = f"""
WITH {CHANGES},
pauses AS (
  SELECT id, msg_timestamp,
         epoch_us(msg_timestamp)
           - epoch_us(lag(msg_timestamp) OVER (PARTITION BY id ORDER BY msg_timestamp)) AS pause
  FROM changes WHERE op = 'u'),
numbered AS (
  SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY id ORDER BY msg_timestamp) AS no
  FROM pauses)
SELECT id, min(msg_timestamp) AS first_at, max(msg_timestamp) AS last_at, count(*) AS update_count
FROM numbered GROUP BY id, no
"""
