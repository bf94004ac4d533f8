"""DuckDB equivalents of the ``insights`` queries that can be expressed in SQL."""

from rowtide.shop.dataset_sql import CHANGES, HISTORY, IS_NEWEST

VERSION_HISTORY = f"""
WITH {HISTORY},
boundaries AS (
  SELECT *, lead(created_at) OVER (PARTITION BY id ORDER BY place) AS valid_to
  FROM history
  WHERE op = 'd' OR previous_op IS NULL OR previous_op = 'd'
        OR (first_name, last_name, email)
           IS DISTINCT FROM (old_first_name, old_last_name, old_email))
SELECT id, row_number() OVER (PARTITION BY id ORDER BY place) AS version_no,
       first_name, last_name, email, created_at AS valid_from, valid_to,
       valid_to IS NULL AS is_current
FROM boundaries WHERE op <> 'd'
"""

COLUMN_CHANGES = f"""
WITH {HISTORY},
pairs AS (
  SELECT id, created_at, kafka_offset, unnest(['first_name', 'last_name', 'email']) AS column_name,
         unnest([old_first_name, old_last_name, old_email]) AS old_value,
         unnest([first_name, last_name, email]) AS new_value
  FROM history WHERE op = 'u' AND previous_op <> 'd')
SELECT * FROM pairs WHERE old_value IS DISTINCT FROM new_value
"""

DAILY_SUMMARY = f"""
WITH {HISTORY},
dated AS (
  SELECT id, op, (created_at AT TIME ZONE 'UTC')::DATE AS change_date,
         lead(change_date) OVER (PARTITION BY id ORDER BY place) AS next_date
  FROM history)
SELECT change_date, count(*) FILTER (op = 'r') AS snapshots, count(*) FILTER (op = 'c') AS inserts,
       count(*) FILTER (op = 'u') AS updates, count(*) FILTER (op = 'd') AS deletes,
       count(DISTINCT id) AS changed_ids,
       (SELECT count(*) FROM dated e
        WHERE e.op <> 'd' AND e.change_date <= d.change_date
              AND (e.next_date IS NULL OR e.next_date > d.change_date)) AS live_ids
FROM dated d GROUP BY change_date
"""

LIFECYCLE_VIOLATIONS = f"""
WITH {HISTORY}
SELECT id, created_at, kafka_offset, previous_op,
       CASE WHEN previous_op <> 'd' THEN CASE op WHEN 'c' THEN 'insert_over_row' END
            ELSE CASE op WHEN 'u' THEN 'update_without_row' WHEN 'd' THEN 'delete_without_row' END
       END AS violation
FROM history WHERE violation IS NOT NULL
"""

DUPLICATE_CUSTOMERS = f"""
WITH live AS (
  SELECT id, lower(trim(first_name, ' ')) AS given, lower(trim(last_name, ' ')) AS surname
  FROM customer_log WHERE id IS NOT NULL QUALIFY {IS_NEWEST} AND op <> 'd')
SELECT id, min(id) OVER w AS first_id, count(*) OVER w AS group_size
FROM live WHERE given <> '' AND surname <> ''
WINDOW w AS (PARTITION BY given, surname) QUALIFY group_size > 1
"""

IDENTITY_CLUSTERS = """
WITH RECURSIVE
held AS (
  SELECT DISTINCT id, nullif(lower(trim(email, ' ')), '') AS address
  FROM customer_log WHERE id IS NOT NULL),
spokes AS (
  SELECT id AS a, min(id) OVER (PARTITION BY address) AS b FROM held WHERE address IS NOT NULL),
links AS MATERIALIZED (SELECT a, b FROM spokes UNION SELECT b, a FROM spokes),
reach AS (
  SELECT id, id AS other FROM held UNION SELECT id, b FROM reach JOIN links ON a = other)
SELECT id, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY id
"""

KEY_CHANGE_CHAINS = f"""
WITH RECURSIVE {CHANGES},
moves AS (
  SELECT lsn, min(id) FILTER (op = 'd') AS old_id, min(id) FILTER (op = 'c') AS new_id
  FROM changes WHERE lsn IS NOT NULL GROUP BY lsn
  HAVING count(DISTINCT id) FILTER (op = 'd') = 1 AND count(DISTINCT id) FILTER (op = 'c') = 1
         AND old_id <> new_id),
linked AS MATERIALIZED (
  SELECT *,
         (SELECT min(n.lsn) FROM moves n WHERE n.old_id = m.new_id AND n.lsn > m.lsn) AS successor
  FROM moves m),
walk AS (
  SELECT lsn, old_id, new_id, new_id AS final_id, 1::BIGINT AS hops, successor FROM linked
  UNION ALL
  SELECT w.lsn, w.old_id, w.new_id, n.new_id, hops + 1, n.successor
  FROM walk w JOIN linked n ON n.lsn = w.successor)
SELECT * EXCLUDE (successor) FROM walk WHERE successor IS NULL
"""
