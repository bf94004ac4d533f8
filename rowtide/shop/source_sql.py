"""DuckDB SQL equivalents of the queries in ``source`` that can be expressed in SQL."""

_WITHIN_LENGTH_LIMIT = (
    "coalesce(greatest(length(first_name), length(last_name), length(email)), 0) <= 255"
)

# Replay each id's valid statements sequentially, as a database would.
_REPLAY_CTES = f"""RECURSIVE
script AS MATERIALIZED (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY statement_no) AS step
  FROM customer_statements
  WHERE id IS NOT NULL AND CASE verb WHEN 'insert' THEN {_WITHIN_LENGTH_LIMIT} WHEN 'delete' THEN true
                                     WHEN 'update' THEN coalesce(length(email), 0) <= 255 END),
replay AS (
  SELECT id, 0::BIGINT AS step, NULL::BIGINT AS statement_no, false AS took_effect,
         if(c.id IS NULL, 'd', 'r') AS op, first_name, last_name, email, NULL::VARCHAR AS old_email
  FROM source_customers c FULL JOIN (SELECT DISTINCT id FROM script) USING (id)
  UNION ALL
  SELECT id, step, statement_no, done IS NOT NULL, coalesce(done, was.op),
         CASE done WHEN 'c' THEN first_name WHEN 'd' THEN NULL ELSE was.first_name END,
         CASE done WHEN 'c' THEN last_name WHEN 'd' THEN NULL ELSE was.last_name END,
         CASE WHEN done IS NULL THEN was.email WHEN done <> 'd' THEN email END,
         was.email
  FROM (SELECT s.*, r AS was,
               CASE WHEN r.op = 'd' THEN CASE verb WHEN 'insert' THEN 'c' END
                    ELSE CASE verb WHEN 'update' THEN 'u' WHEN 'delete' THEN 'd' END END AS done
        FROM replay r JOIN script s ON s.id = r.id AND s.step = r.step + 1)),
outcome AS (SELECT * FROM replay QUALIFY step = max(step) OVER (PARTITION BY id) AND op <> 'd')"""

SOURCE_CUSTOMERS = "SELECT id, first_name, last_name, email FROM source_customers"

NUMBERED_IMPORTS = (
    "SELECT row_number() OVER (ORDER BY import_no) AS id, * FROM customer_imports"
)

LOADED_IMPORTS = f"{NUMBERED_IMPORTS} WHERE {_WITHIN_LENGTH_LIMIT}"

SNAPSHOT_EVENTS = """
SELECT id, 'r' AS op, CASE WHEN false THEN c END AS before_row, c AS after_row
FROM source_customers c
"""

AFTER_INSERT = f"""
SELECT *, NULL AS op FROM source_customers
UNION ALL
SELECT id, first_name, last_name, email, 'c'
FROM customer_statements ANTI JOIN source_customers USING (id)
WHERE verb = 'insert' AND id IS NOT NULL AND {_WITHIN_LENGTH_LIMIT}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY statement_no) = 1
"""

AFTER_UPDATE = """
SELECT id, first_name, last_name, if(hit, lower(trim(c.email, ' ')), c.email) AS email,
       if(hit, 'u', NULL) AS op, if(hit, c.email, NULL) AS old_email
FROM (SELECT *, contains(email, '@') AS hit FROM source_customers) c
"""

AFTER_DELETE = """
SELECT *, NULL AS op FROM source_customers WHERE ends_with(email, '.test') IS NOT TRUE
UNION ALL BY NAME
SELECT id, 'd' AS op FROM source_customers WHERE ends_with(email, '.test')
"""

CONSTRAINT_VIOLATIONS = """
WITH rules AS (
  SELECT statement_no, id,
         unnest(['id', 'id', 'id', 'first_name', 'last_name', 'email']) AS column_name,
         unnest(['not_null', 'key_exists', 'key_repeated',
                 'too_long', 'too_long', 'too_long']) AS violation,
         unnest([id IS NULL, is_stored, copies > 1,
                 length(first_name) > 255, length(last_name) > 255, length(email) > 255]) AS broken
  FROM (SELECT *, id IN (SELECT id FROM source_customers) AS is_stored,
               count(id) OVER (PARTITION BY id) AS copies
        FROM customer_statements WHERE verb = 'insert'))
SELECT * EXCLUDE (broken) FROM rules WHERE broken
"""

STATEMENT_CHANGES = f"""
WITH {_REPLAY_CTES}
SELECT statement_no, op, id, first_name, last_name, email, old_email FROM replay WHERE took_effect
"""

AFTER_STATEMENTS = (
    f"WITH {_REPLAY_CTES} SELECT id, first_name, last_name, email FROM outcome"
)

REPLICA_AFTER_STATEMENTS = f"""
WITH {_REPLAY_CTES} SELECT id, op, first_name, last_name, email FROM outcome
"""

ROUTED_CHANGES = """
SELECT 'shop.inventory.' || source_table AS topic, change_seq, op, id
FROM captured_changes WHERE source_schema = 'inventory'
"""

ALL_ORDERS = "SELECT * FROM orders"

AFTER_CHECKED_UPDATES = """
WITH tried AS (
  SELECT *, first_name || ' ' || last_name AS full_name, length(full_name) > 255 AS offends
  FROM source_customers),
judged AS (
  SELECT *, full_name IS NOT NULL AND NOT bool_or(offends) OVER () AS is_renamed FROM tried)
SELECT id, first_name, if(is_renamed, full_name, last_name) AS last_name,
       coalesce(email, id || '@unknown.example') AS email,
       is_renamed::INT + (judged.email IS NULL)::INT AS update_count,
       if(offends, 1, NULL) AS blocked_statement
FROM judged
"""
