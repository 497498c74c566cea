-- Which token reads each stored table before and after its move from the smallest usable key to the next.
WITH grants AS (
  SELECT key_id, regexp_replace(token, '^\s+|\s+$', '', 'g') AS token,
         granted_at <= TIMESTAMP '2026-06-01 00:00:00'
           AND (revoked_at IS NULL OR revoked_at > TIMESTAMP '2026-06-01 00:00:00') AS active,
         octet_length(try(from_base64(key_b64))) IN (16, 24, 32) AS valid
  FROM key_grants
),
usable AS (SELECT key_id, row_number() OVER (ORDER BY key_id) AS n FROM grants WHERE active AND valid GROUP BY key_id),
chosen AS (SELECT max(key_id) FILTER (n = 1) AS old_key_id, max(key_id) FILTER (n = 2) AS new_key_id FROM usable),
tokens AS (
  SELECT token, old_key_id, new_key_id,
         bool_or(active AND key_id = old_key_id) AS readable_before,
         bool_or(active AND key_id = new_key_id) AS readable_after
  FROM grants, chosen GROUP BY ALL
),
sizes AS (
  SELECT 'people' AS table_name, count(*) AS n FROM people
  UNION ALL SELECT 'vehicles', count(*) FROM vehicles
  UNION ALL SELECT 'telemetry', count(*) FROM telemetry
)
SELECT table_name, token, old_key_id, new_key_id, readable_before, readable_after,
       CASE WHEN readable_after THEN n END AS n_rows
FROM tokens, sizes
