-- Grants, active grants and key validity per key id.
-- DuckDB over the tables registered as views under their own names.
WITH k AS (
  SELECT key_id, count(*) AS n_grants,
         count(DISTINCT regexp_replace(token, '^\s+|\s+$', '', 'g')) AS n_tokens,
         count_if(granted_at <= TIMESTAMP '2026-06-01 00:00:00'
                  AND (revoked_at IS NULL OR revoked_at > TIMESTAMP '2026-06-01 00:00:00')) AS n_active,
         min(key_b64) AS key_b64
  FROM key_grants GROUP BY key_id),
m AS (SELECT *, CAST(octet_length(try(from_base64(key_b64))) AS INTEGER) AS material_bytes FROM k)
SELECT key_id, n_grants, n_tokens, n_active, material_bytes, coalesce(material_bytes IN (16, 24, 32), false) AS valid_key
FROM m
