-- Access outcome per key and token at 2026-06-01.
-- DuckDB over the tables registered as views under their own names.
WITH k AS (SELECT key_id, min(key_b64) AS m FROM key_grants GROUP BY key_id),
kb AS (SELECT key_id, m IS NULL AS no_material, octet_length(try(from_base64(m))) AS nbytes FROM k),
tok AS (SELECT DISTINCT regexp_replace(token, '^\s+|\s+$', '', 'g') AS token FROM key_grants UNION ALL SELECT NULL),
g AS (SELECT key_id, regexp_replace(token, '^\s+|\s+$', '', 'g') AS token,
             bool_or(granted_at <= TIMESTAMP '2026-06-01 00:00:00'
                     AND (revoked_at IS NULL OR revoked_at > TIMESTAMP '2026-06-01 00:00:00')) AS any_active
      FROM key_grants GROUP BY ALL),
r AS (SELECT kb.key_id, tok.token,
             CASE WHEN no_material THEN 'no_key'
                  WHEN coalesce(nbytes NOT IN (16, 24, 32), true) THEN 'bad_key'
                  WHEN tok.token IS NULL THEN 'no_token'
                  WHEN g.any_active IS NULL THEN 'not_granted'
                  WHEN NOT g.any_active THEN 'revoked'
                  ELSE 'ok' END AS reason
      FROM kb CROSS JOIN tok LEFT JOIN g ON g.key_id = kb.key_id AND g.token = tok.token)
SELECT key_id, token, reason = 'ok' AS readable, reason FROM r
