-- Columns of the client registry that each token may read, with names, contacts and photos under
-- the three largest usable keys, and the number of values it finds there.
WITH grants AS (
  SELECT key_id, regexp_replace(token, '^\s+|\s+$', '', 'g') AS token,
         granted_at <= TIMESTAMP '2026-06-01 00:00:00'
           AND (revoked_at IS NULL OR revoked_at > TIMESTAMP '2026-06-01 00:00:00') AS active,
         octet_length(try(from_base64(key_b64))) IN (16, 24, 32) AS valid
  FROM key_grants
),
usable AS (
  SELECT key_id, 4 - row_number() OVER (ORDER BY key_id DESC) AS n FROM grants WHERE active AND valid GROUP BY key_id
),
columns AS (
  SELECT unnest(['PersonID', 'Gender', 'FullName', 'PreferredName', 'DateOfBirth',
                 'PhoneNumber', 'FaxNumber', 'EmailAddress', 'Photo']) AS column_name,
         unnest([NULL, NULL, 1, 1, 1, 2, 2, 2, 3]) AS n
),
values_found AS (
  UNPIVOT (SELECT count(PersonID) AS PersonID, count(Gender) AS Gender, count(FullName) AS FullName,
                  count(PreferredName) AS PreferredName, count(DateOfBirth) AS DateOfBirth,
                  count(PhoneNumber) AS PhoneNumber, count(FaxNumber) AS FaxNumber,
                  count(EmailAddress) AS EmailAddress, count(Photo) AS Photo FROM people)
  ON COLUMNS(*) INTO NAME column_name VALUE n_found
),
held AS (SELECT DISTINCT key_id, token FROM grants WHERE active)
SELECT t.token, column_name, u.key_id, u.key_id IS NULL OR h.token IS NOT NULL AS readable,
       CASE WHEN u.key_id IS NULL OR h.token IS NOT NULL THEN n_found END AS n_values
FROM (SELECT DISTINCT token FROM grants) t CROSS JOIN columns c
LEFT JOIN usable u USING (n)
LEFT JOIN held h ON h.token = t.token AND h.key_id = u.key_id
JOIN values_found USING (column_name)
