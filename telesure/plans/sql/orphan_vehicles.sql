-- Vehicles without a registered owner.
-- DuckDB over the tables registered as views under their own names.
SELECT DISTINCT AutoID, OwnerID, CASE WHEN OwnerID IS NULL THEN 'no_owner' ELSE 'unknown_owner' END AS reason
FROM vehicles v
WHERE OwnerID IS NULL OR NOT EXISTS (SELECT 1 FROM people p WHERE p.PersonID = v.OwnerID)
