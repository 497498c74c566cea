-- Registered vehicles with owner name.
-- DuckDB over the tables registered as views under their own names.
WITH own AS (SELECT PersonID, min(FullName) AS owner_name FROM people GROUP BY PersonID)
SELECT v.AutoID, v.OwnerID, o.owner_name
FROM (SELECT DISTINCT AutoID, OwnerID FROM vehicles) v LEFT JOIN own o ON v.OwnerID = o.PersonID
