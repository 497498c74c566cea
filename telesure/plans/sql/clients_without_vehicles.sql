-- Clients owning no vehicle.
-- DuckDB over the tables registered as views under their own names.
SELECT PersonID, min(FullName) AS FullName FROM people p
WHERE NOT EXISTS (SELECT 1 FROM vehicles v WHERE v.OwnerID = p.PersonID)
GROUP BY PersonID
