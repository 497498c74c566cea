-- Owner's vehicles numbered by AutoID.
-- DuckDB over the tables registered as views under their own names.
SELECT OwnerID, AutoID, CAST(row_number() OVER (PARTITION BY OwnerID ORDER BY AutoID) AS INTEGER) AS vehicle_no
FROM (SELECT DISTINCT OwnerID, AutoID FROM vehicles WHERE OwnerID IS NOT NULL)
