-- All stored events of the vehicle with the most rows.
-- DuckDB over the tables registered as views under their own names.
SELECT * FROM telemetry
WHERE AutoID = (SELECT AutoID FROM telemetry GROUP BY AutoID ORDER BY count(*) DESC, AutoID LIMIT 1)
