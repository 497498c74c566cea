-- Telemetry unchanged.
-- DuckDB over the tables registered as views under their own names.
SELECT * FROM telemetry
