-- Events with a non-zero beam flag at any hour.
-- DuckDB over the tables registered as views under their own names.
SELECT EventID, AutoID, beam_status, timastamp FROM telemetry WHERE beam_status <> 0
