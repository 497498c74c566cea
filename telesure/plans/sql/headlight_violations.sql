-- Night events with the beam off.
-- DuckDB over the tables registered as views under their own names.
SELECT EventID, AutoID, beam_status, timastamp FROM telemetry
WHERE (hour(timastamp) >= 17 OR hour(timastamp) <= 6) AND beam_status = 0
