-- Events from 23:00 to 06:59.
-- DuckDB over the tables registered as views under their own names.
SELECT EventID, AutoID, timastamp FROM telemetry WHERE hour(timastamp) >= 23 OR hour(timastamp) <= 6
