-- Telemetry of unregistered vehicles.
-- DuckDB over the tables registered as views under their own names.
SELECT AutoID, count(DISTINCT EventID) AS n_events, count(*) AS n_rows, min(timastamp) AS first_ts, max(timastamp) AS last_ts
FROM telemetry t WHERE NOT EXISTS (SELECT 1 FROM vehicles v WHERE v.AutoID = t.AutoID)
GROUP BY AutoID
