-- Events per vehicle and hour with shares.
-- DuckDB over the tables registered as views under their own names.
WITH ev AS (SELECT * FROM telemetry QUALIFY row_number() OVER (PARTITION BY EventID ORDER BY EventID) = 1)
SELECT AutoID, CAST(hour(timastamp) AS INTEGER) AS hour, count(*) AS n_events,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY AutoID) AS share
FROM ev GROUP BY AutoID, hour(timastamp)
