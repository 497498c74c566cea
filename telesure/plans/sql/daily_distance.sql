-- Events and km per vehicle and day.
-- DuckDB over the tables registered as views under their own names.
WITH ev AS (SELECT * FROM telemetry QUALIFY row_number() OVER (PARTITION BY EventID ORDER BY EventID) = 1)
SELECT AutoID, CAST(timastamp AS DATE) AS day, count(*) AS n_events,
       sum(coalesce(vehicle_speed, 0)::DOUBLE / 360) AS distance_km
FROM ev GROUP BY AutoID, CAST(timastamp AS DATE)
