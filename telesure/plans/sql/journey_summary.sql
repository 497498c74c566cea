-- Per journey span, events, duration and km.
-- DuckDB over the tables registered as views under their own names.
WITH ev AS (SELECT * FROM telemetry QUALIFY row_number() OVER (PARTITION BY EventID ORDER BY EventID) = 1)
SELECT AutoID, JourneyID, min(timastamp) AS start_ts, max(timastamp) AS end_ts, count(*) AS n_events,
       10 * count(*) AS duration_s, sum(coalesce(vehicle_speed, 0)::DOUBLE / 360) AS distance_km
FROM ev GROUP BY AutoID, JourneyID
