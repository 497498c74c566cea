-- Counts of used against recommended gear.
-- DuckDB over the tables registered as views under their own names.
WITH ev AS (SELECT * FROM telemetry QUALIFY row_number() OVER (PARTITION BY EventID ORDER BY EventID) = 1),
g AS (SELECT CAST(CASE WHEN vehicle_speed < 15 THEN 1 WHEN vehicle_speed < 30 THEN 2 WHEN vehicle_speed < 50 THEN 3 WHEN vehicle_speed < 75 THEN 4 WHEN vehicle_speed >= 75 THEN 5 END AS INTEGER) AS recommended_gear, transmission_gear_position FROM ev)
SELECT recommended_gear, transmission_gear_position, count(*) AS n_events,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY recommended_gear) AS share
FROM g GROUP BY recommended_gear, transmission_gear_position
