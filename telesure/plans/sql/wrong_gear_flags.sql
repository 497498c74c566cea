-- Recommended gear and wrong-gear flag per stored event.
-- DuckDB over the tables registered as views under their own names.
SELECT EventID, AutoID, vehicle_speed, transmission_gear_position,
       CAST(CASE WHEN vehicle_speed < 15 THEN 1 WHEN vehicle_speed < 30 THEN 2 WHEN vehicle_speed < 50 THEN 3 WHEN vehicle_speed < 75 THEN 4 WHEN vehicle_speed >= 75 THEN 5 END AS INTEGER) AS recommended_gear,
       coalesce(transmission_gear_position <> (CASE WHEN vehicle_speed < 15 THEN 1 WHEN vehicle_speed < 30 THEN 2 WHEN vehicle_speed < 50 THEN 3 WHEN vehicle_speed < 75 THEN 4 WHEN vehicle_speed >= 75 THEN 5 END), false) AS wrong_gear
FROM telemetry
