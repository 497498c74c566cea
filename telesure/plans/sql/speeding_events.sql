-- Events above the limit with their relative excess.
-- DuckDB over the tables registered as views under their own names.
SELECT EventID, AutoID, vehicle_speed, road_speed_limit,
       CASE WHEN road_speed_limit = 0 THEN NULL ELSE (vehicle_speed - road_speed_limit)::DOUBLE / road_speed_limit END AS excess
FROM telemetry WHERE vehicle_speed > road_speed_limit
