-- Distinct telemetry events with their day.
-- DuckDB over the tables registered as views under their own names.
WITH ev AS (SELECT * FROM telemetry QUALIFY row_number() OVER (PARTITION BY EventID ORDER BY EventID) = 1)
SELECT EventID, JourneyID, AutoID, engine_speed, vehicle_speed, road_speed_limit, transmission_gear_position, beam_status, latitude, longitude, timastamp, CAST(timastamp AS DATE) AS day FROM ev
