-- Telemetry as tab-separated text lines.
-- DuckDB over the tables registered as views under their own names.
SELECT coalesce(CAST(EventID AS VARCHAR), '') || chr(9) || coalesce(CAST(JourneyID AS VARCHAR), '') || chr(9) || coalesce(CAST(AutoID AS VARCHAR), '') || chr(9) || coalesce(CAST(engine_speed AS VARCHAR), '') || chr(9) || coalesce(CAST(vehicle_speed AS VARCHAR), '') || chr(9) || coalesce(CAST(road_speed_limit AS VARCHAR), '') || chr(9) || coalesce(CAST(transmission_gear_position AS VARCHAR), '') || chr(9) || coalesce(CAST(beam_status AS VARCHAR), '') || chr(9) || coalesce(printf('%.6f', latitude), '') || chr(9) || coalesce(printf('%.6f', longitude), '') || chr(9) || coalesce(strftime(timastamp, '%Y-%m-%d %H:%M:%S.%g'), '') AS line
FROM telemetry
