-- Expected engine speed and gap per stored event.
-- DuckDB over the tables registered as views under their own names.
WITH x AS (
  SELECT EventID, AutoID, engine_speed,
         CAST(floor(((60.0::DOUBLE * 2.45::DOUBLE) * vehicle_speed::DOUBLE) * (CASE WHEN transmission_gear_position IS NULL THEN NULL WHEN transmission_gear_position = 1 THEN 3.25::DOUBLE WHEN transmission_gear_position = 2 THEN 1.8::DOUBLE WHEN transmission_gear_position = 3 THEN 1.4::DOUBLE WHEN transmission_gear_position = 4 THEN 1.0::DOUBLE ELSE 0.9::DOUBLE END) / 2.25::DOUBLE + 0.5::DOUBLE) AS BIGINT) AS expected_rpm
  FROM telemetry)
SELECT EventID, AutoID, engine_speed, expected_rpm, engine_speed - expected_rpm AS rpm_gap FROM x
