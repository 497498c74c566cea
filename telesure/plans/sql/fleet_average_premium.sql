-- Mean premium per tariff over registered vehicles with events.
-- DuckDB over the tables registered as views under their own names.
WITH ev AS (SELECT * FROM telemetry QUALIFY row_number() OVER (PARTITION BY EventID ORDER BY EventID) = 1),
stats AS (
  SELECT AutoID, count(*) AS n_events,
         CASE WHEN count_if(vehicle_speed > road_speed_limit AND road_speed_limit > 0) > 0
              THEN avg(CASE WHEN vehicle_speed > road_speed_limit AND road_speed_limit > 0 THEN (vehicle_speed - road_speed_limit)::DOUBLE / road_speed_limit END) * 100
              ELSE 0.0 END AS speeding_pct,
         count_if(vehicle_speed > road_speed_limit AND road_speed_limit > 0) AS n_speeding,
         (count_if(transmission_gear_position <> (CASE WHEN vehicle_speed < 15 THEN 1 WHEN vehicle_speed < 30 THEN 2 WHEN vehicle_speed < 50 THEN 3 WHEN vehicle_speed < 75 THEN 4 WHEN vehicle_speed >= 75 THEN 5 END))::DOUBLE / count(*)) * 100 AS wrong_gear_pct,
         (count_if(hour(timastamp) >= 23 OR hour(timastamp) <= 6)::DOUBLE / count(*)) * 100 AS late_night_pct
  FROM ev GROUP BY AutoID),
act AS (SELECT * FROM stats WHERE AutoID IN (SELECT AutoID FROM vehicles)),
pr AS (SELECT 'standard' AS tariff, 1500 + 500 * (speeding_pct / 100) + 200 * (wrong_gear_pct / 100) + 500 * (late_night_pct / 100) AS p FROM act
       UNION ALL
       SELECT 'basic' AS tariff, 1500 + 300 * (speeding_pct / 100) + 150 * (wrong_gear_pct / 100) AS p FROM act)
SELECT tariff, avg(p) AS avg_premium, count(p) AS n_vehicles FROM pr GROUP BY tariff
