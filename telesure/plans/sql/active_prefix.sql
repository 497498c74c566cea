-- Basic-tariff rows before the first idle vehicle.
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
hv AS (SELECT AutoID, EventID, coalesce((hour(timastamp) >= 17 OR hour(timastamp) <= 6) AND beam_status = 0, false) AS v FROM ev),
hs AS (SELECT *, v AND NOT coalesce(lag(v) OVER (PARTITION BY AutoID ORDER BY EventID), false) AS st FROM hv),
hd AS (SELECT AutoID, count_if(v) AS n_violations, count_if(st) AS n_runs,
              CASE WHEN count_if(st) > 0 THEN 10 * (count_if(v)::DOUBLE / count_if(st)) ELSE 0.0 END AS headlight_delay_s
       FROM hs GROUP BY AutoID),
veh AS (SELECT DISTINCT AutoID FROM vehicles),
cut AS (SELECT min(AutoID) AS c FROM veh WHERE AutoID NOT IN (SELECT AutoID FROM telemetry))
SELECT AutoID, speeding_pct, wrong_gear_pct, headlight_delay_s, 1500 + 300 * (speeding_pct / 100) + 150 * (wrong_gear_pct / 100) AS premium
FROM veh JOIN stats USING (AutoID) JOIN hd USING (AutoID)
WHERE (SELECT c FROM cut) IS NULL OR AutoID < (SELECT c FROM cut)
