-- Vehicles, active vehicles and standard premiums per client.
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
pv AS (SELECT v.OwnerID, v.AutoID, 1500 + 500 * (speeding_pct / 100) + 200 * (wrong_gear_pct / 100) + 500 * (late_night_pct / 100) AS premium
       FROM (SELECT DISTINCT AutoID, OwnerID FROM vehicles) v LEFT JOIN stats s USING (AutoID)),
per AS (SELECT OwnerID, count(*) AS n_vehicles, count(premium) AS n_active, sum(premium) AS total_premium,
               avg(premium) AS avg_premium FROM pv GROUP BY OwnerID)
SELECT p.PersonID, coalesce(per.n_vehicles, 0) AS n_vehicles, coalesce(per.n_active, 0) AS n_active,
       per.total_premium, per.avg_premium
FROM (SELECT DISTINCT PersonID FROM people) p LEFT JOIN per ON per.OwnerID = p.PersonID
