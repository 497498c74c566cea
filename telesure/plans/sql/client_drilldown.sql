-- Drill-down of the registered client owning the most vehicles, all vehicles.
-- DuckDB over the tables registered as views under their own names.
WITH owner AS (
  SELECT OwnerID AS id FROM (SELECT DISTINCT AutoID, OwnerID FROM vehicles) v
  WHERE OwnerID IN (SELECT PersonID FROM people)
  GROUP BY OwnerID ORDER BY count(*) DESC, OwnerID LIMIT 1),
ev AS (SELECT * FROM telemetry QUALIFY row_number() OVER (PARTITION BY EventID ORDER BY EventID) = 1),
stats AS (
  SELECT AutoID, count(*) AS n_events,
         CASE WHEN count_if(vehicle_speed > road_speed_limit AND road_speed_limit > 0) > 0
              THEN avg(CASE WHEN vehicle_speed > road_speed_limit AND road_speed_limit > 0 THEN (vehicle_speed - road_speed_limit)::DOUBLE / road_speed_limit END) * 100
              ELSE 0.0 END AS speeding_pct,
         count_if(vehicle_speed > road_speed_limit AND road_speed_limit > 0) AS n_speeding,
         (count_if(transmission_gear_position <> (CASE WHEN vehicle_speed < 15 THEN 1 WHEN vehicle_speed < 30 THEN 2 WHEN vehicle_speed < 50 THEN 3 WHEN vehicle_speed < 75 THEN 4 WHEN vehicle_speed >= 75 THEN 5 END))::DOUBLE / count(*)) * 100 AS wrong_gear_pct,
         (count_if(hour(timastamp) >= 23 OR hour(timastamp) <= 6)::DOUBLE / count(*)) * 100 AS late_night_pct
  FROM ev GROUP BY AutoID),
prof AS (
  SELECT PersonID, FullName, PreferredName, Gender, EmailAddress FROM people
  WHERE PersonID = (SELECT id FROM owner)
  QUALIFY row_number() OVER (PARTITION BY PersonID ORDER BY FullName NULLS LAST, EmailAddress NULLS LAST, PreferredName NULLS LAST, Gender NULLS LAST, DateOfBirth NULLS LAST, PhoneNumber NULLS LAST, FaxNumber NULLS LAST, Photo NULLS LAST) = 1),
mine AS (
  SELECT AutoID, OwnerID, row_number() OVER (ORDER BY AutoID) AS vehicle_no
  FROM (SELECT DISTINCT AutoID, OwnerID FROM vehicles WHERE OwnerID = (SELECT id FROM owner)))
SELECT p.PersonID, p.FullName AS full_name, p.PreferredName AS preferred_name, p.Gender AS gender,
       p.EmailAddress AS email, CAST(m.vehicle_no AS INTEGER) AS vehicle_no, m.AutoID,
       coalesce(s.n_events, 0) AS n_events, s.speeding_pct, s.wrong_gear_pct, s.late_night_pct,
       1500 + 500 * (speeding_pct / 100) + 200 * (wrong_gear_pct / 100) + 500 * (late_night_pct / 100) AS premium
FROM prof p JOIN mine m ON m.OwnerID = p.PersonID LEFT JOIN stats s USING (AutoID)
