-- Fast events per client above 100 km/h.
-- DuckDB over the tables registered as views under their own names.
SELECT p.PersonID, count(*) AS n_fast_events, count(DISTINCT t.AutoID) AS n_vehicles
FROM telemetry t
JOIN (SELECT DISTINCT AutoID, OwnerID FROM vehicles) v ON t.AutoID = v.AutoID
JOIN (SELECT DISTINCT PersonID FROM people) p ON p.PersonID = v.OwnerID
WHERE t.vehicle_speed > 100
GROUP BY p.PersonID
