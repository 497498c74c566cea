-- Events, km and speeding share per vehicle and limit.
-- DuckDB over the tables registered as views under their own names.
WITH ev AS (SELECT * FROM telemetry QUALIFY row_number() OVER (PARTITION BY EventID ORDER BY EventID) = 1)
SELECT AutoID, road_speed_limit, count(*) AS n_events,
       sum(coalesce(vehicle_speed, 0)::DOUBLE / 360) AS distance_km,
       count_if(vehicle_speed > road_speed_limit)::DOUBLE / count(*) AS speeding_share
FROM ev WHERE road_speed_limit IS NOT NULL GROUP BY AutoID, road_speed_limit
