-- Share of events in each persona band and best persona.
-- DuckDB over the tables registered as views under their own names.
WITH ev AS (SELECT * FROM telemetry QUALIFY row_number() OVER (PARTITION BY EventID ORDER BY EventID) = 1),
sh AS (SELECT AutoID, count_if(vehicle_speed >= floor(road_speed_limit::DOUBLE * 0.75::DOUBLE) AND vehicle_speed <= floor(road_speed_limit::DOUBLE * 1.1::DOUBLE))::DOUBLE / count(*) AS careful_share, count_if(vehicle_speed >= floor(road_speed_limit::DOUBLE * 0.85::DOUBLE) AND vehicle_speed <= floor(road_speed_limit::DOUBLE * 1.15::DOUBLE))::DOUBLE / count(*) AS normal_share,
              count_if(vehicle_speed >= floor(road_speed_limit::DOUBLE * 0.9::DOUBLE) AND vehicle_speed <= floor(road_speed_limit::DOUBLE * 1.3::DOUBLE))::DOUBLE / count(*) AS fast_share FROM ev GROUP BY AutoID)
SELECT *, CASE WHEN normal_share = greatest(careful_share, normal_share, fast_share) THEN 'normal'
               WHEN careful_share = greatest(careful_share, normal_share, fast_share) THEN 'careful'
               ELSE 'fast' END AS persona
FROM sh
