-- Runs of equal speed limit within each journey.
-- DuckDB over the tables registered as views under their own names.
WITH ev AS (SELECT * FROM telemetry QUALIFY row_number() OVER (PARTITION BY EventID ORDER BY EventID) = 1),
s AS (SELECT *, CASE WHEN lag(EventID) OVER w IS NULL OR road_speed_limit IS DISTINCT FROM lag(road_speed_limit) OVER w
                     THEN 1 ELSE 0 END AS st
      FROM ev WINDOW w AS (PARTITION BY AutoID, JourneyID ORDER BY EventID)),
g AS (SELECT *, sum(st) OVER (PARTITION BY AutoID, JourneyID ORDER BY EventID ROWS UNBOUNDED PRECEDING) AS segment_no FROM s)
SELECT AutoID, JourneyID, CAST(segment_no AS INTEGER) AS segment_no, min(road_speed_limit) AS speed_limit,
       count(*) AS n_events, min(EventID) AS first_event_id, sum(coalesce(vehicle_speed, 0)::DOUBLE / 360) AS distance_km
FROM g GROUP BY AutoID, JourneyID, segment_no
