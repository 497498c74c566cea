-- Trips of each vehicle, split where the next event comes more than 300 seconds later.
WITH events AS (SELECT DISTINCT EventID, AutoID, JourneyID, vehicle_speed, timastamp FROM telemetry),
starts AS (
  SELECT *, coalesce(timastamp - lag(timastamp) OVER w > INTERVAL 300 SECOND, true) AS starts
  FROM events WINDOW w AS (PARTITION BY AutoID ORDER BY timastamp, EventID)
),
numbered AS (
  SELECT *, CAST(sum(starts::INT) OVER (PARTITION BY AutoID ORDER BY timastamp, EventID) AS INT) AS trip_no FROM starts
)
SELECT AutoID, trip_no, arg_min(EventID, (timastamp, EventID)) AS first_event_id, min(timastamp) AS start_ts,
       max(timastamp) AS end_ts, count(*) AS n_events, count(DISTINCT JourneyID) AS n_journeys,
       sum(coalesce(vehicle_speed, 0)) / 360 AS distance_km
FROM numbered GROUP BY AutoID, trip_no
