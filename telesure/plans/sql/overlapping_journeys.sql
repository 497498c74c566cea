-- Pairs of overlapping journeys of one vehicle.
-- DuckDB over the tables registered as views under their own names.
WITH ev AS (SELECT * FROM telemetry QUALIFY row_number() OVER (PARTITION BY EventID ORDER BY EventID) = 1),
j AS (SELECT AutoID, JourneyID, min(timastamp) AS s, max(timastamp) AS e FROM ev GROUP BY AutoID, JourneyID)
SELECT a.AutoID, a.JourneyID AS journey_a, b.JourneyID AS journey_b,
       date_diff('microsecond', greatest(a.s, b.s), least(a.e, b.e)) / 1000000.0 AS overlap_s
FROM j a JOIN j b ON a.AutoID = b.AutoID AND a.JourneyID < b.JourneyID AND a.s <= b.e AND b.s <= a.e
