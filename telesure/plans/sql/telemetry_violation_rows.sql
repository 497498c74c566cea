-- Every (event, rule) broken.
-- DuckDB over the tables registered as views under their own names.
WITH ev AS (SELECT * FROM telemetry QUALIFY row_number() OVER (PARTITION BY EventID ORDER BY EventID) = 1),
p AS (SELECT *, lag(EventID) OVER w AS pe, lag(timastamp) OVER w AS pts, lag(latitude) OVER w AS plat,
             lag(longitude) OVER w AS plon, lag(beam_status) OVER w AS pbeam
      FROM ev WINDOW w AS (PARTITION BY AutoID, JourneyID ORDER BY EventID)),
f AS (SELECT EventID, AutoID,
        coalesce(transmission_gear_position < 1 OR transmission_gear_position > 5, false) AS gear_range,
        coalesce(road_speed_limit < 30 OR road_speed_limit > 130 OR road_speed_limit % 10 <> 0, false) AS limit_rule,
        coalesce(beam_status NOT IN (0, 1), false) AS beam_range,
        coalesce(latitude < 0 OR latitude > 180, false) OR coalesce(longitude < 0 OR longitude > 180, false) AS coord_range,
        (engine_speed IS NULL OR vehicle_speed IS NULL OR road_speed_limit IS NULL OR transmission_gear_position IS NULL
         OR beam_status IS NULL OR latitude IS NULL OR longitude IS NULL) AS missing_value,
        coalesce(pe IS NOT NULL AND date_diff('microsecond', pts, timastamp) <> 10000000, false) AS time_step,
        coalesce(pe IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND plat IS NOT NULL AND plon IS NOT NULL
                 AND (abs(round(latitude * 1000000) - round(plat * 1000000)) > 100
                      OR abs(round(longitude * 1000000) - round(plon * 1000000)) > 100), false) AS coord_step,
        coalesce(pe IS NOT NULL AND pbeam = 1 AND beam_status = 0, false) AS beam_off
      FROM p)
SELECT EventID, 'duplicate_event_id' AS rule, any_value(AutoID) AS AutoID FROM telemetry GROUP BY EventID HAVING count(*) > 1
UNION ALL SELECT EventID, 'gear_range', AutoID FROM f WHERE gear_range
UNION ALL SELECT EventID, 'limit_rule', AutoID FROM f WHERE limit_rule
UNION ALL SELECT EventID, 'beam_range', AutoID FROM f WHERE beam_range
UNION ALL SELECT EventID, 'coord_range', AutoID FROM f WHERE coord_range
UNION ALL SELECT EventID, 'missing_value', AutoID FROM f WHERE missing_value
UNION ALL SELECT EventID, 'time_step', AutoID FROM f WHERE time_step
UNION ALL SELECT EventID, 'coord_step', AutoID FROM f WHERE coord_step
UNION ALL SELECT EventID, 'beam_off', AutoID FROM f WHERE beam_off
