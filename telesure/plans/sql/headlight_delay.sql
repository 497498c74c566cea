-- Headlight delay per telemetry vehicle.
-- DuckDB over the tables registered as views under their own names.
WITH ev AS (SELECT * FROM telemetry QUALIFY row_number() OVER (PARTITION BY EventID ORDER BY EventID) = 1),
hv AS (SELECT AutoID, EventID, coalesce((hour(timastamp) >= 17 OR hour(timastamp) <= 6) AND beam_status = 0, false) AS v FROM ev),
hs AS (SELECT *, v AND NOT coalesce(lag(v) OVER (PARTITION BY AutoID ORDER BY EventID), false) AS st FROM hv),
hd AS (SELECT AutoID, count_if(v) AS n_violations, count_if(st) AS n_runs,
              CASE WHEN count_if(st) > 0 THEN 10 * (count_if(v)::DOUBLE / count_if(st)) ELSE 0.0 END AS headlight_delay_s
       FROM hs GROUP BY AutoID)
SELECT AutoID, headlight_delay_s, n_runs FROM hd
