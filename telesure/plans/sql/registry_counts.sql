-- Row counts of both registries.
-- DuckDB over the tables registered as views under their own names.
SELECT (SELECT count(*) FROM people) AS n_people, (SELECT count(*) FROM vehicles) AS n_vehicles
