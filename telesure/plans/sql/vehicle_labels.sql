-- Model label and numbered listing line per vehicle.
-- DuckDB over the tables registered as views under their own names.
WITH veh AS (SELECT DISTINCT AutoID, OwnerID, VIN, Make, Model, Year, DriveTrain, EngineType, ExteriorColor, InteriorColor, Transmission FROM vehicles),
num AS (SELECT *, CASE WHEN OwnerID IS NULL THEN NULL
                      ELSE CAST(row_number() OVER (PARTITION BY OwnerID ORDER BY AutoID) AS INTEGER) END AS vehicle_no
        FROM veh)
SELECT AutoID, vehicle_no,
       coalesce(CAST(Make AS VARCHAR), 'null') || ' ' || coalesce(CAST(Model AS VARCHAR), 'null') || ' ' || coalesce(CAST(Year AS VARCHAR), 'null') AS model_label,
       coalesce(CAST(vehicle_no AS VARCHAR), 'null') || ' - ' || coalesce(CAST(ExteriorColor AS VARCHAR), 'null') || ' ' || coalesce(CAST(Make AS VARCHAR), 'null') || ' ' || coalesce(CAST(Model AS VARCHAR), 'null') || ' '
         || coalesce(CAST(Year AS VARCHAR), 'null') || '. (' || coalesce(CAST(Transmission AS VARCHAR), 'null') || ')' AS listing_label
FROM num
