-- Vehicles of the registered client owning the most vehicles.
-- DuckDB over the tables registered as views under their own names.
WITH owner AS (
  SELECT OwnerID AS id FROM (SELECT DISTINCT AutoID, OwnerID FROM vehicles) v
  WHERE OwnerID IN (SELECT PersonID FROM people)
  GROUP BY OwnerID ORDER BY count(*) DESC, OwnerID LIMIT 1)
SELECT DISTINCT AutoID, OwnerID, VIN, Make, Model, Year, DriveTrain, EngineType, ExteriorColor, InteriorColor, Transmission FROM vehicles WHERE OwnerID = (SELECT id FROM owner)
