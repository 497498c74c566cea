-- Registered vehicles with events.
-- DuckDB over the tables registered as views under their own names.
SELECT DISTINCT AutoID, OwnerID, VIN, Make, Model, Year, DriveTrain, EngineType, ExteriorColor, InteriorColor, Transmission FROM vehicles v WHERE EXISTS (SELECT 1 FROM telemetry t WHERE t.AutoID = v.AutoID)
