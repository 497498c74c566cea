-- All events of the journeys of the first and the last recorded event, each once.
SELECT DISTINCT * FROM telemetry
WHERE JourneyID IN (SELECT unnest([min_by(JourneyID, EventID), max_by(JourneyID, EventID)]) FROM telemetry)
