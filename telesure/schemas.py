"""Declared schemas of the three core tables and of upload lines.

Column names follow the telemetry files as the devices write them,
including the misspelt ``timastamp``, so existing files load unchanged.
"""

from pyspark.sql import types as T

PEOPLE = T.StructType(
    [T.StructField("PersonID", T.LongType())]
    + [
        T.StructField(c, T.StringType())
        for c in (
            "FullName",
            "PreferredName",
            "Gender",
            "DateOfBirth",
            "PhoneNumber",
            "FaxNumber",
            "EmailAddress",
            "Photo",
        )
    ]
)

VEHICLES = T.StructType(
    [
        T.StructField("AutoID", T.LongType()),
        T.StructField("OwnerID", T.LongType()),
        T.StructField("VIN", T.StringType()),
        T.StructField("Make", T.StringType()),
        T.StructField("Model", T.StringType()),
        T.StructField("Year", T.IntegerType()),
        T.StructField("DriveTrain", T.StringType()),
        T.StructField("EngineType", T.StringType()),
        T.StructField("ExteriorColor", T.StringType()),
        T.StructField("InteriorColor", T.StringType()),
        T.StructField("Transmission", T.StringType()),
    ]
)

TELEMETRY = T.StructType(
    [
        T.StructField("EventID", T.LongType()),
        T.StructField("JourneyID", T.StringType()),
        T.StructField("AutoID", T.LongType()),
        T.StructField("engine_speed", T.IntegerType()),
        T.StructField("vehicle_speed", T.IntegerType()),
        T.StructField("road_speed_limit", T.IntegerType()),
        T.StructField("transmission_gear_position", T.IntegerType()),
        T.StructField("beam_status", T.IntegerType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("timastamp", T.TimestampNTZType()),
    ]
)

TELEMETRY_COLUMNS = [f.name for f in TELEMETRY.fields]
VEHICLE_COLUMNS = [f.name for f in VEHICLES.fields]
PEOPLE_COLUMNS = [f.name for f in PEOPLE.fields]

TELEMETRY_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("line", T.StringType()),
    ]
)

SECRET_ROWS = T.StructType(
    [T.StructField("c0", T.LongType()), T.StructField("c1", T.StringType())]
)

DECLARED = {"people": PEOPLE, "vehicles": VEHICLES, "telemetry": TELEMETRY}
