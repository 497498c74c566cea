"""Raw telemetry uploads: classify, parse and validate text lines.

An upload file is tab-separated text whose first line is the header of the
11 telemetry columns.  Each line is classified as

* ``header`` -- first field is ``EventID``;
* ``blank``  -- empty or white space only;
* ``valid``  -- exactly 11 fields, each (trimmed of spaces) empty or of its
  column's type, with EventID, JourneyID, AutoID and timastamp present;
* ``invalid`` -- anything else, kept verbatim in a quarantine table.

One trailing carriage return is dropped first.  Parsing is pure column
expressions (split, regular expressions, ``try_cast``), so it runs in
generated code with no Python in the task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telesure.schemas import TELEMETRY, TELEMETRY_COLUMNS
from telesure.session import checkpoint_root

HEADER_FIRST_FIELD = "EventID"
REQUIRED = ("EventID", "JourneyID", "AutoID", "timastamp")

# Accepted text forms of a field, by column type.
INTEGER_TEXT = r"[+-]?[0-9]+"
DECIMAL_TEXT = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
TIMESTAMP_TEXT = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
STRING_TEXT = r"[^\t ][^\t]*+"

_PATTERN = {
    "bigint": INTEGER_TEXT,
    "int": INTEGER_TEXT,
    "double": DECIMAL_TEXT,
    "timestamp_ntz": TIMESTAMP_TEXT,
    "string": STRING_TEXT,
}
# Types with texts of the accepted form that are no value, such as the 30th of February.
_BOUNDED = ("bigint", "int", "timestamp_ntz")


def _line_pattern() -> str:
    """Pattern of a line whose fields all have an accepted form, spaces around them ignored."""
    fields = [
        rf" *+(?:{_PATTERN[f.dataType.simpleString()]} *+)" + ("" if f.name in REQUIRED else "?") for f in TELEMETRY.fields
    ]
    return r"\A" + r"\t".join(fields) + r"\r?\z"


def classify(lines: DataFrame) -> DataFrame:
    """Adds ``kind`` (header, blank, valid, invalid) and the 11 typed telemetry
    columns (null unless the line is valid) to each upload line.

    A filter on ``kind`` evaluates its whole expression for each line, every
    mention of a field anew.  So one pattern checks the form of all fields, and
    only values that may be out of range are parsed to decide the kind.
    """
    line = F.col("line")
    fields = F.split(line, "\t", -1)
    valid = line.rlike(_line_pattern())
    parsed = []
    for i, field in enumerate(TELEMETRY.fields):
        text, type_name = F.get(fields, F.lit(i)), field.dataType.simpleString()
        if type_name == "string":
            value = F.when(F.trim(text) != F.lit(""), F.trim(text))
        else:
            # Casts ignore spaces and a carriage return around the value; an empty text gives null.
            value = text.try_cast(type_name)
        if type_name in _BOUNDED:
            valid = valid & (value.isNotNull() | (F.trim(text) == F.lit("")))
        parsed.append((field.name, value))
    raw = F.regexp_replace(line, r"\r\z", "")
    kind = (
        F.when(valid, F.lit("valid"))
        .when(F.split(raw, "\t", -1).getItem(0) == F.lit(HEADER_FIRST_FIELD), F.lit("header"))
        .when(raw.rlike(r"^\s*$"), F.lit("blank"))
        .otherwise(F.lit("invalid"))
    )
    staged = lines.select("*", kind.alias("kind"), *[v.alias(f"_v_{n}") for n, v in parsed])
    return staged.select(
        *lines.columns,
        "kind",
        *[
            F.when(F.col("kind") == "valid", F.col(f"_v_{n}")).cast(f.dataType).alias(n)
            for (n, _), f in zip(parsed, TELEMETRY.fields)
        ],
    )


def classify_once(lines: DataFrame) -> DataFrame:
    """The classification, materialised as a reliable checkpoint.

    Filters on ``kind`` are otherwise pushed below the parsing projection,
    which inlines the whole parse into the filter and evaluates it twice;
    reading ``kind`` back from stored data avoids that for every consumer.
    """
    checkpoint_root(lines.sparkSession)
    return classify(lines).checkpoint(eager=True)


def valid_events(classified: DataFrame) -> DataFrame:
    """Valid upload lines as telemetry rows with their file name and line number."""
    return classified.where(F.col("kind") == "valid").select(
        "file_name", "line_no", *TELEMETRY_COLUMNS
    )


def valid_lines(classified: DataFrame) -> DataFrame:
    """Valid lines with their arrival details (file name, line number, received_at)."""
    return classified.where(F.col("kind") == "valid").select(
        "file_name", "line_no", "received_at", *TELEMETRY_COLUMNS
    )


def quarantine(classified: DataFrame) -> DataFrame:
    """Invalid lines, verbatim, with their file name and line number."""
    return classified.where(F.col("kind") == "invalid").select("file_name", "line_no", "line")


def line_counts(classified: DataFrame) -> DataFrame:
    """Per file: valid, skipped (header and blank) and quarantined lines."""
    k = F.col("kind")
    return classified.groupBy("file_name").agg(
        F.count_if(k == "valid").alias("n_valid"),
        F.count_if(k.isin("header", "blank")).alias("n_skipped"),
        F.count_if(k == "invalid").alias("n_quarantined"),
    )


def earliest_per_event(valid: DataFrame) -> DataFrame:
    """One row per EventID: the values of its earliest received line (ties by
    file name, then line number), with that line's ``received_at``."""
    order = F.struct("received_at", "file_name", "line_no")
    row = F.struct(*TELEMETRY_COLUMNS[1:], "received_at")
    best = valid.groupBy("EventID").agg(F.min_by(row, order).alias("r"))
    return best.select("EventID", *[F.col(f"r.{c}").alias(c) for c in TELEMETRY_COLUMNS[1:]], "r.received_at")


def upload_file_report(lines: DataFrame) -> DataFrame:
    """Per upload file: line counts by outcome, events already seen in an
    earlier file, the arrival time and how late the file arrived.

    A valid line repeats when its EventID occurs in a valid line of a file
    received earlier (smaller ``received_at``, or equal and smaller name).
    """
    classified = classify_once(lines)
    k = F.col("kind")
    per_file = classified.groupBy("file_name").agg(
        F.max("received_at").alias("received_at"),
        F.count("*").alias("n_lines"),
        F.count_if(k == "header").alias("n_header"),
        F.count_if(k == "blank").alias("n_blank"),
        F.count_if(k == "valid").alias("n_valid"),
        F.count_if(k == "invalid").alias("n_invalid"),
        F.max(F.when(k == "valid", F.col("timastamp"))).alias("_last_event"),
    )
    # A file counts as received when its last line was.
    received = per_file.select("file_name", "received_at")
    valid = classified.where(k == "valid").select("file_name", "EventID").join(received, "file_name")
    first_seen = valid.groupBy("EventID").agg(
        F.min(F.struct("received_at", "file_name")).alias("first")
    )
    repeats = (
        valid.join(first_seen, "EventID")
        .where(F.col("first.file_name") != F.col("file_name"))
        .groupBy("file_name")
        .agg(F.count("*").alias("n_repeat"))
    )
    out = per_file.join(repeats, "file_name", "left")
    lateness = F.expr("timestampdiff(MICROSECOND, _last_event, received_at)") / F.lit(1e6)
    return out.select(
        "file_name",
        "received_at",
        "n_lines",
        "n_header",
        "n_blank",
        "n_valid",
        "n_invalid",
        F.coalesce("n_repeat", F.lit(0)).cast("long").alias("n_repeat"),
        lateness.alias("lateness_s"),
    )
