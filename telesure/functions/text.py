"""Display labels and report text.

Labels insert values as stored; a null value prints as ``null``, the way
the client and fleet menus print a missing value.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from telesure.functions.rules import col


def as_text(c: Column | str) -> Column:
    """Value as text, ``null`` for a null value."""
    return F.coalesce(col(c).cast("string"), F.lit("null"))


def model_label() -> Column:
    """``{Make} {Model} {Year}``."""
    return F.concat(as_text("Make"), F.lit(" "), as_text("Model"), F.lit(" "), as_text("Year"))


def listing_label(vehicle_no: Column | str = "vehicle_no") -> Column:
    """``{n} - {ExteriorColor} {Make} {Model} {Year}. ({Transmission})``."""
    return F.concat(
        as_text(vehicle_no),
        F.lit(" - "),
        as_text("ExteriorColor"),
        F.lit(" "),
        model_label(),
        F.lit(". ("),
        as_text("Transmission"),
        F.lit(")"),
    )


def client_label() -> Column:
    """``{FullName} AKA "{PreferredName}", {Gender}. eMail address: {EmailAddress}``."""
    return F.concat(
        as_text("FullName"),
        F.lit(' AKA "'),
        as_text("PreferredName"),
        F.lit('", '),
        as_text("Gender"),
        F.lit(". eMail address: "),
        as_text("EmailAddress"),
    )


def _half_up(values: pd.Series, places: int) -> pd.Series:
    quantum = Decimal(1).scaleb(-places)

    def one(x):
        if x is None or pd.isna(x):
            return "null"
        # Decimal(float) is the exact binary value, so ties are real ties.
        return format(Decimal(float(x)).quantize(quantum, rounding=ROUND_HALF_UP), "f")

    return values.map(one).astype(object)


@pandas_udf(StringType())
def _fixed2(values: pd.Series) -> pd.Series:
    return _half_up(values, 2)


@pandas_udf(StringType())
def _fixed3(values: pd.Series) -> pd.Series:
    return _half_up(values, 3)


def fixed(c: Column | str, places: int) -> Column:
    """Decimal text with ``places`` decimals, rounded half up on the double's
    exact binary value (``null`` for null).

    Spark's own ``round``/``format_string`` round the shortest decimal form
    (1.005 becomes 1.01); a report that must agree with exact arithmetic
    needs the binary value, which this vectorised helper provides.
    """
    fns = {2: _fixed2, 3: _fixed3}
    if places not in fns:
        raise ValueError("places must be 2 or 3")
    return fns[places](col(c))


def rounded(c: Column | str, places: int) -> Column:
    """Decimal text rounded half up; a value within 1e-9 of a midpoint counts as
    the midpoint (``null`` for null)."""
    units = F.floor((col(c) + F.lit(1e-9)) * F.lit(10.0**places) + F.lit(0.5))
    return as_text(units.cast("decimal(18,0)") * F.lit(Decimal(1).scaleb(-places)))


def _basic_lines() -> Column:
    return F.concat_ws(
        "\n",
        F.concat(F.lit("* Insurance price is: "), rounded("premium", 2), F.lit("₪")),
        F.concat(F.lit("* Percentage of "), rounded("speeding_pct", 2), F.lit("% over the speed limit.")),
        F.concat(
            F.lit("* Percentage of "),
            rounded("wrong_gear_pct", 3),
            F.lit("% wrong transmission gear position."),
        ),
        F.concat(
            F.lit("* Average delay of "),
            rounded("headlight_delay_s", 2),
            F.lit(" seconds until beams are lit."),
        ),
    )


def report_text(basic: bool = False) -> Column:
    """Multi-line report of one fleet-report row, in the standard or the basic tariff's wording."""
    header = F.concat(
        F.lit("Vehicle number "),
        as_text("AutoID"),
        F.lit(", model "),
        model_label(),
        F.when(
            F.col("owner_name").isNotNull(), F.concat(F.lit(", owned by "), F.col("owner_name"))
        ).otherwise(F.lit("")),
        F.lit(", has the following:"),
    )
    body = _basic_lines() if basic else F.concat_ws(
        "\n",
        F.concat(F.lit("* Insurance price is: "), fixed("premium", 2), F.lit("₪")),
        F.concat(F.lit("* Percentage of "), fixed("speeding_pct", 2), F.lit("% over the speed limit.")),
        F.concat(
            F.lit("* Percentage of "),
            fixed("late_night_pct", 3),
            F.lit("% time spent driving late at night."),
        ),
        F.concat(
            F.lit("* Percentage of "),
            fixed("wrong_gear_pct", 3),
            F.lit("% wrong transmission gear position."),
        ),
    )
    return F.concat(
        header,
        F.lit("\n"),
        F.when(F.col("n_events") == 0, F.lit("* No recorded Events.")).otherwise(body),
    )
