"""Labels print nulls as 'null'; report numbers round half up on the exact binary value."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from telesure.functions import text


@pytest.mark.parametrize(
    "value,places,expected",
    [(1.005, 2, "1.00"), (0.125, 2, "0.13"), (2.675, 2, "2.67"), (0.0625, 3, "0.063"), (1955.0, 2, "1955.00"),
     (12.3456, 3, "12.346"), (None, 2, "null")],
)
def test_fixed_rounds_exact_binary_value(spark, value, places, expected):
    df = spark.createDataFrame([(value,)], "v double")
    assert df.select(text.fixed("v", places).alias("t")).first()["t"] == expected


def test_fixed_matches_decimal_on_many_values(spark):
    values = [i / 1000 + j * 1e-4 for i in range(0, 3000, 7) for j in range(3)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r["t"] for r in df.select(text.fixed("v", 2).alias("t")).collect()]
    want = [format(Decimal(v).quantize(Decimal("0.01"), ROUND_HALF_UP), "f") for v in values]
    assert got == want


def test_labels_keep_values_and_print_null(spark):
    df = spark.createDataFrame(
        [(" Ana ", None, "x", "A@B.test", "Make", None, 1999, "Red", " Automatic", 2)],
        "FullName string, PreferredName string, Gender string, EmailAddress string, Make string,"
        " Model string, Year int, ExteriorColor string, Transmission string, vehicle_no int",
    )
    r = df.select(
        text.client_label().alias("c"), text.model_label().alias("m"), text.listing_label().alias("l")
    ).first()
    assert r["c"] == ' Ana  AKA "null", x. eMail address: A@B.test'
    assert r["m"] == "Make null 1999"
    assert r["l"] == "2 - Red Make null 1999. ( Automatic)"
