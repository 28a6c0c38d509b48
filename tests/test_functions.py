"""Cleaning rules on invented cells."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from classbook.functions import (
    NA_TOKENS,
    composite_key,
    map_values,
    normalize_email,
    null_read,
    parse_iso_date,
)
from classbook.functions.text import ROLE_CODES


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("o")).first()["o"]


@pytest.mark.parametrize("token", list(NA_TOKENS))
def test_na_tokens_read_as_null(spark, token):
    assert one(spark, null_read, token) is None


@pytest.mark.parametrize("value", ["Apto", " NA", "na", "Apto "])
def test_other_text_is_kept_untrimmed(spark, value):
    assert one(spark, null_read, value) == value


@pytest.mark.parametrize(
    "raw, cleaned",
    [
        ("\tÚRSULA_Güell@Example.org ", "ursula_guell@example.org"),
        ("Íñigo_Peña@example.org", "iñigo_peña@example.org"),
        (" José@example.org  ", "jose@example.org"),
        (None, None),
    ],
)
def test_email_cleaning(spark, raw, cleaned):
    assert one(spark, normalize_email, raw) == cleaned


def test_email_cleaning_is_idempotent(spark):
    raw = "  ÁÉÍÓÚÜ_Ñ@Example.ORG\t"
    once = one(spark, normalize_email, raw)
    assert one(spark, normalize_email, once) == once


@pytest.mark.parametrize(
    "role, code",
    [("Lead Instructor", "LI"), ("Instructor", "LI"), ("Teacher Assistant", "TA"),
     ("Senior Instructor", "Senior Instructor"), ("ta", "ta"), (None, None)],
)
def test_role_codes(spark, role, code):
    assert one(spark, lambda c: map_values(c, ROLE_CODES), role) == code


def test_composite_key_is_null_when_a_part_is(spark):
    df = spark.createDataFrame([("DS", "Sept"), (None, "Feb"), ("FS", None)], "a string, b string")
    got = [r["k"] for r in df.select(composite_key("a", "b").alias("k")).collect()]
    assert got == ["DS_Sept", None, None]


@pytest.mark.parametrize(
    "text, date",
    [
        ("2025-9-1", dt.date(2025, 9, 1)),
        ("2024-02-29", dt.date(2024, 2, 29)),
        ("2025-02-30", None),
        ("18/09/2024", None),
        ("2025-09-01 ", None),
        ("25-09-01", None),
        (None, None),
    ],
)
def test_iso_dates(spark, text, date):
    assert one(spark, parse_iso_date, text) == date
