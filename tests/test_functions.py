"""Column expressions: typing, trimming, price text and matching keys."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tariffscope.functions.parsing import parse_iso_date, parse_price_amount, parse_price_currency, to_decimal
from tariffscope.functions.text import match_key_part, strip_unicode, trim_spaces


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text,amount,currency",
    [
        ("2,099.00 Dhs", Decimal("2099.00"), "MAD"),
        ("8 999 DH", Decimal("8999.00"), "MAD"),
        ("8\u00a0999 DH", Decimal("8999.00"), "MAD"),
        ("8999.00 MAD", Decimal("8999.00"), "MAD"),
        ("1 299,50 DH", Decimal("129950.00"), "MAD"),
        ("149", Decimal("149.00"), None),
        ("-5 DH", Decimal("-5.00"), "MAD"),
        ("199.00 Dhs - 299.00 Dhs", None, "MAD"),
        ("12.50 EUR", None, None),
        ("12D", None, None),
        ("", None, None),
        (None, None, None),
        ("NaN", None, None),
        ("N/A", None, None),
        ("1e5 DH", None, "MAD"),
        ("12.345 DH", Decimal("12.35"), "MAD"),
    ],
)
def test_price_text(spark, text, amount, currency):
    assert _one(spark, parse_price_amount(F.col("v")), text) == amount
    assert _one(spark, parse_price_currency(F.col("v")), text) == currency


@pytest.mark.parametrize(
    "text,expected",
    [
        (" 2024-01-05 ", "2024-01-05"),
        ("2024-01-05", "2024-01-05"),
        ("n/a", None),
        ("", None),
        ("2025-02-30", None),
        ("05/01/2025", None),
        ("2024-1-5", None),
        ("\t2024-01-05", None),
        (None, None),
    ],
)
def test_iso_dates(spark, text, expected):
    got = _one(spark, parse_iso_date(F.col("v")), text)
    assert (got.isoformat() if got else None) == expected


@pytest.mark.parametrize(
    "value,expected",
    [
        (1.005, Decimal("1.01")),
        (2.675, Decimal("2.68")),
        (-0.004, Decimal("0.00")),
        (1e10, None),
        (float("nan"), None),
        (float("inf"), None),
        (9999999999.99, Decimal("9999999999.99")),
        (None, None),
    ],
)
def test_decimal_typing(spark, value, expected):
    assert _one(spark, to_decimal(F.col("v"), 12, 2), value, "v double") == expected


def test_trim_keeps_tabs_and_nbsp(spark):
    assert _one(spark, trim_spaces(F.col("v")), "  abc\t") == "abc\t"
    assert _one(spark, trim_spaces(F.col("v")), "\u00a0abc ") == "\u00a0abc"
    assert _one(spark, strip_unicode(F.col("v")), "\u00a0 abc\t\n") == "abc"


def test_match_key_laws(spark):
    variants = ["Téléviseur 55\" 4K", "téléviseur-55 4k", "  TÉLÉVISEUR\u00a055  4K!! ", "Téléviseur_55_4K"]
    keys = {_one(spark, match_key_part(F.col("v")), v) for v in variants}
    assert keys == {"téléviseur 55 4k"}
    assert _one(spark, match_key_part(F.col("v")), None) == ""
    assert _one(spark, match_key_part(F.col("v")), "televiseur") != _one(spark, match_key_part(F.col("v")), "téléviseur")


def test_silver_is_idempotent(spark):
    from tariffscope.operators.silver import silver_declarations, silver_prices
    from tests.conftest import sf_dir

    d = sf_dir("sf0.001")
    once = silver_declarations(spark.read.parquet(f"{d}/declarations.parquet"))
    twice = silver_declarations(once)
    assert once.schema == twice.schema
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()
    p1 = silver_prices(spark.read.parquet(f"{d}/price_listings.parquet"))
    p2 = silver_prices(p1)
    assert p1.exceptAll(p2).isEmpty() and p2.exceptAll(p1).isEmpty()
