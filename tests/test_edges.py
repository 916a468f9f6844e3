"""Edge cases on small rows built here (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tariffscope.config import lake_root
from tariffscope.operators import quality, valuation
from tariffscope.operators.silver import silver_declarations
from tariffscope.schemas import BRONZE_DECLARATIONS


def _decl(spark, rows):
    return silver_declarations(spark.createDataFrame(rows, BRONZE_DECLARATIONS))


def test_reports_on_empty_input(spark):
    empty = _decl(spark, [])
    nulls = {r["check"]: (r["value"], r["pct"]) for r in quality.null_report(empty).collect()}
    assert nulls and all(v == (0, 0.0) for v in nulls.values())
    rules = {r["rule"]: (r["violations"], r["pct"]) for r in quality.constraint_violations(empty).collect()}
    assert len(rules) == 14 and all(v == (0, 0.0) for v in rules.values())
    assert quality.duplicate_rows(empty, ["PAYS"]).first()["duplicate_rows"] == 0


def test_duplicates_treat_nulls_as_equal(spark):
    base = ("2025-01-05", 10.0, 10.0, 1.0, 1.0, "85171300", "85171300", None, "EUR")
    rows = [(i,) + base for i in (1, 2, 3)] + [(4, "2025-01-06") + base[1:]]
    decl = _decl(spark, rows)
    report = {r["check"]: r["value"] for r in quality.declarations_quality(decl).collect()}
    assert report["duplicate_rows"] == 3
    groups = quality.duplicate_declaration_groups(decl).collect()
    assert [(g["first_id"], list(g["ids"]), g["group_size"]) for g in groups] == [(1, [1, 2, 3], 3)]
    urls = spark.createDataFrame([(None,), (None,), ("https://shop.example/p/1",)], "url string")
    assert quality.duplicate_rows(urls, ["url"]).first()["duplicate_rows"] == 2
    # Rows that only share a hash are told apart.
    assert quality.duplicate_rows(urls, ["url"], F.lit(1)).first()["duplicate_rows"] == 2


def test_match_levels_and_ties(spark):
    product_map = spark.createDataFrame(
        [("85171300", "Phone", 190), ("85171390", "Phone B", 200), ("85176230", "Router", 500)],
        "code string, categorie string, unit_grams int",
    )
    codes = ["85171300", "85171355", "85179999", " 85176230 ", "851", None, "8517.13.00", "61091000"]
    rows = [(i, "2025-01-05", 1.0, 1.0, 1.0, 1.0, c, c, "France", "EUR") for i, c in enumerate(codes)]
    got = {r["id"]: (r["matched_code"], r["match_score"]) for r in valuation.product_matches(_decl(spark, rows), product_map).collect()}
    assert got == {
        0: ("85171300", 1.0),
        1: ("85171300", 0.75),
        2: ("85171300", 0.5),
        3: ("85176230", 1.0),
        4: (None, None),
        5: (None, None),
        6: ("85171300", 0.5),
        7: (None, None),
    }


def test_verdict_thresholds_and_missing_factors(spark):
    product_map = spark.createDataFrame([("85171300", "Phone", 1000)], "code string, categorie string, unit_grams int")
    fx = spark.createDataFrame([("MAD", 1.0)], "DEVISE string, rate double")
    refs = spark.createDataFrame([("Phone", 100.0)], "categorie string, prix_reference double")
    # ratio = value x rate x 1000 / (weight x 1000 x 100) = value / (100 x weight)
    rows = [
        (1, "2025-01-05", 80.0, 80.0, 1.0, 1.0, "85171300", "85171300", "Maroc", "MAD"),
        (2, "2025-01-05", 120.0, 120.0, 1.0, 1.0, "85171300", "85171300", "Maroc", "MAD"),
        (3, "2025-01-05", 79.0, 79.0, 1.0, 1.0, "85171300", "85171300", "Maroc", "MAD"),
        (4, "2025-01-05", 121.0, 121.0, 1.0, 1.0, "85171300", "85171300", "Maroc", "MAD"),
        (5, "2025-01-05", 100.0, 100.0, 0.0, 0.0, "85171300", "85171300", "Maroc", "MAD"),
        (6, "2025-01-05", 100.0, 100.0, 1.0, 1.0, "85171300", "85171300", "Maroc", "XYZ"),
    ]
    out = valuation.value_declarations(_decl(spark, rows), product_map, refs, fx)
    got = {r["id"]: r["verdict"] for r in out.collect()}
    assert got == {1: "NORMAL", 2: "NORMAL", 3: "MINORE", 4: "MAJORE", 5: None, 6: None}
    assert out.where(F.col("id") == 1).first()["VALEUR_INITIALE"] == Decimal("80.00")


def test_quarantine_lists_sorted_rules(spark):
    rows = [
        (1, "n/a", -1.0, None, 1.0, 1.0, "c", "c", "France", "EUR"),
        (1, "2025-01-05", 1.0, 1.0, 1.0, 1.0, "c", "c", "France", "EUR"),
        (2, "2025-01-05", 1.0, 1.0, 1.0, 1.0, "c", "c", "France", "EUR"),
    ]
    got = sorted((r["id"], list(r["broken_rules"])) for r in quality.declaration_quarantine(_decl(spark, rows)).collect())
    assert got == [
        (1, ["id_unique"]),
        (1, ["id_unique", "not_null_DATE_DEPOT", "not_null_VALEUR", "positive_VALEUR_INITIALE"]),
    ]


def test_monthly_backtest_of_verdicts(spark):
    day = dt.date(2026, 3, 1)
    rows = [
        (day, 10, 12, "MINORE"),
        (day, 10, 10, "MINORE"),
        (day, 10, 15, "NORMAL"),
        (day, 10, 8, "MAJORE"),
        (day, None, 8, "MAJORE"),
        (day, 10, 12, None),
        (None, 10, 10, "NORMAL"),
    ]
    frame = spark.createDataFrame(rows, "DATE_DEPOT date, VALEUR_INITIALE int, VALEUR int, verdict string")
    got = {r[0]: tuple(r)[1:] for r in valuation.verdict_backtest_by_month(frame).collect()}
    assert got == {"2026-03": (4, 2, 2, 1, 0.5, 0.5, 1, 1, 1.0), None: (1, 0, 0, 0, None, None, 0, 0, None)}


def test_a_lake_of_a_uri_does_not_depend_on_the_working_folder(spark, monkeypatch, tmp_path):
    here = lake_root(spark, "s3a://lake/current")
    monkeypatch.chdir(tmp_path)
    assert lake_root(spark, "s3a://lake/current/") == here
