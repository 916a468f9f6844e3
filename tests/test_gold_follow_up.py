"""Conformed spellings, schema tests, price outliers, recovery and revisions in Gold, on made-up rows."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tariffscope import jobs
from tariffscope.operators import conform, products, schema_tests, valuation
from tariffscope.operators.silver import silver_declarations
from tariffscope.schemas import BRONZE_DECLARATIONS
from tariffscope.sources.lake import dataset_path, publish, read_dataset


def _decl(spark, rows):
    return silver_declarations(spark.createDataFrame(rows, BRONZE_DECLARATIONS))


@pytest.fixture(scope="module")
def lookups(spark):
    """Stored, as lookups are, so that the planner knows how small they are."""
    folder = tempfile.mkdtemp(prefix="tariffscope-case-")
    tables = (
        spark.createDataFrame([("85171300",), ("08051022",), ("85287290",), ("85287210",)], "code string"),
        spark.createDataFrame([(2, "Côte d'Ivoire"), (1, "États-Unis"), (3, "Inde")], "idx int, PAYS string"),
        spark.createDataFrame([("EUR", 10.0), ("MAD", 1.0)], "DEVISE string, rate double"),
    )
    return [publish(table, f"{folder}/{i}") for i, table in enumerate(tables)]


def test_spellings_resolve_to_the_lookups(spark, lookups):
    spelled = [
        ("8517.13.00", "8051022", "COTE D’IVOIRE", " eur"),
        (" 8517 1300", "851713", "e\u0301tats unis", "E UR"),
        ("852872", "0000000", "États-Unis", "XYZ"),
        (None, "", "Indes", None),
        ("85171300", "08051022", "Inde", "MAD"),
    ]
    rows = [(i, "2025-01-05", 1.0, 1.0, 1.0, 1.0, final, first, pays, devise) for i, (first, final, pays, devise) in enumerate(spelled)]
    silver = _decl(spark, rows)
    conformed = conform.conformed_declarations(silver, *lookups)
    assert "SortMergeJoin" not in conformed._jdf.queryExecution().executedPlan().toString()
    got = {r["id"]: tuple(r)[1:] for r in conformed.collect()}
    assert got == {
        0: ("85171300", "08051022", "Côte d'Ivoire", "EUR", []),
        1: ("85171300", "85171300", "États-Unis", "EUR", []),
        2: (None, None, "États-Unis", None, ["CODE_NGP", "CODE_NGP_INITIAL", "DEVISE"]),
        3: (None, None, None, None, ["CODE_NGP", "PAYS"]),
        4: ("85171300", "08051022", "Inde", "MAD", []),
    }
    left = {tuple(r) for r in conform.unresolved_spellings(silver, conformed).collect()}
    assert ("PAYS", "Indes", 1) in left and ("CODE_NGP", "", 1) in left and len(left) == 5


def test_schema_tests_count_failing_rows(spark):
    rows = [(1, "MINORE", "a"), (1, "minore", "b"), (None, None, None), (None, "MAJORE", "A"), (2, "NORMAL", "a")]
    table = spark.createDataFrame(rows, "id int, verdict string, code string")
    known = {"code": spark.createDataFrame([("a",), ("a",)], "code string")}
    tests = schema_tests.table_tests(table, "t", "id", {"verdict": schema_tests.VERDICTS}, known)
    got = {(r["column_name"], r["test"]): (r["failures"], r["passed"]) for r in tests.collect()}
    assert got == {
        ("id", "not_null"): (2, False),
        ("id", "unique"): (2, False),
        ("verdict", "accepted_values"): (1, False),
        ("code", "relationships"): (2, False),
    }
    empty = schema_tests.table_tests(table.limit(0), "t", "id").collect()
    assert [(r["failures"], r["passed"]) for r in empty] == [(0, True)] * 2


def test_price_outliers(spark):
    prices = [("a", 10.0)] * 20 + [("a", 500.0), ("a", -1.0), (None, 900.0)] + [("b", 10.0), ("b", 12.0)]
    listed = spark.createDataFrame(prices, "categorie string, prix double").select(
        "categorie", F.col("prix").cast("decimal(10,2)").alias("prix"),
        *[F.lit(None).cast(t).alias(c) for c, t in (("url", "string"), ("date_scraping", "date"), ("marque", "string"), ("modele", "string"))],
    )
    got = [(r["categorie"], float(r["prix"]), r["trimmed_mean"], r["deviations"]) for r in products.listing_price_outliers(listed).collect()]
    assert got == [("a", 500.0, 10.0, None)]


@pytest.fixture(scope="module")
def market(spark):
    return (
        spark.createDataFrame([("85171300", "Phone", 1000)], "code string, categorie string, unit_grams int"),
        spark.createDataFrame([("Phone", 100.0)], "categorie string, prix_reference double"),
        spark.createDataFrame([("MAD", 1.0)], "DEVISE string, rate double"),
    )


def _row(i, declared, assessed, date="2025-01-05"):
    return (i, date, declared, assessed, 1.0, 1.0, "85171300", "85171300", "Maroc", "MAD")


def test_recovery_of_undervalued_declarations(spark, market):
    rows = [_row(1, 40.0, 70.0), _row(2, 60.0, 50.0), _row(3, 100.0, 200.0), _row(4, 50.0, None, None)]
    got = valuation.undervaluation_recovery(valuation.value_declarations(_decl(spark, rows), *market))
    assert {r["month"]: tuple(r)[2:] for r in got.collect()} == {
        "2025-01": pytest.approx((1.0, 2, 100.0, 200.0, 100.0, 30.0, 0.3)),
        None: pytest.approx((1.0, 1, 50.0, 100.0, 50.0, 0.0, 0.0)),
    }


def test_revisions_reach_gold_once(spark, market, scratch_dir):
    silver = _decl(spark, [_row(1, 40.0, 40.0), _row(2, 60.0, 60.0), _row(3, 100.0, 100.0), _row(4, 100.0, 100.0)])
    fact = valuation.value_declarations(silver, *market)
    changes = [
        (*_row(1, 100.0, 100.0), "U", "2025-03-02"),
        (*_row(1, 1.0, 1.0), "U", "2025-03-01"),
        (*_row(2, 60.0, 60.0), "D", "2025-03-01"),
        (*_row(3, 100.0, 100.0), "U", "2025-03-01"),
        (*_row(9, 10.0, 10.0), "I", "2025-03-01"),
    ]
    columns = [*BRONZE_DECLARATIONS.fieldNames(), "op", "extracted_at"]
    feed = spark.createDataFrame(changes, columns).withColumn("extracted_at", F.col("extracted_at").cast("timestamp"))
    listed = jobs.revisions_to_gold(fact, feed, *market, scratch_dir)
    assert {(r["id"], r["change"], r["old_verdict"], r["new_verdict"]) for r in listed.collect()} == {
        (1, "updated", "MINORE", "NORMAL"), (2, "deleted", "MINORE", None), (9, "inserted", None, "MINORE"),
    }
    after = read_dataset(spark, dataset_path(scratch_dir, "gold", "fct_declarations_valuation"))
    assert {r["id"] for r in after.collect()} == {1, 3, 4, 9}
    assert spark.table("gold.mart_risk_by_hs_code").first()["declarations"] == 4
    assert jobs.revisions_to_gold(after, feed, *market, scratch_dir).isEmpty()
