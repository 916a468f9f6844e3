"""The audit trail of declarations, and stored pages carried to Gold."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tariffscope import jobs
from tariffscope.operators.revisions import declarations_asof_snapshot, declaration_revisions_merge
from tariffscope.plans import inputs, revisions
from tariffscope.plans.jobs import pages_to_gold
from tariffscope.schemas import DECLARATION_BUSINESS_COLUMNS, DECLARATION_COLUMNS
from tariffscope.sources.lake import committed_versions
from tariffscope.sources.tables import read_table
from tests.conftest import sf_dir


def _rows(frame, columns=DECLARATION_COLUMNS):
    return Counter(tuple(r) for r in frame.select(*columns).collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_agrees_with_merge_and_snapshots(spark, folder):
    states = revisions.declaration_history(spark, sf_dir(folder))
    silver, feed = inputs.declarations(spark, sf_dir(folder)), read_table(spark, sf_dir(folder), "declaration_revisions")
    assert _rows(states.where("valid_to IS NULL")) == _rows(declaration_revisions_merge(silver, feed))
    for moment in ("2025-06-01 00:00:00", "2026-01-01 00:00:00", "2026-09-15 12:00:00"):
        at = F.lit(moment).cast("timestamp")
        valid = (F.col("valid_from").isNull() | (F.col("valid_from") <= at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
        assert _rows(states.where(valid)) == _rows(declarations_asof_snapshot(silver, feed, moment))
    assert states.where("valid_from >= valid_to").count() == 0


def test_history_grows_by_parts_and_ignores_repeats(spark, scratch_dir):
    schema = "id long, DATE_DEPOT string, VALEUR_INITIALE double, VALEUR double, POIDS double, POIDS_INITIAL double, CODE_NGP string, CODE_NGP_INITIAL string, PAYS string, DEVISE string"
    declared = lambda i, value: (i, "2025-01-01", 10.0, value, 1.0, 1.0, "a", "a", "b", None)
    deleted = lambda i: (i, *[None] * 9)
    bronze = spark.createDataFrame([declared(1, 10.0), declared(2, 10.0)], schema)
    day = lambda d: datetime(2025, 2, d)
    feed = [
        (*declared(1, 10.0), "U", day(1)),  # changes nothing
        (*declared(1, 12.0), "U", day(2)),
        (*declared(1, 11.0), "U", day(2)),  # the greater row of a moment counts
        (*deleted(1), "D", day(3)),
        (*deleted(1), "D", day(4)),
        (*declared(1, 12.0), "I", day(5)),
        (*deleted(3), "D", day(1)),  # never existed
    ]
    changes = spark.createDataFrame(feed, f"{schema}, op string, extracted_at timestamp")
    wanted = {
        (1, 10.0, None, day(2)), (1, 12.0, day(2), day(3)), (1, 12.0, day(5), None), (2, 10.0, None, None),
    }
    found = lambda states: {(r["id"], float(r["VALEUR"]), r["valid_from"], r["valid_to"]) for r in states.collect()}
    for part in (changes.where("day(extracted_at) >= 3"), changes.where("day(extracted_at) < 3"), changes):
        states = jobs.declaration_history(bronze, part, scratch_dir)
    assert found(states) == wanted and states.count() == len(wanted)
    assert states.columns == ["id", "valid_from", "valid_to", *DECLARATION_BUSINESS_COLUMNS]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pages_reach_gold(spark, folder):
    found = {r["categorie"]: r for r in pages_to_gold(spark, sf_dir(folder)).collect()}
    silver = jobs.silver_prices(jobs.listings.price_records(jobs.listings.kept_cards(
        jobs.listings.crawl_events(read_table(spark, sf_dir(folder), "listing_pages"), jobs.DEFAULT_SHOP_BASE), jobs.DEFAULT_CARDS_PER_CATEGORY
    ))).toPandas()
    silver = silver[silver["prix"].astype(float) > 0]
    categories = [r["categorie"] for r in read_table(spark, sf_dir(folder), "categories").collect()]
    assert sorted(found) == sorted(categories)
    for name, row in found.items():
        prices = silver.loc[silver["categorie"] == name, "prix"].astype(float)
        assert row["listings"] == len(prices)
        assert row["prix_reference"] == (pytest.approx(prices.median()) if len(prices) else None)
        assert row["minore"] + row["normal"] + row["majore"] + row["unvalued"] == row["declarations"]
    again = {r["categorie"]: r for r in pages_to_gold(spark, sf_dir(folder)).collect()}
    assert again == found


def test_pages_without_prices_leave_every_layer(spark, scratch_dir):
    data = sf_dir("sf0.001")
    pages, *lookups = (read_table(spark, data, t) for t in ("listing_pages", "categories", "product_map", "fx_rates"))
    with pytest.raises(ValueError):
        jobs.pages_to_gold(pages.where("status <> 200"), lookups[0], inputs.declarations(spark, data), *lookups[1:], scratch_dir)
    for layer in ("landing/price_csv", "bronze/prices", "silver/prices", "gold/reference_prices"):
        assert committed_versions(spark, f"{scratch_dir}/{layer}") == []
