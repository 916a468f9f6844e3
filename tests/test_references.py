"""Reference prices from counts that grow file by file."""

from __future__ import annotations

import logging
import statistics

from tariffscope.references import price_counts, reference_prices

PRICES = "categorie string, prix double, url string"


def _append(spark, folder, rows):
    spark.createDataFrame(rows, PRICES).coalesce(1).write.mode("append").parquet(folder)


def _plain(rows):
    by_category = {}
    for category, price, _ in rows:
        if category is not None and price is not None and round(price, 2) > 0:
            by_category.setdefault(category.strip(), []).append(round(price, 2))
    return {c: (statistics.median(p), len(p)) for c, p in by_category.items()}


def test_only_new_files_are_counted(spark, scratch_dir, caplog):
    caplog.set_level(logging.INFO, "tariffscope")
    folder, path = f"{scratch_dir}/prices", f"{scratch_dir}/counts"
    # Made-up prices with NULLs, zeros, ties and a late row for an old day's category.
    first = [("TV", 10.0, "a"), ("TV", 30.0, "b"), (" TV", 30.0, "b"), (None, 5.0, "c"), ("Phone", 0.0, "d"), ("Phone", None, "e")]
    second = [("TV", 12.5, "a"), ("Phone", 99.99, "f"), ("Phone", 99.99, "f")]
    found = lambda: {
        r["categorie"]: (r["prix_reference"], r["listings"])
        for r in reference_prices(price_counts(spark.read.schema(PRICES).parquet(folder), path)).collect()
    }
    _append(spark, folder, first)
    assert found() == _plain(first)
    _append(spark, folder, second)
    assert found() == _plain(first + second)
    assert found() == _plain(first + second)
    assert [r.message for r in caplog.records] == ["1 new price files to count", "0 new price files to count"]


def test_a_changed_file_is_counted_again(spark, scratch_dir, caplog):
    caplog.set_level(logging.INFO, "tariffscope")
    folder, path = f"{scratch_dir}/prices", f"{scratch_dir}/counts"
    for rows in ([("TV", 10.0, "a")], [("TV", 20.0, "a"), ("TV", 40.0, "b")]):
        spark.createDataFrame(rows, PRICES).write.mode("overwrite").parquet(folder)
        counts = price_counts(spark.read.parquet(folder), path)
        assert {r["categorie"]: (r["prix_reference"], r["listings"]) for r in reference_prices(counts).collect()} == _plain(rows)
    assert "counting all again" in caplog.text


def test_no_prices(spark, scratch_dir):
    _append(spark, f"{scratch_dir}/prices", [])
    assert reference_prices(price_counts(spark.read.parquet(f"{scratch_dir}/prices"), f"{scratch_dir}/counts")).count() == 0
