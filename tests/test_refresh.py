"""Landing the sources in the lake and refreshing all of it."""

from __future__ import annotations

from datetime import date

import duckdb
import numpy as np
import pandas as pd
import pytest
import pyarrow.parquet as pq
from pyspark.sql import DataFrameReader

from tariffscope import cli, jobs
from tariffscope.schemas import BRONZE_DECLARATIONS
from tariffscope.sources import sqltable
from tariffscope.sources.csv import write_price_csv
from tariffscope.sources.lake import committed_versions, current_version, read_dataset, write_dataset
from tests.conftest import sf_dir


def _tables(spark, *names):
    return [spark.read.parquet(f"{sf_dir('sf0.001')}/{name}.parquet") for name in names]


@pytest.fixture()
def database_table(spark, monkeypatch):
    """A made-up database: reads over JDBC are answered from the declarations, and noted."""
    declarations = _tables(spark, "declarations")[0].select(*BRONZE_DECLARATIONS.fieldNames())
    database = duckdb.connect()
    database.register("declarations", declarations.select("id").toPandas())
    asked = []

    def jdbc(self, url, table, **options):
        asked.append((url, table, options))
        if "NTILE" in table:
            return spark.createDataFrame(database.sql(f"SELECT * FROM {table}").df())
        return declarations

    monkeypatch.setattr(DataFrameReader, "jdbc", jdbc)
    return declarations, asked


def test_refresh_from_a_database(spark, scratch_dir, database_table):
    declarations, asked = database_table
    prices = _tables(spark, "price_listings")[0]
    write_price_csv(prices, f"{scratch_dir}/csv")
    args = ["lake-refresh", "--lake", f"{scratch_dir}/lake", "--table", "declarations", "--prices-csv",
            current_version(spark, f"{scratch_dir}/csv"), "--jdbc-url", "jdbc:made-up", "--jdbc-partitions", "6"]
    for name in ("product_map", "fx_rates"):
        args += [f"--{name.replace('_', '-')}", f"{sf_dir('sf0.001')}/{name}.parquet"]
    assert cli.main(args, spark) == 0
    url, table, options = asked[-1]
    assert (url, table, len(options["predicates"])) == ("jdbc:made-up", "declarations", 6)
    rows = {(r["layer"], r["dataset"]): r["rows"] for r in jobs.lake_inventory(spark, f"{scratch_dir}/lake").collect()}
    for layer, name in (("bronze", "declarations"), ("silver", "declarations"), ("gold", "fct_declarations_valuation")):
        assert rows[layer, name] == declarations.count()
    assert rows["bronze", "prices"] == prices.count()
    fact = spark.table("gold.fct_declarations_valuation")
    assert spark.table("gold.mart_daily_kpis").count() == fact.select("DATE_DEPOT").distinct().count()


@pytest.mark.parametrize("kind", ["gap", "even", "few", "none"])
def test_id_ranges_hold_equally_many_rows(spark, monkeypatch, kind):
    """Ids with a gap of nine tenths of their range, and some missing."""
    numbers = {"gap": [*range(500), *range(5000, 5500)], "even": range(0, 3000, 3), "few": [7, 7], "none": []}[kind]
    source = pd.DataFrame({"id": pd.Series([*numbers, None, None], dtype="Int64")})
    database = duckdb.connect()
    database.register("source", source)
    monkeypatch.setattr(
        DataFrameReader, "jdbc", lambda self, url, table, **options: spark.createDataFrame(
            database.sql(f"SELECT * FROM {table}").df(), "part long, first_id long"
        )
    )
    ranges = sqltable.id_ranges(spark, "jdbc:made-up", "source", "id", 8, {})
    held = np.array([database.sql(f"SELECT count(*) AS n FROM source WHERE {r}").df()["n"][0] for r in ranges])
    assert held.sum() == len(source)
    if len(numbers) > 8:
        assert len(ranges) == 8 and held.max() <= 2 * len(source) / 8


def test_a_table_stays_readable_until_its_next_version_is_complete(spark, scratch_dir, monkeypatch):
    sqltable.ensure_database(spark, "replaced", f"{scratch_dir}/replaced.db")
    put = lambda rows: sqltable.replace_table(rows, "mart", "replaced", f"{scratch_dir}/mart")
    put(spark.range(3))
    statements, run = [], spark.sql
    monkeypatch.setattr(type(spark), "sql", lambda self, text, *args, **more: statements.append(text) or run(text, *args, **more))
    with monkeypatch.context() as stopped:
        stopped.setattr(sqltable, "table_over", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            put(spark.range(4))
    assert spark.table("replaced.mart").count() == 3
    assert put(spark.range(5)).count() == 5
    assert not any("DROP" in s for s in statements)
    assert put(spark.range(2).selectExpr("id", "id AS other")).columns == ["id", "other"]


def test_views_and_file_order(spark, scratch_dir):
    declarations, prices, product_map, fx_rates = _tables(spark, "declarations", "price_listings", "product_map", "fx_rates")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        silver = jobs.write_silver_declarations(declarations, scratch_dir), jobs.write_silver_prices(prices, scratch_dir)
    finally:
        spark.conf.unset(coalesce)
    files = [pq.ParquetFile(f.removeprefix("file://")).metadata for f in silver[0].inputFiles()]
    place = silver[0].columns.index("DATE_DEPOT")
    spans = [g.column(place).statistics for m in files for g in (m.row_group(i) for i in range(m.num_row_groups))]
    touched = [s for s in spans if s.has_min_max and s.min <= date(2026, 3, 31) and s.max >= date(2026, 3, 1)]
    assert len(spans) >= 8 and 1 <= len(touched) <= 2
    jobs.silver_to_gold(*silver, product_map, fx_rates, scratch_dir)
    jobs.gold_marts(spark, scratch_dir)
    assert spark.newSession().table("stg_declarations").count() == declarations.count()


def test_a_copy_that_fails_its_check_never_becomes_current(spark, scratch_dir):
    path = f"{scratch_dir}/copy"
    write_dataset(spark.range(5), path, check=lambda back: None)

    def refuse(back):
        raise RuntimeError(f"{back.count()} rows")

    with pytest.raises(RuntimeError, match="7 rows"):
        write_dataset(spark.range(7), path, check=refuse)
    assert read_dataset(spark, path).count() == 5
    assert len(committed_versions(spark, path)) == 1
