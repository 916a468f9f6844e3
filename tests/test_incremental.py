"""Restartable and incremental jobs: streams, incremental loads, merges, lake writes.

Inputs are the real tables cut into several files; a "stop" is modelled by
running a job on the first files only and restarting it after more files
arrive, and a replay by adding a copy of a file already processed.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tariffscope import jobs
from tariffscope.operators import listings
from tariffscope.operators.revisions import declaration_revisions_merge
from tariffscope.operators.silver import silver_declarations, silver_prices
from tariffscope.sources import keyed
from tariffscope.sources.csv import write_price_csv
from tariffscope.sources.lake import committed_versions, read_dataset, write_dataset
from tariffscope.streaming import jobs as streams
from tests.conftest import sf_dir

DATA = sf_dir("sf0.01") if os.environ.get("TEST_DATA_DIR") else None


def _table(spark, name):
    return spark.read.parquet(f"{DATA}/{name}.parquet")


def _split(df, folder, parts, order_col, descending=False):
    """Write ``df`` as ``parts`` files ordered by ``order_col``; return the file paths."""
    ordered = df.withColumn("__part", F.ntile(parts).over(
        Window.orderBy(F.col(order_col).desc() if descending else F.col(order_col))
    ))
    paths = []
    for i in range(1, parts + 1):
        path = f"{folder}/staging/part-{i}"
        ordered.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _release(spark, staged, source_dir, i):
    """Copy the staged part into the stream's input folder as a new file."""
    spark.read.parquet(staged).coalesce(1).write.mode("append").parquet(source_dir)


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def _stream(spark, schema, folder):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_stream_to_silver_restarts_without_loss_or_repeat(spark, scratch_dir):
    decl = _table(spark, "declarations")
    parts = _split(decl, scratch_dir, 3, "id")
    src = f"{scratch_dir}/source"
    _release(spark, parts[0], src, 0)
    streams.declarations_to_silver(_stream(spark, decl.schema, src), f"{scratch_dir}/job")
    for p in parts[1:]:
        _release(spark, p, src, 1)
    streams.declarations_to_silver(_stream(spark, decl.schema, src), f"{scratch_dir}/job")
    out = spark.read.parquet(f"{scratch_dir}/job/sink")
    assert out.count() == decl.count()
    assert _same(out, silver_declarations(decl))


def test_stream_daily_kpis_counts_each_row_once(spark, scratch_dir):
    decl = _table(spark, "declarations")
    fx = _table(spark, "fx_rates")
    parts = _split(decl, scratch_dir, 3, "id", descending=True)
    src = f"{scratch_dir}/source"
    _release(spark, parts[0], src, 0)
    streams.daily_kpis(_stream(spark, decl.schema, src), fx, f"{scratch_dir}/job")
    for p in parts[1:]:
        _release(spark, p, src, 1)
    streams.daily_kpis(_stream(spark, decl.schema, src), fx, f"{scratch_dir}/job")
    got = read_dataset(spark, f"{scratch_dir}/job/result")
    silver = silver_declarations(decl).join(fx.withColumnRenamed("DEVISE", "__d"), F.col("DEVISE") == F.col("__d"), "left")
    expected = silver.groupBy("DATE_DEPOT").agg(
        F.count(F.lit(1)).alias("declarations"),
        F.sum(F.col("VALEUR_INITIALE").cast("double") * F.col("rate")).alias("declared_mad"),
        F.count_if(F.col("VALEUR") > F.col("VALEUR_INITIALE")).alias("revalued_up"),
    )
    g = {r["DATE_DEPOT"]: r for r in got.collect()}
    e = {r["DATE_DEPOT"]: r for r in expected.collect()}
    assert g.keys() == e.keys()
    for k in e:
        assert g[k]["declarations"] == e[k]["declarations"]
        assert g[k]["revalued_up"] == e[k]["revalued_up"]
        if e[k]["declared_mad"] is None:
            assert g[k]["declared_mad"] is None
        else:
            assert g[k]["declared_mad"] == pytest.approx(e[k]["declared_mad"], rel=1e-9)


def test_stream_duplicates_flag_each_row_once(spark, scratch_dir):
    decl = _table(spark, "declarations")
    parts = _split(decl, scratch_dir, 3, "id")
    src = f"{scratch_dir}/source"
    _release(spark, parts[0], src, 0)
    streams.duplicate_declarations(_stream(spark, decl.schema, src), f"{scratch_dir}/job")
    for p in parts[1:]:
        _release(spark, p, src, 1)
    got = streams.duplicate_declarations(_stream(spark, decl.schema, src), f"{scratch_dir}/job")
    silver = silver_declarations(decl)
    keys = [c for c in silver.columns if c != "id"]
    w = Window.partitionBy(*keys)
    expected = silver.select("id", F.min("id").over(w).alias("first_id")).where(F.col("id") != F.col("first_id"))
    assert got.count() == expected.count()
    assert _same(got, expected)


def test_stream_duplicates_in_any_order(spark, scratch_dir):
    """Three equal declarations that arrive as ids 30, 10 and 20."""
    first = _table(spark, "declarations").limit(1)
    src = f"{scratch_dir}/source"
    for arriving in (30, 10, 20):
        first.withColumn("id", F.lit(arriving).cast("bigint")).write.mode("append").parquet(src)
        got = streams.duplicate_declarations(_stream(spark, first.schema, src), f"{scratch_dir}/job")
    assert {(r["id"], r["first_id"]) for r in got.collect()} == {(20, 10), (30, 10)}


def test_stream_revisions_out_of_order_and_replayed(spark, scratch_dir):
    decl = _table(spark, "declarations")
    revs = _table(spark, "declaration_revisions")
    parts = _split(revs, scratch_dir, 3, "extracted_at", descending=True)
    keyed_path = f"{scratch_dir}/silver"
    src = f"{scratch_dir}/source"
    _release(spark, parts[0], src, 0)
    streams.declaration_revisions(_stream(spark, revs.schema, src), keyed_path, f"{scratch_dir}/job")
    for p in parts[1:] + parts[:1]:
        _release(spark, p, src, 1)
    streams.declaration_revisions(_stream(spark, revs.schema, src), keyed_path, f"{scratch_dir}/job")
    got = keyed.read_current(silver_declarations(decl), keyed_path)
    expected = declaration_revisions_merge(silver_declarations(decl), revs)
    assert _same(got, expected)


def test_keyed_merge_is_idempotent_and_order_free(spark, scratch_dir):
    decl = _table(spark, "declarations")
    revs = _table(spark, "declaration_revisions")
    expected = declaration_revisions_merge(silver_declarations(decl), revs)
    late, early = revs.where(F.col("extracted_at") >= "2026-01-01"), revs.where(F.col("extracted_at") < "2026-01-01")
    path = f"{scratch_dir}/keyed"
    silver = silver_declarations(decl)
    keyed.merge(late, path)
    # A merge that stopped before its commit: a batch folder without the commit marker.
    stopped = f"{path}/v-9999999999999-stopped"
    spark.range(3).write.parquet(stopped)
    os.remove(f"{stopped}/_SUCCESS")
    keyed.merge(early, path)
    first = keyed.read_current(silver, path)
    assert _same(first, expected)
    applied = keyed.merge(revs, path).collect()
    assert applied == []
    assert _same(keyed.read_current(silver, path), expected)


def test_arriving_pages_are_dealt_out_over_the_shuffle_partitions(spark, scratch_dir):
    html = '<article class="prd"><a class="core" href="/p"></a></article>'
    fields = {"fetch_seq": 1, "categorie": "TV", "status": 200, "fetched_on": dt.date(2024, 1, 1), "html": html}
    pages = spark.range(3000).select(F.col("id").alias("crawl_id"), *[F.lit(v).alias(k) for k, v in fields.items()])
    pages.write.parquet(f"{scratch_dir}/pages")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 300)
    try:
        streams.pages_to_prices_stream(spark.readStream.schema(pages.schema).parquet(f"{scratch_dir}/pages"), f"{scratch_dir}/job")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    cards = spark.read.parquet(f"{scratch_dir}/job/rows").where("card_pos IS NOT NULL")
    assert cards.count() == 3000
    assert cards.select(F.input_file_name()).distinct().count() > 250


def test_incremental_silver_restart(spark, scratch_dir):
    decl = _table(spark, "declarations")
    path = f"{scratch_dir}/incremental"
    jobs.incremental_silver(decl.where(F.col("id") <= 5000), path)
    # A run stopped before its commit leaves a batch folder without the commit marker.
    stopped = f"{path}/v-9999999999999-stopped"
    decl.limit(10).write.parquet(stopped)
    os.remove(f"{stopped}/_SUCCESS")
    out = jobs.incremental_silver(decl, path)
    again = jobs.incremental_silver(decl, path)
    assert out.count() == decl.count() == again.count()
    assert _same(again, silver_declarations(decl))
    assert len(committed_versions(spark, path)) == 2


def test_failed_write_keeps_previous_version(spark, scratch_dir):
    path = f"{scratch_dir}/ds"
    write_dataset(spark.range(5), path)
    bad = spark.range(5).select(F.when(F.col("id") == 3, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        write_dataset(bad, path)
    assert read_dataset(spark, path).count() == 5
    assert len(committed_versions(spark, path)) == 1


def test_empty_price_csv_is_refused(spark, scratch_dir):
    px = _table(spark, "price_listings")
    path = f"{scratch_dir}/csv"
    write_price_csv(px, path)
    with pytest.raises(ValueError):
        write_price_csv(px.limit(0), path)
    assert len(committed_versions(spark, path)) == 1
