"""Versions of a dataset that is updated by key: bounded files, and readers that can finish."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tariffscope.jobs import load_revisions_by_month
from tariffscope.operators.revisions import declaration_revisions_merge, declarations_asof_snapshot
from tariffscope.operators.silver import silver_declarations
from tariffscope.sources import keyed, lake
from tests.conftest import sf_dir


@pytest.fixture(scope="module")
def tables(spark):
    read = lambda name: spark.read.parquet(f"{sf_dir('sf0.001')}/{name}.parquet")
    return read("declarations"), read("declaration_revisions")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_many_merges_leave_few_folders(spark, scratch_dir, tables, monkeypatch):
    monkeypatch.setattr(keyed, "MOST_BATCHES", 4)
    path, (declarations, revisions) = f"{scratch_dir}/changes", tables
    silver = silver_declarations(declarations)
    reader, most = None, 0
    for part in range(14):
        keyed.merge(revisions.where(F.pmod(F.xxhash64("id", "extracted_at"), F.lit(14)) == part), path)
        if part == 11:
            reader, expected = keyed.read_current(silver, path), _rows(keyed.read_current(silver, path))
        if part > 11:
            keyed.clean_up(spark, path, keep=1)
        elif part > 3:
            keyed.clean_up(spark, path)
        most = max(most, len(lake.committed_versions(spark, path)))
        if part == 12:
            # Its version is forgotten, but its files are there until the next clean-up.
            assert len(keyed.version_numbers(spark, path)) == 1
            assert _rows(reader) == expected
    assert most <= 10
    assert _rows(keyed.read_current(silver, path)) == _rows(declaration_revisions_merge(silver, revisions))
    assert len(lake.committed_versions(spark, path)) <= 5


def test_a_clean_up_removes_only_own_files(spark, scratch_dir, tables, monkeypatch):
    path, (_, revisions) = f"{scratch_dir}/changes", tables
    for part in range(3):
        keyed.merge(revisions.limit(5 * (part + 1)), path)
    folders = lake.committed_versions(spark, path)
    # As if another process had written them.
    monkeypatch.setattr(lake, "_own", set())
    for _ in range(2):
        keyed.clean_up(spark, path, keep=1)
    assert lake.committed_versions(spark, path) == folders
    assert len(keyed.version_numbers(spark, path)) == 3


def test_monthly_versions(spark, scratch_dir, tables):
    declarations, revisions = tables
    revisions = revisions.where("extracted_at >= '2026-09-01'")
    path = f"{scratch_dir}/versions"
    found = load_revisions_by_month(declarations, revisions, path).collect()
    months = sorted(r[0] for r in revisions.select(F.date_format("extracted_at", "yyyy-MM")).distinct().collect())
    assert [(r["version"], r["month"]) for r in found] == list(enumerate([None, *months]))[-3:]
    silver = silver_declarations(declarations)
    for row in found:
        last = f"{row['month']}-31 23:59:59.999999Z" if row["month"][5:] in ("01", "10", "12", "03") else None
        if last:
            state = declarations_asof_snapshot(silver, revisions, last)
            assert (row["rows"], row["assessed_total"]) == tuple(state.agg(F.count("*"), F.sum("VALEUR")).first())
    files = lambda: sum(len(names) for _, _, names in os.walk(path))
    before = files()
    assert load_revisions_by_month(declarations, revisions, path).collect() == found
    assert files() == before


def test_without_revisions_there_is_one_version(spark, scratch_dir, tables):
    declarations, revisions = tables
    found = load_revisions_by_month(declarations, revisions.limit(0), f"{scratch_dir}/versions").collect()
    assert [(r["version"], r["month"], r["rows"]) for r in found] == [(0, None, declarations.count())]
