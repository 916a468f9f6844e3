"""Checks that a copy holds the rows that were read."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tariffscope.sources.digests import SourceDigest, differing_range
from tariffscope.sources.lake import committed_versions, write_dataset


def _table(spark, n=10_000):
    name = F.when(F.col("id") % 7 > 0, F.concat(F.lit("name "), "id"))
    return spark.range(n).select("id", name.alias("name"), F.lit(None).cast("string").alias("other"), (F.col("id") / 3).alias("value"))


def test_an_equal_copy_in_another_order(spark, scratch_dir):
    source = _table(spark)
    read = SourceDigest(source, "id")
    write_dataset(read.observed.repartition(3), f"{scratch_dir}/copy", check=read.check)
    assert read.rows == 10_000
    assert len(committed_versions(spark, f"{scratch_dir}/copy")) == 1


@pytest.mark.parametrize(
    "change",
    [
        {"value": "IF(id = 4321, 0.5, value)"},
        {"name": "IF(id = 4321, NULL, name)"},
        # The value moves to the next column, which is NULL.
        {"name": "IF(id <> 4321, name, NULL)", "other": "IF(id = 4321, name, NULL)"},
    ],
)
def test_one_changed_value_fails_and_is_located(spark, scratch_dir, change):
    source = _table(spark)
    read = SourceDigest(source, "id")
    read.observed.write.parquet(f"{scratch_dir}/rows")
    with pytest.raises(RuntimeError, match="between id 4321 and 4321"):
        read.check(spark.read.parquet(f"{scratch_dir}/rows").withColumns({name: F.expr(new) for name, new in change.items()}))


def test_missing_rows_are_located(spark):
    source = _table(spark)
    assert differing_range(source, source.where("id NOT IN (500, 501)"), "id", 10) == (500, 501)
    low, high = differing_range(source, source.where("id NOT BETWEEN 2000 AND 6999"), "id", 10)
    assert low <= 2000 and 6999 <= high
    without_key = source.withColumn("id", F.when(F.col("id") > 3, F.col("id")))
    assert differing_range(without_key, without_key.withColumn("value", F.when(F.col("id") > 3, F.col("value"))), "id") is None
    assert differing_range(source.limit(0), source.limit(0), "id") is None


def test_columns_must_match(spark):
    read = SourceDigest(_table(spark, 5))
    with pytest.raises(RuntimeError, match="columns"):
        read.check(_table(spark, 5).drop("other"))
