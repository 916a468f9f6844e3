"""Datasets that are updated by key, in versions that share their files.

An update appends a batch of changes and then a version, which lists the
batches that it consists of. Nothing that was stored before is rewritten, and a
run that stops halfway leaves the version before it. Readers take the newest
change of each key. Once a version lists many batches, they are merged into
one, so that neither files nor reading grow with the number of updates.

``clean_up`` forgets old versions. It removes files that no version lists, and
those of the versions that it forgets only next time, so that whoever was
reading them can finish. It removes only what the same run has made; older
files are left to the storage's own rules. One writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffscope.operators.revisions import REVISION_KEY, apply_revisions, revision_winners
from tariffscope.schemas import DECLARATION_BUSINESS_COLUMNS
from tariffscope.sources.lake import (
    append_batch,
    committed_versions,
    list_names,
    read_text,
    remove_own,
    write_text,
)

# A version lists at most so many batches before they are merged.
MOST_BATCHES = 8
KEPT_VERSIONS = 3


def _number(name: str) -> int:
    return int(name.removesuffix(".json"))


def version_numbers(spark: SparkSession, path: str) -> list[int]:
    return [_number(name) for name in list_names(spark, f"{path}/versions") if name.endswith(".json")]


def read_version(spark: SparkSession, path: str, version: int | None = None) -> dict:
    """The ``batches`` and the ``label`` of a version, by default the newest."""
    if version is None:
        numbers = version_numbers(spark, path)
        if not numbers:
            return {"batches": [], "label": None}
        version = numbers[-1]
    return json.loads(read_text(spark, f"{path}/versions/{version:08d}.json"))


def add_version(spark: SparkSession, path: str, batches: list[str], label: str | None = None) -> int:
    numbers = version_numbers(spark, path)
    number = numbers[-1] + 1 if numbers else 0
    write_text(spark, f"{path}/versions/{number:08d}.json", json.dumps({"batches": batches, "label": label}))
    return number


def _rows(spark: SparkSession, path: str, batches: list[str]) -> DataFrame | None:
    return spark.read.parquet(*[f"{path}/{b}" for b in batches]) if batches else None


def _append(rows: DataFrame, path: str, newest: Callable[[DataFrame], DataFrame], label: str | None = None) -> str:
    """Store ``rows`` as a batch of a new version, merging the batches when they are many; return its folder."""
    spark = rows.sparkSession
    folder = append_batch(rows, path)
    batches = [*read_version(spark, path)["batches"], folder.rsplit("/", 1)[1]]
    if len(batches) > MOST_BATCHES:
        batches = [append_batch(newest(_rows(spark, path, batches)), path).rsplit("/", 1)[1]]
    add_version(spark, path, batches, label)
    return folder


def clean_up(spark: SparkSession, path: str, keep: int = KEPT_VERSIONS) -> None:
    """Forget all but the newest ``keep`` versions. A clean-up that stopped halfway can be run again."""
    numbers = version_numbers(spark, path)
    listed = {batch for number in numbers for batch in read_version(spark, path, number)["batches"]}
    remove_own(spark, [f"{path}/{b}" for b in committed_versions(spark, path) if b not in listed])
    remove_own(spark, [f"{path}/versions/{number:08d}.json" for number in numbers[:-keep]])


def _newest_revisions(stored: DataFrame, keys: tuple[str, ...] = ("id",)) -> DataFrame:
    return stored.groupBy(*keys).agg(F.max(REVISION_KEY).alias(REVISION_KEY))


def merge(revisions: DataFrame, path: str, label: str | None = None, keys: tuple[str, ...] = ("id",)) -> DataFrame:
    """Append the revisions that win over the stored ones of their ids, or other ``keys``; return their number per op."""
    spark = revisions.sparkSession
    winners = revision_winners(revisions, keys=keys).select(*keys, REVISION_KEY)
    stored = _rows(spark, path, read_version(spark, path)["batches"])
    if stored is not None:
        before = _newest_revisions(stored, keys).withColumnRenamed(REVISION_KEY, "__before")
        newer = F.col("__before").isNull() | (F.col(REVISION_KEY) > F.col("__before"))
        winners = winners.join(before, list(keys), "left").where(newer).select(*keys, REVISION_KEY)
    applied = spark.read.schema(winners.schema).parquet(_append(winners, path, lambda rows: _newest_revisions(rows, keys), label))
    return applied.groupBy(F.col(f"{REVISION_KEY}.op").alias("op")).agg(F.count(F.lit(1)).alias("applied"))


def read_revisions(spark: SparkSession, path: str, keys: tuple[str, ...] = ("id",)) -> DataFrame:
    """The stored revisions that count, one for each id or other ``keys``, with typed columns."""
    newest = _newest_revisions(_rows(spark, path, read_version(spark, path)["batches"]), keys)
    return newest.select(*keys, *[F.col(f"{REVISION_KEY}.{c}").alias(c) for c in (*DECLARATION_BUSINESS_COLUMNS, "op")])


def read_current(silver: DataFrame, path: str, version: int | None = None) -> DataFrame:
    """Silver declarations with the revisions of a version at ``path`` applied, by default the newest."""
    stored = _rows(silver.sparkSession, path, read_version(silver.sparkSession, path, version)["batches"])
    if stored is None:
        return silver
    columns = [F.col(f"{REVISION_KEY}.{c}").alias(c) for c in (*DECLARATION_BUSINESS_COLUMNS, "op")]
    return apply_revisions(silver, _newest_revisions(stored).select("id", *columns))


def _newest_state(stored: DataFrame, key: str) -> DataFrame:
    columns = [c for c in stored.columns if c not in ("batch_id", key)]
    newest = stored.groupBy(key).agg(F.max(F.struct("batch_id", *columns)).alias("__state"))
    return newest.select(*[F.col(c) if c == key else F.col(f"__state.{c}").alias(c) for c in stored.columns])


def append_state(rows: DataFrame, path: str, batch_id: int, key: str) -> None:
    """Append rows that each hold the complete state of their key as of a micro-batch."""
    numbered = rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    _append(numbered, path, lambda stored: _newest_state(stored, key))


def read_state(spark: SparkSession, path: str, key: str) -> DataFrame:
    """The newest state of each key. A replayed micro-batch holds the same rows again."""
    return _newest_state(_rows(spark, path, read_version(spark, path)["batches"]), key).drop("batch_id")
