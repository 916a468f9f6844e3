"""Query functions over the declarations change feed."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tariffscope.config import lake_root
from tariffscope.operators import revisions as rev
from tariffscope.plans import inputs
from tariffscope.jobs import declaration_history as load_history
from tariffscope.jobs import incremental_silver, load_revisions_by_month
from tariffscope.sources import keyed
from tariffscope.sources.lake import dataset_path

log = logging.getLogger("tariffscope")

# Default snapshot moment for declarations_asof_snapshot (UTC).
DEFAULT_SNAPSHOT_AT = "2026-01-01 00:00:00Z"


def declaration_revisions_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into Silver: append new declarations and newer revisions, read the newest."""
    root = lake_root(spark, data_dir)
    silver = incremental_silver(inputs.table(spark, data_dir, "declarations"), dataset_path(root, "silver", "declarations_base"))
    path = dataset_path(root, "silver", "declaration_revisions")
    applied = keyed.merge(inputs.table(spark, data_dir, "declaration_revisions"), path)
    for row in applied.collect():
        log.info("revisions applied: op %s x %d", row["op"], row["applied"])
    return keyed.read_current(silver, path)


def lake_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the change feed month by month and keep the newest versions of Silver declarations."""
    return load_revisions_by_month(
        inputs.table(spark, data_dir, "declarations"),
        inputs.table(spark, data_dir, "declaration_revisions"),
        dataset_path(lake_root(spark, data_dir), "silver", "declarations_by_version"),
    )


def declaration_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit trail of every declaration, extended by the revisions that it lacks."""
    return load_history(
        inputs.table(spark, data_dir, "declarations"),
        inputs.table(spark, data_dir, "declaration_revisions"),
        dataset_path(lake_root(spark, data_dir), "silver", "declaration_history"),
    )


def declarations_asof_snapshot(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_SNAPSHOT_AT) -> DataFrame:
    return rev.declarations_asof_snapshot(
        inputs.declarations(spark, data_dir), inputs.table(spark, data_dir, "declaration_revisions"), as_of
    )


def revision_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return rev.revision_lag_profile(
        inputs.table(spark, data_dir, "declaration_revisions"), inputs.declarations(spark, data_dir)
    )
