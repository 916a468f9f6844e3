"""Session-level settings: where a job may write and how it cuts lineage.

On a cluster the shared folder comes from ``spark.checkpoint.dir``; the library
never invents a machine-local folder there. Only a local-mode session without
that setting (a laptop or a unit test) gets a fresh temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
LAKE_CONF = "spark.tariffscope.lake.root"
# Storage layout of the lake (dataset versions, keyed datasets, stream state).
# A new layout lives beside older ones instead of reading their state.
LAKE_LAYOUT = "layout-6"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets its own temporary folder; a
    cluster session without it is an error, because a node-local folder would
    not survive the loss of that node.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getConf().get(CHECKPOINT_CONF, "")
    if not path:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
            )
        path = tempfile.mkdtemp(prefix="tariffscope-")
        spark.conf.set(CHECKPOINT_CONF, path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def lake_root(spark: SparkSession, data_dir: str) -> str:
    """Lake root for the datasets derived from one input folder.

    The base is ``spark.tariffscope.lake.root`` when set, else a folder in the
    shared checkpoint folder; under it each input folder gets its own lake,
    named from its path, so reruns over the same inputs replace the same
    datasets and different inputs never mix.
    """
    base = spark.conf.get(LAKE_CONF, None) or f"{shared_dir(spark)}/tariffscope-lake"
    # A URI names the same folder from everywhere; only a plain path depends on the working folder.
    source = data_dir.rstrip("/") if "://" in data_dir else os.path.abspath(data_dir)
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/{LAKE_LAYOUT}/{tag}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (reliable checkpoint).

    Used inside iterative operators so that a lost executor recomputes from the
    last checkpoint rather than from the first iteration.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back, so that the planner knows its size.

    For aggregates to be looked up by large tables: a small one is then sent to
    the executors, where an estimate would have made both sides shuffle.
    """
    path = f"{shared_dir(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
