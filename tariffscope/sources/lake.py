"""Lake datasets with atomic replacement.

A dataset is a folder ``<root>/<layer>/<name>`` holding one sub-folder per
committed write, named ``v-<millis>-<uuid>``. A write goes to a fresh version
folder, and the version only counts once Spark's committer has written its
``_SUCCESS`` marker, so a job stopped half-way never replaces a complete
dataset, and readers always see the newest complete version. Earlier versions
are left in place for rollback; the storage's lifecycle rules prune them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"
# Folders and files that this process has written, the only ones it may remove.
_own: set[str] = set()


def dataset_path(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, jpath = _fs(spark, path)
    fs.create(jpath, True).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file, which appears under its name only once it is complete."""
    fs, jpath = _fs(spark, path)
    _, part = _fs(spark, f"{path}.{uuid.uuid4().hex}")
    out = fs.create(part, False)
    out.write(bytearray(text.encode()))
    out.close()
    if not fs.rename(part, jpath):
        raise FileExistsError(f"{path} cannot be written")
    _own.add(path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return text


def remove_own(spark: SparkSession, paths: list[str]) -> None:
    """Remove those of ``paths`` that this process has written."""
    for path in paths:
        if path in _own:
            fs, jpath = _fs(spark, path)
            fs.delete(jpath, True)
            _own.discard(path)


def list_names(spark: SparkSession, path: str, prefix: str = "") -> list[str]:
    """Names of the entries of a folder starting with ``prefix`` (empty if absent)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.getPath().getName().startswith(prefix))


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def check_reachable(spark: SparkSession, root: str) -> None:
    """Fail before any write when the lake root's file system cannot be used."""
    fs, jpath = _fs(spark, root)
    fs.mkdirs(jpath)
    if not fs.getFileStatus(jpath).isDirectory():
        raise RuntimeError(f"lake root {root} is not a directory")


def committed_versions(spark: SparkSession, path: str) -> list[str]:
    """Complete versions of a dataset, oldest first."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    names = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v-"):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), SUCCESS_MARKER)
            if fs.exists(marker):
                names.append(name)
    return sorted(names)


def current_version(spark: SparkSession, path: str) -> str | None:
    versions = committed_versions(spark, path)
    return f"{path.rstrip('/')}/{versions[-1]}" if versions else None


def _new_version(path: str) -> str:
    return f"{path.rstrip('/')}/v-{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:12]}"


def write_dataset(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    file_format: str = "parquet",
    options: dict[str, str] | None = None,
    check: Callable[[DataFrame], None] | None = None,
) -> str:
    """Write ``df`` as the new current version of the dataset at ``path``.

    Returns the version folder. ``check`` gets the written rows and may raise
    before the version counts. If the write or the check fails, the version
    folder made by this call is removed and the previous version stays current.
    """
    spark = df.sparkSession
    version = _new_version(path)
    writer = df.write.mode("errorifexists").format(file_format).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if check is not None:
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        writer.save(version)
        if check is not None:
            check(spark.read.format(file_format).options(**(options or {})).load(version))
            touch(spark, f"{version}/{SUCCESS_MARKER}")
    except Exception:
        fs, jpath = _fs(spark, version)
        if fs.exists(jpath):
            fs.delete(jpath, True)
        raise
    _own.add(version)
    return version


def read_dataset(
    spark: SparkSession, path: str, file_format: str = "parquet", schema=None, options: dict[str, str] | None = None
) -> DataFrame:
    """The newest complete version of the dataset at ``path``."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no complete version of dataset {path}")
    reader = spark.read.format(file_format).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(version)


def publish(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the dataset's new version and return it read back."""
    version = write_dataset(df, path, partition_by=partition_by)
    return df.sparkSession.read.parquet(version)


def publish_model(spark: SparkSession, model: PipelineModel, path: str) -> str:
    """Save a trained pipeline as the new version at ``path``, which counts once it is complete."""
    version = _new_version(path)
    model.save(version)
    touch(spark, f"{version}/{SUCCESS_MARKER}")
    return version


def read_model(spark: SparkSession, path: str) -> PipelineModel:
    """The newest complete model at ``path``."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no complete version of model {path}")
    return PipelineModel.load(version)


# ------------------------------------------------------------ append-only sets

def append_batch(df: DataFrame, path: str) -> str:
    """Append ``df`` as one more committed batch of the dataset at ``path``.

    Each batch is its own folder; only batches with Spark's ``_SUCCESS`` marker
    are part of the dataset, so a stopped append leaves nothing visible and
    can simply be run again.
    """
    return write_dataset(df, path)


def read_batches(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """Union of all committed batches at ``path`` (None when there is none)."""
    versions = committed_versions(spark, path)
    if not versions:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*[f"{path.rstrip('/')}/{v}" for v in versions])
