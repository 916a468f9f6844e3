"""Exact duplicates by sorting contents.

Texts are equal when they are equal without their whitespace. The normalised
texts are dealt to partitions by sampled splitters and sorted there with their
ids, so that equal ones become neighbours and are compared in full. Each group
starts with the row to keep: the one with the most characters, then the smallest
id. Every row learns of it where it lies, so that no row moves again.

A text that makes up a large share of all rows would fill one partition. Such
texts are looked up in a sample first and their rows spread over several runs.
Each run sends one row to settle the group, and what is settled, a row for each
such text, goes to all partitions.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tariffscope.config import cut_lineage
from tariffscope.llm.common import WHITESPACE

# A text is spread when it makes up this share of the sampled rows or more,
# which at most 1 / HOT_SHARE texts can.
HOT_SHARE = 0.002
SPREAD = 64
# Texts are sorted by so many first characters, then by a hash, and only then in
# full, so that the splitters, which the driver samples, stay small.
HEAD = 32


def _contents(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.select(
        F.col(doc_id).alias("doc_id"),
        F.char_length(whole).alias("chars"),
        F.regexp_replace(whole, WHITESPACE, "").alias("content"),
    )


def _hot_texts(contents: DataFrame, sample: float) -> list[int]:
    """Hashes of the texts that hold ``HOT_SHARE`` of the sampled rows or more."""
    counts = contents.sample(sample, seed=7).rollup(F.xxhash64("content").alias("hash")).count()
    most = counts.orderBy(F.desc("count")).limit(int(1 / HOT_SHARE) + 1).collect()
    total = max((row["count"] for row in most), default=0)
    return [r["hash"] for r in most if r["hash"] is not None and r["count"] >= max(2, HOT_SHARE * total)]


@contextmanager
def _few_rows_in_memory(session: SparkSession) -> Iterator[None]:
    """Lets groups of more than 64 rows spill. Spark's own limit counts rows as well, 4096 whole texts."""
    setting = "spark.sql.windowExec.buffer.in.memory.threshold"
    before = session.conf.get(setting)
    session.conf.set(setting, "64")
    try:
        yield
    finally:
        session.conf.set(setting, before)


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", sample: float = 0.05) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, content_sha256.

    A NULL text counts as empty. A NULL id comes after all others. Of rows that
    repeat both id and text, one is kept.
    """
    contents = _contents(docs, doc_id, text)
    # The 0 keeps the column from being folded away when no text is hot.
    hot = F.col("hash").isin([0, *_hot_texts(contents, sample)])
    best = F.struct((-F.col("chars")).alias("chars"), F.col("doc_id").isNull().alias("no_id"), F.col("doc_id"))
    equal = Window.partitionBy("head", "hash", "run", "content").orderBy("best")
    group = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sorted_ = (
        contents.select("doc_id", "content", best.alias("best"), F.substring("content", 1, HEAD).alias("head"), F.xxhash64("content").alias("hash"))
        .withColumn("run", F.when(hot, F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD))).otherwise(F.lit(-1)))
        .repartitionByRange("head", "hash", "run")
        .select(
            "doc_id",
            (F.col("run") >= 0).alias("spread"),
            F.sha2("content", 256).alias("content_sha256"),
            F.row_number().over(equal).alias("place"),
            F.first("best").over(group).alias("best"),
            F.count(F.lit(1)).over(group).alias("n"),
        )
    )
    with _few_rows_in_memory(docs.sparkSession):
        placed = cut_lineage(sorted_)
    # At most 1 / HOT_SHARE + 1 rows, as many as there are hot texts.
    firsts = placed.where(F.col("spread") & (F.col("place") == 1))
    settled = firsts.groupBy("content_sha256").agg(F.min("best").alias("first"), F.sum("n").alias("all"))
    first = F.coalesce("first", "best")
    return placed.join(F.broadcast(settled), "content_sha256", "left").select(
        "doc_id",
        first["doc_id"].alias("keep_id"),
        F.coalesce("all", "n").alias("group_size"),
        ((F.col("place") == 1) & (F.col("best") == first)).alias("kept"),
        "content_sha256",
    )
