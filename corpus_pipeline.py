"""From raw documents to encoded training text, in five stages.

Each stage takes the documents that its predecessor kept and is written before
the next one reads it. All but the last return the documents' columns unchanged,
whatever their names.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffscope.config import shared_dir
from tariffscope.llm import exact, language, mixing, pieces, queries, simhash
from tariffscope.llm.common import WHITESPACE
from tariffscope.sources.tables import read_table


def _aside(docs: DataFrame, *columns: str) -> DataFrame:
    """The named columns, and the whole documents as one column, out of the way of any new names."""
    return docs.select(F.struct(*docs.columns).alias("document"), *columns)


def identify(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the languages that the corpus labels; those without any go.

    Documents without a label get the language found. NULL and empty texts have
    no language and go.
    """
    judged = language.identify_language(_aside(docs, "text", "lang"), language.language_profiles(docs))
    known = judged.where((F.col("language.lang") != language.UNDETERMINED) & (F.col("language.score") > 0))
    labelled = F.col("document").withField("lang", F.coalesce("lang", "language.lang"))
    return known.select(labelled.alias("document")).select("document.*")


def _one_of_each(docs: DataFrame, key: Column, judged: DataFrame, best: Column) -> DataFrame:
    """``docs`` without those whose key ``judged`` (key, stays) doesn't keep.

    Of rows that share a key that stays, the one with the smallest ``best`` is
    left. Only keys to drop or to thin out are joined, which are few.
    """
    keys = judged.groupBy("key").agg(F.max("stays").alias("stays"), F.count(F.lit(1)).alias("n"))
    keys = keys.where(~F.col("stays") | (F.col("n") > 1)).select(F.col("key").alias("met"), "stays")
    own = _aside(docs).withColumn("key", key)
    others = own.join(keys, F.col("key") == F.col("met"), "left_anti").select("document")
    repeated = own.join(keys.where("stays"), F.col("key") == F.col("met"), "left_semi")
    first = repeated.groupBy("key").agg(F.min_by("document", best).alias("document")).select("document")
    return others.union(first).select("document.*")


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts, also where rows repeat an id. NULL and empty texts are equal."""
    identity = lambda doc_id, digest: F.struct(doc_id.isNull().alias("no_id"), F.coalesce(doc_id, F.lit(0)).alias("id"), digest.alias("digest"))
    groups = exact.exact_duplicates(docs)
    judged = groups.select(identity(F.col("doc_id"), F.col("content_sha256")).alias("key"), F.col("kept").alias("stays"))
    content = F.regexp_replace(F.coalesce("document.text", F.lit("")), WHITESPACE, "")
    longest = -F.char_length("document.text")
    return _one_of_each(docs, identity(F.col("document.doc_id"), F.sha2(content, 256)), judged, longest)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id; rows without an id come last.

    Texts without words form a group of their own.
    """
    identity = lambda doc_id, text: F.struct(
        doc_id.isNull().alias("no_id"), F.coalesce(doc_id, F.lit(0)).alias("id"), F.xxhash64(F.coalesce(text, F.lit(""))).alias("text")
    )
    groups = simhash.near_duplicates(docs.select(identity(F.col("doc_id"), F.col("text")).alias("doc_id"), "text"))
    judged = groups.select(F.col("doc_id").alias("key"), (F.col("doc_id") == F.col("component_id")).alias("stays"))
    return _one_of_each(docs, identity(F.col("document.doc_id"), F.col("document.text")), judged, F.lit(0))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents sampled so that their tokens meet the mixture's shares.

    NULL and empty texts have no tokens and follow their kind's probability; rows
    that repeat an id are taken or left together.
    """
    formed = _aside(docs, "doc_id", "text", "source", "lang").withColumn("form", mixing.text_form())
    return mixing.mix_sources(formed, queries.MIXTURE).where("mix.sampled").select("document.*")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's piece ids, packed as little-endian unsigned 32-bit integers.

    NULL and empty texts have only the begin and end ids; repeated rows are
    encoded each.
    """
    return pieces.encode_pieces(docs.select("doc_id", "source", "lang", "text"), queries.piece_model()).select(
        "doc_id",
        "source",
        "lang",
        F.col("pieces.ids").alias("piece_ids"),
        (F.octet_length("pieces.ids") / 4).cast("long").alias("n_tokens"),
    )


STAGES = [
    ("language", identify),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("mixture", mix),
    ("pieces", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '-')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
