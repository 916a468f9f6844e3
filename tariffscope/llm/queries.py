"""The operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffscope.llm import backoff, contamination, credentials, exact, language, mixing, pieces, sharding, simhash, urls, vectors
from tariffscope.llm.common import in_fold
from tariffscope.sources.tables import read_table

SHARDS = 16
# Shares of the training mixture's tokens. Any very large source gets the share
# of an ordinary one; other languages than English are raised.
MIXTURE = {
    "source": 0.05,
    "lang": {"en": 0.58, "de": 0.16, "fr": 0.16, "es": 0.10},
    "form": {"prose": 0.92, "symbols": 0.035, "table": 0.035},
}

SITE_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select(*columns)


def _hex(bits: Column) -> Column:
    return F.lpad(F.lower(F.hex(bits)), 16, "0")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of two thirds of them."""
    docs = _documents(spark, data_dir, "doc_id", "text", "lang")
    held_out = in_fold("doc_id", 3, 1)
    profiles = language.language_profiles(docs.where(~held_out))
    return language.identify_language(docs.select("doc_id", "text"), profiles).select(
        "doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score"
    )


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents a training mixture takes, and with what probability."""
    docs = _documents(spark, data_dir, "doc_id", "text", "source", "lang").withColumn("form", mixing.text_form())
    mixed = mixing.mix_sources(docs, MIXTURE)
    return mixed.select("doc_id", "source", "lang", "form", "mix.tokens", "mix.probability", "mix.sampled")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's piece ids and of the text decoded from them."""
    docs = _documents(spark, data_dir, "doc_id", "text")
    return pieces.encode_pieces(docs, piece_model()).select(
        "doc_id",
        (F.octet_length("pieces.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("pieces.ids", 256).alias("ids_sha256"),
        F.sha2("pieces.decoded", 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, with equal row counts in all shards."""
    placed = sharding.assign_shards(_documents(spark, data_dir, "doc_id", "text"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and group of near duplicates."""
    groups = simhash.near_duplicates(_documents(spark, data_dir, "doc_id", "text"))
    return groups.select("doc_id", _hex(F.col("fingerprint")).alias("fingerprint"), "component_id")


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of equal texts and whether it is the one kept."""
    groups = exact.exact_duplicates(_documents(spark, data_dir, "doc_id", "text"))
    return groups.withColumnRenamed("content_sha256", "text_sha256")


def document_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of the secrets in every document.

    ``credentials`` holds, for each of ``spans``, where its credential starts.
    """
    found = credentials.find_credentials(_documents(spark, data_dir, "doc_id", "text"))
    strong = F.filter("spans", lambda s: ~s["weak"])
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(listed(strong), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        F.array_join("spans.credential", ",", "").alias("credentials"),
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every page's URL is allowed or blocked, and by which site rule."""
    return urls.judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), SITE_RULES)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability, learned from six sevenths of them."""
    docs = _documents(spark, data_dir, "doc_id", "text")
    held_out = in_fold("doc_id", 7, 2)
    scored = backoff.score_texts(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the highest inner products."""
    return vectors.top_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which benchmark items every document repeats, and how many of its words lie in such passages."""
    shards = contamination.suffix_shards(_documents(spark, data_dir, "doc_id", "text"))
    found = contamination.benchmark_passages(shards, read_table(spark, data_dir, "benchmark"))
    hit = F.aggregate("passages", F.lit(0).cast("long"), lambda sum_, p: sum_ + p["end"] - p["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("items") > 0).alias("contaminated"),
    )
