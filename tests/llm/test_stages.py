"""The stages from raw documents to pieces, each on its own input and all in a row."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import sf_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def test_stages_keep_columns_and_take_odd_rows(spark, documents, odd_rows):
    docs = documents([*odd_rows, (30, "a dog ran over the hill"), (31, "a dog ran over the  hill")]).select(COLUMNS)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == COLUMNS
        assert stage(spark, docs.limit(0), "").count() == 0
        assert kept.count() <= docs.count()
    copies = dict(corpus_pipeline.STAGES)["exact copies"](spark, docs, "")
    assert copies.where("text LIKE 'the%cat%'").count() == 1
    assert copies.where("text LIKE 'a dog%'").collect()[0]["doc_id"] == 31


# Names that the operators give to columns of their own.
CLASHING = ["language", "mix", "form", "content_sha256", "kept_id", "keep_id", "fingerprint", "document", "key", "stays", "pieces"]


def test_every_column_comes_back_unchanged(spark, documents, odd_rows):
    docs = documents([*odd_rows, (30, "a dog ran over the hill")]).select(*COLUMNS, *[F.lit(c).alias(c) for c in CLASHING])
    docs = docs.withColumn("mark", F.xxhash64("doc_id", "text"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns and kept.count() > 0
        assert all([r[c] for c in CLASHING] == CLASHING for r in kept.collect())
        assert kept.where("mark <> xxhash64(doc_id, text)").count() == 0
    assert corpus_pipeline.encode(spark, docs, "").count() == docs.count()


def test_encoding_of_odd_rows(spark, documents, odd_rows):
    encoded = corpus_pipeline.encode(spark, documents(odd_rows), "").collect()
    assert len(encoded) == len(odd_rows)
    assert all(r["n_tokens"] == 2 for r in encoded if r["doc_id"] in (1, 2))
    assert corpus_pipeline.encode(spark, documents([]), "").count() == 0


def test_near_copies_where_ids_repeat(spark, documents):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(1, text), (2, f"{text} more"), (2, "a text of its own, whatever its id"), (1, f"{text} else"), (3, "alone"), (3, "alone")]
    kept = corpus_pipeline.drop_near_copies(spark, documents(rows), "").collect()
    assert sorted(r["text"] for r in kept if not r["text"].startswith("word0")) == ["a text of its own, whatever its id", "alone"]
    assert [r["doc_id"] for r in kept if r["text"].startswith("word0")] == [1]


def test_missing_language_labels_are_filled(spark, documents):
    rows = [(1, "the cat and the dog", "en", "web"), (2, "der Hund und die Katze", "de", "web"), (3, "und der Hund", None, "web")]
    kept = corpus_pipeline.identify(spark, documents(rows).select(COLUMNS), "")
    assert {r["doc_id"]: r["lang"] for r in kept.collect()} == {1: "en", 2: "de", 3: "de"}


def test_whole_run(spark):
    docs = spark.read.parquet(f"{sf_dir('sf0.001')}/documents.parquet")
    encoded = corpus_pipeline.run(spark, sf_dir("sf0.001"))
    assert 0 < encoded.count() < docs.count()
    assert encoded.where("n_tokens * 4 <> octet_length(piece_ids)").count() == 0
