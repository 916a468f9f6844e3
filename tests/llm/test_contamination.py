"""Benchmark passages in documents against a plain search for every window."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tariffscope.llm import contamination, queries

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _plain(docs, items, window):
    windows = {}
    for name, text in items:
        words = _words(text)
        size = min(window, len(words))
        for at in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[at : at + size]), set()).add("" if name is None else str(name))
    sizes = {len(w) for w in windows}
    for doc_id, text in docs:
        words, hit, found = _words(text), set(), set()
        for size in sizes:
            for at in range(len(words) - size + 1):
                if names := windows.get(tuple(words[at : at + size])):
                    found |= names
                    hit.update(range(at, at + size))
        yield doc_id, len(words), len(hit), sorted(found)


def _order(row):
    return row[0] is None, row[0] or 0, row[1:]


@pytest.mark.parametrize("size", [1, 2, 40, 700])
def test_suffixes_are_sorted(size):
    for letters in (1, 2, 30):
        tokens = np.random.default_rng(size).integers(1, letters + 1, size)
        assert contamination.suffix_array(tokens).tolist() == sorted(range(size), key=lambda at: tokens[at:].tolist())


@pytest.mark.parametrize("limits", [{}, {"shard_words": 50, "block_bytes": 200}])
def test_passages_match_a_plain_search(spark, documents, odd_rows, limits):
    draw = np.random.default_rng(6)
    text = lambda n: " ".join(f"w{x}" for x in draw.integers(0, 4, n))
    items = [(i, text(n)) for i, n in enumerate([0, 1, 3, 5, 8, 12, 30])]
    items += [(3, "The CAT, sat on the mat"), (None, "12345"), (8, None), (9, "..."), (10, "été"), (11, "word " * 40)]
    docs = [*odd_rows, *[(100 + i, text(n)) for i, n in enumerate(draw.integers(0, 60, 40))]]
    docs.append((200, f"intro {items[6][1].upper()}! end"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    shards = contamination.suffix_shards(documents(docs), **{k: v for k, v in limits.items() if k == "shard_words"})
    found = contamination.benchmark_passages(
        shards, benchmark, 6, **{k: v for k, v in limits.items() if k == "block_bytes"}
    ).collect()
    counted = [(r["doc_id"], r["n_words"], sum(p["end"] - p["start"] for p in r["passages"]), r["items"]) for r in found]
    assert sorted(counted, key=_order) == sorted(_plain(docs, items, 6), key=_order)


def test_passages_are_word_ranges(spark, documents):
    items = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    found = contamination.benchmark_passages(
        contamination.suffix_shards(documents([(1, "zero one two three, four; ONE TWO THREE")])), items
    ).first()
    assert [tuple(p) for p in found["passages"]] == [(1, 4), (5, 8)]


def test_affected_documents_are_removed(spark, documents, odd_rows):
    items = spark.createDataFrame([(1, "cat sat on the mat")], "item_id long, text string")
    docs = documents(odd_rows)
    kept = contamination.remove_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert kept.count() == sum("cat sat" not in " ".join(_words(text)) for _, text in odd_rows)
    assert contamination.remove_contaminated(docs, items.limit(0)).count() == len(odd_rows)
    assert contamination.remove_contaminated(docs.limit(0), items).count() == 0


def test_query_digests(spark, tmp_path):
    docs = [(1, "a b c d e f g h i j k"), (2, None), (3, "x y")]
    items = [(10, "b c d e f g h i j k"), (9, "a b c d e f g h i j"), (5, "y z")]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = queries.document_contamination(spark, str(tmp_path)).orderBy(F.col("doc_id")).collect()
    digest = lambda names: hashlib.sha256(names.encode()).hexdigest()
    assert [tuple(r) for r in found] == [(1, 11, 11, 2, digest("10,9"), True), (2, 0, 0, 0, digest(""), False), (3, 2, 0, 0, digest(""), False)]
