"""Spelling variants against a plain comparison of all words."""

from __future__ import annotations

import numpy as np
import pytest

from tariffscope.llm import spelling


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _plain(counts, ratio):
    forms, near = {}, {}
    for word, n in counts.items():
        others = [w for w in counts if _near(word, w)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        near[word] = len(others)
        forms[word] = best if best is not None and counts[best] >= ratio * n else None
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        yield word, forms[word], root, n, near[word], counts.get(forms[word])


@pytest.mark.parametrize("cell_words", [4096, 2])
def test_variants_match_a_plain_comparison(spark, cell_words):
    draw = np.random.default_rng(3)
    words = {"".join(draw.choice(list("aabé"), draw.integers(1, 9))) for _ in range(250)} | {"éa" * 30, "éa" * 30 + "b", "z"}
    counts = {w: int(n) for w, n in zip(sorted(words), draw.geometric(0.02, len(words)))}
    frame = spark.createDataFrame(list(counts.items()), "word string, n long").selectExpr("*", "1 AS whole", "'x' AS cell")
    found = spelling.spelling_variants(frame, 2, cell_words).collect()
    assert sorted(map(tuple, found), key=lambda r: r[0]) == sorted(_plain(counts, 2), key=lambda r: r[0])
    assert spelling.spelling_variants(frame.limit(0)).count() == 0


def test_words_of_odd_texts(documents, odd_rows):
    rows = [*odd_rows, (50, "Straße STRASSE ÉTÉété naïveté x"), (51, "abcdefÀ-abcdef_ABCDEF")]
    found = spelling.word_occurrences(documents(rows)).where("doc_id >= 50").collect()
    # Only A-Z are lower-cased.
    assert [r["word"] for r in found] == ["straße", "strasse", "ÉtÉété", "naïveté", "abcdefÀ", "abcdef", "abcdef"]
    counts = spelling.count_words(spelling.word_occurrences(documents(rows), 4), 4, 60_000)
    assert [tuple(r) for r in counts.collect()] == [("word", 60_000)]
