"""Spelling variants: words that one letter tells apart, grouped under the usual form.

Two words are near if they differ by exactly one inserted, deleted or replaced
character. Such words have the same beginning and end around the place of the
difference. So every word goes to a few cells, each for a range of places and
one beginning and end; a pair of near words meets in exactly one cell. Cells
with many words are halved, down to a single place, where the alphabet bounds
them.

In a cell a bitset over its words stands for every position and letter. A word
is compared with all others at once: going through its letters, the recurrences
keep the set of words without a difference so far and, by how far their letters
have shifted, the sets of words with one.

Defined results: a word's form is its near word with the largest count, the
first in code-point order among equals, if that count is at least ``ratio``
times its own. Forms have larger counts than their words, so that following
them ends at a root. NULL texts have no words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffscope.config import cut_lineage

LETTERS = r"[A-Za-zÀ-ÿ]"
MIN_LENGTH = 6
MIN_COUNT = 5
RATIO = 5
# Cells with more words are halved.
CELL_WORDS = 4096
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_occurrences(docs: DataFrame, min_length: int = MIN_LENGTH, text: str = "text") -> DataFrame:
    """``docs`` without its text and with ``word``, once for each run of at least ``min_length`` letters, A-Z in lower case."""
    runs = F.regexp_extract_all(F.translate(F.col(text), _UPPER, _LOWER), F.lit(f"{LETTERS}{{{min_length},}}"), F.lit(0))
    return docs.select(*[F.col(c) for c in docs.columns if c not in (text, "word")], F.explode(runs).alias("word"))


def count_words(occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) for the words that are long and frequent enough."""
    long_enough = occurrences.where(F.char_length("word") >= min_length)
    return long_enough.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def _halves(cells: DataFrame) -> DataFrame:
    """Every range of places cut into two, with the beginning and end that near words share there."""
    middle = F.floor((F.col("first") + F.col("last") + 1) / 2).cast("int")
    ranges = F.array(
        F.struct(F.col("first").alias("first"), middle.alias("last")), F.struct(middle.alias("first"), F.col("last").alias("last"))
    )
    cut = cells.withColumn("range", F.explode(ranges)).select("word", "n", "whole", "range.first", "range.last")
    return cut.where("first < last").withColumn(
        "cell", F.expr("concat_ws(' ', whole, first, last, left(word, first), right(word, whole - last))")
    )


def _cells(words: DataFrame, most: int) -> DataFrame:
    """The cells that each word is in. ``whole`` is the longer length of a pair, here the word's own or one more."""
    level = words.withColumn("whole", F.explode(F.expr("array(char_length(word), char_length(word) + 1)")))
    level = _halves(level.withColumns({"first": F.lit(0), "last": F.col("whole")}))
    done = None
    while True:
        sizes = level.where("last - first > 1").groupBy("cell").count()
        crowded = cut_lineage(sizes.where(F.col("count") > most).select("cell"))
        if crowded.isEmpty():
            return level if done is None else done.unionByName(level)
        small = level.join(crowded, "cell", "left_anti")
        done = small if done is None else done.unionByName(small)
        level = _halves(level.join(crowded, "cell", "left_semi"))


def near_in_cell(words: list[tuple[str, int]], whole: int, first: int, last: int) -> Iterator[tuple[str, int, str, int]]:
    """(word, number of near words, the most frequent one, its count) for the words that have any in this cell."""
    words = sorted(words, key=lambda w: (-w[1], w[0]))  # so the lowest bit of a set is its best word
    # What lies between the shared beginning and end.
    inner = [word[first : len(word) - whole + last] for word, _ in words]
    letters: defaultdict[tuple[int, str], int] = defaultdict(int)
    places: defaultdict[tuple[bool, str], int] = defaultdict(int)
    longer_words = 0
    for at, ((word, _), text) in enumerate(zip(words, inner)):
        is_long = len(word) == whole
        longer_words |= is_long << at
        places[is_long, word[first:last]] |= 1 << at
        for place, letter in enumerate(text):
            letters[place, letter] |= 1 << at
    letters.default_factory = places.default_factory = None
    every = (1 << len(words)) - 1
    for (word, _), text in zip(words, inner):
        is_long = len(word) == whole
        equal, replaced, added, dropped = every, 0, 0, 0
        for place, letter in enumerate(text):
            here = letters[place, letter]
            replaced = replaced & here | equal & ~here
            added = (added | equal) & letters.get((place + 1, letter), 0)
            dropped = dropped & letters.get((place - 1, letter), 0) | equal
            equal &= here
        near = replaced & longer_words | dropped & ~longer_words if is_long else (added | equal) & longer_words
        # Words of two lengths that are equal at all these places differ further on, in another cell.
        near &= ~places.get((not is_long, word[first:last]), 0)
        if near:
            best = words[(near & -near).bit_length() - 1]
            yield word, near.bit_count(), *best


def _near(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["word", "n_near", "near", "near_n"]
    rows = (row for frame in frames for row in zip(*(frame[c].tolist() for c in ("cell", "whole", "first", "last", "word", "n"))))
    found = []
    for (_, whole, first, last), cell in groupby(rows, key=lambda row: row[:4]):
        words = [row[4:] for row in cell]
        if len(words) > 1:
            found += near_in_cell(words, whole, first, last)
        if len(found) > CELL_WORDS:
            yield pd.DataFrame(found, columns=columns)
            found = []
    yield pd.DataFrame(found, columns=columns)


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for every word with a form. Each round doubles the steps taken."""
    roots = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("at"), F.col("root").alias("ahead"))
        moved = cut_lineage(roots.join(ahead, F.col("root") == F.col("at"), "left").select("word", "root", "ahead"))
        roots = moved.select("word", F.coalesce("ahead", "root").alias("root"))
        if moved.where("ahead IS NOT NULL").isEmpty():
            return roots


def spelling_variants(words: DataFrame, ratio: int = RATIO, cell_words: int = CELL_WORDS) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every row of ``words`` (word, n), which holds each word once."""
    words = cut_lineage(words.select("word", "n"))
    cells = _cells(words, cell_words).repartition("cell").sortWithinPartitions("cell")
    near = cells.mapInPandas(_near, "word string, n_near long, near string, near_n long").groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")
    )
    usual = -F.col("best.n") >= ratio * F.col("n")
    judged = cut_lineage(
        words.join(near, "word", "left").select(
            "word",
            F.when(usual, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(usual, -F.col("best.n")).alias("form_n"),
        )
    )
    roots = _roots(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
