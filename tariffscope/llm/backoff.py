"""Scoring texts with a Katz backoff model of word pairs.

A pair of words seen in training gets its Good-Turing discounted share of what
followed its first word. Any other word backs off to its share of all tokens,
with a weight that makes the probabilities after each word sum to one exactly.

All words and pairs are counted, however rare. They are known by 64-bit hashes,
and their table is partitioned by hash. Texts are handled in slices: a slice
sends each distinct word and pair once to its part of the table and gets the
counts back in the same order. The weights of the words' backoff take the same
way. Keys and counts travel as compressed columns.

Defined results: A-Z are lower-cased, words end at ASCII whitespace, and every
text ends with an end token, so a NULL or empty text has one token. Without any
training text each token is unseen.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffscope.config import cut_lineage

SLICE_BYTES = 1 << 23
# Keys that a part of the table holds, about.
PART_KEYS = 1 << 21
# Counts up to this one are discounted, by multiples of 1 / GRAIN, so that sums are exact.
DISCOUNTED = 5
GRAIN = 256
_PAIR = np.uint64(1)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)

REQUEST = "part long, slice long, keys binary, values array<binary>"
ANSWER = "part long, slice long, owned binary, totals array<binary>, facts array<long>"


def _pack(numbers: np.ndarray) -> bytes:
    """64-bit integers by place of their bytes, so that the empty upper ones stand together."""
    return zlib.compress(numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), np.uint8).reshape(8, -1).T.copy().view("<i8").ravel()


def _encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row for each slice. Place 0 of its words is the end token, the empty word."""
    for frame in frames:
        sizes = np.cumsum([len(t or b"") for t in frame["text"]])
        for _, part in frame.groupby(sizes // SLICE_BYTES):
            places: dict[bytes, int] = {b"": 0}
            texts = [
                np.array([places.setdefault(w, len(places)) for w in (t or b"").lower().split()] + [0])
                for t in part["text"]
            ]
            yield pd.DataFrame(
                {
                    "ids": [part["doc_id"].tolist()],
                    "training": [part["training"].tolist()],
                    "lengths": [[len(t) for t in texts]],
                    "tokens": [_pack(np.concatenate(texts))],
                    "words": [zlib.compress(b" ".join(places), 1)],
                }
            )


class Grams:
    """The distinct words and pairs of a slice, by rising key; pairs have odd keys.

    ``word`` and ``pair`` hold the place among the keys of each token and of the
    pair that it ends; ``context`` that of the word before it. A text starts
    after an end token.
    """

    def __init__(self, row):
        hashes = np.array([xxhash.xxh64_intdigest(w) for w in zlib.decompress(row.words).split(b" ")], np.uint64)
        tokens = _unpack(row.tokens)
        before = np.concatenate([[0], tokens[:-1]])
        pairs = (hashes[before] * _SPREAD + hashes[tokens]) | _PAIR
        self.keys, self.first, at = np.unique(
            np.concatenate([hashes[tokens] & ~_PAIR, pairs]), return_index=True, return_inverse=True
        )
        self.word, self.pair = at[: len(tokens)], at[len(tokens) :]
        place = np.zeros(len(hashes), np.int64)
        place[tokens] = self.word
        self.context = place[before]
        self.is_pair = (self.keys & _PAIR).astype(bool)

    def training_counts(self, row) -> np.ndarray:
        learned = np.repeat(np.array(row.training, bool), row.lengths)
        return np.bincount(np.concatenate([self.word[learned], self.pair[learned]]), minlength=len(self.keys))


def _requests(slice_: int, keys: np.ndarray, values: list[np.ndarray], parts: int) -> pd.DataFrame:
    """The sorted keys and their values, cut by the part of the table that holds them."""
    part = ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    cut = lambda numbers: np.split(numbers, starts[1:])
    return pd.DataFrame(
        {
            "part": part[starts],
            "slice": slice_,
            "keys": [_pack(np.diff(k, prepend=np.uint64(0))) for k in cut(keys)],
            "values": [list(map(_pack, own)) for own in zip(*map(cut, values))],
        }
    )


def _sum_up(requests: pd.DataFrame) -> pd.DataFrame:
    """Answers each slice with the totals of its keys; one slice owns each key.

    The first answer also tells facts about the part: its training tokens and
    distinct words, and how many pairs occur once, twice and so on.
    """
    keys = [np.cumsum(_unpack(k).view("<u8"), dtype=np.uint64) for k in requests["keys"]]
    ends = np.cumsum([len(k) for k in keys])[:-1]
    distinct, first, at = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    owned = np.zeros(len(at), np.int64)
    owned[first] = 1
    totals = []
    for values in zip(*requests["values"]):
        total = np.zeros(len(distinct), np.int64)
        np.add.at(total, at, np.concatenate([_unpack(v) for v in values]))
        totals.append(total)
    pair = (distinct & _PAIR).astype(bool)
    words, pairs = totals[0][~pair], totals[0][pair]
    often = np.bincount(pairs[(pairs > 0) & (pairs <= DISCOUNTED + 1)], minlength=DISCOUNTED + 2)[1:]
    facts = [int(words.sum()), int((words > 0).sum()), *often.tolist()]
    answers = [np.split(total[at], ends) for total in totals]
    return pd.DataFrame(
        {
            "part": requests["part"],
            "slice": requests["slice"],
            "owned": [_pack(o) for o in np.split(owned, ends)],
            "totals": [list(map(_pack, own)) for own in zip(*answers)],
            "facts": [facts, *[[0] * len(facts)] * (len(keys) - 1)],
        }
    )


def _by_slice(answers: DataFrame, name: str) -> DataFrame:
    """All answers to a slice in one row, in the order of its keys."""
    answer = F.struct("part", "owned", "totals")
    return answers.groupBy("slice").agg(F.sort_array(F.collect_list(answer)).alias(name))


def _joined(packed: Iterator[bytes]) -> np.ndarray:
    return np.concatenate([_unpack(p) for p in packed])


def discounts(often: list[int]) -> np.ndarray:
    """What is taken off each count from 0 to ``DISCOUNTED`` + 1, in units of 1 / ``GRAIN``.

    ``often`` tells how many pairs occur once, twice and so on. Good-Turing
    discounts that are not between nothing and all of a count are replaced by a half.
    """
    r, of = np.arange(1, DISCOUNTED + 1), np.array([0, *often], float)
    cut = np.full(DISCOUNTED, 0.5)
    if (of[1:] > 0).all() and (beyond := (DISCOUNTED + 1) * of[-1] / of[1]) < 1:
        found = r - ((r + 1) * of[r + 1] / of[r] - r * beyond) / (1 - beyond)
        if ((found > 1 / GRAIN) & (found < r - 1 / GRAIN)).all():
            cut = found
    return np.array([0, *np.round(cut * GRAIN), 0], np.int64)


@dataclass
class KatzModel:
    """``tokens`` and ``distinct`` words of the training texts, and the discounts of pair counts."""

    tokens: int
    distinct: int
    cuts: np.ndarray

    def cut(self, pairs: np.ndarray) -> np.ndarray:
        return self.cuts[np.minimum(pairs, DISCOUNTED + 1)]

    @property
    def whole(self) -> int:
        """Every distinct word counts once more, and one stands for all unseen ones."""
        return self.tokens + self.distinct + 1

    def probability(self, word, pair, context, freed, followers) -> np.ndarray:
        """Of words after their contexts, from the counts of ``word``, ``pair`` and ``context``.

        ``freed`` is what discounts took from the context's pairs, ``followers``
        the counts, each plus one, of the words seen after it. Where nothing was
        freed, one more count is set aside for unseen words.
        """
        total, free = context + (freed == 0), np.where(freed == 0, 1, freed / GRAIN)
        return np.where(pair > 0, pair - self.cut(pair) / GRAIN, free * (word + 1) / (self.whole - followers)) / total


def score_texts(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_tokens, n_known, train_tokens, base_score and score.

    Both scores are log10 probabilities of the whole text: ``base_score`` of its
    tokens one by one, ``score`` by the pair model. Rows where ``training``
    holds are learned from.
    """
    own = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"), training.alias("training"))
    kind = dict(own.dtypes)["doc_id"]
    columns = f"ids array<{kind}>, training array<boolean>, lengths array<int>, tokens binary, words binary"
    # The numbers are fixed once the slices are stored.
    slices = cut_lineage(own.mapInPandas(_encode, columns).withColumn("slice", F.monotonically_increasing_id()))
    tokens = slices.select(F.explode("lengths").alias("n")).agg(F.sum("n")).first()[0] or 0
    parts = 1 + tokens // PART_KEYS

    def ask_counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                grams = Grams(row)
                yield _requests(row.slice, grams.keys, [grams.training_counts(row)], parts)

    counts = cut_lineage(slices.mapInPandas(ask_counts, REQUEST).groupBy("part").applyInPandas(_sum_up, ANSWER))
    sums = counts.agg(*[F.sum(F.col("facts")[i]) for i in range(DISCOUNTED + 3)]).first()
    facts = [n or 0 for n in sums]
    model = KatzModel(facts[0], facts[1], discounts(facts[2:]))

    def ask_weights(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                grams, count = Grams(row), _joined(a["totals"][0] for a in row.counts)
                mine = np.flatnonzero(grams.is_pair & (_joined(a["owned"] for a in row.counts) > 0) & (count > 0))
                token = grams.first[mine] - len(grams.word)
                freed, followers = np.zeros(len(count), np.int64), np.zeros(len(count), np.int64)
                np.add.at(freed, grams.context[token], model.cut(count[mine]))
                np.add.at(followers, grams.context[token], count[grams.word[token]] + 1)
                words = ~grams.is_pair
                yield _requests(row.slice, grams.keys[words], [freed[words], followers[words]], parts)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                grams, count = Grams(row), _joined(a["totals"][0] for a in row.counts)
                freed, followers = np.zeros(len(count), np.int64), np.zeros(len(count), np.int64)
                for place, weight in enumerate((freed, followers)):
                    weight[~grams.is_pair] = _joined(a["totals"][place] for a in row.weights)
                word, context = count[grams.word], grams.context
                paired = model.probability(word, count[grams.pair], count[context], freed[context], followers[context])
                starts = np.cumsum(row.lengths) - row.lengths
                yield pd.DataFrame(
                    {
                        "doc_id": row.ids,
                        "n_tokens": row.lengths,
                        "n_known": np.add.reduceat(word > 0, starts, dtype=np.int64),
                        "train_tokens": model.tokens,
                        "base_score": np.add.reduceat(np.log10((word + 1) / model.whole), starts),
                        "score": np.add.reduceat(np.log10(paired), starts),
                    }
                )

    counted = slices.join(_by_slice(counts, "counts"), "slice")
    weights = counted.mapInPandas(ask_weights, REQUEST).groupBy("part").applyInPandas(_sum_up, ANSWER)
    result = f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return counted.join(_by_slice(weights, "weights"), "slice").mapInPandas(score, result)
