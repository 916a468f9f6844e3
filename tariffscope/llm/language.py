"""Language identification by rank-order n-gram profiles.

A language's profile lists its most frequent letter n-grams by rank. A text is
given the language whose profile is nearest to the text's own ranking, by the
sum of how far each n-gram is out of place.

Defined results: a text that is NULL or has no letter, or any text when no
language was learned, gets ``und`` with score 0. Equal distances go to the
language that sorts first, equal counts to the n-gram with the smaller code.
Rows without text or language teach nothing.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tariffscope.llm.common import in_slices

UNDETERMINED = "und"
PROFILE_SIZE = 400
_STEP = 1 << 20


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letter_grams(text: str) -> Iterator[np.ndarray]:
    """Codes of the one- to three-letter n-grams of the lower-cased words.

    A word is a run of letters with a blank at either end. A code holds 21 bits
    for each character. A long text is converted and returned in steps.
    """
    text = f" {text.lower()}  "
    for at in range(1, len(text) - 1, _STEP):
        points = np.frombuffer(text[at - 1 : at + _STEP + 1].encode("utf-32-le", "surrogatepass"), "<u4")
        points = np.where(_letters()[points], points, ord(" ")).astype(np.int64)
        before, here, after = points[:-2], points[1:-1], points[2:]
        letter = here != ord(" ")
        pair = before << 21 | here
        yield np.concatenate(
            [here[letter], pair[letter | (before != ord(" "))], (pair << 21 | after)[letter]]
        )


def gram_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    parts = [np.unique(codes, return_counts=True) for text in texts for codes in letter_grams(text)]
    if len(parts) == 1:
        return parts[0]
    codes, where = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    return codes, np.bincount(where, np.concatenate([p[1] for p in parts])).astype(np.int64)


def language_profiles(docs: DataFrame, size: int = PROFILE_SIZE, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``size`` most frequent n-grams of each language over all rows: (lang, gram, rank from 0)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = iter(batch["lang"].to_pylist())
            for texts in in_slices(iter([batch["text"]])):
                by_lang = defaultdict(list)
                for name, own in zip(islice(langs, len(texts)), texts):
                    by_lang[name].append(own)
                for name, own in by_lang.items():
                    codes, n = gram_counts(own)
                    yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(codes), pa.string()), "gram": codes, "n": n})

    known = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    counts = known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return (
        counts.withColumn("rank", F.row_number().over(by_count) - 1).where(F.col("rank") < size).select("lang", "gram", "rank")
    )


def identify_language(docs: DataFrame, profiles: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``language``, a struct of ``lang`` and ``score`` (1: ranked exactly as the profile).

    The profiles come to the driver: as many rows as languages times the
    profile's size, however large the corpus.
    """
    table = profiles.toPandas()
    langs = sorted(table["lang"].unique())
    size = int(table["rank"].max()) + 1 if langs else 1
    grams = np.unique(table["gram"].to_numpy(np.int64))
    # The last row is for n-grams that no profile has.
    ranks = np.full((len(grams) + 1, max(len(langs), 1)), 2 * size)
    ranks[np.searchsorted(grams, table["gram"]), np.searchsorted(langs, table["lang"])] = table["rank"]

    def nearest(value: str | None) -> tuple[str, float]:
        codes, counts = gram_counts([value or ""])
        if not len(codes) or not langs:
            return UNDETERMINED, 0.0
        codes = codes[np.lexsort((codes, -counts))[:size]]
        at = np.searchsorted(grams, codes)
        at[grams[np.minimum(at, len(grams) - 1)] != codes] = len(grams)
        places = np.minimum(np.abs(ranks[at] - np.arange(len(codes))[:, None]), size).sum(axis=0)
        best = int(places.argmin())
        return langs[best], 1 - places[best] / (size * len(codes))

    @F.arrow_udf("lang string, score double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in in_slices(batches):
            found, scores = zip(*map(nearest, texts))
            yield pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    # Else a filter on the result would have it computed once more.
    return docs.withColumn("language", identify.asNondeterministic()(F.col(text)))
