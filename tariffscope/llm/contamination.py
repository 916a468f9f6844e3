"""Benchmark passages in training documents, found through suffix arrays.

Documents are put together in shards of whole texts. A shard holds its words as
numbers and the start of every suffix in sorted order, and can be stored and
searched for other benchmarks later. Every suffix of a benchmark item is looked
up in every shard by binary search. Its neighbours there share its longest
verbatim match; where that reaches a whole window, all places that begin with
the window are next to each other, and their words are marked.

Defined results: words are runs of digits, letters and non-ASCII characters
with A-Z in lower case. A window is ``window`` consecutive words of an item, or
the whole item if it has fewer. NULL texts and items have no words. Each row is
searched, also where ids repeat; items that share an id count as one, and those
without an id are named by an empty text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffscope.config import cut_lineage

WINDOW = 10
# A shard is full at this many words; a longer document makes a shard of its own.
SHARD_WORDS = 1 << 20
# The benchmark meets the shards in blocks of about this many bytes.
BLOCK_BYTES = 16 << 20

# All ASCII characters but digits and letters part words.
_WORDS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
# A number below all words ends every document, and a still lower one the shard.
_END, _FIRST = 1, 2


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORDS).split()


def suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Where every suffix of ``tokens``, numbers from 1, starts, in sorted order.

    Suffixes are sorted by their first word, then by ever longer beginnings,
    each made of shorter ones that are ranked already. Only those that are still
    equal are sorted again.
    """
    size = len(tokens)
    bits = int(max(size, tokens.max(initial=0)) + 1).bit_length()
    folds = 63 // bits
    rank = np.concatenate([tokens.astype(np.int64), [0]])
    order, open_, reach = np.arange(size), np.arange(size), 1
    while len(open_):
        own = order[open_]
        key = rank[own]
        for fold in range(1, folds):
            key = key << bits | rank[np.minimum(own + fold * reach, size)]
        by_key = np.argsort(key)
        own, key = own[by_key], key[by_key]
        first = np.diff(key, prepend=-1) != 0
        order[open_] = own
        # A suffix ranks by the first place of those equal to it.
        rank[own] = open_[np.maximum.accumulate(np.where(first, np.arange(len(own)), 0))] + 1
        open_ = open_[~(first & np.append(first[1:], True))]
        reach *= folds
    return order


def suffix_shards(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shard_words: int = SHARD_WORDS) -> DataFrame:
    """The documents' words and suffix arrays, one row per shard; every document is in one."""
    own = docs.select(F.col(doc_id).alias("ids"), F.col(text).cast("binary").alias("text"))

    def shard(ids: list[pa.Array], texts: list[np.ndarray], words: dict[bytes, int]) -> pa.RecordBatch:
        tokens = np.concatenate(texts)
        sizes = [len(t) - 1 for t in texts]
        return pa.RecordBatch.from_arrays(
            [
                pa.ListArray.from_arrays([0, len(texts)], pa.concat_arrays(ids)),
                pa.array([sizes], pa.list_(pa.int64())),
                pa.array([b" ".join(words)], pa.binary()),
                pa.array([tokens.tobytes()], pa.binary()),
                pa.array([suffix_array(tokens).astype("<i4").tobytes()], pa.binary()),
            ],
            ["ids", "n_words", "vocabulary", "tokens", "suffixes"],
        )

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, held = [], [], 0
        words = defaultdict(count(_FIRST).__next__)
        for batch in batches:
            for at in range(len(batch)):
                found = words_of(batch["text"][at].as_py())
                texts.append(np.array([*map(words.__getitem__, found), _END], "<i4"))
                ids.append(batch["ids"].slice(at, 1))
                held += len(found)
                if held >= shard_words:
                    yield shard(ids, texts, words)
                    ids, texts, held = [], [], 0
                    words = defaultdict(count(_FIRST).__next__)
        if ids:
            yield shard(ids, texts, words)

    id_type = own.schema["ids"].dataType.simpleString()
    return own.mapInArrow(
        build, f"ids array<{id_type}>, n_words array<long>, vocabulary binary, tokens binary, suffixes binary"
    )


class ItemSuffixes:
    """The suffixes of benchmark items, looked up together in one shard after the other."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.names = np.array([name for name, _ in items], object)
        words = defaultdict(count().__next__)
        # Each item is followed by a word that no shard has.
        numbers = [np.array([*map(words.__getitem__, found), words[b""]]) for _, found in items]
        self.words, self.numbers = list(words), np.concatenate(numbers)
        sizes = np.array([len(found) for _, found in items])
        self.item = np.repeat(np.arange(len(items)), sizes)
        place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.at = place + np.repeat(np.cumsum(sizes + 1) - sizes - 1, sizes)
        self.left = np.repeat(sizes, sizes) - place
        self.window = np.minimum(window, np.repeat(sizes, sizes))

    def occurrences(self, vocabulary: list[bytes], tokens: np.ndarray, suffixes: np.ndarray) -> Iterator[tuple[np.ndarray, int, int]]:
        """For every window in the shard: where it starts there, its length and its item."""
        known = dict(zip(vocabulary, count(_FIRST)))
        own = np.array([known.get(w, -1) for w in self.words])[self.numbers]
        tokens = np.append(tokens, 0)

        def common(asked: np.ndarray, where: np.ndarray, most: np.ndarray) -> np.ndarray:
            """How many words from ``where`` on equal the asked suffixes' first ``most``."""
            same, open_ = np.zeros(len(asked), np.int64), np.arange(len(asked))
            while len(open_):
                open_ = open_[same[open_] < most[open_]]
                open_ = open_[own[self.at[asked[open_]] + same[open_]] == tokens[where[open_] + same[open_]]]
                same[open_] += 1
            return same

        def search(asked: np.ndarray, most: np.ndarray, after: bool) -> np.ndarray:
            """The first suffix of the shard not below the asked ones' first ``most`` words, or above them."""
            low, high = np.zeros(len(asked), np.int64), np.full(len(asked), len(suffixes))
            while len(open_ := np.flatnonzero(low < high)):
                middle = (low[open_] + high[open_]) // 2
                where = suffixes[middle]
                same = common(asked[open_], where, most[open_])
                below = tokens[where + same] < own[self.at[asked[open_]] + same]
                below[same == most[open_]] = after
                low[open_[below]] = middle[below] + 1
                high[open_[~below]] = middle[~below]
            return low

        asked = np.arange(len(self.at))
        place = search(asked, self.left, False)
        longest = np.maximum(
            common(asked, suffixes[np.maximum(place - 1, 0)], self.left),
            common(asked, suffixes[np.minimum(place, len(suffixes) - 1)], self.left),
        )
        asked = np.flatnonzero(longest >= self.window)
        most = self.window[asked]
        ranges = np.column_stack([search(asked, most, False), search(asked, most, True), most, self.item[asked]])
        for first, last, length, item in np.unique(ranges, axis=0):
            yield suffixes[first:last], length, item


def _mark(block: Broadcast):
    """Adds a block's windows to the words and items already found in each shard."""
    kinds = {
        "marked": pa.binary(),
        "passages": pa.list_(pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        "items": pa.list_(pa.list_(pa.string())),
    }

    def found(shard: dict) -> dict:
        tokens = np.frombuffer(shard["tokens"], "<i4")
        suffixes = np.frombuffer(shard["suffixes"], "<i4").astype(np.int64)
        ends = np.cumsum(np.array(shard["n_words"]) + 1)
        starts = np.append(0, ends[:-1])
        items = [set(names) for names in shard["items"] or [()] * len(ends)]
        change = np.zeros(len(tokens) + 1, np.int64)
        for where, length, item in block.value.occurrences(shard["vocabulary"].split(), tokens, suffixes):
            change[where] += 1
            change[where + length] -= 1
            for doc in np.unique(np.searchsorted(ends, where, side="right")):
                items[doc].add(block.value.names[item])
        marked = np.cumsum(change[:-1]) > 0
        if shard["marked"]:
            marked |= np.frombuffer(shard["marked"], bool)
        passages: list[list[dict]] = [[] for _ in ends]
        # The number that ends a document is never marked, so no passage runs into the next.
        edges = np.flatnonzero(np.diff(marked, prepend=False)).reshape(-1, 2)
        docs = np.searchsorted(ends, edges[:, 0], side="right")
        for doc, (start, end) in zip(docs.tolist(), (edges - starts[docs][:, None]).tolist()):
            passages[doc].append({"start": start, "end": end})
        return {"marked": marked.tobytes(), "passages": passages, "items": [sorted(names) for names in items]}

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                shard = batch.slice(at, 1)
                row = found({name: shard[name][0].as_py() for name in shard.schema.names if name != "ids"})
                new = {name: pa.array([row[name]], kind) for name, kind in kinds.items()}
                yield pa.RecordBatch.from_pydict({name: new.get(name, shard[name]) for name in shard.schema.names})

    return mark


def _blocks(benchmark: DataFrame, item_id: str, text: str, window: int, size: int) -> Iterator[ItemSuffixes]:
    items = benchmark.select(
        F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"), F.col(text).cast("binary").alias("text")
    )
    whole = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-whole // size)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        if some := [(r["item"], words) for r in rows if (words := words_of(r["text"]))]:
            yield ItemSuffixes(some, window)


def benchmark_passages(
    shards: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    item_id: str = "item_id",
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """(doc_id, n_words, passages, items) for every document of the shards.

    ``passages`` are the ranges of words, from 0 and with the end exclusive,
    that lie in an occurrence of a window; ``items`` names the windows' items in
    order. The benchmark goes through the driver block by block.
    """
    context = shards.sparkSession.sparkContext
    found = shards.withColumns(
        {
            "marked": F.lit(None).cast("binary"),
            "passages": F.lit(None).cast("array<array<struct<start: bigint, end: bigint>>>"),
            "items": F.lit(None).cast("array<array<string>>"),
        }
    )
    for number, suffixes in enumerate(_blocks(benchmark, item_id, text, window, block_bytes)):
        if number:
            found = cut_lineage(found)
        found = found.mapInArrow(_mark(context.broadcast(suffixes)), found.schema)
    rows = found.selectExpr("inline(arrays_zip(ids, n_words, passages, items))")
    return rows.select(
        F.col("ids").alias("doc_id"),
        "n_words",
        F.coalesce("passages", F.array()).alias("passages"),
        F.coalesce("items", F.array()).alias("items"),
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, text: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a window of the benchmark; rows with the same text share their fate."""
    key = F.sha2(F.coalesce(F.col(text), F.lit("")), 256)
    found = benchmark_passages(suffix_shards(docs.select(key.alias("doc_id"), F.col(text).alias("text"))), benchmark, window)
    affected = found.where(F.size("items") > 0).select(F.col("doc_id").alias("__text")).distinct()
    return docs.join(affected, key == F.col("__text"), "left_anti")
