"""Near duplicates by SimHash fingerprints and anchors of a covering code.

Two 64-bit fingerprints that differ in at most three bits differ in at most one
bit on one of their 32-bit halves. On each half the anchors are the words of
the perfect Hamming code on 31 bits: every half lies within one bit of exactly
one anchor, its home. A fingerprint is copied to every anchor within two bits,
the covering radius plus that one bit, which makes at most 16 copies a half.
Two linked fingerprints therefore meet at the home of either. Equal
fingerprints are one before they are copied.

Defined results: words are split at ASCII whitespace and A-Z are lower-cased. A
text with fewer words than a shingle is one shingle; a text without words, or a
NULL text, has fingerprint zero, which links like any other. NULL ids are
ignored when a component is named.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffscope.config import cut_lineage
from tariffscope.llm.common import in_slices
from tariffscope.llm.components import connected_components

SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 3
_HALF = (1 << 32) - 1
_CODE = (1 << 31) - 1


def fingerprint(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """A bit is set when it is set in over half of the XXH64 hashes of the text's shingles."""
    # The bytes' own lower() and split() know ASCII only.
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    ends = np.cumsum([len(t) + 1 for t in tokens])
    joined, last = b" ".join(tokens), min(words, len(tokens)) - 1
    starts = [0, *ends[: len(ends) - last - 1].tolist()]
    hashes = [xxhash.xxh64_intdigest(joined[s : e - 1], SEED) for s, e in zip(starts, ends[last:].tolist())]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[at : at + (1 << 16)], "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS, text: str = "text") -> DataFrame:
    """``docs`` with the column ``fingerprint``, a long with the 64 bits."""

    @F.arrow_udf("long")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in in_slices(batches):
            yield pa.array(np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64))

    return docs.withColumn("fingerprint", of(F.col(text).cast("binary")))


def _syndromes(halves: np.ndarray) -> np.ndarray:
    """The xor of the positions, from 1, of the set ones of the lower 31 bits."""
    out = np.zeros(len(halves), np.int64)
    for bit in range(31):
        out ^= (halves >> bit & 1) * (bit + 1)
    return out


def anchors(halves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every anchor within two bits of each half: its index, the anchor, and whether it is the home."""
    code = halves & _CODE
    syndrome = _syndromes(code)
    flip = np.where(syndrome, 1 << np.maximum(syndrome - 1, 0), 0)
    rows, words, home = [np.arange(len(code))], [code ^ flip], [np.ones(len(code), bool)]
    for first in range(1, 32):
        # The two positions whose flips make a word differ by their xor.
        second = first ^ syndrome
        at = np.flatnonzero((second > first) & (syndrome > 0))
        rows.append(at)
        words.append(code[at] ^ (1 << (first - 1)) ^ (1 << (second[at] - 1)))
        home.append(np.zeros(len(at), bool))
    return np.concatenate(rows), np.concatenate(words), np.concatenate(home)


def _at_anchors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        prints = frame["fingerprint"].to_numpy()
        for half in (0, 1):
            rows, words, home = anchors(prints >> 32 * half & _HALF)
            yield pd.DataFrame({"anchor": words << 1 | half, "fingerprint": prints[rows], "home": home})


def links_at_anchor(prints: np.ndarray, home: np.ndarray, max_bits: int) -> Iterator[np.ndarray]:
    """Links that join all rows within ``max_bits`` of a home fingerprint, fewer than there are rows.

    Every home fingerprint is compared with all rows and linked to one of each
    group that earlier links have formed.
    """
    group = np.arange(len(prints))
    for at in np.flatnonzero(home):
        near = np.flatnonzero(np.bitwise_count(prints ^ prints[at]) <= max_bits)
        groups, first = np.unique(group[near], return_index=True)
        other = groups != group[at]
        if other.any():
            yield np.column_stack([np.repeat(prints[at], other.sum()), prints[near[first[other]]]])
            group[np.isin(group, groups)] = group[at]


def _links(max_bits: int):
    def found(rows: pd.DataFrame) -> pd.DataFrame:
        anchor, home = rows["anchor"].to_numpy(), rows["home"].to_numpy()
        prints = rows["fingerprint"].to_numpy().view(np.uint64)
        starts = np.flatnonzero(np.diff(anchor, prepend=~anchor[:1]))
        sizes = np.diff(starts, append=len(anchor))
        pairs = [np.empty((0, 2), np.uint64)]
        for at in np.flatnonzero((sizes > 1) & np.logical_or.reduceat(home, starts)):
            own = slice(starts[at], starts[at] + sizes[at])
            pairs += links_at_anchor(prints[own], home[own], max_bits)
        return pd.DataFrame(np.concatenate(pairs).view(np.int64), columns=["a", "b"])

    def link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for frame in frames:
            # The last anchor's rows may go on in the next batch.
            last = int(np.searchsorted(frame["anchor"], frame["anchor"].iloc[-1]))
            if last or (held and held[0]["anchor"].iloc[0] != frame["anchor"].iloc[0]):
                yield found(pd.concat([*held, frame[:last]], ignore_index=True))
                held = []
            held.append(frame[last:])
        if held:
            yield found(pd.concat(held, ignore_index=True))

    return link


def near_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits``, at most 3, of each other."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the anchors find up to {MAX_BITS} differing bits")
    copies = prints.mapInPandas(_at_anchors, "anchor long, fingerprint long, home boolean")
    return (
        copies.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInPandas(_links(max_bits), "a long, b long")
    )


def near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: doc_id, fingerprint (long), component_id (the smallest id it is linked to)."""
    own = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    own = cut_lineage(fingerprints(own, words).select("doc_id", "fingerprint"))
    distinct = own.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_fingerprints(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return own.join(rooted.join(names, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )
