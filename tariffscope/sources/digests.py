"""Whether a copy of a table holds the same rows, and if not, where it differs.

A table's digest is its row count and the sum of its rows' hashes, which
depends neither on the order of the rows nor on how they are partitioned.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

# Ranges that one level of the search for a difference compares.
RANGES = 64


def row_hash(df: DataFrame) -> Column:
    # A NULL leaves a hash as it is, so its place goes in as well.
    return F.xxhash64(*[part for c in df.columns for part in (F.col(c), F.col(c).isNull())]).cast("decimal(38,0)")


def digest(df: DataFrame) -> list[Column]:
    return [F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(row_hash(df)), F.lit(0).cast("decimal(38,0)")).alias("hash")]


def differing_range(source: DataFrame, copy: DataFrame, key: str, ranges: int = RANGES) -> tuple[int, int] | None:
    """The first and last ``key`` between which all differing rows lie; None if they have no key.

    Each level cuts the range into parts and compares their digests, until more
    than one part differs or a single key is left.
    """
    signed = [
        df.select(F.col(key).alias("key"), (row_hash(df) * sign).alias("hash"), F.lit(sign).alias("one"))
        for df, sign in ((source, 1), (copy.select(source.columns), -1))
    ]
    rows = reduce(DataFrame.union, signed)
    low, high = rows.agg(F.min("key"), F.max("key")).first()
    while low is not None:
        width = -(-(high - low + 1) // ranges)
        part = F.floor((F.col("key") - low) / width)
        sums = rows.where(F.col("key").between(low, high)).groupBy(part.alias("part")).agg(F.sum("hash").alias("hash"), F.sum("one").alias("one"))
        differing = [r["part"] for r in sums.where("hash <> 0 OR one <> 0").collect()]
        if not differing:
            return None
        low, high = low + min(differing) * width, min(high, low + (max(differing) + 1) * width - 1)
        if len(differing) > 1 or width == 1:
            return low, high
    return None


class SourceDigest:
    """The digest of a table, taken while it is read for a write."""

    def __init__(self, source: DataFrame, key: str | None = None):
        self.source, self.key, self.seen = source, key, Observation()
        self.observed = source.observe(self.seen, *digest(source))

    @property
    def rows(self) -> int:
        return self.seen.get["rows"]

    def check(self, copy: DataFrame) -> None:
        """Raise unless ``copy`` has the same columns and rows as were read."""
        if copy.columns != self.source.columns:
            raise RuntimeError(f"the copy has the columns {copy.columns}, its source {self.source.columns}")
        found = copy.agg(*digest(copy)).first()
        if (found["rows"], found["hash"]) == (self.seen.get["rows"], self.seen.get["hash"]):
            return
        where = ""
        if self.key is not None:
            span = differing_range(self.source, copy, self.key)
            where = f", between {self.key} {span[0]} and {span[1]}" if span else f", in rows without {self.key}"
        raise RuntimeError(f"the copy differs from its source: {found['rows']} of {self.rows} rows{where}")
