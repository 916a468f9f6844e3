"""Column expressions that several text operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE = r"[\x20\x09-\x0D]+"


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether the CRC32 of ``key``, written as text, falls in ``fold``; a NULL key is in none."""
    return F.coalesce(F.pmod(F.crc32(F.col(key).cast("string")), F.lit(folds)) == fold, F.lit(False))


def in_slices(batches: Iterator[pa.Array], size: int = 1 << 20) -> Iterator[list]:
    """The texts of Arrow batches in lists of about ``size`` bytes, or of one longer text.

    Python copies of the texts, and what is made of them, take far more memory
    than the batch itself, and a worker keeps what it once grew to.
    """
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch), 0).to_numpy(zero_copy_only=False))
        starts = np.flatnonzero(np.diff(ends // size, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start).to_pylist()
