"""Exact percentiles that stay distributed when one group is huge.

A median needs the values at one or two ranks of a group. Sorting a whole
group in one task breaks when one key holds a third of the table, so the exact
percentile is found in passes that never need a group in one place:

1. one aggregate per group: its size and an approximate-percentile sketch
   (mergeable, bounded memory) that brackets each wanted rank;
2. one aggregate that shrinks each group to runs in order of value: a run for
   each distinct value inside a bracket, and one for all values between two
   brackets, of which only the number, the smallest and the largest are kept;
3. running totals over a group's runs, from which the wanted ranks are read.

Percentiles interpolate linearly: the p-th value sits at position p x (n - 1)
of the ascending values counted from 0, so p = 0.5 is the usual median (the
mean of the two middle values when n is even).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tariffscope.config import stored

# Relative rank error of the sketch, and how far the bracket reaches around a
# wanted rank, as a multiple of that error.
SKETCH_ACCURACY = 100_000
BRACKET_MARGIN = 10


def _key_cond(left: DataFrame, right: DataFrame, keys: list[str], prefix: str):
    return [left[k].eqNullSafe(right[f"{prefix}{k}"]) for k in keys]


def value_runs(df: DataFrame, keys: list[str], value: str, probs: list[float]) -> DataFrame:
    """Each group as few runs of values: keys, n (of the group), first, last and rows of the run.

    Values near a wanted rank have runs of their own. Of the values between
    them only the first and the last can be a wanted one: in small groups the
    sketch's brackets miss a wanted rank by one at most.
    """
    margin, k = BRACKET_MARGIN / SKETCH_ACCURACY, len(probs)
    ends = [max(0.0, p - margin) for p in probs] + [min(1.0, p + margin) for p in probs]
    vals = df.select(*keys, F.col(value).alias("__v")).where(F.col("__v").isNotNull())
    sketch = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__n"), F.percentile_approx("__v", ends, SKETCH_ACCURACY).alias("__q")
    )
    bounds = sketch.select(*[F.col(c).alias(f"__k_{c}") for c in keys], "__n", "__q")
    v, near, passed = F.col("__v"), F.lit(False), F.lit(0)
    for i in range(k):
        low, high = F.col("__q")[i], F.col("__q")[k + i]
        near = near | v.between(low, high)
        passed = passed + (v > high).cast("int")
    # One row per group, whose size the planner then knows.
    bounds = stored(bounds)
    joined = vals.join(bounds, _key_cond(vals, bounds, keys, "__k_"))
    runs = joined.groupBy(*keys, F.when(near, v).alias("__value"), F.when(~near, passed).alias("__gap"))
    return runs.agg(
        F.first("__n").alias("__n"), F.min("__v").alias("__first"), F.max("__v").alias("__last"), F.count(F.lit(1)).alias("__rows")
    ).drop("__value", "__gap")


def exact_percentiles(
    df: DataFrame,
    keys: list[str],
    value: str,
    probs: list[float],
    names: list[str] | None = None,
    count_name: str = "n",
) -> DataFrame:
    """Exact interpolated percentiles of ``value`` per group of ``keys``.

    NULL values are ignored; NULL keys form groups of their own. Returns the
    keys, the number of non-NULL values as ``count_name`` and one double column
    per probability (named ``names`` or p0, p1, ...).
    """
    names = names or [f"p{i}" for i in range(len(probs))]
    in_order = Window.partitionBy(*keys).orderBy("__first").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = value_runs(df, keys, value, probs).withColumn("__end", F.sum("__rows").over(in_order))
    start, end = F.col("__end") - F.col("__rows"), F.col("__end")

    def at(rank: F.Column) -> F.Column:
        held = F.when(rank == start, F.col("__first")).otherwise(F.col("__last"))
        return F.max(F.when((rank >= start) & (rank < end), held.cast("double")))

    aggregates, outputs = [], []
    for i, (p, name) in enumerate(zip(probs, names)):
        place = F.lit(p) * (F.col("__n") - 1)
        aggregates += [at(F.floor(place)).alias(f"__lo{i}"), at(F.ceil(place)).alias(f"__hi{i}")]
        part, low, high = place - F.floor(place), F.col(f"__lo{i}"), F.col(f"__hi{i}")
        outputs.append(F.when(part == 0, low).otherwise(low + part * (high - low)).alias(name))
    found = runs.groupBy(*keys).agg(F.first("__n").alias("__n"), *aggregates)
    return found.select(*keys, F.col("__n").alias(count_name), *outputs)


def exact_median(df: DataFrame, keys: list[str], value: str, name: str = "median", count_name: str = "n") -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values when even)."""
    return exact_percentiles(df, keys, value, [0.5], [name], count_name)


def weighted_median(
    df: DataFrame, keys: list[str], value: str, weight: str, name: str = "median", compact_first: bool = True
) -> DataFrame:
    """Exact median per group over pre-aggregated (value, weight) rows.

    Used after rows have been compacted to counts per distinct value, so a
    group holds its distinct values only. The running weight locates the one
    or two middle positions. Returns the keys, ``n`` (total weight) and the
    median as a double.
    """
    compact = df.groupBy(*keys, value).agg(F.sum(weight).alias("__w")) if compact_first else df.withColumn(
        "__w", F.col(weight)
    )
    ordered = Window.partitionBy(*keys).orderBy(value)
    running = compact.select(
        *keys,
        F.col(value).cast("double").alias("__v"),
        F.sum("__w").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("__cum"),
        F.sum("__w").over(Window.partitionBy(*keys)).alias("__tot"),
        F.col("__w"),
    )
    start = F.col("__cum") - F.col("__w") + 1
    lo_rank = F.floor((F.col("__tot") + 1) / 2)
    hi_rank = F.floor(F.col("__tot") / 2) + 1
    out = running.groupBy(*keys).agg(
        F.first("__tot").alias("n"),
        F.max(F.when((start <= lo_rank) & (F.col("__cum") >= lo_rank), F.col("__v"))).alias("__vlo"),
        F.max(F.when((start <= hi_rank) & (F.col("__cum") >= hi_rank), F.col("__v"))).alias("__vhi"),
    )
    return out.select(*keys, F.col("n").cast("bigint").alias("n"), ((F.col("__vlo") + F.col("__vhi")) / 2).alias(name))
