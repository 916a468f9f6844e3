"""The declarations change feed: winners per id, merge, snapshots, lag profile.

A revision row carries the ten declaration columns, ``op`` (I, U or D) and
``extracted_at``. Per id the winning revision is the greatest of
(extracted_at, op is D, Silver business columns in column order with NULL
lowest), a struct compared field by field; identical copies compare equal,
so they count once. Because the winner is a maximum, it is found with a
partial aggregate (an id with many revisions is combined map-side) and any
order or batching of the feed gives the same winner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tariffscope.config import cut_lineage
from tariffscope.operators.silver import silver_declarations
from tariffscope.schemas import DECLARATION_BUSINESS_COLUMNS, DECLARATION_COLUMNS

REVISION_KEY = "_rev"


def revision_order_key() -> F.Column:
    """Ordering of competing revisions of one id (greatest wins)."""
    return F.struct(
        F.col("extracted_at").alias("extracted_at"),
        (F.col("op") == "D").alias("is_delete"),
        *[F.col(c).alias(c) for c in DECLARATION_BUSINESS_COLUMNS],
        F.col("op").alias("op"),
    )


def revision_winners(revisions: DataFrame, as_of=None, keys: tuple[str, ...] = ("id",)) -> DataFrame:
    """One row per revised id, or per other ``keys``: the winning revision, typed as Silver.

    Columns: the keys, the nine business columns, ``op`` and ``_rev`` (the
    winner's ordering key, kept so later batches can be compared with it).
    """
    typed = silver_declarations(revisions)
    if as_of is not None:
        typed = typed.where(F.col("extracted_at") <= F.lit(as_of).cast("timestamp"))
    best = typed.groupBy(*keys).agg(F.max(revision_order_key()).alias(REVISION_KEY))
    return best.select(
        *keys,
        *[F.col(f"{REVISION_KEY}.{c}").alias(c) for c in DECLARATION_BUSINESS_COLUMNS],
        F.col(f"{REVISION_KEY}.op").alias("op"),
        REVISION_KEY,
    )


def apply_revisions(silver: DataFrame, winners: DataFrame) -> DataFrame:
    """Silver rows after the winners: deletes remove, others replace or insert.

    One join on id: ids without a revision keep their row, revised ids take
    the winner's columns.
    """
    kept = silver.select(*DECLARATION_COLUMNS).join(winners.select("id"), "id", "left_anti")
    upserts = winners.where(F.col("op") != "D").select(*DECLARATION_COLUMNS)
    return kept.unionByName(upserts)


def declaration_revisions_merge(silver: DataFrame, revisions: DataFrame) -> DataFrame:
    return apply_revisions(silver, revision_winners(revisions))


def declarations_asof_snapshot(silver: DataFrame, revisions: DataFrame, as_of) -> DataFrame:
    """Silver declarations as they stood at ``as_of`` (revisions extracted up to then)."""
    return apply_revisions(silver, revision_winners(revisions, as_of))


def declaration_states(silver: DataFrame, counted: DataFrame) -> DataFrame:
    """Every state that each declaration has had, from ``valid_from`` up to but without ``valid_to``.

    ``counted`` holds one revision per id and moment. A state as first extracted
    has no ``valid_from``, one that is still valid no ``valid_to``. A revision
    that leaves all business columns as they were starts no state.
    """
    state = F.struct(*DECLARATION_BUSINESS_COLUMNS)
    first = silver.select("id", F.lit(None).cast("timestamp").alias("valid_from"), state.alias("state"))
    later = counted.select("id", F.col("extracted_at").alias("valid_from"), F.when(F.col("op") != "D", state).alias("state"))
    in_time = Window.partitionBy("id").orderBy(F.col("valid_from").asc_nulls_first())
    # A deleted declaration has the state NULL, as has one before its first revision.
    events = first.unionByName(later).withColumn("before", F.lag("state").over(in_time))
    changes = events.where(~F.col("state").eqNullSafe(F.col("before")))
    ended = changes.withColumn("valid_to", F.lead("valid_from").over(in_time))
    return ended.where(F.col("state").isNotNull()).select("id", "valid_from", "valid_to", "state.*")


def revision_lag_profile(revisions: DataFrame, silver: DataFrame) -> DataFrame:
    """Per extraction month (UTC) and op: revisions, known ids and median filing lag.

    Identical revision rows count once. The lag of a revision is the number of
    days from its declaration's Silver filing date to the UTC date of its
    extraction. Lags are whole days, so the exact median is taken over compact
    (month, op, lag) counts: one aggregation, then a running count per group.
    Declaration ids are unique, so the filing-date lookup is a plain join.
    """
    from tariffscope.operators.stats import weighted_median

    distinct = revisions.dropDuplicates()
    utc = F.to_utc_timestamp(F.col("extracted_at"), F.current_timezone())
    dated = distinct.select(
        "id",
        "op",
        F.date_format(utc, "yyyy-MM").alias("month"),
        F.to_date(utc).alias("__extracted_day"),
    )
    known = silver.select(F.col("id").alias("__kid"), F.col("DATE_DEPOT").alias("__filed"))
    joined = dated.join(known, F.col("id") == F.col("__kid"), "left")
    compact = joined.groupBy(
        "month",
        "op",
        F.col("__kid").isNotNull().alias("__known"),
        F.datediff("__extracted_day", "__filed").alias("__lag"),
    ).agg(F.count(F.lit(1)).alias("__cnt"))
    compact = cut_lineage(compact)
    counts = compact.groupBy("month", "op").agg(
        F.sum("__cnt").alias("revisions"),
        F.sum(F.when(F.col("__known"), F.col("__cnt")).otherwise(0)).alias("known_ids"),
    )
    lags = compact.where(F.col("__known") & F.col("__lag").isNotNull())
    med = weighted_median(lags, ["month", "op"], "__lag", "__cnt", "median_lag_days", compact_first=False).drop("n")
    return counts.join(med, [counts["month"].eqNullSafe(med["month"]), counts["op"].eqNullSafe(med["op"])], "left").select(
        counts["month"],
        counts["op"],
        F.col("revisions").cast("bigint").alias("revisions"),
        F.col("known_ids").cast("bigint").alias("known_ids"),
        "median_lag_days",
    )
