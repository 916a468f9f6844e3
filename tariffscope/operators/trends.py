"""Declarations over time and across partners: trends, spikes, rankings, cubes."""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tariffscope.functions.text import trim_spaces
from tariffscope.operators.valuation import with_rate


def _month(col: str = "DATE_DEPOT") -> F.Column:
    return F.date_format(col, "yyyy-MM")


def _with_family(silver: DataFrame, hs_codes: DataFrame) -> DataFrame:
    fam = hs_codes.select(F.col("code").alias("__fcode"), "family")
    return silver.withColumn("CODE_NGP_INITIAL", trim_spaces("CODE_NGP_INITIAL")).join(
        fam, F.col("CODE_NGP_INITIAL") == F.col("__fcode"), "left"
    ).drop("__fcode")


def top_codes_by_month(silver: DataFrame, k: int = 5) -> DataFrame:
    """Per filing month, the k declared codes with the most declarations (ties by code)."""
    rows = silver.select(trim_spaces("CODE_NGP_INITIAL").alias("CODE_NGP_INITIAL"), _month().alias("month")).where(
        F.col("CODE_NGP_INITIAL").isNotNull() & F.col("month").isNotNull()
    )
    counts = rows.groupBy("month", "CODE_NGP_INITIAL").agg(F.count(F.lit(1)).alias("declarations"))
    w = Window.partitionBy("month").orderBy(F.col("declarations").desc(), F.col("CODE_NGP_INITIAL").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("month", "rank", "CODE_NGP_INITIAL", "declarations")
    )


def partner_concentration(silver: DataFrame) -> DataFrame:
    """Per declared code: distinct partners, Herfindahl index, top partner and its share."""
    rows = silver.select(
        trim_spaces("CODE_NGP_INITIAL").alias("CODE_NGP_INITIAL"), trim_spaces("PAYS").alias("PAYS")
    ).where(F.col("CODE_NGP_INITIAL").isNotNull() & F.col("PAYS").isNotNull())
    pairs = rows.groupBy("CODE_NGP_INITIAL", "PAYS").agg(F.count(F.lit(1)).alias("__n"))
    per_code = pairs.groupBy("CODE_NGP_INITIAL").agg(
        F.count(F.lit(1)).alias("partners"),
        F.sum("__n").alias("__total"),
        F.sum(F.col("__n").cast("double") * F.col("__n")).alias("__sq"),
        F.min(F.struct((-F.col("__n")).alias("neg"), F.col("PAYS").alias("pays"))).alias("__top"),
    )
    return per_code.select(
        "CODE_NGP_INITIAL",
        "partners",
        (F.col("__sq") / (F.col("__total").cast("double") * F.col("__total"))).alias("hhi"),
        F.col("__top.pays").alias("top_partner"),
        (-F.col("__top.neg") / F.col("__total")).alias("top_share"),
    )


def daily_filing_spikes(silver: DataFrame, days: int = 28, factor: float = 2.0) -> DataFrame:
    """Daily counts against the mean of the previous ``days`` days (missing days count 0).

    The trailing sum is a range window over the per-day counts, a table of one
    row per filing day.
    """
    daily = silver.where(F.col("DATE_DEPOT").isNotNull()).groupBy("DATE_DEPOT").agg(
        F.count(F.lit(1)).alias("declarations")
    )
    trailing = Window.orderBy(F.unix_date("DATE_DEPOT")).rangeBetween(-days, -1)
    avg = F.coalesce(F.sum("declarations").over(trailing), F.lit(0)) / float(days)
    out = daily.withColumn("trailing_avg", avg)
    return out.withColumn(
        "spike", (F.col("declarations") > factor * F.col("trailing_avg")) & (F.col("trailing_avg") > 0)
    )


def monthly_family_trend(silver: DataFrame, hs_codes: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Per family and month: declarations, dirham value, share revalued up, 3-month average."""
    df = with_rate(_with_family(silver, hs_codes), fx_rates).where(
        F.col("family").isNotNull() & F.col("DATE_DEPOT").isNotNull()
    )
    v, vi = F.col("VALEUR"), F.col("VALEUR_INITIALE")
    both = v.isNotNull() & vi.isNotNull()
    monthly = df.groupBy("family", _month().alias("month")).agg(
        F.count(F.lit(1)).alias("declarations"),
        F.sum(vi.cast("double") * F.col("rate")).alias("declared_mad"),
        (F.count_if(both & (v > vi)) / F.nullif(F.count_if(both), F.lit(0))).alias("up_share"),
    )
    month_index = F.expr("CAST(substr(month, 1, 4) AS INT) * 12 + CAST(substr(month, 6, 2) AS INT)")
    w = Window.partitionBy("family").orderBy(month_index).rangeBetween(-2, 0)
    return monthly.withColumn("moving_avg_3m", F.sum("declarations").over(w) / 3.0)


def declarations_cube(silver: DataFrame, hs_codes: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Counts and dirham totals by family x partner x month with every subtotal."""
    df = with_rate(_with_family(silver, hs_codes), fx_rates).select(
        "family",
        trim_spaces("PAYS").alias("PAYS"),
        _month().alias("month"),
        (F.col("VALEUR_INITIALE").cast("double") * F.col("rate")).alias("__mad"),
    )
    # The cube multiplies its input by eight, so it gets one row per finest group.
    finest = df.groupBy("family", "PAYS", "month").agg(F.count(F.lit(1)).alias("__n"), F.sum("__mad").alias("__mad"))
    return finest.cube("family", "PAYS", "month").agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        F.sum("__n").alias("declarations"),
        F.sum("__mad").alias("declared_mad"),
    )


def late_filings(silver: DataFrame, lateness_days: int = 7, blocks: int | None = None) -> DataFrame:
    """Declarations filed more than ``lateness_days`` before the newest date seen so far.

    The watermark of a row is the latest DATE_DEPOT among rows with a smaller
    id. It is a prefix maximum over the id order, computed without a global
    sort: ids are cut into ranges at approximate quantiles, each range gets
    the maximum of all earlier ranges (a table of one row per range), and a
    running maximum inside the range completes it.
    """
    rows = silver.where(F.col("DATE_DEPOT").isNotNull()).select("id", "DATE_DEPOT")
    spark = silver.sparkSession
    if blocks is None:
        blocks = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) * 4)
    cuts = rows.approxQuantile("id", [i / blocks for i in range(1, blocks)], 0.001) if blocks > 1 else []
    splits = [-math.inf] + sorted(set(float(c) for c in cuts)) + [math.inf]
    bucketed = Bucketizer(splits=splits, inputCol="__idd", outputCol="__block").transform(
        rows.withColumn("__idd", F.col("id").cast("double"))
    )
    block_max = bucketed.groupBy("__block").agg(F.max("DATE_DEPOT").alias("__bmax"))
    before = block_max.select(
        "__block",
        F.max("__bmax").over(Window.orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)).alias("__prior"),
    )
    in_block = Window.partitionBy("__block").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    marked = bucketed.join(before, "__block").withColumn(
        "watermark", F.greatest(F.col("__prior"), F.max("DATE_DEPOT").over(in_block))
    )
    lag = F.datediff("watermark", "DATE_DEPOT")
    return marked.where(F.col("DATE_DEPOT") < F.date_sub("watermark", lateness_days)).select(
        "id", "DATE_DEPOT", "watermark", lag.cast("int").alias("lag_days")
    )


def inspection_random_sample(silver: DataFrame, rate: float = 0.01, seed: int = 42) -> DataFrame:
    """ceil(rate x n) distinct declarations per declared code, drawn uniformly.

    Each row gets a seeded uniform key from a hash of its id; a group's sample
    is its ceil(rate x n) smallest keys. Only rows whose key falls under a
    per-group threshold a few standard deviations above ``rate`` are ranked,
    so a huge group is never sorted whole; a group whose candidates fall short
    of its quota (vanishingly rare) is ranked in full, which keeps the draw
    exact.
    """
    rows = silver.select("id", trim_spaces("CODE_NGP_INITIAL").alias("CODE_NGP_INITIAL"))
    mask = (1 << 53) - 1
    u = (F.xxhash64(F.lit(seed), F.col("id")).bitwiseAND(F.lit(mask)).cast("double") / float(1 << 53))
    rows = rows.withColumn("__u", u)
    sizes = rows.groupBy("CODE_NGP_INITIAL").agg(F.count(F.lit(1)).alias("__n")).withColumns(
        {
            "__k": F.ceil(F.col("__n") * rate),
            "__t": F.least(
                F.lit(1.0),
                F.lit(rate) + 6.0 * F.sqrt(F.lit(rate * (1 - rate)) / F.col("__n")) + 10.0 / F.col("__n"),
            ),
        }
    )
    sizes = sizes.withColumnRenamed("CODE_NGP_INITIAL", "__scode")
    keyed = rows.join(sizes, F.col("CODE_NGP_INITIAL").eqNullSafe(F.col("__scode"))).drop("__scode")
    under = keyed.where(F.col("__u") < F.col("__t"))
    short = (
        under.groupBy("CODE_NGP_INITIAL")
        .agg(F.count(F.lit(1)).alias("__c"), F.first("__k").alias("__k"))
        .where(F.col("__c") < F.col("__k"))
        .select(F.col("CODE_NGP_INITIAL").alias("__short"))
    )
    extra = keyed.where(F.col("__u") >= F.col("__t")).join(
        short, F.col("CODE_NGP_INITIAL").eqNullSafe(F.col("__short")), "left_semi"
    )
    candidates = under.unionByName(extra)
    w = Window.partitionBy("CODE_NGP_INITIAL").orderBy("__u", "id")
    return (
        candidates.withColumn("__r", F.row_number().over(w))
        .where(F.col("__r") <= F.col("__k"))
        .select("id", "CODE_NGP_INITIAL")
    )
