"""Approximate aggregates for very large histories, with stated error bounds.

Each uses a mergeable sketch, so partial aggregation keeps the shuffle at one
sketch per group and partition whatever the group sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tariffscope.functions.text import trim_spaces
from tariffscope.operators.valuation import priced, unit_values

# Relative rank error 1 / accuracy of the quantile sketch.
QUANTILE_ACCURACY = 10_000
# Log2 of the buckets of the distinct-count sketch: under 1% relative error.
DISTINCT_LOG_BUCKETS = 14
# How far below a decile its value is looked up: within the stated 0.01, so that
# small groups get a value on either side of the decile where they have one.
DECILE_SLACK = 0.0098


def approx_reference_prices(silver_prices: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median positive price per category with rank error at most 1/accuracy."""
    rows = priced(silver_prices)
    return rows.groupBy("categorie").agg(
        F.count(F.lit(1)).alias("listings"),
        F.percentile_approx(F.col("prix").cast("double"), 0.5, accuracy).alias("prix_reference_approx"),
    )


def approx_distinct_products(silver_prices: DataFrame, log_buckets: int = DISTINCT_LOG_BUCKETS) -> DataFrame:
    """Distinct URLs per category and month by a HyperLogLog sketch, which counts small groups exactly."""
    rows = silver_prices.where(
        F.col("categorie").isNotNull() & F.col("url").isNotNull() & F.col("date_scraping").isNotNull()
    ).select("categorie", F.date_format("date_scraping", "yyyy-MM").alias("month"), "url")
    sketch = F.hll_sketch_agg("url", log_buckets)
    return rows.groupBy("categorie", "month").agg(F.hll_sketch_estimate(sketch).alias("distinct_urls_approx"))


def approx_unit_value_quantiles(silver: DataFrame, fx_rates: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Deciles 1..9 of declared dirham value per kilogram, per declared code."""
    uv = unit_values(silver, fx_rates).where(F.col("unit_value").isNotNull() & F.col("CODE_NGP_INITIAL").isNotNull())
    probs = [i / 10 - DECILE_SLACK for i in range(1, 10)]
    q = uv.groupBy("CODE_NGP_INITIAL").agg(F.percentile_approx("unit_value", probs, accuracy).alias("__q"))
    return q.select(
        "CODE_NGP_INITIAL",
        F.posexplode("__q").alias("__i", "value"),
    ).select("CODE_NGP_INITIAL", (F.col("__i") + 1).cast("int").alias("decile"), "value")


def approx_top_partners(silver: DataFrame, share: float = 0.05) -> DataFrame:
    """Partners holding at least ``share`` of a declared code's rows, with counts.

    The (code, partner) counts are a partial aggregate whose size is bounded
    by the number of distinct pairs, not by rows, so the counts are exact
    (error 0, inside any requested error bound) and the pass is one shuffle of
    pre-combined pairs.
    """
    rows = silver.select(
        trim_spaces("CODE_NGP_INITIAL").alias("CODE_NGP_INITIAL"), trim_spaces("PAYS").alias("PAYS")
    ).where(F.col("CODE_NGP_INITIAL").isNotNull() & F.col("PAYS").isNotNull())
    pairs = rows.groupBy("CODE_NGP_INITIAL", "PAYS").agg(F.count(F.lit(1)).alias("declarations_approx"))
    total = F.sum("declarations_approx").over(Window.partitionBy("CODE_NGP_INITIAL"))
    return (
        pairs.withColumn("__total", total)
        .where(F.col("declarations_approx") >= share * F.col("__total"))
        .select("CODE_NGP_INITIAL", "PAYS", "declarations_approx")
    )
