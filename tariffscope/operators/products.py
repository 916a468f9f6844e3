"""Product identity across URLs, and robust category reference prices.

Product URLs that share a normalised matching key are the same product; the
URL-key graph is split into connected components by minimum-label propagation
with pointer jumping, with lineage cut by a reliable checkpoint each round. The
trimmed reference price drops outliers round by round on a compact table of
(category, price, count), so each round is a small aggregate whatever the
number of listings.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tariffscope.config import cut_lineage
from tariffscope.operators.valuation import match_keys, priced

log = logging.getLogger("tariffscope")


def _keyed_urls(silver_prices: DataFrame) -> DataFrame:
    return match_keys(silver_prices).where(F.col("url").isNotNull())


def cross_url_duplicates(silver_prices: DataFrame) -> DataFrame:
    """Matching keys held by two or more distinct URLs, with the URLs and sightings."""
    per_pair = _keyed_urls(silver_prices).groupBy("match_key", "url").agg(F.count(F.lit(1)).alias("__n"))
    per_key = per_pair.groupBy("match_key").agg(
        F.count(F.lit(1)).alias("url_count"),
        F.sum("__n").alias("sightings"),
        F.sort_array(F.collect_list("url")).alias("urls"),
    )
    return per_key.where(F.col("url_count") >= 2).select("match_key", "urls", "url_count", "sightings")


def url_components(edges: DataFrame) -> DataFrame:
    """Connected components of a bipartite (url, key) graph.

    Every URL starts labelled with itself. Each round a key takes the smallest
    label of its URLs, a URL the smallest label of its keys, and then each URL
    jumps to its label's own label (labels are URLs of the same component), so
    chains shrink geometrically instead of by one hop per round. Labels only
    decrease; when a round changes none, every URL holds the smallest URL of
    its component. Returns (url, component).
    """
    edges = cut_lineage(edges.select("url", "key").distinct())
    labels = cut_lineage(edges.select("url").distinct().withColumn("label", F.col("url")))
    rounds = 0
    while True:
        rounds += 1
        key_label = edges.join(labels, "url").groupBy("key").agg(F.min("label").alias("__kl"))
        hop = edges.join(key_label, "key").groupBy("url").agg(F.min("__kl").alias("label"))
        jump = hop.select(F.col("url").alias("__lu"), F.col("label").alias("__ll"))
        new = hop.join(jump, F.col("label") == F.col("__lu"), "left").select(
            "url", F.least(F.col("label"), F.coalesce(F.col("__ll"), F.col("label"))).alias("label")
        )
        new = cut_lineage(new)
        changed = (
            new.join(labels.withColumnRenamed("label", "__old"), "url")
            .where(F.col("label") < F.col("__old"))
            .limit(1)
            .count()
        )
        labels = new
        if changed == 0:
            break
    log.info("url components converged after %d rounds", rounds)
    return labels.withColumnRenamed("label", "component")


def listing_product_clusters(silver_prices: DataFrame) -> DataFrame:
    """Cluster product URLs that ever share a matching key, transitively."""
    edges = _keyed_urls(silver_prices).select("url", F.col("match_key").alias("key"))
    comps = url_components(edges)
    return comps.select(
        "url",
        F.col("component").alias("cluster_id"),
        F.count(F.lit(1)).over(Window.partitionBy("component")).alias("cluster_size"),
    )


def _spread(kept: DataFrame) -> DataFrame:
    """Mean and population deviation per category of (categorie, prix, cnt); exactly 0 for one price."""
    price, lowest = F.col("prix").cast("double"), F.min("prix").cast("double")
    one = F.min("prix") == F.max("prix")
    means = kept.groupBy("categorie").agg(
        F.when(one, lowest).otherwise(F.sum(F.col("prix") * F.col("cnt")).cast("double") / F.sum("cnt")).alias("__mean")
    )
    squares = F.sum(F.col("cnt") * F.pow(price - F.col("__mean"), 2))
    return kept.join(means, "categorie").groupBy("categorie").agg(
        F.first("__mean").alias("__mean"), F.sqrt(squares / F.sum("cnt")).alias("__sd")
    )


def trimmed_prices(silver_prices: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """(categorie, prix, cnt, dropped_in): in which round a price was dropped, NULL if it was kept.

    Works on (categorie, prix, count). Each round computes every category's
    mean and deviation over its kept prices and drops the outliers; a
    category stops changing once a round drops nothing, and the loop ends when
    no category drops anything.
    """
    state = priced(silver_prices).groupBy("categorie", "prix").agg(F.count(F.lit(1)).alias("cnt"))
    state = cut_lineage(state.withColumn("dropped_in", F.lit(None).cast("int")))
    round_no = 0
    while True:
        round_no += 1
        kept = state.where(F.col("dropped_in").isNull())
        spread = _spread(kept)
        outlier = F.abs(F.col("prix").cast("double") - F.col("__mean")) > sigmas * F.col("__sd")
        state = cut_lineage(
            state.join(spread, "categorie", "left")
            .withColumn(
                "dropped_in",
                F.when(F.col("dropped_in").isNull() & F.col("__mean").isNotNull() & outlier, F.lit(round_no)).otherwise(
                    F.col("dropped_in")
                ),
            )
            .drop("__mean", "__sd")
        )
        if state.where(F.col("dropped_in") == round_no).limit(1).count() == 0:
            return state


def listing_price_outliers(silver_prices: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Price rows further than ``sigmas`` deviations from what their category's trimmed prices show."""
    spread = _spread(trimmed_prices(silver_prices, sigmas).where(F.col("dropped_in").isNull()))
    away = F.col("prix").cast("double") - F.col("__mean")
    return priced(silver_prices).join(spread, "categorie").where(F.abs(away) > sigmas * F.col("__sd")).select(
        "url",
        "date_scraping",
        "categorie",
        "marque",
        "modele",
        "prix",
        F.col("__mean").alias("trimmed_mean"),
        F.when(F.col("__sd") > 0, away / F.col("__sd")).alias("deviations"),
    )


def trimmed_reference_prices(silver_prices: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Per category, the mean price without outliers (see ``trimmed_prices``).

    ``rounds`` counts the rounds a category ran, including the last one that
    dropped nothing.
    """
    state = trimmed_prices(silver_prices, sigmas)
    final_kept = F.col("dropped_in").isNull()
    return state.groupBy("categorie").agg(
        (
            F.sum(F.when(final_kept, F.col("prix") * F.col("cnt"))).cast("double")
            / F.sum(F.when(final_kept, F.col("cnt")))
        ).alias("trimmed_mean"),
        F.coalesce(F.sum(F.when(final_kept, F.col("cnt"))), F.lit(0)).cast("bigint").alias("kept"),
        F.coalesce(F.sum(F.when(~final_kept, F.col("cnt"))), F.lit(0)).cast("bigint").alias("dropped"),
        (F.coalesce(F.max("dropped_in"), F.lit(0)) + 1).cast("int").alias("rounds"),
    )
