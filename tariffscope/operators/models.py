"""Learned screens: revaluation risk, listing category, anomaly score, behaviour clusters.

All training and scoring runs in Spark ML on the cluster; features are built
with DataFrame expressions and lookups, never on the driver.
"""

from __future__ import annotations

import math
import uuid
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import (
    FeatureHasher,
    HashingTF,
    IDF,
    IndexToString,
    NGram,
    RegexTokenizer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tariffscope.config import cut_lineage, shared_dir, stored
from tariffscope.functions.text import trim_spaces
from tariffscope.operators.valuation import with_rate


def fitted(pipeline: Pipeline, rows: DataFrame) -> PipelineModel:
    """``pipeline`` trained on ``rows``, written and read back without the summary of its training.

    The summary refers to the session, which can't be sent to executors once
    any query of the session has been observed.
    """
    path = f"{shared_dir(rows.sparkSession)}/model-{uuid.uuid4().hex}"
    pipeline.fit(rows).write().save(path)
    return PipelineModel.load(path)


# ----------------------------------------------------------- revaluation risk


def _declared_features(silver: DataFrame, hs_codes: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Features from declared fields only (never the assessed value, weight or code)."""
    fam = hs_codes.select(F.col("code").alias("__fc"), "family")
    df = with_rate(silver, fx_rates).withColumns(
        {"CODE_NGP_INITIAL": trim_spaces("CODE_NGP_INITIAL"), "PAYS": trim_spaces("PAYS"), "DEVISE": trim_spaces("DEVISE")}
    )
    df = df.join(fam, F.col("CODE_NGP_INITIAL") == F.col("__fc"), "left").drop("__fc")
    vi = F.col("VALEUR_INITIALE").cast("double")
    pi = F.col("POIDS_INITIAL").cast("double")
    mad = vi * F.col("rate")
    return df.withColumns(
        {
            "f_log_value": F.coalesce(F.log1p(F.greatest(vi, F.lit(0.0))), F.lit(0.0)),
            "f_log_weight": F.coalesce(F.log1p(F.greatest(pi, F.lit(0.0))), F.lit(0.0)),
            "f_log_mad": F.coalesce(F.log1p(F.greatest(mad, F.lit(0.0))), F.lit(0.0)),
            "f_log_unit": F.coalesce(F.log1p(F.greatest(mad / F.nullif(pi, F.lit(0.0)), F.lit(0.0))), F.lit(0.0)),
            "f_month": F.coalesce(F.month("DATE_DEPOT"), F.lit(0)).cast("double"),
            "f_dow": F.coalesce(F.dayofweek("DATE_DEPOT"), F.lit(0)).cast("double"),
            "family": F.coalesce(F.col("family"), F.lit("unknown")),
            "PAYS_f": F.coalesce(F.col("PAYS"), F.lit("unknown")),
            "DEVISE_f": F.coalesce(F.col("DEVISE"), F.lit("unknown")),
            "CODE_f": F.coalesce(F.col("CODE_NGP_INITIAL"), F.lit("unknown")),
        }
    )


def _with_share(feats: DataFrame, key: str, overall: float, prior_weight: float = 20.0) -> DataFrame:
    """Add the share of raised values among training rows with the same ``key``: ``te_<key>`` smoothed, ``share_<key>`` plain.

    A training row belongs to a ``fold`` and learns from the other folds only,
    so its own outcome is no part of its share. Rows without one learn from all.
    """
    counted = feats.where(F.col("fold").isNotNull()).groupBy(key, "fold").agg(F.sum("y").alias("up"), F.count("y").alias("n"))
    known = counted.groupBy(key).agg(
        F.sum("up").alias("__up"),
        F.sum("n").alias("__n"),
        F.map_from_entries(F.collect_list(F.struct("fold", F.struct("up", "n")))).alias("__folds"),
    )
    # (up, n) of the row's own fold.
    own = F.try_element_at("__folds", F.coalesce("fold", F.lit(-1)))
    others = lambda total, part: F.coalesce(F.col(total) - F.coalesce(own[part], F.lit(0)), F.lit(0))
    up, n = others("__up", "up"), others("__n", "n")
    shares = {
        f"te_{key}": (up + prior_weight * overall) / (n + prior_weight),
        f"share_{key}": F.coalesce(F.try_divide(up, n), F.lit(float(overall))),
    }
    return feats.join(stored(known), key, "left").withColumns(shares).drop("__up", "__n", "__folds")


def revaluation_risk_model(
    silver: DataFrame, hs_codes: DataFrame, fx_rates: DataFrame, test_mod: int = 5, folds: int = 5
) -> DataFrame:
    """Probability that the inspector raises the declared value, for held-out rows.

    Training rows have ``id % test_mod <> 0``; the held-out rows are scored.
    Logistic regression over the shares of raised values per code, partner,
    currency and family, learned out of fold, and over log amounts. It has to
    earn its place: unless it orders the declarations of a fold it hasn't seen
    clearly better than the plain share per code, that share is the score.
    """
    base = silver.where(F.col("VALEUR").isNotNull() & F.col("VALEUR_INITIALE").isNotNull())
    base = base.withColumn("label", F.col("VALEUR") > F.col("VALEUR_INITIALE"))
    is_test = (F.col("id") % test_mod) == 0
    fold = F.when(~is_test, F.pmod(F.xxhash64("id"), F.lit(folds)).cast("int"))
    feats = _declared_features(base, hs_codes, fx_rates).withColumns({"y": F.col("label").cast("double"), "fold": fold})
    overall = feats.where(~is_test).agg(F.avg("y")).first()[0] or 0.0
    keys = ("CODE_f", "PAYS_f", "DEVISE_f", "family")
    for key in keys:
        feats = _with_share(feats, key, overall)
    numeric = [f"te_{key}" for key in keys] + ["f_log_value", "f_log_weight", "f_log_mad", "f_log_unit"]
    assembler = VectorAssembler(inputCols=numeric, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="y", maxIter=100, regParam=0.001)
    learner = Pipeline(stages=[assembler, lr])

    unseen = fitted(learner, feats.where("fold > 0")).transform(feats.where("fold = 0"))
    unseen = unseen.select("y", "share_CODE_f", vector_to_array("probability")[1].alias("learned"))
    up, rows = unseen.agg(F.coalesce(F.sum("y"), F.lit(0.0)), F.count("y")).first()
    if not 0 < up < rows:
        return feats.where(is_test).select("id", "label", F.col("share_CODE_f").alias("score"))
    area = lambda score: BinaryClassificationEvaluator(rawPredictionCol=score, labelCol="y", numBins=0).evaluate(unseen)
    # Three standard errors of the difference between two such areas when neither score knows anything.
    margin = 3 * math.sqrt((rows + 1) / (6 * up * (rows - up)))
    if area("learned") < area("share_CODE_f") + margin:
        return feats.where(is_test).select("id", "label", F.col("share_CODE_f").alias("score"))
    scored = fitted(learner, feats.where(~is_test)).transform(feats.where(is_test))
    return scored.select("id", "label", vector_to_array("probability")[1].alias("score"))


# ---------------------------------------------------------- listing category


def listing_category_model(
    silver_prices: DataFrame, categories: DataFrame, split_date: str = "2026-10-01"
) -> DataFrame:
    """Predict a listing's category from its brand and model name.

    Word and word-pair features of ``marque modele`` (hashed, idf-weighted)
    feed a multinomial logistic regression trained on labelled rows scraped
    before ``split_date`` (or undated); rows on or after it are predicted.
    """
    known = categories.select(F.col("categorie").alias("__known")).distinct()
    labelled = silver_prices.join(known, F.col("categorie") == F.col("__known"), "left_semi")
    text = F.lower(F.concat_ws(" ", F.coalesce("marque", F.lit("")), F.coalesce("modele", F.lit(""))))
    labelled = labelled.withColumn("__text", text)
    is_test = F.col("date_scraping") >= F.lit(split_date).cast("date")
    train = labelled.where(F.col("date_scraping").isNull() | ~is_test)
    test = labelled.where(is_test)
    label_ix = StringIndexer(inputCol="categorie", outputCol="__y").fit(train)
    pipeline = Pipeline(
        stages=[
            RegexTokenizer(inputCol="__text", outputCol="__tok", pattern=r"[^\p{L}\p{N}]+"),
            NGram(n=2, inputCol="__tok", outputCol="__bi"),
            HashingTF(inputCol="__tok", outputCol="__tf1", numFeatures=1 << 15),
            HashingTF(inputCol="__bi", outputCol="__tf2", numFeatures=1 << 15),
            VectorAssembler(inputCols=["__tf1", "__tf2"], outputCol="__tf"),
            IDF(inputCol="__tf", outputCol="__x"),
            label_ix,
            LogisticRegression(featuresCol="__x", labelCol="__y", maxIter=50, regParam=0.01, family="multinomial"),
            IndexToString(inputCol="prediction", outputCol="predicted", labels=label_ix.labels),
        ]
    )
    model = fitted(pipeline, train)
    return model.transform(test).select("url", "modele", "categorie", "predicted")


# ----------------------------------------------------------- anomaly scoring


def valuation_anomaly_model(silver: DataFrame, hs_codes: DataFrame, countries: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Unsupervised anomaly score of each declaration, higher = more unusual.

    Sum of four standardised signals: rarity of the (code, partner) pair,
    rarity of the currency for the partner, distance of the log unit value
    from its code's median in robust deviations (sketch-based medians), and
    the relative gap between measured and declared weight. All statistics are
    grouped aggregates joined back by key. The signals are stored once, for
    their own statistics and for the result.
    """
    df = _declared_features(silver, hs_codes, fx_rates)
    pair = df.groupBy("CODE_f", "PAYS_f").agg(F.count(F.lit(1)).alias("__np"))
    code = df.groupBy("CODE_f").agg(
        F.count(F.lit(1)).alias("__nc"),
        F.percentile_approx("f_log_unit", 0.5, 10_000).alias("__med"),
    )
    cur = df.groupBy("PAYS_f", "DEVISE_f").agg(F.count(F.lit(1)).alias("__npd"))
    pays = df.groupBy("PAYS_f").agg(F.count(F.lit(1)).alias("__npays"))
    scored = (
        df.join(stored(pair), ["CODE_f", "PAYS_f"])
        .join(stored(code), "CODE_f")
        .join(stored(cur), ["PAYS_f", "DEVISE_f"])
        .join(stored(pays), "PAYS_f")
    )
    scored = scored.withColumn("__absdev", F.abs(F.col("f_log_unit") - F.col("__med")))
    mad = scored.groupBy("CODE_f").agg(F.percentile_approx("__absdev", 0.5, 10_000).alias("__mad"))
    scored = scored.join(stored(mad), "CODE_f")
    pi = F.col("POIDS_INITIAL").cast("double")
    signals = {
        "pair_rarity": -F.log((F.col("__np") + 1.0) / (F.col("__nc") + 2.0)),
        "currency_rarity": -F.log((F.col("__npd") + 1.0) / (F.col("__npays") + 2.0)),
        "unit_value_z": F.col("__absdev") / (1.4826 * F.greatest(F.col("__mad"), F.lit(1e-6))),
        "weight_gap": F.coalesce(F.abs(F.col("POIDS").cast("double") - pi) / F.nullif(pi, F.lit(0.0)), F.lit(0.0)),
    }
    scored = cut_lineage(scored.select("id", *[signal.alias(name) for name, signal in signals.items()]))
    stats = scored.agg(
        *[F.avg(c).alias(f"m_{c}") for c in signals], *[F.stddev_pop(c).alias(f"s_{c}") for c in signals]
    ).first()
    total = sum(
        (F.col(c) - F.lit(stats[f"m_{c}"] or 0.0)) / F.lit(max(stats[f"s_{c}"] or 0.0, 1e-9)) for c in signals
    )
    return scored.select("id", *signals.keys(), total.alias("score"))


# ------------------------------------------------------- behaviour clusters


def unit_value_clusters(
    silver: DataFrame, hs_codes: DataFrame, fx_rates: DataFrame, k_per_family: int = 4, seed: int = 7
) -> DataFrame:
    """Behaviour groups per tariff family from unit value, weight and partner.

    Each family of the code lookup gets its own k-means with ``k_per_family``
    groups, fewer only if it has fewer different declarations. Unit value and
    weight are standardised within the family. Groups are numbered from 0 by
    ascending mean unit value.
    """
    df = _declared_features(silver, hs_codes, fx_rates).where(
        (F.col("family") != "unknown") & (F.col("f_log_unit") > 0) & (F.col("f_log_weight") > 0)
    )
    moments = df.groupBy("family").agg(
        F.avg("f_log_unit").alias("__mu_u"),
        F.coalesce(F.nullif(F.stddev_pop("f_log_unit"), F.lit(0.0)), F.lit(1.0)).alias("__sd_u"),
        F.avg("f_log_weight").alias("__mu_w"),
        F.coalesce(F.nullif(F.stddev_pop("f_log_weight"), F.lit(0.0)), F.lit(1.0)).alias("__sd_w"),
    )
    df = df.join(stored(moments), "family").withColumns(
        {
            "z_unit": (F.col("f_log_unit") - F.col("__mu_u")) / F.col("__sd_u"),
            "z_weight": (F.col("f_log_weight") - F.col("__mu_w")) / F.col("__sd_w"),
        }
    )
    partner = FeatureHasher(inputCols=["PAYS_f"], outputCol="__partner", numFeatures=64).transform(df)
    features = F.concat(F.array("z_unit", "z_weight"), F.transform(vector_to_array("__partner"), lambda v: v * 0.3))
    prepared = cut_lineage(
        partner.select("id", "family", "f_log_unit", "POIDS_INITIAL", "PAYS", array_to_vector(features).alias("__x"))
    )
    grouping = KMeans(featuresCol="__x", predictionCol="__cluster", k=k_per_family, seed=seed)
    parts = [prepared.where(F.col("family") == row["family"]) for row in prepared.select("family").distinct().collect()]
    out = reduce(DataFrame.union, [grouping.fit(part).transform(part) for part in parts], prepared.where("false").withColumn("__cluster", F.lit(0)))
    order = out.groupBy("family", "__cluster").agg(F.avg("f_log_unit").alias("__mu")).withColumn(
        "cluster", F.dense_rank().over(Window.partitionBy("family").orderBy("__mu")) - 1
    )
    # A few rows, stored so that they are sent to the declarations: a group's rows never meet in one task.
    return out.join(stored(order.select("family", "__cluster", "cluster")), ["family", "__cluster"]).select(
        "id",
        "family",
        F.col("cluster").cast("int").alias("cluster"),
        F.expm1("f_log_unit").alias("unit_value"),
        F.col("POIDS_INITIAL").cast("double").alias("weight"),
        F.col("PAYS").alias("PAYS"),
    )
