"""Tariff codes proposed from an article's description, and how well declared codes fit it."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffscope.operators.invoices import distinct_words

WORD_FEATURES = 1 << 16


def labelled_items(items: DataFrame, silver: DataFrame, hs_codes: DataFrame) -> DataFrame:
    """(item_id, declaration_id, designation, code) of described articles whose declared code is a known one."""
    codes = hs_codes.select(F.col("code").alias("known"))
    declared = silver.select(F.col("id").alias("declaration_id"), F.col("CODE_NGP_INITIAL").alias("code"))
    declared = declared.join(codes, F.col("code") == F.col("known"), "left_semi")
    described = items.where(F.col("designation").rlike(r"\p{L}")).select("item_id", "declaration_id", "designation")
    return described.join(declared, "declaration_id")


def _with_words(items: DataFrame) -> DataFrame:
    # Upper case first, since some letters have no single upper-case form.
    return items.withColumn("words", distinct_words(F.upper("designation")))


def fit_tariff_codes(labelled: DataFrame) -> PipelineModel:
    """Learn which words go with which ``code``; one pass over the articles, and a model of fixed size."""
    codes = StringIndexer(inputCol="code", outputCol="label", handleInvalid="keep", stringOrderType="frequencyDesc").fit(labelled)
    learner = Pipeline(
        stages=[
            HashingTF(inputCol="words", outputCol="features", numFeatures=WORD_FEATURES, binary=True),
            codes,
            NaiveBayes(smoothing=0.1),
            IndexToString(inputCol="prediction", outputCol="predicted", labels=codes.labels),
        ]
    )
    return learner.fit(_with_words(labelled))


def score_tariff_codes(model: PipelineModel, items: DataFrame) -> DataFrame:
    """Each article's declared ``code``, the ``predicted`` one and how probable the declared one is.

    ``declared_score`` is 0 for codes that the model hasn't learned.
    """
    probable = F.try_element_at(vector_to_array("probability"), (F.col("label") + 1).cast("int"))
    scored = model.transform(_with_words(items))
    return scored.select("item_id", "code", "predicted", F.coalesce(probable, F.lit(0.0)).alias("declared_score"))
