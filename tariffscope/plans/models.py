"""Query functions of product identity, robust prices and learned screens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tariffscope.operators import models, products
from tariffscope.plans import inputs


def cross_url_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.cross_url_duplicates(inputs.prices(spark, data_dir))


def listing_product_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.listing_product_clusters(inputs.prices(spark, data_dir))


def trimmed_reference_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.trimmed_reference_prices(inputs.prices(spark, data_dir))


def listing_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.listing_price_outliers(inputs.prices(spark, data_dir))


def revaluation_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.revaluation_risk_model(
        inputs.declarations(spark, data_dir), inputs.table(spark, data_dir, "hs_codes"), inputs.table(spark, data_dir, "fx_rates")
    )


def listing_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.listing_category_model(inputs.prices(spark, data_dir), inputs.table(spark, data_dir, "categories"))


def valuation_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.valuation_anomaly_model(
        inputs.declarations(spark, data_dir),
        inputs.table(spark, data_dir, "hs_codes"),
        inputs.table(spark, data_dir, "countries"),
        inputs.table(spark, data_dir, "fx_rates"),
    )


def unit_value_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.unit_value_clusters(
        inputs.declarations(spark, data_dir), inputs.table(spark, data_dir, "hs_codes"), inputs.table(spark, data_dir, "fx_rates")
    )
