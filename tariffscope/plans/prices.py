"""Query functions over the scraped price history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tariffscope.operators import asof
from tariffscope.operators import prices as px
from tariffscope.plans import inputs


def current_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return px.current_prices(inputs.prices(spark, data_dir))


def price_history_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return px.price_history_intervals(inputs.prices(spark, data_dir))


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return px.price_changes(inputs.prices(spark, data_dir))


def listing_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    return px.listing_churn(inputs.prices(spark, data_dir))


def brand_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return px.brand_share(inputs.prices(spark, data_dir))


def price_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    return px.price_dispersion(inputs.prices(spark, data_dir))


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return px.category_price_index(inputs.prices(spark, data_dir))


def rolling_reference_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return px.rolling_reference_prices(inputs.prices(spark, data_dir))


def asof_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    return asof.asof_valuation(
        inputs.declarations(spark, data_dir),
        inputs.prices(spark, data_dir),
        inputs.table(spark, data_dir, "product_map"),
        inputs.table(spark, data_dir, "fx_rates"),
    )


def reference_price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return px.reference_price_drift(inputs.prices(spark, data_dir))
