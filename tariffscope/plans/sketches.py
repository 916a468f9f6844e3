"""Query functions of the approximate aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tariffscope.operators import sketches
from tariffscope.plans import inputs


def approx_reference_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_reference_prices(inputs.prices(spark, data_dir))


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_products(inputs.prices(spark, data_dir))


def approx_unit_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_unit_value_quantiles(inputs.declarations(spark, data_dir), inputs.table(spark, data_dir, "fx_rates"))


def approx_top_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_top_partners(inputs.declarations(spark, data_dir))
