"""Query functions over declarations through time and across partners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tariffscope.operators import trends
from tariffscope.plans import inputs


def top_codes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.top_codes_by_month(inputs.declarations(spark, data_dir))


def partner_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.partner_concentration(inputs.declarations(spark, data_dir))


def daily_filing_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.daily_filing_spikes(inputs.declarations(spark, data_dir))


def monthly_family_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.monthly_family_trend(
        inputs.declarations(spark, data_dir), inputs.table(spark, data_dir, "hs_codes"), inputs.table(spark, data_dir, "fx_rates")
    )


def declarations_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.declarations_cube(
        inputs.declarations(spark, data_dir), inputs.table(spark, data_dir, "hs_codes"), inputs.table(spark, data_dir, "fx_rates")
    )


def late_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.late_filings(inputs.declarations(spark, data_dir))


def inspection_random_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.inspection_random_sample(inputs.declarations(spark, data_dir))
