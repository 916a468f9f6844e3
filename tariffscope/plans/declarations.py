"""Query functions over declarations: Silver, quality reports and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tariffscope.operators import audits, quality
from tariffscope.plans import inputs


def silver_declarations_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver declarations, computed (not written); see jobs for the written dataset."""
    return inputs.declarations(spark, data_dir)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.constraint_violations(inputs.declarations(spark, data_dir))


def currency_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.currency_coherence(inputs.declarations(spark, data_dir), inputs.table(spark, data_dir, "countries"))


def reclassification_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.reclassification_audit(inputs.declarations(spark, data_dir), inputs.table(spark, data_dir, "hs_codes"))


def reclassification_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.reclassification_flows(inputs.declarations(spark, data_dir), inputs.table(spark, data_dir, "hs_codes"))


def revaluation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.revaluation_profile(inputs.declarations(spark, data_dir))


def weight_discrepancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.weight_discrepancy(inputs.declarations(spark, data_dir))


def revaluation_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.revaluation_by_code(inputs.declarations(spark, data_dir))


def country_currency_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.country_currency_matrix(inputs.declarations(spark, data_dir))


def revaluation_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.revaluation_histogram(inputs.declarations(spark, data_dir))


def duplicate_declaration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_declaration_groups(inputs.declarations(spark, data_dir))


def assert_positive_declared_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.positive_declared_value_failures(inputs.declarations(spark, data_dir))


def declaration_quality_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.declaration_quality_by_month(
        inputs.declarations(spark, data_dir),
        inputs.table(spark, data_dir, "hs_codes"),
        inputs.table(spark, data_dir, "countries"),
    )


def price_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.price_quality_by_day(inputs.prices(spark, data_dir))
