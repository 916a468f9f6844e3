"""Query functions of the market valuation (matching, reference prices, marts)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tariffscope.operators import asof
from tariffscope.operators import valuation as val
from tariffscope.plans import inputs


def match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return val.match_keys(inputs.prices(spark, data_dir))


def product_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return val.product_matches(inputs.declarations(spark, data_dir), inputs.table(spark, data_dir, "product_map"))


def reference_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.references(spark, data_dir)


def valuation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every declaration valued against the all-time reference prices, by lookups alone."""
    return val.value_declarations(
        inputs.declarations(spark, data_dir),
        inputs.table(spark, data_dir, "product_map"),
        inputs.references(spark, data_dir),
        inputs.table(spark, data_dir, "fx_rates"),
    )


def risk_by_hs_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return val.risk_by_hs_code(valuation_rows(spark, data_dir))


def verdict_vs_revaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    return val.verdict_vs_revaluation(valuation_rows(spark, data_dir))


def verdict_backtest_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return val.verdict_backtest_by_month(valuation_rows(spark, data_dir))


def inspection_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return val.inspection_shortlist(valuation_rows(spark, data_dir))


def valuation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return val.valuation_coverage(valuation_rows(spark, data_dir), inputs.table(spark, data_dir, "hs_codes"))


def ratio_by_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    return val.ratio_by_partner(valuation_rows(spark, data_dir))


def unit_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return val.unit_value_outliers(inputs.declarations(spark, data_dir), inputs.table(spark, data_dir, "fx_rates"))


def declaration_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    from tariffscope.operators.risk import declaration_risk_score as score

    return score(
        inputs.declarations(spark, data_dir),
        inputs.table(spark, data_dir, "product_map"),
        inputs.references(spark, data_dir),
        inputs.table(spark, data_dir, "fx_rates"),
        inputs.table(spark, data_dir, "hs_codes"),
        inputs.table(spark, data_dir, "countries"),
    )


def partner_family_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    return val.partner_family_valuation(valuation_rows(spark, data_dir), inputs.table(spark, data_dir, "hs_codes"))


def undervaluation_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    return val.undervaluation_recovery(valuation_rows(spark, data_dir))


def comparable_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    return asof.comparable_valuation(inputs.declarations(spark, data_dir), inputs.table(spark, data_dir, "fx_rates"))
