"""Query functions of the layer jobs: they write lake datasets, then report.

The lake lives under ``config.lake_root(spark, data_dir)``, so reruns over the
same data folder replace the same datasets. Bronze is the data folder's tables
as extracted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tariffscope import jobs
from tariffscope.config import lake_root
from tariffscope.operators import conform, features, quality, schema_tests, valuation
from tariffscope.plans import inputs
from tariffscope.plans.valuation import valuation_rows
from tariffscope.sources.lake import dataset_path, publish
from tariffscope.sources.sqltable import ensure_database
from tariffscope.sources.tables import read_table


def _root(spark: SparkSession, data_dir: str) -> str:
    return lake_root(spark, data_dir)


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.bronze_to_silver(
        read_table(spark, data_dir, "declarations"),
        read_table(spark, data_dir, "price_listings"),
        _root(spark, data_dir),
    )


def silver_declarations(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.write_silver_declarations(read_table(spark, data_dir, "declarations"), _root(spark, data_dir))


def silver_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.write_silver_prices(read_table(spark, data_dir, "price_listings"), _root(spark, data_dir))


def silver_declarations_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    path = dataset_path(_root(spark, data_dir), "silver", "declarations_by_month")
    return jobs.silver_by_month(read_table(spark, data_dir, "declarations"), path)


def declaration_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    quarantine = quality.declaration_quarantine(inputs.declarations(spark, data_dir))
    return publish(quarantine, dataset_path(_root(spark, data_dir), "silver", "declarations_quarantine"))


def declarations_incremental_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    path = dataset_path(_root(spark, data_dir), "silver", "declarations_incremental")
    return jobs.incremental_silver(read_table(spark, data_dir, "declarations"), path)


def product_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    matches = valuation.product_matches(inputs.declarations(spark, data_dir), read_table(spark, data_dir, "product_map"))
    return publish(matches, dataset_path(_root(spark, data_dir), "gold", "product_matches"))


def declaration_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    path = dataset_path(_root(spark, data_dir), "gold", "fct_declarations_valuation")
    return publish(valuation_rows(spark, data_dir), path)


def risk_by_hs_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.publish_mart(valuation_rows(spark, data_dir), "mart_risk_by_hs_code", _root(spark, data_dir))


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.publish_mart(valuation_rows(spark, data_dir), "mart_daily_kpis", _root(spark, data_dir))


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    report, _, _ = jobs.silver_to_gold(
        inputs.declarations(spark, data_dir),
        inputs.prices(spark, data_dir),
        read_table(spark, data_dir, "product_map"),
        read_table(spark, data_dir, "fx_rates"),
        _root(spark, data_dir),
    )
    return report


def gold_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _root(spark, data_dir)
    silver_decl = jobs.write_silver_declarations(read_table(spark, data_dir, "declarations"), root)
    silver_px = jobs.write_silver_prices(read_table(spark, data_dir, "price_listings"), root)
    jobs.silver_to_gold(
        silver_decl, silver_px, read_table(spark, data_dir, "product_map"), read_table(spark, data_dir, "fx_rates"), root
    )
    return jobs.gold_marts(spark, root)


def pages_to_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    records, _ = jobs.pages_to_prices(
        read_table(spark, data_dir, "listing_pages"),
        read_table(spark, data_dir, "categories"),
        dataset_path(_root(spark, data_dir), "landing", "price_csv"),
    )
    return records


def pages_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The market as the stored pages show it. Its layers are kept apart from those of the scraped price table."""
    return jobs.pages_to_gold(
        read_table(spark, data_dir, "listing_pages"),
        read_table(spark, data_dir, "categories"),
        inputs.declarations(spark, data_dir),
        read_table(spark, data_dir, "product_map"),
        read_table(spark, data_dir, "fx_rates"),
        f"{_root(spark, data_dir)}/from_pages",
    )


def declaration_features(spark: SparkSession, data_dir: str) -> DataFrame:
    known = features.declaration_features(inputs.declarations(spark, data_dir), read_table(spark, data_dir, "fx_rates"))
    return publish(known, dataset_path(_root(spark, data_dir), "gold", "declaration_features"))


def declarations_sql_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh of the declarations SQL table in the session catalog.

    The table lives in database ``customs_source``, whose folder is in the
    lake; with a JDBC URL the same job refreshes a database table instead.
    """
    root = _root(spark, data_dir)
    ensure_database(spark, "customs_source", f"{root}/warehouse/customs_source.db")
    return jobs.refresh_declarations_table(
        read_table(spark, data_dir, "declarations"),
        "declarations",
        "customs_source",
        folder=f"{root}/warehouse/customs_source.db/declarations",
    )


def conformed_declarations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve misspelt codes, countries and currencies; the spellings left over are a dataset of their own."""
    silver, root = inputs.declarations(spark, data_dir), _root(spark, data_dir)
    lookups = [read_table(spark, data_dir, name) for name in ("hs_codes", "countries", "fx_rates")]
    conformed = publish(conform.conformed_declarations(silver, *lookups), dataset_path(root, "silver", "declarations_conformed"))
    publish(conform.unresolved_spellings(silver, conformed), dataset_path(root, "silver", "unresolved_spellings"))
    return conformed


def gold_schema_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    fact, root = declaration_valuation(spark, data_dir), _root(spark, data_dir)
    marts = [jobs.publish_mart(fact, name, root) for name in ("mart_risk_by_hs_code", "mart_daily_kpis")]
    lookups = [read_table(spark, data_dir, name) for name in ("hs_codes", "countries", "fx_rates")]
    return schema_tests.gold_schema_tests(fact, *marts, *lookups)


def revisions_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.revisions_to_gold(
        declaration_valuation(spark, data_dir),
        read_table(spark, data_dir, "declaration_revisions"),
        read_table(spark, data_dir, "product_map"),
        inputs.references(spark, data_dir),
        read_table(spark, data_dir, "fx_rates"),
        _root(spark, data_dir),
    )
