"""Query functions over invoice articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffscope.config import lake_root
from tariffscope.operators import invoices, tariff_codes
from tariffscope.plans import inputs
from tariffscope.sources.lake import dataset_path, publish, publish_model


def _items(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.table(spark, data_dir, "declaration_items")


def item_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The market product that each article names, stored in Gold."""
    matches = invoices.item_matches(_items(spark, data_dir), inputs.prices(spark, data_dir))
    return publish(matches, dataset_path(lake_root(spark, data_dir), "gold", "item_matches"))


def invoice_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declarations valued article by article, stored in Gold."""
    valued = invoices.invoice_valuation(
        _items(spark, data_dir),
        item_matches(spark, data_dir),
        inputs.declarations(spark, data_dir),
        inputs.table(spark, data_dir, "fx_rates"),
    )
    return publish(valued, dataset_path(lake_root(spark, data_dir), "gold", "fct_invoice_valuation"))


def invoice_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return invoices.invoice_reconciliation(_items(spark, data_dir), inputs.declarations(spark, data_dir))


def tariff_code_model(spark: SparkSession, data_dir: str, test_mod: int = 5) -> DataFrame:
    """Learn tariff codes from four fifths of the invoices, keep the model, and score the other articles."""
    labelled = tariff_codes.labelled_items(
        _items(spark, data_dir), inputs.declarations(spark, data_dir), inputs.table(spark, data_dir, "hs_codes")
    )
    held_out = F.col("declaration_id") % test_mod == 0
    model = tariff_codes.fit_tariff_codes(labelled.where(~held_out))
    publish_model(spark, model, dataset_path(lake_root(spark, data_dir), "models", "tariff_codes"))
    return tariff_codes.score_tariff_codes(model, labelled.where(held_out))
