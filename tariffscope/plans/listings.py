"""Query functions over stored listing pages and scraped price rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tariffscope.operators import listings
from tariffscope.plans import inputs


def extract_product_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.product_cards(inputs.table(spark, data_dir, "listing_pages"))


def pages_to_prices_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price records of the stored pages, computed (not written)."""
    return listings.pages_to_prices(inputs.table(spark, data_dir, "listing_pages"))


def crawl_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.crawl_health(inputs.table(spark, data_dir, "listing_pages"))
