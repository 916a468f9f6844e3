"""Inputs of the query functions: a data folder's tables, standardised.

Each query function in ``tariffscope.plans`` takes ``(spark, data_dir)``,
reads the tables it needs from ``data_dir`` and returns a lazy DataFrame.
Silver standardisation is a projection, so reading Bronze and standardising
in the same plan costs nothing over reading a stored Silver copy, and keeps
column pruning down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tariffscope.config import lake_root
from tariffscope.operators.silver import silver_declarations, silver_prices
from tariffscope.references import price_counts, reference_prices
from tariffscope.sources.lake import dataset_path, publish
from tariffscope.sources.tables import read_table


def declarations(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_declarations(read_table(spark, data_dir, "declarations"))


def prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_prices(read_table(spark, data_dir, "price_listings"))


def references(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reference prices, brought up to date and stored in Gold.

    Only price files that no earlier call has counted are read. The stored copy
    has a known size, one row per category, so the declarations it is joined to
    need no shuffle however many prices it came from.
    """
    root = lake_root(spark, data_dir)
    counts = price_counts(read_table(spark, data_dir, "price_listings"), dataset_path(root, "gold", "price_counts"))
    return publish(reference_prices(counts), dataset_path(root, "gold", "reference_prices"))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)
