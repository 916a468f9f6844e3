"""The command-line entry point runs the layer jobs with locations as parameters."""

from __future__ import annotations

from tariffscope import cli
from tariffscope.sources.lake import committed_versions, read_dataset
from tests.conftest import sf_dir


def test_bronze_to_silver_and_pages_to_prices(spark, scratch_dir):
    d = sf_dir("sf0.001")
    lake = f"{scratch_dir}/lake"
    args = ["bronze-to-silver", "--declarations", f"{d}/declarations.parquet", "--prices", f"{d}/price_listings.parquet",
            "--lake", lake, "--expected-declarations", "1"]
    assert cli.main(args, spark) == 0
    assert read_dataset(spark, f"{lake}/silver/declarations").count() == spark.read.parquet(f"{d}/declarations.parquet").count()
    out = f"{scratch_dir}/csv"
    args = ["pages-to-prices", "--pages", f"{d}/listing_pages.parquet", "--categories", f"{d}/categories.parquet",
            "--output", out, "--cap", "5"]
    assert cli.main(args, spark) == 0
    assert len(committed_versions(spark, out)) == 1
