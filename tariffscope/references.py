"""Reference prices kept up to date file by file.

Prices are counted once per category and value. The counts of new files are
added to those of earlier ones, and exact medians follow from the counts, so a
price history is never read twice. Prices have two decimals, which keeps the
counts small however many rows they stand for.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffscope.operators.silver import silver_prices
from tariffscope.operators.stats import weighted_median
from tariffscope.operators.valuation import priced
from tariffscope.sources.lake import current_version, publish

log = logging.getLogger("tariffscope")

# A file that is written anew changes its size or time, and so its identity.
_FILE = "concat_ws(' ', _metadata.file_path, _metadata.file_size, unix_micros(_metadata.file_modification_time))"


def price_counts(bronze: DataFrame, path: str) -> DataFrame:
    """(categorie, prix, n) over all priced rows of ``bronze``, a table read from files.

    The dataset at ``path`` holds the counts and the files behind them, so that
    both change together. Where a counted file has gone or changed, all are
    counted again.
    """
    spark = bronze.sparkSession
    files = bronze.select(F.expr(_FILE).alias("file")).distinct()
    version, fresh, counts = current_version(spark, path), bronze, None
    if version is not None:
        stored = spark.read.parquet(version)
        counts = stored.where("file IS NULL").drop("file")
        # Spark's driver lists the files of every table anyway.
        known, present = ({row["file"] for row in own.collect()} for own in (stored.select("file").where("file IS NOT NULL"), files))
        if known <= present:
            log.info("%d new price files to count", len(present - known))
            if known == present:
                return counts
            fresh = bronze.where(F.expr(_FILE).isin(sorted(present - known)))
        else:
            log.info("a counted price file has changed; counting all again")
            counts = None
    rows = priced(silver_prices(fresh.select("categorie", "prix"))).select("categorie", "prix", F.lit(1).cast("bigint").alias("n"))
    counted = rows.groupBy("categorie", "prix").agg(F.sum("n").alias("n"))
    if counts is not None:
        counted = counted.unionByName(counts).groupBy("categorie", "prix").agg(F.sum("n").alias("n"))
    return publish(counted.unionByName(files, allowMissingColumns=True), path).where("file IS NULL").drop("file")


def reference_prices(counts: DataFrame) -> DataFrame:
    """Median positive price and listing count per category (exact)."""
    medians = weighted_median(counts, ["categorie"], "prix", "n", "prix_reference", compact_first=False)
    return medians.select("categorie", "prix_reference", F.col("n").alias("listings"))
