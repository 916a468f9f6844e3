"""Command-line entry point for the layer jobs (``spark-submit -m``-style use).

    spark-submit tariffscope/cli.py bronze-to-silver --declarations s3a://lake/bronze/declarations \\
        --prices s3a://lake/bronze/prices --lake s3a://lake
    spark-submit tariffscope/cli.py pages-to-prices --pages s3a://raw/listing_pages \\
        --categories s3a://raw/categories --output s3a://lake/landing/price_csv --cap 20
    spark-submit tariffscope/cli.py lake-refresh --lake s3a://lake --table declarations \\
        --database customs_source --prices-csv s3a://raw/prix_web.csv \\
        --product-map s3a://ref/product_map --fx-rates s3a://ref/fx_rates

Every location is a parameter; the session (master, object-store credentials,
``spark.checkpoint.dir``) comes from spark-submit.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from tariffscope import jobs
from tariffscope.schemas import DEFAULT_CARDS_PER_CATEGORY, DEFAULT_SHOP_BASE


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tariffscope", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    b2s = sub.add_parser("bronze-to-silver", help="standardise Bronze into Silver and report quality")
    b2s.add_argument("--declarations", required=True, help="Bronze declarations (Parquet)")
    b2s.add_argument("--prices", required=True, help="Bronze prices (Parquet)")
    b2s.add_argument("--lake", required=True, help="lake root receiving silver/")
    b2s.add_argument("--expected-declarations", type=int)
    b2s.add_argument("--expected-prices", type=int)
    b2s.add_argument("--url-prefix", default=DEFAULT_SHOP_BASE)

    p2p = sub.add_parser("pages-to-prices", help="stored listing pages to the price CSV")
    p2p.add_argument("--pages", required=True, help="listing pages (Parquet)")
    p2p.add_argument("--categories", required=True, help="category lookup (Parquet)")
    p2p.add_argument("--output", required=True, help="price CSV dataset folder")
    p2p.add_argument("--cap", type=int, default=DEFAULT_CARDS_PER_CATEGORY, help="products kept per category")
    p2p.add_argument("--base-url", default=DEFAULT_SHOP_BASE)

    jdbc = argparse.ArgumentParser(add_help=False)
    jdbc.add_argument("--jdbc-url", help="read the declarations table over JDBC instead of the catalog")
    jdbc.add_argument("--jdbc-partitions", type=int, help="number of id ranges read at once over JDBC")

    s2b = sub.add_parser("sources-to-bronze", parents=[jdbc], help="land the SQL table and the price CSV as Bronze")
    s2b.add_argument("--lake", required=True)
    s2b.add_argument("--table", required=True, help="declarations table name")
    s2b.add_argument("--database", help="catalog database of the table")
    s2b.add_argument("--prices-csv", required=True)

    full = sub.add_parser("lake-refresh", parents=[jdbc], help="sources to Gold, resuming an unfinished run")
    full.add_argument("--lake", required=True)
    full.add_argument("--table", required=True)
    full.add_argument("--database")
    full.add_argument("--prices-csv", required=True)
    full.add_argument("--product-map", required=True)
    full.add_argument("--fx-rates", required=True)
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(message)s")
    spark = spark or SparkSession.builder.appName(f"tariffscope {args.command}").getOrCreate()
    if args.command == "bronze-to-silver":
        report = jobs.bronze_to_silver(
            spark.read.parquet(args.declarations),
            spark.read.parquet(args.prices),
            args.lake,
            args.expected_declarations,
            args.expected_prices,
            args.url_prefix,
        )
    elif args.command == "pages-to-prices":
        _, report = jobs.pages_to_prices(
            spark.read.parquet(args.pages), spark.read.parquet(args.categories), args.output, args.cap, args.base_url
        )
    elif args.command == "sources-to-bronze":
        report = jobs.sources_to_bronze(
            spark,
            args.lake,
            args.table,
            args.prices_csv,
            args.database,
            jdbc_url=args.jdbc_url,
            jdbc_partitions=args.jdbc_partitions,
        )
    else:
        report = jobs.lake_refresh(
            spark,
            args.lake,
            args.table,
            args.prices_csv,
            spark.read.parquet(args.product_map),
            spark.read.parquet(args.fx_rates),
            args.database,
            jdbc_url=args.jdbc_url,
            jdbc_partitions=args.jdbc_partitions,
        )
    for row in report.collect():
        logging.info("%s", row.asDict())
    return 0


if __name__ == "__main__":
    sys.exit(main())
