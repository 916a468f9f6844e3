"""Layer jobs: Sources -> Bronze -> Silver -> Gold, each replacing its outputs.

Every job takes its inputs as DataFrames or paths and a lake root, writes its
datasets as new committed versions (see ``sources.lake``), and returns a small
report DataFrame. Reruns replace, never accumulate.
"""

from __future__ import annotations

import logging
import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tariffscope.config import cut_lineage
from tariffscope.operators import listings, quality, valuation
from tariffscope.operators.revisions import declaration_states, revision_winners
from tariffscope.operators.silver import silver_declarations, silver_prices
from tariffscope.schemas import BRONZE_DECLARATIONS, DEFAULT_CARDS_PER_CATEGORY, DEFAULT_SHOP_BASE, PRICE_COLUMNS
from tariffscope.sources import csv as csv_source
from tariffscope.sources import keyed, sqltable
from tariffscope.sources.digests import SourceDigest
from tariffscope.sources.lake import (
    append_batch,
    check_reachable,
    current_version,
    dataset_path,
    list_names,
    path_exists,
    publish,
    read_batches,
    read_dataset,
    touch,
    write_dataset,
)

log = logging.getLogger("tariffscope")

GOLD_DATABASE = "gold"


def _preview(df: DataFrame, key: str, label: str) -> None:
    """Log the schema and a 10-row sample ordered by key (repeatable)."""
    log.info("%s schema: %s", label, df.schema.simpleString())
    for row in df.orderBy(key).limit(10).collect():
        log.info("%s sample: %s", label, row)


# ------------------------------------------------------------ Bronze -> Silver

def _by_date(silver: DataFrame, date: str, key: str) -> DataFrame:
    """Rows dealt to files by date, so that a query for some days skips most files; ``key`` splits busy days."""
    return silver.repartitionByRange(date, key).sortWithinPartitions(date, key)


def write_silver_declarations(bronze: DataFrame, root: str) -> DataFrame:
    silver = _by_date(silver_declarations(bronze), "DATE_DEPOT", "id")
    return publish(silver, dataset_path(root, "silver", "declarations"))


def write_silver_prices(bronze: DataFrame, root: str) -> DataFrame:
    return publish(_by_date(silver_prices(bronze), "date_scraping", "url"), dataset_path(root, "silver", "prices"))


def bronze_to_silver(
    bronze_declarations: DataFrame,
    bronze_prices: DataFrame,
    root: str,
    expected_declarations: int | None = None,
    expected_prices: int | None = None,
    url_prefix: str = DEFAULT_SHOP_BASE,
    show_preview: bool = True,
) -> DataFrame:
    """Standardise both Bronze datasets into Silver and report on their quality.

    Returns (dataset, check, value, pct): bronze_rows, silver_rows,
    null_<column>, duplicate_rows, and for prices invalid_urls and
    invalid_prices. The report of each dataset is computed from the written
    Silver copy in one pass.
    """
    reports = []
    for name, bronze, writer, report, expected, key in (
        ("declarations", bronze_declarations, write_silver_declarations, quality.declarations_quality, expected_declarations, "id"),
        ("prices", bronze_prices, write_silver_prices, lambda s: quality.prices_quality(s, url_prefix), expected_prices, "url"),
    ):
        silver = writer(bronze, root)
        counts = quality.row_count_check(bronze, expected, name).first()
        if not counts["matches"]:
            log.warning("%s: %s Bronze rows, expected %s; carrying the real count", name, counts["rows"], expected)
        if show_preview:
            _preview(silver, key, f"silver {name}")
        bronze_row = silver.sparkSession.createDataFrame(
            [(name, "bronze_rows", int(counts["rows"]), None)], "dataset string, check string, value bigint, pct double"
        )
        reports.append(bronze_row.unionByName(report(silver)))
    out = reports[0].unionByName(reports[1])
    return out


# ------------------------------------------------------------ Sources -> Bronze

def sources_to_bronze(
    spark: SparkSession,
    root: str,
    declarations_table: str,
    prices_csv: str,
    database: str | None = None,
    jdbc_url: str | None = None,
    jdbc_properties: dict[str, str] | None = None,
    jdbc_partitions: int | None = None,
) -> DataFrame:
    """Land the declarations SQL table and the price CSV as Bronze Parquet.

    Checks the lake is reachable and both sources exist before writing; writes
    each source unchanged; reads each Bronze copy back and fails, leaving the
    previous copy current, unless its rows and ordered column names are those
    that were read. Each source is read once. With ``jdbc_url`` the table is read from that database, over
    ``jdbc_partitions`` connections at once.
    """
    check_reachable(spark, root)
    declarations = sqltable.read_table(
        spark, declarations_table, database, jdbc_url, jdbc_properties, num_partitions=jdbc_partitions
    )
    prices = csv_source.read_price_csv(spark, prices_csv)
    rows = []
    for name, source, key in (("declarations", declarations, "id"), ("prices", prices, None)):
        read = SourceDigest(source, key)
        version = write_dataset(read.observed, dataset_path(root, "bronze", name), check=read.check)
        size = spark.read.format("binaryFile").load(version).where(F.col("path").endswith(".parquet")).agg(
            F.sum("length")
        ).first()[0]
        rows.append((name, read.rows, read.rows, True, int(size or 0)))
    return spark.createDataFrame(
        rows, "dataset string, source_rows bigint, bronze_rows bigint, columns_match boolean, bytes bigint"
    )


def refresh_declarations_table(
    declarations: DataFrame,
    table: str = "declarations",
    database: str | None = None,
    jdbc_url: str | None = None,
    jdbc_properties: dict[str, str] | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Full refresh of the declarations SQL table; reports the count read back."""
    cols = [f.name for f in BRONZE_DECLARATIONS.fields]
    written = sqltable.refresh_table(
        declarations.select(*cols), table, database, url=jdbc_url, properties=jdbc_properties, folder=folder
    )
    return declarations.sparkSession.createDataFrame([(table, written)], "table_name string, rows_written bigint")


# ------------------------------------------------------------- Silver -> Gold

def silver_to_gold(
    silver_decl: DataFrame,
    silver_px: DataFrame,
    product_map: DataFrame,
    fx_rates: DataFrame,
    root: str,
    low: float = valuation.DEFAULT_LOW,
    high: float = valuation.DEFAULT_HIGH,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write the product matches, the reference prices and the valuation fact to Gold.

    Returns (report, matches, fact), the last two read back from Gold.
    """
    matches = publish(
        valuation.product_matches(silver_decl, product_map), dataset_path(root, "gold", "product_matches")
    )
    refs = publish(valuation.reference_prices(silver_px), dataset_path(root, "gold", "reference_prices"))
    fact = publish(
        valuation.value_declarations(silver_decl, product_map, refs, fx_rates, low, high),
        dataset_path(root, "gold", "fct_declarations_valuation"),
    )
    spark = silver_decl.sparkSession
    report = spark.createDataFrame(
        [("product_matches", matches.count()), ("fct_declarations_valuation", fact.count())],
        "dataset string, rows bigint",
    )
    return report, matches, fact


MARTS = {"mart_risk_by_hs_code": valuation.risk_by_hs_code, "mart_daily_kpis": valuation.daily_kpis}


def publish_mart(fact: DataFrame, name: str, root: str, database: str = GOLD_DATABASE) -> DataFrame:
    """Compute one of ``MARTS`` from valued declarations and replace its table in ``database``."""
    folder = f"{root}/warehouse/{database}.db"
    sqltable.ensure_database(fact.sparkSession, database, folder)
    return sqltable.replace_table(MARTS[name](fact), name, database, f"{folder}/{name}")


STAGING_VIEWS = {
    "stg_declarations": ("silver", "declarations"),
    "stg_market_prices": ("silver", "prices"),
    "stg_product_matches": ("gold", "product_matches"),
}


def gold_marts(spark: SparkSession, root: str, database: str = GOLD_DATABASE) -> DataFrame:
    """Staging views, Gold mart tables and the positive declared value data test.

    The views and the fact table show the current versions in the lake; they are
    kept in the catalog, so that other sessions find them.
    Returns (name, kind, rows); a failing data test is reported, not raised.
    """
    rows = []
    for name, dataset in STAGING_VIEWS.items():
        view = sqltable.view_over(spark, current_version(spark, dataset_path(root, *dataset)), name)
        rows.append((name, "view", view.count()))
    sqltable.ensure_database(spark, database, f"{root}/warehouse/{database}.db")
    version = current_version(spark, dataset_path(root, "gold", "fct_declarations_valuation"))
    fact = sqltable.table_over(spark, version, "fct_declarations_valuation", database)
    rows.append(("fct_declarations_valuation", "table", fact.count()))
    for name in MARTS:
        rows.append((name, "table", publish_mart(fact, name, root, database).count()))
    failures = quality.positive_declared_value_failures(spark.table("stg_declarations")).count()
    if failures:
        log.warning("data test assert_positive_declared_value: %d failing rows", failures)
    rows.append(("assert_positive_declared_value", "test", failures))
    return spark.createDataFrame(rows, "name string, kind string, rows bigint")


def revisions_to_gold(
    fact: DataFrame, revisions: DataFrame, product_map: DataFrame, references: DataFrame, fx_rates: DataFrame, root: str
) -> DataFrame:
    """Carry the declarations' change feed into the valuation fact and its marts; list what changed.

    Only revised declarations are valued again. ``fact`` is the valuation
    before; applying revisions that it already holds changes nothing. The new
    fact counts once it is complete, and the marts follow from it, so a stopped
    run is simply run again. Returns (id, change, old and new VALEUR and verdict).
    """
    winners = cut_lineage(revision_winners(revisions))
    ids = winners.select("id")
    revised = cut_lineage(
        valuation.value_declarations(winners.where("op <> 'D'"), product_map, references, fx_rates).select(fact.columns)
    )
    before = cut_lineage(fact.join(ids, "id", "left_semi").select(fact.columns))
    path = dataset_path(root, "gold", "fct_declarations_valuation")
    after = publish(fact.join(ids, "id", "left_anti").unionByName(revised), path)
    for name in MARTS:
        publish_mart(after, name, root)
    row = F.struct(*fact.columns)
    old, new = before.select("id", row.alias("old")), revised.select("id", row.alias("new"))
    change = F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "deleted").otherwise("updated")
    return old.join(new, "id", "full").where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "id",
        change.alias("change"),
        F.col("old.VALEUR").alias("old_valeur"),
        F.col("new.VALEUR").alias("new_valeur"),
        F.col("old.verdict").alias("old_verdict"),
        F.col("new.verdict").alias("new_verdict"),
    )


# ---------------------------------------------------------------- listings

def pages_to_prices(
    pages: DataFrame,
    categories: DataFrame,
    output: str,
    cap: int = DEFAULT_CARDS_PER_CATEGORY,
    base_url: str = DEFAULT_SHOP_BASE,
) -> tuple[DataFrame, DataFrame]:
    """Stored pages -> price CSV at ``output`` (replacing it), plus counts.

    Returns (records, counts): the price records with their crawl_id, and the
    kept and skipped-duplicate counts per configured category. An empty result
    raises and keeps the previous CSV.
    """
    # The cards are parsed once: the CSV write, the counts and the returned
    # records all read this checkpoint.
    kept = cut_lineage(listings.kept_cards(listings.crawl_events(pages, base_url), cap))
    records = listings.price_records(kept)
    csv_source.write_price_csv(records, output, PRICE_COLUMNS)
    counts = listings.category_counts(kept, categories)
    for row in counts.collect():
        log.info("category %s: %d kept, %d duplicates skipped", row["categorie"], row["kept"], row["duplicates_skipped"])
    return records, counts


def pages_to_gold(
    pages: DataFrame, categories: DataFrame, silver_decl: DataFrame, product_map: DataFrame, fx_rates: DataFrame, root: str
) -> DataFrame:
    """Carry stored pages through every layer and value the declarations against their prices.

    Pages without any price record raise before anything is written. Returns
    the reference price and the verdicts of each category.
    """
    spark, csv = pages.sparkSession, dataset_path(root, "landing", "price_csv")
    pages_to_prices(pages, categories, csv)
    landed = csv_source.read_price_csv(spark, current_version(spark, csv))
    silver_px = write_silver_prices(publish(landed, dataset_path(root, "bronze", "prices")), root)
    _, _, fact = silver_to_gold(silver_decl, silver_px, product_map, fx_rates, root)
    references = read_dataset(spark, dataset_path(root, "gold", "reference_prices"))
    return valuation.valuation_by_category(fact, references, categories)


# ------------------------------------------------------------- incremental

def incremental_silver(bronze: DataFrame, path: str) -> DataFrame:
    """Append the standardised declarations above the high-water mark.

    The high-water mark is the largest id already in the committed batches,
    so it is kept with the data: a stopped run commits nothing and its rerun
    takes the same rows again. Returns the whole Silver dataset.
    """
    spark = bronze.sparkSession
    loaded = read_batches(spark, path)
    if loaded is None:
        fresh = bronze
    else:
        hwm = loaded.agg(F.max("id")).first()[0]
        fresh = bronze if hwm is None else bronze.where(F.col("id") > F.lit(hwm))
    batch = silver_declarations(fresh)
    if loaded is None or not batch.isEmpty():
        append_batch(batch, path)
    return read_batches(spark, path)


def declaration_history(bronze: DataFrame, revisions: DataFrame, path: str) -> DataFrame:
    """Every state of every declaration, with the time it was valid.

    New declarations and revisions are added to those of earlier runs. The
    history follows from all of them, so loading some again changes nothing,
    and a run that stopped halfway is simply run again.
    """
    silver, changes = incremental_silver(bronze, f"{path}/extracted"), f"{path}/changes"
    moments = ("id", "extracted_at")
    keyed.merge(revisions, changes, keys=moments)
    states = declaration_states(silver, keyed.read_revisions(bronze.sparkSession, changes, moments))
    return publish(states, f"{path}/states")


# ------------------------------------------------------------ versioned Silver

def load_revisions_by_month(
    bronze: DataFrame, revisions: DataFrame, path: str, keep: int = keyed.KEPT_VERSIONS
) -> DataFrame:
    """Silver declarations in monthly versions, of which the newest ``keep`` stay.

    Version 0 holds the declarations as extracted; each month (UTC) with
    revisions makes the next one. Months that are loaded already are passed
    over, so a stopped run goes on where it was. Returns (version, month, rows,
    assessed_total) for every version that can be read.
    """
    spark = bronze.sparkSession
    silver, changes = incremental_silver(bronze, f"{path}/extracted"), f"{path}/changes"
    if not keyed.version_numbers(spark, changes):
        keyed.add_version(spark, changes, [])
    loaded = keyed.read_version(spark, changes)["label"] or ""
    utc = F.to_utc_timestamp("extracted_at", F.current_timezone())
    months = revisions.select(F.date_format(utc, "yyyy-MM").alias("month")).distinct().where(F.col("month") > loaded)
    for month in sorted(row["month"] for row in months.collect()):
        start = F.lit(f"{month}-01 00:00:00Z").cast("timestamp")
        following = f"{int(month[:4]) + month.endswith('12')}-{int(month[5:]) % 12 + 1:02d}"
        end = F.lit(f"{following}-01 00:00:00Z").cast("timestamp")
        keyed.merge(revisions.where((F.col("extracted_at") >= start) & (F.col("extracted_at") < end)), changes, month)
        keyed.clean_up(spark, changes, keep)
    # Once more for the files of the versions forgotten last.
    keyed.clean_up(spark, changes, keep)
    kept = [
        keyed.read_current(silver, changes, number)
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("VALEUR").alias("assessed_total"))
        .select(
            F.lit(number).alias("version"),
            F.lit(keyed.read_version(spark, changes, number)["label"]).cast("string").alias("month"),
            "rows",
            "assessed_total",
        )
        for number in keyed.version_numbers(spark, changes)
    ]
    return reduce(DataFrame.union, kept)


# ---------------------------------------------------------- partitioned Silver

def silver_by_month(bronze: DataFrame, path: str) -> DataFrame:
    """Write Silver declarations partitioned by filing month; rows per partition.

    Each run writes a new complete version, so partitions of earlier runs are
    never mixed in. Rows with no date go to the NULL partition.
    """
    silver = silver_declarations(bronze).withColumn("month", F.date_format("DATE_DEPOT", "yyyy-MM"))
    version = write_dataset(silver, path, partition_by=["month"])
    back = silver.sparkSession.read.parquet(version)
    return back.groupBy("month").agg(F.count(F.lit(1)).alias("rows"))


# ------------------------------------------------------------- full refresh

REFRESH_STAGES = ("sources_to_bronze", "bronze_to_silver", "silver_to_gold", "gold_marts")


def _run_folder(spark: SparkSession, root: str) -> str:
    """The unfinished refresh run to resume, or a new run folder."""
    base = f"{root}/_refresh"
    runs = list_names(spark, base, "run-")
    if runs:
        last = f"{base}/{runs[-1]}"
        if not path_exists(spark, f"{last}/complete"):
            return last
    return f"{base}/run-{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def lake_refresh(
    spark: SparkSession,
    root: str,
    declarations_table: str,
    prices_csv: str,
    product_map: DataFrame,
    fx_rates: DataFrame,
    database: str | None = None,
    stop_after: str | None = None,
    jdbc_url: str | None = None,
    jdbc_properties: dict[str, str] | None = None,
    jdbc_partitions: int | None = None,
) -> DataFrame:
    """Sources -> Bronze -> Silver -> Gold in order, resumable after a stop.

    Each stage writes new committed versions and then a stage marker in the
    run folder; a restart resumes the unfinished run at the first stage
    without a marker. Later stages read the current versions written by the
    earlier ones, so a resumed run ends with the same datasets as an
    uninterrupted one. ``stop_after`` ends the run early (for operations).
    Returns (layer, dataset, rows).
    """
    run = _run_folder(spark, root)

    def done(stage: str) -> bool:
        return path_exists(spark, f"{run}/{stage}")

    for stage in REFRESH_STAGES:
        if done(stage):
            continue
        if stage == "sources_to_bronze":
            sources_to_bronze(
                spark, root, declarations_table, prices_csv, database, jdbc_url, jdbc_properties, jdbc_partitions
            )
        elif stage == "bronze_to_silver":
            bronze_to_silver(
                read_dataset(spark, dataset_path(root, "bronze", "declarations")),
                read_dataset(spark, dataset_path(root, "bronze", "prices")),
                root,
                show_preview=False,
            ).collect()
        elif stage == "silver_to_gold":
            silver_to_gold(
                read_dataset(spark, dataset_path(root, "silver", "declarations")),
                read_dataset(spark, dataset_path(root, "silver", "prices")),
                product_map,
                fx_rates,
                root,
            )
        elif stage == "gold_marts":
            gold_marts(spark, root).collect()
        touch(spark, f"{run}/{stage}")
        if stop_after == stage:
            return lake_inventory(spark, root, include_marts=done("gold_marts"))
    touch(spark, f"{run}/complete")
    return lake_inventory(spark, root)


def reconcile_declarations(source: DataFrame, root: str) -> DataFrame:
    """Rows, distinct ids, filled dates and filled declared values of the source and of each layer's declarations."""
    spark = source.sparkSession
    layers = {"source": source}
    for layer, name in (("bronze", "declarations"), ("silver", "declarations"), ("gold", "fct_declarations_valuation")):
        layers[layer] = read_dataset(spark, dataset_path(root, layer, name))
    counts = [
        rows.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("id").alias("ids"),
            F.count("DATE_DEPOT").alias("dates"),
            F.count("VALEUR_INITIALE").alias("declared_values"),
        ).select(F.lit(layer).alias("layer"), "*")
        for layer, rows in layers.items()
    ]
    return reduce(DataFrame.union, counts)


LAKE_DATASETS = (
    ("bronze", "declarations"),
    ("bronze", "prices"),
    ("silver", "declarations"),
    ("silver", "prices"),
    ("gold", "product_matches"),
    ("gold", "fct_declarations_valuation"),
)


def lake_inventory(
    spark: SparkSession, root: str, database: str = GOLD_DATABASE, include_marts: bool = True
) -> DataFrame:
    """Row counts of the current version of every lake dataset and mart table."""
    rows = []
    for layer, name in LAKE_DATASETS:
        path = dataset_path(root, layer, name)
        if current_version(spark, path) is not None:
            rows.append((layer, name, read_dataset(spark, path).count()))
    for name in MARTS if include_marts else ():
        if spark.catalog.tableExists(f"`{database}`.`{name}`"):
            rows.append(("gold", name, spark.table(f"`{database}`.`{name}`").count()))
    return spark.createDataFrame(rows, T.StructType([
        T.StructField("layer", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]))
