"""Structured Streaming versions of the lake's incremental jobs.

Sources are the input tables read as file streams (new Parquet files in the
table's folder are new micro-batches). Every query keeps its progress and
state in a checkpoint folder under the lake root, and every sink is either
the exactly-once file sink or a ``foreachBatch`` writer whose output for a
batch id replaces itself when the batch is replayed after a failure. Each
function runs its query to the end of the available input
(``trigger(availableNow=True)``) and returns the sink's content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffscope.config import lake_root
from tariffscope.jobs import incremental_silver
from tariffscope.operators import listings, valuation
from tariffscope.operators.prices import current_prices
from tariffscope.operators.silver import business_columns, silver_declarations, silver_prices
from tariffscope.plans import inputs
from tariffscope.sources import keyed
from tariffscope.sources.lake import dataset_path, read_dataset, write_dataset
from tariffscope.sources.tables import read_table


def table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the data folder read as a file stream.

    The path is a one-file glob (``name.parque[t]``) so the stream sees the
    table's file, and any file added under that name pattern later.
    """
    schema = read_table(spark, data_dir, name).schema
    pattern = f"{data_dir.rstrip('/')}/{name}.parque[t]"
    return spark.readStream.schema(schema).parquet(pattern)


def stream_folder(spark: SparkSession, data_dir: str, name: str) -> str:
    return dataset_path(lake_root(spark, data_dir), "streams", name)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --------------------------------------------------------------- plain appends

def declarations_to_silver(stream: DataFrame, folder: str) -> None:
    """Standardise each micro-batch and append it to the Silver file sink."""
    _run(silver_declarations(stream).writeStream.format("parquet").option("path", f"{folder}/sink"), f"{folder}/checkpoint")


def stream_declarations_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = stream_folder(spark, data_dir, "declarations_to_silver")
    declarations_to_silver(table_stream(spark, data_dir, "declarations"), folder)
    return spark.read.parquet(f"{folder}/sink")


def valuation_alerts(
    stream: DataFrame, product_map: DataFrame, references: DataFrame, fx_rates: DataFrame, folder: str
) -> None:
    """Value each arriving declaration (stream-static joins) and append MINORE alerts."""
    valued = valuation.value_declarations(silver_declarations(stream), product_map, references, fx_rates)
    alerts = valued.where(F.col("verdict") == "MINORE").select("id", "CODE_NGP_INITIAL", "categorie", "ratio")
    _run(alerts.writeStream.format("parquet").option("path", f"{folder}/sink"), f"{folder}/checkpoint")


def stream_valuation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = stream_folder(spark, data_dir, "valuation_alerts")
    valuation_alerts(
        table_stream(spark, data_dir, "declarations"),
        read_table(spark, data_dir, "product_map"),
        inputs.references(spark, data_dir),
        read_table(spark, data_dir, "fx_rates"),
        folder,
    )
    return spark.read.parquet(f"{folder}/sink")


# --------------------------------------------------------- running aggregates

def daily_kpis(stream: DataFrame, fx_rates: DataFrame, folder: str) -> None:
    """Running per-date counts and dirham totals; late rows always count.

    No watermark: the state is one row per filing date, which stays small.
    Each trigger publishes the complete table as a new dataset version.
    """
    silver = valuation.with_rate(silver_declarations(stream), fx_rates)
    kpis = silver.groupBy("DATE_DEPOT").agg(
        F.count(F.lit(1)).alias("declarations"),
        F.sum(F.col("VALEUR_INITIALE").cast("double") * F.col("rate")).alias("declared_mad"),
        F.count_if(F.col("VALEUR") > F.col("VALEUR_INITIALE")).alias("revalued_up"),
    )
    result = f"{folder}/result"

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        write_dataset(batch, result)

    _run(kpis.writeStream.outputMode("complete").foreachBatch(publish_batch), f"{folder}/checkpoint")


def stream_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = stream_folder(spark, data_dir, "daily_kpis")
    daily_kpis(table_stream(spark, data_dir, "declarations"), read_table(spark, data_dir, "fx_rates"), folder)
    return read_dataset(spark, f"{folder}/result")


def current_prices_stream(stream: DataFrame, folder: str) -> None:
    """Latest known price per URL, maintained as streaming state (one row per URL).

    Update mode emits, per micro-batch, the complete new state of the URLs it
    touched, which is appended to the result; readers take each URL's newest.
    """
    state = current_prices(silver_prices(stream))
    result = f"{folder}/result"

    def append(batch: DataFrame, batch_id: int) -> None:
        keyed.append_state(batch, result, batch_id, "url")

    _run(state.writeStream.outputMode("update").foreachBatch(append), f"{folder}/checkpoint")


def stream_current_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = stream_folder(spark, data_dir, "current_prices")
    current_prices_stream(table_stream(spark, data_dir, "price_listings"), folder)
    return keyed.read_state(spark, f"{folder}/result", "url")


# ------------------------------------------------------------ change feed

def declaration_revisions(stream: DataFrame, path: str, folder: str) -> None:
    """Merge each micro-batch of revisions into the revisions stored at ``path``.

    The merge keeps the applied revision's ordering key per id, so a replayed
    or older revision never overrides a newer one.
    """

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        keyed.merge(batch, path)

    _run(stream.writeStream.foreachBatch(merge_batch), f"{folder}/checkpoint")


def stream_declaration_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = stream_folder(spark, data_dir, "declaration_revisions")
    silver = incremental_silver(read_table(spark, data_dir, "declarations"), f"{folder}/base")
    declaration_revisions(table_stream(spark, data_dir, "declaration_revisions"), f"{folder}/revisions", folder)
    return keyed.read_current(silver, f"{folder}/revisions")


# ------------------------------------------------------------ duplicates

def _business_key(df: DataFrame) -> F.Column:
    """Digest of the nine business columns; NULLs are part of the value."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in business_columns(df)])), 256)


def duplicate_declarations(stream: DataFrame, folder: str) -> DataFrame:
    """Flag declarations that repeat the business columns of one with a smaller id.

    Each micro-batch appends its ids and business keys to an exactly-once file
    sink and reads nothing back. The smallest id of a key is settled on reading,
    so it doesn't matter in which order ids arrive.
    """
    silver = silver_declarations(stream)
    keys = silver.select("id", _business_key(silver).alias("key"))
    _run(keys.writeStream.format("parquet").option("path", f"{folder}/keys"), f"{folder}/checkpoint")
    seen = stream.sparkSession.read.schema("id bigint, key string").parquet(f"{folder}/keys")
    firsts = seen.groupBy("key").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return seen.join(firsts, "key").where("id > first_id").select("id", "first_id")


def stream_duplicate_declarations(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = stream_folder(spark, data_dir, "duplicate_keys")
    return duplicate_declarations(table_stream(spark, data_dir, "declarations"), folder)


# ------------------------------------------------------------ listing pages

def pages_to_prices_stream(stream: DataFrame, folder: str) -> None:
    """Parse each arriving page once and append its fetch and cards, without the page itself."""
    _run(listings.crawl_rows(stream).writeStream.format("parquet").option("path", f"{folder}/rows"), f"{folder}/checkpoint")


def latest_records(spark: SparkSession, folder: str) -> DataFrame:
    """Price records of all pages so far.

    Blocking, caps and repeated URLs are settled here, over whole crawls, so it
    doesn't matter in which order their pages arrived.
    """
    rows = spark.read.parquet(f"{folder}/rows")
    return listings.price_records(listings.kept_cards(listings.settle_crawls(rows)))


def stream_pages_to_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = stream_folder(spark, data_dir, "pages_to_prices")
    pages_to_prices_stream(table_stream(spark, data_dir, "listing_pages"), folder)
    return latest_records(spark, folder).select(
        "crawl_id", "marque", "modele", "prix", "devise", "type_prix", "site_source", "url", "date_scraping", "categorie"
    )
