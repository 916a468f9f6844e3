"""Stored listing pages -> product cards -> price records.

The crawler's rules, re-expressed over a crawl log:

* triage: a fetch is usable if its status is 200 and no fetch of the same
  crawl with a fetch_seq at most its own was blocked (403 or 429);
* extraction: cards of usable pages, with raw fields, resolved URL and
  parsed price;
* validation, then cap, then deduplication: a card needs an href, a parsed
  price and a model name; per (crawl, category) the first N valid cards are
  kept; per crawl, the first kept card of each URL survives and the others
  are dropped without their slot being refilled.

All order-dependent steps are windows partitioned by crawl, and every step
after extraction runs on one hash partitioning by ``crawl_id``: the fetch log
and the extracted cards are unioned and shuffled once, so de-duplication of
logged-twice fetches, triage, cap and URL de-duplication need no further
shuffle. A crawl has a handful of pages, so no partition grows with the data.
"""

from __future__ import annotations

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tariffscope.functions import cards as _cards_module
from tariffscope.functions.cards import extract_cards
from tariffscope.functions.parsing import parse_price_amount, parse_price_currency
from tariffscope.functions.text import strip_unicode
from tariffscope.schemas import (
    DEFAULT_CARDS_PER_CATEGORY,
    DEFAULT_CURRENCY,
    DEFAULT_PRICE_TYPE,
    DEFAULT_SHOP_BASE,
    DEFAULT_SITE_SOURCE,
)

# HTTP statuses by which the shop blocks the crawler: that fetch and all later ones of the crawl are unusable.
BLOCKING_STATUSES = [403, 429]

RAW_CARD_SCHEMA = T.StructType(
    [
        T.StructField("crawl_id", T.LongType()),
        T.StructField("fetch_seq", T.IntegerType()),
        T.StructField("card_pos", T.IntegerType()),
        T.StructField("href", T.StringType()),
        T.StructField("brand_attr", T.StringType()),
        T.StructField("name_attr", T.StringType()),
        T.StructField("name_text", T.StringType()),
        T.StructField("price_text", T.StringType()),
    ]
)
PAGES_AT_ONCE = 32
# A worker holds many of its task's pages at once, so tasks get few of them.
PARSING_TASKS = 128  # at least
_RAW_FIELDS = ["href", "brand_attr", "name_attr", "name_text", "price_text"]


def _extract_batches(batches):
    """The cards of a few pages at a time: as Python objects they take far more memory than the pages of a batch."""
    schema = to_arrow_schema(RAW_CARD_SCHEMA)
    for batch in batches:
        for start in range(0, len(batch), PAGES_AT_ONCE):
            out = {name: [] for name in schema.names}
            pages = batch.slice(start, PAGES_AT_ONCE)
            for crawl_id, fetch_seq, html in zip(*(pages[name].to_pylist() for name in ("crawl_id", "fetch_seq", "html"))):
                for pos, card in enumerate(extract_cards(html)):
                    out["crawl_id"].append(crawl_id)
                    out["fetch_seq"].append(fetch_seq)
                    out["card_pos"].append(pos)
                    for name in _RAW_FIELDS:
                        out[name].append(card[name])
            yield pa.RecordBatch.from_pydict(out, schema)
        # Else these pages would stay while the next batch is read.
        batch = pages = None


def _ship_parser() -> None:
    """Pickle the parser by value, so executors need not have this package installed."""
    cloudpickle.register_pickle_by_value(_cards_module)
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def raw_cards(pages: DataFrame) -> DataFrame:
    """One row per card of every status-200 page (copies of a page included).

    Parsing costs far more than moving a page, so pages are spread evenly
    first, however few files they come from. Their number of tasks is given, as
    Spark would otherwise join small ones until they hold many pages. It follows
    the session's shuffle partitions, so that tasks need not grow with the table.
    """
    _ship_parser()
    tasks = max(PARSING_TASKS, int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ok = pages.where(F.col("status") == 200).select("crawl_id", "fetch_seq", "html")
    return ok.repartition(tasks, "crawl_id", "fetch_seq").mapInArrow(_extract_batches, RAW_CARD_SCHEMA)


def interpret_cards(cards: DataFrame, base_url: str = DEFAULT_SHOP_BASE) -> DataFrame:
    """Resolve the URL, fall back to the name text, parse the price (JVM-side)."""
    href = F.col("href")
    name_attr = strip_unicode(F.coalesce(F.col("name_attr"), F.lit("")))
    return cards.withColumns(
        {
            "url": F.when(href.startswith("http"), href).otherwise(F.concat(F.lit(base_url), href)),
            "marque": strip_unicode(F.coalesce(F.col("brand_attr"), F.lit(""))),
            "modele": F.when(name_attr != "", name_attr).otherwise(F.coalesce(F.col("name_text"), F.lit(""))),
            "prix": parse_price_amount("price_text"),
            "devise": parse_price_currency("price_text"),
        }
    )


def crawl_rows(pages: DataFrame) -> DataFrame:
    """A row for each fetch, with ``card_pos`` NULL, and for each card: what a page tells by itself."""
    fetch_cols = ["crawl_id", "fetch_seq", "categorie", "status", "fetched_on"]
    fetches = pages.select(*fetch_cols)
    cards = raw_cards(pages)
    fetch_rows = fetches.select(
        *fetch_cols,
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_CARD_SCHEMA.fields if f.name not in ("crawl_id", "fetch_seq")],
    )
    card_rows = cards.select(
        "crawl_id",
        "fetch_seq",
        F.lit(None).cast("string").alias("categorie"),
        F.lit(None).cast("int").alias("status"),
        F.lit(None).cast("date").alias("fetched_on"),
        *[c for c in RAW_CARD_SCHEMA.fieldNames() if c not in ("crawl_id", "fetch_seq")],
    )
    return fetch_rows.unionByName(card_rows)


def settle_crawls(rows: DataFrame, base_url: str = DEFAULT_SHOP_BASE) -> DataFrame:
    """``crawl_rows`` of whole crawls, in any order and repeated or not, de-duplicated and triaged.

    Card rows carry the interpreted card. Every row has the crawl's
    ``first_block_seq`` and its fetch's ``usable``.
    """
    events = rows.repartition("crawl_id")
    # Copies of a logged fetch are identical, so are their cards.
    events = events.dropDuplicates(["crawl_id", "fetch_seq", "card_pos"])
    per_fetch = Window.partitionBy("crawl_id", "fetch_seq")
    per_crawl = Window.partitionBy("crawl_id")
    is_fetch = F.col("card_pos").isNull()
    blocked = is_fetch & F.col("status").isin(BLOCKING_STATUSES)
    events = events.withColumns(
        {
            "categorie": F.max(F.when(is_fetch, F.col("categorie"))).over(per_fetch),
            "status": F.max(F.when(is_fetch, F.col("status"))).over(per_fetch),
            "fetched_on": F.max(F.when(is_fetch, F.col("fetched_on"))).over(per_fetch),
            "first_block_seq": F.min(F.when(blocked, F.col("fetch_seq"))).over(per_crawl),
        }
    )
    usable = (F.col("status") == 200) & (
        F.col("first_block_seq").isNull() | (F.col("fetch_seq") < F.col("first_block_seq"))
    )
    return interpret_cards(events.withColumn("usable", usable), base_url)


def crawl_events(pages: DataFrame, base_url: str = DEFAULT_SHOP_BASE) -> DataFrame:
    return settle_crawls(crawl_rows(pages), base_url)


def product_cards(pages: DataFrame, base_url: str = DEFAULT_SHOP_BASE) -> DataFrame:
    """Every card of every status-200 page, with raw fields, URL, price and usability."""
    events = crawl_events(pages, base_url).where(F.col("card_pos").isNotNull())
    return events.select(
        "crawl_id",
        "fetch_seq",
        "categorie",
        "card_pos",
        "href",
        "url",
        "marque",
        "modele",
        "price_text",
        "prix",
        "devise",
        "usable",
    )


def kept_cards(events: DataFrame, cap: int = DEFAULT_CARDS_PER_CATEGORY) -> DataFrame:
    """Validate, cap per (crawl, category), then keep each URL's first card per crawl.

    Returns the surviving cards and, as ``dropped_duplicate``, the capped cards
    whose URL had been kept already (they are removed from the result by the
    caller, after counting).
    """
    order = [F.col("fetch_seq").asc(), F.col("card_pos").asc()]
    valid = events.where(
        F.col("card_pos").isNotNull()
        & F.col("usable")
        & F.col("href").isNotNull()
        & (F.col("href") != "")
        & F.col("prix").isNotNull()
        & (F.col("modele") != "")
    )
    capped = valid.withColumn(
        "__slot", F.row_number().over(Window.partitionBy("crawl_id", "categorie").orderBy(*order))
    ).where(F.col("__slot") <= cap)
    return capped.withColumn(
        "dropped_duplicate",
        F.row_number().over(Window.partitionBy("crawl_id", "url").orderBy(*order)) > 1,
    )


def price_records(
    kept: DataFrame,
    site_source: str = DEFAULT_SITE_SOURCE,
    price_type: str = DEFAULT_PRICE_TYPE,
) -> DataFrame:
    """The nine-column price record (plus crawl_id) of each surviving card."""
    return kept.where(~F.col("dropped_duplicate")).select(
        "crawl_id",
        "marque",
        "modele",
        F.col("prix").cast("decimal(10,2)").alias("prix"),
        F.coalesce(F.col("devise"), F.lit(DEFAULT_CURRENCY)).alias("devise"),
        F.lit(price_type).alias("type_prix"),
        F.lit(site_source).alias("site_source"),
        "url",
        F.date_format("fetched_on", "yyyy-MM-dd").alias("date_scraping"),
        "categorie",
    )


def pages_to_prices(pages: DataFrame, cap: int = DEFAULT_CARDS_PER_CATEGORY, base_url: str = DEFAULT_SHOP_BASE) -> DataFrame:
    """Stored pages -> price records, one per (crawl_id, url)."""
    return price_records(kept_cards(crawl_events(pages, base_url), cap))


def category_counts(kept: DataFrame, categories: DataFrame) -> DataFrame:
    """Kept products per configured category (zeros included) and duplicates skipped."""
    per_cat = kept.groupBy("categorie").agg(
        F.count_if(~F.col("dropped_duplicate")).alias("kept"),
        F.count_if(F.col("dropped_duplicate")).alias("duplicates_skipped"),
    )
    dims = categories.select("idx", "categorie")
    return (
        dims.join(per_cat, "categorie", "left")
        .select(
            "idx",
            "categorie",
            F.coalesce("kept", F.lit(0)).cast("bigint").alias("kept"),
            F.coalesce("duplicates_skipped", F.lit(0)).cast("bigint").alias("duplicates_skipped"),
        )
    )


def crawl_health(pages: DataFrame, base_url: str = DEFAULT_SHOP_BASE) -> DataFrame:
    """Per crawl: fetches, successes, errors, first block, usable pages and cards."""
    events = crawl_events(pages, base_url)
    is_fetch = F.col("card_pos").isNull()
    ok = F.col("status") == 200
    return events.groupBy("crawl_id").agg(
        F.min(F.when(is_fetch, F.col("fetched_on"))).alias("fetched_on"),
        F.count_if(is_fetch).alias("fetches"),
        F.count_if(is_fetch & ok).alias("ok_fetches"),
        F.count_if(is_fetch & (F.col("status").isNull() | ~ok)).alias("errors"),
        F.first("first_block_seq").cast("int").alias("first_block_seq"),
        F.count_if(is_fetch & F.col("usable")).alias("usable_fetches"),
        F.count_if(~is_fetch & F.col("usable")).alias("cards"),
    )

