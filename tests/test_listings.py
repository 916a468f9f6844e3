"""Listing pages -> cards -> price records, against a plain-Python version.

The brute-force version walks the crawl log the way a sequential scraper
would: fetch by fetch, card by card, with a seen-set per crawl.
"""

from __future__ import annotations

import datetime as dt
import re
import weakref
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
from pyspark.sql import functions as F

from tariffscope.functions.cards import extract_cards
from tariffscope.operators import listings
from tests.conftest import sf_dir

BASE = "https://shop.example"
_SPACE = re.compile(r"^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$")


def _strip(s):
    return _SPACE.sub("", s)


def _price(text):
    if not text:
        return None, None
    up = text.upper()
    cur = "MAD" if ("DH" in up or "MAD" in up) else None
    for tok in ("DHS", "MAD", "DH", "\u00a0", " ", ","):
        up = up.replace(tok, "")
    up = _strip(up)
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", up):
        return None, cur
    amount = Decimal(up).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    if abs(amount) >= Decimal("1e8"):
        return None, cur
    return amount, cur


def brute_force(rows, cap=20):
    pages = {}
    for r in rows:
        pages[(r["crawl_id"], r["fetch_seq"])] = r
    out = []
    for crawl in sorted({k[0] for k in pages}):
        fetches = sorted((k[1], v) for k, v in pages.items() if k[0] == crawl)
        blocked = [s for s, v in fetches if v["status"] in (403, 429)]
        first_block = min(blocked) if blocked else None
        seen, slots = set(), {}
        for seq, page in fetches:
            if page["status"] != 200 or (first_block is not None and seq >= first_block):
                continue
            for card in extract_cards(page["html"]):
                href = card["href"]
                if not href:
                    continue
                name = _strip(card["name_attr"] or "") or (card["name_text"] or "")
                prix, cur = _price(card["price_text"])
                if prix is None or not name:
                    continue
                cat = page["categorie"]
                if slots.get(cat, 0) >= cap:
                    continue
                slots[cat] = slots.get(cat, 0) + 1
                url = href if href.startswith("http") else BASE + href
                if url in seen:
                    continue
                seen.add(url)
                out.append(
                    (crawl, _strip(card["brand_attr"] or ""), name, prix, cur or "MAD", "RETAIL_TTC", "shop.example", url,
                     page["fetched_on"].isoformat(), cat)
                )
    return sorted(out, key=repr)


def _spark_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_pages_to_prices_matches_brute_force_on_real_pages(spark):
    pages = spark.read.parquet(f"{sf_dir('sf0.001')}/listing_pages.parquet")
    expected = brute_force([r.asDict() for r in pages.collect()])
    got = _spark_rows(listings.pages_to_prices(pages))
    assert got == expected


# The pages below are made up for the test.
def _page(cards):
    body = "".join(
        f'<article class="prd"><a class="core" {("href=%s" % chr(34) + h + chr(34)) if h else ""} '
        f'data-ga4-item_brand="B" data-ga4-item_name="{n}"><div class="prc">{p}</div></a></article>'
        for h, n, p in cards
    )
    return f"<html><body>{body}</body></html>"


SCHEMA = "crawl_id bigint, fetch_seq int, categorie string, page_url string, status int, fetched_on date, html string"


def _rows(spec):
    day = dt.date(2025, 3, 1)
    return [(c, s, cat, f"{BASE}/{cat}/", st, day, html) for c, s, cat, st, html in spec]


def test_triage_cap_and_first_url(spark):
    a = ("/p/a", "A", "10 DH")
    b = ("/p/b", "B", "20 DH")
    invalid = ("/p/x", "X", "N/A")
    spec = [
        # crawl 1: 200, 429, 200 -> only the first fetch is usable
        (1, 0, "Phone", 200, _page([a])),
        (1, 1, "TV", 429, "<html>blocked</html>"),
        (1, 2, "Laptop", 200, _page([b])),
        # crawl 2: 500 then 200 -> only the second is usable
        (2, 0, "Phone", 500, "<html>err</html>"),
        (2, 1, "TV", 200, _page([b])),
        # crawl 3: cap 2 over invalid, A, A, B -> A kept once, its duplicate uses a slot, B capped
        (3, 0, "Phone", 200, _page([invalid, a, a, b])),
        # crawl 4: one URL in two categories -> the earlier fetch wins; logged twice
        (4, 0, "Phone", 200, _page([a])),
        (4, 1, "TV", 200, _page([a])),
        (4, 1, "TV", 200, _page([a])),
        # crawl 5: network error, then a card with no href and one with an empty name
        (5, 0, "Phone", None, None),
        (5, 1, "TV", 200, _page([(None, "N", "5 DH"), ("/p/e", "", "5 DH"), b])),
    ]
    pages = spark.createDataFrame(_rows(spec), SCHEMA)
    got = _spark_rows(listings.pages_to_prices(pages, cap=2))
    expected = brute_force([dict(zip(SCHEMA_NAMES, r)) for r in _rows(spec)], cap=2)
    assert got == expected
    urls = {(r[0], r[7]) for r in got}
    assert urls == {(1, BASE + "/p/a"), (2, BASE + "/p/b"), (3, BASE + "/p/a"), (4, BASE + "/p/a"), (5, BASE + "/p/b")}
    cats = {r[0]: r[9] for r in got if r[0] == 4}
    assert cats == {4: "Phone"}


SCHEMA_NAMES = [c.split()[0] for c in SCHEMA.split(", ")]


def test_result_does_not_depend_on_partitioning(spark):
    pages = spark.read.parquet(f"{sf_dir('sf0.001')}/listing_pages.parquet")
    one = _spark_rows(listings.pages_to_prices(pages.coalesce(1)))
    many = _spark_rows(listings.pages_to_prices(pages.repartition(7, F.rand(3))))
    assert one == many


def test_crawl_health_counts(spark):
    pages = spark.read.parquet(f"{sf_dir('sf0.001')}/listing_pages.parquet")
    health = {r["crawl_id"]: r for r in listings.crawl_health(pages).collect()}
    cards = listings.product_cards(pages)
    usable_cards = cards.where("usable").groupBy("crawl_id").count().collect()
    for r in usable_cards:
        assert health[r["crawl_id"]]["cards"] == r["count"]
    distinct = pages.dropDuplicates(["crawl_id", "fetch_seq"])
    for r in distinct.groupBy("crawl_id").count().collect():
        h = health[r["crawl_id"]]
        assert h["fetches"] == r["count"]
        assert h["ok_fetches"] + h["errors"] == h["fetches"]


def test_product_cards_match_brute_force(spark):
    pages = spark.read.parquet(f"{sf_dir('sf0.001')}/listing_pages.parquet")
    rows = {(r["crawl_id"], r["fetch_seq"]): r for r in pages.collect()}
    blocked = {}
    for (crawl, seq), r in rows.items():
        if r["status"] in (403, 429):
            blocked[crawl] = min(seq, blocked.get(crawl, seq))
    expected = []
    for (crawl, seq), r in rows.items():
        if r["status"] != 200:
            continue
        usable = crawl not in blocked or seq < blocked[crawl]
        for pos, card in enumerate(extract_cards(r["html"])):
            href = card["href"]
            name = _strip(card["name_attr"] or "") or (card["name_text"] or "")
            prix, cur = _price(card["price_text"])
            url = None if href is None else (href if href.startswith("http") else BASE + href)
            expected.append((crawl, seq, r["categorie"], pos, href, url, _strip(card["brand_attr"] or ""), name,
                             card["price_text"], prix, cur, usable))
    got = [tuple(r) for r in listings.product_cards(pages).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_cards_of_a_large_batch_come_a_few_pages_at_a_time():
    html = '<article class="prd"><a class="core" href="/p"></a></article>' * 3
    batch = pa.RecordBatch.from_pydict({"crawl_id": list(range(1000)), "fetch_seq": [1] * 1000, "html": [html, None] * 500})
    parts = list(listings._extract_batches(iter([batch])))
    assert max(part.num_rows for part in parts) <= 3 * listings.PAGES_AT_ONCE
    assert sum(part.num_rows for part in parts) == 1500


def test_pages_are_dealt_out_to_many_tasks(spark):
    html = '<article class="prd"><a class="core" href="/p"></a></article>'
    pages = spark.range(640).select(F.col("id").alias("crawl_id"), F.lit(1).alias("fetch_seq"), F.lit(200).alias("status"), F.lit(html).alias("html"))
    tasks = listings.raw_cards(pages).groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert sum(r["count"] for r in tasks) == 640
    assert max(r["count"] for r in tasks) <= 32


def test_parsed_pages_are_let_go_before_the_next_are_read():
    page = lambda: pa.RecordBatch.from_pydict({"crawl_id": [1], "fetch_seq": [1], "html": ["<p>"]})
    kept = []

    def batches():
        for _ in range(3):
            held = [page()]
            last = weakref.ref(held[0])
            yield held.pop()
            kept.append(last() is not None)

    assert len(list(listings._extract_batches(batches()))) == 3
    assert kept == [False] * 3


def test_parsing_tasks_follow_the_shuffle_partitions_of_the_session(spark):
    html = '<article class="prd"><a class="core" href="/p"></a></article>'
    pages = spark.range(3000).select(F.col("id").alias("crawl_id"), F.lit(1).alias("fetch_seq"), F.lit(200).alias("status"), F.lit(html).alias("html"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 300)
    try:
        tasks = listings.raw_cards(pages).groupBy(F.spark_partition_id().alias("task")).count().collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sum(r["count"] for r in tasks) == 3000
    assert len(tasks) > 250
