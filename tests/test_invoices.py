"""Invoice articles: similarity of descriptions, odd amounts, and proposed tariff codes."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tariffscope.config import lake_root
from tariffscope.operators import invoices, tariff_codes
from tariffscope.plans import inputs
from tariffscope.plans.invoices import tariff_code_model
from tariffscope.sources.lake import dataset_path, read_model
from tests.conftest import sf_dir

ITEM = "item_id long, declaration_id long, designation string, quantite double, montant double"


def test_words_ignore_case_accents_and_punctuation(spark):
    texts = ["CANAPÉ, 3 places", "canapé 3 PLACES places", " - ", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(invoices.distinct_words("t").alias("w")).collect()
    assert [r["w"] for r in rows] == [["3", "canape", "places"]] * 2 + [[], [], None]


def test_similar_texts_equal_a_comparison_of_all_pairs(spark):
    dice = random.Random(5)
    # Few words, of which some are in nearly every text, and ties between products.
    words = [f"w{i}" for i in range(12)]
    draw = lambda n: {" ".join(sorted(set(dice.choices(words, weights=range(1, 13), k=dice.randint(1, 9))))) for _ in range(n)}
    texts, products = draw(150) | {"unknown", "unknown w11"}, draw(80)

    def score(a, b):
        a, b = set(a.split()), set(b.split())
        return len(a & b) / len(a | b)

    for least in (0.6, 0.75):
        wanted = {}
        for text in texts:
            best = min((-score(text, p), p) for p in products)
            if -best[0] >= least:
                wanted[text] = (best[1], -best[0])
        frames = [spark.createDataFrame([(t,) for t in sorted(rows)], f"{c} string") for rows, c in ((texts, "text"), (products, "product"))]
        found = invoices.most_similar(*frames, least).collect()
        assert {r["text"]: (r["product"], r["match_score"]) for r in found} == wanted and len(found) == len(wanted)


def _sets(spark, texts):
    rows = [(t, len(t.split()), t.split()) for t in texts]
    return spark.createDataFrame(rows, "text string, size int, words array<string>")


def test_long_texts_equal_a_comparison_of_all_pairs(spark):
    dice = random.Random(7)
    text = lambda words: " ".join(sorted(words))
    products = [set(dice.sample([f"w{i}" for i in range(70)], n)) for n in [8, 10, 11, 12, 14, 25, 39, 42, 50] * 3]
    # Made-up descriptions: products without some of their words, and with others.
    changed = [set(dice.sample(sorted(p), max(len(p) - out, 1))) | {f"{dice.choice('wx')}{i}" for i in range(more)} for p in products for out, more in ((0, 0), (1, 0), (2, 2), (4, 0), (0, 5), (9, 1))]
    wanted = {}
    for words in changed:
        less, product = min((-len(words & p) / len(words | p), text(p)) for p in products)
        if -less >= 0.6:
            wanted[text(words)] = (product, -less)
    frames = [spark.createDataFrame(sorted({(text(w),) for w in sets}), f"{c} string") for sets, c in ((changed, "text"), (products, "product"))]
    found = invoices.most_similar(*frames).collect()
    assert {r["text"]: (r["product"], r["match_score"]) for r in found} == wanted and len(found) == len(wanted)


def test_texts_meet_few_of_many_similar_products(spark):
    products = _sets(spark, [" ".join(words) for words in itertools.combinations("abcdefghijkl", 5)])
    # Each of the 792 products has 36 similar ones.
    met = invoices._looked_up(_sets(spark, ["a b c d e", "h i j k l"]), products, 0.6)
    assert met.count() <= 2 * 6


def test_long_texts_are_scored_against_few_of_many_similar_products(spark):
    dice = random.Random(3)
    draw = lambda n: sorted({" ".join(sorted(dice.sample([f"w{i:02}" for i in range(30)], 22))) for _ in range(n)})
    texts, products = draw(20), draw(200)
    # Nearly all of the 4,000 pairs are similar.
    scored = invoices._compared(_sets(spark, texts).withColumn("reached", F.lit(0.6)), _sets(spark, products), 0.6).collect()
    best = {t: max(len(set(t.split()) & set(p.split())) for p in products) for t in texts}
    assert {t: max(r["score"] for r in scored if r["text"] == t) for t in texts} == {t: n / (44 - n) for t, n in best.items()}
    assert len(scored) <= 20 * 20


def test_articles_with_odd_amounts_are_counted_but_not_valued(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, 2.0, 100.0), (2, nan, 5.0), (3, 1.0, inf), (4, 0.0, 5.0), (5, None, 5.0), (6, 1.0, 50.0)]
    items = spark.createDataFrame([(i, 7, "x", q, m) for i, q, m in rows] + [(8, None, "x", 1.0, 1.0), (9, 99, "x", 1.0, 1.0)], ITEM)
    matches = spark.createDataFrame([(i, "x" if i != 6 else None, 40.0) for i in range(1, 10)], "item_id long, product string, prix_reference double")
    silver = spark.createDataFrame([(7, "EUR")], "id long, DEVISE string")
    rates = spark.createDataFrame([("EUR", 10.0)], "DEVISE string, rate double")
    found = invoices.invoice_valuation(items, matches, silver, rates).collect()
    assert [tuple(r) for r in found] == [(7, 6, 1, 1000.0, 80.0, 12.5, "MAJORE")]
    unpriced = invoices.invoice_valuation(items, matches, silver, rates.where("rate < 0")).collect()
    assert [tuple(r) for r in unpriced] == [(7, 6, 0, None, None, None, None)]


def test_tariff_codes_fit_unseen_articles(spark):
    folder = sf_dir("sf0.01")
    scored = tariff_code_model(spark, folder)
    rows = scored.collect()
    right = sum(r["code"] == r["predicted"] for r in rows) / len(rows)
    assert right >= 0.8 and right >= max(Counter(r["code"] for r in rows).values()) / len(rows)
    assert all(0 <= r["declared_score"] <= 1 for r in rows)

    model = read_model(spark, dataset_path(lake_root(spark, folder), "models", "tariff_codes"))
    labelled = tariff_codes.labelled_items(*[inputs.table(spark, folder, "declaration_items"), inputs.declarations(spark, folder), inputs.table(spark, folder, "hs_codes")])
    shouted = labelled.where("declaration_id % 5 = 0").withColumn("designation", F.concat(F.lit(" \t"), F.upper("designation"), F.lit("\n")))
    again = {r["item_id"]: r["predicted"] for r in tariff_codes.score_tariff_codes(model, shouted).collect()}
    assert again == {r["item_id"]: r["predicted"] for r in rows}

    new = spark.createDataFrame([(1, "jus de mangue", "00000000"), (2, "???", None)], "item_id long, designation string, code string")
    assert [r["declared_score"] for r in tariff_codes.score_tariff_codes(model, new).collect()] == pytest.approx([0.0, 0.0])
