"""Queries without an SQL statement: checked by brute force, bounds or held-out quality."""

from __future__ import annotations

import math
import random
from datetime import date
from decimal import Decimal
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tariffscope.operators import models, products, sketches, stats, trends
from tariffscope.operators.silver import silver_declarations, silver_prices
from tariffscope.operators.valuation import match_keys, priced, unit_values
from tests.conftest import sf_dir


@pytest.fixture(scope="module")
def tables(spark):
    d = sf_dir("sf0.01")

    def read(name):
        return spark.read.parquet(f"{d}/{name}.parquet")

    return {
        "decl": silver_declarations(read("declarations")),
        "prices": silver_prices(read("price_listings")),
        "hs_codes": read("hs_codes"),
        "countries": read("countries"),
        "fx": read("fx_rates"),
        "categories": read("categories"),
    }


# ------------------------------------------------------------------ exact stats

def test_exact_percentiles_of_groups_of_all_sizes(spark, monkeypatch):
    """Large groups, whose sketches are not exact, and all small sizes, compared with numpy."""
    monkeypatch.setattr(stats, "SKETCH_ACCURACY", 1000)
    monkeypatch.setattr(stats, "BRACKET_MARGIN", 20)
    rng = np.random.default_rng(5)
    rows = [(int(g), float(v)) for g in range(4) for v in rng.lognormal(3, 1, size=3000 + 137 * g)]
    rows += [(100 + n, float(v)) for n in range(1, 60) for v in rng.integers(0, 40, size=n)]
    df = spark.createDataFrame(rows + [(None, 7.0), (None, None), (99, None)], "g int, v double")
    probs = [0.05, 0.1, 0.5, 0.9, 0.95]
    got = {r["g"]: r for r in stats.exact_percentiles(df, ["g"], "v", probs).collect()}
    by_group = defaultdict(list)
    for g, v in rows + [(None, 7.0)]:
        by_group[g].append(v)
    assert got.keys() == by_group.keys()
    for g, vals in by_group.items():
        assert got[g]["n"] == len(vals)
        for i, e in enumerate(np.percentile(vals, [100 * p for p in probs])):
            assert got[g][f"p{i}"] == pytest.approx(e, rel=1e-12)


def test_percentiles_of_a_popular_value_gather_few_rows(spark):
    """One price on 60% of 200,000 rows is one run."""
    rows = spark.range(200_000).select(F.lit("a").alias("g"), F.when(F.col("id") % 10 < 6, 500).otherwise(F.col("id")).alias("v"))
    assert stats.value_runs(rows, ["g"], "v", [0.5]).count() < 100
    values = [500 if i % 10 < 6 else i for i in range(200_000)]
    assert stats.exact_median(rows, ["g"], "v").first()["median"] == np.median(values)


def test_weighted_median_matches_plain_median(spark):
    rows = [("a", 1.0, 3), ("a", 2.0, 1), ("b", 5.0, 2), ("b", 7.0, 2), ("c", 4.0, 1)]
    df = spark.createDataFrame(rows, "k string, v double, w long")
    got = {r["k"]: r["median"] for r in stats.weighted_median(df, ["k"], "v", "w").collect()}
    assert got == {"a": 1.0, "b": 6.0, "c": 4.0}


# ------------------------------------------------------------ robust prices

def test_trimmed_reference_prices_brute_force(tables):
    got = {r["categorie"]: r for r in products.trimmed_reference_prices(tables["prices"]).collect()}
    groups = defaultdict(list)
    for r in priced(tables["prices"]).select("categorie", "prix").collect():
        groups[r["categorie"]].append(float(r["prix"]))
    for cat, values in groups.items():
        kept, rounds = list(values), 0
        while True:
            rounds += 1
            mean = sum(kept) / len(kept)
            sd = math.sqrt(sum((x - mean) ** 2 for x in kept) / len(kept))
            nxt = [x for x in kept if abs(x - mean) <= 3 * sd]
            if len(nxt) == len(kept):
                break
            kept = nxt
        g = got[cat]
        assert (g["kept"], g["dropped"], g["rounds"]) == (len(kept), len(values) - len(kept), rounds)
        assert g["trimmed_mean"] == pytest.approx(sum(kept) / len(kept), rel=1e-9)


def test_product_clusters_union_find(tables):
    rows = match_keys(tables["prices"]).where(F.col("url").isNotNull()).select("url", "match_key").distinct().collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        a, b = find(("u", r["url"])), find(("k", r["match_key"]))
        if a != b:
            parent[a] = b
    members = defaultdict(list)
    for r in rows:
        members[find(("u", r["url"]))].append(r["url"])
    expected = {}
    for urls in members.values():
        urls = sorted(set(urls))
        for u in urls:
            expected[u] = (urls[0], len(urls))
    got = {r["url"]: (r["cluster_id"], r["cluster_size"]) for r in products.listing_product_clusters(tables["prices"]).collect()}
    assert got == expected


# ------------------------------------------------------------------ sampling

def test_random_sample_sizes_and_membership(tables):
    decl = tables["decl"]
    sample = trends.inspection_random_sample(decl, rate=0.01, seed=11)
    rows = sample.collect()
    assert len({r["id"] for r in rows}) == len(rows)
    sizes = Counter(r["CODE_NGP_INITIAL"] for r in rows)
    codes = Counter(r["c"] for r in decl.select(F.trim("CODE_NGP_INITIAL").alias("c")).collect())
    assert set(sizes) == set(codes)
    for code, n in codes.items():
        assert sizes[code] == math.ceil(0.01 * n)
    lookup = {r["id"]: r["c"] for r in decl.select("id", F.trim("CODE_NGP_INITIAL").alias("c")).collect()}
    assert all(lookup[r["id"]] == r["CODE_NGP_INITIAL"] for r in rows)
    again = {r["id"] for r in trends.inspection_random_sample(decl, rate=0.01, seed=11).collect()}
    assert again == {r["id"] for r in rows}


# ----------------------------------------------------------------- sketches

def test_approx_distinct_within_bounds(tables):
    got = {(r["categorie"], r["month"]): r["distinct_urls_approx"] for r in sketches.approx_distinct_products(tables["prices"]).collect()}
    exact = (
        tables["prices"]
        .where(F.col("categorie").isNotNull() & F.col("url").isNotNull() & F.col("date_scraping").isNotNull())
        .groupBy("categorie", F.date_format("date_scraping", "yyyy-MM").alias("month"))
        .agg(F.count_distinct("url").alias("n"))
        .collect()
    )
    assert len(got) == len(exact)
    for r in exact:
        est = got[(r["categorie"], r["month"])]
        assert est == r["n"] if r["n"] < 100 else abs(est - r["n"]) <= 0.05 * r["n"]


def test_approx_median_rank(tables):
    got = {r["categorie"]: r for r in sketches.approx_reference_prices(tables["prices"]).collect()}
    groups = defaultdict(list)
    for r in priced(tables["prices"]).select("categorie", "prix").collect():
        groups[r["categorie"]].append(float(r["prix"]))
    for cat, vals in groups.items():
        g = got[cat]
        assert g["listings"] == len(vals)
        frac = sum(v <= g["prix_reference_approx"] for v in vals) / len(vals)
        assert 0.49 <= frac <= 0.51 or g["prix_reference_approx"] == pytest.approx(float(np.median(vals)))


def test_approx_deciles_and_top_partners(tables):
    uv = unit_values(tables["decl"], tables["fx"]).where(F.col("unit_value").isNotNull() & F.col("CODE_NGP_INITIAL").isNotNull())
    groups = defaultdict(list)
    for r in uv.select("CODE_NGP_INITIAL", "unit_value").collect():
        groups[r["CODE_NGP_INITIAL"]].append(r["unit_value"])
    rows = sketches.approx_unit_value_quantiles(tables["decl"], tables["fx"]).collect()
    by_code = defaultdict(dict)
    for r in rows:
        by_code[r["CODE_NGP_INITIAL"]][r["decile"]] = r["value"]
    for code, vals in groups.items():
        deciles = by_code[code]
        assert sorted(deciles) == list(range(1, 10))
        assert [deciles[i] for i in range(1, 10)] == sorted(deciles[i] for i in range(1, 10))
        ranks = {x: sum(y <= x for y in vals) / len(vals) for x in vals}
        for d, v in deciles.items():
            near = [x for x, rank in ranks.items() if abs(rank - d / 10) <= 0.01]
            assert v in (near or [min(x for x, rank in ranks.items() if rank > d / 10)])
    top = {(r["CODE_NGP_INITIAL"], r["PAYS"]): r["declarations_approx"] for r in sketches.approx_top_partners(tables["decl"]).collect()}
    pairs = Counter(
        (r["c"], r["p"])
        for r in tables["decl"].select(F.col("CODE_NGP_INITIAL").alias("c"), F.col("PAYS").alias("p")).collect()
        if r["c"] is not None and r["p"] is not None
    )
    totals = Counter()
    for (c, _), n in pairs.items():
        totals[c] += n
    for (c, p), n in pairs.items():
        share = n / totals[c]
        if share >= 0.05:
            assert abs(top[(c, p)] - n) <= 0.01 * totals[c]
        if share < 0.04:
            assert (c, p) not in top


# ------------------------------------------------------------------- models

def _auc(scores, labels):
    pairs = sorted(zip(scores, labels))
    pos = sum(labels)
    neg = len(labels) - pos
    rank_sum, i = 0.0, 0
    while i < len(pairs):
        j = i
        while j < len(pairs) and pairs[j][0] == pairs[i][0]:
            j += 1
        avg_rank = (i + j + 1) / 2
        rank_sum += avg_rank * sum(1 for k in range(i, j) if pairs[k][1])
        i = j
    return (rank_sum - pos * (pos + 1) / 2) / (pos * neg)


def test_revaluation_model_beats_code_baseline(tables):
    decl = tables["decl"]
    scored = models.revaluation_risk_model(decl, tables["hs_codes"], tables["fx"]).collect()
    assert all(0.0 <= r["score"] <= 1.0 for r in scored)
    base = decl.where(F.col("VALEUR").isNotNull() & F.col("VALEUR_INITIALE").isNotNull()).select(
        "id", F.trim("CODE_NGP_INITIAL").alias("code"), (F.col("VALEUR") > F.col("VALEUR_INITIALE")).alias("label")
    ).collect()
    train = [r for r in base if r["id"] % 5 != 0]
    test = [r for r in base if r["id"] % 5 == 0]
    assert {r["id"] for r in test} == {r["id"] for r in scored}
    share = defaultdict(lambda: [0, 0])
    for r in train:
        share[r["code"]][0] += r["label"]
        share[r["code"]][1] += 1
    overall = sum(r["label"] for r in train) / len(train)
    baseline = [share[r["code"]][0] / share[r["code"]][1] if r["code"] in share else overall for r in test]
    labels = [r["label"] for r in test]
    model_auc = _auc([r["score"] for r in sorted(scored, key=lambda r: r["id"])], [r["label"] for r in sorted(scored, key=lambda r: r["id"])])
    assert model_auc >= _auc(baseline, labels)


def test_revaluation_model_learns_what_codes_do_not_tell(spark, tables):
    """Made-up declarations of one code, whose values are raised when they are low."""
    rows = tables["decl"].where("VALEUR_INITIALE > 0").withColumns(
        {"CODE_NGP_INITIAL": F.lit("85171300"), "VALEUR": F.col("VALEUR_INITIALE") + (F.col("VALEUR_INITIALE") < 20000).cast("int")}
    )
    scored = models.revaluation_risk_model(rows, tables["hs_codes"], tables["fx"]).collect()
    assert _auc([r["score"] for r in scored], [r["label"] for r in scored]) > 0.95


def test_listing_category_model_accuracy(tables):
    out = models.listing_category_model(tables["prices"], tables["categories"]).collect()
    assert out
    acc = sum(r["predicted"] == r["categorie"] for r in out) / len(out)
    known = {r["categorie"] for r in tables["categories"].collect()}
    train = tables["prices"].where(
        F.col("categorie").isin(list(known)) & (F.col("date_scraping").isNull() | (F.col("date_scraping") < "2026-10-01"))
    )
    majority = train.groupBy("categorie").count().orderBy(F.desc("count")).first()["categorie"]
    assert acc >= 0.9
    assert acc >= sum(r["categorie"] == majority for r in out) / len(out)


def test_anomaly_scores_and_clusters(tables):
    scores = models.valuation_anomaly_model(tables["decl"], tables["hs_codes"], tables["countries"], tables["fx"])
    assert scores.count() == tables["decl"].count()
    assert scores.where(F.col("score").isNull()).count() == 0
    clusters = models.unit_value_clusters(tables["decl"], tables["hs_codes"], tables["fx"], k_per_family=3)
    per_family = clusters.groupBy("family").agg(F.countDistinct("cluster").alias("k"), F.min("cluster").alias("lo")).collect()
    assert per_family and all((r["lo"], r["k"]) == (0, 3) for r in per_family)
    assert clusters.select("id").distinct().count() == clusters.count()


def test_risk_score_agrees_with_the_audits(spark):
    from tariffscope.plans import declarations, valuation

    d = sf_dir("sf0.01")
    got = {r["id"]: r for r in valuation.declaration_risk_score(spark, d).collect()}
    verdicts = {r["id"]: r["verdict"] for r in valuation.valuation_rows(spark, d).collect()}
    outliers = {r["id"] for r in valuation.unit_value_outliers(spark, d).collect()}
    reclass = {r["id"]: r["reclassification"] for r in declarations.reclassification_audit(spark, d).collect()}
    coherence = {r["id"]: r["coherence"] for r in declarations.currency_coherence(spark, d).collect()}
    silver = {r["id"]: r for r in declarations.silver_declarations_rows(spark, d).collect()}
    assert len(got) == len(silver)
    for i, r in got.items():
        s = silver[i]
        outside = (
            s["POIDS"] is not None
            and s["POIDS_INITIAL"] is not None
            and abs(s["POIDS"] - s["POIDS_INITIAL"]) > abs(s["POIDS_INITIAL"]) * Decimal("0.02") + Decimal("0.005")
        )
        flags = {
            "minore": verdicts[i] == "MINORE",
            "unit_value_outlier": i in outliers,
            "cross_family": reclass[i] == "cross_family",
            "unexpected_currency": coherence[i] == "unexpected",
            "weight_outside": outside,
        }
        assert {k: r[k] for k in flags} == flags
        assert r["risk_score"] == 3 * flags["minore"] + 2 * flags["unit_value_outlier"] + sum(
            flags[k] for k in ("cross_family", "unexpected_currency", "weight_outside")
        )


def test_url_components_on_a_long_chain(spark):
    # A made-up chain u0 - k0 - u1 - k1 - ... plus a separate pair, labelled by text order.
    n = 64
    edges = [(f"u{i:03d}", f"k{i:03d}") for i in range(n)] + [(f"u{i + 1:03d}", f"k{i:03d}") for i in range(n)]
    edges += [("z1", "kz"), ("z2", "kz")]
    got = {r["url"]: r["component"] for r in products.url_components(spark.createDataFrame(edges, "url string, key string")).collect()}
    assert {got[f"u{i:03d}"] for i in range(n + 1)} == {"u000"}
    assert got["z1"] == got["z2"] == "z1"


def test_fitted_models_score_in_a_session_with_observed_queries(spark):
    rows = spark.range(40).select((F.col("id") % 2).cast("double").alias("y"), F.col("id").cast("double").alias("v"))
    seen = Observation()
    rows.observe(seen, F.count("*").alias("n")).count()
    assert seen.get["n"] == 40
    stages = [VectorAssembler(inputCols=["v"], outputCol="x"), LogisticRegression(featuresCol="x", labelCol="y", maxIter=3)]
    assert models.fitted(Pipeline(stages=stages), rows).transform(rows).where("prediction in (0, 1)").count() == 40


def test_declarations_do_not_move_to_learn_their_cluster(spark, tables):
    found = models.unit_value_clusters(tables["decl"], tables["hs_codes"], tables["fx"])
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "Exchange hashpartitioning" not in plan
