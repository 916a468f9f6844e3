"""Secrets, URLs, text scores and vectors against plain Python."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tariffscope.llm import backoff, credentials, urls, vectors

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)

# Made-up credentials, for the test only.
KEY = "aB3" * 13 + "Z"
IDENTIFIER = "AKIA" + "Q7" * 9
TEXTS = [
    None,
    "",
    "password: token: abcdefgh, API_KEY='x1y2z3', Token = short",
    "token=abc token=secret=abcdefgh " + "0f" * 12 + " " + "0f" * 11,
    f"é {IDENTIFIER} then {KEY} at https://host.example/x",
    f"{KEY} alone, and 10.0.0.1 alone",
    f"{IDENTIFIER}{' ' * 150}{KEY}{' ' * 400}{KEY}",
    f"{'password=abcdef12 ' * 3000}10.1.2.3:80",
    f"{IDENTIFIER} {IDENTIFIER}" * 2,
]


def test_secrets_and_linked_parts(documents):
    found = {r["doc_id"]: r["spans"] for r in credentials.find_credentials(documents(list(enumerate(TEXTS)))).collect()}
    assert len(found) == len(TEXTS)
    for place, text in enumerate(TEXTS):
        text = text or ""
        strong = [("assign", m.start(), m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
        strong += [("access", m.start(), m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        strong += [("hex", m.start(), m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        spans = found[place]
        assert sorted((s["kind"], s["start"], s["end"]) for s in spans if not s["weak"]) == sorted(strong)
        assert [s["start"] for s in spans] == sorted(s["start"] for s in spans)
    weak = lambda place: [(s["kind"], TEXTS[place][s["start"] : s["end"]]) for s in found[place] if s["weak"]]
    assert weak(4) == [("key", KEY), ("endpoint", "https://host.example/x")]
    assert weak(6) == [("key", KEY)]
    assert weak(7) == [("endpoint", "10.1.2.3:80")]


def test_a_lone_key_does_not_vouch_for_an_endpoint(documents):
    assert credentials.find_credentials(documents([(1, f"{KEY} or 10.0.0.1")])).first()["spans"] == []


def test_a_key_right_after_an_equals_sign(documents):
    # A made-up .env file.
    text = f"AWS_ACCESS_KEY_ID={IDENTIFIER}\nAWS_SECRET_ACCESS_KEY={KEY}\n"
    spans = credentials.find_credentials(documents([(1, text)])).first()["spans"]
    assert [(s["kind"], text[s["start"] : s["end"]]) for s in spans] == [("access", IDENTIFIER), ("key", KEY)]


def test_reach_is_the_gap_between_spans(documents):
    # Made-up secrets and addresses.
    long_value, long_url = f"token={'eyJ0' * 100}", f"https://host.example/{'path/' * 100}"
    texts = [f"{long_value} 10.0.0.1", f"{long_url} password=abcdef12"]
    texts += [f"{long_value}{' ' * gap}10.0.0.1" for gap in (200, 201)]
    texts += [f"10.0.0.1{' ' * gap}{long_value}" for gap in (200, 201)]
    found = credentials.find_credentials(documents(list(enumerate(texts)))).collect()
    linked = {r["doc_id"]: [s["kind"] for s in r["spans"] if s["weak"]] for r in found}
    assert [linked[i] for i in range(6)] == [["endpoint"]] * 3 + [[], ["endpoint"], []]
    same_start = credentials.find_credentials(documents([(1, IDENTIFIER + "a" * (40 - len(IDENTIFIER)))])).first()["spans"]
    assert [s["kind"] for s in same_start] == ["access", "key"]


def _plain_credentials(spans):
    """The start of each reported part's credential, from all pairs of parts."""
    follows = {}
    for kind, start, end in spans:
        near = [
            (max(other - end, start - other_end, 0), other, other_kind)
            for other_kind, other, other_end in spans
            if other_kind in credentials.COMPLEMENTS.get(kind, [])
        ]
        near = [pair for pair in near if pair[0] <= credentials.SCOPE]
        if near:
            follows[kind, start] = min(near)[1:]

    def leading(kind, start):
        after = follows.get((kind, start))
        return leading(*after[::-1]) if after else start

    shown = [(k, s) for k, s, _ in spans if k in ("assign", "access", "hex") or (k, s) in follows]
    return {(k, s): None if k == "hex" else leading(k, s) for k, s in shown}


def test_parts_form_credentials(documents):
    # Made-up secrets and addresses.
    parts = {
        "access": IDENTIFIER, "key": KEY, "endpoint": "https://host.example/x", "assign": "password=abcdef12", "hex": "0f" * 12
    }
    draw = np.random.default_rng(3)
    texts, placed = [], []
    for _ in range(60):
        text, spans = "", []
        for kind in draw.choice(list(parts), draw.integers(1, 12)):
            text += " " * int(draw.choice([1, 30, 199, 200, 201, 450]))
            spans.append((str(kind), len(text), len(text) + len(parts[kind])))
            text += parts[kind]
        texts.append(text)
        placed.append(spans)
    two = f"{IDENTIFIER} {KEY}{' ' * 60}{IDENTIFIER} {KEY}"
    found = {r["doc_id"]: r["spans"] for r in credentials.find_credentials(documents([*enumerate(texts), (99, two)])).collect()}
    for place, spans in enumerate(placed):
        assert {(s["kind"], s["start"]): s["credential"] for s in found[place]} == _plain_credentials(spans)
    second = two.rindex(IDENTIFIER)
    assert [s["credential"] for s in found[99]] == [0, 0, second, second]


RULES = {"org/": "allow", "example.org/es/": "block", "com/de/": "block"}


def test_url_rules_and_mined_combinations(spark):
    rows = [(i, f"https://a{i}.example.org/es/{i}?ref=spam") for i in range(60)]
    rows += [(i, f"https://a{i}.example.org/en/{i}") for i in range(60, 160)]
    rows += [(200, "http://X.Net/es/1?ref=spam"), (201, "http://x.net/en/1"), (202, None), (203, "no scheme"), (204, "http://com")]
    rows += [(205, "http://myorg/es/1"), (205, "ftp://B.COM/de/#x://y")]
    pages = spark.createDataFrame(rows, "page_id long, url string").withColumn("host", F.lit(1))
    judged = urls.judge_urls(pages, RULES).collect()
    assert len(judged) == len(rows)
    found = {(r["page_id"], r["host"]): r for r in judged}
    assert found[(0, "a0.example.org")]["rule"] == "example.org/es/"
    assert found[(70, "a70.example.org")]["rule"] == "org/"
    assert found[(200, "x.net")]["rule"] is None and found[(200, "x.net")]["verdict"] == "block"
    assert found[(201, "x.net")]["verdict"] == "allow"
    assert (found[(202, "")]["path"], found[(203, "")]["verdict"]) == ("", "allow")
    assert found[(205, "myorg")]["rule"] is None
    assert (found[(205, "b.com")]["path"], found[(205, "b.com")]["verdict"]) == ("/de/", "block")
    assert urls.judge_urls(pages.limit(0), RULES).count() == 0


def test_many_tokens_that_go_together_make_few_rules(spark):
    keys = "&".join(f"k{i:02d}=1" for i in range(16))
    rows = [(i, f"https://a.com/de/{i}?{keys}") for i in range(40)] + [(i, f"https://a.com/fr/{i}?page=1") for i in range(40, 120)]
    rows += [(200, "http://x.net/?k07=2"), (201, "http://x.net/?page=2"), (202, "http://x.net/de/")]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    found = {r["page_id"]: r["verdict"] for r in urls.judge_urls(pages, {"com/de/": "block", "com/fr/": "allow"}).collect()}
    assert [found[i] for i in (0, 50, 200, 201, 202)] == ["block", "allow", "block", "allow", "block"]
    labelled = spark.createDataFrame(
        [([*"abcdefghijklmnop", "x"], "block")] * 9 + [(["x", "y"], "allow")] * 9 + [(["x", "z"], "block")] * 9, "tokens array<string>, verdict string"
    )
    names = urls.common_tokens(labelled, 2)
    assert {names[t] for t in "abcdefghijklmnop"} == {"a"}
    assert urls.block_rules(labelled, names, 0.1, 0.6) == {frozenset("a"): 1.0, frozenset("z"): 1.0, frozenset("x"): pytest.approx(2 / 3)}


def _plain_rules(rows, support, confidence):
    """Every combination of tokens, counted one by one."""
    tokens = sorted({t for held, _ in rows for t in held})
    sure = {}
    for size in range(1, len(tokens) + 1):
        for parts in map(frozenset, combinations(tokens, size)):
            verdicts = [v for held, v in rows if parts <= set(held)]
            blocked = verdicts.count("block")
            if blocked and blocked >= support * len(rows) and blocked >= confidence * len(verdicts):
                share = blocked / len(verdicts)
                if not any(p < parts and s >= share for p, s in sure.items()):
                    sure[parts] = share
    return sure


def test_rules_match_a_plain_count(spark):
    draw = np.random.default_rng(8)
    for _ in range(3):
        rows = [([t for t in "abcdef" if draw.random() < 0.5], str(draw.choice(["block", "allow"]))) for _ in range(60)]
        labelled = spark.createDataFrame(rows, "tokens array<string>, verdict string")
        found = urls.block_rules(labelled, urls.common_tokens(labelled, 6), 0.1, 0.6)
        assert found == pytest.approx(_plain_rules(rows, 0.1, 0.6))


def test_scores_of_odd_texts(documents, odd_rows):
    rows = odd_rows + [(i, f"the cat sat on the mat {i}") for i in range(20, 60)] + [(99, "the Dog sat")]
    scored = backoff.score_texts(documents(rows), F.coalesce(F.col("doc_id") != 99, F.lit(False))).collect()
    assert len(scored) == len(rows)
    words = lambda t: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [None]
    known = Counter(w for i, t in rows if i not in (99, None) for w in words(t))
    dog = next(r for r in scored if r["doc_id"] == 99)
    assert (dog["n_tokens"], dog["n_known"], dog["train_tokens"]) == (4, 3, sum(known.values()))
    single = [math.log10((known[w] + 1) / (sum(known.values()) + len(known) + 1)) for w in words("the dog sat")]
    assert dog["base_score"] == pytest.approx(sum(single))
    assert all(math.isfinite(r["score"]) and r["score"] < 0 for r in scored)
    untaught = backoff.score_texts(documents(odd_rows), F.lit(False)).collect()
    assert all(r["n_known"] == 0 and math.isfinite(r["score"]) for r in untaught)
    assert backoff.score_texts(documents([]), F.lit(True)).count() == 0


def _plain_katz(texts, learned):
    """The probability of any word after any other, counted in plain Python."""
    words = lambda t: [b"", *(t or "").encode().lower().split(), b""]
    single = Counter(w for t in learned for w in words(t)[1:])
    pairs = Counter(p for t in learned for p in zip(words(t), words(t)[1:]))
    often = Counter(pairs.values())
    cuts = backoff.discounts([often[r] for r in range(1, backoff.DISCOUNTED + 2)]) / backoff.GRAIN
    whole = sum(single.values()) + len(single) + 1

    def probability(before, word):
        seen = {b: n for (a, b), n in pairs.items() if a == before}
        kept = {b: n - (cuts[n] if n <= backoff.DISCOUNTED else 0) for b, n in seen.items()}
        total = sum(seen.values())
        if total == sum(kept.values()):
            total += 1
        if word in kept:
            return kept[word] / total
        return (total - sum(kept.values())) / total * (single[word] + 1) / (whole - sum(single[b] + 1 for b in seen))

    return probability, single, [sum(math.log10(probability(a, b)) for a, b in zip(words(t), words(t)[1:])) for t in texts]


@pytest.mark.parametrize("part_keys", [1 << 21, 40])
def test_pair_scores_over_several_slices(documents, monkeypatch, part_keys):
    monkeypatch.setattr(backoff, "PART_KEYS", part_keys)
    draw = np.random.default_rng(4)
    texts = [" ".join(f"w{min(n, 60)}" for n in draw.geometric(0.08, draw.integers(0, 40))) for _ in range(150)]
    texts[3:6] = [None, "never seen", "w1 w1 w1"]
    learned = [t for i, t in enumerate(texts) if i >= 20]
    probability, single, expected = _plain_katz(texts, learned)
    for before in [*single, b"unseen"]:
        assert sum(probability(before, w) for w in [*single, b"unseen"]) == pytest.approx(1)
    rows = documents(list(enumerate(texts))).repartition(5)
    scored = {r["doc_id"]: r["score"] for r in backoff.score_texts(rows, F.col("doc_id") >= 20).collect()}
    assert [scored[i] for i in range(len(texts))] == pytest.approx(expected)


def test_discounts_follow_good_turing():
    # As many pairs for each count r as 1000 / (r (r + 1)) tells.
    cuts = backoff.discounts([500, 167, 83, 50, 33, 24]) / backoff.GRAIN
    assert cuts[0] == cuts[-1] == 0 and all(0 < cut < r for r, cut in enumerate(cuts[1:-1], 1))
    assert (backoff.discounts([5, 0, 0, 0, 0, 0])[1:-1] == backoff.GRAIN / 2).all()


def _plain_search(rows, k):
    width = max(len(v) for _, v in rows)
    whole = {i: [math.floor(256 * float(x)) for x in [*v, *[0] * (width - len(v))]] for i, v in rows}
    for query in (i for i in whole if i % 10 == 0):
        score = {i: sum(a * b for a, b in zip(v, whole[query])) for i, v in whole.items() if i != query}
        for rank, (value, i) in enumerate(sorted((-s, i) for i, s in score.items())[:k], 1):
            yield query, rank, i, -value


def test_large_components(spark):
    rows = [(0, [1.0, 1.0]), (1, [2e7, 0.0]), (2, [1e7, 0.0]), (3, [1e8, -1e8]), (4, [-3.0, 1e8]), (5, [1e300, 0.0])]
    frame = spark.createDataFrame(rows[:5], "vec_id long, embedding array<double>")
    assert sorted(map(tuple, vectors.top_products(frame, F.col("vec_id") == 0, 5).collect())) == sorted(_plain_search(rows[:5], 5))[:4]
    # Beyond a long, scores are held to its range.
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    best = vectors.top_products(frame, F.col("vec_id") == 5, 1).first()
    assert tuple(best) == (5, 1, 0, 2**63 - 1)


@pytest.mark.parametrize("scale, rings", [(1.0, 5), (1e5, 1000), (1e6, 1000)])
def test_best_vectors(spark, monkeypatch, scale, rings):
    monkeypatch.setattr(vectors, "ANNULUS", 7)
    monkeypatch.setattr(vectors, "QUERIES", 3)
    monkeypatch.setattr(vectors, "RINGS", rings)
    draw = np.random.default_rng(2)
    rows = [(i, [float(x) for x in draw.normal(size=6) * scale]) for i in range(120)]
    rows += [(i, rows[30][1]) for i in range(120, 160)] + [(160, [1.0]), (170, [0.0] * 6)]
    bad = [(180, None), (190, []), (200, [1.0, None]), (210, [float("nan")] * 6), (None, rows[0][1]), (220, [float("inf")])]
    frame = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>").withColumn("id", F.lit("x"))
    found = vectors.top_products(frame, F.col("vec_id") % 10 == 0, 5).collect()
    assert sorted(map(tuple, found)) == sorted(_plain_search(rows, 5))


def test_queries_visit_few_rings(spark, monkeypatch):
    monkeypatch.setattr(vectors, "ANNULUS", 20)
    visits, meet = [], vectors._meet
    monkeypatch.setattr(vectors, "_meet", lambda asked, annuli, search: visits.append((asked.count(), annuli.count())) or meet(asked, annuli, search))
    draw = np.random.default_rng(5)
    middles = draw.normal(size=(20, 8))
    middles /= np.linalg.norm(middles, axis=1)[:, None]
    rows = [(i, [float(x) for x in middles[i % 20] + draw.normal(size=8) * 0.01]) for i in range(1000)]
    # One vector that a third of all rows repeat.
    rows += [(i, rows[7][1]) for i in range(1000, 1500)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vectors.top_products(frame, F.col("vec_id") % 10 == 0, 5).collect()
    assert sorted(map(tuple, found)) == sorted(_plain_search(rows, 5))
    (first, rings), (others, _) = visits
    assert first == 150 and first + others < 150 * rings / 4


def test_few_or_no_vectors(spark):
    frame = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in vectors.top_products(frame, F.col("vec_id") == 0, 5).collect()] == [(0, 1, 1, 131072)]
    assert vectors.top_products(frame.where("vec_id > 5"), F.lit(True), 5).count() == 0
