"""Judging URLs by site rules and, where none fits, by mined token combinations.

A site rule names a host, with all its subdomains, and the start of a path; the
longest rule that fits decides. The URLs that rules decide are the labelled
examples: FP-growth finds the combinations of URL tokens that go with a
blocked URL often enough (support) and surely enough (confidence). An inverted
index from token to combination then finds the ones that a URL holds in full.

Defined results: a NULL URL, or one without ``://``, has an empty host and
path. A URL that no rule and no combination blocks is allowed, as are all when
there is nothing to learn from.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffscope.config import cut_lineage

ALLOW, BLOCK = "allow", "block"
MIN_SUPPORT = 0.005
MIN_CONFIDENCE = 0.7


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    part = lambda group: F.coalesce(F.regexp_extract(F.col(url), r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def site_rule(rules: dict[str, str], host: str = "host", path: str = "path") -> tuple[Column, Column]:
    """The longest of ``rules`` ("host/path": verdict) that fits, and its verdict; NULL if none does."""
    fit, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        site, slash, start = rule.partition("/")
        fits = (F.col(host) == site) | F.col(host).endswith("." + site)
        fits = fits & F.col(path).startswith(slash + start)
        fit, verdict = F.when(fits, rule).otherwise(fit), F.when(fits, rules[rule]).otherwise(verdict)
    return fit, verdict


def url_tokens(url: str = "url", host: str = "host", path: str = "path") -> Column:
    """Distinct tokens: host labels with their level from the right, path words, and query keys."""
    words = lambda text, pattern: F.regexp_extract_all(text, F.lit(pattern), F.lit(1))
    labels = F.transform(F.reverse(F.split(F.col(host), r"\.")), lambda x, i: F.concat(F.lit("host"), i.cast("string"), F.lit(":"), x))
    steps = F.transform(words(F.col(path), r"([A-Za-z]+)"), lambda x: F.concat(F.lit("path:"), F.lower(x)))
    keys = F.transform(words(F.coalesce(F.col(url), F.lit("")), r"[?&]([^=&#]+)="), lambda x: F.concat(F.lit("key:"), x))
    return F.array_distinct(F.concat(labels, steps, keys))


def common_tokens(labelled: DataFrame, least: float) -> dict[str, str]:
    """Tokens of at least ``least`` rows, each with the first of those that always occur together with it.

    Such tokens have equal sums over the rows that hold them. Their number is
    bounded by ``least``, not by the rows.
    """
    row = F.xxhash64("tokens").cast("decimal(38,0)")
    held = labelled.select(F.explode("tokens").alias("token"), row.alias("row"))
    sums = held.groupBy("token").agg(F.count(F.lit(1)).alias("n"), F.sum("row").alias("rows")).where(F.col("n") >= least)
    together = sums.groupBy("n", "rows").agg(F.array_sort(F.collect_list("token")).alias("tokens"))
    return {token: row["tokens"][0] for row in together.select("tokens").collect() for token in row["tokens"]}


def block_rules(labelled: DataFrame, names: dict[str, str], min_support: float, min_confidence: float) -> dict[frozenset, float]:
    """Combinations of ``common_tokens`` that go with blocked URLs, with their confidence.

    ``labelled`` holds ``tokens`` and ``verdict``. A combination is left out
    when a part of it is as sure. Most of these go before the rest is collected.
    """
    if not names:
        return {}
    known = F.array_intersect("tokens", F.array(*map(F.lit, sorted(set(names.values())))))
    baskets = labelled.select(F.concat(known, F.array("verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    mined = model.associationRules.where(F.col("consequent")[0] == BLOCK).where(~F.array_contains("antecedent", ALLOW))
    mined = cut_lineage(mined.select(F.array_sort("antecedent").alias("tokens"), "confidence"))
    parts = mined.select("tokens", "confidence", F.explode("tokens").alias("token"))
    parts = parts.select("tokens", "confidence", F.array_remove("tokens", F.col("token")).alias("part"))
    shorter = mined.select(F.col("tokens").alias("part"), F.col("confidence").alias("sure"))
    needless = parts.join(shorter, "part").where(F.col("sure") >= F.col("confidence")).select("tokens")
    found: dict[frozenset, float] = {}
    for row in sorted(mined.join(needless, "tokens", "left_anti").collect(), key=lambda r: len(r["tokens"])):
        tokens = frozenset(row["tokens"])
        if not any(part < tokens and sure >= row["confidence"] for part, sure in found.items()):
            found[tokens] = row["confidence"]
    return found


def matched_confidence(rules: dict[frozenset, float], names: dict[str, str], tokens: str = "tokens") -> Column:
    """The highest confidence of the rules whose tokens, or others known by their names, a URL holds, else 0."""
    index = defaultdict(list)
    for parts in rules:
        for token in parts:
            index[token].append(parts)
    index = dict(index)

    def surest(held: list[str]) -> float:
        met = Counter(parts for name in {names.get(t) for t in held} for parts in index.get(name, ()))
        return max((rules[parts] for parts, count in met.items() if count == len(parts)), default=0.0)

    @F.pandas_udf("double")
    def match(batch: pd.Series) -> pd.Series:
        return pd.Series([surest(t) for t in batch], dtype=float)

    return match(F.col(tokens))


def judge_urls(
    pages: DataFrame,
    rules: dict[str, str],
    page_id: str = "page_id",
    url: str = "url",
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict and the confidence of a mined rule."""
    host, path = host_and_path(url)
    parsed = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), host.alias("host"), path.alias("path"))
    rule, verdict = site_rule(rules)
    parsed = parsed.select("*", rule.alias("rule"), verdict.alias("verdict"), url_tokens().alias("tokens"))
    labelled = parsed.where(F.col("verdict").isNotNull())
    names = common_tokens(labelled, max(1, min_support * labelled.count()))
    mined = block_rules(labelled, names, min_support, min_confidence)
    learned = F.when(F.col("confidence") > 0, BLOCK).otherwise(ALLOW)
    return parsed.withColumn("confidence", matched_confidence(mined, names)).select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", learned).alias("verdict"), "confidence"
    )
