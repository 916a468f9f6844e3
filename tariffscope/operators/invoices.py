"""Invoice articles: the market product that each describes, its worth, and whether an invoice adds up.

Articles name goods in free text. An article and a product are similar if they
share most of their words, whatever the case, accents, punctuation and order.
Only distinct sets of words are compared. They are looked up by the words that
they could have in common with a product, so the work grows with their number,
not with the number of pairs. Only long ones for which that finds no good
product are compared one by one.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tariffscope.config import stored
from tariffscope.functions.parsing import to_decimal
from tariffscope.operators.stats import weighted_median
from tariffscope.operators.valuation import DEFAULT_HIGH, DEFAULT_LOW, verdict, with_rate

MIN_SCORE = 0.6
COMPARING_TASKS = 64
# Most words of a short text, which is looked up without any words that it can spare,
# and of a long one, which is looked up without up to SPARE words. Longer ones must be equal.
SHORT, LONG, SPARE = 10, 40, 2
# Numbers of 64 bits that mark a text's words, and the range of the keys that tell products apart.
MARKS, KEYS = 4, 2**40


@F.pandas_udf(T.StringType())
def _decomposed(text: pd.Series) -> pd.Series:
    """Letters apart from their accents (Unicode NFD), which Spark has no function for."""
    return text.astype(object).str.normalize("NFD")


def distinct_words(text: Column | str) -> Column:
    """The different words of a text in lower case without accents, by code point; NULL for NULL."""
    plain = F.regexp_replace(_decomposed(F.lower(text)), r"\p{M}+", "")
    return F.array_sort(F.array_distinct(F.array_remove(F.split(plain, r"[^\p{L}\p{Nd}]+"), "")))


def _in_order(texts: DataFrame, frequency: DataFrame) -> DataFrame:
    """(text, size, words): the number of a text's words, and those that some product has, the rarest first."""
    words = texts.select("text", F.size(F.split("text", " ")).alias("size"), F.explode(F.split("text", " ")).alias("word"))
    by_rarity = F.array_sort(F.collect_list(F.struct("n", "word")))
    listed = words.join(frequency, "word").groupBy("text").agg(F.first("size").alias("size"), by_rarity.alias("rarest"))
    return listed.select("text", "size", F.col("rarest.word").alias("words"))


def _choices(words: Column, most: Column) -> Column:
    """Every choice of up to ``most`` of the ``words``, in their order."""
    none = F.array(F.array().cast("array<string>"))
    longer = lambda chosen, w: F.transform(F.filter(chosen, lambda c: F.size(c) < most), lambda c: F.array_append(c, w))
    return F.aggregate(words, none, lambda chosen, w: F.concat(chosen, longer(chosen, w)))


def _shared(size: Column, min_score: float) -> Column:
    """The fewest words that a text of ``size`` words has in common with a similar one."""
    # The small amount keeps products such as 0.6 * 35 from being rounded up to the next integer.
    return F.ceil(size * min_score - 1e-9).cast("int")


def _score(both: Column) -> Column:
    return both / (F.col("size") + F.col("other_size") - both)


def _scores(pairs: DataFrame, both: Column, min_score: float) -> DataFrame:
    scored = pairs.select("text", "product", _score(both).alias("score"))
    return scored.where(F.col("score") >= min_score)


def _best(scored: DataFrame) -> DataFrame:
    best = scored.groupBy("text").agg(F.min(F.struct((-F.col("score")).alias("less"), "product")).alias("best"))
    return best.select("text", "best.product", (-F.col("best.less")).alias("score"))


def _looked_up(own: DataFrame, others: DataFrame, min_score: float) -> DataFrame:
    """Scored pairs that differ in few words, found by the words in common.

    Leaving out the words that only one of them has makes both texts equal. Of
    the products that are equal then and have one size, all are as good, so
    only the smallest is kept, and no text meets more than one for each size.
    """
    size = F.col("size")
    spare = F.when(size <= SHORT, size - _shared(size, min_score)).when(size <= LONG, SPARE).otherwise(0)
    left_out = _choices(F.col("words"), spare - size + F.size("words"))
    common = F.explode(F.transform(left_out, lambda out: F.array_except("words", out))).alias("common")
    reduced = lambda sets: sets.where(F.size("words") >= size - spare).select("text", "size", common).where(F.size("common") > 0)
    kept = reduced(others).groupBy("common", size.alias("other_size")).agg(F.min("text").alias("product"))
    # With many rows for each text, neither side is small enough to be sent to every task.
    return _scores(reduced(own).hint("merge").join(kept, "common"), F.size("common"), min_score)


def _marks(words: Column) -> list[Column]:
    """Bits that are set for the words. Different words may share one."""
    places = F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(64 * MARKS)).cast("int"))
    # A shift by 64 or more places starts again at the first bit.
    add = lambda bits, place: bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    held = lambda i: F.filter(places, lambda place: F.floor(place / 64) == i)
    return [F.aggregate(held(i), F.lit(0).cast("long"), add).alias(f"mark{i}") for i in range(MARKS)]


def _promising(own: DataFrame, others: DataFrame, min_score: float) -> DataFrame:
    """(text, product, key, most): pairs with a text of more than ``SHORT`` words that may score ``reached`` or more.

    The first words that two similar texts have in common are among the rarest
    of both, so only those with two such words in common are paired, once for
    each two. ``most`` is the score that the marks of their words allow.
    """
    least = math.ceil((SHORT + 1) * min_score - 1e-9)
    together = min(2, least)
    shared = F.greatest(_shared(F.col("size"), min_score), F.lit(least))
    rarest = F.slice("words", F.lit(1), F.greatest(F.size("words") - shared + together, F.lit(0)))
    choice = F.explode(F.filter(_choices(rarest, F.lit(together)), lambda c: F.size(c) == together)).alias("choice")
    chosen = lambda sets, *more: sets.where(F.col("size") >= least).select("text", "size", *more, *_marks(F.col("words")), choice)
    renamed = {"text": "product", "size": "other_size"} | {f"mark{i}": f"other_mark{i}" for i in range(MARKS)}
    kept = chosen(others, F.pmod(F.xxhash64("text"), F.lit(KEYS)).alias("key")).withColumnsRenamed(renamed)
    # A bit that only one text has stands for a word that the other one lacks.
    lacking = lambda a, b: sum(F.bit_count(F.col(f"{a}{i}").bitwiseAND(F.bitwise_not(F.col(f"{b}{i}")))) for i in range(MARKS))
    both = F.least(F.col("known") - lacking("mark", "other_mark"), F.col("other_size") - lacking("other_mark", "mark"))
    longer, shorter = F.greatest("size", "other_size"), F.least("size", "other_size")
    pairs = chosen(own, F.size("words").alias("known"), "reached").hint("merge").join(kept, "choice")
    similar = (longer > SHORT) & (shorter >= longer * min_score - 1e-9) & (_score(both) >= F.col("reached"))
    return pairs.where(similar).select("text", "product", "key", _score(both).alias("most"))


def _compared(own: DataFrame, others: DataFrame, min_score: float) -> DataFrame:
    """The best scored pairs with a text of more than ``SHORT`` words, if they reach the score that ``own`` has so far.

    Each text is first compared with its most promising product, and then only
    with those that may be as good.
    """
    kept = others.select(F.col("text").alias("product"), F.col("size").alias("other_size"), F.col("words").alias("others"))
    both = F.size(F.array_intersect("words", "others"))
    # One number for each pair, so that the largest is found without sorting the pairs.
    rank = F.floor(F.col("most") * 2**20) * KEYS + F.col("key")
    first = _promising(own, others, min_score).groupBy("text").agg(F.pmod(F.max(rank), F.lit(KEYS)).alias("key"))
    tried = own.join(first, "text").join(kept.withColumn("key", F.pmod(F.xxhash64("product"), F.lit(KEYS))), "key")
    scores = stored(tried.groupBy("text").agg(F.max(_score(both)).alias("tried")))
    raised = own.join(scores, "text").withColumn("reached", F.greatest("reached", "tried"))
    pairs = _promising(raised, others, min_score).select("text", "product").distinct()
    return _scores(pairs.join(own, "text").join(kept, "product"), both, min_score)


def most_similar(texts: DataFrame, products: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """(text, product, match_score): for each text the product with the largest share of words in common.

    Both tables hold distinct words joined by spaces, in columns ``text`` and
    ``product``. Texts without a product of at least ``min_score`` are left out;
    of equal scores the smallest product text wins.
    """
    names = products.select(F.col("product").alias("text"))
    frequency = stored(names.select(F.explode(F.split("text", " ")).alias("word")).groupBy("word").agg(F.count("*").alias("n")))
    # Texts with too few words of any product are out before anything is looked up.
    known = _in_order(texts, frequency).where(F.size("words") >= _shared(F.col("size"), min_score))
    # Looking up takes far longer than the size of these tables suggests.
    own, others = (stored(sets.repartition(COMPARING_TASKS, "text")) for sets in (known, _in_order(names, frequency)))
    found = stored(_best(_looked_up(own, others, min_score)))
    # The best score of pairs that can't be looked up: one text is long, and more words than it may spare differ.
    n = F.size("words")
    open_score = F.greatest(*[n / F.greatest(F.lit(above + 1), n + spare + 1) for above, spare in ((SHORT, SPARE), (LONG, 0))])
    unsettled = own.join(found.select("text", "score"), "text", "left").where(
        (open_score >= min_score) & (F.coalesce("score", F.lit(0.0)) <= open_score)
    )
    reached = unsettled.select("text", "size", "words", F.coalesce("score", F.lit(min_score)).alias("reached"))
    compared = _compared(stored(reached.repartition(COMPARING_TASKS, "text")), others, min_score)
    return _best(found.union(compared.select(*found.columns))).withColumnRenamed("score", "match_score")


def item_matches(items: DataFrame, silver_prices: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """One row per article with the market product that it names, its median price and number of listings."""
    words = lambda text: F.array_join(distinct_words(text), " ")
    counts = silver_prices.where(F.col("prix") > 0).groupBy("modele", "prix").agg(F.count(F.lit(1)).alias("n"))
    # Words are found once for each spelling, and stored, so that no filter on them runs on every row.
    names = stored(counts.select("modele").distinct().select("modele", words("modele").alias("product"))).where("product <> ''")
    products = stored(weighted_median(counts.join(names, "modele"), ["product"], "prix", "n", "prix_reference").withColumnRenamed("n", "listings"))
    described = stored(items.select("designation").distinct().select("designation", words("designation").alias("text"))).where("text <> ''")
    similar = most_similar(described.select("text").distinct(), products, min_score).join(products, "product")
    found = stored(described.join(similar, "text").drop("text"))
    return items.select("item_id", "designation").join(found, "designation", "left").select(
        "item_id", "product", "match_score", "prix_reference", "listings"
    )


def invoice_valuation(
    items: DataFrame,
    matches: DataFrame,
    silver: DataFrame,
    fx_rates: DataFrame,
    low: float = DEFAULT_LOW,
    high: float = DEFAULT_HIGH,
) -> DataFrame:
    """One row per declaration with articles: their declared value against the market's, and a verdict.

    Only articles with a matched product, a quantity and an amount count as
    valued. They are added up before the declarations are looked up.
    """
    above_zero = lambda c: (F.col(c) > 0) & (F.col(c) < F.lit(float("inf")))
    prices = matches.where(F.col("product").isNotNull()).select("item_id", "prix_reference")
    known = above_zero("quantite") & above_zero("montant") & F.col("prix_reference").isNotNull()
    invoices = items.where(F.col("declaration_id").isNotNull()).join(prices, "item_id", "left").groupBy("declaration_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(known).alias("known"),
        F.sum(F.when(known, F.col("montant"))).alias("declared"),
        F.sum(F.when(known, F.col("quantite") * F.col("prix_reference"))).alias("market"),
    )
    rates = with_rate(silver.select("id", "DEVISE"), fx_rates).select(F.col("id").alias("declaration_id"), "rate")
    has_rate = F.col("rate").isNotNull()
    valued = invoices.join(rates, "declaration_id").select(
        "declaration_id",
        "items",
        F.when(has_rate, F.col("known")).otherwise(0).alias("valued"),
        (F.col("declared") * F.col("rate")).alias("declared_mad"),
        F.when(has_rate, F.col("market")).alias("market_mad"),
    )
    ratio = F.try_divide("declared_mad", "market_mad")
    return valued.withColumn("ratio", ratio).withColumn("verdict", verdict(F.col("ratio"), low, high))


def invoice_reconciliation(items: DataFrame, silver: DataFrame) -> DataFrame:
    """One row per invoice: whether its articles add up to the declared value, to the cent."""
    amounts = items.where(F.col("declaration_id").isNotNull()).select("declaration_id", to_decimal("montant", 12, 2).alias("montant"))
    invoices = amounts.groupBy("declaration_id").agg(
        F.count(F.lit(1)).alias("items"), F.count("montant").alias("filled"), F.sum("montant").alias("invoice_total")
    )
    known = silver.select(F.col("id").alias("known_id"), F.col("VALEUR_INITIALE").alias("declared"))
    gap = F.col("invoice_total") - F.col("declared")
    status = (
        F.when(F.col("known_id").isNull(), "unknown_declaration")
        .when(F.col("declared").isNull() | (F.col("filled") < F.col("items")), "incomplete")
        .when(gap == 0, "equal")
        .when(gap > 0, "above")
        .otherwise("below")
    )
    joined = invoices.join(known, F.col("declaration_id") == F.col("known_id"), "left")
    return joined.select("declaration_id", "items", "invoice_total", "declared", gap.alias("gap"), status.alias("status"))
