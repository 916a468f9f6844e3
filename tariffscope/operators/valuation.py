"""Product matching and market valuation of declarations (Silver -> Gold).

A declaration carries no product name, so it is matched to a scraped product
category through its declared tariff code, using a code -> category map with
unit weights. Its declared value, converted to dirhams and brought to one unit
(weight x 1000 / unit grams), is compared with the category's market reference
price: a ratio below ``low`` is MINORE (under-valued), above ``high`` MAJORE,
otherwise NORMAL. Retail prices include tax, so a verdict is a screening signal
for inspectors, not an assessment.

The big declarations table is never shuffled for matching: the three match
levels are looked up in small tables derived from the code map, and the
reference prices are one row per category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tariffscope.config import stored
from tariffscope.functions.text import match_key_part, trim_spaces
from tariffscope.operators.stats import exact_median
from tariffscope.operators.audits import revaluation_class

DEFAULT_LOW = 0.8
DEFAULT_HIGH = 1.2


# ------------------------------------------------------------------ matching

def match_keys(silver_prices: DataFrame) -> DataFrame:
    """Add ``match_key`` (category|brand|model, normalised) to every price row."""
    key = F.concat_ws(
        "|", match_key_part("categorie"), match_key_part("marque"), match_key_part("modele")
    )
    return silver_prices.withColumn("match_key", key)


def with_match(df: DataFrame, product_map: DataFrame, code_col: str = "CODE_NGP_INITIAL") -> DataFrame:
    """Add the best product category of ``code_col`` (already trimmed).

    A mapped code sharing the first 4 characters is a candidate; all 8 equal
    scores 1.0, the first 6 equal 0.75, else 0.5. The best score wins and ties
    go to the smallest mapped code. Each level is a lookup in a table derived
    from the code map (at most one row per prefix), so each row gains columns
    without being shuffled. Adds matched_code, categorie, unit_grams and
    match_score; all NULL without a candidate.
    """
    pm = product_map.select(
        F.col("code").alias("__pmc"), F.col("categorie").alias("__pcat"), F.col("unit_grams").cast("int").alias("__pug")
    )
    exact = pm.select(F.col("__pmc").alias("__c8"), F.col("__pmc").alias("__m8"))
    p6 = pm.groupBy(F.substring("__pmc", 1, 6).alias("__c6")).agg(F.min("__pmc").alias("__m6"))
    p4 = pm.groupBy(F.substring("__pmc", 1, 4).alias("__c4")).agg(F.min("__pmc").alias("__m4"))
    code = F.col(code_col)
    out = (
        df.join(exact, F.substring(code, 1, 8) == F.col("__c8"), "left")
        .join(p6, (F.length(code) >= 6) & (F.substring(code, 1, 6) == F.col("__c6")), "left")
        .join(p4, (F.length(code) >= 4) & (F.substring(code, 1, 4) == F.col("__c4")), "left")
    )
    out = out.withColumns(
        {
            "matched_code": F.coalesce("__m8", "__m6", "__m4"),
            "match_score": F.when(F.col("__m8").isNotNull(), F.lit(1.0))
            .when(F.col("__m6").isNotNull(), F.lit(0.75))
            .when(F.col("__m4").isNotNull(), F.lit(0.5)),
        }
    ).drop("__c8", "__m8", "__c6", "__m6", "__c4", "__m4")
    out = out.join(pm, F.col("matched_code") == F.col("__pmc"), "left").drop("__pmc")
    return out.withColumnsRenamed({"__pcat": "categorie", "__pug": "unit_grams"})


def product_matches(silver: DataFrame, product_map: DataFrame) -> DataFrame:
    """One row per declaration with its best product category (see with_match)."""
    df = silver.select("id", trim_spaces("CODE_NGP_INITIAL").alias("CODE_NGP_INITIAL"))
    return with_match(df, product_map).select(
        "id", "CODE_NGP_INITIAL", "matched_code", "categorie", "unit_grams", "match_score"
    )


# ---------------------------------------------------------- reference prices

def priced(silver_prices: DataFrame) -> DataFrame:
    """Price rows that count for a reference: known category, price above 0."""
    return silver_prices.where(F.col("categorie").isNotNull() & (F.col("prix") > 0))


def reference_prices(silver_prices: DataFrame) -> DataFrame:
    """Median positive price and listing count per category (exact)."""
    med = exact_median(priced(silver_prices), ["categorie"], "prix", "prix_reference", "listings")
    return med.select("categorie", "prix_reference", F.col("listings").cast("bigint"))


# ----------------------------------------------------------------- valuation

def _ratio(valeur_initiale, rate, unit_grams, poids_initial, prix_reference) -> F.Column:
    num = valeur_initiale.cast("double") * rate * unit_grams.cast("double")
    den = poids_initial.cast("double") * 1000.0 * prix_reference
    return F.when(poids_initial > 0, F.try_divide(num, den))


def verdict(ratio: F.Column, low: float = DEFAULT_LOW, high: float = DEFAULT_HIGH) -> F.Column:
    return (
        F.when(ratio.isNull(), F.lit(None).cast("string"))
        .when(ratio < low, "MINORE")
        .when(ratio > high, "MAJORE")
        .otherwise("NORMAL")
    )


def with_rate(silver: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Add ``rate`` (dirhams per unit of the trimmed invoice currency)."""
    fx = fx_rates.select(F.col("DEVISE").alias("__fx"), F.col("rate").cast("double").alias("rate"))
    return silver.join(fx, trim_spaces("DEVISE") == F.col("__fx"), "left").drop("__fx")


def value_declarations(
    silver: DataFrame,
    product_map: DataFrame,
    references: DataFrame,
    fx_rates: DataFrame,
    low: float = DEFAULT_LOW,
    high: float = DEFAULT_HIGH,
) -> DataFrame:
    """Value every declaration against its category's reference price.

    Matching only adds columns to each declaration, and rates and reference
    prices are looked up, so nothing here shuffles the declarations.
    """
    df = silver.withColumn("__code", trim_spaces("CODE_NGP_INITIAL"))
    df = with_match(df, product_map, "__code")
    refs = references.select(F.col("categorie").alias("__rc"), "prix_reference")
    df = with_rate(df, fx_rates).join(refs, F.col("categorie") == F.col("__rc"), "left")
    ratio = _ratio(
        F.col("VALEUR_INITIALE"), F.col("rate"), F.col("unit_grams"), F.col("POIDS_INITIAL"), F.col("prix_reference")
    )
    return df.select(
        "id",
        "DATE_DEPOT",
        F.col("__code").alias("CODE_NGP_INITIAL"),
        trim_spaces("PAYS").alias("PAYS"),
        trim_spaces("DEVISE").alias("DEVISE"),
        "VALEUR_INITIALE",
        "VALEUR",
        "POIDS_INITIAL",
        "categorie",
        "match_score",
        "prix_reference",
        "rate",
        ratio.alias("ratio"),
    ).withColumn("verdict", verdict(F.col("ratio"), low, high))


# --------------------------------------------------------------------- marts

def verdict_counts() -> list[F.Column]:
    v = F.col("verdict")
    return [
        F.count_if(v == "MINORE").alias("minore"),
        F.count_if(v == "NORMAL").alias("normal"),
        F.count_if(v == "MAJORE").alias("majore"),
        F.count_if(v.isNull()).alias("unvalued"),
    ]


def risk_by_hs_code(valuation: DataFrame) -> DataFrame:
    """Per declared code: declarations, verdict counts and the MINORE share of valued ones."""
    out = valuation.groupBy("CODE_NGP_INITIAL").agg(F.count(F.lit(1)).alias("declarations"), *verdict_counts())
    valued = F.col("minore") + F.col("normal") + F.col("majore")
    return out.withColumn("minore_share", F.when(valued > 0, F.col("minore") / valued))


def daily_kpis(valuation: DataFrame) -> DataFrame:
    """Per filing date: declarations, declared and assessed dirham totals, verdict counts."""
    rate = F.col("rate")
    declared = F.col("VALEUR_INITIALE").cast("double") * rate
    assessed = F.col("VALEUR").cast("double") * rate
    return valuation.groupBy("DATE_DEPOT").agg(
        F.count(F.lit(1)).alias("declarations"),
        F.sum(declared).alias("declared_mad"),
        F.sum(assessed).alias("assessed_mad"),
        F.count_if(rate.isNull()).alias("unconverted"),
        *verdict_counts(),
    )


def valuation_by_category(valuation: DataFrame, references: DataFrame, categories: DataFrame) -> DataFrame:
    """Per known category: its listings and reference price, and the verdicts on its declarations."""
    verdicts = valuation.groupBy("categorie").agg(F.count(F.lit(1)).alias("declarations"), *verdict_counts())
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    out = categories.select("categorie").join(references, "categorie", "left").join(verdicts, "categorie", "left")
    counts = [count(c) for c in verdicts.columns[1:]]
    return out.select("categorie", count("listings"), "prix_reference", *counts)


def verdict_vs_revaluation(valuation: DataFrame) -> DataFrame:
    """Back-test: valuation verdicts against what inspectors did to the value."""
    v = F.coalesce(F.col("verdict"), F.lit("NONE")).alias("verdict")
    r = revaluation_class(F.col("VALEUR"), F.col("VALEUR_INITIALE")).alias("revaluation")
    counts = valuation.groupBy(v, r).agg(F.count(F.lit(1)).alias("declarations"))
    share = F.col("declarations") / F.sum("declarations").over(Window.partitionBy("verdict"))
    return counts.withColumn("share_of_verdict", share)


def verdict_backtest_by_month(valuation: DataFrame) -> DataFrame:
    """Per filing month, how often verdicts agree with what inspectors did to the declared value."""
    rows = valuation.where(
        F.col("verdict").isNotNull() & F.col("VALEUR").isNotNull() & F.col("VALEUR_INITIALE").isNotNull()
    )
    up, down = F.col("VALEUR") > F.col("VALEUR_INITIALE"), F.col("VALEUR") < F.col("VALEUR_INITIALE")
    minore, majore = F.col("verdict") == "MINORE", F.col("verdict") == "MAJORE"
    counts = rows.groupBy(F.date_format("DATE_DEPOT", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("valued"),
        F.count_if(up).alias("revalued_up"),
        F.count_if(minore).alias("minore"),
        F.count_if(minore & up).alias("minore_up"),
        F.count_if(majore).alias("majore"),
        F.count_if(majore & down).alias("majore_down"),
    )
    share = lambda part, whole: F.try_divide(F.col(part).cast("double"), F.col(whole))
    return counts.select(
        "month",
        "valued",
        "revalued_up",
        "minore",
        "minore_up",
        share("minore_up", "minore").alias("minore_precision"),
        share("minore_up", "revalued_up").alias("minore_recall"),
        "majore",
        "majore_down",
        share("majore_down", "majore").alias("majore_precision"),
    )


def inspection_shortlist(valuation: DataFrame, k: int = 10) -> DataFrame:
    """Per declared code, the k lowest-ratio MINORE declarations (ties by id).

    ``row_number() <= k`` lets the planner keep only k rows per code on the
    map side (window group limit) before the shuffle.
    """
    flagged = valuation.where(F.col("verdict") == "MINORE")
    w = Window.partitionBy("CODE_NGP_INITIAL").orderBy(F.col("ratio").asc(), F.col("id").asc())
    return (
        flagged.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("CODE_NGP_INITIAL", "rank", "id", "ratio", "VALEUR_INITIALE", "DEVISE", "PAYS")
    )


def valuation_coverage(valuation: DataFrame, hs_codes: DataFrame) -> DataFrame:
    """Per tariff family: how many declarations were valued and why others were not."""
    fam = hs_codes.select(F.col("code").alias("__code"), "family")
    df = valuation.join(fam, F.col("CODE_NGP_INITIAL") == F.col("__code"), "left")
    reason = (
        F.when(F.col("categorie").isNull(), "no_match")
        .when(F.col("prix_reference").isNull(), "no_reference")
        .when(F.col("rate").isNull(), "no_rate")
        .when(F.col("VALEUR_INITIALE").isNull(), "bad_value")
        .when(F.col("POIDS_INITIAL").isNull() | (F.col("POIDS_INITIAL") <= 0), "bad_weight")
        .otherwise("valued")
    )
    counts = df.groupBy("family", reason.alias("reason")).agg(F.count(F.lit(1)).alias("declarations"))
    return counts.withColumn("share", F.col("declarations") / F.sum("declarations").over(Window.partitionBy("family")))


def ratio_by_partner(valuation: DataFrame) -> DataFrame:
    """Per partner country: valued declarations, exact median ratio, verdict shares."""
    valued = valuation.where(F.col("ratio").isNotNull() & F.col("PAYS").isNotNull())
    shares = valued.groupBy("PAYS").agg(
        F.count(F.lit(1)).alias("valued"),
        F.avg(F.when(F.col("verdict") == "MINORE", 1.0).otherwise(0.0)).alias("minore_share"),
        F.avg(F.when(F.col("verdict") == "MAJORE", 1.0).otherwise(0.0)).alias("majore_share"),
    )
    med = exact_median(valued, ["PAYS"], "ratio", "median_ratio").drop("n")
    return shares.join(med, "PAYS").select("PAYS", "valued", "median_ratio", "minore_share", "majore_share")


# ---------------------------------------------------------- unit values

def unit_values(silver: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Declared dirham value per kilogram, where value and weight are positive."""
    df = with_rate(silver, fx_rates)
    vi, pi = F.col("VALEUR_INITIALE"), F.col("POIDS_INITIAL")
    uv = F.when(
        (vi > 0) & (pi > 0) & F.col("rate").isNotNull(),
        vi.cast("double") * F.col("rate") / pi.cast("double"),
    )
    return df.withColumns({"CODE_NGP_INITIAL": trim_spaces("CODE_NGP_INITIAL"), "unit_value": uv})


def unit_value_outliers(
    silver: DataFrame, fx_rates: DataFrame, min_values: int = 20, threshold: float = 3.5
) -> DataFrame:
    """Declarations whose unit value is far from their code's usual one (robust z).

    robust_z = (x - median) / (1.4826 x MAD), per declared code with at least
    ``min_values`` values; both medians are exact and distributed.
    """
    uv = unit_values(silver, fx_rates).where(
        F.col("unit_value").isNotNull() & F.col("CODE_NGP_INITIAL").isNotNull()
    ).select("id", "CODE_NGP_INITIAL", "unit_value")
    med = stored(exact_median(uv, ["CODE_NGP_INITIAL"], "unit_value", "median_unit_value").where(F.col("n") >= min_values))
    with_med = uv.join(med.drop("n"), "CODE_NGP_INITIAL")
    dev = with_med.withColumn("__absdev", F.abs(F.col("unit_value") - F.col("median_unit_value")))
    mad = stored(exact_median(dev, ["CODE_NGP_INITIAL"], "__absdev", "mad").drop("n"))
    scored = dev.join(mad, "CODE_NGP_INITIAL").withColumn(
        "robust_z",
        F.when(F.col("mad") != 0, (F.col("unit_value") - F.col("median_unit_value")) / (1.4826 * F.col("mad"))),
    )
    return scored.where(F.abs("robust_z") > threshold).select(
        "id", "CODE_NGP_INITIAL", "unit_value", "median_unit_value", "robust_z"
    )


def partner_family_valuation(valuation: DataFrame, hs_codes: DataFrame) -> DataFrame:
    """Verdict counts and shares per (partner country, tariff family) route.

    valued counts declarations with a verdict; minore_share and majore_share
    are over valued ones (NULL when none), to target inspections by route.
    """
    fam = hs_codes.select(F.col("code").alias("__code"), "family")
    df = valuation.join(fam, F.col("CODE_NGP_INITIAL") == F.col("__code"), "left")
    v = F.col("verdict")
    out = df.groupBy("PAYS", "family").agg(
        F.count(F.lit(1)).alias("declarations"),
        F.count(v).alias("valued"),
        F.count_if(v == "MINORE").alias("minore"),
        F.count_if(v == "MAJORE").alias("majore"),
    )
    return out.select(
        "PAYS",
        "family",
        "declarations",
        "valued",
        F.when(F.col("valued") > 0, F.col("minore") / F.col("valued")).alias("minore_share"),
        F.when(F.col("valued") > 0, F.col("majore") / F.col("valued")).alias("majore_share"),
    )


def undervaluation_recovery(valuation: DataFrame) -> DataFrame:
    """Per declared code and month: how far under-valued declarations fall short of market value.

    A declaration's ratio is its declared over its market value, so the market
    value follows from both. ``recovered_mad`` is what inspectors added.
    """
    declared = F.col("VALEUR_INITIALE").cast("double") * F.col("rate")
    added = (F.col("VALEUR") - F.col("VALEUR_INITIALE")).cast("double") * F.col("rate")
    low = valuation.where((F.col("verdict") == "MINORE") & (F.col("VALEUR_INITIALE") > 0))
    sums = low.groupBy("CODE_NGP_INITIAL", F.date_format("DATE_DEPOT", "yyyy-MM").alias("month")).agg(
        F.first("match_score").alias("match_score"),
        F.count(F.lit(1)).alias("declarations"),
        F.sum(declared).alias("declared_mad"),
        F.sum(declared / F.col("ratio")).alias("market_mad"),
        F.coalesce(F.sum(F.when(added > 0, added)), F.lit(0.0)).alias("recovered_mad"),
    )
    shortfall = F.col("market_mad") - F.col("declared_mad")
    return sums.select(
        *sums.columns[:-1],
        shortfall.alias("shortfall_mad"),
        "recovered_mad",
        (F.col("recovered_mad") / shortfall).alias("recovery_share"),
    )
