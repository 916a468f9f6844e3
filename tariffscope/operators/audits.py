"""Audits of declared against assessed values, weights, codes and currencies.

They encode the customs rules the declaration source follows (an inspector may
accept, raise or lower a value; a measured weight should be within a small
tolerance of the declared one; a tariff code may be reclassified inside its
family or across; an invoice currency is usually the partner country's). The
lookups joined here (tariff codes, countries) are fixed-size dimensions, which
the planner broadcasts from their file size.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tariffscope.functions.text import trim_spaces

# Major trade currencies accepted as an alternate invoice currency for any partner.
ALTERNATE_CURRENCIES = ["USD", "EUR"]
REVALUATION_CLASSES = ["accepted", "revalued_up", "revalued_down", "unknown"]
WEIGHT_CLASSES = ["within", "outside", "unknown"]


def currency_coherence(silver: DataFrame, countries: DataFrame) -> DataFrame:
    """Label each invoice currency: usual, alternate, unexpected or unknown_country."""
    dim = countries.select(F.col("PAYS").alias("__pays"), "usual_currency")
    df = silver.select(
        "id", trim_spaces("PAYS").alias("PAYS"), trim_spaces("DEVISE").alias("DEVISE")
    ).join(dim, F.col("PAYS") == F.col("__pays"), "left")
    coherence = (
        F.when(F.col("__pays").isNull(), "unknown_country")
        .when(F.col("DEVISE") == F.col("usual_currency"), "usual")
        .when(F.col("DEVISE").isin(ALTERNATE_CURRENCIES), "alternate")
        .otherwise("unexpected")
    )
    return df.select("id", "PAYS", "DEVISE", "usual_currency", coherence.alias("coherence"))


def with_families(silver: DataFrame, hs_codes: DataFrame) -> DataFrame:
    """Trimmed declared and final codes with their tariff families (NULL if unknown)."""
    dim = hs_codes.select("code", "family")
    initial = dim.select(F.col("code").alias("__ci"), F.col("family").alias("family_initial"))
    final = dim.select(F.col("code").alias("__cf"), F.col("family").alias("family_final"))
    return (
        silver.withColumns(
            {
                "CODE_NGP_INITIAL": trim_spaces("CODE_NGP_INITIAL"),
                "CODE_NGP": trim_spaces("CODE_NGP"),
            }
        )
        .join(initial, F.col("CODE_NGP_INITIAL") == F.col("__ci"), "left")
        .join(final, F.col("CODE_NGP") == F.col("__cf"), "left")
        .drop("__ci", "__cf")
    )


def reclassification_audit(silver: DataFrame, hs_codes: DataFrame) -> DataFrame:
    """Declared vs final code: unchanged, same_family, cross_family or unknown_code."""
    df = with_families(silver, hs_codes)
    label = (
        F.when(F.col("family_initial").isNull() | F.col("family_final").isNull(), "unknown_code")
        .when(F.col("CODE_NGP_INITIAL") == F.col("CODE_NGP"), "unchanged")
        .when(F.col("family_initial") == F.col("family_final"), "same_family")
        .otherwise("cross_family")
    )
    return df.select(
        "id", "CODE_NGP_INITIAL", "CODE_NGP", "family_initial", "family_final", label.alias("reclassification")
    )


def reclassification_flows(silver: DataFrame, hs_codes: DataFrame) -> DataFrame:
    """Family-to-family move counts, with each pair's share of its declared family."""
    df = with_families(silver, hs_codes).where(
        F.col("family_initial").isNotNull() & F.col("family_final").isNotNull()
    )
    flows = df.groupBy("family_initial", "family_final").agg(F.count(F.lit(1)).alias("declarations"))
    share = F.col("declarations") / F.sum("declarations").over(Window.partitionBy("family_initial"))
    return flows.withColumn("share", share)


def revaluation_class(valeur: F.Column, valeur_initiale: F.Column) -> F.Column:
    return (
        F.when(valeur.isNull() | valeur_initiale.isNull(), "unknown")
        .when(valeur == valeur_initiale, "accepted")
        .when(valeur > valeur_initiale, "revalued_up")
        .otherwise("revalued_down")
    )


def revaluation_profile(silver: DataFrame) -> DataFrame:
    """Count, share and exact value gap of accepted, raised and lowered declarations.

    One global aggregate pivoted into the four classes, so every class has a
    row even when empty.
    """
    cls = revaluation_class(F.col("VALEUR"), F.col("VALEUR_INITIALE"))
    gap = F.col("VALEUR") - F.col("VALEUR_INITIALE")
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in REVALUATION_CLASSES:
        aggs.append(F.count_if(cls == c).alias(f"n_{c}"))
        aggs.append(F.sum(F.when(cls == c, gap)).alias(f"g_{c}"))
    row = silver.agg(*aggs)
    parts = []
    for c in REVALUATION_CLASSES:
        gap_value = F.lit(None).cast("decimal(23,2)") if c == "unknown" else F.coalesce(
            F.col(f"g_{c}"), F.lit(Decimal("0.00"))
        ).cast("decimal(23,2)")
        parts.append(
            F.struct(
                F.lit(c).alias("revaluation"),
                F.col(f"n_{c}").cast("bigint").alias("declarations"),
                F.when(F.col("__rows") > 0, F.col(f"n_{c}") / F.col("__rows")).otherwise(0.0).alias("share"),
                gap_value.alias("value_gap"),
            )
        )
    return row.select(F.explode(F.array(*parts)).alias("r")).select("r.*")


def weight_discrepancy(
    silver: DataFrame, tolerance: Decimal = Decimal("0.02"), allowance: Decimal = Decimal("0.005")
) -> DataFrame:
    """Measured vs declared weight: within tolerance x declared + allowance, outside, unknown.

    Computed exactly in decimal; one global aggregate, all three classes present.
    """
    p, pi = F.col("POIDS"), F.col("POIDS_INITIAL")
    cls = (
        F.when(p.isNull() | pi.isNull(), "unknown")
        .when(F.abs(p - pi) <= F.abs(pi) * F.lit(tolerance) + F.lit(allowance), "within")
        .otherwise("outside")
    )
    aggs = [F.count(F.lit(1)).alias("__rows")] + [F.count_if(cls == c).alias(f"n_{c}") for c in WEIGHT_CLASSES]
    row = silver.agg(*aggs)
    parts = [
        F.struct(
            F.lit(c).alias("weight_check"),
            F.col(f"n_{c}").cast("bigint").alias("declarations"),
            F.when(F.col("__rows") > 0, F.col(f"n_{c}") / F.col("__rows")).otherwise(0.0).alias("share"),
        )
        for c in WEIGHT_CLASSES
    ]
    return row.select(F.explode(F.array(*parts)).alias("r")).select("r.*")


def revaluation_by_code(silver: DataFrame) -> DataFrame:
    """Per declared code: how often the declared value is accepted, raised or lowered."""
    v, vi = F.col("VALEUR"), F.col("VALEUR_INITIALE")
    both = v.isNotNull() & vi.isNotNull()
    out = silver.groupBy(trim_spaces("CODE_NGP_INITIAL").alias("CODE_NGP_INITIAL")).agg(
        F.count(F.lit(1)).alias("declarations"),
        F.count_if(both & (v == vi)).alias("accepted"),
        F.count_if(both & (v > vi)).alias("revalued_up"),
        F.count_if(both & (v < vi)).alias("revalued_down"),
        F.sum(F.when(both, v - vi)).cast("decimal(23,2)").alias("value_gap"),
    )
    judged = F.col("accepted") + F.col("revalued_up") + F.col("revalued_down")
    return out.select(
        "CODE_NGP_INITIAL",
        "declarations",
        "accepted",
        "revalued_up",
        "revalued_down",
        F.when(judged > 0, F.col("revalued_up") / judged).alias("up_share"),
        "value_gap",
    )


def country_currency_matrix(silver: DataFrame) -> DataFrame:
    """Partner country x invoice currency counts, with the share within the country."""
    counts = silver.groupBy(trim_spaces("PAYS").alias("PAYS"), trim_spaces("DEVISE").alias("DEVISE")).agg(
        F.count(F.lit(1)).alias("declarations")
    )
    share = F.col("declarations") / F.sum("declarations").over(Window.partitionBy("PAYS"))
    return counts.withColumn("share_in_country", share)


def revaluation_histogram(silver: DataFrame, width_per_unit: int = 20, cap: int = 60) -> DataFrame:
    """Histogram of VALEUR / VALEUR_INITIALE in 1/width_per_unit buckets, capped.

    The bucket is computed exactly on the decimals: floor(width x VALEUR /
    VALEUR_INITIALE) with integer division of scaled values, so accepted
    declarations land exactly in bucket ``width_per_unit``.
    """
    v, vi = F.col("VALEUR"), F.col("VALEUR_INITIALE")
    counted = silver.where((v > 0) & (vi > 0))
    # Both are decimal(12,2): integer cents make the quotient exact, and both
    # are positive, so integer division is the floor.
    bucket = F.least(
        F.expr(
            f"(CAST(VALEUR * 100 AS BIGINT) * {int(width_per_unit)}) div CAST(VALEUR_INITIALE * 100 AS BIGINT)"
        ),
        F.lit(cap),
    )
    hist = counted.groupBy(bucket.cast("int").alias("bucket")).agg(F.count(F.lit(1)).alias("declarations"))
    # The histogram has at most cap + 1 rows, so the global share window is tiny.
    return hist.select(
        "bucket",
        (F.col("bucket") / F.lit(float(width_per_unit))).alias("bucket_low"),
        "declarations",
        (F.col("declarations") / F.sum("declarations").over(Window.partitionBy())).alias("share"),
    )
