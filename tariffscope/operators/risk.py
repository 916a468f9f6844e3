"""One screening score per declaration, from the signals the audits compute.

The signals, each a yes/no flag with a weight:

* the market screen finds the declared value under-valued (MINORE), weight 3;
* the declared dirham value per kilogram is an outlier for its declared code
  (|robust z| above 3.5), weight 2;
* the inspector moved the code across tariff families, weight 1;
* the invoice currency is unexpected for the partner country, weight 1;
* the measured weight is outside the tolerance of the declared one, weight 1.

Everything is a lookup joined to each declaration (match levels, exchange
rates, reference prices, per-code unit-value medians, code families and
countries are all small keyed tables), so the declarations are scanned and
never shuffled on id.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffscope.config import stored
from tariffscope.functions.text import trim_spaces
from tariffscope.operators.audits import ALTERNATE_CURRENCIES
from tariffscope.operators.stats import exact_median
from tariffscope.operators.valuation import DEFAULT_HIGH, DEFAULT_LOW, _ratio, verdict, with_match, with_rate

WEIGHTS = {"minore": 3, "unit_value_outlier": 2, "cross_family": 1, "unexpected_currency": 1, "weight_outside": 1}


def unit_value_scale(silver: DataFrame, fx_rates: DataFrame, min_values: int = 20) -> DataFrame:
    """Per declared code with enough values: median unit value and its MAD (exact)."""
    df = with_rate(silver, fx_rates)
    vi, pi = F.col("VALEUR_INITIALE"), F.col("POIDS_INITIAL")
    uv = df.select(
        trim_spaces("CODE_NGP_INITIAL").alias("CODE_NGP_INITIAL"),
        F.when((vi > 0) & (pi > 0) & F.col("rate").isNotNull(), vi.cast("double") * F.col("rate") / pi.cast("double")).alias(
            "unit_value"
        ),
    ).where(F.col("unit_value").isNotNull() & F.col("CODE_NGP_INITIAL").isNotNull())
    med = stored(exact_median(uv, ["CODE_NGP_INITIAL"], "unit_value", "__med").where(F.col("n") >= min_values)).drop("n")
    dev = uv.join(med, "CODE_NGP_INITIAL").withColumn("__ad", F.abs(F.col("unit_value") - F.col("__med")))
    mad = stored(exact_median(dev, ["CODE_NGP_INITIAL"], "__ad", "__mad").drop("n"))
    return med.join(mad, "CODE_NGP_INITIAL")


def declaration_risk_score(
    silver: DataFrame,
    product_map: DataFrame,
    references: DataFrame,
    fx_rates: DataFrame,
    hs_codes: DataFrame,
    countries: DataFrame,
    low: float = DEFAULT_LOW,
    high: float = DEFAULT_HIGH,
) -> DataFrame:
    """Per declaration: the five screening flags and their weighted sum."""
    scale = unit_value_scale(silver, fx_rates).withColumnRenamed("CODE_NGP_INITIAL", "__scode")
    fam = hs_codes.select("code", "family")
    fi = fam.select(F.col("code").alias("__ci"), F.col("family").alias("__fi"))
    ff = fam.select(F.col("code").alias("__cf"), F.col("family").alias("__ff"))
    pays = countries.select(F.col("PAYS").alias("__pays"), "usual_currency")
    refs = references.select(F.col("categorie").alias("__rc"), "prix_reference")

    df = silver.withColumns(
        {
            "__code": trim_spaces("CODE_NGP_INITIAL"),
            "__final": trim_spaces("CODE_NGP"),
            "__p": trim_spaces("PAYS"),
            "__d": trim_spaces("DEVISE"),
        }
    )
    df = with_rate(with_match(df, product_map, "__code"), fx_rates)
    df = (
        df.join(refs, F.col("categorie") == F.col("__rc"), "left")
        .join(scale, F.col("__code") == F.col("__scode"), "left")
        .join(fi, F.col("__code") == F.col("__ci"), "left")
        .join(ff, F.col("__final") == F.col("__cf"), "left")
        .join(pays, F.col("__p") == F.col("__pays"), "left")
    )
    ratio = _ratio(F.col("VALEUR_INITIALE"), F.col("rate"), F.col("unit_grams"), F.col("POIDS_INITIAL"), F.col("prix_reference"))
    vi, pi = F.col("VALEUR_INITIALE"), F.col("POIDS_INITIAL")
    unit_value = F.when(
        (vi > 0) & (pi > 0) & F.col("rate").isNotNull(), vi.cast("double") * F.col("rate") / pi.cast("double")
    )
    robust_z = F.when(F.col("__mad") != 0, (unit_value - F.col("__med")) / (1.4826 * F.col("__mad")))
    p, pw = F.col("POIDS"), F.col("POIDS_INITIAL")
    flags = {
        "minore": F.coalesce(verdict(ratio, low, high) == "MINORE", F.lit(False)),
        "unit_value_outlier": F.coalesce(F.abs(robust_z) > 3.5, F.lit(False)),
        "cross_family": F.coalesce(
            (F.col("__fi").isNotNull() & F.col("__ff").isNotNull() & (F.col("__code") != F.col("__final")) & (F.col("__fi") != F.col("__ff"))),
            F.lit(False),
        ),
        "unexpected_currency": F.coalesce(
            F.col("__pays").isNotNull()
            & ~F.coalesce(F.col("__d") == F.col("usual_currency"), F.lit(False))
            & ~F.coalesce(F.col("__d").isin(ALTERNATE_CURRENCIES), F.lit(False)),
            F.lit(False),
        ),
        "weight_outside": F.coalesce(
            F.abs(p - pw) > F.abs(pw) * F.lit(Decimal("0.02")) + F.lit(Decimal("0.005")), F.lit(False)
        ),
    }
    score = sum(F.col(name).cast("int") * weight for name, weight in WEIGHTS.items())
    return df.select("id", F.col("__code").alias("CODE_NGP_INITIAL"), *[expr.alias(name) for name, expr in flags.items()]).withColumn(
        "risk_score", score
    )
