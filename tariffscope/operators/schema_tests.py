"""Schema tests of the Gold tables: keys, allowed values and references to the lookups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffscope.operators.quality import duplicate_rows

VERDICTS = ["MINORE", "NORMAL", "MAJORE"]


def table_tests(
    table: DataFrame, name: str, key: str, accepted: dict[str, list[str]] | None = None, known: dict[str, DataFrame] | None = None
) -> DataFrame:
    """One row per test: table_name, column_name, test, failures and passed.

    ``key`` must be filled and unique, the columns of ``accepted`` hold one of
    the listed values, and those of ``known`` a value of the lookup's only
    column. NULL fails nothing but the test for filled keys. All tests but the
    one for uniqueness are counted in one pass.
    """
    failing = {(key, "not_null"): F.col(key).isNull()}
    for column, values in (accepted or {}).items():
        failing[column, "accepted_values"] = ~F.col(column).isin(values)
    for column, lookup in (known or {}).items():
        found = lookup.distinct().toDF(f"__{column}")
        table = table.join(found, F.col(column) == F.col(f"__{column}"), "left")
        failing[column, "relationships"] = F.col(column).isNotNull() & F.col(f"__{column}").isNull()
    counted = table.agg(*[F.count_if(fails).alias(f"{column}:{test}") for (column, test), fails in failing.items()])
    rows = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("test"), F.col(f"`{c}:{t}`").alias("failures")) for c, t in failing]
    )
    repeated = duplicate_rows(table.where(F.col(key).isNotNull()), [key])
    tests = counted.select(F.inline(rows)).union(repeated.select(F.lit(key), F.lit("unique"), "duplicate_rows"))
    return tests.select(F.lit(name).alias("table_name"), "*", (F.col("failures") == 0).alias("passed"))


def gold_schema_tests(
    fact: DataFrame, risk: DataFrame, kpis: DataFrame, hs_codes: DataFrame, countries: DataFrame, fx_rates: DataFrame
) -> DataFrame:
    """The ten tests of the valuation fact and its two marts. A failure is reported, not raised."""
    known = {"CODE_NGP_INITIAL": hs_codes.select("code"), "PAYS": countries.select("PAYS"), "DEVISE": fx_rates.select("DEVISE")}
    return reduce(
        DataFrame.union,
        [
            table_tests(fact, "fct_declarations_valuation", "id", {"verdict": VERDICTS}, known),
            table_tests(risk, "mart_risk_by_hs_code", "CODE_NGP_INITIAL"),
            table_tests(kpis, "mart_daily_kpis", "DATE_DEPOT"),
        ],
    )
