"""What was known about a declaration's tariff code and partner country before the day it was filed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tariffscope.config import stored
from tariffscope.operators.valuation import unit_values


def _known_before(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Per group and filing day, totals over the group's earlier days.

    Rows are first added up by day, so the running totals of a popular group
    go over its days, not over its rows.
    """
    dated = rows.dropna(subset=[*keys, "DATE_DEPOT"])
    daily = dated.groupBy(*keys, "DATE_DEPOT").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("revalued_up").alias("judged"),
        F.count_if("revalued_up").alias("up"),
        F.count("unit_value").alias("values"),
        F.sum("unit_value").alias("total"),
    )
    by_day = Window.partitionBy(*keys).orderBy("DATE_DEPOT")
    earlier = lambda c: F.sum(c).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    return daily.select(
        *keys,
        "DATE_DEPOT",
        earlier("rows").alias(f"{name}_count"),
        F.try_divide(earlier("up"), earlier("judged")).alias(f"{name}_up_share"),
        F.try_divide(earlier("total"), earlier("values")).alias(f"{name}_unit_value"),
        F.date_diff("DATE_DEPOT", F.lag("DATE_DEPOT").over(by_day)).alias(f"{name}_days"),
    )


def declaration_features(silver: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """One row per declaration with features from earlier days only, and the label ``revalued_up``.

    ``code_`` features are about declarations with the same declared code,
    ``route_`` ones about the same code and partner country. Declarations of the
    same day or later never change a row.
    """
    valued = unit_values(silver, fx_rates).withColumn("revalued_up", F.col("VALEUR") > F.col("VALEUR_INITIALE"))
    rows = valued.select("id", "DATE_DEPOT", "CODE_NGP_INITIAL", "PAYS", "unit_value", "revalued_up")
    code, route = ["CODE_NGP_INITIAL"], ["CODE_NGP_INITIAL", "PAYS"]
    out = rows.join(stored(_known_before(rows, code, "code")), [*code, "DATE_DEPOT"], "left")
    out = out.join(stored(_known_before(rows, route, "route")), [*route, "DATE_DEPOT"], "left")
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return out.select(
        "id",
        "unit_value",
        count("code_count"),
        "code_up_share",
        "code_unit_value",
        count("route_count"),
        "route_up_share",
        "route_days",
        "revalued_up",
    )
