"""Quality reports over Silver datasets.

Bad rows are counted, listed or copied to quarantine; they are never dropped
from Silver. All counts of a dataset come from one aggregate without a
grouping, which shuffles one row per task. Only finding duplicates needs a
grouping, which carries nothing but a hash and a count.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffscope.functions.text import trim_spaces
from tariffscope.operators.silver import business_columns
from tariffscope.schemas import DECLARATION_AMOUNTS, DECLARATION_BUSINESS_COLUMNS, DEFAULT_SHOP_BASE


def _pct(value: F.Column, total: F.Column) -> F.Column:
    return F.when(total > 0, value.cast("double") * 100.0 / total).otherwise(F.lit(0.0))


def _counts(df: DataFrame, checks: dict[str, F.Column], check: str = "check", value: str = "value") -> DataFrame:
    """(check, value, pct) for the rows that meet each condition; 0% on empty input."""
    totals = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count_if(cond).alias(name) for name, cond in checks.items()])
    return totals.unpivot(["__rows"], list(checks), check, value).select(
        check, value, _pct(F.col(value), F.col("__rows")).alias("pct")
    )


def null_checks(df: DataFrame) -> dict[str, F.Column]:
    return {f"null_{c}": F.col(c).isNull() for c in df.columns}


def null_report(df: DataFrame) -> DataFrame:
    """NULL count and percentage of every column, in one pass."""
    return _counts(df, null_checks(df))


def duplicate_rows(df: DataFrame, keys: list[str], hashed: F.Column | None = None) -> DataFrame:
    """Rows lying in groups of two or more rows equal on ``keys`` (NULLs equal).

    A pair counts 2; the result is one row with ``duplicate_rows`` (0 if none)
    and its percentage of all rows, ``pct``. Only hashes of the keys are
    counted for all rows; rows whose hash repeats are then compared in full.
    """
    rows = df.select(*keys, (F.xxhash64(*keys) if hashed is None else hashed).alias("__hash"))
    hashes = rows.groupBy("__hash").agg(F.count(F.lit(1)).alias("__n"))
    candidates = rows.join(hashes.where("__n > 1").select("__hash"), "__hash", "left_semi")
    repeated = candidates.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1")
    zero = F.lit(0).cast("bigint")
    sums = hashes.agg(F.sum("__n").alias("__rows"), zero.alias("__repeated")).union(repeated.agg(zero, F.sum("__n")))
    totals = sums.agg(*[F.coalesce(F.sum(c), zero).alias(c) for c in ("__rows", "__repeated")])
    return totals.select(
        F.col("__repeated").alias("duplicate_rows"), _pct(F.col("__repeated"), F.col("__rows")).alias("pct")
    )


def dataset_quality(
    silver: DataFrame,
    dataset: str,
    duplicate_keys: list[str],
    extra_checks: dict[str, F.Column] | None = None,
) -> DataFrame:
    """Per-dataset report: silver_rows, null_<column>, extra checks and duplicate_rows."""
    counts = _counts(silver, {"silver_rows": F.lit(True)} | null_checks(silver) | (extra_checks or {}))
    share = F.when(F.col("check") != "silver_rows", F.col("pct")).alias("pct")
    repeated = duplicate_rows(silver, duplicate_keys).select(
        F.lit("duplicate_rows").alias("check"), F.col("duplicate_rows").alias("value"), "pct"
    )
    return counts.select("check", "value", share).union(repeated).select(F.lit(dataset).alias("dataset"), "*")


def invalid_url(url: F.Column, prefix: str = DEFAULT_SHOP_BASE) -> F.Column:
    """URL NULL or not starting with the expected prefix (case-sensitive)."""
    return url.isNull() | ~url.startswith(prefix)


def invalid_price(prix: F.Column) -> F.Column:
    return prix.isNull() | (prix <= 0)


def declarations_quality(silver: DataFrame) -> DataFrame:
    return dataset_quality(silver, "declarations", business_columns(silver))


def prices_quality(silver: DataFrame, url_prefix: str = DEFAULT_SHOP_BASE) -> DataFrame:
    return dataset_quality(
        silver,
        "prices",
        ["url"],
        {
            "invalid_urls": invalid_url(F.col("url"), url_prefix),
            "invalid_prices": invalid_price(F.col("prix")),
        },
    )


def row_count_check(df: DataFrame, expected: int | None, dataset: str) -> DataFrame:
    """Row count against an expected count; a mismatch is a note, not an error."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(dataset).alias("dataset"),
        F.col("rows").cast("bigint").alias("rows"),
        F.lit(expected).cast("bigint").alias("expected"),
        (F.lit(expected).isNull() | (F.col("rows") == F.lit(expected))).alias("matches"),
    )


# ---------------------------------------------------------------- constraints

def _row_rules(df: DataFrame) -> dict[str, F.Column]:
    rules = {f"not_null_{c}": F.col(c).isNull() for c in DECLARATION_BUSINESS_COLUMNS}
    for c in DECLARATION_AMOUNTS:
        rules[f"positive_{c}"] = F.col(c).isNotNull() & (F.col(c) <= 0)
    return rules


def _repeated_ids(silver: DataFrame) -> DataFrame:
    """Ids occurring more than once, with their multiplicity (partial aggregation)."""
    return (
        silver.groupBy("id")
        .agg(F.count(F.lit(1)).alias("__id_rows"))
        .where(F.col("__id_rows") > 1)
    )


def constraint_violations(silver: DataFrame) -> DataFrame:
    """Violations per source constraint: unique id, nine NOT NULL, four positive.

    Always 14 rows; pct is violations x 100 / input rows (0 on empty input).
    Only the ids are grouped; all other rules are counted in one pass.
    """
    repeated = duplicate_rows(silver, ["id"]).select(
        F.lit("id_unique").alias("rule"), F.col("duplicate_rows").alias("violations"), "pct"
    )
    return repeated.union(_counts(silver, _row_rules(silver), "rule", "violations"))


def declaration_quarantine(silver: DataFrame) -> DataFrame:
    """Copy of every declaration breaking a constraint, with its broken rules.

    ``broken_rules`` is sorted ascending without repeats. Silver is untouched;
    the quarantine is a copy.
    """
    repeated = _repeated_ids(silver).select("id", F.lit(True).alias("__repeated"))
    flagged = silver.join(repeated, "id", "left")
    rules = _row_rules(silver)
    rules["id_unique"] = F.coalesce(F.col("__repeated"), F.lit(False))
    names = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()])
    broken = F.array_sort(F.array_distinct(F.array_compact(names)))
    return (
        flagged.select("id", broken.alias("broken_rules"))
        .where(F.size("broken_rules") > 0)
    )


# -------------------------------------------------------- trends over time

def declaration_quality_by_month(silver: DataFrame, hs_codes: DataFrame, countries: DataFrame) -> DataFrame:
    """Monthly counts of unreadable amounts, unknown codes, countries and currencies."""
    codes = hs_codes.select(F.col("code").alias("__code"), F.lit(True).alias("__code_known")).distinct()
    pays = countries.select(F.col("PAYS").alias("__pays"), F.lit(True).alias("__pays_known")).distinct()
    df = (
        silver.select(
            F.date_format("DATE_DEPOT", "yyyy-MM").alias("month"),
            *DECLARATION_AMOUNTS,
            trim_spaces("CODE_NGP_INITIAL").alias("__ci"),
            trim_spaces("PAYS").alias("__p"),
            trim_spaces("DEVISE").alias("__d"),
        )
        .join(codes, F.col("__ci") == F.col("__code"), "left")
        .join(pays, F.col("__p") == F.col("__pays"), "left")
    )
    bad_amount = F.lit(False)
    for c in DECLARATION_AMOUNTS:
        bad_amount = bad_amount | F.col(c).isNull() | (F.col(c) <= 0)
    return df.groupBy("month").agg(
        F.count(F.lit(1)).alias("declarations"),
        F.count_if(bad_amount).alias("bad_amount"),
        F.count_if(F.col("__code_known").isNull()).alias("unknown_code"),
        F.count_if(F.col("__pays_known").isNull()).alias("unknown_country"),
        F.count_if(F.col("__d").isNull() | ~F.col("__d").rlike("^[A-Z]{3}$")).alias("bad_currency"),
    )


def price_quality_by_day(silver: DataFrame, url_prefix: str = DEFAULT_SHOP_BASE) -> DataFrame:
    """Daily counts of invalid URLs and prices and of URLs seen twice that day."""
    per_url_day = silver.groupBy("date_scraping", "url").agg(
        F.count(F.lit(1)).alias("__n"),
        F.count_if(invalid_price(F.col("prix"))).alias("__bad_price"),
    )
    return per_url_day.groupBy("date_scraping").agg(
        F.sum("__n").cast("bigint").alias("rows"),
        F.sum(F.when(invalid_url(F.col("url"), url_prefix), F.col("__n")).otherwise(0)).cast("bigint").alias("invalid_urls"),
        F.sum("__bad_price").cast("bigint").alias("invalid_prices"),
        F.sum(F.when(F.col("__n") > 1, F.col("__n")).otherwise(0)).cast("bigint").alias("duplicate_urls"),
    )


def positive_declared_value_failures(silver: DataFrame) -> DataFrame:
    """Data test: declarations whose declared value is NULL or not positive."""
    return silver.where(F.col("VALEUR_INITIALE").isNull() | (F.col("VALEUR_INITIALE") <= Decimal(0)))


def duplicate_declaration_groups(silver: DataFrame) -> DataFrame:
    """Groups of declarations equal on all nine business columns (NULLs equal).

    Only groups of two or more rows are listed, with their ids ascending.
    One shuffle on the business columns; the output row of a group holds all
    of its ids, as the review list needs them.
    """
    keys = business_columns(silver)
    return (
        silver.groupBy(*keys)
        .agg(
            F.min("id").alias("first_id"),
            F.collect_list("id").alias("ids"),
            F.count(F.lit(1)).alias("group_size"),
        )
        .where(F.col("group_size") > 1)
        .select("first_id", F.sort_array("ids").alias("ids"), "group_size")
    )
