"""Misspelt codes, countries and currencies of declarations, resolved to the lookups' values."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Source column: the column that holds what it resolves to.
RESOLVED = {"CODE_NGP_INITIAL": "code_declared", "CODE_NGP": "code_final", "PAYS": "pays", "DEVISE": "devise"}


def _plain_code(code: str) -> Column:
    """The code without white space and dots, with the zero that seven digits lack."""
    digits = F.regexp_replace(F.col(code), r"(?U)[\s.]", "")
    return F.when(digits.rlike("^[0-9]{7}$"), F.concat(F.lit("0"), digits)).otherwise(digits)


def _accented() -> tuple[str, str]:
    """All lower-case letters that are written as one character with their accents, and the letters without."""
    parts = {c: unicodedata.normalize("NFD", c) for c in map(chr, range(0x80, 0x3000)) if c.islower()}
    parts = {c: p[0] for c, p in parts.items() if len(p) > 1}
    return "".join(parts), "".join(parts.values())


def _plain_country(pays: str) -> Column:
    """Lower-case letters and digits alone, without accents in either Unicode form."""
    letters = F.regexp_replace(F.lower(F.col(pays)), r"[^\p{L}\p{N}]", "")
    return F.translate(letters, *_accented())


def _plain_currency(devise: str) -> Column:
    return F.upper(F.regexp_replace(F.col(devise), r"(?U)\s", ""))


def _codes(hs_codes: DataFrame) -> DataFrame:
    """(key, value): every code by itself, and by its first six digits where no other code has them."""
    codes = hs_codes.select("code").where("code is not null").distinct()
    alone = codes.groupBy(F.substring("code", 1, 6).alias("key")).agg(F.min("code").alias("value"), F.count("*").alias("n"))
    return codes.select(F.col("code").alias("key"), F.col("code").alias("value")).union(alone.where("n = 1").select("key", "value"))


def conformed_declarations(silver: DataFrame, hs_codes: DataFrame, countries: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """One row per declaration: what its codes, country and currency resolve to, and which of them don't.

    All lookups are small tables, so the declarations are not shuffled.
    """
    first = Window.partitionBy("key").orderBy("idx")
    named = countries.select(_plain_country("PAYS").alias("key"), F.col("PAYS").alias("value"), "idx").where("key <> ''")
    named = named.withColumn("place", F.row_number().over(first)).where("place = 1").select("key", "value")
    rates = fx_rates.groupBy(_plain_currency("DEVISE").alias("key")).agg(F.min("DEVISE").alias("value"))
    codes = _codes(hs_codes)
    out = silver.select("id", *RESOLVED)
    for source, plain, lookup in (
        ("CODE_NGP_INITIAL", _plain_code, codes),
        ("CODE_NGP", _plain_code, codes),
        ("PAYS", _plain_country, named),
        ("DEVISE", _plain_currency, rates),
    ):
        known = lookup.select(F.col("key").alias("__key"), F.col("value").alias(f"__{RESOLVED[source]}"))
        out = out.join(known, plain(source) == F.col("__key"), "left").drop("__key")
    missing = [F.when(F.col(c).isNotNull() & F.col(f"__{to}").isNull(), F.lit(c)) for c, to in sorted(RESOLVED.items())]
    # Selected in two steps, as PAYS and pays are one name unless the session tells cases apart.
    out = out.withColumn("unresolved", F.array_compact(F.array(*missing)))
    return out.select("id", *[F.col(f"__{to}").alias(to) for to in RESOLVED.values()], "unresolved")


def unresolved_spellings(silver: DataFrame, conformed: DataFrame) -> DataFrame:
    """(source_column, spelling, declarations) for everything that resolves to nothing."""
    left = silver.select("id", *RESOLVED).join(conformed.where(F.size("unresolved") > 0).select("id", "unresolved"), "id")
    spelled = F.create_map(*[part for c in RESOLVED for part in (F.lit(c), F.col(c))])
    rows = left.select(F.explode("unresolved").alias("source_column"), spelled.alias("spelled"))
    rows = rows.select("source_column", F.col("spelled")[F.col("source_column")].alias("spelling"))
    return rows.groupBy("source_column", "spelling").agg(F.count(F.lit(1)).alias("declarations"))
