"""Bronze -> Silver standardisation.

Silver types and trims the known columns and nothing else: every row and every
column stays, names and order included, and casing stays human-readable (the
only exception is the price currency, which is upper-cased). Standardising a
Silver dataset again changes nothing. Everything is one projection, so
Catalyst keeps column pruning and the whole step inside one codegen stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffscope.functions.parsing import parse_iso_date, to_decimal
from tariffscope.functions.text import trim_spaces
from tariffscope.schemas import DECLARATION_BUSINESS_COLUMNS


def _declaration_exprs(df: DataFrame) -> dict:
    exprs = {}
    cols = set(df.columns)
    if "id" in cols:
        exprs["id"] = F.col("id").cast("bigint")
    if "DATE_DEPOT" in cols:
        exprs["DATE_DEPOT"] = parse_iso_date("DATE_DEPOT")
    for name in ("VALEUR_INITIALE", "VALEUR"):
        if name in cols:
            exprs[name] = to_decimal(name, 12, 2)
    for name in ("POIDS", "POIDS_INITIAL"):
        if name in cols:
            exprs[name] = to_decimal(name, 12, 3)
    for name in ("CODE_NGP", "CODE_NGP_INITIAL", "PAYS", "DEVISE"):
        if name in cols:
            exprs[name] = trim_spaces(name)
    return exprs


def silver_declarations(bronze: DataFrame) -> DataFrame:
    """Type and trim the ten declaration columns; keep every row and column.

    DATE_DEPOT becomes a date (strict yyyy-MM-dd after trimming spaces), the
    values decimal(12,2), the weights decimal(12,3); codes, country and
    currency lose leading and trailing spaces only.
    """
    return bronze.withColumns(_declaration_exprs(bronze))


def silver_prices(bronze: DataFrame) -> DataFrame:
    """Type and trim the nine price columns; keep every row and column.

    Text columns lose leading and trailing spaces, the currency is also
    upper-cased, prix becomes decimal(10,2) and date_scraping a date.
    """
    cols = set(bronze.columns)
    exprs = {}
    for name in ("marque", "modele", "type_prix", "site_source", "url", "categorie"):
        if name in cols:
            exprs[name] = trim_spaces(name)
    if "devise" in cols:
        exprs["devise"] = F.upper(trim_spaces("devise"))
    if "prix" in cols:
        exprs["prix"] = to_decimal("prix", 10, 2)
    if "date_scraping" in cols:
        exprs["date_scraping"] = parse_iso_date("date_scraping")
    return bronze.withColumns(exprs)


def business_columns(df: DataFrame) -> list[str]:
    """The declaration business columns present in ``df`` (everything but id)."""
    return [c for c in DECLARATION_BUSINESS_COLUMNS if c in df.columns]
