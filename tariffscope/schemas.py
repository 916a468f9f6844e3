"""Column contracts of the lake's datasets.

The French column names are the data contract handed over by the customs
source and the price scraper; they are kept as they are in every layer.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Declarations: surrogate key, then the nine business columns, in source order.
DECLARATION_BUSINESS_COLUMNS = [
    "DATE_DEPOT",
    "VALEUR_INITIALE",
    "VALEUR",
    "POIDS",
    "POIDS_INITIAL",
    "CODE_NGP",
    "CODE_NGP_INITIAL",
    "PAYS",
    "DEVISE",
]
DECLARATION_COLUMNS = ["id"] + DECLARATION_BUSINESS_COLUMNS
DECLARATION_AMOUNTS = ["VALEUR_INITIALE", "VALEUR", "POIDS", "POIDS_INITIAL"]
DECLARATION_TEXT = ["CODE_NGP", "CODE_NGP_INITIAL", "PAYS", "DEVISE"]

BRONZE_DECLARATIONS = T.StructType(
    [T.StructField("id", T.LongType())]
    + [T.StructField("DATE_DEPOT", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in DECLARATION_AMOUNTS]
    + [T.StructField(c, T.StringType()) for c in DECLARATION_TEXT]
)

SILVER_DECLARATIONS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("DATE_DEPOT", T.DateType()),
        T.StructField("VALEUR_INITIALE", T.DecimalType(12, 2)),
        T.StructField("VALEUR", T.DecimalType(12, 2)),
        T.StructField("POIDS", T.DecimalType(12, 3)),
        T.StructField("POIDS_INITIAL", T.DecimalType(12, 3)),
        T.StructField("CODE_NGP", T.StringType()),
        T.StructField("CODE_NGP_INITIAL", T.StringType()),
        T.StructField("PAYS", T.StringType()),
        T.StructField("DEVISE", T.StringType()),
    ]
)

# Market prices, in the order of the price CSV.
PRICE_COLUMNS = [
    "marque",
    "modele",
    "prix",
    "devise",
    "type_prix",
    "site_source",
    "url",
    "date_scraping",
    "categorie",
]

BRONZE_PRICES = T.StructType(
    [T.StructField(c, T.DoubleType() if c == "prix" else T.StringType()) for c in PRICE_COLUMNS]
)

SILVER_PRICES = T.StructType(
    [
        T.StructField("marque", T.StringType()),
        T.StructField("modele", T.StringType()),
        T.StructField("prix", T.DecimalType(10, 2)),
        T.StructField("devise", T.StringType()),
        T.StructField("type_prix", T.StringType()),
        T.StructField("site_source", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("date_scraping", T.DateType()),
        T.StructField("categorie", T.StringType()),
    ]
)

REVISION_COLUMNS = DECLARATION_COLUMNS + ["op", "extracted_at"]

LISTING_PAGE_COLUMNS = [
    "crawl_id",
    "fetch_seq",
    "categorie",
    "page_url",
    "status",
    "fetched_on",
    "html",
]

# Defaults of the price scraper whose pages the listings jobs read: shop base URL
# (also the valid-URL prefix), site label, price type, currency, products per category.
DEFAULT_SHOP_BASE = "https://shop.example"
DEFAULT_SITE_SOURCE = "shop.example"
DEFAULT_PRICE_TYPE = "RETAIL_TTC"
DEFAULT_CURRENCY = "MAD"
DEFAULT_CARDS_PER_CATEGORY = 20
