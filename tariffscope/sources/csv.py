"""The price CSV: header line, UTF-8 (an optional byte-order mark is accepted).

Quoted fields may hold commas, doubled quotes and newlines, so the reader uses
multi-line parsing; empty fields are read as NULL. The writer keeps leading and
trailing spaces and writes NULL as an empty field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffscope.schemas import BRONZE_PRICES, PRICE_COLUMNS
from tariffscope.sources.lake import path_exists, write_dataset

READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "quote": '"',
    "encoding": "UTF-8",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}
WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}


def read_price_csv(spark: SparkSession, path: str, schema=BRONZE_PRICES) -> DataFrame:
    """Read a price CSV with an explicit schema; fails when the file is missing.

    The byte-order mark, if any, is removed from the first header name.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(f"price CSV {path} does not exist")
    df = spark.read.options(**READ_OPTIONS).schema(schema).csv(path)
    return df.select([F.nullif(F.col(c), F.lit("")).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes])


def write_price_csv(records: DataFrame, path: str, columns: list[str] = PRICE_COLUMNS) -> str:
    """Write price records as the new version of the CSV dataset at ``path``.

    Refuses an empty input, which leaves the previous version current.
    """
    out = records.select(*columns)
    if out.isEmpty():
        raise ValueError("no price record to write; the previous CSV is kept")
    return write_dataset(out, path, file_format="csv", options=WRITE_OPTIONS)
