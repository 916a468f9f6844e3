"""SQL tables: the declarations source and its full refresh.

Two back-ends with one interface: a JDBC database (``url`` given; the
production source) or the session catalog (no ``url``; a table in a database
whose location is a lake folder). A refresh replaces all rows of the table, so
reruns never accumulate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffscope.sources.lake import write_dataset

DECLARATIONS_DDL = (
    "id BIGINT, DATE_DEPOT STRING, VALEUR_INITIALE DOUBLE, VALEUR DOUBLE, POIDS DOUBLE, "
    "POIDS_INITIAL DOUBLE, CODE_NGP STRING, CODE_NGP_INITIAL STRING, PAYS STRING, DEVISE STRING"
)
# Other columns get the database's own types for doubles and text without a length.
JDBC_COLUMN_TYPES = "id BIGINT"


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def _qualified(table: str, database: str | None) -> str:
    return f"`{database}`.`{table}`" if database else f"`{table}`"


def replace_table(df: DataFrame, table: str, database: str | None, folder: str, ddl: str | None = None) -> DataFrame:
    """Replace a catalog table by a new committed version of its data.

    The rows are bulk-written as a new version under ``folder``; only then does
    the table move to that version, so a failed load leaves it as it was.
    """
    return table_over(df.sparkSession, write_dataset(df, folder), table, database, ddl)


def table_over(spark: SparkSession, version: str, table: str, database: str | None, ddl: str | None = None) -> DataFrame:
    """Have a catalog table show the Parquet folder ``version``.

    An existing table moves there in one step, so readers always find it. It is
    created again only if its columns change.
    """
    name = _qualified(table, database)
    reader = spark.read.schema(ddl) if ddl else spark.read
    if spark.catalog.tableExists(name):
        columns = lambda rows: [(f.name, f.dataType) for f in rows.schema]
        if columns(spark.table(name)) == columns(reader.parquet(version)):
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{version}'")
            spark.catalog.refreshTable(name)
            return spark.table(name)
        spark.sql(f"DROP TABLE {name}")
    columns = f"({ddl}) " if ddl else ""
    spark.sql(f"CREATE TABLE {name} {columns}USING parquet LOCATION '{version}'")
    return spark.table(name)


def view_over(spark: SparkSession, version: str, view: str) -> DataFrame:
    """A view, stored in the catalog's current database, of the Parquet folder ``version``."""
    spark.sql(f"CREATE OR REPLACE VIEW `{view}` AS SELECT * FROM parquet.`{version}`")
    return spark.table(view)


def refresh_table(
    df: DataFrame,
    table: str,
    database: str | None = None,
    ddl: str = DECLARATIONS_DDL,
    url: str | None = None,
    properties: dict[str, str] | None = None,
    jdbc_types: str = JDBC_COLUMN_TYPES,
    folder: str | None = None,
) -> int:
    """Drop, recreate and bulk-load ``table``; return the row count read back.

    Over JDBC the database table is dropped, created with ``jdbc_types`` and
    loaded. In the session catalog the table is recreated over a new version
    of its data in ``folder`` (by default the database's folder).
    """
    spark = df.sparkSession
    if url is not None:
        props = dict(properties or {})
        props["createTableColumnTypes"] = jdbc_types
        df.write.jdbc(url, table, mode="overwrite", properties=props)
        # Counted by the database, so that no row travels back.
        return spark.read.jdbc(url, f"(SELECT COUNT(*) AS n FROM {table}) t", properties=properties or {}).first()[0]
    fields = [c.strip().split(" ") for c in ddl.split(",")]
    typed = df.select(*[F.col(c).cast(t.lower()).alias(c) for c, t in fields])
    if folder is None:
        location = spark.sql(f"DESCRIBE DATABASE `{database or 'default'}`").where("info_name = 'Location'").first()
        folder = f"{location['info_value'].rstrip('/')}/{table}"
    return replace_table(typed, table, database, folder, ddl).count()


def id_ranges(
    spark: SparkSession, url: str, table: str, column: str, parts: int, properties: dict[str, str]
) -> list[str]:
    """Conditions that cut a database table into ranges of about equally many rows.

    The database ranks the ids, so gaps between them don't matter. Every row
    meets one condition, those without an id the first.
    """
    ranked = f"SELECT {column}, NTILE({parts}) OVER (ORDER BY {column}) AS part FROM {table} WHERE {column} IS NOT NULL"
    query = f"(SELECT part, MIN({column}) AS first_id FROM ({ranked}) ranked GROUP BY part) ranges"
    starts = sorted({int(row["first_id"]) for row in spark.read.jdbc(url, query, properties=properties).collect()})[1:]
    if not starts:
        return ["1 = 1"]
    inner = [f"{column} >= {low} AND {column} < {high}" for low, high in zip(starts, starts[1:])]
    return [f"{column} < {starts[0]} OR {column} IS NULL", *inner, f"{column} >= {starts[-1]}"]


def read_table(
    spark: SparkSession,
    table: str,
    database: str | None = None,
    url: str | None = None,
    properties: dict[str, str] | None = None,
    partition_column: str = "id",
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a whole SQL table; fails when it does not exist.

    Over JDBC the read is split into ``num_partitions`` ranges of ids, so a
    large source is read in parallel.
    """
    if url is not None:
        props = properties or {}
        if num_partitions and num_partitions > 1:
            ranges = id_ranges(spark, url, table, partition_column, num_partitions, props)
            return spark.read.jdbc(url, table, predicates=ranges, properties=props)
        return spark.read.jdbc(url, table, properties=props)
    name = _qualified(table, database)
    if not spark.catalog.tableExists(name):
        raise FileNotFoundError(f"SQL table {name} does not exist")
    return spark.table(name)

