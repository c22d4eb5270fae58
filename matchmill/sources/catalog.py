"""Spark catalog registration and lookup for tables stored in a warehouse directory."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matchmill.functions.columns import quoted
from matchmill.sources.warehouse import MissingTablesError, Warehouse


def _qualified_name(database: str, name: str) -> str:
    return f"{quoted(database)}.{quoted(name)}"


def find_missing_tables(
    spark: SparkSession, database: str, names: Iterable[str]
) -> list[str]:
    """Return the table names that do not exist in the database."""
    return [
        name
        for name in names
        if not spark.catalog.tableExists(_qualified_name(database, name))
    ]


def read_catalog_tables(
    spark: SparkSession, database: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read catalog tables into a dict keyed by name. Raises `MissingTablesError` listing all missing tables."""
    names = list(names)
    missing = find_missing_tables(spark, database, names)
    if missing:
        raise MissingTablesError(missing, f"database {database}")
    return {name: spark.table(_qualified_name(database, name)) for name in names}


def register_tables(warehouse: Warehouse, database: str, names: Iterable[str]) -> None:
    """Register a warehouse's Parquet tables in the catalog, replacing tables of the same name.

    The tables are external, so replacing one only changes metadata. Managed tables are rejected because this library
    does not own their files. An existing table is altered in place and stays available, unless columns were removed or
    changed type. The catalog cannot apply those changes, so the table is then dropped and recreated.
    """
    spark, names = warehouse.spark, list(names)
    if not spark.catalog.databaseExists(quoted(database)):
        location = warehouse.folder.child("_database")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {{location}}",
            location=location,
        )
    missing = find_missing_tables(spark, database, names)
    existing = [name for name in names if name not in missing]
    managed = [
        name
        for name in existing
        if spark.catalog.getTable(_qualified_name(database, name)).tableType
        != "EXTERNAL"
    ]
    if managed:
        raise ValueError(
            f"Only external tables are replaced; drop these from {database} first: {', '.join(managed)}"
        )
    for name, df in warehouse.read_all(names).items():
        table = _qualified_name(database, name)
        location = warehouse.location(name)
        catalog_dtypes = spark.table(table).dtypes if name in existing else None
        if catalog_dtypes and catalog_dtypes == df.dtypes[: len(catalog_dtypes)]:
            if new_fields := df.schema.fields[len(catalog_dtypes) :]:
                spark.sql(
                    f"ALTER TABLE {table} ADD COLUMNS ({StructType(new_fields).toDDL()})"
                )
            spark.sql(
                f"ALTER TABLE {table} SET LOCATION {{location}}", location=location
            )
            spark.catalog.refreshTable(table)
        else:
            spark.sql(f"DROP TABLE IF EXISTS {table}")
            spark.catalog.createTable(table, location, "parquet", df.schema)
