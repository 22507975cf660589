"""Databases and tables of the session catalog: create and select a
database, list databases and tables, rename tables, and unregister
external tables (their data stays where it is)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _ident(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def use_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create the database if needed and make it the current one."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_ident(name)}{where}")
    spark.catalog.setCurrentDatabase(name)


def list_databases(spark: SparkSession) -> DataFrame:
    return spark.sql("SHOW DATABASES")


def list_session_tables(spark: SparkSession, database: str | None = None) -> DataFrame:
    """(namespace, tableName, isTemporary) of the database's tables and views."""
    db = database or spark.catalog.currentDatabase()
    return spark.sql(f"SHOW TABLES IN {_ident(db)}")


def rename_table(spark: SparkSession, old: str, new: str) -> None:
    spark.sql(f"ALTER TABLE {_ident(old)} RENAME TO {_ident(new)}")


def table_location(spark: SparkSession, name: str) -> str | None:
    """The folder holding a table's data, from its extended description."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_ident(name)}").filter("col_name = 'Location'").collect()
    return rows[0]["data_type"] if rows else None


def unregister_table(spark: SparkSession, name: str) -> None:
    """Remove an external table from the catalog, keeping its files. Managed
    tables are refused, since dropping them would delete their data."""
    table = spark.catalog.getTable(name)
    if (table.tableType or "").upper() != "EXTERNAL":
        raise ValueError(f"{name} is a {table.tableType} table; only external tables are unregistered")
    spark.sql(f"DROP TABLE {_ident(name)}")
