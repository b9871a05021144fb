"""Making the published dataset queryable by name, and querying it with SQL.

The table is an external table over the stored files: dropping it never
deletes data, and its schema is detected from the files. After every publish
the table is refreshed (and its partitions re-discovered), so readers by name
always see the current files.
"""

from __future__ import annotations

import os
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from orderflow.sources.files import csv_scan
from orderflow.sources.state import work_dir, write_snapshot


def _split(name: str) -> tuple[str | None, str]:
    parts = name.split(".")
    if len(parts) == 1:
        return None, parts[0]
    return ".".join(parts[:-1]), parts[-1]


def _quoted(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def own_table_name(folder: str, base: str) -> str:
    """A name for a table whose folder nobody else has."""
    return f"orderflow_{os.path.basename(folder)[:12]}.{base}"


def sql_text(value: str) -> str:
    """``value`` as it stands between single quotes in SQL."""
    return value.replace("\\", "\\\\").replace("'", "\\'")


def _details(spark: SparkSession, name: str) -> dict[str, str]:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quoted(name)}").collect()
    return {r["col_name"]: r["data_type"] for r in rows}


def table_location(spark: SparkSession, name: str) -> str:
    """The folder that a registered table reads."""
    return _details(spark, name)["Location"].rstrip("/")


def register_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet", **options: str) -> str:
    """Register (or re-point and refresh) an external table over ``path``.

    The database is created when absent. Registering an existing name again is
    not an error: when the location or the files' columns changed, the external
    table is registered anew (its files stay), and in every case its cached
    file listing and partitions are refreshed.
    """
    database, _ = _split(name)
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quoted(database)}")
    if spark.catalog.tableExists(name):
        details = _details(spark, name)
        columns = lambda df: [(f.name, f.dataType.simpleString()) for f in df.schema]
        old, new = columns(spark.table(name)), columns(spark.read.format(fmt).options(**options).load(path))
        moved = details.get("Location", "").rstrip("/") != _normalise(spark, path)
        if moved or sorted(old) != sorted(new):
            if details.get("Type") != "EXTERNAL":
                raise ValueError(f"{name} exists and keeps its own files")
            if old == new and details.get("Provider") == fmt and "# Partition Information" not in details:
                # One step, so that the name always works.
                spark.sql(f"ALTER TABLE {_quoted(name)} SET LOCATION '{sql_text(_normalise(spark, path))}'")
            else:
                spark.sql(f"DROP TABLE {_quoted(name)}")
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=path, source=fmt, **options)
    if spark.sql(f"SHOW CREATE TABLE {_quoted(name)}").first()[0].find("PARTITIONED BY") >= 0:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    return name


def load_csv_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load all CSV files below ``folder`` into the named table, with detected types.

    The rows replace those of an earlier load.
    """
    rows = csv_scan(spark, folder, recursiveFileLookup="true", pathGlobFilter="*.csv")
    register_table(spark, name, write_snapshot(rows, work_dir(spark, "loaded_tables")))
    return spark.table(name)


def _normalise(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString().rstrip("/")


@contextmanager
def _sql_dialect(spark: SparkSession, double_quoted_identifiers: bool):
    keys = {
        "spark.sql.ansi.enabled": "true",
        "spark.sql.ansi.doubleQuotedIdentifiers": "true",
    }
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        if double_quoted_identifiers:
            for k, v in keys.items():
                spark.conf.set(k, v)
        yield
    finally:
        if double_quoted_identifiers:
            for k, v in saved.items():
                if v is None:
                    spark.conf.unset(k)
                else:
                    spark.conf.set(k, v)


def sql_query(
    spark: SparkSession, text: str, args: dict | None = None, double_quoted_identifiers: bool = True
) -> DataFrame:
    """Run ad-hoc SQL, accepting ``"database"."table"`` style quoted names.

    Double-quoted identifiers need ANSI mode; both settings are switched on
    only while the query is analysed and restored afterwards. The returned
    DataFrame is already analysed, so later changes to the settings do not
    affect it.
    """
    with _sql_dialect(spark, double_quoted_identifiers):
        df = spark.sql(text, args) if args else spark.sql(text)
        df.schema  # analyse now, under the dialect
    return df
