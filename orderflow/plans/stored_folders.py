"""Making every folder of a place a table for SQL, whatever its files are.

Formats are told by the files' names. Files of one folder may lack columns that
others have; the table has all of them. Parquet, JSON and ORC folders stay where they
are; CSV files have no types and may order their columns differently, so they are
loaded into a typed table.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.plans.catalog import load_csv_table, register_table
from orderflow.sources.files import file_names

FORMATS = ("parquet", "json", "csv", "orc")
# A file name ends in its format, before or after that of its compression.
_FORMAT = rf"\.({'|'.join(FORMATS)})(\.[a-z0-9]+)?$"


def folder_formats(spark: SparkSession, parent: str) -> dict[str, str]:
    """The format of the files in each folder below ``parent``, by folder name.

    Other files, such as notes, don't matter; a folder with two formats is refused.
    """
    files = file_names(spark, parent).where(F.col("file").contains("/"))
    named = files.select(F.substring_index("file", "/", 1).alias("folder"), F.regexp_extract("file", _FORMAT, 1).alias("format"))
    found = named.where("format <> ''").groupBy("folder").agg(F.collect_set("format").alias("formats")).collect()
    mixed = sorted(r.folder for r in found if len(r.formats) > 1)
    if mixed:
        raise ValueError(f"files of several formats in {mixed}")
    return {r.folder: r.formats[0] for r in sorted(found)}


def register_folders(spark: SparkSession, parent: str, database: str) -> dict[str, str]:
    """Register each folder below ``parent`` as a table of ``database``.

    Returns the format of each table. Registering again finds new files and columns,
    and changes nothing if there are none.
    """
    formats = folder_formats(spark, parent)
    for folder, fmt in formats.items():
        name, path = f"{database}.{folder}", os.path.join(parent, folder)
        if fmt == "csv":
            load_csv_table(spark, path, name)
        elif fmt == "json":
            register_table(spark, name, path, fmt, pathGlobFilter="*.json*")
        else:
            register_table(spark, name, path, fmt, mergeSchema="true", pathGlobFilter=f"*.{fmt}")
    return formats


def column_profile(spark: SparkSession, database: str, formats: dict[str, str]) -> DataFrame:
    """One row per table and column that holds any value, read by table name.

    Columns: table_name, column_name, format, data_type, row_count, filled and
    distinct_values.
    """
    parts = []
    for table, fmt in formats.items():
        rows = spark.table(f"{database}.{table}")
        for field in rows.schema:
            # Column by column, as distinct counts of several at once repeat each row for each.
            values = rows.groupBy(rows[field.name].alias("value")).agg(F.count(F.lit(1)).alias("n"))
            counts = values.agg(
                F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("filled"), F.count("value").alias("distinct_values")
            )
            names = {"table_name": table, "column_name": field.name, "format": fmt, "data_type": field.dataType.simpleString()}
            parts.append(counts.where("filled > 0").select(*[F.lit(v).alias(k) for k, v in names.items()], *counts.columns))
    return reduce(DataFrame.unionByName, parts)
