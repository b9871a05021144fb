"""Consuming the published dataset: read back, preview, export and query.

Readers always take the whole dataset (every part file and seller folder),
never one object of it. Previews and exports are repeatable: they sort by a
total order and take the first rows, which Spark runs as a per-partition
top-k followed by a small merge rather than a full sort.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.plans.catalog import own_table_name, sql_query
from orderflow.plans.publish import (
    PUBLISHED_COLUMNS,
    SAMPLE_ORDER,
    landing_as_of,
    publish_latest,
    read_published_dataset,
)
from orderflow.sources import tables
from orderflow.sources.files import CSV_READ, restore_empty, write_single_csv
from orderflow.sources.state import work_dir


def sample_order(columns=SAMPLE_ORDER) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in columns]


def preview(df: DataFrame, n: int = 20, order_by: list[Column] | None = None) -> DataFrame:
    """The first ``n`` rows; in a repeatable order when ``order_by`` is given."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)


def export_sample_csv(
    df: DataFrame, target: str, staging: str, n: int = 100, order_by: list[Column] | None = None
) -> DataFrame:
    """Export the first ``n`` rows as one CSV file with a header, and read it back.

    Values with commas, quotes, line breaks or surrounding spaces, and nulls,
    survive the round trip; the file has no index column.
    """
    rows = preview(df, n, order_by)
    write_single_csv(rows, target, staging)
    spark = df.sparkSession
    return restore_empty(spark.read.options(**CSV_READ).schema(rows.schema).csv(target))


# Jobs over a tables directory ------------------------------------------------


def _published(spark: SparkSession, tables_dir: str, root: str, run_ts: dt.datetime | None = None, table: str | None = None):
    listing = tables.feed_files(spark, tables_dir)
    return publish_latest(
        spark,
        tables.order_rows(spark, tables_dir),
        tables.return_rows(spark, tables_dir),
        listing,
        os.path.join(root, "published"),
        run_ts or landing_as_of(listing),
        table,
    )


def read_published(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish, then read the whole dataset back as one table."""
    result = _published(spark, tables_dir, work_dir(spark, "read_published"))
    return read_published_dataset(spark, result.output)


def preview_published(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """First ``n`` published rows in a repeatable order."""
    result = _published(spark, tables_dir, work_dir(spark, "preview"))
    return preview(read_published_dataset(spark, result.output), n, sample_order())


def export_sample_csv_job(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """Export the first ``n`` published rows as one CSV file and read it back."""
    root = work_dir(spark, "export")
    result = _published(spark, tables_dir, root)
    return export_sample_csv(
        read_published_dataset(spark, result.output),
        os.path.join(root, "sample.csv"),
        os.path.join(root, "_staging"),
        n,
        sample_order(),
    ).select(*PUBLISHED_COLUMNS)


def register_published_table(
    spark: SparkSession, tables_dir: str, table: str | None = None
) -> DataFrame:
    """Publish, register the dataset by name, publish again, and read by name.

    The second publish is stamped one hour after the first; the rows read by
    name afterwards are those of the second publish.
    """
    root = work_dir(spark, "register")
    name = table or own_table_name(root, "joined_data")
    listing = tables.feed_files(spark, tables_dir)
    first_ts = landing_as_of(listing)
    _published(spark, tables_dir, root, first_ts, name)
    _published(spark, tables_dir, root, first_ts + dt.timedelta(hours=1), name)
    return spark.table(name).select(*PUBLISHED_COLUMNS)


def sql_sample_published(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """The documented ad-hoc query: all columns, ten rows, by a quoted table name."""
    root = work_dir(spark, "sql_sample")
    name = table or own_table_name(root, "joined_data")
    _published(spark, tables_dir, root, None, name)
    quoted = ".".join(f'"{p}"' for p in name.split("."))
    order = ", ".join(f"{c} ASC NULLS LAST" for c in SAMPLE_ORDER)
    return sql_query(spark, f"SELECT * FROM {quoted} ORDER BY {order} LIMIT 10").select(
        *PUBLISHED_COLUMNS
    )
