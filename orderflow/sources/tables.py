"""Reading the landing-zone tables.

A *tables directory* holds one Parquet dataset per table, named
``<table>.parquet``. Every job takes the directory as an argument, reads only
the columns it needs (Spark prunes the rest at the scan) and lets filters
reach the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The landing zone's own tables and the columns each one carries.
ORDER_ROWS = "order_rows"
RETURN_ROWS = "return_rows"
FEED_FILES = "feed_files"
STORAGE_EVENTS = "storage_events"
JOB_RUNS = "job_runs"
PRODUCT_CATALOGUE = "product_catalogue"

ORDER_COLUMNS = (
    "file_path",
    "order_id",
    "customer_id",
    "product_id",
    "order_date",
    "quantity",
    "note",
)
RETURN_COLUMNS = ("file_path", "order_id", "return_reason", "return_date", "note")


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a tables directory."""
    return spark.read.parquet(table_path(tables_dir, name))


def order_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ORDER_ROWS).select(*ORDER_COLUMNS)


def return_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RETURN_ROWS).select(*RETURN_COLUMNS)


def feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FEED_FILES).select(
        "path", "feed", "modified", "size_bytes", "header"
    )


def storage_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, STORAGE_EVENTS).select(
        "event_id",
        "object_key",
        "event_name",
        "event_time",
        "received_at",
        "size_bytes",
        "sequencer",
    )


def job_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, JOB_RUNS).select(
        "run_id",
        "seller_id",
        "started_at",
        "finished_at",
        "state",
        "orders_path",
        "returns_path",
        "error_message",
    )


def product_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PRODUCT_CATALOGUE).select(
        "listing_id", "seller_id", "product_id", "title", "category", "price", "listed_at"
    )
