"""The file-to-file job: one orders CSV and one returns CSV in, Parquet out.

This is the classic form of the reconciliation, for callers that hold two
CSV files (or folders of part files) rather than a landing zone:

1. scan both CSVs with their header row, every column as text;
2. fail, naming the missing columns, unless orders carry ``Order ID``,
   ``Customer ID``, ``Order Date`` and returns carry ``Order ID``,
   ``Return Reason``, ``Return Date`` (exact names; orders checked first);
3. rename the key and date columns, tag each side with its source, parse
   dates strictly (``yyyy-MM-dd``; anything else becomes null, or fails the
   run with ``on_error="raise"``);
4. left-join returns onto orders by exact order id, stamp one processing time;
5. replace the output Parquet dataset in one step (see ``sources.releases``),
   unless there are no orders, in which case the previous output is kept; then
   register or refresh the table.

Column names other than the three renamed ones pass through unchanged. A
column present on both sides other than the key would be ambiguous in the
output, so it is refused up front unless ``right_suffix`` is given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from orderflow.functions import strict_date
from orderflow.operators.landing import REQUIRED_COLUMNS
from orderflow.plans.catalog import register_table
from orderflow.plans.publish import MissingColumnsError
from orderflow.sources.files import csv_text
from orderflow.sources.releases import publish_release

ORDER_RENAMES = {"Order ID": "order_id", "Order Date": "order_date"}
RETURN_RENAMES = {"Order ID": "order_id", "Return Date": "return_date"}


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file, or a folder of them, with header rows, every column as text.

    Each value belongs to the column that its own file's header names.
    """
    return csv_text(spark, path).drop("_uri")


def require_columns(df: DataFrame, required, label: str = "input") -> DataFrame:
    """Fail with the sorted missing names unless ``df`` has every required column."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(label, missing)
    return df


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    return df.withColumnsRenamed(mapping)


def tag_source(df: DataFrame, column: str, tag: str) -> DataFrame:
    return df.withColumn(column, F.lit(tag))


def parse_date(df: DataFrame, column: str, on_error: str = "null") -> DataFrame:
    """Parse a text column as a strict ``yyyy-MM-dd`` date, in place."""
    parsed = strict_date(F.col(column))
    if on_error == "raise":
        bad = F.col(column).isNotNull() & parsed.isNull()
        parsed = F.when(bad, F.raise_error(F.concat(F.lit(f"bad date in {column}: "), F.col(column)))).otherwise(parsed)
    return df.withColumn(column, parsed)


def stamp_processing_time(df: DataFrame, column: str = "processing_timestamp", at: dt.datetime | None = None) -> DataFrame:
    stamp: Column = F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()
    return df.withColumn(column, stamp)


def left_join(left: DataFrame, right: DataFrame, on: str, right_suffix: str | None = None) -> DataFrame:
    """Left equi-join on one key that appears once, as the left side has it.

    Shared columns need a suffix. If one side's key is a number and the other's is
    text, text that isn't a number matches nothing instead of failing the join.
    """
    shared = [c for c in right.columns if c in left.columns and c != on]
    if shared and right_suffix is None:
        raise ValueError(f"columns on both sides besides {on}: {sorted(shared)}")
    right = right.withColumnsRenamed({c: c + (right_suffix or "") for c in shared} | {on: "_right_key"})
    here, there = left.schema[on].dataType, right.schema["_right_key"].dataType
    key, other = F.col(on), F.col("_right_key")
    if isinstance(here, StringType) and isinstance(there, NumericType):
        key = key.try_cast(there)
    elif isinstance(there, StringType) and isinstance(here, NumericType):
        other = other.try_cast(here)
    # Rows without a key match nothing. A number of their own spreads them over the
    # join's partitions; on the right it is 0 for all.
    spread = F.when(key.isNull(), F.xxhash64(*[F.col(f"`{c}`") for c in left.columns])).otherwise(0)
    left = left.withColumns({"_left_key": key, "_spread": spread})
    right = right.withColumns({"_right_key": other, "_right_spread": F.lit(0).cast("bigint")}).where("_right_key IS NOT NULL")
    same = (F.col("_left_key") == F.col("_right_key")) & (F.col("_spread") == F.col("_right_spread"))
    return left.join(right, same, "left").drop("_left_key", "_spread", "_right_key", "_right_spread")


def reconcile_files(
    orders: DataFrame,
    returns: DataFrame,
    run_ts: dt.datetime | None = None,
    on_error: str = "null",
    right_suffix: str | None = None,
) -> DataFrame:
    """Steps 2 to 4 as one lazy plan."""
    orders = require_columns(orders, REQUIRED_COLUMNS["orders"], "orders")
    returns = require_columns(returns, REQUIRED_COLUMNS["returns"], "returns")
    o = parse_date(tag_source(rename_columns(orders, ORDER_RENAMES), "order_source", "orders"), "order_date", on_error)
    r = parse_date(tag_source(rename_columns(returns, RETURN_RENAMES), "return_source", "returns"), "return_date", on_error)
    return stamp_processing_time(left_join(o, r, "order_id", right_suffix), at=run_ts)


def orders_returns_pipeline(
    spark: SparkSession,
    orders_path: str,
    returns_path: str,
    output: str,
    table: str | None = None,
    run_ts: dt.datetime | None = None,
    on_error: str = "null",
    right_suffix: str | None = None,
) -> bool:
    """Run the whole file-to-file job; True when the output was replaced.

    ``read_current`` of ``sources.releases`` reads the output.
    """
    orders = read_csv_text(spark, orders_path)
    returns = read_csv_text(spark, returns_path)
    joined = reconcile_files(orders, returns, run_ts, on_error, right_suffix)
    release = publish_release(joined, output)
    if release and table:
        register_table(spark, table, release)
    return release is not None
