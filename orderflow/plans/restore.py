"""Putting the published dataset back as readers saw it at an earlier time.

The run history says which batches each seller's data came from. Their lines are
joined once more, and the result replaces the whole dataset in one step: readers see
the old one or the restored one, and a restore that fails changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.plans.catalog import own_table_name, register_table
from orderflow.plans.publish import PUBLISHED_COLUMNS, join_orders_returns
from orderflow.sources import tables
from orderflow.sources.releases import switch_to, write_release
from orderflow.sources.state import work_dir

AS_OF = dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)


def runs_in_force(runs: DataFrame, order_lines: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per seller, the run whose result readers saw at ``as_of``.

    That is the last successful run finished by then, by time, then run id. Runs over
    a batch without lines published nothing.
    """
    done = runs.where((F.col("state") == "SUCCEEDED") & (F.col("finished_at") <= F.lit(as_of)))
    filled = done.join(order_lines.select(F.col("file_path").alias("orders_path")).distinct(), "orders_path", "left_semi")
    last = F.max(F.struct("finished_at", "run_id", "started_at", "orders_path", "returns_path")).alias("run")
    return filled.groupBy("seller_id").agg(last).select("seller_id", "run.run_id", "run.started_at", "run.orders_path", "run.returns_path")


def rows_as_of(runs: DataFrame, order_lines: DataFrame, return_lines: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The published rows at ``as_of``, each with the run that made it."""
    chosen = runs_in_force(runs, order_lines, as_of)
    orders = order_lines.join(chosen.select(F.col("orders_path").alias("file_path"), "run_id", "seller_id", "started_at"), "file_path")
    returns = return_lines.join(chosen.select(F.col("returns_path").alias("file_path"), "run_id"), "file_path")
    joined = join_orders_returns(orders, returns, F.col("started_at"), key=("run_id", "order_id"), carry=("seller_id", "started_at"))
    return joined.select("run_id", *PUBLISHED_COLUMNS)


def restore_published(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF, output: str | None = None, table: str | None = None
) -> DataFrame:
    """Restore the published dataset at ``output`` to its state at ``as_of``.

    ``table`` is the name that readers query it by. Restoring again gives the same
    rows. If nothing had been published by then, the dataset is empty afterwards.
    """
    output = output or work_dir(spark, "restored")
    rows = rows_as_of(
        tables.job_runs(spark, tables_dir), tables.order_rows(spark, tables_dir), tables.return_rows(spark, tables_dir), as_of
    )
    release, _ = write_release(rows, output)
    switch_to(spark, output, release)
    register_table(spark, table or own_table_name(output, "joined_data"), release)
    return spark.read.schema(rows.schema).parquet(release)
