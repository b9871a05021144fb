"""Erasing customers from both feeds and from the published dataset.

An order goes entirely once any of its lines names an erased customer: all its
order lines, its returns, and its published rows. Keys are compared trimmed and
without regard to case, as sellers spell them differently.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions import normalise_key, seller_from_path
from orderflow.plans.publish import publish_orders_returns, read_published_dataset
from orderflow.sources import tables
from orderflow.sources.state import work_dir


def _usable(key: Column) -> Column:
    """The normalised key, or null where it is empty."""
    return F.nullif(normalise_key(key), F.lit(""))


def _names(customer_ids: Sequence[str]) -> Column:
    """True where ``customer_id`` is one of the given customers."""
    wanted = F.array(*[_usable(F.lit(c)) for c in customer_ids]).cast("array<string>")
    return F.coalesce(F.array_contains(F.array_compact(wanted), _usable(F.col("customer_id"))), F.lit(False))


def erased_orders(order_lines: DataFrame, customer_ids: Sequence[str]) -> DataFrame:
    """Seller and normalised id of every order with a line of these customers."""
    return (
        order_lines.where(_names(customer_ids))
        .select(seller_from_path("file_path").alias("erased_seller"), _usable(F.col("order_id")).alias("erased_id"))
        .where("erased_id IS NOT NULL")
        .distinct()
    )


def without_orders(rows: DataFrame, erased: DataFrame, seller: Column) -> DataFrame:
    """``rows`` that belong to none of the erased orders, as often as they occur."""
    same = seller.eqNullSafe(F.col("erased_seller")) & (_usable(F.col("order_id")) == F.col("erased_id"))
    return rows.join(erased, same, "left_anti")


def erase_customers(
    spark: SparkSession,
    order_lines: DataFrame,
    return_lines: DataFrame,
    published: DataFrame,
    customer_ids: Sequence[str],
    output: str,
) -> DataFrame:
    """Write what remains of both feeds and of the published rows under ``output``.

    The new folders are ``orders``, ``returns`` and ``published``. The data given
    stays as it is: whoever owns it switches to the new folders, then deletes the
    old ones. Returns the lines removed and kept per feed and file that lost any.
    """
    keys = os.path.join(output, "erased_keys")
    erased_orders(order_lines, customer_ids).write.parquet(keys)
    erased = spark.read.parquet(keys)
    lines = {"orders": order_lines, "returns": return_lines}
    from_path = seller_from_path("file_path")
    kept = {
        "orders": without_orders(order_lines.where(~_names(customer_ids)), erased, from_path),
        "returns": without_orders(return_lines, erased, from_path),
    }
    counts = []
    for feed, remaining in kept.items():
        path = os.path.join(output, feed)
        remaining.write.parquet(path)
        left = spark.read.parquet(path).groupBy("file_path").agg(F.count("*").alias("left"))
        per_file = lines[feed].groupBy("file_path").agg(F.count("*").alias("had")).join(left, "file_path", "left")
        kept_lines = F.coalesce("left", F.lit(0))
        counts.append(
            per_file.select(
                F.lit(feed).alias("feed"),
                "file_path",
                (F.col("had") - kept_lines).alias("removed_lines"),
                kept_lines.alias("kept_lines"),
            )
        )
    rows = without_orders(published.where(~_names(customer_ids)), erased, F.col("seller_id"))
    rows.hint("rebalance", "seller_id").write.partitionBy("seller_id").parquet(os.path.join(output, "published"))
    return counts[0].unionAll(counts[1]).where("removed_lines > 0")


def erase_customer_data(
    spark: SparkSession,
    tables_dir: str,
    customer_ids: Sequence[str] = ("C000000042",),
    published: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Erase customers and report what each file lost.

    ``published`` is the published dataset; without one, the newest batches are
    published first, so that there is a dataset to clean.
    """
    if published is None:
        published = work_dir(spark, "published")
        publish_orders_returns(spark, tables_dir, output=published)
    return erase_customers(
        spark,
        tables.order_rows(spark, tables_dir),
        tables.return_rows(spark, tables_dir),
        read_published_dataset(spark, published),
        customer_ids,
        output or work_dir(spark, "erased"),
    )
