"""Reconciling every current order with every distinct return.

The published job only pairs the newest orders batch with the newest returns
batch. These jobs instead match across all batches: current orders (one per
seller and order id) against distinct returns, on the exact key. Their output
feeds the return-rate reports in ``orderflow.operators.metrics``.

Returns whose order id is null can never match, so they are kept out of the
join (they would otherwise all hash to one shuffle partition); the join key is
(seller, order id), which no single customer or product can dominate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions import normalise_key, strict_date
from orderflow.operators.merge import (
    ORDER_KEY,
    current_orders,
    distinct_returns,
    order_batch_lines,
    return_batch_lines,
)

RECONCILED_COLUMNS = (
    "seller_id",
    "order_id",
    "customer_id",
    "product_id",
    "order_date",
    "quantity",
    "returned",
    "return_reason",
    "return_date",
    "return_note",
)


def reconcile(current: DataFrame, returns: DataFrame) -> DataFrame:
    """Every current order once per matching distinct return, or once unmatched."""
    matched = returns.filter(F.col("order_id").isNotNull()).select(
        *ORDER_KEY,
        F.lit(True).alias("returned"),
        "return_reason",
        "return_date",
        F.col("note").alias("return_note"),
    )
    joined = current.select(
        *ORDER_KEY, "customer_id", "product_id", "order_date", "quantity"
    ).join(matched, list(ORDER_KEY), "left")
    return joined.select(
        "seller_id",
        "order_id",
        "customer_id",
        "product_id",
        strict_date("order_date").alias("order_date"),
        "quantity",
        F.coalesce(F.col("returned"), F.lit(False)).alias("returned"),
        "return_reason",
        strict_date("return_date").alias("return_date"),
        "return_note",
    )


def order_return_flags(current: DataFrame, returns: DataFrame) -> DataFrame:
    """One row per current order with ``returned`` set when any return matches.

    Distinct returned keys are computed first, so the join stays one-to-one
    and the per-order collapse needs no second aggregation.
    """
    returned_keys = (
        returns.filter(F.col("order_id").isNotNull())
        .select(*ORDER_KEY)
        .distinct()
        .withColumn("returned", F.lit(True))
    )
    return current.join(returned_keys, list(ORDER_KEY), "left").withColumn(
        "returned", F.coalesce(F.col("returned"), F.lit(False))
    )


def orphans(current: DataFrame, returns: DataFrame) -> DataFrame:
    """Distinct returns with no current order of the same seller and order id."""
    keyed = returns.filter(F.col("order_id").isNotNull()).join(
        current.select(*ORDER_KEY), list(ORDER_KEY), "left_anti"
    )
    null_keyed = returns.filter(F.col("order_id").isNull())
    cols = ["seller_id", "order_id", "return_reason", "return_date", "note", "occurrences"]
    return keyed.select(*cols, F.lit("no_order").alias("cause")).unionByName(
        null_keyed.select(*cols, F.lit("null_key").alias("cause"))
    )


def key_mismatches(order_lines: DataFrame, return_lines: DataFrame) -> DataFrame:
    """Return keys that match an order only after trimming and upper-casing.

    Only distinct keys take part: the exact-match test is an anti-join of
    distinct return keys against distinct order keys, and the repair
    candidates come from a join on (seller, normalised key).
    """
    order_keys = (
        order_lines.filter(F.col("order_id").isNotNull())
        .select("seller_id", "order_id")
        .distinct()
    )
    return_keys = (
        return_lines.filter(F.col("order_id").isNotNull())
        .groupBy("seller_id", "order_id")
        .agg(F.count(F.lit(1)).alias("return_lines"))
    )
    unmatched = return_keys.join(order_keys, ["seller_id", "order_id"], "left_anti")
    candidates = order_keys.select(
        "seller_id",
        F.col("order_id").alias("order_key"),
        normalise_key("order_id").alias("norm"),
    )
    return (
        unmatched.select(
            "seller_id",
            F.col("order_id").alias("return_key"),
            normalise_key("order_id").alias("norm"),
            "return_lines",
        )
        .join(candidates, ["seller_id", "norm"])
        .select("seller_id", "return_key", "order_key", "return_lines")
    )


def early_returns(reconciled: DataFrame) -> DataFrame:
    """Matched returns dated before their order, and by how many days."""
    return reconciled.filter(
        F.col("order_date").isNotNull()
        & F.col("return_date").isNotNull()
        & (F.col("return_date") < F.col("order_date"))
    ).select(
        "seller_id",
        "order_id",
        "customer_id",
        "order_date",
        "return_date",
        "return_reason",
        "return_note",
        F.datediff("order_date", "return_date").cast("int").alias("days_early"),
    )


def repeated_returns(reconciled: DataFrame) -> DataFrame:
    """Orders with at least two matched distinct returns, summarised."""
    return (
        reconciled.filter(F.col("returned"))
        .groupBy(*ORDER_KEY)
        .agg(
            F.max("customer_id").alias("customer_id"),
            F.count(F.lit(1)).alias("returns"),
            F.array_sort(F.collect_set("return_reason")).alias("reasons"),
            F.min("return_date").alias("first_return"),
            F.max("return_date").alias("last_return"),
        )
        .filter(F.col("returns") >= 2)
    )


# Shared inputs ------------------------------------------------------------------


def current_and_returns(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Current orders and distinct returns of a tables directory."""
    return (
        current_orders(order_batch_lines(spark, tables_dir)),
        distinct_returns(return_batch_lines(spark, tables_dir)),
    )


def reconciled(spark: SparkSession, tables_dir: str) -> DataFrame:
    current, returns = current_and_returns(spark, tables_dir)
    return reconcile(current, returns)


# Jobs over a tables directory ------------------------------------------------


def reconcile_all_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All current orders joined with all distinct returns across every batch."""
    return reconciled(spark, tables_dir).select(*RECONCILED_COLUMNS)


def orphan_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct returns that match no order of the same seller in any batch."""
    current, returns = current_and_returns(spark, tables_dir)
    return orphans(current, returns)


def key_format_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return keys that only match an order after trimming and ignoring case."""
    return key_mismatches(
        order_batch_lines(spark, tables_dir), return_batch_lines(spark, tables_dir)
    )


def returns_before_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched returns dated before their order's date."""
    return early_returns(reconciled(spark, tables_dir))


def multi_return_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with more than one distinct return."""
    return repeated_returns(reconciled(spark, tables_dir))
