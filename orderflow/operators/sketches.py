"""Approximate and co-occurrence reports over orders and returns.

Distinct customers per day use HyperLogLog++ (``approx_count_distinct``) and
return delays use Spark's quantile sketch (``percentile_approx``): both keep
a bounded summary per group, merged across partitions, so a day or seller
holding a third of all rows costs no more memory than any other.

Heavy hitters are found exactly: a grouped count is already a partial
(map-side) aggregation, so the hot customer is pre-counted on every partition
and the shuffle carries one row per customer per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions import strict_date
from orderflow.operators.metrics import days_to_return
from orderflow.operators.reconcile import current_and_returns, reconcile
from orderflow.sources import tables
from orderflow.sources.state import work_dir, write_snapshot

# Relative standard deviation asked of HyperLogLog++ for daily customers.
DISTINCT_RSD = 0.01
# Accuracy of percentile_approx: rank error at most 1/ACCURACY of the group.
QUANTILE_ACCURACY = 10_000
# Parts into which a customer's products are dealt when they are paired, so that
# the pairs of one busy customer are made by many tasks.
PAIR_PARTS = 16


def daily_distinct_customers(order_lines: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return (
        order_lines.filter(F.col("customer_id").isNotNull())
        .select(strict_date("order_date").alias("day"), "customer_id")
        .filter(F.col("day").isNotNull())
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("customers"),
        )
    )


def heavy_hitters(order_lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Customers placing at least ``share`` of all order lines, with exact counts."""
    named = order_lines.filter(F.col("customer_id").isNotNull())
    total = named.agg(F.count(F.lit(1))).scalar()
    return (
        named.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("lines"))
        .filter(F.col("lines") >= F.lit(share) * total)
    )


def delay_quantiles(reconciled: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    return (
        days_to_return(reconciled)
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("returns"),
            F.percentile_approx("days", [0.5, 0.9, 0.99], accuracy).alias("q"),
        )
        .select(
            "seller_id",
            "returns",
            F.col("q")[0].cast("int").alias("p50_days"),
            F.col("q")[1].cast("int").alias("p90_days"),
            F.col("q")[2].cast("int").alias("p99_days"),
        )
    )


def returned_customer_products(reconciled: DataFrame) -> DataFrame:
    """Distinct (customer, product) pairs of returned orders, both non-null."""
    return (
        reconciled.filter(
            F.col("returned") & F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()
        )
        .select("customer_id", "product_id")
        .distinct()
    )


def co_returned_pairs(reconciled: DataFrame) -> DataFrame:
    """Unordered product pairs returned by at least two distinct customers."""
    return pairs_from_customer_products(returned_customer_products(reconciled))


def pairs_from_customer_products(cp: DataFrame) -> DataFrame:
    """Unordered product pairs returned by at least two distinct customers.

    Of two customers who share a pair, one isn't the customer with the most
    products. So only the others' products are paired, and for each of these pairs
    two lookups tell whether that one customer has it, too. Someone who returns a bit
    of everything would otherwise make nearly all pairs, few of which anyone shares.

    Each product of a customer is joined with all of that customer's products.
    One side is dealt into parts by product and the other is repeated for each
    part. Pairs are counted before they are shuffled.
    """
    most = cp.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "customer_id").first()
    largest = F.col("customer_id") == F.lit(most.customer_id if most else None).cast("string")
    held = cp.where(largest).select("product_id", F.lit(1).alias("held"))
    rest = cp.where(~largest)
    part = F.pmod(F.xxhash64("product_id"), F.lit(PAIR_PARTS)).cast("int").alias("part")
    every = F.explode(F.sequence(F.lit(0), F.lit(PAIR_PARTS - 1))).alias("part")
    a = rest.select("customer_id", part, F.col("product_id").alias("product_a"))
    b = rest.select("customer_id", every, F.col("product_id").alias("product_b"))
    pairs = a.join(b, ["customer_id", "part"]).where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("others"))
    for side in ("product_a", "product_b"):
        pairs = pairs.join(held.withColumnsRenamed({"product_id": side, "held": f"has_{side}"}), side, "left")
    too = F.when(F.col("has_product_a").isNotNull() & F.col("has_product_b").isNotNull(), 1).otherwise(0)
    return pairs.select("product_a", "product_b", (F.col("others") + too).alias("customers")).where("customers >= 2")


# Jobs over a tables directory ------------------------------------------------


def approx_distinct_customers_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines and approximate distinct customers per order day."""
    return daily_distinct_customers(tables.order_rows(spark, tables_dir))


def heavy_hitter_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers placing at least one percent of all order lines."""
    return heavy_hitters(tables.order_rows(spark, tables_dir))


def approx_return_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of days from order to return, per seller."""
    current, returns = current_and_returns(spark, tables_dir)
    return delay_quantiles(reconcile(current, returns))


def co_returned_product_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product pairs returned together by at least two customers.

    The customer-product set is used by several branches of the plan, so it
    is stored once in the shared job folder and read back rather than
    recomputed from the lines by each branch.
    """
    current, returns = current_and_returns(spark, tables_dir)
    cp = returned_customer_products(reconcile(current, returns))
    stored = spark.read.parquet(write_snapshot(cp, work_dir(spark, "co_returned")))
    return pairs_from_customer_products(stored)
