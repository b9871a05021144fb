"""Return-rate reports over the reconciled orders and returns.

An order counts once per (seller, order id); it is *returned* when any
distinct return matches it. Rates are grouped by reason, product, customer,
seller, day or month. Every report is a grouped aggregation that Spark runs
partially on each partition before shuffling, so a customer placing a tenth of
all orders costs one partial row per partition, not a hot task. Top-k reports
use ``orderBy(...).limit(k)``, which Spark plans as a per-partition top-k
(``TakeOrderedAndProject``) instead of a global sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.functions import reason_label, strict_date
from orderflow.operators.merge import ORDER_KEY
from orderflow.operators.reconcile import (
    current_and_returns,
    order_return_flags,
    reconcile,
)


def _rate(returned: Column, orders: Column) -> Column:
    return (returned.cast("double") / orders.cast("double"))


def returned_count(flag: str = "returned") -> Column:
    return F.sum(F.when(F.col(flag), 1).otherwise(0)).cast("bigint")


def rate_by(flags: DataFrame, key: str) -> DataFrame:
    """Orders, returned orders and return rate per value of ``key``."""
    return (
        flags.groupBy(key)
        .agg(F.count(F.lit(1)).alias("orders"), returned_count().alias("returned_orders"))
        .withColumn("return_rate", _rate(F.col("returned_orders"), F.col("orders")))
    )


def reason_shares(reconciled: DataFrame) -> DataFrame:
    """Matched returns per normalised reason and each reason's share."""
    matched = reconciled.filter(F.col("returned")).withColumn(
        "label", reason_label("return_reason")
    )
    total = matched.agg(F.count(F.lit(1))).scalar()
    return (
        matched.groupBy("label")
        .agg(
            F.count(F.lit(1)).alias("returns"),
            F.count_distinct(*ORDER_KEY).alias("orders"),
        )
        .withColumn("share", F.col("returns").cast("double") / total.cast("double"))
    )


def ranked(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows under a total order, numbered from 1."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_customers(flags: DataFrame, k: int = 100) -> DataFrame:
    rates = rate_by(flags.filter(F.col("customer_id").isNotNull()), "customer_id")
    order = [F.col("returned_orders").desc(), F.col("customer_id").asc()]
    return ranked(rates, order, k).select(
        "rank", "customer_id", "orders", "returned_orders", "return_rate"
    )


def top_products(flags: DataFrame, k: int = 50, min_orders: int = 30) -> DataFrame:
    rates = rate_by(flags.filter(F.col("product_id").isNotNull()), "product_id").filter(
        F.col("orders") >= min_orders
    )
    order = [
        F.col("return_rate").desc(),
        F.col("returned_orders").desc(),
        F.col("product_id").asc(),
    ]
    return ranked(rates, order, k).select(
        "rank", "product_id", "orders", "returned_orders", "return_rate"
    )


def daily_counts(current: DataFrame, returns: DataFrame) -> DataFrame:
    """Orders placed and returns made per calendar day (strict dates only)."""
    orders = (
        current.select(strict_date("order_date").alias("day"))
        .filter(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    made = (
        returns.select(strict_date("return_date").alias("day"))
        .filter(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("returns"))
    )
    return orders.join(made, "day", "full_outer").select(
        "day",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("returns", F.lit(0)).cast("bigint").alias("returns"),
    )


def monthly_by_seller(flags: DataFrame) -> DataFrame:
    month = F.trunc(strict_date("order_date"), "month")
    return (
        flags.withColumn("month", month)
        .groupBy("seller_id", "month")
        .agg(F.count(F.lit(1)).alias("orders"), returned_count().alias("returned_orders"))
        .withColumn("return_rate", _rate(F.col("returned_orders"), F.col("orders")))
    )


def days_to_return(reconciled: DataFrame) -> DataFrame:
    """Matched rows with both dates, and the days from order to return."""
    return reconciled.filter(
        F.col("returned") & F.col("order_date").isNotNull() & F.col("return_date").isNotNull()
    ).withColumn("days", F.datediff("return_date", "order_date").cast("int"))


def days_histogram(reconciled: DataFrame) -> DataFrame:
    return days_to_return(reconciled).groupBy("days").agg(F.count(F.lit(1)).alias("returns"))


def lower_median(c: str) -> Column:
    """Smallest value with at least half of the values at or below it.

    Spark's ``percentile_disc`` keeps a count per distinct value, so memory is
    bounded by the number of distinct values (a few hundred day counts), not
    by the group's rows.
    """
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{c}`)")


def scorecard(current: DataFrame, returns: DataFrame) -> DataFrame:
    """One row per seller: orders, return rate, distinct and orphan returns, median days.

    Orders meet their returns once. A return matches one order at most, so
    the orphans are all returns but the matched ones.
    """
    matched = reconcile(current, returns).select(
        *ORDER_KEY,
        "returned",
        F.datediff("return_date", "order_date").alias("days"),
        # An order has a row per return; it counts at its first.
        (F.row_number().over(Window.partitionBy(*ORDER_KEY).orderBy("returned")) == 1).alias("first"),
    )
    per_orders = matched.groupBy("seller_id").agg(
        F.count_if("first").alias("orders"),
        F.count_if(F.col("first") & F.col("returned")).alias("returned_orders"),
        F.count_if("returned").alias("matched_returns"),
        lower_median("days").cast("int").alias("median_days"),
    )
    per_returns = returns.groupBy("seller_id").agg(F.count(F.lit(1)).alias("distinct_returns"))
    out = per_orders.join(per_returns, "seller_id", "full_outer").fillna(0, ["distinct_returns", "matched_returns"])
    orders = F.coalesce(F.col("orders"), F.lit(0)).cast("bigint")
    returned = F.coalesce(F.col("returned_orders"), F.lit(0)).cast("bigint")
    return out.select(
        "seller_id",
        orders.alias("orders"),
        returned.alias("returned_orders"),
        F.when(orders > 0, _rate(returned, orders)).alias("return_rate"),
        "distinct_returns",
        (F.col("distinct_returns") - F.col("matched_returns")).alias("orphan_returns"),
        "median_days",
    )


def serial(flags: DataFrame, min_returned: int = 5, min_rate: float = 0.5) -> DataFrame:
    return (
        flags.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            returned_count().alias("returned_orders"),
            F.count_distinct("seller_id").alias("sellers"),
        )
        .withColumn("return_rate", _rate(F.col("returned_orders"), F.col("orders")))
        .filter((F.col("returned_orders") >= min_returned) & (F.col("return_rate") >= min_rate))
        .select("customer_id", "orders", "returned_orders", "return_rate", "sellers")
    )


def shrunk_product_rates(flags: DataFrame, k: float = 20.0) -> DataFrame:
    """Product return rates pulled toward the overall rate by ``k`` pseudo-orders."""
    rates = rate_by(flags.filter(F.col("product_id").isNotNull()), "product_id")
    overall = rates.agg(
        (F.sum("returned_orders").cast("double") / F.sum("orders").cast("double"))
    ).scalar()
    return rates.select(
        "product_id",
        "orders",
        "returned_orders",
        F.col("return_rate").alias("raw_rate"),
        ((F.col("returned_orders") + F.lit(k) * overall) / (F.col("orders") + F.lit(k))).alias(
            "shrunk_rate"
        ),
    )


# Jobs over a tables directory ------------------------------------------------


def _flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    current, returns = current_and_returns(spark, tables_dir)
    return order_return_flags(current, returns)


def return_rate_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched returns per normalised reason, with each reason's share."""
    current, returns = current_and_returns(spark, tables_dir)
    return reason_shares(reconcile(current, returns))


def return_rate_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return rate of each product over all current orders."""
    return rate_by(_flags(spark, tables_dir), "product_id")


def return_rate_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return rate of each customer over all current orders."""
    return rate_by(_flags(spark, tables_dir), "customer_id")


def top_returning_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 customers with the most returned orders."""
    return top_customers(_flags(spark, tables_dir))


def top_returned_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 products with the highest return rate among those with 30+ orders."""
    return top_products(_flags(spark, tables_dir))


def daily_orders_and_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders placed and returns made per day."""
    current, returns = current_and_returns(spark, tables_dir)
    return daily_counts(current, returns)


def monthly_return_rate_by_seller(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and return rate per seller and order month."""
    return monthly_by_seller(_flags(spark, tables_dir))


def days_to_return_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many matched returns came a given number of days after the order."""
    current, returns = current_and_returns(spark, tables_dir)
    return days_histogram(reconcile(current, returns))


def seller_return_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per seller."""
    return scorecard(*current_and_returns(spark, tables_dir))


def serial_returners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers returning at least half of their orders and at least five."""
    return serial(_flags(spark, tables_dir))


def product_return_risk_shrunk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product return rates shrunk toward the overall rate."""
    return shrunk_product_rates(_flags(spark, tables_dir))
