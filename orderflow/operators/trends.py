"""How returns develop: sudden rises per product, and customers who come back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.functions import strict_date, utc_date
from orderflow.operators.reconcile import current_and_returns, order_return_flags, reconciled
from orderflow.sources import tables
from orderflow.sources.listing import batches
from orderflow.sources.state import work_dir, write_snapshot

BASELINE_WEEKS = 8


def weekly_returns(matched: DataFrame) -> DataFrame:
    """Matched returns per product and week, named by its Monday."""
    dated = matched.where("returned AND product_id IS NOT NULL AND return_date IS NOT NULL")
    return dated.groupBy("product_id", F.trunc("return_date", "week").alias("week")).agg(F.count("*").alias("returns"))


def spikes(weekly: DataFrame, min_returns: int = 5, factor: float = 3.0) -> DataFrame:
    """Each week's returns beside the product's mean over the eight weeks before.

    Weeks that lack a full history, counted from the earliest week of all, are
    left out.
    """
    history = 7 * BASELINE_WEEKS
    before = Window.partitionBy("product_id").orderBy(F.unix_date("week")).rangeBetween(-history, -1)
    baseline = F.coalesce(F.sum("returns").over(before), F.lit(0)) / BASELINE_WEEKS
    full = F.date_add(weekly.agg(F.min("week")).scalar(), history)
    return (
        weekly.withColumn("baseline", baseline)
        .where(F.col("week") >= full)
        .withColumn("spike", (F.col("returns") >= min_returns) & (F.col("returns") >= factor * F.col("baseline")))
    )


def reorder_rates(flags: DataFrame, last_day: Column, days: int = 90) -> DataFrame:
    """Share of customers who order again within ``days`` of their first day.

    Customers whose ``days`` had not passed by ``last_day`` are left out. One row
    per month of the first day and whether an order of that day was returned.
    Orders are reduced to one row per customer and day first, which bounds the
    rows of the largest customer.
    """
    active = (
        flags.select("customer_id", strict_date("order_date").alias("day"), "returned")
        .where("customer_id IS NOT NULL AND day IS NOT NULL")
        .groupBy("customer_id", "day")
        .agg(F.bool_or("returned").alias("first_returned"))
    )
    in_order = Window.partitionBy("customer_id").orderBy("day")
    firsts = (
        active.withColumn("next_day", F.lead("day").over(in_order))
        .withColumn("place", F.row_number().over(in_order))
        .where((F.col("place") == 1) & (F.date_add("day", days) <= last_day))
    )
    return (
        firsts.groupBy(F.trunc("day", "month").alias("month"), "first_returned")
        .agg(
            F.count("*").alias("customers"),
            F.count_if(F.col("next_day") <= F.date_add("day", days)).alias("reordered"),
        )
        .withColumn("reorder_rate", F.col("reordered") / F.col("customers"))
    )


# Jobs over a tables directory ------------------------------------------------


def product_return_spikes(
    spark: SparkSession, tables_dir: str, min_returns: int = 5, factor: float = 3.0
) -> DataFrame:
    """Weekly returns per product, with sudden rises marked."""
    weekly = write_snapshot(weekly_returns(reconciled(spark, tables_dir)), work_dir(spark, "return_spikes"))
    return spikes(spark.read.parquet(weekly), min_returns, factor)


def reorder_after_return(spark: SparkSession, tables_dir: str, days: int = 90) -> DataFrame:
    """Do customers whose first order was returned come back less often?"""
    flags = order_return_flags(*current_and_returns(spark, tables_dir))
    landed = batches(tables.feed_files(spark, tables_dir)).where("feed = 'orders'")
    zone = spark.conf.get("spark.sql.session.timeZone")
    last_day = landed.agg(utc_date(F.max("modified"), zone)).scalar()
    return reorder_rates(flags, last_day, days)
