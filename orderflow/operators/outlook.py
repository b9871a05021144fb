"""How many orders already placed will still come back.

Recent orders have had less time to be returned than old ones. Each day after
an order carries a chance of return, learned from all orders old enough to show
it; an order that isn't back yet is still exposed to the days ahead of it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.operators.merge import ORDER_KEY
from orderflow.operators.reconcile import reconciled

AS_OF = dt.date(2024, 10, 1)


def still_to_come(reconciled: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Returned and expected returned orders per order month, as known before ``as_of``.

    Orders and returns dated ``as_of`` or later, or without a date, have no
    influence. Returns dated before their order count as made on its day. The
    first aggregation leaves one row per order day and return delay, so
    the windows see a calendar's worth of rows, however many orders there are.
    """
    known = F.col("return_date") < F.lit(as_of)
    orders = (
        reconciled.where(F.col("order_date") < F.lit(as_of))
        .groupBy(*ORDER_KEY)
        .agg(F.first("order_date").alias("order_date"), F.min(F.when(known, F.col("return_date"))).alias("return_day"))
    )
    back = F.col("return_day").isNotNull()
    # The delay of a returned order; for others, the last delay that could have been seen.
    delay = F.datediff(F.coalesce("return_day", F.date_sub(F.lit(as_of), 1)), "order_date")
    counted = orders.groupBy(
        F.trunc("order_date", "month").alias("month"), F.greatest(delay, F.lit(0)).alias("delay"), back.alias("back")
    ).agg(F.count("*").alias("n"))

    exposed = Window.orderBy(F.desc("delay"))
    ahead = exposed.rowsBetween(Window.unboundedPreceding, -1)
    # One more exposed order keeps the return of a single old one from making all others certain.
    stays = F.log1p(-F.col("returned") / (F.sum("n").over(exposed) + 1))
    chances = (
        counted.groupBy("delay")
        .agg(F.sum("n").alias("n"), F.sum(F.when(F.col("back"), F.col("n")).otherwise(0)).alias("returned"))
        .withColumn("stays", stays)
        .select("delay", (-F.expm1(F.coalesce(F.sum("stays").over(ahead), F.lit(0.0)))).alias("chance"))
    )
    waiting = F.when(~F.col("back"), F.col("n")).otherwise(0)
    return (
        counted.join(chances, "delay")
        .groupBy("month")
        .agg(
            F.sum("n").alias("orders"),
            F.sum(F.col("n") - waiting).alias("returned_so_far"),
            F.sum(waiting * F.col("chance")).alias("still_to_come"),
        )
    )


# Jobs over a tables directory ------------------------------------------------


def returns_still_to_come(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders that will still be returned, per month of order."""
    return still_to_come(reconciled(spark, tables_dir))
