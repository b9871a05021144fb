"""Reports over the history of reconciliation runs.

A run is one execution of the reconciliation for one seller. The history
answers operational questions: how many runs end in each state per day, which
never finished, why runs fail, how long they take, and which runs repeated
work that a bookmark should have skipped.
"""

from __future__ import annotations

import datetime as dt
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions import seller_from_path, utc_date, utc_seconds_between
from orderflow.functions.text import trim_whitespace
from orderflow.sources import tables
from orderflow.sources.listing import FEEDS, batches

FAILED_STATES = ("FAILED", "TIMEOUT")


def outcomes_daily(runs: DataFrame, session_time_zone: str) -> DataFrame:
    return (
        runs.withColumn("day", utc_date("started_at", session_time_zone))
        .groupBy("day", "state")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.count_distinct("seller_id").alias("sellers"),
            F.count("finished_at").alias("finished"),
        )
    )


def unfinished(runs: DataFrame, as_of: Column) -> DataFrame:
    """Runs with no end time, whatever their state, and their age at ``as_of``."""
    return runs.filter(F.col("finished_at").isNull()).select(
        "run_id",
        "seller_id",
        "state",
        "started_at",
        F.floor((F.unix_micros(as_of) - F.unix_micros("started_at")) / F.lit(60_000_000))
        .cast("bigint")
        .alias("age_minutes"),
    )


def first_error_line(message: Column) -> Column:
    """The text before the first line break, trimmed; null stays null."""
    return trim_whitespace(F.regexp_extract(message, r"^([^\r\n]*)", 1))


def failure_causes(runs: DataFrame) -> DataFrame:
    failed = runs.filter(F.col("state").isin(*FAILED_STATES)).withColumn(
        "cause", F.when(F.col("error_message").isNotNull(), first_error_line(F.col("error_message")))
    )
    return failed.groupBy("cause").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_distinct("seller_id").alias("sellers"),
        F.min("started_at").alias("first_seen"),
        F.max("started_at").alias("last_seen"),
    )


def nearest_rank(c: str, p: float) -> Column:
    """Exact nearest-rank quantile: smallest value with at least ``p`` at or below it."""
    return F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY `{c}`)")


def duration_stats(runs: DataFrame) -> DataFrame:
    finished = runs.filter(F.col("finished_at").isNotNull()).withColumn(
        "duration", utc_seconds_between("finished_at", "started_at")
    )
    return finished.groupBy("state").agg(
        F.count(F.lit(1)).alias("runs"),
        nearest_rank("duration", 0.5).cast("double").alias("p50_seconds"),
        nearest_rank("duration", 0.95).cast("double").alias("p95_seconds"),
        F.max("duration").alias("max_seconds"),
    )


def repeated_inputs(runs: DataFrame) -> DataFrame:
    """Runs that re-read the batch pair of an earlier successful run.

    The earliest success per (seller, orders batch, returns batch) is found
    with one aggregation; a run repeats work exactly when that success started
    before it.
    """
    pair = ["seller_id", "orders_path", "returns_path"]
    first_success = (
        runs.filter(F.col("state") == "SUCCEEDED")
        .groupBy(*pair)
        .agg(F.min(F.struct("started_at", "run_id")).alias("first"))
    )
    return (
        runs.join(first_success, pair)
        .filter(F.col("first.started_at") < F.col("started_at"))
        .select(
            "run_id",
            "seller_id",
            "state",
            "started_at",
            F.col("first.run_id").alias("first_success_id"),
        )
    )


def feed_punctuality(listing: DataFrame, runs: DataFrame, session_time_zone: str, window_hours: float = 24) -> DataFrame:
    """Per seller and feed, the run days on which a fresh batch had arrived.

    A day's deadline is its first run; a batch counts if it landed within
    ``window_hours`` before it. Each batch is joined only with the few days whose
    deadline it can meet.
    """
    days = runs.groupBy("seller_id", utc_date("started_at", session_time_zone).alias("day")).agg(
        F.min("started_at").alias("deadline")
    )
    landed = utc_date("modified", session_time_zone)
    arrivals = batches(listing).select(
        "seller_id", "feed", "modified", F.explode(F.sequence(landed, F.date_add(landed, ceil(window_hours / 24)))).alias("day")
    )
    lead = utc_seconds_between("deadline", "modified")
    met = arrivals.join(days, ["seller_id", "day"]).where(lead.between(0, window_hours * 3600))
    met = met.select("seller_id", "feed", "day").distinct().withColumn("met", F.lit(True))
    both = F.explode(F.array(*map(F.lit, FEEDS))).alias("feed")
    per_feed = (
        days.select("seller_id", "day", both)
        .join(met, ["seller_id", "feed", "day"], "left")
        .groupBy("seller_id", "feed")
        .agg(
            F.count("*").alias("run_days"),
            F.count("met").alias("met_days"),
            F.max(F.when(F.col("met").isNull(), F.col("day"))).alias("last_missed"),
        )
    )
    sellers = listing.select(seller_from_path("path").alias("seller_id")).unionAll(runs.select("seller_id"))
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return (
        sellers.where("seller_id IS NOT NULL")
        .distinct()
        .select("seller_id", both)
        .join(per_feed, ["seller_id", "feed"], "left")
        .select(
            "seller_id", "feed", count("run_days"), count("met_days"),
            (F.col("met_days") / F.col("run_days")).alias("met_share"), "last_missed",
        )
    )


# Jobs over a tables directory ------------------------------------------------


def run_outcomes_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs per UTC day and final state."""
    tz = spark.conf.get("spark.sql.session.timeZone")
    return outcomes_daily(tables.job_runs(spark, tables_dir), tz)


def unfinished_runs(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None
) -> DataFrame:
    """Runs that never reached an end, aged at ``as_of``.

    Without ``as_of`` the latest start or finish time in the history is used.
    """
    runs = tables.job_runs(spark, tables_dir)
    if as_of is None:
        at = runs.agg(F.greatest(F.max("started_at"), F.max("finished_at"))).scalar()
    else:
        at = F.lit(as_of).cast("timestamp")
    return unfinished(runs, at)


def failed_run_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed and timed-out runs grouped by the first line of their error."""
    return failure_causes(tables.job_runs(spark, tables_dir))


def run_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact run-time statistics per final state."""
    return duration_stats(tables.job_runs(spark, tables_dir))


def rerun_same_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs that re-read exactly the inputs of an earlier successful run."""
    return repeated_inputs(tables.job_runs(spark, tables_dir))


def seller_feed_sla(spark: SparkSession, tables_dir: str, window_hours: float = 24) -> DataFrame:
    """Share of run days on which each feed had arrived within the agreed window."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    return feed_punctuality(
        tables.feed_files(spark, tables_dir), tables.job_runs(spark, tables_dir), zone, window_hours
    )
