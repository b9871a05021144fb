"""Data quality over raw batch lines.

Raw lines are kept as text exactly as the CSV reader returned them. These
jobs decide which lines are usable, profile every batch file, and count how
dates are actually written, so problems can be fixed at the source instead of
silently turning into nulls downstream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions import date_format_class, is_blank, is_strict_date
from orderflow.sources import tables
from orderflow.sources.listing import batches
from orderflow.sources.state import work_dir


def _problems(*checks: tuple[str, Column]) -> Column:
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return F.array_sort(F.filter(flagged, lambda p: p.isNotNull()))


def order_line_problems() -> Column:
    return _problems(
        ("missing_order_id", is_blank(F.col("order_id"))),
        ("missing_customer_id", is_blank(F.col("customer_id"))),
        ("bad_order_date", ~is_strict_date(F.col("order_date"))),
    )


def return_line_problems() -> Column:
    return _problems(
        ("missing_order_id", is_blank(F.col("order_id"))),
        ("missing_return_reason", is_blank(F.col("return_reason"))),
        ("bad_return_date", ~is_strict_date(F.col("return_date"))),
    )


def split_lines(lines: DataFrame, problems: Column) -> tuple[DataFrame, DataFrame]:
    """(clean lines, quarantined lines with their sorted problems)."""
    tagged = lines.withColumn("problems", problems)
    clean = tagged.filter(F.size("problems") == 0).drop("problems")
    quarantined = tagged.filter(F.size("problems") > 0)
    return clean, quarantined


def write_split(spark: SparkSession, lines: DataFrame, problems: Column, name: str) -> DataFrame:
    """Write clean and quarantined lines as two Parquet tables in one pass.

    The lines are tagged once and written partitioned by a ``clean`` flag, so
    the input is scanned a single time and each half lands in a folder of its
    own (``clean=true`` and ``clean=false``). Returns the stored table, read
    back with its declared schema; filtering on ``clean`` prunes to one half.
    """
    root = work_dir(spark, name)
    tagged = lines.withColumn("problems", problems).withColumn(
        "clean", F.size("problems") == 0
    )
    tagged.write.partitionBy("clean").parquet(root)
    return spark.read.schema(tagged.schema).parquet(root)


def batch_profile(listing: DataFrame, order_lines: DataFrame, return_lines: DataFrame) -> DataFrame:
    """Per batch: lines, repeated lines, missing keys, bad dates and distinct keys.

    Lines are first grouped by all their columns (a partial aggregation), so a
    file full of repeats shrinks before anything is shuffled by file.
    """
    def per_file(lines: DataFrame, date_col: str) -> DataFrame:
        cols = lines.columns
        distinct_lines = lines.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
        n = F.col("n")
        return distinct_lines.groupBy("file_path").agg(
            F.sum(n).alias("lines"),
            (F.sum(n) - F.count(F.lit(1))).alias("repeated_lines"),
            F.sum(F.when(is_blank(F.col("order_id")), n).otherwise(0)).alias("missing_keys"),
            F.sum(F.when(~is_strict_date(F.col(date_col)), n).otherwise(0)).alias("bad_dates"),
            F.count_distinct("order_id").alias("distinct_keys"),
        )

    stats = per_file(order_lines, "order_date").withColumn("feed", F.lit("orders")).unionByName(
        per_file(return_lines, "return_date").withColumn("feed", F.lit("returns"))
    )
    b = batches(listing).select(F.col("path"), "feed")
    joined = b.join(
        stats.withColumnRenamed("file_path", "path"), ["path", "feed"], "left"
    )
    return joined.select(
        "path",
        "feed",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("lines", "repeated_lines", "missing_keys", "bad_dates", "distinct_keys")
        ],
    )


def date_census(order_lines: DataFrame, return_lines: DataFrame) -> DataFrame:
    dates = order_lines.select(
        F.lit("orders").alias("feed"), F.col("order_date").alias("value")
    ).unionByName(
        return_lines.select(F.lit("returns").alias("feed"), F.col("return_date").alias("value"))
    )
    return (
        dates.withColumn("format", date_format_class("value"))
        .groupBy("feed", "format")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


# Jobs over a tables directory ------------------------------------------------


def quarantine_bad_order_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split order lines into a clean table and a quarantine; return the quarantine."""
    lines = tables.order_rows(spark, tables_dir)
    stored = write_split(spark, lines, order_line_problems(), "order_quarantine")
    return stored.filter(~F.col("clean")).select(
        "file_path", "order_id", "customer_id", "order_date", "problems"
    )


def quarantine_bad_return_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split return lines into a clean table and a quarantine; return the quarantine."""
    lines = tables.return_rows(spark, tables_dir)
    stored = write_split(spark, lines, return_line_problems(), "return_quarantine")
    return stored.filter(~F.col("clean")).select(
        "file_path", "order_id", "return_reason", "return_date", "problems"
    )


def batch_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality profile of every batch file."""
    return batch_profile(
        tables.feed_files(spark, tables_dir),
        tables.order_rows(spark, tables_dir),
        tables.return_rows(spark, tables_dir),
    )


def date_format_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How raw order and return dates are written, per feed."""
    return date_census(tables.order_rows(spark, tables_dir), tables.return_rows(spark, tables_dir))
