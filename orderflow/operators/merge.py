"""Merging re-exported batches into current, distinct and historical tables.

Sellers re-export: an order shows up again in the next batch, sometimes
corrected, and returns are repeated verbatim. These jobs fold every batch into
one table per concern:

* current orders: the latest known line of each (seller, order) key;
* distinct returns: one row per distinct return line, with how often it was
  seen and the batch where it first appeared;
* order versions: the full history of each order as a slowly changing
  dimension;
* batch diffs: what each orders batch added, carried, changed and dropped.

The first three are persistent tables (see ``sources.keyed_table``): a merge
rewrites only the parts that new batches change. Batches can come late, again and in
any order, and the tables end up the same.

Merges are keyed by (seller, order): one shuffle on the key, then a ranking
or aggregation per key. A customer or seller holding a large share of rows
does not concentrate work, because the key includes the order id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from orderflow.plans.catalog import own_table_name, register_table, table_location
from orderflow.sources import tables
from orderflow.sources.keyed_table import merge_rows, read_keyed
from orderflow.sources.listing import batch_lines, batches
from orderflow.sources.state import work_dir

ORDER_KEY = ("seller_id", "order_id")
ORDER_VALUES = ("customer_id", "product_id", "order_date", "quantity", "note")
RETURN_VALUES = ("return_reason", "return_date", "note")
CURRENT_ORDER_COLUMNS = (
    "seller_id",
    "order_id",
    *ORDER_VALUES,
    "source_path",
)
DISTINCT_RETURN_COLUMNS = (
    "seller_id",
    "order_id",
    *RETURN_VALUES,
    "occurrences",
    "first_path",
)


def order_batch_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines that come from a batch, with seller and batch time."""
    return batch_lines(
        tables.order_rows(spark, tables_dir), tables.feed_files(spark, tables_dir), "orders"
    )


def return_batch_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return lines that come from a batch, with seller and batch time."""
    return batch_lines(
        tables.return_rows(spark, tables_dir), tables.feed_files(spark, tables_dir), "returns"
    )


def _line(*names: str) -> Column:
    return F.struct(*[F.col(n) for n in names])


# Current orders ---------------------------------------------------------------


def current_orders(lines: DataFrame) -> DataFrame:
    """Reduce order lines to the winning line per (seller, order) key.

    The winner comes from the newest batch holding the key (greatest batch
    time, then greatest path); within that batch the greatest line wins,
    comparing the values in column order with nulls lowest. The result keeps
    ``source_modified`` so later merges stay correct.
    """
    return _reduce_current(
        lines.filter(F.col("order_id").isNotNull()).select(
            *ORDER_KEY,
            F.col("batch_modified").alias("source_modified"),
            F.col("file_path").alias("source_path"),
            *ORDER_VALUES,
        )
    )


def _reduce_current(rows: DataFrame) -> DataFrame:
    """Keep the first row per key under the winner order.

    A key's lines sit in different batch files, so a map-side partial
    aggregation would rarely find two of them in one partition; ranking
    after one shuffle by key does the same work once, in parallel, and no
    key is large (an order appears in a handful of batches at most).
    """
    winner_first = Window.partitionBy(*ORDER_KEY).orderBy(
        F.col("source_modified").desc(),
        F.col("source_path").desc(),
        *[F.col(c).desc_nulls_last() for c in ORDER_VALUES],
    )
    return (
        rows.withColumn("__rank", F.row_number().over(winner_first))
        .filter(F.col("__rank") == 1)
        .select(*ORDER_KEY, "source_modified", "source_path", *ORDER_VALUES)
    )


def merge_current_orders(state: DataFrame | None, lines: DataFrame) -> DataFrame:
    """Upsert new order lines into a current-orders state.

    Because the winner is a maximum under a total order, merging batches one
    at a time, in any order, or replaying one, gives the same table.
    """
    incoming = current_orders(lines)
    if state is None:
        return incoming
    return _reduce_current(state.unionByName(incoming))


# Distinct returns ---------------------------------------------------------------

RETURN_KEY = ("seller_id", "order_id", *RETURN_VALUES)


def distinct_returns(lines: DataFrame) -> DataFrame:
    """One row per distinct return line, its count and the batch it first came in.

    Values are compared as exact text and nulls group together; lines with a
    null order id are kept. ``seen`` lists the batches that hold the line, by time
    and path, each with its number of such lines.
    """
    per_batch = lines.groupBy(*RETURN_KEY, "batch_modified", "file_path").agg(F.count(F.lit(1)).alias("lines"))
    seen = F.array(F.struct(F.col("batch_modified").alias("modified"), F.col("file_path").alias("path"), "lines"))
    return merge_distinct_returns(per_batch.select(*RETURN_KEY, seen.alias("seen")))


def merge_distinct_returns(rows: DataFrame) -> DataFrame:
    """Reduce rows of ``distinct_returns`` from several merges to one per return.

    A batch counts once, however often it was merged.
    """
    merged = rows.groupBy(*RETURN_KEY).agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("seen")))).alias("seen"))
    return merged.select(
        *RETURN_KEY,
        F.aggregate("seen", F.lit(0).cast("bigint"), lambda n, x: n + x["lines"]).alias("occurrences"),
        F.get("seen", F.lit(0))["path"].alias("first_path"),
        "seen",
    )


# Per-batch lines of each order ---------------------------------------------------


def _lines_in_order(lines: DataFrame, *more: str) -> tuple[DataFrame, WindowSpec]:
    """Each batch's line for each key, the greatest one, and the window over them.

    The window puts a key's lines in order of batch time, path, then line
    descending, so a batch's line is the first row of its file. ``more`` names
    further columns to keep.
    """
    spec = Window.partitionBy(*ORDER_KEY).orderBy(
        "batch_modified", "file_path", *[F.col(c).desc_nulls_last() for c in ORDER_VALUES]
    )
    # Plain columns, as the sort would hold those of a struct twice.
    rows = lines.filter(F.col("order_id").isNotNull()).select(*ORDER_KEY, "file_path", "batch_modified", *more, *ORDER_VALUES)
    previous_file = F.lag("file_path").over(spec)
    first = previous_file.isNull() | (previous_file != F.col("file_path"))
    return rows.withColumn("__head", first).filter("__head").drop("__head").withColumn("line", _line(*ORDER_VALUES)), spec


def _same_line(a: str, b: str) -> Column:
    cond = F.lit(True)
    for c in ORDER_VALUES:
        cond = cond & F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return cond


def order_versions(lines: DataFrame) -> DataFrame:
    """Version history of each order: a new version whenever its line changes.

    Per key, batches are ordered by time then path; a batch's line is its
    greatest line for the key, and it starts a version when it differs (nulls
    equal) from the previous batch's line. Valid intervals run from a
    version's first batch to the next version's first. ``batches`` lists all batches
    that hold the version, so that a late one can still be put in its place.

    Everything runs after a single shuffle and sort by key.
    """
    heads, spec = _lines_in_order(lines)
    compared = heads.withColumn("previous", F.lag("line").over(spec))
    marked = compared.withColumn("new", F.col("previous").isNull() | ~_same_line("line", "previous")).drop("line", "previous")
    numbered = marked.withColumn("version", F.count_if("new").over(spec).cast("int"))
    held = F.struct("version", F.struct(F.col("batch_modified").alias("modified"), F.col("file_path").alias("path")).alias("batch"))
    whole_key = spec.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    starts = numbered.withColumn("held", F.collect_list(held).over(whole_key)).filter("new")
    valid_to = F.lead("batch_modified").over(spec)
    own = F.filter("held", lambda x: x["version"] == F.col("version"))
    return starts.select(
        *ORDER_KEY,
        "version",
        *ORDER_VALUES,
        F.col("batch_modified").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        F.transform(own, lambda x: x["batch"]).alias("batches"),
    )


def single_versions(lines: DataFrame) -> DataFrame:
    """Order lines as rows of ``order_versions``, each a version that only its batch holds.

    ``merge_order_versions`` makes histories of them, so lines on their way into a
    merge needn't be sorted before.
    """
    return lines.filter(F.col("order_id").isNotNull()).select(
        *ORDER_KEY,
        F.lit(1).alias("version"),
        *ORDER_VALUES,
        F.col("batch_modified").alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
        F.lit(True).alias("is_current"),
        F.array(F.struct(F.col("batch_modified").alias("modified"), F.col("file_path").alias("path"))).alias("batches"),
    )


def merge_order_versions(rows: DataFrame) -> DataFrame:
    """Reduce rows of ``order_versions`` or ``single_versions`` to one history per order."""
    lines = rows.select(*ORDER_KEY, *ORDER_VALUES, F.explode("batches").alias("batch"))
    return order_versions(lines.select("*", F.col("batch.modified").alias("batch_modified"), F.col("batch.path").alias("file_path")))


def snapshot_diff(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Compare every orders batch with the seller's previous orders batch.

    A key is carried if the batch that had it last is the seller's previous one,
    and dropped if the batch that has it next is not the seller's next one. Both
    are seen from the key's lines in order of batch, in one scan and one shuffle.
    """
    seq = Window.partitionBy("seller_id").orderBy("modified", "path")
    chain = batches(listing).filter("feed = 'orders'").select(
        "seller_id",
        "modified",
        "path",
        F.lag("path").over(seq).alias("previous_path"),
        F.lead("path").over(seq).alias("next_path"),
    )
    neighbours = chain.select(F.col("path").alias("file_path"), "previous_path", "next_path")
    heads, spec = _lines_in_order(lines.join(neighbours, "file_path"), "previous_path", "next_path")
    seen = heads.select(
        "*",
        F.lag("line").over(spec).alias("before"),
        F.lag("file_path").over(spec).eqNullSafe(F.col("previous_path")).alias("follows"),
        F.lead("file_path").over(spec).eqNullSafe(F.col("next_path")).alias("goes_on"),
    )
    carried = F.col("follows") & F.col("before").isNotNull()
    counts = seen.groupBy(F.col("file_path").alias("path")).agg(
        F.count_if(~carried).alias("added"),
        F.count_if(carried).alias("carried"),
        F.count_if(carried & ~_same_line("line", "before")).alias("changed"),
        F.count_if(~F.col("goes_on")).alias("lost"),
    )
    joined = chain.join(counts, "path", "left").withColumn("dropped", F.lag("lost").over(seq))
    return joined.select(
        "seller_id",
        "path",
        "previous_path",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("added", "carried", "changed", "dropped")],
    )


# Jobs over a tables directory ------------------------------------------------


# Merges that work off a backlog of batches.
STEPS = 2


def _in_steps(lines: DataFrame, listing: DataFrame, steps: int) -> Iterator[DataFrame]:
    """The lines by the time of their batch, in parts with about as many batches."""
    at = F.unix_micros("modified")
    cuts = batches(listing).select(F.percentile_approx(at, [i / steps for i in range(1, steps)])).first()[0] or []
    at = F.unix_micros("batch_modified")
    for low, high in zip([None, *cuts], [*cuts, None]):
        part = lines if low is None else lines.where(at > low)
        yield part if high is None else part.where(at <= high)


def _merged_table(
    spark: SparkSession,
    table: str | None,
    name: str,
    parts: Iterator[DataFrame],
    reduce_lines: Callable[[DataFrame], DataFrame],
    combine: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge lines into the named table, part by part, and return the table's rows.

    Without a name, the table gets a new one.
    """
    if table and spark.catalog.tableExists(table):
        path = table_location(spark, table)
    else:
        path = work_dir(spark, name)
        table = table or own_table_name(path, name)
    for part in parts:
        rows = reduce_lines(part)
        merge_rows(rows, path, ORDER_KEY, combine)
        register_table(spark, table, path)
    return read_keyed(spark, path, rows.schema)


def current_orders_upsert(
    spark: SparkSession, tables_dir: str, table: str | None = None
) -> DataFrame:
    """Fold every orders batch into a persistent current-orders table.

    ``table`` is its catalog name; if it exists, it is merged into. Running again
    over the same batches changes nothing.
    """
    parts = _in_steps(order_batch_lines(spark, tables_dir), tables.feed_files(spark, tables_dir), STEPS)
    rows = _merged_table(spark, table, "current_orders", parts, current_orders, _reduce_current)
    return rows.select(*CURRENT_ORDER_COLUMNS)


def distinct_returns_job(
    spark: SparkSession, tables_dir: str, table: str | None = None
) -> DataFrame:
    """Fold every returns batch into a persistent distinct-returns table.

    ``table`` is its catalog name; if it exists, it is merged into. Each row knows
    the batches it came from, so a batch that is merged again counts once.
    """
    parts = _in_steps(return_batch_lines(spark, tables_dir), tables.feed_files(spark, tables_dir), STEPS)
    rows = _merged_table(spark, table, "distinct_returns", parts, distinct_returns, merge_distinct_returns)
    return rows.select(*DISTINCT_RETURN_COLUMNS)


def order_history_versions(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Fold every orders batch into a persistent history of each order's versions.

    ``table`` is its catalog name; if it exists, it is merged into. A changed order
    closes its last version; a late batch is put where its time belongs.
    """
    parts = _in_steps(order_batch_lines(spark, tables_dir), tables.feed_files(spark, tables_dir), STEPS)
    rows = _merged_table(spark, table, "order_history", parts, single_versions, merge_order_versions)
    return rows.drop("bucket", "batches")


def batch_snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys added, carried, changed and dropped by each orders batch."""
    return snapshot_diff(
        order_batch_lines(spark, tables_dir), tables.feed_files(spark, tables_dir)
    )
