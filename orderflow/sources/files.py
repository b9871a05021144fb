"""Reading and writing CSV batches and Parquet datasets.

CSV is read and written in one dialect that round-trips arbitrary text:
RFC 4180 quoting (a quote inside a value is doubled), no trimming of
surrounding spaces, line breaks allowed inside quoted values, UTF-8. Null is
written as an empty field and an empty string as ``""``, so the two stay
apart on the way back.

File moves go through the Hadoop ``FileSystem`` of the target path, so the
same code works on HDFS, object stores and local disks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from orderflow.sources.state import work_dir, write_snapshot

# Options shared by reading and writing batch CSV files.
CSV_DIALECT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
CSV_WRITE = {
    **CSV_DIALECT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}
# Spark reads both an empty field and a quoted empty string as null; reading
# ``""`` as this mark first keeps the two apart (see ``restore_empty``).
EMPTY_MARK = "\u0000"
CSV_READ = {
    **CSV_DIALECT,
    "emptyValue": EMPTY_MARK,
    "multiLine": "true",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def restore_empty(df: DataFrame) -> DataFrame:
    """Turn the empty-string mark back into empty strings in every text column."""
    return df.select(
        *[
            F.when(F.col(f.name) == EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


# How values of each detected type are written, the narrowest type first. Numbers
# with leading zeros are codes, so they stay text.
WRITTEN_AS = {
    "bigint": r"^-?(0|[1-9][0-9]*)\z",
    "double": r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?(E-?[0-9]+)?\z",
    "timestamp": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})\z",
}


def detect_types(df: DataFrame) -> dict[str, str]:
    """The narrowest type that all values of each text column can take.

    Nulls fit any type; a column with nothing else stays text. Reads all rows once.
    """
    value = lambda c: F.col(f"`{c}`")
    fits = lambda c, kind: F.bool_and(
        F.when(value(c).isNotNull(), value(c).rlike(WRITTEN_AS[kind]) & value(c).try_cast(kind).isNotNull())
    )
    found = df.agg(*[F.struct(*[fits(c, kind).alias(kind) for kind in WRITTEN_AS]).alias(c) for c in df.columns]).first()
    return {c: next((kind for kind in WRITTEN_AS if found[c][kind]), "string") for c in df.columns}


# Options that say which files to take, for any reader.
FILE_CHOICE = ("recursiveFileLookup", "pathGlobFilter", "modifiedBefore", "modifiedAfter")


def header_names(line: Column) -> Column:
    """The names in a header row, without quotes and a byte-order mark; null if blank."""
    line = F.regexp_replace(line, "^\ufeff", "")
    # With a comma before each name, no name can be an empty match.
    written = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(r',("(?:[^"]|"")*"|[^,]*)'), 1)
    plain = lambda x: F.when(x.startswith('"'), F.replace(F.substring(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))).otherwise(x)
    return F.when(F.trim(line) != "", F.transform(written, plain))


def file_headers(spark: SparkSession, path: str | list[str], **options: str) -> DataFrame:
    """``uri``, ``header`` and ``lines`` (those below the header) of CSV files.

    Tasks read the files as plain text, and only the first line of each is kept.
    Names can't hold line breaks. The result is stored.
    """
    chosen = {k: v for k, v in options.items() if k in FILE_CHOICE}
    text = spark.read.options(**chosen).text(path)
    rows = text.select(
        F.col("_metadata.file_path").alias("uri"),
        F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row")).alias("at"),
        "value",
    )
    found = rows.groupBy("uri").agg(F.min_by("value", "at").alias("line"), F.count_if(F.col("value") != "").alias("filled"))
    headers = found.select("uri", header_names(F.col("line")).alias("header"), F.greatest(F.col("filled") - 1, F.lit(0)).alias("lines"))
    return spark.read.schema(headers.schema).parquet(write_snapshot(headers, work_dir(spark, "file_headers")))


def csv_text(
    spark: SparkSession, path: str | list[str], headers: DataFrame | None = None, names: list[str] | None = None, **options: str
) -> DataFrame:
    """CSV files as exact text, each value under the name that its own file gives it.

    Files may order their columns differently; a column that a file lacks is null in
    its rows. ``names`` chooses columns and their order, else all names of all files
    are taken, by their first place in any. Of equal names in one file the first
    counts. ``headers`` (see ``file_headers``) saves reading the headers here. The
    file's address is at hand as ``_uri``.
    """
    if headers is None:
        headers = file_headers(spark, path, **options)
    placed = headers.select("uri", F.posexplode("header").alias("place", "name"))
    if names is None:
        names = [r.name for r in placed.groupBy("name").agg(F.min("place").alias("place")).orderBy("place", "name").collect()]
    width = headers.agg(F.max(F.size("header"))).first()[0] or 1
    cells = [f"c{i}" for i in range(width)]
    reader = spark.read.options(**{**CSV_READ, "mode": "PERMISSIVE", **options})
    rows = restore_empty(reader.schema(", ".join(f"{c} string" for c in cells)).csv(path).select(F.col("_metadata.file_path").alias("_uri"), *cells))
    places = headers.select(F.col("uri").alias("_uri"), *[(F.array_position("header", F.lit(n)) - 1).cast("int").alias(f"p{i}") for i, n in enumerate(names)])
    row = rows.select("_uri", F.array(*cells).alias("cells")).join(places, "_uri")
    return row.select("_uri", *[F.get("cells", F.col(f"p{i}")).alias(n) for i, n in enumerate(names)])


def csv_scan(
    spark: SparkSession, path: str, schema: StructType | None = None, **options: str
) -> DataFrame:
    """Read CSV with header rows, each value under the name its own file gives it.

    With a schema, its columns are taken and cast, and a value that doesn't fit
    fails the read; without one, types are detected over all files, which costs an
    extra pass over the data. Text stays exact, and null and empty text stay apart.
    """
    if schema is not None:
        text = csv_text(spark, path, names=schema.fieldNames(), **options)
        return text.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema])
    text = csv_text(spark, path, **options).drop("_uri")
    return text.select(*[F.col(f"`{c}`").cast(kind).alias(c) for c, kind in detect_types(text).items()])


def parquet_scan(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """Read a whole Parquet dataset, every part file and partition folder.

    Files and folders whose names start with ``_`` or ``.`` are ignored, as
    Spark does. Returns None when nothing has been written at ``path`` yet.
    """
    if not path_exists(spark, path):
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as the fully qualified URI Spark reports for files under it."""
    fs, hpath, _ = _fs(spark, path)
    return fs.makeQualified(hpath).toString().rstrip("/")


def file_names(spark: SparkSession, root: str) -> DataFrame:
    """Names of all visible files below ``root`` that hold anything, as ``file``."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], "file string")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return files.select(F.substring("path", len(qualified(spark, root)) + 2, 1 << 20).alias("file"))


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    """Data files directly inside ``folder`` (names starting with _ or . skipped)."""
    fs, hpath, _ = _fs(spark, folder)
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")) and name.endswith(suffix):
            out.append(status.getPath().toString())
    return sorted(out)


def move_file(spark: SparkSession, source: str, target: str) -> bool:
    """Rename ``source`` to ``target`` unless ``target`` already exists.

    Returns False, leaving both untouched, when the target exists. Renames are
    atomic on HDFS and local disks; on object stores they are copies, so a
    reader may briefly see a partial file there.
    """
    fs, src, jvm = _fs(spark, source)
    dst = jvm.org.apache.hadoop.fs.Path(target)
    if fs.exists(dst):
        return False
    fs.mkdirs(dst.getParent())
    return bool(fs.rename(src, dst))


def write_single_csv(df: DataFrame, target: str, staging: str) -> str:
    """Write ``df`` as exactly one CSV file with a header at ``target``.

    The rows are written into ``staging`` (a folder the caller owns, whose
    name should start with ``_`` so readers ignore it) as one part file, which
    is then renamed to ``target``. Fails if ``target`` exists.
    """
    spark = df.sparkSession
    df.coalesce(1).write.options(**CSV_WRITE).mode("errorifexists").csv(staging)
    parts = list_files(spark, staging, ".csv")
    if len(parts) != 1:
        raise RuntimeError(f"expected one CSV part in {staging}, found {len(parts)}")
    if not move_file(spark, parts[0], target):
        raise FileExistsError(target)
    return target


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a folder (and its parents) on whatever file system ``path`` names."""
    fs, hpath, _ = _fs(spark, path)
    fs.mkdirs(hpath)
