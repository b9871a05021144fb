"""Writing text files of given names, each finished by the task that wrote it.

Spark's own writers name their files themselves, so giving each a name of its own
would take a rename on the driver for every file. This data source takes lines with
the name of the file they belong to. A task writes each of its files under a hidden
name in the target folder and renames it when it is complete; the driver handles no
file at all.

Files are reached through Arrow's file systems, which know local disks, HDFS and the
common object stores.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType

from orderflow.session import ship_package
from orderflow.sources.files import qualified


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path of a folder, given as Spark names it."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri({"s3a": "s3", "s3n": "s3"}.get(scheme, scheme) + ":" + path)


class OpenFile:
    """One file being written; it appears under its name once it is complete."""

    def __init__(self, store: fs.FileSystem, path: str):
        self.store, self.path = store, path
        folder = posixpath.dirname(path)
        store.create_dir(folder, recursive=True)
        self.hidden = posixpath.join(folder, f"_part-{uuid.uuid4().hex}")
        self.stream = store.open_output_stream(self.hidden)

    def finish(self) -> None:
        self.stream.close()
        # An earlier attempt of the task may have finished the file already.
        if self.store.get_file_info(self.path).type == fs.FileType.NotFound:
            self.store.move(self.hidden, self.path)
        else:
            self.store.delete_file(self.hidden)

    def give_up(self) -> None:
        self.stream.close()
        self.store.delete_file(self.hidden)


def joined(lines: pa.Array) -> bytes:
    """The lines as UTF-8 text, each with a line break after it."""
    whole = pa.ListArray.from_arrays(pa.array([0, len(lines)], pa.int32()), lines.cast(pa.binary()))
    return pc.binary_join(whole, b"\n")[0].as_py() + b"\n"


class LineFileWriter(DataSourceArrowWriter):
    def __init__(self, root: str):
        self.root = root

    def write(self, batches: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        store, folder = open_folder(self.root)
        name, current = None, None
        try:
            for batch in batches:
                files = batch.column("file").dictionary_encode()
                starts = np.flatnonzero(np.diff(files.indices.to_numpy(), prepend=-1))
                for lo, hi in zip(starts, [*starts[1:], len(batch)]):
                    if (new := batch.column("file")[lo].as_py()) != name:
                        if current:
                            current.finish()
                        name, current = new, OpenFile(store, posixpath.join(folder, new))
                    current.stream.write(joined(batch.column("line").slice(lo, hi - lo)))
            if current:
                current.finish()
        except BaseException:
            if current:
                current.give_up()
            raise
        return WriterCommitMessage()


class LineFiles(DataSource):
    @classmethod
    def name(cls) -> str:
        return "line_files"

    def writer(self, schema: StructType, overwrite: bool) -> LineFileWriter:
        return LineFileWriter(self.options["root"])


def write_line_files(lines: DataFrame, root: str) -> None:
    """Write each file named in ``lines`` below ``root``, unless it exists.

    ``lines`` has ``file`` (a path relative to ``root``), ``place`` (anything that
    orders a file's lines) and ``line``. A file is written by one task, whatever its
    size; a run that fails leaves complete files only.
    """
    spark = lines.sparkSession
    ship_package(spark)
    spark.dataSource.register(LineFiles)
    # Names begin alike; their hashes are told apart sooner.
    in_order = lines.select("file", "place", "line").repartition("file").sortWithinPartitions(F.xxhash64("file"), "file", "place")
    in_order.select("file", F.coalesce("line", F.lit("")).alias("line")).write.format("line_files").option("root", qualified(spark, root)).mode("append").save()
