"""I/O for the landing folders that receive the review platform's export files.

Files are represented as rows of ``file_name`` (relative to the folder), ``modified_at`` (UTC) and ``content``. Spark's
built-in readers skip empty files and names that start with ``_`` or ``.``, and cannot open some others. Every
delivered file must be accounted for, so files are listed and opened through Arrow's file systems. Jobs filter the
listing first, and only the selected files are opened.

The functions that run in tasks are self-contained, so executors do not need this package installed.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from contextlib import suppress
from itertools import islice
from uuid import uuid4
from zlib import crc32

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, substr
from pyspark.sql.streaming import DataStreamReader

from carrel.functions.times import utc_from_millis
from carrel.runtime.paths import make_folder, move, qualify_path
from carrel.runtime.scratch import materialize_and_measure, temporary_scratch
from carrel.runtime.session import clone_session
from carrel.runtime.sizing import (
    estimate_scan_bytes,
    ensure_parallelism,
    partition_count_for_size,
)

LISTING_SHARES = 4
LISTING_BATCH_FILES = 10_000
READ_BATCH_BYTES = 4 * 2**20
OPEN_COST_BYTES = 16 * 2**10

# Auxiliary files created by file systems and writers: checksums, success markers and incomplete uploads.
IS_BOOKKEEPING = r"file_name RLIKE r'(^|/)(\.[^/]*\.crc$|_SUCCESS$|_temporary/|\.upload-[0-9a-f]{32}$)'"
HAS_HIDDEN_NAME = "file_name RLIKE '(^|/)[_.]|[.]_COPYING_$'"

_IS_UNSTREAMED = f"size_bytes = 0 OR {HAS_HIDDEN_NAME}"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LISTING_SCHEMA = (
    "file_name string, share int, size_bytes bigint, modified_seconds bigint"
)


def _escape_glob(folder: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", folder)


def _load_binary_files(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    reader = (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
    )
    return reader.load(_escape_glob(folder)).select(
        substr("path", lit(len(folder) + 2)).alias("file_name"),
        col("length").alias("size_bytes"),
        utc_from_millis("unix_millis(modificationTime)").alias("modified_at"),
        col("content").cast("string").alias("content"),
    )


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files in a folder written by Spark, such as an export."""
    return _load_binary_files(spark.read, qualify_path(spark, folder)).drop(
        "size_bytes"
    )


def folder_stream_reader(
    spark: SparkSession, max_files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader configured for many small, possibly late-arriving files."""
    # By default, each micro-batch launches one task per file just to look up its size.
    discovery_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }
    # By default, Spark ignores files more than a week older than the newest one seen.
    reader = clone_session(spark, discovery_settings).readStream.option(
        "maxFileAge", "36500d"
    )
    return (
        reader.option("maxFilesPerTrigger", max_files_per_batch)
        if max_files_per_batch
        else reader
    )


def stream_listing(
    spark: SparkSession,
    folder: str,
    max_files_per_batch: int | None = None,
    *,
    journal: str | None = None,
) -> DataFrame:
    """Stream a folder's file listing, emitting each file name once regardless of the file's age.

    Empty and hidden files are excluded; see ``list_unstreamed_files``.

    Spark's file source collects every file's name and status on the driver. With ``journal``, a folder kept with the
    stream's checkpoint, executors list the files instead and append the new names to it on each call. The stream
    then reads the journal's few files, and ``max_files_per_batch`` applies to those.
    """
    reader = folder_stream_reader(spark, max_files_per_batch)
    if journal is None:
        return _load_binary_files(reader, qualify_path(spark, folder)).drop("content")
    listing = list_deliveries(spark, folder).filter(f"NOT ({_IS_UNSTREAMED})")

    def read_journal(reader: DataFrameReader | DataStreamReader) -> DataFrame:
        return (
            reader.schema(listing.schema)
            .option("recursiveFileLookup", True)
            .parquet(_escape_glob(journal))
        )

    make_folder(spark, journal)
    with temporary_scratch():
        new_files = listing.join(
            read_journal(spark.read).hint("merge"), "file_name", "left_anti"
        )
        new_files, new_file_count = materialize_and_measure(
            new_files, "arrivals", count("*")
        )
        if new_file_count:
            # Readers skip the underscore-prefixed staging folder, so the rename commits the entry atomically.
            entry_id = uuid4().hex
            new_files.coalesce(
                partition_count_for_size(spark, estimate_scan_bytes(new_files))
            ).write.parquet(f"{journal}/_draft-{entry_id}")
            move(spark, f"{journal}/_draft-{entry_id}", f"{journal}/{entry_id}")
    return read_journal(reader)


def stream_files(
    spark: SparkSession, folder: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream the files listed by ``stream_listing``, including their contents."""
    return _read_file_contents(
        stream_listing(spark, folder, max_files_per_batch), folder
    )


def _arrow_filesystem(spark: SparkSession, folder: str) -> tuple[fs.FileSystem, str]:
    location = qualify_path(spark, folder)
    if location.startswith("file:"):
        return fs.LocalFileSystem(), location.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", location))


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the name, size and modification time (to the second) of every file in a folder, without opening any.

    Subfolders are listed in parallel. On a mounted file system, each is also sharded by a hash of the file name and
    scanned lazily. Other stores list a folder in one call, so large deliveries there should be split into subfolders.
    """
    filesystem, root = _arrow_filesystem(spark, folder)
    is_mounted = isinstance(filesystem, fs.LocalFileSystem)
    batch_size = LISTING_BATCH_FILES
    num_shards = LISTING_SHARES if is_mounted else 1

    def scan_folder(path: str, shard: int, recursive: bool) -> Iterator[fs.FileInfo]:
        if not is_mounted:
            yield from filesystem.get_file_info(
                fs.FileSelector(path, recursive=recursive)
            )
            return
        with os.scandir(path) as entries:
            for entry in entries:
                if recursive and entry.is_dir():
                    yield from scan_folder(entry.path, shard, recursive)
                elif crc32(os.fsencode(entry.name)) % num_shards == shard:
                    yield filesystem.get_file_info(entry.path)

    def list_shard(subfolder: str, shard: int) -> Iterator[tuple]:
        for info in scan_folder(
            f"{root}/{subfolder}".rstrip("/"), shard, recursive=bool(subfolder)
        ):
            if info.is_file:
                yield info.path[len(root) + 1 :], None, info.size, (
                    info.mtime_ns or 0
                ) // 10**9
            elif info.type == fs.FileType.Directory and not subfolder:
                yield from (
                    (info.base_name, child_shard, None, None)
                    for child_shard in range(num_shards)
                )

    def expand_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pass file rows through unchanged, and replace each folder shard row with its entries."""
        for batch in batches:
            yield batch.filter(batch["share"].is_null())
            for shard_row in batch.filter(batch["share"].is_valid()).to_pylist():
                rows = list_shard(shard_row["file_name"], shard_row["share"])
                while chunk := list(islice(rows, batch_size)):
                    yield pa.record_batch(list(zip(*chunk)), schema=batch.schema)

    return (
        spark.range(num_shards, numPartitions=num_shards)
        .selectExpr(
            f"inline(array(CAST(struct('', id, NULL, NULL) AS STRUCT<{_LISTING_SCHEMA}>)))"
        )
        .mapInArrow(expand_folders, _LISTING_SCHEMA)
        .repartition(spark.sparkContext.defaultParallelism, "file_name", "share")
        .mapInArrow(expand_folders, _LISTING_SCHEMA)
        .select(
            "file_name",
            "size_bytes",
            utc_from_millis("modified_seconds * 1000").alias("modified_at"),
        )
    )


def list_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """List the delivered files in a folder, excluding checksums, success markers and incomplete uploads."""
    return list_files(spark, folder).filter(f"NOT {IS_BOOKKEEPING}")


def list_unstreamed_files(
    spark: SparkSession, folder: str, also: DataFrame | None = None
) -> DataFrame:
    """List the empty or hidden files that streams skip, plus any whose ``file_name`` is in ``also``."""
    listing = list_deliveries(spark, folder)
    if also is None:
        return listing.filter(_IS_UNSTREAMED)
    flagged_listing = listing.join(
        also.selectExpr("file_name", "TRUE AS is_named"), "file_name", "left"
    )
    return flagged_listing.filter(f"{_IS_UNSTREAMED} OR is_named").drop("is_named")


def _read_file_contents(listing: DataFrame, folder: str) -> DataFrame:
    filesystem, root = _arrow_filesystem(listing.sparkSession, folder)
    schema = pa.schema(
        {
            "file_name": pa.string(),
            "modified_millis": pa.int64(),
            "content": pa.binary(),
        }
    )
    batch_bytes = READ_BATCH_BYTES

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for name in (
            name for batch in batches for name in batch["file_name"].to_pylist()
        ):
            # Get the mtime first, so a file that grows during the read appears modified in the next listing.
            modified_millis = (
                filesystem.get_file_info(f"{root}/{name}").mtime_ns or 0
            ) // 10**6
            with suppress(FileNotFoundError), filesystem.open_input_file(
                f"{root}/{name}"
            ) as file:
                records.append(
                    {
                        "file_name": name,
                        "modified_millis": modified_millis,
                        "content": file.read(),
                    }
                )
                buffered_bytes += len(name) + file.size()
            if buffered_bytes >= batch_bytes:
                yield pa.RecordBatch.from_pylist(records, schema)
                records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)

    raw_files = listing.select("file_name").mapInArrow(
        read_partition, "file_name string, modified_millis bigint, content binary"
    )
    content = col("content").cast("string")
    return raw_files.select(
        "file_name", utc_from_millis("modified_millis").alias("modified_at"), content
    )


def read_listed_files(listing: DataFrame, folder: str) -> DataFrame | None:
    """Read only the files in ``listing``, skipping any that were since deleted. Return None if it is empty."""
    read_cost = F.sum(col("size_bytes") + OPEN_COST_BYTES)
    listing, total_cost = materialize_and_measure(
        listing.select("file_name", "size_bytes"), "listing", read_cost
    )
    if not total_cost:
        return None
    file_names = listing.repartition(
        partition_count_for_size(listing.sparkSession, total_cost), "file_name"
    ).select("file_name")
    return _read_file_contents(file_names.distinct(), folder)


def read_all_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read every delivered file in a folder."""
    listing = list_deliveries(spark, folder)
    return read_listed_files(listing, folder) or _read_file_contents(
        listing.limit(0), folder
    )


def restore_files(files: DataFrame, folder: str) -> int:
    """Restore archived files to a landing folder, and return the number of files written.

    Each file is written to a temporary path and renamed, so a retried task never exposes a partial file. Modification
    times are restored only on a mounted file system; object stores do not let a writer set them.
    """
    filesystem, root = _arrow_filesystem(files.sparkSession, folder)
    filesystem.create_dir(root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mtimes = batch["modified_at"].cast(pa.int64()).to_pylist()
            for name, mtime_micros, content in zip(
                batch["file_name"].to_pylist(), mtimes, batch["content"]
            ):
                if any(part in ("", ".", "..") for part in name.split("/")):
                    raise ValueError(
                        f"{name!r} is not the name of a file inside the folder"
                    )
                parent = f"{root}/{name}".rpartition("/")[0]
                temp_path = f"{parent}/.upload-{uuid4().hex}"
                if parent != root:
                    filesystem.create_dir(parent)
                with filesystem.open_output_stream(temp_path) as file:
                    file.write(content.as_buffer())
                if isinstance(filesystem, fs.LocalFileSystem):
                    os.utime(temp_path, ns=(mtime_micros * 1000, mtime_micros * 1000))
                filesystem.move(temp_path, f"{root}/{name}")
            yield pa.record_batch({"files": [batch.num_rows]})

    archived_files = ensure_parallelism(
        files.select("file_name", "modified_at", "content"), "file_name"
    )
    return (
        archived_files.mapInArrow(write_partition, "files bigint")
        .selectExpr("coalesce(sum(files), 0)")
        .first()[0]
    )
