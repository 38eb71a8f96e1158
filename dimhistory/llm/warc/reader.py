"""Read WACZ files: first the ZIP directories, then the indexes, then only the records' byte ranges.

Archives are never extracted or downloaded in full. Index entries are partitioned by file offset,
so a large archive is read by many tasks, and filtering the index limits which records are read.
Executors open files through ``pyarrow.fs``, which supports local and shared disks, HDFS and the
common object stores.
"""

from __future__ import annotations

import posixpath
import zlib
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import batched, groupby

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dimhistory.files import Folder
from dimhistory.functions.columns import column, pack_struct
from dimhistory.llm.warc.records import parse_index_line, parse_record, percent_encode
from dimhistory.llm.warc.writer import GZIP_WINDOW, MANIFEST
from dimhistory.llm.warc.zip_directory import (
    STORED,
    DamagedArchive,
    Member,
    inflate,
    read_member_chunks,
    list_members,
    read_range,
)
from dimhistory.llm.workers import distribute_library
from dimhistory.operators.skew import join_lookup
from dimhistory.runtime import get_shuffle_partitions, stored

_MEMBER_SCHEMA = "archive string, name string, method int, position long, stored_size long, size long, crc long"
_ENTRY_SCHEMA = (
    "archive string, member string, position long, length long,"
    " url string, timestamp string, mime string, digest string"
)
_RECORD_SCHEMA = (
    "archive string, position long, record_type string, record_id string, refers_to string,"
    " url string, headers map<string, string>, status int, http_headers map<string, string>,"
    " payload binary"
)
_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
_GZIP_MAGIC = b"\x1f\x8b"
_ENTRIES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 1 << 22
# Records starting in the same split of this size go to one task, and nearby reads are coalesced.
_MAX_READ_BYTES = 1 << 21
_MAX_GAP_BYTES = 1 << 14


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """List the URI of each ``archive`` under a directory, using its manifest if it has one."""
    folder = Folder(spark, path)
    if folder.exists(MANIFEST):
        manifest_df = spark.read.schema("name string").parquet(folder / MANIFEST)
        return manifest_df.select(
            F.concat(F.lit(f"{folder.uri}/"), "name").alias("archive")
        )
    files_df = spark.read.load(
        folder.path, "binaryFile", pathGlobFilter="*.wacz", recursiveFileLookup=True
    )
    return files_df.select(F.col("_metadata.file_path").alias("archive"))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read all indexed records from the archives under a directory; see ``read_records``."""
    return read_records(read_index(list_archives(spark, path)))


def read_members(archives_df: DataFrame) -> DataFrame:
    """List each ``archive``'s members: ``name``, ``method``, ``position``, sizes and ``crc``."""

    def read_member_batches(
        archive: str, file: pa.NativeFile, _: list[dict]
    ) -> Iterator[Sequence[tuple]]:
        return batched(
            ((archive, *member) for member in list_members(file)), _ENTRIES_PER_BATCH
        )

    return _map_archives(
        _repartition_by_archive(archives_df), read_member_batches, _MEMBER_SCHEMA
    )


def read_index(archives_df: DataFrame) -> DataFrame:
    """Read the archives' CDXJ index entries, with each record's byte range in the ZIP file.

    The columns are ``archive``, ``member``, ``position``, ``length``, ``url``, ``timestamp``,
    ``mime`` and ``digest``. Null archive URIs are skipped, and duplicates are read once. The job
    fails if an archive is corrupt, has no index or uses ZIP compression for its WARC members.
    """

    def read_entry_batches(
        archive: str, file: pa.NativeFile, _: list[dict]
    ) -> Iterator[Sequence[tuple]]:
        return batched(
            ((archive, *entry) for entry in _read_index_entries(file)),
            _ENTRIES_PER_BATCH,
        )

    return _map_archives(
        _repartition_by_archive(archives_df), read_entry_batches, _ENTRY_SCHEMA
    )


def read_records(index_df: DataFrame) -> DataFrame:
    """Read one record per row of ``index_df``, which may be any subset of ``read_index`` output.

    The columns are ``archive``, ``position``, ``record_type``, ``record_id``, ``refers_to``,
    ``url``, all WARC ``headers``, the HTTP ``status`` and ``http_headers``, and the ``payload``,
    which is empty for a revisit. Rows without a byte range are skipped. Other columns are ignored.
    """
    ranges_df = index_df.select("archive", "position", "length").dropna()
    # Set the partition count explicitly: these rows are small no matter how much data they address.
    num_partitions = get_shuffle_partitions(index_df.sparkSession)
    partitioned_df = ranges_df.repartition(
        num_partitions, "archive", F.expr(f"position div {_MAX_READ_BYTES}")
    )
    return _map_archives(
        partitioned_df.sortWithinPartitions("archive", "position"),
        _read_record_batches,
        _RECORD_SCHEMA,
    )


def resolve_revisits(records_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the record a revisit refers to, or null.

    The original may be in any archive in ``records_df``. The input is materialized once, so select
    only the required columns first. Skewed join keys (heavily revisited records) are spread across
    tasks.
    """
    records_df = stored(records_df)
    is_revisit = column("record_type").eqNullSafe("revisit")
    originals_df = (
        records_df.where(~is_revisit)
        .select(
            column("record_id").alias("refers_to"),
            pack_struct(columns).alias("original"),
        )
        .dropDuplicates(["refers_to"])
    )
    base_df = records_df.drop("original")
    revisits_df = join_lookup(
        base_df.where(is_revisit), originals_df, ["refers_to"], "left", ["record_id"]
    )
    return revisits_df.unionByName(base_df.where(~is_revisit), allowMissingColumns=True)


def _repartition_by_archive(archives_df: DataFrame) -> DataFrame:
    num_partitions = get_shuffle_partitions(archives_df.sparkSession)
    return (
        archives_df.select("archive")
        .dropna()
        .distinct()
        .repartition(num_partitions, "archive")
    )


def _map_archives(
    rows: DataFrame,
    read_func: Callable[[str, pa.NativeFile, list[dict]], Iterator[Sequence[tuple]]],
    schema: str,
) -> DataFrame:
    """Group consecutive rows by archive, open it, and call ``read_func`` to get output batches."""
    distribute_library(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, archive_rows in groupby(
                batch.to_pylist(), lambda row: row["archive"]
            ):
                with _open_archive(archive) as file:
                    for output_rows in read_func(archive, file, list(archive_rows)):
                        yield pa.record_batch(
                            list(zip(*output_rows, strict=True)), schema=arrow_schema
                        )

    return rows.mapInArrow(process_batches, schema)


@contextmanager
def _open_archive(archive: str) -> Iterator[pa.NativeFile]:
    file_system, path = FileSystem.from_uri(percent_encode(archive))
    with file_system.open_input_file(path) as file:
        try:
            yield file
        except (ValueError, KeyError, zlib.error) as error:
            raise DamagedArchive(f"{archive}: {error}") from error


def _read_index_entries(file: pa.NativeFile) -> Iterator[tuple]:
    members = list_members(file)
    members_by_name = {posixpath.basename(member.name): member for member in members}
    members_by_name |= {
        member.name.removeprefix("archive/"): member for member in members
    }
    indexes = [
        m
        for m in members
        if m.name.startswith("indexes/") and m.name.endswith(_INDEX_SUFFIXES)
    ]
    if not indexes:
        raise DamagedArchive("there is no CDXJ index")
    for line in (line for index in indexes for line in _read_index_lines(file, index)):
        if not line.strip() or line.startswith(b"!"):
            continue
        timestamp, fields = parse_index_line(line)
        member = members_by_name.get(fields["filename"].removeprefix("archive/"))
        offset = int(fields["offset"])
        length = int(fields["length"])
        if member is None or not 0 <= offset < offset + length <= member.size:
            raise DamagedArchive(f"the index points outside {fields['filename']}")
        if member.method != STORED:
            raise DamagedArchive(
                f"{member.name} is compressed in the ZIP file, so it has no ranges"
            )
        metadata = (
            fields.get("url"),
            timestamp,
            fields.get("mime"),
            fields.get("digest"),
        )
        yield member.name, member.position + offset, length, *metadata


def _read_index_lines(file: pa.NativeFile, index: Member) -> Iterator[bytes]:
    chunks = read_member_chunks(file, index)
    partial_line = b""
    for chunk in inflate(chunks, GZIP_WINDOW) if index.name.endswith(".gz") else chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _read_record_batches(
    archive: str, file: pa.NativeFile, rows: list[dict]
) -> Iterator[list[tuple]]:
    batch, batch_bytes = [], 0
    for group in _group_nearby_ranges(
        [(row["position"], row["position"] + row["length"]) for row in rows]
    ):
        group_start = group[0][0]
        buffer = read_range(
            file, group_start, max(end for _, end in group) - group_start
        )
        for start, end in group:
            content = buffer[start - group_start : end - group_start]
            if content.startswith(_GZIP_MAGIC):
                content = zlib.decompress(content, GZIP_WINDOW)
            if batch_bytes > _BYTES_PER_BATCH:
                yield batch
                batch, batch_bytes = [], 0
            batch.append((archive, start, *_parse_record_row(content)))
            batch_bytes += len(content)
    yield batch


def _group_nearby_ranges(
    ranges: list[tuple[int, int]],
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted byte ranges that are close enough to be fetched in a single read."""
    group = ranges[:1]
    for start, end in ranges[1:]:
        if start - group[-1][1] > _MAX_GAP_BYTES or end - group[0][0] > _MAX_READ_BYTES:
            yield group
            group = []
        group.append((start, end))
    yield group


def _parse_record_row(content: bytes) -> tuple:
    record = parse_record(content)
    header_values = map(
        record.headers.get, ("warc-type", "warc-record-id", "warc-refers-to")
    )
    url = record.headers.get("warc-target-uri")
    if url and url.startswith("<") and url.endswith(">"):
        url = url[1:-1]
    return *header_values, url, *record
