"""Write pages to WACZ files with payload deduplication.

Each task streams its partition into size-limited archives. File names are unique per task attempt
and Spark commits the directory's manifest, so orphaned files from a lost executor are never read.
"""

from __future__ import annotations

import hashlib
import json
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimhistory.files import Folder
from dimhistory.functions.columns import column
from dimhistory.llm.documents import text_or_empty
from dimhistory.llm.texts import iter_block_slices
from dimhistory.llm.warc.records import format_record, format_index_line, percent_encode
from dimhistory.llm.workers import distribute_library
from dimhistory.operators.skew import join_lookup
from dimhistory.runtime import stored, materialize_with_weight

MANIFEST = "manifest"
PAGE_ID_HEADER = "WARC-Page-ID"
GZIP_WINDOW = 16 + zlib.MAX_WBITS

_WARC_FILENAME = "data.warc.gz"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_COMPRESSION_LEVEL = 3
_WRITE_BUFFER_SIZE = 1 << 20


def write_archives(
    pages: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    max_records: int = 100_000,
    max_bytes: int = 1 << 30,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write one WARC record per row to a directory with no existing archives.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest ID becomes a response record, and the others become revisit records that refer to it.
    Ties are broken by the smallest URL, and null IDs sort last. Duplicate rows produce identical
    records.

    Null HTML becomes an empty payload, and a null URL becomes ``urn:page:<id>``. Non-null IDs are
    stored in the ``WARC-Page-ID`` header. Other columns are ignored, and empty input produces an
    empty manifest.

    Args:
        captured_at: Capture timestamp for all records. Defaults to the current time.
        max_records: Maximum records per archive, which bounds the size of the in-memory index.
        max_bytes: Compressed record bytes at which to roll over to a new archive.
    """
    spark = pages.sparkSession
    distribute_library(spark)
    page_id = column(id_column)
    payload = text_or_empty(html_column).cast("binary")
    fallback_url = F.concat_ws(":", F.lit("urn:page"), page_id.cast("string"))
    df = pages.select(
        page_id.alias("page_id"),
        F.coalesce(F.nullif(text_or_empty(url_column), F.lit("")), fallback_url).alias(
            "url"
        ),
        F.sha2(payload, 256).alias("digest"),
        payload.alias("payload"),
    )
    eligible = stored(
        df.where(F.length("payload") >= min_revisit_bytes).drop("payload")
    )
    canonical = F.min(
        F.struct(column("page_id").isNull().alias("last"), "page_id", "url")
    )
    duplicates = (
        eligible.groupBy("digest")
        .agg(F.when(F.count("*") > 1, canonical).alias("first"))
        .dropna()
    )
    duplicates, weight = materialize_with_weight(duplicates, stored)
    df = join_lookup(
        df, duplicates, ["digest"], "left", ["page_id"], like=eligible, weight=weight
    )

    record_id = _record_id(column("page_id"), column("url"))
    canonical_id = _record_id(column("first", "page_id"), column("first", "url"))
    records = df.select(
        column("page_id").cast("string").alias("page_id"),
        F.make_valid_utf8("url").alias("url"),
        "digest",
        record_id.alias("record_id"),
        F.when(column("first").isNotNull(), F.nullif(canonical_id, record_id)).alias(
            "refers_to"
        ),
        F.make_valid_utf8("first.url").alias("refers_to_url"),
        "payload",
    )
    folder = Folder(spark, path)
    folder.make()
    timestamp = (captured_at or datetime.now(UTC)).astimezone(UTC)
    writer = _ArchiveWriter(
        folder.uri, f"{timestamp:%Y-%m-%dT%H:%M:%SZ}", max_records, max_bytes
    )
    records.mapInArrow(writer.pack, "name string, records long").write.parquet(
        folder / MANIFEST
    )


def _record_id(page_id: Column, url: Column) -> Column:
    """Build a deterministic, name-based UUID so a revisit can derive its response record's ID."""
    name_hash = F.md5(F.concat_ws(" ", "digest", page_id.cast("string"), url))
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


@dataclass(frozen=True)
class _ArchiveWriter:
    folder: str
    date: str
    max_records: int
    max_bytes: int

    def pack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write a partition's pages and yield each archive's ``name`` and ``records`` count."""
        file_system, folder = FileSystem.from_uri(self.folder)
        blocks = (
            batch[span]
            for batch in batches
            for span in iter_block_slices(batch["payload"])
        )
        pages = (page for block in blocks for page in block.to_pylist())
        for first_page in pages:
            name = f"pages-{uuid.uuid4().hex}.wacz"
            file = file_system.open_output_stream(
                f"{folder}/{name}", buffer_size=_WRITE_BUFFER_SIZE
            )
            with file, zipfile.ZipFile(file, "w") as archive:
                record_count = self._fill(archive, chain([first_page], pages))
            yield pa.record_batch({"name": [name], "records": [record_count]})

    def _fill(self, archive: zipfile.ZipFile, pages: Iterator[dict]) -> int:
        index_lines: list[bytes] = []
        page_lines = [
            _format_json_line(
                {"format": "json-pages-1.0", "id": "pages", "title": "All Pages"}
            )
        ]
        timestamp = "".join(filter(str.isdigit, self.date))

        def iter_records() -> Iterator[bytes]:
            offset = 0
            for page in pages:
                url = percent_encode(page["url"])
                record = zlib.compress(
                    self._record(page, url), _COMPRESSION_LEVEL, GZIP_WINDOW
                )
                fields = {
                    "mime": "warc/revisit" if page["refers_to"] else "text/html",
                    "status": "200",
                    "digest": f"sha256:{page['digest']}",
                    "filename": _WARC_FILENAME,
                    "offset": offset,
                    "length": len(record),
                }
                index_lines.append(format_index_line(url, timestamp, fields))
                page_lines.append(_format_json_line({"url": url, "ts": self.date}))
                yield record
                offset += len(record)
                if len(index_lines) >= self.max_records or offset >= self.max_bytes:
                    return

        resources = [
            _write_member(
                archive, f"archive/{_WARC_FILENAME}", iter_records(), zipfile.ZIP_STORED
            )
        ]
        resources.append(
            _write_member(archive, "indexes/index.cdxj", sorted(index_lines))
        )
        resources.append(_write_member(archive, "pages/pages.jsonl", page_lines))
        package = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        _write_member(archive, "datapackage.json", [_format_json_line(package)])
        return len(index_lines)

    def _record(self, page: dict, url: str) -> bytes:
        headers = {
            "WARC-Type": "response",
            "WARC-Record-ID": page["record_id"],
            "WARC-Date": self.date,
            "WARC-Target-URI": url,
            "WARC-Payload-Digest": f"sha256:{page['digest']}",
            PAGE_ID_HEADER: page["page_id"] and percent_encode(page["page_id"]),
            "Content-Type": "application/http; msgtype=response",
        }
        http_head = _HTTP_HEAD % len(page["payload"])
        if not page["refers_to"]:
            return format_record(headers, http_head + page["payload"])
        revisit_headers = {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": page["refers_to"],
            "WARC-Refers-To-Target-URI": percent_encode(page["refers_to_url"]),
            "WARC-Refers-To-Date": self.date,
        }
        return format_record(headers | revisit_headers, http_head)


def _write_member(
    archive: zipfile.ZipFile,
    name: str,
    chunks: Iterable[bytes],
    method: int = zipfile.ZIP_DEFLATED,
) -> dict:
    """Stream a member into the archive and return its ``datapackage.json`` resource entry."""
    entry = zipfile.ZipInfo(name)
    entry.compress_type = method
    digest = hashlib.sha256()
    with archive.open(entry, "w", force_zip64=True) as member:
        for chunk in chunks:
            member.write(chunk)
            digest.update(chunk)
    metadata = {"hash": f"sha256:{digest.hexdigest()}", "bytes": entry.file_size}
    return {"name": name.rpartition("/")[2], "path": name, **metadata}


def _format_json_line(fields: dict) -> bytes:
    return json.dumps(fields).encode() + b"\n"
