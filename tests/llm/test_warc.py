import gzip
import hashlib
import io
import json
import zipfile
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from dimhistory.llm import warc
from dimhistory.llm.warc import writer
from dimhistory.llm.warc.records import parse_record
from dimhistory.llm.warc.zip_directory import read_member_chunks, list_members
from dimhistory.runtime import create_small_dataframe
from tests.llm.support import LONG_TEXT, with_conflicting_columns
from tests.support import bag

PAGE_SCHEMA = "page_id long, url string, html string"
LARGE_PAYLOAD = "é" * 50
PAYLOAD_WITH_ARCHIVE_MARKERS = (
    "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\nPK\x05\x06\x00"
)


def make_zip_archive(
    files: dict[str, tuple[bytes, int]], comment: bytes = b""
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = comment
        for name, (data, compression) in files.items():
            archive.writestr(name, data, compression)
    return buffer.getvalue()


def make_third_party_archive(compression: int = zipfile.ZIP_STORED) -> bytes:
    """Build a third-party-style WACZ with two WARC 1.0 members and a block-gzipped index."""
    files = {}
    index = [gzip.compress(b'!meta 0 {"format": "cdxj-gzip-1.0"}\n')]
    for name, encode_record in (
        ("plain.warc", bytes),
        ("packed.warc.gz", gzip.compress),
    ):
        content = b""
        for i in range(3):
            url = f"http://example.org/{name}/{i}"
            block = b"HTTP/1.1 404 Gone\r\nTransfer-Encoding: chunked\r\n\r\n"
            block += b"2\r\nab\r\n1\r\nc\r\n0\r\n\r\n"
            header = f"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI: <{url}>\r\n"
            header += f"Content-Type: application/http\r\nContent-Length: {len(block)}\r\n\r\n"
            record = encode_record(header.encode() + block + b"\r\n\r\n")
            location = {
                "filename": name,
                "offset": str(len(content)),
                "length": str(len(record)),
            }
            index.append(
                gzip.compress(
                    f"key 2024 {json.dumps({'url': url, **location})}\n".encode()
                )
            )
            content += record
        files[f"archive/{name}"] = content, compression
    return make_zip_archive(
        files | {"indexes/index.cdx.gz": (b"".join(index), zipfile.ZIP_STORED)}
    )


@pytest.mark.parametrize("zip64", [False, True])
def test_locates_members_from_central_directory(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    files = {
        "empty": (b"", zipfile.ZIP_STORED),
        "stored/é": (PAYLOAD_WITH_ARCHIVE_MARKERS.encode() * 9, zipfile.ZIP_STORED),
        "deflated": (LONG_TEXT.encode(), zipfile.ZIP_DEFLATED),
        "tiny": (b"x", zipfile.ZIP_STORED),
    }
    content = make_zip_archive(files, comment=b"PK\x05\x06" + bytes(30))
    if zip64:
        eocd_offset = content.index(b"PK\x05\x06", content.rindex(b"PK\x06\x07"))
        content = (
            content[: eocd_offset + 8] + b"\xff" * 12 + content[eocd_offset + 20 :]
        )
    file = pa.BufferReader(content)
    actual = {
        member.name: (b"".join(read_member_chunks(file, member)), member.method)
        for member in list_members(file)
    }
    assert actual == files
    assert list_members(pa.BufferReader(make_zip_archive({}))) == []


def test_corrupt_input_raises_damaged_archive():
    # The archives are intentionally corrupted.
    content = make_zip_archive({"a": (b"payload", zipfile.ZIP_STORED)})
    for corrupted in (
        b"",
        content[:-1],
        content[5:],
        content.replace(b"PK\x01\x02", b"PK??"),
    ):
        with pytest.raises(warc.DamagedArchive):
            list_members(pa.BufferReader(corrupted))
    file = pa.BufferReader(content.replace(b"payload", b"pay1oad"))
    with pytest.raises(warc.DamagedArchive, match="checksum"):
        list(read_member_chunks(file, list_members(file)[0]))
    with pytest.raises(warc.DamagedArchive):
        parse_record(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort")


def test_reads_third_party_archives_by_byte_range(spark, tmp_path):
    (tmp_path / "a crawl").mkdir()
    # Corrupt the first record to verify that reading the others does not touch it.
    content = make_third_party_archive().replace(b"WARC/1.0", b"????????", 1)
    (tmp_path / "a crawl" / "é.wacz").write_bytes(content)
    archives_df = warc.list_archives(spark, str(tmp_path))
    assert warc.read_members(archives_df).count() == 3
    index_df = warc.read_index(archives_df.union(archives_df))
    records = warc.read_records(
        index_df.where("url NOT LIKE '%plain.warc/0'")
    ).collect()
    assert (
        len({row.url for row in records if row.url.startswith("http")})
        == len(records)
        == 5
    )
    assert {(row.record_type, row.status, row.payload) for row in records} == {
        ("response", 404, b"abc")
    }
    with pytest.raises(PythonException, match="wacz: an index entry"):
        warc.read_records(index_df).collect()


def test_rejects_range_reads_on_deflated_members(spark, tmp_path):
    (tmp_path / "a.wacz").write_bytes(make_third_party_archive(zipfile.ZIP_DEFLATED))
    with pytest.raises(PythonException, match="has no ranges"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_edge_case_pages_round_trip(spark, tmp_path, either_join):
    responses = [
        (1, "http://example.org/a b\r\nWARC-Type: revisit", LARGE_PAYLOAD),
        (2, None, None),
        (3, "", ""),
        (4, "http://[broken", LARGE_PAYLOAD[:-1] + "e"),
        (5, "http://[broken", LARGE_PAYLOAD[:-1] + "e"),
        (6, "http://example.org/long", LONG_TEXT),
        (7, "http://example.org/ü", PAYLOAD_WITH_ARCHIVE_MARKERS * 3),
        (7, "http://example.org/ü", PAYLOAD_WITH_ARCHIVE_MARKERS * 3),
        (None, None, "no id"),
    ]
    revisits = [
        (page_id, "http://example.org/copy", LARGE_PAYLOAD)
        for page_id in [None, *range(10, 70)]
    ]
    pages_df = with_conflicting_columns(
        create_small_dataframe(spark, responses + revisits, PAGE_SCHEMA).repartition(3)
    )
    output_dir = str(tmp_path / "my pages")
    warc.write_archives(pages_df, output_dir, max_records=10)
    assert warc.list_archives(spark, output_dir).count() > 6

    records_df = warc.read_archives(spark, output_dir).selectExpr(
        "*", "bigint(headers['warc-page-id']) AS id"
    )
    resolved_df = warc.resolve_revisits(records_df, ["id", "payload"])
    actual_df = resolved_df.select(
        "id", "record_type", "payload", "original.id", "original.payload"
    )
    expected = [
        (page_id, "response", (html or "").encode(), None, None)
        for page_id, _, html in responses
    ]
    expected += [
        (page_id, "revisit", b"", 1, LARGE_PAYLOAD.encode()) for page_id, *_ in revisits
    ]
    assert bag(actual_df) == bag(expected)
    urls = dict(resolved_df.where("id < 3").select("id", "url").collect())
    assert urls == {
        1: "http://example.org/a%20b%0D%0AWARC-Type:%20revisit",
        2: "urn:page:2",
    }


def test_archives_are_readable_by_standard_tools_and_orphan_files_are_ignored(
    spark, tmp_path
):
    rows = [
        (1, "https://www.example.org/b?x=1", "<p>b"),
        (2, "https://example.com", "<p>a"),
    ]
    captured_at = datetime(2024, 1, 2, 3, 4, 5, tzinfo=UTC)
    warc.write_archives(
        create_small_dataframe(spark, rows, PAGE_SCHEMA).coalesce(1),
        str(tmp_path),
        captured_at=captured_at,
    )
    (path,) = tmp_path.glob("*.wacz")
    with zipfile.ZipFile(path) as archive:
        for resource in json.loads(archive.read("datapackage.json"))["resources"]:
            content = archive.read(resource["path"])
            assert resource["hash"] == f"sha256:{hashlib.sha256(content).hexdigest()}"
            assert resource["bytes"] == len(content)
        assert (
            gzip.decompress(archive.read("archive/data.warc.gz")).count(b"WARC/1.1\r\n")
            == 2
        )
        index_keys = [
            line.split()[:2]
            for line in archive.read("indexes/index.cdxj").decode().splitlines()
        ]
    assert index_keys == [
        ["com,example)/", "20240102030405"],
        ["org,example)/b?x=1", "20240102030405"],
    ]

    (tmp_path / "left-by-a-lost-executor.wacz").write_bytes(path.read_bytes()[:99])
    assert warc.read_archives(spark, str(tmp_path)).count() == 2


def test_task_retry_after_write_does_not_duplicate_records(
    spark, tmp_path, monkeypatch
):
    class FailOnceWriter(writer._ArchiveWriter):
        def pack(self, batches):
            yield from super().pack(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError

    flaky_writer = FailOnceWriter(
        tmp_path.as_uri(), "2024-01-01T00:00:00Z", 10, 1 << 20
    )
    dataframe_cls = type(spark.range(0))
    with monkeypatch.context() as patches:
        original = dataframe_cls.mapInArrow
        patches.setattr(
            dataframe_cls,
            "mapInArrow",
            lambda df, _, schema: original(df, flaky_writer.pack, schema),
        )
        pages_df = spark.range(20, numPartitions=2).selectExpr(
            "id page_id", "'' url", "'<p>' html"
        )
        warc.write_archives(pages_df, str(tmp_path))
    assert len(list(tmp_path.glob("*.wacz"))) == 4
    assert warc.read_archives(spark, str(tmp_path)).count() == 20


def test_empty_input_produces_no_archives(spark, tmp_path):
    warc.write_archives(create_small_dataframe(spark, [], PAGE_SCHEMA), str(tmp_path))
    assert warc.resolve_revisits(
        warc.read_archives(spark, str(tmp_path)), ["url"]
    ).isEmpty()
