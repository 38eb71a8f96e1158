"""Read the central directory and members of a ZIP or ZIP64 file using only range reads."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

# The signature and layout of each record in the ZIP specification, with unused fields as padding.
_EOCD = b"PK\x05\x06", struct.Struct("<4s8xIIH")
_ZIP64_EOCD_LOCATOR = b"PK\x06\x07", struct.Struct("<4s4xQ4x")
_ZIP64_EOCD = b"PK\x06\x06", struct.Struct("<4s36xQQ")
_DIRECTORY_ENTRY = b"PK\x01\x02", struct.Struct("<4s4xHH4xIIIHHH8xI")
_LOCAL_HEADER = b"PK\x03\x04", struct.Struct("<4s22xHH")
_ZIP64_EXTRA_FIELD_ID = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_MAX_COMMENT_LENGTH = 0xFFFF
_ENCRYPTED, _UTF8_NAME = 1, 1 << 11

_CHUNK_SIZE = 1 << 20


class DamagedArchive(ValueError):
    """Raised when an archive is truncated, corrupt, or not laid out for range reads."""


class Member(NamedTuple):
    """A file in an archive. ``position`` is the byte offset of its stored data."""

    name: str
    method: int
    position: int
    stored_size: int
    size: int
    crc: int


def read_range(file: pa.NativeFile, position: int, length: int) -> bytes:
    """Read exactly ``length`` bytes starting at ``position``."""
    if not 0 <= position <= position + length <= file.size():
        raise DamagedArchive(f"the file has no {length} bytes at {position}")
    return file.read_at(length, position)


def list_members(file: pa.NativeFile) -> list[Member]:
    """List the files in an archive."""
    directory = read_range(file, *_find_central_directory(file))
    offset = 0
    members = []
    while offset < len(directory):
        flags, method, crc, stored_size, size, *lengths, header_offset = _unpack(
            _DIRECTORY_ENTRY, directory, offset
        )
        name_offset = offset + _DIRECTORY_ENTRY[1].size
        extra_offset = name_offset + lengths[0]
        offset = name_offset + sum(lengths)
        name = directory[name_offset:extra_offset].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise DamagedArchive(f"{name} is encrypted")
        extra = directory[extra_offset : extra_offset + lengths[1]]
        size, stored_size, header_offset = _resolve_zip64_values(
            [size, stored_size, header_offset], extra
        )
        # The local header has its own extra fields, so it must be read to find the data offset.
        header_size = _LOCAL_HEADER[1].size
        header_size += sum(
            _unpack(_LOCAL_HEADER, read_range(file, header_offset, header_size))
        )
        members.append(
            Member(name, method, header_offset + header_size, stored_size, size, crc)
        )
    return members


def read_member_chunks(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Yield a member's content in size-limited chunks, verifying its CRC after the last one."""
    if member.method not in (STORED, DEFLATED):
        raise DamagedArchive(
            f"{member.name} has the unknown compression method {member.method}"
        )
    end = member.position + member.stored_size
    chunks = (
        read_range(file, offset, min(_CHUNK_SIZE, end - offset))
        for offset in range(member.position, end, _CHUNK_SIZE)
    )
    crc = 0
    for chunk in (
        chunks if member.method == STORED else inflate(chunks, -zlib.MAX_WBITS)
    ):
        crc = zlib.crc32(chunk, crc)
        yield chunk
    if crc != member.crc:
        raise DamagedArchive(f"{member.name} fails its checksum")


def inflate(chunks: Iterator[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress concatenated streams, yielding size-limited chunks."""
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
            yield decompressor.decompress(chunk, _CHUNK_SIZE)
            chunk = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    yield decompressor.flush()


def _find_central_directory(file: pa.NativeFile) -> tuple[int, int]:
    signature, layout = _EOCD
    tail_size = min(
        file.size(), _ZIP64_EOCD_LOCATOR[1].size + layout.size + _MAX_COMMENT_LENGTH
    )
    tail = read_range(file, file.size() - tail_size, tail_size)
    # The comment may also contain the signature; the real EOCD record's comment ends at EOF.
    offset = len(tail) - layout.size + 1
    while (
        offset > 0
        and (offset := tail.rfind(signature, 0, offset + len(signature) - 1)) >= 0
    ):
        size, position, comment_length = _unpack(_EOCD, tail, offset)
        if offset + layout.size + comment_length != len(tail):
            continue
        locator_offset = offset - _ZIP64_EOCD_LOCATOR[1].size
        if locator_offset >= 0 and tail.startswith(
            _ZIP64_EOCD_LOCATOR[0], locator_offset
        ):
            (eocd64_offset,) = _unpack(_ZIP64_EOCD_LOCATOR, tail, locator_offset)
            size, position = _unpack(
                _ZIP64_EOCD, read_range(file, eocd64_offset, _ZIP64_EOCD[1].size)
            )
        return position, size
    raise DamagedArchive("the end of the central directory is missing")


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels, in order, with values from the ZIP64 extra field."""
    offset = 0
    num_sentinels = values.count(_ZIP64_SENTINEL)
    while num_sentinels and offset + 4 <= len(extra):
        field_id, length = struct.unpack_from("<HH", extra, offset)
        if (
            field_id == _ZIP64_EXTRA_FIELD_ID
            and 8 * num_sentinels <= length <= len(extra) - offset - 4
        ):
            zip64_values = iter(
                struct.unpack_from(f"<{num_sentinels}Q", extra, offset + 4)
            )
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        offset += 4 + length
    if num_sentinels:
        raise DamagedArchive("a ZIP64 extra field is missing")
    return values


def _unpack(
    record: tuple[bytes, struct.Struct], content: bytes, offset: int = 0
) -> tuple[int, ...]:
    signature, layout = record
    if len(content) < offset + layout.size or not content.startswith(signature, offset):
        raise DamagedArchive(f"a ZIP record {signature!r} is not where it should be")
    return layout.unpack_from(content, offset)[1:]
