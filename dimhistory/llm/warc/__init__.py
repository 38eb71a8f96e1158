"""Write ZIP-packaged web archives (WACZ) and read them without extraction."""

from dimhistory.llm.warc.reader import (
    list_archives,
    read_archives,
    read_index,
    read_members,
    read_records,
    resolve_revisits,
)
from dimhistory.llm.warc.writer import write_archives
from dimhistory.llm.warc.zip_directory import DamagedArchive

__all__ = [
    "DamagedArchive",
    "list_archives",
    "read_archives",
    "read_index",
    "read_members",
    "read_records",
    "resolve_revisits",
    "write_archives",
]
