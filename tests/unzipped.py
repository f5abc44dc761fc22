"""Extract the ZIP archives in a data directory in memory to build expected test results."""

from __future__ import annotations

import io
import zipfile
import zlib

import pyarrow as pa

from tests.support import run_sql

_LINE_SCHEMA = pa.schema(
    {"line_id": pa.int64(), "file_name": pa.string(), "line_text": pa.string()}
)


def read_archives(data_dir: str) -> list[dict]:
    return run_sql(
        "SELECT * FROM rating_archives ORDER BY archive_id", data_dir
    ).to_pylist()


def extract_member_lines(zip_bytes: bytes | None) -> dict[str, list[bytes]] | None:
    """Return ratings.dat and movies.dat lines by file name, or None for an unreadable archive."""
    lines_by_member = {}
    try:
        archive = zipfile.ZipFile(io.BytesIO(zip_bytes or b""))
        for entry in archive.infolist():
            name = entry.filename.split("/")[-1]
            if name in ("ratings.dat", "movies.dat"):
                lines_by_member.setdefault(name, []).extend(
                    archive.read(entry).splitlines()
                )
    except (zipfile.BadZipFile, zlib.error):
        return None
    return lines_by_member


def build_lines_table(data_dir: str, member: str) -> pa.Table:
    """Build a table of a member's lines from all readable archives, numbered in archive order."""
    lines = [
        line.decode(errors="replace")
        for archive in read_archives(data_dir)
        for line in (extract_member_lines(archive["zip_bytes"]) or {}).get(member, [])
    ]
    return pa.table(
        [list(range(len(lines))), [member] * len(lines), lines], schema=_LINE_SCHEMA
    )
