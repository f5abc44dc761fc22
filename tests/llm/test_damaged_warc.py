"""Tests for reading corrupt WARC files. All records and corruption are synthetic."""

import gzip
import io
import random
from itertools import accumulate

import pytest

from halfstar.llm import warc
from tests.llm.support import make_random_text
from tests.support import tuples


def record(record_id, block=None):
    headers = {"WARC-Type": "resource", "WARC-Record-ID": f"<urn:test:{record_id}>"}
    return warc.build_record(headers, block or make_random_text(record_id, 40).encode())


RECORDS = [record(record_id) for record_id in range(100)]
GZIP_MEMBERS = [gzip.compress(data) for data in RECORDS]


def scan(chunks, *scan_args):
    return [
        row[:2] for row in warc.scan_records(io.BytesIO(b"".join(chunks)), *scan_args)
    ]


def with_offsets(chunks, records):
    return list(zip(accumulate(map(len, chunks), initial=0), records))


def replace_item(items, index, item):
    return [*items[:index], item, *items[index + 1 :]]


def flip_byte(data, offset):
    return data[:offset] + bytes([data[offset] ^ 0xFF]) + data[offset + 1 :]


@pytest.mark.parametrize("index", [0, 1, 99])
def test_corrupt_gzip_member_does_not_affect_other_records(index):
    # Skip gzip header bytes 4-9 (MTIME, XFL and OS), which are not validated.
    for offset in {*range(len(GZIP_MEMBERS[index]))} - {*range(4, 10)}:
        members = replace_item(
            GZIP_MEMBERS, index, flip_byte(GZIP_MEMBERS[index], offset)
        )
        assert scan(members) == with_offsets(
            members, replace_item(RECORDS, index, None)
        )


@pytest.mark.parametrize("level", [None, 0, 9])
def test_scan_recovers_after_truncated_record(level):
    intact_chunks = (
        RECORDS if level is None else [gzip.compress(data, level) for data in RECORDS]
    )
    for size in range(1, len(intact_chunks[1]) - 4):
        chunks = replace_item(intact_chunks, 1, intact_chunks[1][:size])
        assert scan(chunks) == with_offsets(chunks, replace_item(RECORDS, 1, None))


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
@pytest.mark.parametrize(
    "length", [b"x", b"3", b"1000", b"10000000", b"9" * 5000], ids=len
)
def test_invalid_content_length_does_not_affect_other_records(pack, length):
    invalid_record = b"WARC/1.0\r\nContent-Length: %b\r\n\r\nsome text\r\n\r\n" % length
    chunks = [*map(pack, replace_item(RECORDS, 5, invalid_record))]
    assert scan(chunks) == with_offsets(chunks, replace_item(RECORDS, 5, None))


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_scan_reads_large_and_nested_records_and_reports_oversized_records(pack):
    large_record = record("large", random.Random(1).randbytes(3 << 20))
    records = [record("nest", RECORDS[0] + GZIP_MEMBERS[1]), large_record, RECORDS[2]]
    chunks = [*map(pack, records)]
    assert scan(chunks) == with_offsets(chunks, records)
    assert scan(chunks, 1 << 20) == with_offsets(chunks, replace_item(records, 1, None))


def test_large_gzip_member_is_rejected_on_trailer_checksum_mismatch():
    large_member = gzip.compress(record("large", random.Random(1).randbytes(3 << 20)))
    chunks = [GZIP_MEMBERS[0], flip_byte(large_member, 2 << 20), GZIP_MEMBERS[2]]
    assert scan(chunks) == with_offsets(chunks, [RECORDS[0], None, RECORDS[2]])


def test_scan_handles_gzip_members_not_aligned_with_records():
    content = b"".join(RECORDS)
    members = [
        gzip.compress(content[offset : offset + 1000])
        for offset in range(0, len(content), 1000)
    ]
    assert [data for _, data in scan(members)] == RECORDS
    *recovered, truncated = (data for _, data in scan([gzip.compress(content)[:-2000]]))
    assert (
        truncated is None
        and len(recovered) > 80
        and recovered == RECORDS[: len(recovered)]
    )
    assert scan([]) == scan([b"\r\n"]) == []


def test_corruption_is_reported_with_file_and_offset(spark, tmp_path):
    members = replace_item(GZIP_MEMBERS, 1, flip_byte(GZIP_MEMBERS[1], 60))
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    (tmp_path / "b.warc").write_bytes(RECORDS[0] + b"stray" + RECORDS[1])
    records_df = warc.read_warc(spark, str(tmp_path))

    corrupt_df = records_df.where("problem IS NOT NULL").select(
        "file", "offset", "record"
    )
    expected_locations = [
        ("a.warc.gz", len(GZIP_MEMBERS[0])),
        ("b.warc", len(RECORDS[0])),
    ]
    assert tuples(corrupt_df) == [(*location, None) for location in expected_locations]
    assert records_df.where("record IS NOT NULL").count() == 99 + 2
