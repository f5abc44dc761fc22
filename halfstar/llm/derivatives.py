"""Derive metadata (WAT) and plain-text (WET) records from WARC response records.

Both record types reference the source response in ``WARC-Refers-To`` and copy its target URI and
date. The metadata record also references the text record in ``WARC-Concurrent-To``. Its JSON block
preserves all of the response's WARC and HTTP headers in order, including the digests. New record
IDs are name-based UUIDs, so task retries and reruns produce identical records.

Large pages are converted in parts rather than truncated. The text of a multi-part page is written
as a segmented record: a conversion record followed by continuation records. Each part has its own
metadata record.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    octet_length,
    substring,
    substring_index,
    when,
)

from halfstar.llm.markup import Page
from halfstar.llm.payloads import PART_BYTES, read_page
from halfstar.llm.texts import iter_text_slices
from halfstar.llm.warc import (
    Message,
    build_record,
    convert_to_warc,
    digest,
    digest_matches,
    parse_record,
    read_written_warc,
)
from halfstar.workers import to_record_batches, map_batches

_METADATA, _TEXT = "wat", "wet"
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"
_BLANK_LINE = "\r\n\r\n"
_SLICE_BYTES = 4 << 20

_DERIVED_SCHEMA = pa.schema([("kind", pa.string()), ("record", pa.binary())])
_HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "refers_to": "WARC-Refers-To",
    "concurrent_to": "WARC-Concurrent-To",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "block_digest": "WARC-Block-Digest",
    "source_payload_digest": "WARC-Refers-To-Payload-Digest",
    "truncated": "WARC-Truncated",
    "segment": "WARC-Segment-Number",
}


def derive_records(records: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Convert the responses in the binary column ``record`` to (``kind``, ``record``) rows.

    Every response produces a 'wat' record. HTML and plain-text responses also produce a 'wet'
    record, even if the text is empty. A body that decompresses to more than ``part_bytes`` is split
    into parts with both records for each, which bounds memory without dropping data. Other record
    types are skipped.

    A null or malformed record, or an undecodable body, produces a 'wat' record with a ``Problem``
    field. Digest mismatches and undecodable characters are also reported in the 'wat' record. The
    text of a truncated page is kept and flagged with ``WARC-Truncated``. The ``file``, ``offset``
    and ``problem`` columns from `read_warc` are propagated if all three are present; other columns
    are ignored. Duplicate rows produce duplicate records.
    """
    return map_batches(
        _select_raw_records(records, part_bytes),
        _derive_batches,
        _DERIVED_SCHEMA,
        part_bytes=part_bytes,
    )


def build_derivatives(
    records: DataFrame, folder: str, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Write the output of `derive_records` to ``folder`` as WAT and WET files.

    Return the written records, parsed by `parse_derived_records`.
    """
    convert_to_warc(
        _select_raw_records(records, part_bytes),
        partial(_derive_batches, part_bytes=part_bytes),
        folder,
    )
    return parse_derived_records(read_written_warc(records.sparkSession, folder))


def parse_derived_records(derived: DataFrame) -> DataFrame:
    """Parse derived records into one column per main header, plus the block as ``content``."""
    header_text = substring_index(col("record").cast("string"), _BLANK_LINE, 1)
    records = derived.select("record", header_text.alias("head"))
    block_offset = octet_length("head") + len(_BLANK_LINE)
    block = substring(
        "record", block_offset + 1, length("record") - block_offset - len(_BLANK_LINE)
    )

    def extract_header(header: str) -> Column:
        prefix = f"\r\n{header}: "
        remainder = substring_index("head", prefix, -1)
        return when(col("head").contains(prefix), substring_index(remainder, "\r\n", 1))

    header_cols = (
        extract_header(header).alias(name) for name, header in _HEADER_COLUMNS.items()
    )
    parsed = records.select(*header_cols, block.cast("string").alias("content"))
    return parsed.withColumn("segment", col("segment").try_cast("int"))


def _select_raw_records(records: DataFrame, part_bytes: int) -> DataFrame:
    if part_bytes < 4:
        raise ValueError(
            f"part_bytes must have room for a byte order mark: {part_bytes}"
        )
    provenance_fields = [
        ("file", "string"),
        ("offset", "bigint"),
        ("problem", "string"),
    ]
    has_provenance = set(provenance_fields) <= set(records.dtypes)
    columns = (
        name if has_provenance else lit(None).cast(dtype).alias(name)
        for name, dtype in provenance_fields
    )
    return records.select(coalesce(col("record").cast("binary"), lit(b"")), *columns)


def _derive_batches(
    batches: Iterable[pa.RecordBatch], part_bytes: int
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch[0], _SLICE_BYTES)
    )
    rows = chain.from_iterable(zip(*chunk.to_pydict().values()) for chunk in chunks)
    return to_record_batches(
        chain.from_iterable(_derive_from_record(*row, part_bytes) for row in rows),
        _DERIVED_SCHEMA,
    )


def _derive_from_record(
    data: bytes,
    file: str | None,
    offset: int | None,
    read_error: str | None,
    part_bytes: int,
) -> Iterator[tuple[str, bytes]]:
    envelope = (
        {} if file is None else {"Container": {"Filename": file, "Offset": offset}}
    )
    try:
        source = parse_record(data)
    except ValueError as error:
        source, metadata, parts = (
            Message.parse(data),
            {"Problem": read_error or str(error)},
            None,
        )
    else:
        if (source.get("WARC-Type") or "").lower() != "response":
            return
        metadata, parts = _inspect_response(source, part_bytes)
    envelope |= {"WARC-Headers": source.headers, **metadata}
    source_key = source.get("WARC-Record-ID") or f"{digest(data)} {file} {offset}"
    if parts is None:
        yield _METADATA, _build_metadata_record(source, source_key, envelope)
    else:
        yield from _convert_page_parts(source, source_key, envelope, parts)


def _inspect_response(
    source: Message, part_bytes: int
) -> tuple[dict, Iterator[Page] | None]:
    """Return a response's WAT metadata and its page parts (None if it has no readable page)."""
    metadata = {
        "Block-Digest-Valid": digest_matches(
            source.get("WARC-Block-Digest"), source.body
        )
    }
    if not source.body.startswith(b"HTTP/"):
        return metadata, None
    response = Message.parse(source.body)
    metadata |= {
        "HTTP-Status-Line": response.first_line,
        "HTTP-Headers": response.headers,
        "Payload-Length": len(response.body),
        "Payload-Digest-Valid": digest_matches(
            source.get("WARC-Payload-Digest"), response.body
        ),
    }
    try:
        first_part = next(parts := read_page(response, part_bytes), None)
    except ValueError as error:
        return metadata | {"Problem": str(error)}, None
    return metadata, first_part and chain([first_part], parts)


def _convert_page_parts(
    source: Message, source_key: str, envelope: dict, parts: Iterable[Page]
) -> Iterator[tuple[str, bytes]]:
    total_bytes = 0
    for segment_number, page in enumerate(parts, start=1):
        part_key = (
            source_key if segment_number == 1 else f"{source_key} {segment_number}"
        )
        text_id = _make_record_id(_TEXT, part_key)
        block = page.text.encode(errors="replace")
        n_replaced = page.text.count("\N{REPLACEMENT CHARACTER}")
        diagnostics = {"Problem": page.problem, "Replacement-Characters": n_replaced}
        metadata = {"Title": page.title, "Links": page.links} | {
            k: v for k, v in diagnostics.items() if v
        }
        yield _METADATA, _build_metadata_record(
            source, part_key, envelope | metadata, text_id
        )

        total_bytes += len(block)
        headers = _build_headers(
            source, "conversion", text_id, "text/plain; charset=utf-8", block
        )
        if segment_number > 1:
            headers["WARC-Type"], headers["Content-Type"] = "continuation", None
            headers["WARC-Segment-Origin-ID"] = _make_record_id(_TEXT, source_key)
            headers["WARC-Segment-Total-Length"] = total_bytes if page.is_last else None
        if segment_number > 1 or not page.is_last:
            headers["WARC-Segment-Number"] = segment_number
        if page.is_last:
            truncation_reason = page.problem and "unspecified"
            headers["WARC-Truncated"] = (
                source.get("WARC-Truncated") or truncation_reason
            )
        yield _TEXT, build_record(headers, block)


def _build_metadata_record(
    source: Message, source_key: str, envelope: dict, text_id: str | None = None
) -> bytes:
    block = json.dumps(envelope, separators=(",", ":")).encode()
    headers = _build_headers(
        source,
        "metadata",
        _make_record_id(_METADATA, source_key),
        "application/json",
        block,
    )
    return build_record({**headers, "WARC-Concurrent-To": text_id}, block)


def _build_headers(
    source: Message, record_type: str, record_id: str, content_type: str, block: bytes
) -> dict:
    return {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": source.get("WARC-Date") or _UNKNOWN_DATE,
        "WARC-Target-URI": source.get("WARC-Target-URI"),
        "WARC-Refers-To": source.get("WARC-Record-ID"),
        # Extension field that lets text records be matched by payload without the metadata files.
        "WARC-Refers-To-Payload-Digest": source.get("WARC-Payload-Digest"),
        "WARC-Block-Digest": digest(block),
        "Content-Type": content_type,
    }


def _make_record_id(kind: str, source_key: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_key}#{kind}')}>"
