"""Decode HTTP responses into pages, in bounded-size parts regardless of decompressed body size."""

from __future__ import annotations

import codecs
import io
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
import zstandard

from halfstar.llm.markup import CHARSET, Page, HtmlScanner
from halfstar.llm.warc import Message

PART_BYTES = 1 << 24

_HTML_TYPES = ("text/html", "application/xhtml+xml")
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF32_LE: "utf-32",
    codecs.BOM_UTF32_BE: "utf-32",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# Charset labels that are interpreted differently on the web than in Python.
_CHARSET_OVERRIDES = {
    "iso8859-1": "cp1252",
    "utf-16": "utf-16-le",
    "utf-32": "utf-32-le",
}
_PRESCAN_BYTES = 1 << 10
# Compressed bytes per step, sized to cap the decompressed output at about 8 MiB.
_DEFLATE_STEP, _ZSTD_STEP = 1 << 13, 1 << 8
_BROTLI_STEP = 1 << 12
_DECODE_ERRORS = (ValueError, OSError, zlib.error, zstandard.ZstdError)


class _Part(NamedTuple):
    content: bytes
    is_last: bool
    problem: str | None = None


def read_page(response: Message, part_bytes: int = PART_BYTES) -> Iterator[Page]:
    """Yield one `Page` per ``part_bytes`` of decoded body from an HTML or plain-text response.

    Other content types yield nothing. Supports chunked, gzip, deflate, Brotli and Zstandard
    encodings in any order. A truncated body yields the text decoded so far and reports the error
    in its last part. Raises ValueError if none of the body can be decoded.
    """
    content_type = response.get("Content-Type") or _HTML_TYPES[0]
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in (*_HTML_TYPES, "text/plain"):
        return
    parts = _parts(response, part_bytes)
    first = next(parts)
    if first.problem and not first.content:
        raise ValueError(first.problem)

    bom_charsets = (
        name for bom, name in _BYTE_ORDER_MARKS.items() if first.content.startswith(bom)
    )
    header_match = CHARSET.search(content_type)
    charset = next(bom_charsets, None) or _lookup_codec(
        header_match and header_match[1]
    )
    if charset is None and media_type in _HTML_TYPES:
        charset = _find_declared_charset(
            [first] if first.is_last else _parts(response, part_bytes)
        )
    decoder = codecs.getincrementaldecoder(charset or "utf-8")("replace")
    scanner = HtmlScanner()
    for content, is_last, error_message in chain([first], parts):
        text = decoder.decode(content, is_last)
        page = scanner.feed(text, is_last) if media_type in _HTML_TYPES else Page(text)
        yield page._replace(problem=error_message or page.problem, is_last=is_last)


def _lookup_codec(label: str | None) -> str | None:
    """Return the Python codec name for a charset, or None if it is not a known text encoding."""
    try:
        b"\xff".decode(label or "?", "replace")
    except (LookupError, UnicodeError):
        return None
    name = codecs.lookup(label).name
    return _CHARSET_OVERRIDES.get(name, name)


def _find_declared_charset(parts: Iterable[_Part]) -> str | None:
    """Return the charset declared anywhere in the page, provided it is ASCII-compatible."""
    scanner = HtmlScanner()
    for part in parts:
        for pos in range(0, len(part.content), _PRESCAN_BYTES):
            scanner.feed(
                part.content[pos : pos + _PRESCAN_BYTES].decode("latin-1"),
                is_last=False,
            )
            if scanner.charset:
                name = _lookup_codec(scanner.charset)
                return (
                    name
                    if name and b"<meta>".decode(name, "replace") == "<meta>"
                    else None
                )
    return None


def _parts(response: Message, part_bytes: int) -> Iterator[_Part]:
    buffer, error_message = bytearray(), None
    try:
        for piece in _decode_body(response):
            buffer += piece
            while len(buffer) > part_bytes:
                yield _Part(bytes(buffer[:part_bytes]), is_last=False)
                del buffer[:part_bytes]
    except _DECODE_ERRORS as error:
        error_message = f"the body cannot be decoded to its end: {error}"
    yield _Part(bytes(buffer), True, error_message)


def _decode_body(response: Message) -> Iterable[bytes]:
    """Decode the body's content and transfer encodings in reverse order of application."""
    header_values = (
        response.get(name) or "" for name in ("Content-Encoding", "Transfer-Encoding")
    )
    encodings = (
        " ".join(header_values).lower().replace(",", " ").split()
        if response.body
        else []
    )
    pieces = [response.body]
    for encoding in reversed(encodings):
        if encoding not in _DECODERS:
            raise ValueError(f"the encoding '{encoding}' is unknown")
        pieces = _DECODERS[encoding](pieces)
    return pieces


def _decode_chunked(pieces: Iterable[bytes]) -> Iterator[bytes]:
    stream = io.BytesIO(body := b"".join(pieces))
    while (line := stream.readline()) and (
        size := int(line.partition(b";")[0], 16)
    ) > 0:
        yield stream.read(min(size, len(body)))
        stream.readline()
    if not line:
        raise ValueError("the last chunk is missing")


def _decompress_frames(
    pieces: Iterable[bytes], begin: Callable, step: int
) -> Iterator[bytes]:
    """Decompress concatenated members or frames, skipping padding between and after them."""
    decompressor = None
    for data in (
        piece[pos : pos + step]
        for piece in pieces
        for pos in range(0, len(piece), step)
    ):
        while data:
            if decompressor is None or decompressor.eof:
                if decompressor and not (data := data.lstrip(b"\0\r\n ")):
                    break
                decompressor = begin(data)
            yield decompressor.decompress(data)
            data = decompressor.unused_data
    if not (decompressor and decompressor.eof):
        raise ValueError("the compressed stream breaks off")


def _make_gzip_decompressor(_: bytes):
    return zlib.decompressobj(zlib.MAX_WBITS | 32)


def _make_deflate_decompressor(start: bytes):
    """Create a zlib or raw deflate decompressor, as many servers omit the wrapper HTTP requires."""
    try:
        _make_gzip_decompressor(start).decompress(start[:2])
    except zlib.error:
        return zlib.decompressobj(-zlib.MAX_WBITS)
    return _make_gzip_decompressor(start)


def _make_zstd_decompressor(_: bytes):
    return zstandard.ZstdDecompressor().decompressobj()


def _decode_brotli(pieces: Iterable[bytes]) -> Iterator[bytes]:
    stream = pa.CompressedInputStream(pa.BufferReader(b"".join(pieces)), "brotli")
    while piece := stream.read(_BROTLI_STEP):
        yield piece


_decode_gzip = partial(
    _decompress_frames, begin=_make_gzip_decompressor, step=_DEFLATE_STEP
)
_DECODERS = {
    "br": _decode_brotli,
    "chunked": _decode_chunked,
    "deflate": partial(
        _decompress_frames, begin=_make_deflate_decompressor, step=_DEFLATE_STEP
    ),
    "gzip": _decode_gzip,
    "identity": iter,
    "none": iter,
    "x-gzip": _decode_gzip,
    "zstd": partial(_decompress_frames, begin=_make_zstd_decompressor, step=_ZSTD_STEP),
}
