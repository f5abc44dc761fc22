"""Store a tokenized corpus as seekable Zstandard files, with random access to documents.

A store is a folder of ``.tokens.zst`` files and a Parquet ``manifest`` of their document id ranges.
Decompressed in ascending document id order, the files contain the concatenated token ids of all
documents as little-endian unsigned 32-bit integers. Each file contains:

1. independent frames, each holding whole documents or part of one long document;
2. a skippable frame with every document's id and token count;
3. the seek table, with each frame's sizes and checksum.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from halfstar.llm import arrays, blobs
from halfstar.llm.corpus import deduplicate_and_sort_by_id
from halfstar.llm.seekable import SeekableReader, SeekableWriter
from halfstar.llm.texts import iter_text_slices
from halfstar.llm.tokens import ENCODE_BYTES, END_ID, ID_TYPE, SharedEncoder
from halfstar.session import get_shuffle_partitions
from halfstar.workers import to_record_batch, map_batches

FRAME_BYTES = 1 << 18
FILE_BYTES = 1 << 30

_READ_BATCH_BYTES = 8 << 20
_INDEX_ENTRY = np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8")])
_MANIFEST_SCHEMA = pa.schema(
    [
        ("file", pa.string()),
        ("first_doc_id", pa.int64()),
        ("last_doc_id", pa.int64()),
        ("n_docs", pa.int64()),
        ("n_tokens", pa.int64()),
    ]
)
_DOCUMENTS_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("n_tokens", pa.int64()),
        ("ids", pa.binary()),
    ]
)

# (document ids, flat array of token ids, per-document offsets into that array)
_EncodedBatch = tuple[np.ndarray, np.ndarray, np.ndarray]


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer: str | None = None,
    end_id: int = END_ID,
    frame_bytes: int = FRAME_BYTES,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Encode ``docs`` with the ``tokenizer`` file and write them to a new store in ``folder``.

    Every document ends with ``end_id``, the only token of a null or empty text. Null and duplicate
    ids are handled by `deduplicate_by_id`, extra columns are ignored, and empty input produces an
    empty store. A frame holds at most ``frame_bytes`` and a file about ``file_bytes``, both before
    compression. Raises an error if ``folder`` already contains a store.
    """
    encoder = SharedEncoder(docs.sparkSession, tokenizer, end_id)
    layout = {"folder": folder, "frame_bytes": frame_bytes, "file_bytes": file_bytes}
    manifest_df = map_batches(
        deduplicate_and_sort_by_id(docs),
        _write_files,
        _MANIFEST_SCHEMA,
        encoder=encoder,
        **layout,
    )
    blobs.write_manifest(manifest_df, folder)


def read_token_store(
    spark: SparkSession, folder: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read documents from a store, optionally filtered by ``doc_ids``. Unknown ids are ignored.

    Returns ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and the binary ``ids``.
    Only the frames of requested documents are read, and a corrupt frame raises an error.
    """
    doc_id_window = Window.orderBy("first_doc_id")
    manifest_df = blobs.read_manifest(spark, folder).withColumns(
        {
            "start": F.sum("n_tokens").over(doc_id_window) - col("n_tokens"),
            "number": row_number().over(doc_id_window),
        }
    )
    requested_ids = (
        None if doc_ids is None else np.unique(np.fromiter(doc_ids, np.int64))
    )
    partitioned_df = manifest_df.repartitionById(
        get_shuffle_partitions(spark), "number"
    )
    return map_batches(
        partitioned_df,
        _read_files,
        _DOCUMENTS_SCHEMA,
        folder=folder,
        wanted=requested_ids,
    )


def _write_files(
    batches: Iterable[pa.RecordBatch], encoder: SharedEncoder, **layout
) -> Iterator[pa.RecordBatch]:
    encoded_batches = (
        (
            batch["doc_id"][doc_slice].to_numpy(),
            *encoder.encode(batch["text"][doc_slice]),
        )
        for batch in batches
        for doc_slice in iter_text_slices(
            batch["text"], min(ENCODE_BYTES, layout["file_bytes"])
        )
    )
    for first_batch in encoded_batches:
        yield _write_file(chain([first_batch], encoded_batches), **layout)


def _write_file(
    encoded_batches: Iterator[_EncodedBatch],
    folder: str,
    frame_bytes: int,
    file_bytes: int,
) -> pa.RecordBatch:
    """Write documents until the file reaches its target size, and return its manifest row."""
    file_name, stream = blobs.create_task_file(folder, ".tokens.zst")
    with stream:
        writer, index_entries, n_tokens = SeekableWriter(stream), [], 0
        for doc_ids, tokens, offsets in encoded_batches:
            lengths = np.diff(offsets)
            for doc_slice in arrays.slice_by_size(
                lengths * ID_TYPE.itemsize, frame_bytes
            ):
                payload = tokens[
                    offsets[doc_slice.start] : offsets[doc_slice.stop]
                ].tobytes()
                for frame_start in range(0, len(payload), frame_bytes):
                    writer.add(payload[frame_start : frame_start + frame_bytes])
            index_entries.append(np.rec.fromarrays([doc_ids, lengths], _INDEX_ENTRY))
            n_tokens += len(tokens)
            if n_tokens * ID_TYPE.itemsize >= file_bytes:
                break
        index = np.concatenate(index_entries)
        writer.add_note(index.tobytes())
        writer.finish()
    row = (file_name, index["doc_id"][0], index["doc_id"][-1], len(index), n_tokens)
    return to_record_batch([row], _MANIFEST_SCHEMA)


def _read_files(
    batches: Iterable[pa.RecordBatch], folder: str, wanted: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        first_id = row["first_doc_id"]
        last_id = row["last_doc_id"]
        if wanted is None or wanted.searchsorted(first_id) < wanted.searchsorted(
            last_id, "right"
        ):
            with blobs.open_file(folder, row["file"]) as file:
                yield from _read_documents(SeekableReader(file), row["start"], wanted)


def _read_documents(
    reader: SeekableReader, file_start: int, wanted: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    index = np.frombuffer(reader.last_note(), _INDEX_ENTRY)
    starts = arrays.lengths_to_offsets(index["n_tokens"])[:-1]
    if wanted is not None:
        is_requested = np.isin(index["doc_id"], wanted)
        index = index[is_requested]
        starts = starts[is_requested]
    for doc_slice in arrays.slice_by_size(
        index["n_tokens"] * ID_TYPE.itemsize, _READ_BATCH_BYTES
    ):
        batch_starts = starts[doc_slice]
        lengths = index["n_tokens"][doc_slice]
        token_bytes = [
            *map(
                reader.read,
                batch_starts * ID_TYPE.itemsize,
                (batch_starts + lengths) * ID_TYPE.itemsize,
            )
        ]
        yield pa.record_batch(
            [
                index["doc_id"][doc_slice],
                file_start + batch_starts,
                lengths,
                token_bytes,
            ],
            _DOCUMENTS_SCHEMA,
        )
