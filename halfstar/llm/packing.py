"""Build training sequences by power-of-two decomposition.

Each document is split into sequences by the binary representation of its length, longest first.
No sequence crosses a document boundary or needs padding. A trainer samples each batch from one
*bucket* of equal-length sequences. Texts are tokenized and split within their partitions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from halfstar.llm import arrays
from halfstar.llm.corpus import select_id_and_text, deduplicate_by_id
from halfstar.llm.texts import iter_text_slices
from halfstar.llm.tokens import ENCODE_BYTES, END_ID, SharedEncoder
from halfstar.operators.joins import lookup
from halfstar.operators.ranking import with_preceding_sums
from halfstar.sources.scratch import stage
from halfstar.workers import map_batches

MAX_LENGTH = 2048

_INT_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "task_start", "serial")
_PIECES_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INT_COLUMNS), ("ids", pa.binary())]
)


def pack_by_powers_of_two(
    docs: DataFrame,
    max_length: int = MAX_LENGTH,
    tokenizer: str | None = None,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize ``docs`` and split them into sequences of at most ``max_length``, a power of two.

    Returns ``sequence_id``, ``length``, ``doc_id``, ``start`` (the token offset in the document),
    ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit integers). Sequences are numbered from
    0 by descending length, so each bucket is a contiguous id range. Within a bucket, partitions of
    ``docs`` are ordered by their first id, and row order within each partition is preserved.

    Every document ends with ``end_id``, so a null or empty text yields one sequence of length 1.
    Null and duplicate ids are handled by `deduplicate_by_id`. Extra columns are ignored.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(f"max_length must be a power of two: {max_length}")
    encoder = SharedEncoder(docs.sparkSession, tokenizer, end_id)
    docs = select_id_and_text(deduplicate_by_id(docs))
    split_df = map_batches(
        docs, _cut, _PIECES_SCHEMA, encoder=encoder, max_length=max_length
    )
    sequences_df = stage(split_df, bulky=True)

    # Each task numbers its own sequences per length, so only the counts need a global sort.
    counts_df = sequences_df.groupBy("length", "task_start").agg(count("*").alias("n"))
    counts_df = stage(counts_df.withColumn("bucket", -col("length")))
    offsets_df = stage(
        with_preceding_sums(counts_df, ["bucket", "task_start"], {"first_id": col("n")})
    )
    return lookup(sequences_df, offsets_df, ["length", "task_start"], "inner").select(
        (col("first_id") + col("serial")).alias("sequence_id"),
        "length",
        "doc_id",
        "start",
        "doc_tokens",
        "ids",
    )


def write_buckets(sequences: DataFrame, folder: str) -> None:
    """Write sequences as Parquet to a new ``folder``, partitioned by length."""
    sequences.write.partitionBy("length").parquet(folder, compression="zstd")


def _cut(
    batches: Iterable[pa.RecordBatch], encoder: SharedEncoder, max_length: int
) -> Iterator[pa.RecordBatch]:
    lengths = max_length >> np.arange(max_length.bit_length())
    running_counts = np.zeros_like(lengths)
    first_doc_id = None
    for batch in batches:
        for text_slice in iter_text_slices(batch["text"], ENCODE_BYTES):
            doc_ids = batch["doc_id"][text_slice].to_numpy()
            first_doc_id = doc_ids[0] if first_doc_id is None else first_doc_id
            tokens, offsets = encoder.encode(batch["text"][text_slice])
            token_counts = np.diff(offsets)

            # Count the sequences of each length per document. Only the maximum length can repeat.
            n_sequences = token_counts[:, None] // lengths
            n_sequences[:, 1:] &= 1
            doc_idx, length_idx = np.divmod(
                np.repeat(np.arange(n_sequences.size), n_sequences.flat), len(lengths)
            )
            first_serials = (
                running_counts + np.cumsum(n_sequences, axis=0) - n_sequences
            )
            running_counts += n_sequences.sum(axis=0)
            sequence_offsets = arrays.lengths_to_offsets(lengths[length_idx])
            columns = {
                "doc_id": doc_ids[doc_idx],
                "start": sequence_offsets[:-1] - offsets[doc_idx],
                "length": lengths[length_idx],
                "doc_tokens": token_counts[doc_idx],
                "task_start": np.full(len(doc_idx), first_doc_id),
                "serial": arrays.concat_ranges(
                    first_serials.ravel(), n_sequences.ravel()
                ),
                "ids": arrays.pack_binary(tokens, sequence_offsets),
            }
            yield pa.record_batch(columns, _PIECES_SCHEMA)
