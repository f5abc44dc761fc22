"""Language identification by multinomial naive Bayes over hashed character `ngrams`.

Training aggregates the n-gram counts of all labelled documents into a materialized log-probability
matrix with one row per language. Scoring broadcasts that matrix in size-bounded blocks, one at a
time. By default a block holds 256 languages, and each extra block costs a pass over the texts.

The posterior only compares the trained languages, and is near 1 for any long text, even noise.
To detect whether a text is in a language at all, we use its *gain*: its log-likelihood per n-gram
minus that of a uniform distribution. Its ``fit`` is that gain divided by the language's typical
gain, which is estimated by two-fold cross-validation on the training texts.
Labelled noise still has a low fit, unless it makes up about half of its label or more.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from halfstar.llm import arrays
from halfstar.llm.ngrams import CHUNK_BYTES, sparse_counts, total_counts
from halfstar.llm.texts import map_texts, iter_text_slices
from halfstar.operators.aggregates import sums
from halfstar.session import BROADCAST_BYTES
from halfstar.sources.scratch import restage, stage
from halfstar.workers import map_batches, pickle_by_value

UNDETERMINED = "und"
MIN_SCORE = 0.5
# Fit is near 1 for typical text, below 0 for unseen languages, and just above 0 for labelled noise.
MIN_FIT = 0.4

# Lower bound on the typical gain, for languages with too little text to estimate it.
_MIN_GAIN = 0.1
# A training task flushes its buffered counts when they exceed this size.
_MAX_BUFFER_BYTES = 64 << 20
# An extra trailing bucket holds each language's document count.
_DOC_COUNT_BUCKET = -1
_FOLD_COUNT_COLUMNS = ("n_even", "n_odd")
_COUNTS_SCHEMA = pa.schema(
    {"lang": pa.string()} | dict.fromkeys(("bucket", *_FOLD_COUNT_COLUMNS), pa.int64())
)
_MATRIX_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "n_docs": pa.int64(),
        "usual_gain": pa.float64(),
        "row": pa.binary(),
    }
)
_PREDICTION_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "fit": pa.float64(),
        "joint": pa.float64(),
    }
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: its sorted ``languages`` and materialized log-probability ``matrix``."""

    languages: tuple[str, ...]
    matrix: DataFrame
    max_n: int
    n_buckets: int

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, most likely ``lang_pred``, posterior ``score`` and ``fit``.

        A text that is null or has no letters gets `UNDETERMINED`, 0 and null, as does every text if
        the model has no languages. Ties go to the language that sorts first. Null ids are
        preserved, duplicate rows get the same prediction, and extra columns are ignored.
        """
        return self._with_guesses(docs.select("doc_id", "text")).select(
            "row.doc_id",
            coalesce("best.lang_pred", lit(UNDETERMINED)).alias("lang_pred"),
            zeroifnull("best.score").alias("score"),
            "best.fit",
        )

    def keep(
        self,
        docs: DataFrame,
        languages: Collection[str] | None = None,
        min_score: float = MIN_SCORE,
        min_fit: float = MIN_FIT,
    ) -> DataFrame:
        """Filter to rows in ``languages`` (default: all trained) that meet both thresholds."""
        best = col("best")
        is_accepted = (best["score"] >= min_score) & (best["fit"] >= min_fit)
        if languages is not None:
            is_accepted &= best["lang_pred"].isin(list(languages))
        return self._with_guesses(docs).where(is_accepted).select("row.*")

    def _with_guesses(self, docs: DataFrame) -> DataFrame:
        """Return each ``row`` with its ``best`` prediction, with null fields if there is none."""
        spark = docs.sparkSession
        text = make_valid_utf8("row.text")
        block_size = max(BROADCAST_BYTES.get(spark) // (4 * self.n_buckets), 1)
        null_prediction = lit(None).cast(from_arrow_type(_PREDICTION_TYPE))
        scored_df = staged_df = docs.select(
            struct("*").alias("row"), null_prediction.alias("best")
        )
        for start in range(0, len(self.languages), block_size):
            block_langs = self.languages[start : start + block_size]
            block = self.matrix.where(
                col("lang").between(block_langs[0], block_langs[-1])
            ).toArrow()
            block = spark.sparkContext.broadcast(block.sort_by("lang"))
            pred = map_texts(
                text,
                partial(best_guesses, block, self.max_n),
                _PREDICTION_TYPE,
                CHUNK_BYTES,
            )
            scored_df = scored_df.withColumn(
                "best", _merge_predictions(col("best"), pred) if start else pred
            )
            if start + block_size < len(self.languages):
                scored_df = staged_df = restage(scored_df, staged_df)
                block.destroy()
        return scored_df


def fit_language_model(
    docs: DataFrame, max_n: int = 4, n_buckets: int = 1 << 16, smoothing: float = 0.1
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` columns, using n-grams of up to ``max_n`` characters.

    Any number of languages is supported. Rows with a null language or no letters are ignored.
    Duplicate rows are counted each time and are assigned to the same cross-validation fold.
    """
    lang, text = (
        make_valid_utf8(col(c).cast("string")).alias(c) for c in ("lang", "text")
    )
    fold = pmod(xxhash64("text"), 2).alias("half")
    labelled_df = docs.where(col("lang").isNotNull()).select(lang, text, fold)
    counts_df = map_batches(
        labelled_df, _count_ngrams, _COUNTS_SCHEMA, max_n=max_n, n_buckets=n_buckets
    )
    by_language = (
        counts_df.groupBy("lang", "bucket")
        .agg(*sums(*_FOLD_COUNT_COLUMNS))
        .groupBy("lang")
    )

    def build_row(lang_counts: pa.Table) -> pa.Table:
        return _build_matrix_row(lang_counts, n_buckets, smoothing)

    matrix = stage(
        by_language.applyInArrow(
            pickle_by_value(build_row), from_arrow_schema(_MATRIX_SCHEMA)
        )
    )
    languages = sorted(row.lang for row in matrix.select("lang").collect())
    return LanguageModel(tuple(languages), matrix, max_n, n_buckets)


def best_guesses(block: Broadcast, max_n: int, texts: pa.Array) -> pa.StructArray:
    """Predict each text's most likely language among those in one block of the matrix."""
    table = block.value
    matrix = [np.frombuffer(row.as_buffer(), np.float32) for row in table["row"]]
    buckets, counts, offsets = sparse_counts(texts, max_n, len(matrix[0]))
    log_likelihood = np.array(
        [arrays.row_sums(row[buckets] * counts, offsets, float) for row in matrix]
    )
    log_joint = log_likelihood + np.log(table["n_docs"].to_numpy())[:, None]
    best_idx = log_joint.argmax(axis=0)
    ngram_totals = arrays.row_sums(counts, offsets, float)
    gain = log_likelihood[best_idx, np.arange(len(texts))] / np.maximum(
        ngram_totals, 1
    ) + np.log(len(matrix[0]))
    fields = [
        table["lang"].take(best_idx).combine_chunks(),
        1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0),
        gain / table["usual_gain"].to_numpy()[best_idx],
        log_joint.max(axis=0),
    ]
    return pa.StructArray.from_arrays(
        fields, fields=list(_PREDICTION_TYPE), mask=pa.array(ngram_totals == 0)
    )


def _merge_predictions(previous: Column, current: Column) -> Column:
    """Return the better of two blocks' predictions, with its posterior renormalized over both."""
    best = when(current["joint"] > previous["joint"], current).otherwise(previous)
    normalizer = sum(
        exp(pred["joint"] - best["joint"]) / pred["score"]
        for pred in (previous, current)
    )
    return best.withField("score", 1 / normalizer)


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], max_n: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a task's n-gram counts in a bounded buffer to reduce shuffle volume."""
    buffer = defaultdict(lambda: np.zeros((2, n_buckets + 1), np.int64))
    for batch in batches:
        table = pa.table(batch)
        for lang, fold in zip(
            *table.group_by(["lang", "half"], use_threads=False).aggregate([])
        ):
            in_group = pc.and_(
                pc.equal(batch["lang"], lang), pc.equal(batch["half"], fold)
            )
            texts = batch["text"].filter(in_group)
            fold_counts = buffer[lang.as_py()]
            for text_slice in iter_text_slices(texts, CHUNK_BYTES):
                fold_counts[fold.as_py()] += np.append(
                    *total_counts(texts[text_slice], max_n, n_buckets)
                )
            if len(buffer) * fold_counts.nbytes > _MAX_BUFFER_BYTES:
                yield from _flush_counts(buffer)
    yield from _flush_counts(buffer)


def _flush_counts(buffer: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    while buffer:
        lang, fold_counts = buffer.popitem()
        buckets = np.flatnonzero(fold_counts.any(axis=0))
        yield pa.record_batch(
            [pa.repeat(lang, len(buckets)), buckets, *fold_counts[:, buckets]],
            _COUNTS_SCHEMA,
        )


def _build_matrix_row(counts: pa.Table, n_buckets: int, smoothing: float) -> pa.Table:
    fold_counts = np.zeros((2, n_buckets + 1))
    fold_counts[:, counts["bucket"].to_numpy()] = [
        counts[name].to_numpy() for name in _FOLD_COUNT_COLUMNS
    ]
    n_docs, (even, odd) = (
        fold_counts[:, _DOC_COUNT_BUCKET].sum(),
        fold_counts[:, :_DOC_COUNT_BUCKET],
    )

    def to_log_probs(bucket_counts: np.ndarray) -> np.ndarray:
        return np.log((bucket_counts + smoothing) / (bucket_counts + smoothing).sum())

    held_out_log_likelihood = even @ to_log_probs(odd) + odd @ to_log_probs(even)
    gain = max(
        held_out_log_likelihood / (even + odd).sum() + np.log(n_buckets), _MIN_GAIN
    )
    row = to_log_probs(even + odd).astype(np.float32).tobytes()
    return pa.table([counts["lang"][:1], [int(n_docs)], [gain], [row]], _MATRIX_SCHEMA)
