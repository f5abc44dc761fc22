"""Report queries that each apply one operator to a full table in a data directory.

They return checksums instead of large texts and token ids, so that runs are easy to compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    zeroifnull,
)

from halfstar.llm.corpus import in_fold, read_corpus_table
from halfstar.llm.decontamination import compute_benchmark_overlap
from halfstar.llm.divergence import compute_term_weights
from halfstar.llm.infilling import InfillingTransform
from halfstar.llm.jaccard import find_near_duplicate_groups
from halfstar.llm.language import fit_language_model
from halfstar.llm.packing import pack_by_powers_of_two
from halfstar.llm.quality_model import fit_and_classify
from halfstar.llm.quality_rules import REPEATED_PHRASES, TOO_SHORT, plan_cascade
from halfstar.llm.repeats import find_repeats
from halfstar.llm.sharding import Sharding
from halfstar.llm.token_store import read_token_store, write_token_store
from halfstar.llm.url_filter import ALLOW, BLOCK, classify_urls
from halfstar.session import create_literal_df
from halfstar.sources.scratch import new_scratch_path

# URL filter rules for the crawl, as (action, host, path).
SITE_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)
_BASE_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and a digest of the matching item ids."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    return compute_benchmark_overlap(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        zeroifnull(array_max("matches.length")).alias("longest_match"),
    )


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier text, with a digest of the remainder."""
    return find_repeats(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the documents to a token store, then read them back and summarise each one."""
    store_dir = store_dir or new_scratch_path(spark)
    write_token_store(read_corpus_table(spark, data_dir, "documents"), store_dir)
    tokens_df = read_token_store(spark, store_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the near-duplicate group of each document."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked according to `SITE_RULES`."""
    rules = create_literal_df(
        spark, SITE_RULES, "action STRING, host STRING, path STRING"
    )
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), rules)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    predictions = fit_language_model(docs.where(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document chunk in the packed training sequences."""
    sequences = pack_by_powers_of_two(read_corpus_table(spark, data_dir, "documents"))
    return piece_layout(sequences).drop("ids")


def piece_layout(sequences: DataFrame) -> DataFrame:
    """Convert sequences to checksummed chunks. Each chunk fills its sequence, so offsets are 0."""
    return sequences.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        lit(0).cast("long").alias("offset"),
        "ids",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality, holding out a quarter of the labels from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, t) for t in ("documents", "labels")
    )
    held_out = in_fold(2, 4)
    _, scores = fit_and_classify(docs, labels.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's base measures and whether it passes the quality rules."""
    docs = read_corpus_table(spark, data_dir, "documents")
    results_df = plan_cascade(docs, report=_BASE_MEASURES).judge(
        docs, report=_BASE_MEASURES
    )
    base_failed = TOO_SHORT.rejects(results_df) | REPEATED_PHRASES.rejects(results_df)
    return results_df.select(
        "doc_id", *_BASE_MEASURES, base_failed.alias("base_failed"), "kept"
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairwise divergence between same-language sources, and their distinctive terms."""
    return compute_term_weights(read_corpus_table(spark, data_dir, "documents")).audit()


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight balanced shards, clustered by language, source and length.

    Changing the shard count moves every shard boundary, so ``grown_shard`` is always null.
    """
    sharding = Sharding()
    return sharding.assign(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        lit(sharding.law).alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's fill-in-the-middle split, with digests of output and restored text."""
    infilling = InfillingTransform()
    examples = infilling.examples(read_corpus_table(spark, data_dir, "documents"))
    restored = infilling.sentinels.restore(col("output"), col("form"))
    digests = {
        "output_sha256": sha2("output", 256),
        "restored_sha256": sha2(restored, 256),
    }
    return examples.withColumns(digests).drop("output")
