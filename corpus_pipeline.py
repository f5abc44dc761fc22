"""Pipeline that converts raw documents into training sequences.

The stages filter by language, remove near duplicates, remove repeated passages, drop
benchmark-contaminated documents, and pack the rest into sequences. Each takes
``(spark, docs, sf_dir)``, and all but the last preserve the input columns.

Every stage processes texts of any length without truncation, returns an empty DataFrame for empty
input, and is unaffected by extra columns, regardless of their names or nulls. Ties are broken by
the lowest ``doc_id``. From the second stage on, rows with a null id are dropped and the rest are
deduplicated by id.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

With ``--quality-rules``, documents that fail a quality rule are dropped before the first stage.
This is opt-in because the rules also drop valid texts shorter than fifty words.
"""

from __future__ import annotations

import argparse
import warnings
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from halfstar.llm.corpus import read_corpus_table
from halfstar.llm.decontamination import decontaminate
from halfstar.llm.jaccard import drop_near_duplicates
from halfstar.llm.language import fit_language_model
from halfstar.llm.packing import pack_by_powers_of_two, write_buckets
from halfstar.llm.quality_rules import plan_cascade
from halfstar.llm.queries import piece_layout
from halfstar.llm.repeats import remove_repeats
from halfstar.session import build_session
from halfstar.sources.scratch import release, stage_result


def keep_well_formed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that pass all quality rules. Null texts fail; duplicates get the same result."""
    return plan_cascade(docs).keep(docs)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on rows labelled with ``lang`` and keep rows in a known language.

    Drops null texts, texts without letters, and texts that match no language, such as noise or
    unseen scripts. Rows with a null ``lang`` are classified like any other, and duplicate rows get
    the same result. If no row is labelled, warns and keeps every text that contains a letter.
    """
    model = fit_language_model(docs)
    if model.languages:
        return model.keep(docs)
    warnings.warn(
        "No document has a language to learn from, so all texts with letters are kept."
    )
    return docs.where(col("text").rlike(r"\p{L}"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest id. Null ids are dropped."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of at least 100 bytes that duplicate earlier text, and update ``n_chars``.

    Documents made up entirely of such passages are dropped. Null and empty texts are unchanged.
    """
    deduplicated = remove_repeats(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Texts without words are kept."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence with its token ids. Null texts are treated as empty."""
    return piece_layout(pack_by_powers_of_two(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_per_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, quality_rules: bool = False) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, writing each stage to shared storage."""
    df = read_corpus_table(spark, sf_dir, "documents")
    optional_stages = [("quality_rules", keep_well_formed)] if quality_rules else []
    for _, apply_stage in optional_stages + STAGES:
        previous_df = df
        df = stage_result(partial(apply_stage, spark, df, sf_dir))
        release(previous_df)
    return df


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    parser.add_argument(
        "--quality-rules", action="store_true", help="drop ill-formed text first"
    )
    arguments = parser.parse_args()
    sequences = run(build_session(), arguments.data_dir, arguments.quality_rules)
    write_buckets(sequences, arguments.output)
