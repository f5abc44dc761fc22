"""Helpers for reading the corpus Parquet tables and working with document ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, max_by, struct, to_json

from halfstar.sources.tables import table_path

# JSON options that preserve microsecond timestamp precision.
LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of the ``documents``, ``benchmark``, ``labels`` or ``pages`` table."""
    return spark.read.parquet(table_path(data_dir, table))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``.

    Rows with a null id are dropped because they cannot be ordered or referenced. Among duplicates,
    the row whose text sorts last is kept, with ties broken by the greatest JSON representation.
    Texts are shuffled only if duplicate ids exist.
    """
    valid_docs = docs.where(col("doc_id").isNotNull())
    if valid_docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return valid_docs
    row = max_by(
        struct("*"), struct("text", to_json(struct("*"), LOSSLESS_JSON_OPTIONS))
    )
    return valid_docs.groupBy("doc_id").agg(row.alias("row")).select("row.*")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that tasks expect."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def deduplicate_and_sort_by_id(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` from `deduplicate_by_id`, globally sorted by ascending id."""
    partitioned = select_id_and_text(deduplicate_by_id(docs)).repartitionByRange(
        "doc_id"
    )
    return partitioned.sortWithinPartitions("doc_id")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)
