"""Small test corpora and helpers. All texts defined here are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from halfstar.session import create_literal_df
from halfstar.sources.tables import table_path
from tests.support import sample_dir

DOCS_SCHEMA = "doc_id BIGINT, text STRING"

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "7",
    "one",
    "ONE",
    "Été été ÉTÉ İstanbul ΟΔΟΣ straße",
    "no\u00a0break\u2003wide\x1cunit\x85next e\u0301 \u0301",
    "nul\x00byte \x00 end\x00",
    "漢字と😀 emoji 😀😀",
    "it's <|endoftext|> a<|startoftext|>b 12.5%",
    "same line\nsame line\n\n \n \nsame line\r\nsame line",
    "a b a b a b a b",
)

# Column names the operators use internally, for testing collisions with input columns.
_CLASHING_COLUMNS = (
    "block count cut digest ends features guess host ids kept key length match n_words path "
    "quality row rule score size start starts verdict component_id kind n form output shard slot "
    "point curve_index term value best offset problem"
).split()


def make_random_text(
    seed: object, n_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    """Generate seeded random words. Different seeds are unlikely to share long sequences."""
    rng = random.Random(str(seed))
    words = (rng.choices(alphabet, k=rng.randint(2, 8)) for _ in range(n_words))
    return " ".join(map("".join, words))


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCS_SCHEMA
) -> DataFrame:
    return create_literal_df(spark, rows, schema)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in _CLASHING_COLUMNS})


def assert_keeps_clashing_columns(result_df: DataFrame, input_df: DataFrame) -> None:
    assert result_df.dtypes == input_df.dtypes
    assert {row for row in result_df.select(_CLASHING_COLUMNS).collect()} == {
        ("extra",) * len(_CLASHING_COLUMNS)
    }


def collect_by_id(df: DataFrame) -> dict:
    """Collect a dict mapping the first column, which must be unique, to the remaining values."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[1:]) for row in rows}


def read_sample_table(table: str, scale: str = "sf0.01") -> pa.Table:
    return pq.read_table(table_path(sample_dir(scale), table))


def read_sample_texts(
    table: str = "documents", scale: str = "sf0.01"
) -> dict[int, str]:
    arrow_table = read_sample_table(table, scale)
    return dict(zip(arrow_table[0].to_pylist(), arrow_table["text"].to_pylist()))
