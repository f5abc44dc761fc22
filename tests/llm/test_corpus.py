import zlib

import numpy as np
import pyarrow as pa

from halfstar.llm.blocks import BLOCK_BYTES, KeyOccurrences, with_key_totals
from halfstar.llm.corpus import in_fold, deduplicate_by_id
from halfstar.llm.texts import TextBuffer, split_at_word_boundaries
from halfstar.session import settings
from tests.llm.support import (
    assert_keeps_clashing_columns,
    create_documents_df,
    with_clashing_columns,
)
from tests.support import get_physical_plan, tuples


def test_deduplicate_drops_null_ids_and_keeps_max_text_per_id(spark):
    rows = [(None, "x"), (1, "a"), (1, "b"), (1, None), (2, None), (2, None), (3, "c")]
    docs = with_clashing_columns(create_documents_df(spark, rows))
    assert tuples(deduplicate_by_id(docs).select("doc_id", "text")) == [
        (1, "b"),
        (2, None),
        (3, "c"),
    ]
    assert_keeps_clashing_columns(deduplicate_by_id(docs), docs)


def test_deduplicate_breaks_ties_independently_of_row_order(spark):
    rows = [
        (1, "a", source, micros) for source in ("x", None, "y") for micros in (1, 2)
    ]
    extra_exprs = ["timestamp_micros(moment) AS seen", "map(1, source) AS tags"]
    results = []
    for ordered_rows in (rows, rows[::-1], rows[3:] + rows[:3]):
        docs = create_documents_df(
            spark,
            ordered_rows,
            "doc_id BIGINT, text STRING, source STRING, moment BIGINT",
        )
        results += deduplicate_by_id(
            docs.selectExpr("doc_id", "text", *extra_exprs)
        ).collect()
    assert results == [results[0]] * 3


def test_long_texts_are_split_only_at_word_boundaries():
    texts = pa.array(["skipped", None, "ab cde\nfghijklm n", "", "nogapatall"])[1:]
    chunks, chunk_offsets = split_at_word_boundaries(texts, limit=4)
    assert chunks.to_pylist() == [
        b"",
        b"ab cde",
        b"\nfghijklm",
        b" n",
        b"",
        b"nogapatall",
    ]
    assert chunk_offsets.tolist() == [0, 1, 4, 5, 6]


def test_deduplicate_avoids_shuffle_for_unique_ids(spark):
    assert "Exchange" not in get_physical_plan(
        deduplicate_by_id(create_documents_df(spark, [(1, "a"), (2, "a")]))
    )


def test_folds_are_assigned_by_crc32_of_id(spark):
    docs = create_documents_df(spark, [(i, "") for i in (*range(-5, 20), None)])
    expected = [(i,) for i in range(-5, 20) if zlib.crc32(str(i).encode()) % 3 == 1]
    assert tuples(docs.where(in_fold(1, 3)).select("doc_id")) == expected
    assert docs.where(~in_fold(1, 3)).count() == 26 - len(expected)


def test_key_totals_aggregate_across_blocks_and_reuse_text_shuffle(spark):
    def extract_word_keys(block):
        hashes = TextBuffer(block["text"]).spans().hashes()
        return KeyOccurrences(hashes, np.ones(len(hashes), int), np.arange(len(hashes)))

    def get_word_totals(block, lookup):
        words = TextBuffer(block["text"]).spans()
        totals = lookup(words.hashes())
        return pa.table([words.values().cast(pa.string()), *totals[1:]], schema=schema)

    schema = pa.schema([("word", pa.string()), ("n", pa.int64()), ("home", pa.int64())])
    docs = create_documents_df(
        spark, [(i, f"all own{i} pair{i // 2} self{i} self{i}") for i in range(100)]
    )
    with settings(spark, {BLOCK_BYTES.key: 200}):
        totals_df = with_key_totals(docs, extract_word_keys, get_word_totals, schema)
    actual = set(totals_df.collect())

    assert len(actual) == 1 + 100 + 50 + 100
    assert {(word.rstrip("0123456789"), n) for word, n, _ in actual} == {
        ("all", 100),
        ("own", 1),
        ("pair", 2),
        ("self", 2),
    }
    assert "ReusedExchange" in get_physical_plan(totals_df)
