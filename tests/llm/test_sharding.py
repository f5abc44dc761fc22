import random
import re
import zlib
from collections import Counter
from datetime import datetime, timedelta
from itertools import pairwise, product

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, expr

from halfstar.llm.hilbert import with_curve_index
from halfstar.llm.queries import document_shards
from halfstar.llm.queries_sql import DOCUMENT_SHARDS_SQL
from halfstar.llm.sharding import BYTES, ROWS, Sharding, prune_shards, read_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_keeps_clashing_columns,
    create_documents_df,
    make_random_text,
    with_clashing_columns,
)
from tests.support import assert_matches_sql, sample_dir, tuples

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)


def make_skewed_rows():
    """Build rows where a third share the same text and metadata, with nulls in all but doc_id."""
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, *(make_random_text(i, i % 40) for i in range(390))]
    rows = [
        (text, rng.choice(["xx", "é", "", None]), rng.choice([*"abcde", None]), n_chars)
        for text, n_chars in zip(texts, [None, -(2**63), 2**63 - 1, *range(400)])
    ]
    return [
        (i - 99, *row)
        for i, row in enumerate(rows + [("a copy " * 20, "xx", "a", 5)] * 200)
    ]


@pytest.mark.parametrize(("n_axes", "bits"), [(1, 4), (2, 5), (3, 3), (5, 2)])
def test_hilbert_curve_visits_adjacent_cells_and_fills_subcubes_in_order(
    spark, n_axes, bits
):
    cells = [[list(cell)] for cell in product(range(2**bits), repeat=n_axes)]
    grid_df = create_documents_df(spark, cells, "cell ARRAY<BIGINT>")
    indexed_df = with_curve_index(
        grid_df, [col("cell")[i] for i in range(n_axes)], bits
    )
    indices, path = zip(*tuples(indexed_df.select("curve_index", "cell")))

    assert indices == tuple(range(len(cells)))
    assert {sum(abs(x - y) for x, y in zip(a, b)) for a, b in pairwise(path)} == {1}
    for level in range(1, bits):
        cubes = {
            (i >> n_axes * level, *(x >> level for x in cell))
            for i, cell in enumerate(path)
        }
        assert len(cubes) == len(cells) >> n_axes * level


@pytest.mark.parametrize("law", [BYTES, ROWS])
def test_shards_are_balanced_contiguous_curve_ranges_under_skew(
    spark, either_route, law
):
    rows = make_skewed_rows()
    docs_df = create_documents_df(
        spark, [*rows, *rows[:9], (None, "no id", "xx", "a", 1)], DOCUMENT_SCHEMA
    )
    actual = Sharding(7, law=law).assign(with_clashing_columns(docs_df)).collect()
    actual.sort(key=lambda row: (row.curve_index, row.text_crc32, row.doc_id))

    contents = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    assert sorted(row[:3] for row in actual) == [
        (i, len(c) + 1, zlib.crc32(c)) for i, c in contents
    ]
    counts = Counter(row.shard for row in actual)
    expected_slots = [
        (shard, slot) for shard in range(7) for slot in range(counts[shard])
    ]
    assert [(row.shard, row.slot) for row in actual] == expected_slots
    weights = [row.size if law == BYTES else 1 for row in actual]
    for shard in range(7):
        shard_weight = sum(
            weight for weight, row in zip(weights, actual) if row.shard == shard
        )
        assert abs(shard_weight - sum(weights) / 7) < max(weights)


def test_range_filters_prune_shards_in_each_dimension_without_losing_rows(
    spark, tmp_path
):
    timestamps = [
        datetime(2024, 3, 10, 2) + timedelta(microseconds=i) for i in range(16)
    ]
    points = product(timestamps, "abcdefghijklmnop", [2.0**i for i in range(16)])
    rows = [(i, "text", *point) for i, point in enumerate(points)]
    schema = (
        "doc_id BIGINT, text STRING, seen TIMESTAMP_NTZ, source STRING, weight DOUBLE"
    )
    docs_df = with_clashing_columns(create_documents_df(spark, rows, schema))
    output_dir = str(tmp_path / "shards")
    sharding = Sharding(64, ("seen", "source", "weight"), bits=4)
    manifest_df = sharding.write(docs_df, output_dir)

    assert tuples(manifest_df.select("shard", "n_docs")) == [
        (shard, 64) for shard in range(64)
    ]
    ranges = {"seen": (expr("timestamp_ntz '2024-03-10 02:00:00'"),) * 2}
    ranges |= {"source": ("e", "g"), "weight": (1, 8)}
    assert [
        prune_shards(manifest_df, dict([item])).count() for item in ranges.items()
    ] == [16] * 3
    result_df = read_shards(spark, output_dir, ranges)
    assert result_df.count() == 12
    assert (
        len(
            {
                re.search(r"=(\d+)/", file)[1]
                for file in result_df.inputFiles()
                if "=" in file
            }
        )
        == 1
    )
    assert_keeps_clashing_columns(result_df, docs_df)
    assert read_shards(spark, output_dir, {"source": ("x", "z")}).collect() == []
    assert tuples(read_shards(spark, output_dir)) == tuples(docs_df)


def test_written_shards_match_assignment_regardless_of_input_partitioning(
    spark, tmp_path
):
    docs_df = create_documents_df(spark, make_skewed_rows(), DOCUMENT_SCHEMA)
    output_dir = str(tmp_path / "shards")
    Sharding().write(docs_df.repartition(5), output_dir)
    stored_df = spark.read.option("basePath", output_dir).parquet(
        f"{output_dir}/shard=*"
    )
    assigned_df = Sharding().assign(docs_df)
    assert tuples(stored_df.select("doc_id", "shard")) == tuples(
        assigned_df.select("doc_id", "shard")
    )
    with pytest.raises(AnalysisException, match="already exists"):
        Sharding().write(docs_df, output_dir)


def test_oversized_document_and_empty_input_leave_shards_empty(spark, tmp_path):
    rows = [(1, "é" * 2_000_000, None, None, None), (2, None, None, None, None)]
    assigned_df = Sharding().assign(create_documents_df(spark, rows, DOCUMENT_SCHEMA))
    assert tuples(assigned_df.select("size", "shard", "slot")) == [
        (1, 0, 0),
        (4_000_001, 4, 0),
    ]
    assert (
        Sharding()
        .write(create_documents_df(spark, [], DOCUMENT_SCHEMA), f"{tmp_path}/none")
        .collect()
        == []
    )
    assert read_shards(spark, f"{tmp_path}/none").collect() == []


@pytest.mark.parametrize(
    "wrong", [{"n_shards": 0}, {"law": "key"}, {"bits": 17}, {"dimensions": ()}]
)
def test_rejects_invalid_sharding_config(wrong):
    with pytest.raises(ValueError):
        Sharding(**wrong)


def test_document_shards_matches_reference_sql(spark):
    data_dir = sample_dir("sf0.01")
    assert_matches_sql(document_shards(spark, data_dir), DOCUMENT_SHARDS_SQL, data_dir)
