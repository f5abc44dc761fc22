import zlib

import numpy as np
import pytest

from halfstar.llm import packing
from halfstar.llm.packing import pack_by_powers_of_two, write_buckets
from halfstar.llm.queries import packed_sequences
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_random_text,
    read_sample_texts,
    with_clashing_columns,
)
from tests.support import get_physical_plan, sample_dir, tuples


def expected_sequences(corpus, max_length):
    sequences = []
    for doc_id, ids in brute_force.token_ids(corpus).items():
        start = 0
        while start < len(ids):
            length = min(max_length, 1 << (len(ids) - start).bit_length() - 1)
            token_bytes = np.array(ids[start : start + length], "<u4").tobytes()
            sequences.append((length, doc_id, start, len(ids), token_bytes))
            start += length
    sequences.sort(key=lambda sequence: -sequence[0])
    return [(sequence_id, *sequence) for sequence_id, sequence in enumerate(sequences)]


@pytest.mark.usefixtures("either_route")
def test_documents_are_split_into_power_of_two_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        make_random_text("long", 40_000),
        *("word " * n for n in range(140)),
    ]
    corpus = {(i * 37 % 211 - 100) * 10**10: text for i, text in enumerate(texts)}
    docs = with_clashing_columns(
        create_documents_df(spark, [*corpus.items(), *corpus.items(), (None, "x")])
    )
    actual = tuples(pack_by_powers_of_two(docs, 64))
    expected = expected_sequences(corpus, 64)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert sorted(row[1:] for row in actual) == sorted(row[1:] for row in expected)


def test_sorted_input_gets_ordered_sequence_ids_without_shuffle(spark, monkeypatch):
    corpus = {i: "word " * i for i in range(140)}
    map_batches, plans = packing.map_batches, []

    def spy_map_batches(df, *args, **kwargs):
        plans.append(get_physical_plan(df))
        return map_batches(df, *args, **kwargs)

    monkeypatch.setattr(packing, "map_batches", spy_map_batches)
    actual = pack_by_powers_of_two(create_documents_df(spark, corpus.items()), 64)
    assert (
        tuples(actual) == expected_sequences(corpus, 64) and "Exchange" not in plans[0]
    )


def test_write_buckets_partitions_by_sequence_length(spark, tmp_path):
    docs = create_documents_df(spark, [(1, "word " * 10), (2, "word " * 8)])
    write_buckets(pack_by_powers_of_two(docs), str(tmp_path / "out"))
    partition_dirs = sorted((tmp_path / "out").glob("length=*"))
    assert [path.name for path in partition_dirs] == [
        "length=1",
        "length=2",
        "length=8",
    ]
    longest_sequences = spark.read.parquet(str(partition_dirs[-1])).selectExpr(
        "sequence_id", "length(ids)"
    )
    assert tuples(longest_sequences) == [(0, 32), (1, 32)]


def test_empty_input_has_no_sequences_and_invalid_max_length_raises(spark):
    assert pack_by_powers_of_two(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="power of two"):
        pack_by_powers_of_two(create_documents_df(spark, []), 1000)


def test_packed_sequences_query_matches_brute_force_on_sample(spark):
    expected = [
        (doc_id, start, length, zlib.crc32(ids), n_tokens, sequence_id, 0)
        for sequence_id, length, doc_id, start, n_tokens, ids in expected_sequences(
            read_sample_texts(), 2048
        )
    ]
    assert tuples(packed_sequences(spark, sample_dir("sf0.01"))) == sorted(expected)
