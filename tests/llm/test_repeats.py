import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from halfstar.llm.blocks import BLOCK_BYTES
from halfstar.llm.queries import repeated_text
from halfstar.llm.repeats import INDEX_BYTES, find_repeats, remove_repeats
from halfstar.llm.suffixes import RunLengthIndex, build_suffix_array
from halfstar.session import settings
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_keeps_clashing_columns,
    collect_by_id,
    create_documents_df,
    make_random_text,
    read_sample_texts,
    with_clashing_columns,
)
from tests.support import sample_dir, tuples

SHARD_STRATEGY = st.lists(st.sampled_from([0, 1, 1, 1, 2, 2, 3]), max_size=60).map(
    lambda s: [*s, 0]
)


def get_suffixes(shard):
    """Return each suffix up to its terminator, replaced by a unique sentinel that sorts by position."""
    ends = [shard.index(0, i) for i in range(len(shard))]
    return [[*shard[i:end], end - len(shard)] for i, end in enumerate(ends)]


@given(SHARD_STRATEGY)
def test_suffix_array_sorts_suffixes(shard):
    expected = sorted(range(len(shard)), key=get_suffixes(shard).__getitem__)
    assert build_suffix_array(np.array(shard)).tolist() == expected
    assert build_suffix_array(np.array(shard) << 60).tolist() == expected


@given(SHARD_STRATEGY)
def test_matching_statistics_return_longest_match_among_smaller_suffixes(shard):
    lengths, sources = RunLengthIndex(np.array(shard)).matching_statistics()
    suffixes = get_suffixes(shard)
    for suffix, length, source in zip(suffixes, lengths, sources):
        common_prefixes = (
            os.path.commonprefix([suffix, other])
            for other in suffixes
            if other < suffix
        )
        assert length == max(map(len, common_prefixes), default=0)
        assert suffix[:length] == suffixes[source][:length]


@given(SHARD_STRATEGY, st.integers(1, 5))
def test_index_flags_all_but_first_occurrence(shard, width):
    windows = [shard[i : i + width] for i in range(len(shard))]
    expected = [
        0 not in window and window in windows[:i] for i, window in enumerate(windows)
    ]
    assert RunLengthIndex(np.array(shard)).repeats(width).tolist() == expected


def test_duplicate_texts_add_few_index_runs():
    text_bytes = np.frombuffer(make_random_text(0, 300).encode() + b"\0", np.uint8)
    n_runs = [len(RunLengthIndex(np.tile(text_bytes, n)).run_starts) for n in (1, 50)]
    assert n_runs[1] <= n_runs[0] + 50


def make_repetitive_corpus():
    rng = random.Random(1)
    base = make_random_text("base", 600)
    boilerplate = make_random_text("notice", 22)
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 99,
        "a" * 100,
        "b" * 101,
        "cd" * 51,
        "é" * 3000,
        boilerplate * 9,
    ]
    for i in range(120):
        start = rng.randrange(len(base))
        excerpt = base[start : start + rng.choice([98, 99, 100, 101, 400, 2500])]
        texts.append(
            make_random_text(i, i % 30)
            + rng.choice([excerpt, boilerplate])
            + make_random_text(i % 7, i % 5)
        )
    texts += [base] * 3
    return dict(zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts))


@pytest.mark.parametrize("index_bytes", [400, 30_000, INDEX_BYTES.default])
def test_repeats_match_brute_force_for_any_shard_size(spark, index_bytes):
    corpus = make_repetitive_corpus()
    with settings(
        spark, {INDEX_BYTES.key: index_bytes, BLOCK_BYTES.key: 5 * index_bytes}
    ):
        assert collect_by_id(
            find_repeats(create_documents_df(spark, corpus.items()))
        ) == brute_force.repeats(corpus)


@pytest.mark.parametrize("width", [1, 12])
def test_short_windows_match_brute_force_on_binary_alphabet(spark, width):
    rng = random.Random(width)
    corpus = {i: "".join(rng.choices("ab", k=rng.randrange(80))) for i in range(60)}
    with settings(spark, {INDEX_BYTES.key: 500}):
        actual = collect_by_id(
            find_repeats(create_documents_df(spark, corpus.items()), width)
        )
    assert actual == brute_force.repeats(corpus, width)


def test_long_texts_are_searched_without_truncation(spark):
    long_text = make_random_text("long", 100_000)
    corpus = {
        1: long_text + long_text[5000:5100],
        2: long_text[-150:],
        3: "spam " * 200_000,
    }
    assert collect_by_id(
        find_repeats(create_documents_df(spark, corpus.items()))
    ) == brute_force.repeats(corpus)


def test_remove_repeats_preserves_multibyte_characters_and_columns(spark):
    shared = make_random_text("shared", 30)
    # 'é' and 'è' share their first UTF-8 byte, so the repeat ends in the middle of a character.
    rows = [
        (1, shared + "é"),
        (1, shared + "é"),
        (2, f"<{shared}è>"),
        (3, shared),
        (None, shared),
    ]
    docs = with_clashing_columns(
        create_documents_df(spark, [*rows, (4, None), (5, "")])
    )
    deduplicated = remove_repeats(docs)
    assert tuples(deduplicated.select("doc_id", "text")) == [
        rows[0],
        (2, "<>"),
        (4, None),
        (5, ""),
    ]
    assert_keeps_clashing_columns(deduplicated, docs)


def test_empty_input_has_no_repeats(spark):
    assert (
        find_repeats(with_clashing_columns(create_documents_df(spark, []))).collect()
        == []
    )


def test_repeated_text_query_matches_brute_force_on_sample(spark):
    expected = {
        doc_id: (
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (size, spans, retained_bytes) in brute_force.repeats(
            read_sample_texts()
        ).items()
    }
    assert collect_by_id(repeated_text(spark, sample_dir("sf0.01"))) == expected
